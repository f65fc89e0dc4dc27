"""Conform sources with different column names and types to a common schema."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from wellpanel.functions.text import normalise_name, quoted

# Decimal or scientific notation. Spark's cast alone would also accept "7d", "0x1p3" or "inf".
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]++\.?[0-9]*+|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_CHECKED_METADATA_KEY = "checked_on_read"


class SchemaError(ValueError):
    """Raised when a source's columns cannot be conformed to the required schema."""


def normalise_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalise all column names, then apply ``renames``, ignoring entries for absent columns.

    Raises :class:`SchemaError`, naming both columns, if two resulting names collide.
    """
    original_names: dict[str, str] = {}
    for raw_name in df.columns:
        name = normalise_name(raw_name)
        name = (renames or {}).get(name, name)
        if name in original_names:
            raise SchemaError(
                f"Columns {original_names[name]!r} and {raw_name!r} both become {name!r}"
            )
        original_names[name] = raw_name
    return df.toDF(*original_names)


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select and cast the columns in ``schema`` (name to ``string``, ``bigint`` or ``double``).

    Columns are normalised and renamed first, and ``constants`` are added as literal columns. A
    missing column or unsupported type raises :class:`SchemaError` immediately. An invalid numeric
    value fails the job when it is read and is never silently cast to null.
    """
    constants = constants or {}
    df = normalise_columns(df, renames)
    missing = [
        name for name in schema if name not in df.columns and name not in constants
    ]
    if missing:
        raise SchemaError(f"Missing columns {missing}; the source has {df.columns}")

    def conform_column(name: str, target_type: str) -> Column:
        if name in constants:
            return lit(constants[name]).cast(target_type).alias(name)
        return _strict_cast(df.schema[name], target_type)

    return df.select(
        *(conform_column(name, target_type) for name, target_type in schema.items())
    )


def check_values(conformed: DataFrame) -> None:
    """Eagerly validate :func:`conform_to_schema` casts, reading only the columns that can fail."""
    columns_to_check = [
        quoted(field.name)
        for field in conformed.schema
        if _CHECKED_METADATA_KEY in field.metadata
    ]
    if columns_to_check:
        conformed.select(*columns_to_check).write.format("noop").mode(
            "overwrite"
        ).save()


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the sources by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), sources)


def union_labelled_sources(
    sources: Mapping[str, DataFrame], label_col: str = "source"
) -> DataFrame:
    """Union the sources by name with a leading label column, filling missing columns with null."""
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*") for label, df in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def _strict_cast(field: StructField, target_type: str) -> Column:
    value = col(quoted(field.name))
    source_type = field.dataType
    if source_type.simpleString() == target_type:
        return value
    if not isinstance(source_type, (NumericType, StringType, NullType)):
        raise SchemaError(
            f"Column {field.name!r} is {source_type.simpleString()}, not {target_type}"
        )
    lossless_type = NumericType if target_type == "double" else IntegralType
    if target_type == "string" or isinstance(source_type, (lossless_type, NullType)):
        return value.cast(target_type).alias(field.name)

    text = value.cast("string")
    number = value.try_cast("double")
    converted = number.try_cast(target_type)
    is_number = text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf)
    is_valid = value.isNull() | (is_number & (converted == number))
    cast_error = raise_error(
        concat(lit(f"Column {field.name!r} must be {target_type}: "), text)
    )
    return (
        when(is_valid, converted)
        .otherwise(cast_error)
        .alias(field.name, metadata={_CHECKED_METADATA_KEY: True})
    )
