"""Parse and validate raw CSV lines against the header of their source file.

The input has one row per line: ``file_id``, ``file_kind``, ``line_no`` and ``line_text``, with
the header at line 1. Headers are joined to the lines, so a file never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    create_map,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from wellpanel.columns import (
    COUNTRY,
    HISTORY_RENAMES,
    PANEL_MEASURES,
    REGION,
    SNAPSHOT,
    SNAPSHOT_YEAR,
    YEAR,
)
from wellpanel.functions import csv_records as csv
from wellpanel.functions.text import normalised_name
from wellpanel.operators.joins import Lookup

CHECKED_SCHEMA = """
    file_id bigint, line_no bigint, file_kind string, country_name string,
    regional_indicator string, year bigint, ladder_score double, logged_gdp_per_capita double,
    healthy_life_expectancy double, reason string, line_text string, outcome string
"""
# Partition by these columns so the panel, the quarantine and each file kind can be read separately.
PARTITION_COLUMNS = ("outcome", "file_kind")
PANEL, QUARANTINE = "panel", "quarantine"

_LOADED_COLUMNS = (COUNTRY, REGION, YEAR, *PANEL_MEASURES)


def parse_header_names(lines: DataFrame) -> DataFrame:
    """Return each header field's raw, normalised and canonical name, with a collision flag."""
    position = col("position")
    canonical_name = col("canonical")[position]
    n_occurrences = size(F.filter("canonical", lambda name: name == canonical_name))
    return (
        _parse_headers(lines)
        .select("*", posexplode("raw").alias("position", "raw_name"))
        .select(
            "file_id",
            (position + 1).cast("bigint").alias("column_no"),
            "raw_name",
            col("normalised")[position].alias("normalised_name"),
            canonical_name.alias("canonical_name"),
            (n_occurrences > 1).alias("collides"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, with the supporting value counts.

    Lines whose field count differs from the header's are ignored.
    """
    field_counts = _parse_headers(lines).select(
        "file_id", size("raw").alias("n_fields")
    )
    # Keep the header line, without counting it, so header-only files still appear in the output.
    text = col("text")
    is_data = col("line_no") > 1
    has_value = is_data & ~csv.is_missing(text)
    inferred_type = (
        when((col("n_text") > 0) | (col("n_values") == 0), "string")
        .when(col("n_not_whole") == 0, "bigint")
        .otherwise("double")
    )
    return (
        _with_parsed_fields(
            Lookup(field_counts, ["file_id"]).join(
                _drop_empty_lines(lines), "inner", keyed=lines
            )
        )
        .filter(array_size("fields") == col("n_fields"))
        .select("file_id", "line_no", posexplode("fields").alias("position", "field"))
        .withColumn("text", csv.unquote(col("field")))
        .groupBy("file_id", (col("position") + 1).cast("bigint").alias("column_no"))
        .agg(
            count_if(has_value).alias("n_values"),
            count_if(is_data & ~has_value).alias("n_missing"),
            count_if(has_value & ~csv.is_decimal(text)).alias("n_text"),
            count_if(has_value & ~csv.is_bigint(text)).alias("n_not_whole"),
        )
        .withColumn("inferred_type", inferred_type)
        .select(
            "file_id", "column_no", "inferred_type", "n_values", "n_missing", "n_text"
        )
    )


def validate_lines(lines: DataFrame, snapshot_year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Validate each non-empty data line, returning its typed values or a rejection ``reason``.

    The first failing check is reported: ``bad_header`` (missing, unparseable, with colliding names
    or without a required column), ``malformed`` (invalid quoting or the wrong field count),
    ``bad_year``, ``bad_number``. Split the result with :func:`get_accepted_rows` and
    :func:`get_rejected_lines`.
    """
    is_snapshot, year = _is_snapshot(), col(YEAR)
    data_lines = _drop_empty_lines(lines).filter(col("line_no") > 1)
    parsed = _with_parsed_fields(
        Lookup(_get_valid_layouts(lines), ["file_id"]).join(data_lines, keyed=lines)
    )
    raw_values = _with_columns_evaluated_once(
        parsed,
        {name: csv.unquote(get("fields", f"{name}_index")) for name in _LOADED_COLUMNS},
    )

    measure_cols = [col(measure) for measure in PANEL_MEASURES]
    measures_valid = reduce(
        and_, (csv.is_missing(text) | csv.is_decimal(text) for text in measure_cols)
    )
    reason = (
        when(col("n_fields").isNull(), "bad_header")
        .when(~array_size("fields").eqNullSafe(col("n_fields")), "malformed")
        .when(~(is_snapshot | csv.is_missing(year) | csv.is_year(year)), "bad_year")
        .when(~measures_valid, "bad_number")
    )
    empty_string = lit("")
    return raw_values.withColumn("reason", reason).select(
        "file_id",
        "line_no",
        "file_kind",
        nullif(col(COUNTRY), empty_string).alias(COUNTRY),
        when(is_snapshot, nullif(col(REGION), empty_string)).alias(REGION),
        when(is_snapshot, snapshot_year).otherwise(_number(YEAR, "bigint")).alias(YEAR),
        *(_number(measure, "double").alias(measure) for measure in PANEL_MEASURES),
        "reason",
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
        when(col("reason").isNull(), PANEL).otherwise(QUARANTINE).alias("outcome"),
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed :func:`validate_lines`."""
    return validated.filter(col("outcome") == PANEL).drop(
        "reason", "line_text", "outcome"
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed :func:`validate_lines`, with their rejection reason."""
    rejected = validated.filter(col("outcome") == QUARANTINE)
    return rejected.select("file_id", "line_no", "reason", "line_text")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row per parseable header, with ``raw``, ``normalised`` and ``canonical`` names."""
    rename_map = create_map(*map(lit, chain.from_iterable(HISTORY_RENAMES.items())))

    def to_canonical_name(name: Column) -> Column:
        return coalesce(try_element_at(rename_map, name), name)

    return (
        _with_parsed_fields(_drop_empty_lines(lines).filter(col("line_no") == 1))
        .filter(col("fields").isNotNull())
        .select("file_id", "file_kind", transform("fields", csv.unquote).alias("raw"))
        .withColumn("normalised", transform("raw", normalised_name))
        .withColumn("canonical", transform("normalised", to_canonical_name))
    )


def _get_valid_layouts(lines: DataFrame) -> DataFrame:
    """Return each valid header's field count and the index of each loaded column (-1 if absent)."""
    names = col("canonical")
    source_specific_col = when(_is_snapshot(), REGION).otherwise(YEAR)
    required_cols = array(source_specific_col, *map(lit, (COUNTRY, *PANEL_MEASURES)))
    index_cols = [
        (array_position(names, name) - 1).cast("int").alias(f"{name}_index")
        for name in _LOADED_COLUMNS
    ]
    return (
        _parse_headers(lines)
        .filter(size(array_distinct(names)) == size(names))
        .filter(size(array_except(required_cols, names)) == 0)
        .select("file_id", size(names).alias("n_fields"), *index_cols)
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    return _with_columns_evaluated_once(
        lines, {"fields": csv.split_record(col("line_text"))}
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    # Spark inlines a projected column's expression into every predicate that references it.
    # Wrapping it in a single-element generator ensures it is evaluated once per row.
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_text") != "")


def _is_snapshot() -> Column:
    return col("file_kind") == SNAPSHOT


def _number(col_name: str, data_type: str) -> Column:
    # Failed casts throw costly exceptions inside the JVM, so only cast validated numeric strings.
    text = col(col_name)
    return when(
        col("reason").isNull() & ~csv.is_missing(text), text.try_cast(data_type)
    )
