"""Helpers for normalising column and country names and formatting SQL identifiers and literals."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import collate, lower, pandas_udf, translate, trim


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"


def normalise_name(name: str) -> str:
    """Trim and lowercase a column name, replacing each remaining space with ``_``."""
    return name.strip(" ").lower().replace(" ", "_")


def normalised_name(name: Column) -> Column:
    """Apply the :func:`normalise_name` rules to column values, such as CSV header fields."""
    # Under the UNICODE collation, lower() ignores the locale of the executor's JVM.
    lowered = lower(collate(trim(name), "UNICODE")).cast("string")
    return translate(lowered, " ", "_")


def normalise_country_name(name: Column) -> Column:
    """Trim, lowercase and NFC-normalise a country name.

    Uses a pandas UDF because Spark has no built-in Unicode normalisation.
    """

    @pandas_udf("string")
    def normalise(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.lower().str.normalize("NFC")

    return normalise(name)
