"""Read and write well-formed CSV files with a common header using Spark's built-in CSV source.

For files with inconsistent headers or malformed lines, see
:mod:`wellpanel.sources.deliveries`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180 in UTF-8: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, missing: str = "") -> None:
    """Overwrite the directory ``path`` with CSV files, each with a header row."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, nullValue=missing).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing: str = "",
    text_columns: Collection[str] | None = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, taking column names from the header and inferring types.

    Passing a ``schema`` skips the inference pass. ``missing`` is the null token.
    ``text_columns`` stay strings even if all their values look numeric; None means all columns.
    ``multi_line`` allows line breaks in quoted fields, but each file is then read by a single
    task. A malformed record or a mismatched header fails the read.
    """

    def create_reader():
        strict_options = {"mode": "FAILFAST", "enforceSchema": False}
        return spark.read.options(
            **_CSV_OPTIONS, **strict_options, nullValue=missing, multiLine=multi_line
        )

    if schema is None and text_columns is None:
        return create_reader().csv(path)
    if schema is None:
        inferred_schema = create_reader().option("inferSchema", True).csv(path).schema
        schema = StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field.name in text_columns
                    else field
                )
                for field in inferred_schema
            ]
        )
    return create_reader().schema(schema).csv(path)
