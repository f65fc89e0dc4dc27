"""Tests for CSV parsing, line numbering and round trips. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, transform

from tests.comparison import assert_same_rows
from tests.datasets import EDGE_CASE_NAMES, write_tables
from wellpanel.functions.csv_records import split_record, unquote
from wellpanel.operators.validation import (
    get_accepted_rows,
    validate_lines,
    infer_column_types,
    get_rejected_lines,
)
from wellpanel.plans.storage import csv_scan_inferred
from wellpanel.runtime import settings
from wellpanel.sources.csv_files import read_csv
from wellpanel.sources.deliveries import LINES_SCHEMA, read_lines

HEADER = (
    "Country name,year,Life Ladder,Log GDP per capita,Healthy life expectancy at birth"
)


def parse_strict_csv(line: str) -> list[str] | None:
    """Parse a line with ``csv``, returning None if no valid quoting of its fields reproduces it."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",') else [field]),
        ]
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def parse_with_spark(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(
        df.select("line", transform(split_record(col("line")), unquote)).collect()
    )


def make_history_lines_df(spark, *texts):
    return spark.createDataFrame(
        [(1, "history", *line) for line in enumerate(texts, 1)], LINES_SCHEMA
    )


def test_parsing_matches_strict_reference_on_all_short_lines(spark):
    lines = ["".join(chars) for n in range(7) for chars in product('é", ', repeat=n)]
    assert parse_with_spark(spark, lines) == {
        line: parse_strict_csv(line) for line in lines
    }


def test_parses_very_long_lines_without_truncation(spark):
    long_field = '"' + 'a""' * 40_000 + '"'
    many_fields = ",".join(['"x"'] * 20_000)
    parsed = parse_with_spark(spark, [long_field, many_fields, long_field[:-1]])
    assert parsed == {
        long_field: ['a"' * 40_000],
        many_fields: ["x"] * 20_000,
        long_field[:-1]: None,
    }


def test_lines_are_accepted_or_rejected_with_first_failure_reason(spark):
    validated_df = validate_lines(
        make_history_lines_df(
            spark,
            HEADER,
            '" A, ""B"" ",2019,"5.5",NA,',
            'NA,"NA",-1,"",007',
            "",
            "A,19,NaN,1",
            "A,19,NaN,1,1",
            'A,2019,"6,5",1,1',
            HEADER,
        )
    )
    assert_same_rows(
        get_accepted_rows(validated_df).drop("file_id", "file_kind"),
        [
            (2, ' A, "B" ', None, 2019, 5.5, None, None),
            (3, "NA", None, None, -1.0, None, 7.0),
        ],
    )
    assert_same_rows(
        get_rejected_lines(validated_df).select("line_no", "reason"),
        [(5, "malformed"), (6, "bad_year"), (7, "bad_number"), (8, "bad_year")],
    )


def test_infers_narrowest_compatible_column_type(spark):
    lines_df = make_history_lines_df(
        spark, "a,b,c,d,e", f"-{'9' * 18},1,1,1,NA", f"NA,{'9' * 19},1.0,n/a,"
    )
    assert_same_rows(
        infer_column_types(lines_df).select("column_no", "inferred_type"),
        enumerate(["bigint", "double", "double", "string", "string"], start=1),
    )


def test_preserves_line_numbers_across_file_splits(spark, any_scale, tmp_path):
    texts = [
        "" if n % 50 == 0 else f"line {n}" + "x" * (n % 7 * 40) for n in range(1, 400)
    ]
    for kind in ("snapshot", "history"):
        (tmp_path / kind).mkdir()
    (tmp_path / "snapshot" / "a.csv").write_bytes(
        "\r\n".join(texts).encode("utf-8-sig")
    )
    (tmp_path / "history" / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(texts).encode())
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_lines(
            spark, str(tmp_path / "snapshot"), str(tmp_path / "history")
        )
    assert_same_rows(
        lines_df.select("file_kind", "line_no", "line_text"),
        [
            (kind, *line)
            for kind in ("snapshot", "history")
            for line in enumerate(texts, start=1)
        ],
    )


@pytest.mark.parametrize(
    "names",
    [
        [
            *EDGE_CASE_NAMES,
            "a\nb",
            "a\r\nb",
            "a\rb",
            "#note",
            '"',
            '""',
            "\t",
            "null",
            "Country name",
        ],
        ["007", "1.50"],
    ],
    ids=["awkward", "numeric"],
)
def test_history_round_trips_through_csv(spark, tmp_path, names):
    rows = [(name, 2020, 0.1 + 0.2, 1e-7, 1e21) for name in names] + [(None,) * 5]
    data_dir = write_tables(
        tmp_path, wellbeing_history=[(*row[:4], None, row[4]) for row in rows]
    )
    expected = [(name or None, *rest) for name, *rest in rows]
    assert_same_rows(csv_scan_inferred(spark, data_dir), expected)


def test_read_csv_accepts_explicit_schema_and_null_marker(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,score\nA,1\nB,NA\n")
    assert dict(read_csv(spark, str(tmp_path)).dtypes)["score"] == "string"
    assert dict(read_csv(spark, str(tmp_path), missing="NA").dtypes)["score"] == "int"

    schema = "name string, score double"
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema, "NA"), [("A", 1.0), ("B", None)]
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), schema).collect()
