"""Test column name normalisation, type casting and schema validation."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from wellpanel.columns import HISTORY_RENAMES
from wellpanel.functions.text import normalise_name, normalised_name
from wellpanel.operators.harmonise import (
    SchemaError,
    conform_to_schema,
    normalise_columns,
    union_sources,
)
from wellpanel.runtime import settings

NAMES = {
    " Ladder score ": "ladder_score",
    "Logged  GDP (p.c.)": "logged__gdp_(p.c.)",
    "\tÎLE INDEX": "\tîle_index",
    "": "",
}


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_name_normalisation_matches_in_python_and_spark(spark):
    assert {raw: normalise_name(raw) for raw in NAMES} == NAMES
    names_df = spark.createDataFrame([(raw,) for raw in NAMES], "raw string")
    assert_same_rows(names_df.select("raw", normalised_name(col("raw"))), NAMES.items())


@given(st.text())
def test_normalise_name_is_idempotent(name):
    assert normalise_name(normalise_name(name)) == normalise_name(name)


@pytest.mark.parametrize("names", [("A b", "a_b"), ("Life Ladder", "Ladder score")])
def test_name_collision_error_reports_both_columns(spark, names):
    df = spark.range(1).select("id", "id").toDF(*names)
    with pytest.raises(SchemaError, match=f"'{names[0]}' and '{names[1]}'"):
        normalise_columns(df, HISTORY_RENAMES)


def test_sources_with_different_schemas_are_unioned_by_name(spark, any_ansi_mode):
    schema = {"name": "string", "year": "bigint", "ladder_score": "double"}
    snapshot = spark.createDataFrame(
        [(5, " A ", "x")] * 2, ["Ladder score", "NAME", "No. of notes"]
    )
    history = spark.createDataFrame(
        [("B", "2019", "6.5"), (None, None, None)], ["name", "year", "Life Ladder"]
    )
    panel = union_sources(
        conform_to_schema(snapshot, schema, constants={"year": 2021}),
        conform_to_schema(history, schema, HISTORY_RENAMES),
    )
    assert panel.dtypes == list(schema.items())
    assert_same_rows(
        panel, [(" A ", 2021, 5.0)] * 2 + [("B", 2019, 6.5), (None, None, None)]
    )


@pytest.mark.parametrize(
    ("value", "kind"),
    [
        *(
            (text, "double")
            for text in ("NA", "NaN", "7d", "5f", "0x1p3", "inf", "Infinity")
        ),
        ("1e999", "double"),
        ("2019f", "bigint"),
        ("2019/20", "bigint"),
        (2019.5, "bigint"),
    ],
)
def test_invalid_numeric_value_fails_job(spark, any_ansi_mode, value, kind):
    df = spark.createDataFrame([(value,)], ["figure"])
    with pytest.raises(PySparkException, match=f"'figure' must be {kind}: {value}"):
        conform_to_schema(df, {"figure": kind}).collect()


def test_parses_decimal_and_scientific_notation(spark, any_ansi_mode):
    df = spark.createDataFrame([("1.0E-4",), (" -7 ",), ("+.5",), ("6.",)], ["figure"])
    assert_same_rows(
        conform_to_schema(df, {"figure": "double"}), [(1e-4,), (-7.0,), (0.5,), (6.0,)]
    )


def test_missing_columns_and_incompatible_types_fail_fast(spark):
    df = spark.range(1).select(lit(True).alias("year"))
    with pytest.raises(SchemaError, match="Missing columns .'name'."):
        conform_to_schema(df, {"name": "string"})
    with pytest.raises(SchemaError, match="is boolean, not bigint"):
        conform_to_schema(df, {"year": "bigint"})
