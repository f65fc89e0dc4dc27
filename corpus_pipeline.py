"""Turn raw documents into packed training sequences in five :mod:`wellpanel.llm` stages.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves the input columns and recomputes ``n_chars`` if it modifies the text.
All stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from wellpanel.functions.text import quoted
from wellpanel.llm import frames, jobs, packing, pii
from wellpanel.llm.jaccard import drop_near_duplicates
from wellpanel.llm.language import UNDETERMINED, fit_language_model, identify_language
from wellpanel.llm.repeats import remove_repeats
from wellpanel.runtime import SESSION_SETTINGS, make_scratch_path
from wellpanel.sources.files import child_path
from wellpanel.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is recognised by a model trained on the ``lang`` labels.

    Texts that are null or contain no letters are dropped. A document's own ``lang`` may be null.
    If no document is labelled, there is no training data, so every text with a letter is kept.
    """
    docs = frames.repartition_small_input(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        identify_language(_nest_metadata(docs), model)
        .filter(is_known)
        .select(_unnest_metadata(docs))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 51 words or 400 bytes; drop documents left blank."""
    has_no_repeats = size("repeats") == 0
    deduped_df = remove_repeats(_nest_metadata(docs), min_words=jobs.MIN_PASSAGE_WORDS)
    deduped_df = deduped_df.filter(has_no_repeats | col("kept_text").rlike(r"\S"))
    text = when(has_no_repeats, col("text")).otherwise(col("kept_text"))
    return _recompute_n_chars(
        deduped_df.withColumn("text", text).select(_unnest_metadata(docs))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a type placeholder such as ``[EMAIL]``. No documents are dropped."""
    return _recompute_n_chars(
        pii.mask_personal_data(docs, pii.fit_tagger_to_corpus(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    return packing.pack(jobs.token_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written under ``output_root`` (by default a new directory in the shared
    scratch location) and read back for the next stage. Existing output is never overwritten.
    """
    output_root = output_root or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with frames.shuffle_cleanup(spark):
            result.write.parquet(child_path(output_root, name))
        docs = spark.read.parquet(child_path(output_root, name))
    return docs


def main() -> None:
    """Prepare the documents of a data folder for training."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder of input tables"
    )
    parser.add_argument(
        "--out", required=True, metavar="PATH", help="root for the stages' results"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    run(spark, args.data, args.out)


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    metadata_cols = [docs[quoted(name)] for name in docs.columns if name != "text"]
    return docs.select("text", struct(*metadata_cols).alias("others"))


def _unnest_metadata(docs: DataFrame) -> list[Column]:
    """Return the column expressions that reverse :func:`_nest_metadata`."""
    metadata = col("others")
    return [
        col(name) if name == "text" else metadata[name].alias(name)
        for name in docs.columns
    ]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


if __name__ == "__main__":
    main()
