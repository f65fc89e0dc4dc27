"""Predefined jobs that apply each corpus operator to a full table in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``doc_id`` and ``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``. Where an operator returns
long texts or id lists, its job reports their digests, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from wellpanel.llm import maxscore, packing, pii
from wellpanel.llm.bpe import LexiconTokenizer
from wellpanel.llm.frames import repartition_small_input, sanitise_text
from wellpanel.llm.jaccard import similarity_groups
from wellpanel.llm.language import fit_language_model, identify_language
from wellpanel.llm.pii_patterns import PATTERN_KINDS
from wellpanel.llm.prefix_forest import nearest_neighbours
from wellpanel.llm.repeats import remove_repeats
from wellpanel.llm.stretches import get_tokenizer_path
from wellpanel.llm.toxicity import fit_toxicity_model, score_toxicity
from wellpanel.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3
MIN_PASSAGE_WORDS = 51


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 25% of documents, chosen by id hash, that are held out from classifier training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split's ``lang``."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quantised_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 matches for every 50th vector, after quantising to steps of 1/256."""
    vectors = maxscore.quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    return maxscore.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer = LexiconTokenizer.compile(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return tokenizer.encode(docs, and_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence, using a model fitted on the training split."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks for 4096-token sequences, each with a checksum of its ids."""
    chunks = packing.tokenize_and_split(
        docs, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack(token_pieces(read_documents(spark, data_dir)).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    groups = similarity_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, and all detected spans."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    docs = read_documents(spark, data_dir)
    return pii.find_personal_data(docs, pii.fit_tagger_to_corpus(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing repeated passages of at least 400 bytes.

    A passage of over 50 words is often under 400 bytes, and is then kept. ``n_repeated_passages``
    counts the spans of a document that such passages cover, regardless of their length in bytes.
    """
    docs = read_documents(spark, data_dir)
    n_bytes = octet_length(sanitise_text("text")).cast("long")
    return remove_repeats(docs, min_bytes=400, report_words=MIN_PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        size("word_repeats").cast("long").alias("n_repeated_passages"),
    )
