"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellpanel.llm.texts import TextBlock

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 456",
    "x",
    "é",
    "\x00\x00",
    "日本語 😀",
    "a b",
    "a b",
    None,
]

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "digest",
    "id",
    "node",
    "size",
    "tokens",
    "start",
    "label",
    "count",
    "lot",
    "a.b",
)


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnoprstué"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def make_tokenizer_edge_cases(rng: random.Random) -> list[str]:
    """Generate texts mixing whitespace, punctuation, Unicode, contractions and special tokens."""
    parts = [
        *"  \n\n\t\r.,'!a1éÉ×\x00\x1c\x85\xa0\u0301\u2003\u3000İΣ日😀",
        "the",
        "'s",
        "'ll",
        "42",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    langs: Sequence[str | None] | None = None,
) -> DataFrame:
    ids, langs = ids or range(len(texts)), langs or [None] * len(texts)
    rows = [
        (i, t, lang, "web", t and len(t) or None)
        for i, t, lang in zip(ids, texts, langs)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def make_text_block(texts: Sequence[str | None]) -> TextBlock:
    return TextBlock(pa.array(texts, pa.string()))


def load_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).fetchall()
