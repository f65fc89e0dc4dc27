"""BPE encoding and decoding of a corpus using a precomputed lexicon of frequent words.

Spark counts words across the corpus. The most frequent words and their token ids are compiled
into a :mod:`~wellpanel.llm.transducer`, which each executor memory-maps. Words missing from the
lexicon fall back to exact BPE merging, so token ids never depend on the lexicon's contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    length,
)

from wellpanel.llm import arrays, frames
from wellpanel.llm.merges import ByteVocabulary
from wellpanel.llm.stretches import PreTokenizedBlock
from wellpanel.llm.texts import TextBlock, iter_text_blocks
from wellpanel.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from wellpanel.runtime import checkpoint, make_scratch_path
from wellpanel.sources.files import write_bytes

_BLOCK_BYTES = 2**22


class LexiconTokenizer:
    """BPE tokenizer whose ids match the ``tokenizers`` library with no special tokens added.

    ``lexicon_path`` is a file on shared storage written by :meth:`compile` for this vocabulary.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: ByteVocabulary, lexicon_path: str
    ):
        self.lexicon_path = lexicon_path
        self._vocabulary = frames.share(spark, vocabulary)
        spark.sparkContext.addFile(lexicon_path)

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        text_col: str = "text",
        n_words: int = 50_000,
        lexicon_path: str | None = None,
    ) -> LexiconTokenizer:
        """Compile a lexicon of the ``n_words`` most frequent words in ``docs``.

        Ties are broken lexicographically. The lexicon is written to ``lexicon_path``, which
        defaults to a new file in the shared scratch directory.
        """
        spark = docs.sparkSession
        vocabulary = ByteVocabulary(tokenizer_path)
        with frames.shuffle_cleanup(spark):
            words = _most_frequent_words(
                word_counts(docs, vocabulary, text_col), n_words
            )
        lexicon = dict(
            zip(words.tolist(), arrays.to_list_array(*vocabulary.merge(words)).tolist())
        )
        lexicon_path = lexicon_path or make_scratch_path(spark, "lexicon")
        write_bytes(spark, lexicon_path, compile_transducer(lexicon))
        return cls(spark, vocabulary, lexicon_path)

    def encode(
        self, docs: DataFrame, text_col: str = "text", and_decode: bool = False
    ) -> DataFrame:
        """Add an ``ids`` column of untruncated token ids; null or empty text gives an empty array.

        If ``and_decode`` is set, also add the output of :meth:`decode` in the same pass.
        """
        vocabulary = self._vocabulary
        file_name = PurePosixPath(self.lexicon_path).name

        def encode_block(block: TextBlock) -> dict[str, pa.Array]:
            encoded = _encode(
                block, vocabulary.value, Transducer(SparkFiles.get(file_name))
            )
            decoded = (
                {"decoded": vocabulary.value.decode(*encoded)} if and_decode else {}
            )
            return {"ids": arrays.to_list_array(*encoded), **decoded}

        schema = "ids array<int>, decoded string" if and_decode else "ids array<int>"
        encode_udf = frames.make_block_udf(encode_block, schema, _BLOCK_BYTES)
        return frames.with_struct_fields(
            docs, encode_udf(frames.sanitise_text(text_col))
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode token ids into a ``decoded`` text column, including special tokens.

        A null array decodes to an empty string. Null and unknown ids are skipped, and invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(*arrays.from_list_array(id_lists))

        ids = coalesce(array_compact(ids_col), array())
        return df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids))


def word_counts(
    docs: DataFrame, vocabulary: ByteVocabulary, text_col: str = "text"
) -> DataFrame:
    """Pre-tokenize the texts and return each distinct ``word`` (as bytes) with its ``count``."""
    broadcast_vocab = frames.share(docs.sparkSession, vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_counts = pa.concat_tables(
                pa.table({"stretch": block.distinct, "n": np.bincount(block.sequence)})
                for block in map(
                    PreTokenizedBlock, iter_text_blocks(batch["text"], _BLOCK_BYTES)
                )
            )
            encoded_spans = pc.dictionary_encode(
                span_counts["stretch"].combine_chunks()
            )
            counts = np.bincount(encoded_spans.indices, span_counts["n"]).astype(
                np.int64
            )
            span_offsets, words = broadcast_vocab.value.split(encoded_spans.dictionary)
            yield pa.record_batch(
                {"word": words, "n": np.repeat(counts, np.diff(span_offsets))}
            )

    return (
        docs.select(frames.sanitise_text(text_col).alias("text"))
        .mapInArrow(count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )


def _most_frequent_words(counts: DataFrame, n_words: int) -> pa.Array:
    """Return the top ``n_words`` words, filtering by a count threshold to limit task output."""
    counts = checkpoint(counts.filter(length("word") <= MAX_WORD_BYTES))
    histogram = (
        counts.groupBy("count").agg(count("*")).orderBy(desc("count")).take(n_words)
    )
    cumulative_words = np.cumsum([bucket_size for _, bucket_size in histogram])
    min_count = next(
        (row[0] for row, n in zip(histogram, cumulative_words) if n >= n_words), 0
    )
    frequent_df = counts.filter(col("count") >= min_count).orderBy(
        desc("count"), "word"
    )
    return frequent_df.limit(n_words).toArrow()["word"].combine_chunks()


def _encode(
    block: TextBlock, vocabulary: ByteVocabulary, lexicon: Transducer
) -> tuple[np.ndarray, np.ndarray]:
    pretokenized = PreTokenizedBlock(block)
    span_offsets, words = vocabulary.split(pretokenized.distinct)
    n_ids, lexicon_ids = lexicon.look_up(*arrays.from_binary_array(words, np.uint8))
    is_miss = n_ids == 0
    merged_offsets, merged_ids = vocabulary.merge(words.filter(is_miss))
    n_ids[is_miss] = np.diff(merged_offsets)
    is_merged = np.repeat(is_miss, n_ids)
    ids = np.empty(len(is_merged), np.int32)
    ids[is_merged], ids[~is_merged] = merged_ids, lexicon_ids
    return pretokenized.spell_out(arrays.lengths_to_offsets(n_ids)[span_offsets], ids)
