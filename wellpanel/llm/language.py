"""Language identification with a string kernel and kernel ridge regression.

The kernel is the blended spectrum with presence bits: the number of distinct byte n-grams of 1 to
4 bytes that two lower-cased texts share, normalised so that self-similarity is 1. The regression
is fitted one-vs-rest in the span of a set of *landmark* texts (the Nystroem method). Tasks compute
partial sums of the normal equations, whose size depends only on the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from wellpanel.llm import arrays, frames
from wellpanel.llm.texts import TextBlock, iter_text_blocks
from wellpanel.runtime import checkpoint

UNDETERMINED = "und"

# N-grams are big-endian integers, so shifting the longest at a position gives the shorter ones.
_MAX_NGRAM_BYTES = 4
_NGRAM_BITS = 8 * _MAX_NGRAM_BYTES
# Increments every valid UTF-8 byte, reserving zero for padding past the end of the text.
_NONZERO_BYTE_TABLE = bytes(min(value + 1, 255) for value in range(256))
_FIT_TASKS = 8
_LANDMARK_BYTES = 2**14
_BLOCK_BYTES = 2**17
_DENSE_CELLS = 2**22


@dataclass(frozen=True)
class NgramMatrix:
    """A sparse matrix with one L2-normalised row per text and one column per n-gram."""

    rows: np.ndarray
    grams: np.ndarray
    row_values: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> NgramMatrix:
        """Build the matrix from the distinct n-grams of each full text."""
        block = block.lower()
        data = block.data.translate(_NONZERO_BYTE_TABLE)
        longest_ngrams = np.ndarray(
            len(data), ">u4", data + bytes(_MAX_NGRAM_BYTES), strides=(1,)
        )
        keys = arrays.owners(block.bounds) << _NGRAM_BITS | longest_ngrams
        for n_remaining in range(1, _MAX_NGRAM_BYTES):
            ends = block.bounds[1:][np.diff(block.bounds) >= n_remaining]
            keys[ends - n_remaining] &= -1 << 8 * (_MAX_NGRAM_BYTES - n_remaining)
        keys.sort()
        rows, ngrams = [], []
        for bits in range(_NGRAM_BITS, 0, -8):
            keys = keys.compress(arrays.changes(keys))
            unpadded_keys = keys[keys & 0xFF != 0]
            rows.append(unpadded_keys >> bits)
            ngrams.append(unpadded_keys & (1 << bits) - 1)
            keys >>= 8
        rows = np.concatenate(rows)
        ngrams = np.concatenate(ngrams)
        return cls(
            rows, ngrams, np.bincount(rows, minlength=len(block)).clip(min=1) ** -0.5
        )

    def times(self, vocabulary: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a matrix that has one row per n-gram of the sorted ``vocabulary``."""
        columns, in_vocabulary = arrays.search_sorted(vocabulary, self.grams)
        flat_indices = (self.rows * len(vocabulary) + columns)[in_vocabulary]
        product = np.empty((len(self.row_values), matrix.shape[1]))
        step = max(1, _DENSE_CELLS // max(1, len(vocabulary)))
        for start in range(0, len(product), step):
            presence = np.zeros(
                (min(step, len(product) - start), len(vocabulary)), matrix.dtype
            )
            chunk_idx = flat_indices - start * len(vocabulary)
            presence.ravel()[
                chunk_idx[(chunk_idx >= 0) & (chunk_idx < presence.size)]
            ] = 1
            product[start : start + step] = presence @ matrix
        return product * self.row_values[:, None]

    def transposed(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the dense transpose, one column per text. ``vocabulary`` must have all n-grams."""
        matrix = np.zeros((len(vocabulary), len(self.row_values)), np.float32)
        matrix[np.searchsorted(vocabulary, self.grams), self.rows] = self.row_values[
            self.rows
        ]
        return matrix


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with a weight for each landmark n-gram and language.

    A text's outputs are its kernel values against the landmarks times the regression coefficients.
    ``weights`` holds the landmark spectra premultiplied by those, so scoring is one matrix product.
    """

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, block: TextBlock) -> dict[str, np.ndarray]:
        """Return each text's most likely language and its score; see :func:`identify_language`."""
        outputs = NgramMatrix.of(block).times(self.vocabulary, self.weights)
        # Add a column for "undetermined" that ranks below every language.
        labels = np.array([*self.languages, UNDETERMINED], object)
        outputs = np.pad(outputs.round(9), [(0, 0), (0, 1)], constant_values=-np.inf)
        has_letter = pc.match_substring_regex(block.texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letter, outputs.argmax(axis=1), len(self.languages))
        clipped = outputs.clip(0, 1)
        scores = clipped[np.arange(len(block)), best] / clipped.sum(axis=1).clip(min=1)
        return {"lang_pred": labels[best], "score": scores}


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 1000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a classifier on at most ``texts_per_language`` distinct full texts per language.

    Rows with a null label, or whose text is null or has no letters, are ignored. If no rows
    remain, the model is empty. The landmarks are split evenly across the languages.
    """
    spark = labelled.sparkSession
    texts = labelled.select(
        col(label_col).cast("string").alias("label"),
        frames.sanitise_text(text_col).alias("text"),
    ).where(col("text").rlike(r"\p{L}"))
    sample, label_counts = frames.stratified_sample(texts, "text", texts_per_language)
    languages = sorted(label_counts)
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0)))
    sample = checkpoint(sample.repartition(_FIT_TASKS))

    landmark_rows = _landmarks(sample, max(1, n_landmarks // len(languages)))
    landmarks = NgramMatrix.of(TextBlock(landmark_rows["text"].combine_chunks()))
    vocabulary = np.unique(landmarks.grams)
    broadcast_landmarks = frames.share(spark, (landmarks, vocabulary))

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectra, ngrams = broadcast_landmarks.value
        basis = spectra.transposed(ngrams)
        for batch in batches:
            blocks = iter_text_blocks(batch["text"])
            kernels = np.vstack(
                [NgramMatrix.of(block).times(ngrams, basis) for block in blocks]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages))
            ]
            yield pa.record_batch(
                {"sums": [(kernels.T @ np.hstack([kernels, targets])).tobytes()]}
            )

    partial_sums = sample.mapInArrow(sum_normal_equations, "sums binary").collect()
    n = len(landmark_rows)
    sums = sum(np.frombuffer(row.sums).reshape(n, -1) for row in partial_sums)
    basis = landmarks.transposed(vocabulary)
    penalty = ridge * landmarks.times(vocabulary, basis)
    coefficients = np.linalg.lstsq(sums[:, :n] + penalty, sums[:, n:], rcond=1e-10)[0]
    weights = basis @ coefficients.astype(np.float32)
    return LanguageModel(languages, vocabulary, weights.astype(np.float64))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, computed from the full text.

    The score is the language's regression output, scaled down when other languages also score
    highly; text in an unknown script scores near 0. Ties are broken alphabetically. A text that is
    null or has no letters gets ``und`` and 0, as does any text if the model is empty.
    """
    broadcast_model = frames.share(docs.sparkSession, model)
    predict_udf = frames.make_block_udf(
        lambda block: broadcast_model.value.predict(block),
        "lang_pred string, score double",
        _BLOCK_BYTES,
    )
    return frames.with_struct_fields(docs, predict_udf(frames.sanitise_text(text_col)))


def _landmarks(sample: DataFrame, per_language: int) -> pa.Table:
    """Select the first sampled texts per language, ranking long ones last to limit model size."""
    is_long = (octet_length("text") > _LANDMARK_BYTES).alias("is_long")
    candidates = sample.select("label", is_long, "lot").toArrow().to_pandas()
    selected = (
        candidates.sort_values(["is_long", "lot"]).groupby("label").head(per_language)
    )
    return sample.where(col("lot").isin(selected.lot.tolist())).toArrow().sort_by("lot")
