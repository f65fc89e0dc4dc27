"""k-NN toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are represented as TF-IDF vectors over words and word prefixes. With the full vocabulary,
similarity would mostly reflect topic, so only terms associated with the toxic label get their own
dimension, plus one catch-all term that counts every word. A block-max index finds neighbours by
exact cosine similarity. Votes are weighted by inverse squared distance and calibrated to
probabilities by a logistic regression fitted on the examples' leave-one-out votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, desc, lit, ln

from wellpanel.llm import arrays, frames
from wellpanel.llm.block_max import BlockMaxIndex
from wellpanel.llm.texts import (
    PREFIX_BYTE_MASKS,
    TextBlock,
    iter_text_blocks,
    hash_words,
)
from wellpanel.runtime import checkpoint_with_metrics

_STEM_BYTES = (4, 5, 6, 7)
# Minimum likelihood-ratio statistic to select a term; very unlikely to be reached by chance.
_MIN_EVIDENCE = 19.5
# Minimum ratio of a term's frequency in toxic examples to its frequency in non-toxic ones.
_MIN_LIFT = 10
# Per-example count caps for a word, and for a term across all words that contain it. Many distinct
# words sharing a prefix are a stronger signal than one repeated word.
_MAX_COUNT_PER_WORD = 2
_MAX_COUNT_PER_TERM = 4
# Keeps an example at distance zero from having infinite weight.
_MIN_DISTANCE = 0.05

_SCORES_DDL = (
    "score double, evidence array<struct<doc_id long, toxic int, similarity double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: selected terms, example index and calibration coefficients."""

    term_hashes: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = -np.inf

    def predict(self, block: TextBlock) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's score and nearest examples; see :func:`score_toxicity`."""
        vectors = tf_idf(*count_terms(block, self.term_hashes), self.idf)
        neighbours = self.neighbours(*vectors, self.k)
        votes = np.array([self.vote(*nearest) for nearest in neighbours])
        rows, similarities = map(np.concatenate, zip(*neighbours))
        evidence = {
            "doc_id": self.example_ids[rows],
            "toxic": self.example_labels[rows].astype(np.int32),
            "similarity": similarities,
        }
        offsets = arrays.lengths_to_offsets(
            np.array([len(rows) for rows, _ in neighbours])
        )
        return {
            "score": _sigmoid(self.slope * votes + self.intercept),
            "evidence": arrays.to_list_array(
                offsets, pa.record_batch(evidence).to_struct_array()
            ),
        }

    def neighbours(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each vector's neighbour rows and cosine similarities, searching duplicates once."""
        cache = {}
        keys = _get_vector_keys(offsets, terms, weights)
        for key, start, stop in zip(keys, offsets, offsets[1:]):
            if key not in cache:
                cache[key] = self.index.search(
                    terms[start:stop], weights[start:stop], k
                )
        return [cache[key] for key in keys]

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the distance-weighted fraction of toxic neighbours, or 0 with no neighbours."""
        weights = (1 - similarities + _MIN_DISTANCE) ** -2
        return weights @ self.example_labels[rows] / weights.sum() if len(rows) else 0.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples_per_label: int = 5000,
    max_terms: int = 4096,
    k: int = 10,
) -> ToxicityModel:
    """Fit a model on at most ``examples_per_label`` documents per label (1 toxic, 0 non-toxic).

    Labels that are null or have no matching document are ignored. An id with both labels is treated
    as toxic, and an id with several texts uses the last in sort order. With no examples, every text
    scores 0. IDF weights are computed over all of ``docs``, and probabilities are calibrated to the
    class proportions in all of ``labels``.
    """
    doc_id = col(id_col).cast("long").alias("id")
    deduped_labels = (
        labels.select(
            doc_id, (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels, label_counts = frames.stratified_sample(
        deduped_labels, "id", examples_per_label
    )
    examples, n_examples = checkpoint_with_metrics(
        docs.select(doc_id, frames.sanitise_text(text_col).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text")),
        toxic=count_if(col("label") == 1),
        other=count_if(col("label") == 0),
    )
    term_hashes = _select_discriminative_terms(
        examples, n_examples["toxic"], n_examples["other"], max_terms
    )

    def count_block_terms(block: TextBlock) -> dict[str, pa.Array]:
        offsets, terms, counts = count_terms(block, term_hashes)
        return {
            "terms": arrays.to_list_array(offsets, terms),
            "counts": arrays.to_list_array(offsets, counts),
        }

    count_udf = frames.make_block_udf(
        count_block_terms, "terms array<long>, counts array<long>"
    )
    term_counts = (
        frames.with_struct_fields(examples, count_udf("text")).drop("text").toArrow()
    )
    idf = _compute_idf(
        docs.select(frames.sanitise_text(text_col).alias("text")), term_hashes
    )
    return _index_examples(term_counts, term_hashes, idf, label_counts, k)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and the nearest examples as ``evidence``.

    A text that is null or has no words has no neighbours and is scored as a vote of 0. Ties between
    examples are broken in an order that is fixed when the model is fitted.
    """
    shared_model = frames.share(docs.sparkSession, model)
    predict_udf = frames.make_block_udf(
        lambda block: shared_model.value.predict(block), _SCORES_DDL
    )
    return frames.with_struct_fields(docs, predict_udf(frames.sanitise_text(text_col)))


def count_terms(block: TextBlock, term_hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return CSR offsets, term indices and counts per text. The last term counts all words."""
    n_terms = len(term_hashes) + 1
    text_idx, term_groups = _extract_terms(block)
    flat_idx = [text_idx * n_terms + len(term_hashes)]
    prefilter = np.zeros(2**20, bool)
    prefilter[term_hashes % len(prefilter)] = True
    for word_idx, hashes in term_groups:
        candidates = np.flatnonzero(prefilter[hashes & len(prefilter) - 1])
        terms, found = arrays.search_sorted(term_hashes, hashes[candidates])
        flat_idx.append((text_idx[word_idx[candidates]] * n_terms + terms)[found])
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    return (
        np.searchsorted(flat_idx, np.arange(len(block) + 1) * n_terms),
        flat_idx % n_terms,
        counts,
    )


def tf_idf(
    offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert term counts to L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    weights = (1 + np.log(counts)) * idf[terms]
    text_idx = arrays.owners(offsets)
    return (
        offsets,
        terms,
        weights / np.sqrt(np.bincount(text_idx, weights**2))[text_idx],
    )


def _extract_terms(
    block: TextBlock,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's text index, and (word indices, hashes) for words and each prefix length."""
    block = block.lower()
    starts, ends = block.runs(block.is_in_word())
    term_groups = [
        (np.arange(len(starts)), hash_words(block.data, starts, ends).view(np.int64))
    ]
    prefixes = arrays.uint64_windows(block.data)[starts]
    for n_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(ends - starts > n_bytes)
        term_groups.append(
            (
                word_idx,
                arrays.mix64(prefixes[word_idx] & PREFIX_BYTE_MASKS[n_bytes]).view(
                    np.int64
                ),
            )
        )
    return arrays.owners(block.by_text(starts)), term_groups


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_other: int, max_terms: int
) -> np.ndarray:
    """Return sorted hashes of the terms most significantly overrepresented in toxic examples."""
    if not n_toxic or not n_other:
        return np.empty(0, np.int64)

    def g_test_component(count_col: str, n_examples: int) -> Column:
        expected = (col("toxic") + col("other")) * n_examples / (n_toxic + n_other)
        return coalesce(2 * col(count_col) * ln(col(count_col) / expected), lit(0))

    selected_terms = (
        examples.mapInArrow(_count_terms_by_label, "term long, toxic long, other long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(f"toxic / {n_toxic} >= {_MIN_LIFT} * other / {n_other}")
        .withColumn(
            "evidence",
            g_test_component("toxic", n_toxic) + g_test_component("other", n_other),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy())


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each term in toxic and non-toxic examples, capping repeats within an example."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for block in iter_text_blocks(batch["text"], 2**22):
            text_idx, term_groups = _extract_terms(block)
            _, word_ids = np.unique(term_groups[0][1], return_inverse=True)
            is_counted = _mask_first_n_occurrences(
                word_ids * len(block) + text_idx, _MAX_COUNT_PER_WORD
            )
            for word_idx, hashes in term_groups:
                terms, term_ids = np.unique(hashes, return_inverse=True)
                pairs = (term_ids * len(block) + text_idx[word_idx])[
                    is_counted[word_idx]
                ]
                term_idx, example_idx = np.divmod(
                    pairs[_mask_first_n_occurrences(pairs, _MAX_COUNT_PER_TERM)],
                    len(block),
                )
                counts = np.bincount(
                    2 * term_idx + labels[example_idx], minlength=2 * len(terms)
                )
                yield pa.record_batch(
                    {"term": terms, "toxic": counts[1::2], "other": counts[::2]}
                )
            labels = labels[len(block) :]


def _mask_first_n_occurrences(values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting ``n`` occurrences of each value, or all if there are fewer."""
    order = np.argsort(values)
    mask = np.ones(len(values), bool)
    mask[order[n:]] = values[order[n:]] != values[order[:-n]]
    return mask


def _compute_idf(texts: DataFrame, term_hashes: np.ndarray) -> np.ndarray:
    """Compute each term's inverse document frequency over all texts with at least one word."""
    terms = np.arange(len(term_hashes) + 1)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms), np.int64)
        for block in chain.from_iterable(
            iter_text_blocks(batch["text"]) for batch in batches
        ):
            doc_freqs += np.bincount(
                count_terms(block, term_hashes)[1], minlength=len(terms)
            )
        yield pa.record_batch({"term": terms, "n": doc_freqs})

    totals = (
        texts.mapInArrow(count_doc_freqs, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    doc_freqs = np.bincount(totals[0], totals[1], len(terms))
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))


def _index_examples(
    examples: pa.Table,
    term_hashes: np.ndarray,
    idf: np.ndarray,
    label_counts: dict[int, int],
    k: int,
) -> ToxicityModel:
    ids = examples["id"].to_numpy()
    labels = examples["label"].to_numpy()
    offsets, terms = arrays.from_list_array(examples["terms"])
    vectors = _, _, weights = tf_idf(
        offsets, terms, arrays.from_list_array(examples["counts"])[1], idf
    )

    # Sort examples by their highest-weighted terms, ordering duplicate vectors pseudo-randomly.
    ranked_terms = [
        terms[a:b][np.argsort(-weights[a:b])].tolist()
        for a, b in zip(offsets, offsets[1:])
    ]
    keys = list(
        zip(
            ranked_terms,
            _get_vector_keys(*vectors),
            arrays.mix64(ids.astype(np.uint64)).tolist(),
        )
    )
    order = sorted(range(len(ids)), key=keys.__getitem__)
    # Only the first k + 1 examples with the same vector can ever be nearest neighbours.
    indexed_rows = [
        row
        for i, row in enumerate(order)
        if i <= k or keys[order[i - k - 1]][1] != keys[row][1]
    ]
    indexed_rows = np.array(indexed_rows, np.int64)
    lengths = np.diff(offsets)[indexed_rows]
    entry_idx = arrays.concat_ranges(offsets[indexed_rows], lengths)
    index = BlockMaxIndex(
        arrays.lengths_to_offsets(lengths),
        terms[entry_idx],
        weights[entry_idx],
        len(idf),
    )
    model = ToxicityModel(
        term_hashes, idf, index, ids[indexed_rows], labels[indexed_rows], k
    )
    if not len(ids):
        return model

    votes = np.empty(len(ids))
    for example_idx, (rows, similarities) in enumerate(
        model.neighbours(*vectors, k + 1)
    ):
        neighbour_idx = np.flatnonzero(indexed_rows[rows] != example_idx)[:k]
        votes[example_idx] = model.vote(
            rows[neighbour_idx], similarities[neighbour_idx]
        )
    sample_weights = (
        np.array([label_counts[label] for label in labels])
        / np.bincount(labels)[labels]
    )
    slope, intercept = _fit_logistic(votes[order], labels[order], sample_weights[order])
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit slope and intercept by Platt scaling. Soft targets keep them finite on separable data."""
    n_toxic = np.sum(labels == 1)
    n_other = np.sum(labels == 0)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_other + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets))
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, gradient)[0]
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return coefficients


def _get_vector_keys(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> list[bytes]:
    """Serialise each vector to a key. Keys are equal if and only if the vectors are equal."""
    return arrays.to_binary_array(
        2 * offsets, np.column_stack([terms, weights]).ravel()
    ).tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
