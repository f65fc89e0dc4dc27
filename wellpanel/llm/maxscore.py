"""Exact top-k search over sparse integer vectors with MaxScore (Turtle and Flood, 1995).

Rows are hash-partitioned into shards and queries into blocks. Each block is searched against each
shard's inverted index in one task of bounded size, and the per-shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64

from wellpanel.llm import arrays
from wellpanel.llm.vectors import get_top_k_hits, filter_finite_vectors
from wellpanel.runtime import checkpoint_with_count

_LONG = np.iinfo(np.int64)
_SEEDS_PER_HIT = 8
_MIN_BLOCK_QUERIES = 64


def quantise(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """Quantise dense vectors to ``terms`` and ``weights``; term ``i`` gets ``floor(scale * x[i])``.

    Null ids, null vectors and vectors with a null or non-finite component are dropped, and rows
    are deduplicated by id. Weights are clamped to the range of a long.
    """
    clamped_expr = f"least(greatest({scale} * double(x), {_LONG.min}D), {_LONG.max}D)"
    return filter_finite_vectors(df, id_col, vector_col).select(
        col("id").alias(id_col),
        expr("transform(vector, (x, i) -> i)").alias("terms"),
        expr(f"transform(vector, x -> floor({clamped_expr}))").alias("weights"),
    )


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    shard_rows: int = 32768,
    block_queries: int = 32768,
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query, breaking ties by smaller id.

    Both inputs must have one row per id, with distinct integer ``terms`` and an equal number of
    integer ``weights``, which may be negative; see :func:`quantise`. Rows with a null in any of
    these columns are ignored. Returns ``query_id``, a 1-based ``rank``, the row's id as ``id_col``,
    and ``score``. A query never matches the row with its own id. Rows that share no term with it
    score 0 and remain eligible. Scores are clamped to the range of a long.
    """
    columns = [col(id_col).cast("long").alias("id"), "terms", "weights"]
    corpus, n_rows = checkpoint_with_count(corpus.select(*columns).dropna())
    queries, n_queries = checkpoint_with_count(queries.select(*columns).dropna())
    n_shards = max(1, math.ceil(n_rows / shard_rows))
    n_parallel_blocks = math.ceil(
        corpus.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_blocks = max(
        1,
        math.ceil(n_queries / block_queries),
        min(n_parallel_blocks, n_queries // _MIN_BLOCK_QUERIES),
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        return (
            df.withColumn(bucket_col, pmod(xxhash64("id"), lit(n_buckets)))
            .withColumn(replica_col, explode(expr(f"sequence(0L, {n_replicas - 1}L)")))
            .repartition(n_shards * n_blocks, "shard", "block")
            .groupBy("shard", "block")
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        index = InvertedIndex(shard)
        offsets, terms = arrays.from_list_array(block["terms"])
        weights = arrays.from_list_array(block["weights"])[1].astype(np.int64)
        hits = [np.empty((3, 0), np.int64)]
        for query_id, start, stop in zip(block["id"].to_numpy(), offsets, offsets[1:]):
            ids, scores = index.search(
                terms[start:stop], weights[start:stop], k, query_id
            )
            hits.append(np.array([np.full(len(ids), query_id), ids, scores]))
        return pa.table([*np.hstack(hits)], ["query_id", "id", "score"])

    hits = (
        partition_and_replicate(corpus, "shard", n_shards, "block", n_blocks)
        .cogroup(partition_and_replicate(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(search_shard, "query_id long, id long, score long")
    )
    return get_top_k_hits(hits, k).select(
        "query_id", "rank", col("id").alias(id_col), "score"
    )


class _Postings:
    """Posting list for one term: row indices in ascending order, with their weights.

    A term that occurs in most rows is stored as a dense array, so probing needs no binary search.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        self.is_full = 2 * len(rows) > n_rows
        self.rows, self.weights = rows, weights
        if self.is_full:
            self.rows = slice(None)
            self.weights = np.zeros(n_rows, np.int64)
            self.weights[rows] = weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of the given rows, or 0 where it is absent."""
        if self.is_full:
            return self.weights[rows]
        indices, found = arrays.search_sorted(self.rows, rows)
        return self.weights.take(indices, mode="clip") * found


class InvertedIndex:
    """Posting lists and per-term weight bounds for a table of ``id``, ``terms`` and ``weights``."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        self.ids = table["id"].to_numpy()
        row_offsets, terms = arrays.from_list_array(table["terms"])
        order = np.argsort(terms, kind="stable")
        rows = arrays.owners(row_offsets)[order]
        weights = arrays.from_list_array(table["weights"])[1][order].astype(
            np.int64, copy=False
        )
        term_offsets = arrays.run_offsets(terms[order])
        self.terms = terms[order[term_offsets[:-1]]]
        self.lowest = np.minimum.reduceat(weights, term_offsets[:-1]).clip(max=0)
        self.highest = np.maximum.reduceat(weights, term_offsets[:-1]).clip(min=0)
        self.postings = [
            _Postings(rows[start:stop], weights[start:stop], len(table))
            for start, stop in zip(term_offsets, term_offsets[1:])
        ]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows other than ``exclude_id``.

        Terms are processed in descending order of score upper bound. Those whose bounds sum to less
        than the threshold are non-essential, since no row can reach the top ``k`` on them alone.
        Only the essential posting lists are traversed; the others are probed for a row as long as
        it can still reach the threshold.
        """
        postings, query_weights, remaining_bounds = self._by_falling_bound(
            terms, weights
        )
        partial_scores = np.zeros(len(self.ids), query_weights.dtype)
        candidates = np.flatnonzero(self.ids != exclude_id)

        def traverse(term_indices: range) -> None:
            for i in term_indices:
                partial_scores[postings[i].rows] += (
                    query_weights[i : i + 1] * postings[i].weights
                )

        def probe(
            rows: np.ndarray, first_term: int, threshold: float
        ) -> tuple[np.ndarray, np.ndarray]:
            scores = partial_scores[rows]
            for i in range(first_term, len(postings)):
                viable = np.flatnonzero(scores >= threshold - remaining_bounds[i])
                rows = rows[viable]
                scores = scores[viable] + query_weights[i : i + 1] * postings[i].probe(
                    rows
                )
            return rows, scores

        # Seed the threshold by fully scoring the rows that rank best on the highest-bound terms.
        n_leading, n_seeds, threshold = (
            -(-len(postings) // 4),
            _SEEDS_PER_HIT * k,
            -math.inf,
        )
        traverse(range(n_leading))
        if len(candidates) > n_seeds:
            seeds = candidates[
                np.argpartition(partial_scores[candidates], -n_seeds)[-n_seeds:]
            ]
            threshold = np.sort(probe(seeds, n_leading, -math.inf)[1])[-k]
        n_essential = max(
            n_leading, np.count_nonzero(remaining_bounds[:-1] >= threshold)
        )
        traverse(range(n_leading, n_essential))
        rows, scores = probe(candidates, n_essential, threshold)
        rows, scores = rows[scores >= threshold], scores[scores >= threshold]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_indices]], scores[top_indices].clip(
            _LONG.min, _LONG.max
        ).astype(np.int64)

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list[_Postings], np.ndarray, np.ndarray]:
        """Return a query's postings, weights and upper-bound suffix sums, by descending bound."""
        indices, found = arrays.search_sorted(self.terms, terms)
        indices, query_weights = (
            indices[found & (weights != 0)],
            weights[found & (weights != 0)],
        )
        weight_ranges = self.highest[indices].astype(float) - self.lowest[indices]
        if np.abs(query_weights.astype(float)) @ weight_ranges > _LONG.max / 4:
            query_weights = query_weights.astype(object)
        upper_bounds = np.maximum(
            query_weights * self.highest[indices], query_weights * self.lowest[indices]
        )
        order = np.argsort(-upper_bounds, kind="stable")
        remaining_bounds = np.append(np.cumsum(upper_bounds[order][::-1])[::-1], 0)
        return (
            [self.postings[i] for i in indices[order]],
            query_weights[order],
            remaining_bounds,
        )
