"""Approximate maximum inner product search with an LSH forest (Bawa et al., 2005).

Each tree hashes every vector to a signature of hyperplane bits and is stored as a sorted array of
signatures. The array is split into *leaves* of similar size, which Spark distributes across tasks.

1. In each tree, a query descends to its longest matching prefix and counts the rows matching each
   prefix along the way. This step does not shuffle any vectors.
2. The query ascends all trees synchronously until the total candidate count is large enough.
3. Only the leaves under those prefixes are searched, and their candidates are scored exactly.

The required candidate count is calibrated by answering a few pilot queries by brute force. It is
the smallest count at which the forest reaches the target recall on those queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, size, xxhash64

from wellpanel.llm import arrays, frames
from wellpanel.llm.vectors import (
    get_top_k_hits,
    get_top_k_indices,
    filter_finite_vectors,
)
from wellpanel.runtime import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Signatures are salted with trailing bits from the row id to spread duplicate vectors across
# leaves. A full signature is exactly representable as a double.
_PLANE_BITS = 32
_ID_BITS = 20
_STRING_BITS = _PLANE_BITS + _ID_BITS
_SCORES_PER_BATCH = 2**20
_SMALL_PASS_VECTORS = 2**17

_HITS_SCHEMA = "query_id long, id long, score double"

_Batches = Iterator[pa.RecordBatch]
_LeafFunction = Callable[[int, pa.RecordBatch, _Batches], _Batches]


def nearest_neighbours(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.95,
    n_trees: int = 24,
    trees_per_pass: int = 4,
    leaf_rows: int = 8192,
    sample_rows: int = 16384,
    pilot_queries: int = 200,
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by inner product, breaking ties by smaller id.

    Returns ``query_id``, a 1-based ``rank``, the row's id as ``id_col``, and the exact ``score`` in
    double precision. A query never matches the row with its own id, and gets ``k`` rows if that
    many exist. Null or zero vectors, vectors with a null or non-finite component, and null ids are
    excluded. Duplicate ids count once, and shorter vectors are zero-padded.

    Every row is indexed. Leaf boundaries are estimated from ``sample_rows`` vectors, and
    ``pilot_queries`` queries calibrate the search to ``recall``. The vectors are shuffled once per
    tree, ``trees_per_pass`` trees at a time, or more for small inputs.
    """
    spark = corpus_df.sparkSession
    with frames.shuffle_cleanup(spark):
        corpus_df, corpus_stats = _checkpoint_valid_vectors(
            corpus_df, id_col, vector_col
        )
        queries_df, query_stats = _checkpoint_valid_vectors(
            queries_df, id_col, vector_col
        )
        top_k_df = spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int")
        if corpus_stats["n"] and query_stats["n"]:
            planes = _random_hyperplanes(
                n_trees, max(corpus_stats["width"], query_stats["width"])
            )
            forest = _Forest(
                planes,
                corpus_stats["norm"],
                corpus_stats["n"],
                -(-corpus_stats["n"] // leaf_rows),
            )
            forest = forest.fitted(
                _sample_vectors(corpus_df, corpus_stats["n"], sample_rows)
            )
            shared = frames.share(spark, forest)
            query_counts_df = checkpoint(
                queries_df.join(
                    _count_prefix_matches(corpus_df, queries_df, shared), "id"
                )
            )
            pilots = _sample_vectors(query_counts_df, query_stats["n"], pilot_queries)
            min_candidates = _estimate_candidate_count(
                corpus_df, pilots, shared, k, recall
            )
            depth_expr = f"greatest(size(filter(counts, n -> n >= {min_candidates})) - 1, 0) AS depth"
            query_depths_df = query_counts_df.selectExpr("id", "vector", depth_expr)
            trees_per_pass = max(
                trees_per_pass, _SMALL_PASS_VECTORS // corpus_stats["n"]
            )
            for first_tree in range(0, n_trees, trees_per_pass):
                trees = range(first_tree, min(first_tree + trees_per_pass, n_trees))
                hits_df = _search_leaves(corpus_df, query_depths_df, shared, trees, k)
                hits_df = (
                    hits_df.union(top_k_df.drop("rank")) if first_tree else hits_df
                )
                top_k_df = checkpoint(
                    get_top_k_hits(hits_df.repartition("query_id").distinct(), k)
                )
    return top_k_df.select("query_id", "rank", col("id").alias(id_col), "score")


@dataclass(frozen=True)
class _Forest:
    """The hash functions of all trees, and a sorted sample of each tree's signatures."""

    planes: np.ndarray
    largest_norm: float
    n_rows: int
    n_leaves: int
    sample: np.ndarray | None = None

    def fitted(self, rows: pa.Table) -> _Forest:
        """Return a copy of this forest with the sorted signatures of ``rows`` as its sample."""
        return replace(
            self, sample=np.sort([*self.strings(rows, range(len(self.planes)))])
        )

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the vectors as rows of a zero-padded float64 matrix."""
        bounds, values = arrays.from_list_array(rows["vector"])
        matrix = np.zeros((len(rows), self.planes.shape[1] - 1))
        matrix[np.arange(matrix.shape[1]) < np.diff(bounds)[:, None]] = values
        return matrix

    def strings(
        self, rows: pa.Table | pa.RecordBatch, trees: range, as_queries: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield the rows' signatures (bit strings) for each tree.

        Indexed vectors are augmented with one component that equalizes their norms. A larger inner
        product then means a smaller angle, as hyperplane LSH requires (Neyshabur and Srebro, 2015).
        """
        scaled = self.matrix(rows) / self.largest_norm
        residual = (
            np.zeros(len(rows))
            if as_queries
            else np.maximum(1 - (scaled**2).sum(axis=1), 0)
        )
        augmented = np.column_stack([scaled, np.sqrt(residual)])
        id_hashes = arrays.mix64(rows["id"].to_numpy().astype(np.uint64))
        bit_values = 2.0 ** np.arange(_STRING_BITS - 1, _ID_BITS - 1, -1)
        for tree in trees:
            plane_bits = ((augmented @ self.planes[tree] > 0) @ bit_values).astype(
                np.int64
            )
            yield plane_bits | (
                arrays.mix64(id_hashes + np.uint64(tree)) >> (64 - _ID_BITS)
            ).astype(np.int64)

    def share_before(self, tree: int, signatures: np.ndarray) -> np.ndarray:
        """Estimate the fraction of a tree's signatures that sort before each given signature."""
        quantiles = np.concatenate([[-1], self.sample[tree], [2**_STRING_BITS]])
        return np.interp(signatures, quantiles, np.linspace(0, 1, len(quantiles)))

    def leaves(self, tree: int, signatures: np.ndarray) -> np.ndarray:
        """Return the leaf id for each signature. Leaf ids are unique across trees."""
        local_leaf = (self.share_before(tree, signatures) * self.n_leaves).astype(
            np.int64
        )
        return tree * self.n_leaves + np.minimum(local_leaf, self.n_leaves - 1)


def _checkpoint_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, dict]:
    return checkpoint_with_metrics(
        filter_finite_vectors(df, id_col, vector_col).filter(
            "exists(vector, x -> x != 0)"
        ),
        n=count("*"),
        width=F.max(size("vector")),
        norm=expr("max(aggregate(vector, 0D, (norm, x) -> hypot(norm, x)))"),
    )


def _sample_vectors(df: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows by id hash, prefiltering to about twice that many."""
    bucket = pmod(xxhash64("id"), lit(n_rows))
    return (
        df.filter(bucket < 2 * sample_size + 20)
        .orderBy(bucket, "id")
        .limit(sample_size)
        .toArrow()
    )


def _random_hyperplanes(n_trees: int, width: int) -> np.ndarray:
    """Generate random hyperplanes for each tree, orthogonal as far as the dimension allows."""
    shape = (n_trees, max(width + 1, _PLANE_BITS), _PLANE_BITS)
    return np.linalg.qr(np.random.default_rng(0).standard_normal(shape)).Q[
        :, : width + 1
    ]


def _prefix_range(
    signatures: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of the range sharing each signature's first ``depth`` bits."""
    suffix_mask = (1 << (_STRING_BITS - depth.astype(np.int64))) - 1
    return signatures & ~suffix_mask, signatures | suffix_mask


def _assign_leaves(
    df: DataFrame,
    shared: Broadcast,
    trees: range,
    passthrough_cols: list[str],
    as_queries: bool = False,
) -> DataFrame:
    """Emit each row once per tree with its ``leaf``, signature (``string``) and ``passthrough_cols``.

    If ``depth`` is passed through, rows are replicated to every leaf under that length of prefix.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest: _Forest = shared.value
        for batch in batches:
            depth = (
                batch["depth"].to_numpy()
                if "depth" in passthrough_cols
                else np.array(_STRING_BITS)
            )
            for tree, signatures in zip(
                trees, forest.strings(batch, trees, as_queries)
            ):
                first, last = (
                    forest.leaves(tree, bound)
                    for bound in _prefix_range(signatures, depth)
                )
                row_idx = arrays.owners(arrays.lengths_to_offsets(last - first + 1))
                leaf_cols = {
                    "leaf": arrays.concat_ranges(first, last - first + 1),
                    "string": signatures[row_idx],
                }
                yield pa.record_batch(
                    leaf_cols
                    | {name: batch[name].take(row_idx) for name in passthrough_cols}
                )

    fields = [
        f"{name} {df.schema[name].dataType.simpleString()}" for name in passthrough_cols
    ]
    return df.mapInArrow(
        assign_batches, ", ".join(["leaf long", "string long", *fields])
    )


def _cogroup_by_leaf(
    corpus_df: DataFrame, queries_df: DataFrame, leaf_fn: _LeafFunction, schema: str
) -> DataFrame:
    """Call ``leaf_fn`` with each queried leaf, its rows sorted by signature, and its query batches.

    Queries are streamed, so only the leaf's rows are held in memory.
    """

    def split_by_key(
        batches: _Batches,
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * batch["leaf"].to_numpy() + batch["asks"].to_numpy()
            for start, stop in pairwise(arrays.run_offsets(keys)):
                yield divmod(keys[start], 2), batch[start:stop]

    def process_partition(batches: _Batches) -> _Batches:
        leaf_cache = {}
        for (leaf, is_query), group in groupby(
            split_by_key(batches), key=itemgetter(0)
        ):
            _, first_batch = next(group)
            group_batches = chain([first_batch], map(itemgetter(1), group))
            if is_query:
                yield from leaf_fn(
                    leaf, leaf_cache.get(leaf, first_batch[:0]), group_batches
                )
            else:
                leaf_cache = {leaf: pa.concat_batches(list(group_batches))}

    return (
        corpus_df.withColumn("asks", lit(0))
        .unionByName(queries_df.withColumn("asks", lit(1)), allowMissingColumns=True)
        .repartition("leaf")
        .sortWithinPartitions("leaf", "asks", "string")
        .mapInArrow(process_partition, schema)
    )


def _count_prefix_matches(
    corpus_df: DataFrame, queries_df: DataFrame, shared: Broadcast
) -> DataFrame:
    """Return each query ``id`` with its prefix match ``counts`` by depth, summed over all trees."""

    def count_matches(
        leaf: int, leaf_batch: pa.RecordBatch, query_batches: _Batches
    ) -> _Batches:
        forest: _Forest = shared.value
        tree = leaf // forest.n_leaves
        signatures = leaf_batch["string"].to_numpy()
        depths = np.arange(_STRING_BITS + 1)
        for query_batch in query_batches:
            lower, upper = _prefix_range(
                query_batch["string"].to_numpy()[:, None], depths
            )
            counts = np.searchsorted(signatures, upper, "right") - np.searchsorted(
                signatures, lower
            )
            # Estimate the count from the sample when a short prefix spans multiple leaves.
            fraction = forest.share_before(tree, upper) - forest.share_before(
                tree, lower
            )
            spans_leaves = forest.leaves(tree, lower) < forest.leaves(tree, upper)
            counts = np.maximum(
                counts, (spans_leaves * fraction * forest.n_rows).astype(np.int64)
            )
            query_counts = arrays.to_list_array(
                np.arange(len(query_batch) + 1) * len(depths), counts.ravel()
            )
            yield pa.record_batch({"id": query_batch["id"], "counts": query_counts})

    trees = range(len(shared.value.planes))
    zeros_expr = f"array_repeat(0L, {_STRING_BITS + 1})"
    sum_expr = f"aggregate(collect_list(counts), {zeros_expr}, (a, b) -> zip_with(a, b, (m, n) -> m + n))"
    query_leaves_df = _assign_leaves(queries_df, shared, trees, ["id"], as_queries=True)
    corpus_leaves_df = _assign_leaves(corpus_df, shared, trees, [])
    tree_counts_df = _cogroup_by_leaf(
        corpus_leaves_df, query_leaves_df, count_matches, "id long, counts array<long>"
    )
    return tree_counts_df.groupBy("id").agg(expr(sum_expr).alias("counts"))


def _estimate_candidate_count(
    corpus_df: DataFrame, pilots: pa.Table, shared: Broadcast, k: int, recall: float
) -> int:
    """Estimate the candidate count per query needed to reach ``recall`` on the pilot queries."""
    scan = partial(_brute_force_top_k, pilots=pilots, shared=shared, k=k)
    ground_truth_df = get_top_k_hits(
        corpus_df.mapInArrow(scan, f"{_HITS_SCHEMA}, needed long"), k
    )
    required_counts = ground_truth_df.select("needed").toArrow()["needed"].to_numpy()
    # With fewer candidates, the trees combined might not yield k distinct rows besides the query.
    min_candidates = 2 * (k + 1) * len(shared.value.planes)
    if len(required_counts):
        min_candidates = max(
            min_candidates,
            math.ceil(np.quantile(required_counts, recall, method="higher")),
        )
        log.info(
            "Recall %.3f on the pilot queries at %d rows",
            np.mean(required_counts <= min_candidates),
            min_candidates,
        )
    return min_candidates


def _brute_force_top_k(
    batches: Iterator[pa.RecordBatch], pilots: pa.Table, shared: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top ``k`` hits per batch, with the candidate count needed to find each."""
    forest: _Forest = shared.value
    trees = range(len(forest.planes))
    pilot_ids = pilots["id"].to_numpy()
    pilot_matrix = forest.matrix(pilots)
    pilot_signatures = np.array([*forest.strings(pilots, trees, as_queries=True)])
    counts = arrays.from_list_array(pilots["counts"])[1].reshape(len(pilots), -1)
    counts = np.pad(counts, [(0, 0), (0, 1)])
    for batch in batches:
        ids = batch["id"].to_numpy()
        for query_idx, row_idx, scores in _select_top_k(
            pilot_matrix, pilot_ids, forest.matrix(batch), ids, k
        ):
            diff_bits = pilot_signatures[:, query_idx] ^ [
                *forest.strings(batch.take(row_idx), trees)
            ]
            longest_match = _STRING_BITS - np.frexp(diff_bits.min(axis=0))[1]
            required_counts = counts[query_idx, longest_match + 1] + 1
            yield pa.record_batch(
                {
                    "query_id": pilot_ids[query_idx],
                    "id": ids[row_idx],
                    "score": scores,
                    "needed": required_counts,
                }
            )


def _search_leaves(
    corpus_df: DataFrame, queries_df: DataFrame, shared: Broadcast, trees: range, k: int
) -> DataFrame:
    """Return the top ``k`` rows matching each query's prefix in each leaf of the given trees."""

    def search_leaf(
        _: int, leaf_batch: pa.RecordBatch, query_batches: _Batches
    ) -> _Batches:
        forest: _Forest = shared.value
        signatures = leaf_batch["string"].to_numpy()
        ids = leaf_batch["id"].to_numpy()
        matrix = forest.matrix(leaf_batch)
        for query_batch in query_batches:
            query_ids, query_matrix = query_batch["id"].to_numpy(), forest.matrix(
                query_batch
            )
            lower, upper = _prefix_range(
                query_batch["string"].to_numpy(), query_batch["depth"].to_numpy()
            )
            starts = np.searchsorted(signatures, lower)
            stops = np.searchsorted(signatures, upper, "right")
            subtree_keys = starts * (len(leaf_batch) + 1) + stops
            order = np.argsort(subtree_keys)
            hits = [(query_ids[:0], ids[:0], np.empty(0))]
            for group in (
                order[a:b] for a, b in pairwise(arrays.run_offsets(subtree_keys[order]))
            ):
                candidates = slice(starts[group[0]], stops[group[0]])
                top_k = _select_top_k(
                    query_matrix[group],
                    query_ids[group],
                    matrix[candidates],
                    ids[candidates],
                    k,
                )
                hits += [
                    (query_ids[group[query_idx]], ids[candidates][row_idx], scores)
                    for query_idx, row_idx, scores in top_k
                ]
            yield pa.record_batch(
                [*map(np.concatenate, zip(*hits))], ["query_id", "id", "score"]
            )

    query_leaves_df = _assign_leaves(
        queries_df, shared, trees, ["id", "vector", "depth"], as_queries=True
    )
    return _cogroup_by_leaf(
        _assign_leaves(corpus_df, shared, trees, ["id", "vector"]),
        query_leaves_df,
        search_leaf,
        _HITS_SCHEMA,
    )


def _select_top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, row indices and scores of each query's top ``k`` candidates.

    A matrix product shortlists the candidates. These are rescored by summing from left to right,
    so that a pair gets the same score in every batch and identical vectors tie exactly.
    """
    if not len(candidates):
        return
    tolerance = (
        1e-12 * np.abs(queries).sum(axis=1) * max(candidates.max(), -candidates.min())
    )
    batch_size = max(1, _SCORES_PER_BATCH // len(candidates))
    kth = max(0, len(candidates) - k - 1)
    for start in range(0, len(queries), batch_size):
        approx_scores = queries[start : start + batch_size] @ candidates.T
        cutoff = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            - tolerance[start : start + batch_size]
        )
        query_idx, row_idx = np.nonzero(approx_scores >= cutoff[:, None])
        not_self = query_ids[query_idx + start] != ids[row_idx]
        query_idx = query_idx[not_self] + start
        row_idx = row_idx[not_self]
        scores = np.zeros(len(row_idx))
        for query_column, candidate_column in zip(queries.T, candidates.T):
            scores += query_column[query_idx] * candidate_column[row_idx]
        top_k = get_top_k_indices(query_idx, ids[row_idx], scores, k)
        yield query_idx[top_k], row_idx[top_k], scores[top_k]
