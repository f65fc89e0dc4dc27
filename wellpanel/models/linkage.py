"""Link each series to its most likely successor, with the same result as scoring every pair.

Each measure present in both series adds its weight, minus half the squared distance, to the
pair's log odds. The distance to a value range therefore gives an upper bound for all series in it,
and ranges that cannot reach the match threshold are pruned. Spark uses this to partition large
periods into cells, and each task searches its cell with k-d trees. The required odds rise with the
number of series starting in a period, so comparisons per old series barely grow with table size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wellpanel.operators.joins import Lookup
from wellpanel.runtime import checkpoint, get_shuffle_partitions, get_max_task_rows

# Cap the distance per measure so that a single bad value cannot rule out a true match.
_MAX_GAP = 4.0
_MIN_LOG_ODDS = math.log(50)
_LOG_ODDS_DIGITS = 6
# Prune a range only if its bound falls short by more than this, to allow for rounding error.
_LOG_ODDS_TOLERANCE = 10.0**-_LOG_ODDS_DIGITS

# Performance tuning only; these do not affect the results.
_MAX_SERIES_PER_CELL = 2**15
_SPLITS_PER_CELL = 8
_LEAF_SIZE = 4
_BOXES_PER_BATCH = 2**12

_CELL_KEYS = ["since", "cell"]
_PAIRS_DDL = "since bigint, old_name string, new_name string, surety double"


def find_candidate_matches(
    old_df: DataFrame, new_df: DataFrame, weights: dict[str, float]
) -> DataFrame:
    """Return ``old_name``/``new_name`` pairs above the threshold, including each old name's best.

    Both inputs need ``name``, ``since`` and the measures in ``weights``. Pairs must match on
    ``since``. The score, ``surety``, is log(odds / number of new series in that period). Among
    tied new names, the first in sort order is always included.
    """
    spark = old_df.sparkSession
    measures = list(weights)
    max_cell_size = min(_MAX_SERIES_PER_CELL, get_max_task_rows(spark))
    period_lookup = Lookup(
        new_df.groupBy("since").agg(ln(count("*")).alias("chance")), ["since"]
    )
    max_log_odds = sum(
        _max_log_odds_gain(measure, weight) for measure, weight in weights.items()
    )
    slack = max_log_odds - col("chance") - _MIN_LOG_ODDS + _LOG_ODDS_TOLERANCE
    old_df, new_df = (
        period_lookup.join(df, "inner")
        .withColumns({measure: nanvl(measure, lit(None)) for measure in measures})
        .withColumns({"slack": slack, "cell": lit(0)})
        .where("slack > 0")
        for df in (old_df, new_df)
    )
    # Deduplicate new series with identical values, since ties always go to the first name.
    new_df = checkpoint(
        new_df.groupBy(*_CELL_KEYS, "chance", *measures).agg(
            F.min("name").alias("name")
        )
    )
    for measure in sorted(weights, key=weights.get, reverse=True):
        oversized_cells = _find_oversized_cells(new_df, measure, max_cell_size)
        if not oversized_cells.metrics["n_cells"]:
            break
        old_df = _replicate_to_candidate_subcells(
            oversized_cells.join(old_df), measure, weights[measure]
        )
        new_df = _assign_to_subcells(oversized_cells.join(new_df), measure)

    block_counts = Lookup(
        old_df.groupBy(*_CELL_KEYS).agg(
            ceil(count("*") / max_cell_size).alias("n_blocks")
        ),
        _CELL_KEYS,
    )
    salt = pmod(xxhash64("name"), "n_blocks").alias("block")
    all_salts = explode(sequence(lit(0), col("n_blocks") - 1)).alias("block")
    columns = [*_CELL_KEYS, "name", "chance", *measures]
    salted_old_df = block_counts.join(old_df, "inner").select(
        *columns, lit(True).alias("is_old"), salt
    )
    replicated_new_df = block_counts.join(new_df, "inner").select(
        *columns, lit(False).alias("is_old"), all_salts
    )
    return (
        salted_old_df.union(replicated_new_df)
        # These partitions are small but CPU-heavy, so set their count to stop AQE coalescing them.
        .repartition(get_shuffle_partitions(spark), *_CELL_KEYS, "block")
        .groupBy(*_CELL_KEYS, "block")
        .applyInPandas(
            lambda cell_pdf: _find_best_matches_in_cell(cell_pdf, weights), _PAIRS_DDL
        )
    )


def _max_log_odds_gain(measure: str, weight: float) -> Column:
    """Return an upper bound on a measure's contribution to the log odds for any candidate."""
    return when(col(measure).isNull(), 0.0).otherwise(max(weight, 0.0))


def _find_oversized_cells(
    new_df: DataFrame, measure: str, max_cell_size: int
) -> Lookup:
    """Return the cells larger than ``max_cell_size``, with quantile ``cuts`` on ``measure``."""
    probabilities = [i / _SPLITS_PER_CELL for i in range(1, _SPLITS_PER_CELL)]
    cuts = array_distinct(percentile_approx(measure, probabilities, 1000)).alias("cuts")
    cells_df = new_df.groupBy(*_CELL_KEYS).agg(cuts, count("*").alias("n_series"))
    oversized_df = cells_df.where(col("n_series") > max_cell_size).drop("n_series")
    return Lookup(oversized_df, _CELL_KEYS, n_cells=count("*"))


def _assign_to_subcells(new_df: DataFrame, measure: str) -> DataFrame:
    """Assign each new series to a subcell by ``measure``. Null values go to subcell -1."""
    value, cuts = col(measure), col("cuts")
    bin_index = array_size(F.filter(cuts, lambda cut: cut <= value))
    subcell = when(cuts.isNotNull(), when(value.isNull(), -1).otherwise(bin_index))
    return new_df.withColumn("cell", xxhash64("cell", subcell)).drop("cuts")


def _replicate_to_candidate_subcells(
    old_df: DataFrame, measure: str, weight: float
) -> DataFrame:
    """Replicate each old series to the subcells whose minimum score loss is below its ``slack``."""
    value, subcell = col(measure), col("part")
    distance = greatest(
        get("cuts", subcell - 1) - value, value - get("cuts", subcell), lit(0.0)
    )
    penalty = least(distance, lit(_MAX_GAP)) ** 2 / 2
    gain = when(value.isNull() | (subcell < 0), 0.0).otherwise(weight - penalty)
    loss = when(subcell.isNull(), 0.0).otherwise(
        _max_log_odds_gain(measure, weight) - gain
    )
    return (
        old_df.withColumn("part", explode_outer(sequence(lit(-1), array_size("cuts"))))
        .withColumns({"slack": col("slack") - loss, "cell": xxhash64("cell", subcell)})
        .where("slack > 0")
        .drop("cuts", "part")
    )


def _find_best_matches_in_cell(
    cell_pdf: pd.DataFrame, weights: dict[str, float]
) -> pd.DataFrame:
    """Return the best match within a cell for each old series, if it exceeds the threshold."""
    old_pdf = cell_pdf[cell_pdf.is_old]
    new_pdf = cell_pdf[~cell_pdf.is_old].sort_values("name")
    queries, candidates = (
        pdf[list(weights)].to_numpy(float) for pdf in (old_pdf, new_pdf)
    )
    gains = np.where(np.isnan(queries), 0, list(weights.values()))
    best_matches = _BestMatches(len(old_pdf))
    ids_by_null_pattern = (
        pd.DataFrame(np.isnan(candidates)).groupby(list(range(len(weights)))).indices
    )
    for ids in sorted(ids_by_null_pattern.values(), key=len, reverse=True):
        non_null = ~np.isnan(candidates[ids[0]])
        max_scores = gains[:, non_null].sum(axis=1) - old_pdf["chance"].to_numpy()
        _search_kd_tree(
            queries[:, non_null],
            max_scores,
            candidates[ids][:, non_null],
            ids,
            best_matches,
        )
    has_match = np.isfinite(best_matches.surety)
    match_columns = {
        "new_name": new_pdf["name"].to_numpy()[best_matches.start[has_match]]
    }
    pairs_pdf = old_pdf.loc[has_match, ["since", "name"]].rename(
        columns={"name": "old_name"}
    )
    return pairs_pdf.assign(**match_columns, surety=best_matches.surety[has_match])


class _BestMatches:
    """The best match so far for each query: its candidate ID (``start``) and score (``surety``)."""

    _NONE = np.iinfo(np.int64).max

    def __init__(self, n_queries: int):
        self.start = np.full(n_queries, self._NONE)
        self.surety = np.full(n_queries, -np.inf)

    def floor(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the score at or below which candidates can be pruned for each query."""
        return np.maximum(self.surety[query_ids], _MIN_LOG_ODDS) - _LOG_ODDS_TOLERANCE

    def offer(
        self, query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the best matches from pairs above the threshold, breaking ties by lowest ID."""
        is_match = scores > _MIN_LOG_ODDS
        query_ids = query_ids[is_match]
        candidate_ids = candidate_ids[is_match]
        scores = scores[is_match].round(_LOG_ODDS_DIGITS)
        self.start[query_ids[scores > self.surety[query_ids]]] = self._NONE
        np.maximum.at(self.surety, query_ids, scores)
        is_best = scores == self.surety[query_ids]
        np.minimum.at(self.start, query_ids[is_best], candidate_ids[is_best])


def _search_kd_tree(
    queries: np.ndarray,
    max_scores: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    best_matches: _BestMatches,
) -> None:
    """Update ``best_matches`` with a branch-and-bound search over the candidates.

    ``max_scores`` holds each query's score at zero distance.
    """
    all_query_ids = np.arange(len(queries))
    active_query_ids = all_query_ids[max_scores > best_matches.floor(all_query_ids)]
    if not len(active_query_ids):
        return
    order, levels = _build_kd_tree(candidates)
    queries, candidate_ids = np.ascontiguousarray(queries), candidate_ids[order]

    def compute_child_bounds(
        level: int, query_ids: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        low, high = (corner.take(node_ids, axis=0) for corner in levels[level])
        return max_scores[query_ids, None] - _min_gap_penalties(
            queries.take(query_ids, axis=0)[:, None], low, high
        )

    def make_batches(
        level: int, query_ids: np.ndarray, node_ids: np.ndarray
    ) -> list[tuple]:
        batches = (
            slice(offset, offset + _BOXES_PER_BATCH)
            for offset in range(0, len(query_ids), _BOXES_PER_BATCH)
        )
        return [(level, query_ids[batch], node_ids[batch]) for batch in batches]

    stack = make_batches(0, active_query_ids, np.zeros_like(active_query_ids))
    # Find a close match greedily first. This prunes most candidates when many exceed the threshold.
    for _, query_ids, node_ids in stack:
        for level in range(len(levels)):
            child_bounds = compute_child_bounds(level, query_ids, node_ids)
            node_ids = node_ids * child_bounds.shape[1] + child_bounds.argmax(axis=1)
        best_matches.offer(query_ids, candidate_ids[node_ids], child_bounds.max(axis=1))
    while stack:
        level, query_ids, node_ids = stack.pop()
        child_bounds = compute_child_bounds(level, query_ids, node_ids)
        row, child = np.nonzero(child_bounds > best_matches.floor(query_ids)[:, None])
        query_ids, node_ids = (
            query_ids[row],
            node_ids[row] * child_bounds.shape[1] + child,
        )
        if level + 1 < len(levels):
            stack += make_batches(level + 1, query_ids, node_ids)
        else:
            best_matches.offer(
                query_ids, candidate_ids[node_ids], child_bounds[row, child]
            )


def _build_kd_tree(
    points: np.ndarray,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Build a k-d tree using median splits on the dimension with the widest interquartile range.

    Returns the point order, padded with repeats to balance the tree, and for each level the lower
    and upper corners of every node's child bounding boxes. The last level holds single points.
    """
    depth = ((len(points) - 1) // _LEAF_SIZE).bit_length()
    padded_size = math.ceil(len(points) / 2**depth) << depth
    order = np.resize(np.arange(len(points)), (1, padded_size))
    levels = []
    for _ in range(depth):
        sorted_coords = np.sort(points[order], axis=1)
        quartile_index = order.shape[1] // 4
        split_dims = (
            sorted_coords[:, ~quartile_index] - sorted_coords[:, quartile_index]
        ).argmax(axis=1)
        order = np.take_along_axis(
            order, points[order, split_dims[:, None]].argsort(axis=1), axis=1
        )
        child_points = points[order.reshape(len(order), 2, -1)]
        levels.append((child_points.min(axis=2), child_points.max(axis=2)))
        order = order.reshape(2 * len(order), -1)
    return order.ravel(), [*levels, (points[order], points[order])]


def _min_gap_penalties(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the minimum log-odds penalty from points to bounding boxes. NaN adds no penalty."""
    distances = np.minimum(
        np.fmax(np.maximum(low - points, points - high), 0), _MAX_GAP
    )
    return np.einsum("...m,...m", distances, distances) / 2
