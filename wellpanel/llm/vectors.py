"""Shared vector search helpers for filtering input vectors and merging partial top-k results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from wellpanel.llm import arrays


def filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows where both are non-null and all components are finite.

    Rows are deduplicated by id, keeping the greatest vector in sort order.
    """
    return (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .filter("id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``score`` per ``query_id``, with ``rank``; break ties by ``id``."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked = hits.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= k)


def get_top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the hits that :func:`get_top_k_hits` would keep."""
    order = np.lexsort((ids, -scores, query_ids))
    query_offsets = arrays.run_offsets(query_ids[order])
    return order[
        arrays.concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
