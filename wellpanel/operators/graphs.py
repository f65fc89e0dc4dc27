"""Graph operators on edge lists: connected components and chain resolution.

Both operators need a number of iterations that is logarithmic in the size of the graph, and
checkpoint each iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, xxhash64

from wellpanel.operators.joins import Lookup
from wellpanel.runtime import checkpoint_with_count

_HOPS_PER_PASS = 3


def find_connected_components(
    df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return the ``component`` of each node ``name`` that has an edge to another node.

    A component is identified by an arbitrary member. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node is mapped to the lowest-hashed node that a task finds it connected
    to, and the edge endpoints are relabelled to match. Every iteration removes a constant fraction
    of the nodes, so the total cost is little more than that of the first.
    """
    edges_df = df.select(col(source_col).alias("a"), col(target_col).alias("b")).where(
        "a != b"
    )
    contractions: list[Lookup] = []
    n_edges = None
    while n_edges != 0:
        contraction = Lookup(
            _compute_contraction_map(edges_df, seed=len(contractions)), ["name"]
        )
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges_df = (
                contraction.join(edges_df, on=[endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        remaining_df = edges_df.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df, n_edges = checkpoint_with_count(remaining_df.distinct())

    components = contractions.pop()
    for contraction in reversed(contractions):
        joined_df = components.join(
            contraction.table.withColumnRenamed("component", "via"), on=["via"]
        )
        component = coalesce("component", "via").alias("component")
        components = Lookup(joined_df.select("name", component), ["name"])
    return components.table


def resolve_chain_ends(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Resolve each source node to its terminal node. Each source must have one outgoing edge.

    Returns each source ``name`` with its terminal node ``end`` and ``n_steps``; both are null if
    the chain enters a cycle. Uses pointer jumping, so each iteration multiplies the distance
    covered. Chains of every length up to the longest exist, so only cycles remain once an
    iteration resolves no chain.
    """
    is_resolved = col("ended")
    pointers_df = df.select(
        col(source_col).alias("name"),
        col(target_col).alias("end"),
        lit(1).cast("bigint").alias("n_steps"),
        lit(False).alias("ended"),
    )
    prev_n_unresolved = None
    while True:
        packed_df = pointers_df.select(
            "name", struct("end", "n_steps", "ended").alias("onward")
        )
        lookup = Lookup(packed_df, ["name"], n_open=count_if(~col("onward.ended")))
        pointers_df = lookup.table.select("name", "onward.*")
        if lookup.metrics["n_open"] in (0, prev_n_unresolved):
            break
        prev_n_unresolved = lookup.metrics["n_open"]
        unresolved_df = pointers_df.where(~is_resolved)
        for _ in range(_HOPS_PER_PASS if lookup.is_small else 1):
            unresolved_df = lookup.join(unresolved_df, on=["end"]).selectExpr(
                "name",
                "coalesce(onward.end, end) AS end",
                "n_steps + coalesce(onward.n_steps, 0) AS n_steps",
                "coalesce(onward.ended, true) AS ended",
            )
        pointers_df = (
            pointers_df.where(is_resolved).unionByName(unresolved_df).hint("rebalance")
        )
    return pointers_df.select(
        "name",
        when(is_resolved, col("end")).alias("end"),
        when(is_resolved, col("n_steps")).alias("n_steps"),
    )


def label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with its component's lowest index, given in-memory edges ``a`` to ``b``."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _compute_contraction_map(edges_df: DataFrame, seed: int) -> DataFrame:
    hashed_df = edges_df.withColumns(
        {f"{endpoint}_hash": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    node_type = edges_df.schema["a"].dataType.simpleString()
    return (
        hashed_df.mapInPandas(
            _label_batch_components,
            f"name {node_type}, component {node_type}, hash bigint",
        )
        .groupBy("name")
        .agg(F.min(struct("hash", "component"))["component"].alias("component"))
    )


def _label_batch_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-hashed node it is connected to within each batch of edges."""
    for batch in batches:
        endpoints = pd.DataFrame(
            {
                "name": pd.concat([batch.a, batch.b]),
                "hash": pd.concat([batch.a_hash, batch.b_hash]),
            }
        )
        nodes = endpoints.drop_duplicates("name").sort_values("hash")
        names = pd.Index(nodes["name"])
        root = label_local_components(
            len(names), names.get_indexer(batch.a), names.get_indexer(batch.b)
        )
        hashes = nodes["hash"].to_numpy()
        yield pd.DataFrame(
            {"name": names, "component": names[root], "hash": hashes[root]}
        )
