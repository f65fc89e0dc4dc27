"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

1. :mod:`wellpanel.llm.shingles` converts each distinct text into a globally ordered token set.
2. Sets are sorted so that similar ones tend to be adjacent, then split into blocks. Each block is
   self-joined using a :class:`~wellpanel.llm.prefix_tree.PrefixTree`.
3. The root of each *large component* of a block, and every set outside those components, probes
   one large component that it shares a prefix token with. This merges a huge group of near
   duplicates into one *comparison unit* without comparing all its members pairwise.
4. Where a prefix token still occurs in several units, the sets that contain it probe the trees of
   the other units that pass the positional filter. This finds all remaining links.

Tasks emit only the links that connect two components, never all similar pairs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from wellpanel.llm import arrays, frames
from wellpanel.llm.prefix_tree import UnionFind, PrefixTree, TokenSet
from wellpanel.llm.shingles import build_ordered_shingle_sets
from wellpanel.operators.graphs import find_connected_components
from wellpanel.operators.joins import Lookup, lookup_join
from wellpanel.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    get_max_task_rows,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_SETS = 512

_TOKENS_PER_BLOCK_SET = 1024
_LARGE_COMPONENT_FRACTION = 1 / 32
_PROBES_PER_BUCKET = 128
# Added to a unit's id for each doubling of its size, so that small units probe large ones.
_UNIT_RANK = 2**56

_PROBE_RESULT_SCHEMA = "node long, root long, joined long, n_links long"
_ASSIGNED_SETS_SCHEMA = (
    "digest binary, first_id long, home long, tokens array<long>, size long, node long, "
    "n_copies long, root long, host long, crowds boolean, n_links long"
)


def similarity_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Each text becomes a set of shingles of ``shingle_words`` words; a shorter text is one shingle.
    Two rows are linked if the Jaccard similarity of their sets is at least ``threshold``, which
    includes exact duplicates. A text that is null or has no words is never linked. Ids are
    integers; a row with a null id is linked like any other, and a component with only null ids has
    a null ``component_id``. Shingles are compared by hashes of at least 50 bits.

    ``count_links`` also adds ``n_links``, the number of other rows that a row is linked to. This
    requires enumerating every similar pair of distinct texts, which grouping alone avoids.
    ``block_sets`` is the number of sets per prefix tree; it does not affect the result.
    """
    options = shingle_words, threshold, count_links, block_sets
    output_exprs = ["digest", "size AS n_shingles", "component_id"]
    if count_links:
        output_exprs.append("if(size > 0, n_links + n_copies - 1, 0) AS n_links")
    text_groups = _groups_by_text(docs, id_col, text_col, *options).selectExpr(
        *output_exprs
    )
    grouped = frames.join_lookup(docs, _digest(text_col), text_groups, "digest")
    component = when(col("n_shingles") > 0, col("component_id"))
    return grouped.withColumn(
        "component_id", component.otherwise(col(id_col).cast("long"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each group found by :func:`similarity_groups`.

    The schema is unchanged. Rows with the same id and text are deduplicated; rows that share the
    smallest id but differ in text are all kept. Rows without words are in no group and are kept.
    """
    text_groups = _groups_by_text(docs, id_col, text_col, shingle_words, threshold)
    duplicates = text_groups.filter(
        "size > 0 AND (n_copies > 1 OR NOT first_id <=> component_id)"
    )
    key = struct(
        col(id_col).cast("long").alias("id"), _digest(text_col).alias("digest")
    )
    key_col = frames.temp_column_name()
    keep_col = frames.temp_column_name()
    with frames.shuffle_cleanup(docs.sparkSession):
        counts = checkpoint(docs.groupBy(key.alias("row")).count())
        # The lookup holds only dropped or repeated rows, which may avoid shuffling the texts.
        flagged = (
            lookup_join(
                counts.select("row", "count", "row.digest"),
                duplicates,
                ["digest"],
                "inner",
            )
            .selectExpr(
                f"row AS {key_col}", f"row.id <=> component_id AS {keep_col}", "count"
            )
            .filter(f"NOT {keep_col} OR count > 1")
        )
        keep_lookup = Lookup(
            flagged.drop("count"), [key_col], n_repeated=count_if(keep_col)
        )
    with_flags = keep_lookup.join(docs.withColumn(key_col, key))
    deduplicated = with_flags.filter(col(keep_col).isNull())
    if keep_lookup.metrics["n_repeated"]:
        deduplicated = deduplicated.union(
            with_flags.filter(keep_col).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)


def _digest(text_col: str) -> Column:
    return frames.text_digest(frames.sanitise_text(text_col))


def _groups_by_text(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    threshold: float,
    count_links: bool = False,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each distinct text's ``component_id`` and its ``n_links`` to rows of other texts."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    join = _BlockJoin(
        Fraction(threshold).limit_denominator(10**6), count_links, block_sets
    )
    texts = docs.select(
        _digest(text_col), col(id_col).cast("long"), frames.sanitise_text(text_col)
    )
    with frames.shuffle_cleanup(docs.sparkSession):
        sets = build_ordered_shingle_sets(
            texts.toDF("digest", "id", "text"), shingle_words, join.threshold
        )
        sets = checkpoint(sets.withColumn("node", monotonically_increasing_id()))
        clustered = _cluster_sets(sets.filter("tokens IS NOT NULL"), join)
    base_cols = ["digest", "size", "n_copies", "first_id"]
    singletons = sets.filter("tokens IS NULL").select(*base_cols, "first_id", lit(0))
    return clustered.select(*base_cols, "component_id", "n_links").union(singletons)


def _cluster_sets(sets: DataFrame, join: _BlockJoin) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest ``first_id`` in each set's component."""
    assigned, metrics = checkpoint_with_metrics(
        sets.select("digest", "first_id", "home", "tokens", "size", "node", "n_copies")
        .repartitionByRange("home", "size", "node")
        .sortWithinPartitions("home", "size", "node")
        .mapInArrow(
            frames.with_memory_release(join.join_blocks), _ASSIGNED_SETS_SCHEMA
        ),
        crowds=count_if("crowds"),
    )
    blocking_keys = _build_blocking_keys(assigned, join.threshold)
    if metrics["crowds"]:
        seed_matches = _run_probes(
            assigned, blocking_keys, _seed_probes(blocking_keys), join
        )
        probes = _candidate_probes(
            _with_comparison_units(blocking_keys, seed_matches), join.threshold
        )
        matches = _run_probes(assigned, blocking_keys, probes, join).union(seed_matches)
    else:
        probes = _candidate_probes(
            blocking_keys.withColumn("unit", col("host")), join.threshold
        )
        matches = _run_probes(assigned, blocking_keys, probes, join)

    members = _with_components(assigned.drop("tokens"), matches)
    if join.count_links:
        extra_link_counts = matches.groupBy("node").agg(
            F.sum("n_links").alias("n_more")
        )
        members = members.join(extra_link_counts, "node", "left")
        members = members.withColumn("n_links", expr("n_links + coalesce(n_more, 0)"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["component"])


def _build_blocking_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the blocking keys (``door``) it shares with other trees (``host``).

    A blocking key represents all the prefix tokens that occur in exactly the same trees. ``reach``
    counts a set's tokens from the first of those onwards, which bounds any overlap starting there.
    """
    num, denom = threshold.as_integer_ratio()
    prefix = (
        f"slice(tokens, 1, size(tokens) - (size * {num} + {denom - 1}) DIV {denom} + 1)"
    )
    set_cols = ["node", "root", "host", "crowds", "size"]
    postings = sets.selectExpr(
        *set_cols, "size(tokens) AS n_shared", f"{prefix} AS prefix"
    ).selectExpr(*set_cols, "n_shared", "posexplode(prefix) AS (place, token)")
    key_expr = (
        "struct(min(host) AS low, max(host) AS high, bit_xor(xxhash64(host)) AS hash)"
    )
    by_token = postings.select("token", "host").distinct().groupBy("token")
    token_keys = by_token.agg(expr(key_expr).alias("door")).filter(
        "door.low < door.high"
    )
    by_key = lookup_join(postings, token_keys, ["token"], "inner").groupBy(
        *set_cols, "door"
    )
    return checkpoint(by_key.agg(expr("max(bigint(n_shared - place)) AS reach")))


def _seed_probes(blocking_keys: DataFrame) -> DataFrame:
    """Pick one large component to probe for each set and blocking key.

    Within a large component, only the root is used as a probe.
    """
    targets = checkpoint(
        blocking_keys.filter("crowds")
        .select("door", "host")
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY door ORDER BY host) - 1L AS turn"
        )
    )
    counts = targets.groupBy("door").count()
    seeds = lookup_join(
        blocking_keys.filter("node = root OR NOT crowds"), counts, ["door"], "inner"
    )
    assignments = seeds.selectExpr(
        "node", "door", "pmod(xxhash64(node, door), count) AS turn"
    )
    return assignments.join(targets.hint("merge"), ["door", "turn"])


def _with_comparison_units(
    blocking_keys: DataFrame, seed_matches: DataFrame
) -> DataFrame:
    """Add the ``unit`` within which a set needs no further comparisons.

    The unit is the set's connected component so far if that includes a large component, and
    otherwise its tree (``host``).
    """
    blocking_keys = _with_components(blocking_keys, seed_matches)
    unit_id = f"component + {_UNIT_RANK} * ceil(log2(count(*) + 1))"
    units = blocking_keys.groupBy("component").agg(
        expr(f"if(any(crowds), {unit_id}, NULL) AS unit")
    )
    with_units = lookup_join(blocking_keys, units.dropna(), ["component"])
    return with_units.withColumn("unit", coalesce("unit", "host"))


def _candidate_probes(blocking_keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the trees of higher-ranked units that share a blocking key and may match.

    Sets are joined to units before trees, so a huge unit never fans out against itself.
    """
    num, denom = threshold.as_integer_ratio()
    positional_filter = (
        f"least(reach, longest) * {num + denom} >= (size + smallest) * {num}"
    )
    tree_bounds = checkpoint(
        blocking_keys.groupBy(struct("door", "unit").alias("behind"), "host").agg(
            F.max("reach").alias("longest"), F.min("size").alias("smallest")
        )
    )
    unit_bounds = checkpoint(
        tree_bounds.groupBy(col("behind.door").alias("door"), "behind").agg(
            F.max("longest").alias("longest"), F.min("smallest").alias("smallest")
        )
    )
    return (
        blocking_keys.select("node", "door", "unit", "size", "reach")
        .join(unit_bounds.hint("merge"), "door")
        .filter(f"unit < behind.unit AND {positional_filter}")
        .drop("longest", "smallest")
        .join(tree_bounds.hint("merge"), "behind")
        .filter(positional_filter)
    )


def _run_probes(
    sets: DataFrame, blocking_keys: DataFrame, probes: DataFrame, join: _BlockJoin
) -> DataFrame:
    """Probe each ``host`` tree with its paired nodes and return the merged roots as ``joined``.

    A tree with many probes is salted into several buckets (``lot``), each with a copy of the tree.
    """
    probes = checkpoint(probes.select("host", "node").distinct())
    n_buckets = ceil(count("*") / _PROBES_PER_BUCKET).alias("n_lots")
    bucket_counts = Lookup(probes.groupBy("host").agg(n_buckets), ["host"])
    probe_side = bucket_counts.join(probes).selectExpr(
        "host", "node", "pmod(xxhash64(node), n_lots) AS lot", "true AS is_visitor"
    )
    build_side = bucket_counts.join(
        blocking_keys.select("host", "node"), "inner"
    ).distinct()
    build_side = build_side.selectExpr(
        "host", "node", "explode(sequence(0, n_lots - 1))", "false"
    )
    return checkpoint(
        probe_side.union(build_side)
        .join(sets.select(*TokenSet._fields).hint("merge"), "node")
        .repartition("host", "lot")
        .sortWithinPartitions("host", "lot", "is_visitor")
        .mapInArrow(frames.with_memory_release(join.visit_hosts), _PROBE_RESULT_SCHEMA)
    )


def _with_components(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``root``."""
    links, n_links = checkpoint_with_count(
        matches.select("root", "joined").filter("root != joined")
    )
    if not n_links:
        return df.withColumn("component", col("root"))
    n_tasks = math.ceil(n_links / get_max_task_rows(df.sparkSession))
    components = Lookup(
        find_connected_components(links.repartition(n_tasks), "root", "joined"),
        ["name"],
    )
    return components.join(df, on=["root"]).withColumn(
        "component", coalesce("component", "root")
    )


@dataclass(frozen=True)
class _BlockJoin:
    """Settings and executor-side logic for one similarity join."""

    threshold: Fraction
    count_links: bool
    block_sets: int

    def join_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add each set's component in its block (``root``) and the tree to index it in (``host``).

        A large component (flagged by ``crowds``) gets its own tree; the other sets share one.
        """
        for batch in batches:
            offsets, _ = arrays.from_list_array(batch["tokens"])
            cost_offsets = arrays.lengths_to_offsets(
                np.maximum(np.diff(offsets), _TOKENS_PER_BLOCK_SET)
            )
            splits = arrays.run_offsets(
                cost_offsets[:-1] // (self.block_sets * _TOKENS_PER_BLOCK_SET)
            )
            for start, stop in zip(splits, splits[1:]):
                yield self._join_block(batch[start:stop])

    def visit_hosts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build each bucket's prefix tree and stream its probe-side sets against it."""
        keys = ["host", "lot", "is_visitor"]
        rows = chain.from_iterable(
            zip(*(batch[key].tolist() for key in keys), _read_sets(batch))
            for batch in batches
        )
        for (*_, is_probe), group in groupby(rows, key=lambda row: row[:-1]):
            sets = (row[-1] for row in group)
            if not is_probe:
                build_sets = list(sets)
                continue
            tree = PrefixTree(build_sets, self.threshold)
            components, n_links = self._link(tree, ((probe, 0) for probe in sets))
            if n_links:
                nodes, roots = zip(*n_links)
                merged = [components.find(root) for root in roots]
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "root": roots,
                        "joined": merged,
                        "n_links": [*n_links.values()],
                    }
                )

    def _join_block(self, block: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(_read_sets(block.append_column("root", block["node"])))
        tree = PrefixTree(sets, self.threshold)
        components, n_links = self._link(tree, zip(tree.sets, range(1, len(sets) + 1)))
        roots = [components.find(member.node) for member in sets]
        root_costs = defaultdict(list)
        for member, root in zip(sets, roots):
            root_costs[root].append(max(1, len(member.tokens) / _TOKENS_PER_BLOCK_SET))
        min_cost = (
            math.inf
            if self.count_links
            else _LARGE_COMPONENT_FRACTION * self.block_sets
        )
        large_roots = {
            root
            for root, costs in root_costs.items()
            if len(costs) > 1 and sum(costs) >= min_cost
        }
        shared_tree_id = min(root_costs.keys() - large_roots, default=None)
        new_columns = {
            "root": roots,
            "host": [root if root in large_roots else shared_tree_id for root in roots],
            "crowds": [root in large_roots for root in roots],
            "n_links": [n_links[member.node, member.root] for member in sets],
        }
        return pa.record_batch(
            dict(zip(block.schema.names, block.columns)) | new_columns
        )

    def _link(
        self, tree: PrefixTree, probes: Iterable[tuple[TokenSet, int]]
    ) -> tuple[UnionFind, Counter[tuple[int, int]]]:
        """Probe the tree and return a union-find of roots and the link counts by node and root."""
        components, n_links = UnionFind(), Counter()
        for probe, start in probes:
            for other in tree.similar(
                probe, start, None if self.count_links else components
            ):
                components.unite(probe.root, other.root)
                n_links[probe.node, probe.root] += other.n_copies
                n_links[other.node, other.root] += probe.n_copies
        return components, n_links


def _read_sets(batch: pa.RecordBatch) -> Iterator[TokenSet]:
    offsets, tokens = arrays.from_list_array(batch["tokens"])
    other_columns = (batch[name].tolist() for name in TokenSet._fields[1:])
    for start, stop, *fields in zip(offsets, offsets[1:], *other_columns):
        yield TokenSet(tokens[start:stop].tolist(), *fields)
