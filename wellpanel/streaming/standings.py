"""Streaming jobs that maintain tables derived from the latest revision per country and year."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from wellpanel.columns import COUNTRY, HISTORY_NAMES, LADDER, REGION, YEAR
from wellpanel.operators.harmonise import union_sources
from wellpanel.operators.joins import Lookup
from wellpanel.operators.labelling import country_regions
from wellpanel.operators.ranking import leaders
from wellpanel.operators.revisions import KEY_COLUMNS, has_key
from wellpanel.operators.series import drop_null_rows
from wellpanel.runtime import checkpoint
from wellpanel.sources.feeds import REVISED_SCHEMA
from wellpanel.sources.files import child_path
from wellpanel.sources.stores import UpsertTable
from wellpanel.streaming.arrivals import track_winning_revisions
from wellpanel.streaming.buckets import (
    BUCKET,
    BucketedTable,
    collect_bucket_ids,
    partition_by_bucket,
)
from wellpanel.streaming.job import StatefulJob

_SCORES_SCHEMA = "year bigint, country_name string, ladder_score double"


class RevisionStreamJob(StatefulJob):
    """Process the latest revision per key. Those with incomplete keys go to ``keyless``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.keyless = self._table(
            "keyless", f"{REVISED_SCHEMA}, issued_at timestamp_ntz, is_deleted boolean"
        )

    @abstractmethod
    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply the latest revision so far for each key in the batch."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return track_winning_revisions(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.keyless.write(batch_df.filter(~has_key() & col("is_new")), batch_id)
        self.apply(batch_df.filter(has_key()), batch_id)


class LatestRevisions(RevisionStreamJob):
    """Maintain the latest revised values per country and year, excluding deleted keys."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{REVISED_SCHEMA}, issued_at timestamp_ntz"
        self.latest = UpsertTable(
            spark, child_path(root, "latest"), schema, KEY_COLUMNS
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self.latest.merge(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class YearlyLeaders(RevisionStreamJob):
    """Maintain each year's top-scoring countries in a harmonised ``history`` after all revisions.

    Most years can be updated from the previous leaders and the batch alone. A year is rescanned
    only if its top score drops, and its history is then filtered to scores at or above the best
    known candidate's. The history must not change while ``root`` is in use.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        super().__init__(spark, root)
        self.history = drop_null_rows(history, *KEY_COLUMNS, LADDER).select(
            *KEY_COLUMNS, LADDER
        )
        self.revised = UpsertTable(
            spark, child_path(root, "revised"), _SCORES_SCHEMA, KEY_COLUMNS, [YEAR]
        )
        self.leaders = self._table("leaders", _SCORES_SCHEMA)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        # Keep deleted keys as null-score tombstones so they continue to override the history rows.
        scores_df = changes_df.select(
            *KEY_COLUMNS, when(~col("is_deleted"), _revised_score()).alias(LADDER)
        )
        self.revised.merge(scores_df.withColumn("is_deleted", lit(False)), batch_id)
        if batch_id == 0:
            candidates_df = self._reaching(
                Lookup(_get_max_score_by_year(scores_df, "floor"), [YEAR]), "left"
            )
        else:
            candidates_df = self._contenders(
                self.leaders.read_last(before=batch_id), scores_df
            )
        self.leaders.write(_get_yearly_leaders(candidates_df), batch_id)

    def result(self) -> DataFrame:
        if self.leaders.newest() is None:
            return _get_yearly_leaders(self.history)
        return self.leaders.read_last()

    def _contenders(
        self, previous_leaders_df: DataFrame, scores_df: DataFrame
    ) -> DataFrame:
        candidates_df = union_sources(
            previous_leaders_df.join(scores_df, list(KEY_COLUMNS), "left_anti"),
            scores_df,
        )
        max_scores_df = _get_max_score_by_year(previous_leaders_df, "old").join(
            _get_max_score_by_year(candidates_df, "floor"), YEAR, "left"
        )
        rescan_years_df = max_scores_df.filter("floor IS NULL OR floor < old").drop(
            "old"
        )
        thresholds = Lookup(rescan_years_df, [YEAR], n_years=count("*"))
        if not thresholds.metrics["n_years"]:
            return candidates_df
        return union_sources(candidates_df, self._reaching(thresholds, "inner"))

    def _reaching(self, thresholds: Lookup, how: str) -> DataFrame:
        """Return current scores meeting their year's threshold; ``inner`` skips unlisted years."""
        meets_threshold = f"floor IS NULL OR {LADDER} >= floor"
        published_df = thresholds.join(self.history, how).filter(meets_threshold)
        revised_df = thresholds.join(self.revised.read(), how)
        # Unlike an anti join, grouping partially aggregates a hot key's rows before the shuffle.
        current_score_sql = f"if(any(is_revised), max({LADDER}) FILTER (WHERE is_revised), max({LADDER}))"
        return checkpoint(
            revised_df.withColumn("is_revised", lit(True))
            .unionByName(published_df, allowMissingColumns=True)
            .groupBy(*KEY_COLUMNS, "floor")
            .agg(expr(current_score_sql).alias(LADDER))
            .filter(meets_threshold)
            .drop("floor")
        )


class RegionYearMeans(RevisionStreamJob):
    """Maintain the count and mean score of active revisions by region and year.

    Regions come from the harmonised ``snapshot``, which must not change while ``root`` is in use.
    Regions, active revisions and their sums are bucketed by country. Sums for affected buckets are
    recomputed rather than adjusted incrementally, so a superseded outlier leaves no floating-point
    error. Other buckets are not rescanned.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        super().__init__(spark, root)
        path = child_path(root, "regions")
        self.regions = BucketedTable(path, snapshot, country_regions, [COUNTRY])
        schema = f"{_SCORES_SCHEMA}, regional_indicator string, bucket bigint"
        self.standing = self._table("standing", schema, BUCKET)
        group_schema = "regional_indicator string, year bigint, n_countries bigint"
        # ``written_in`` is the ID of the batch that holds the bucket's active revisions.
        self.sums = self._table(
            "sums",
            f"{group_schema}, n_scores bigint, total double, bucket bigint, written_in bigint",
        )
        self.means = self._table("means", f"{group_schema}, avg_ladder_score double")

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df = self.regions.with_bucket(changes_df).withColumn(
            LADDER, _revised_score()
        )
        affected_buckets = collect_bucket_ids(changes_df)
        previous_sums_df = self.sums.read_last(before=batch_id)
        is_affected = col(BUCKET).isin(affected_buckets)
        bucket_batch_ids = (
            previous_sums_df.filter(is_affected)
            .select(BUCKET, "written_in")
            .distinct()
            .collect()
        )
        unchanged_df = self.standing.read_parts(dict(bucket_batch_ids)).join(
            changes_df, list(KEY_COLUMNS), "anti"
        )
        regions_df = self.regions.read(affected_buckets).drop(BUCKET)
        upserts_df = changes_df.filter("NOT is_deleted").join(
            regions_df, COUNTRY, "left"
        )
        active_df = union_sources(
            unchanged_df, upserts_df.select(*unchanged_df.columns)
        )
        self.standing.write(partition_by_bucket(active_df), batch_id)

        updated_sums_df = (
            self.standing.read([batch_id])
            .groupBy(BUCKET, REGION, YEAR, col("batch").alias("written_in"))
            .agg(
                count("*").alias("n_countries"),
                count(LADDER).alias("n_scores"),
                F.sum(LADDER).alias("total"),
            )
        )
        self.sums.write(
            union_sources(updated_sums_df, previous_sums_df.filter(~is_affected)).hint(
                "rebalance"
            ),
            batch_id,
        )
        mean_score = try_divide(F.sum("total"), F.sum("n_scores")).alias(
            "avg_ladder_score"
        )
        grouped_sums = self.sums.read([batch_id]).groupBy(REGION, YEAR)
        self.means.write(
            grouped_sums.agg(F.sum("n_countries").alias("n_countries"), mean_score),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.means.read_last()


def _revised_score() -> Column:
    return col(HISTORY_NAMES[LADDER])


def _get_yearly_leaders(scores_df: DataFrame) -> DataFrame:
    non_null_df = drop_null_rows(scores_df, LADDER).select(YEAR, COUNTRY, LADDER)
    return leaders(non_null_df, LADDER, [YEAR]).distinct()


def _get_max_score_by_year(scores_df: DataFrame, output_col: str) -> DataFrame:
    return scores_df.groupBy(YEAR).agg(F.max(LADDER).alias(output_col))
