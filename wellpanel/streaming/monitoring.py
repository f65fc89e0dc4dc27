"""Monitoring jobs for the revision feed. Each revision is counted once, even if superseded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date

from wellpanel.columns import HISTORY_NAMES, LADDER
from wellpanel.functions.arithmetic import percent_change
from wellpanel.operators.harmonise import union_sources
from wellpanel.operators.joins import Lookup, lookup_join
from wellpanel.operators.revisions import KEY_COLUMNS, is_delete
from wellpanel.operators.series import drop_null_rows
from wellpanel.sources.files import child_path
from wellpanel.streaming.arrivals import deduplicate_revisions
from wellpanel.streaming.buckets import BUCKET, BucketedTable, partition_by_bucket
from wellpanel.streaming.job import StatefulJob, StreamJob


class DailyCounts(StatefulJob):
    """Count on-time revisions, the deletes among them, and late revisions by issue date.

    A revision is late if it was received more than ``allowed_delay`` after it was issued. This
    uses the row's timestamps rather than a watermark, so counts do not depend on arrival order.
    Late revisions are also written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_delay: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, root)
        self.allowed_delay = allowed_delay
        self.counts = self._table(
            "counts",
            "issue_day date, n_on_time bigint, n_deletes bigint, n_late bigint",
        )
        self.late = self._table(
            "late",
            "revision_id bigint, country_name string, year bigint, change_type string, "
            "issued_at timestamp_ntz, received_at timestamp_ntz",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_revisions(
            stream_df, [*KEY_COLUMNS, "change_type", "issued_at", "received_at"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") > col("issued_at") + lit(self.allowed_delay)
        self.late.write(batch_df.filter(is_late), batch_id)

        count_conditions = {
            "n_on_time": ~is_late,
            "n_deletes": ~is_late & is_delete(),
            "n_late": is_late,
        }
        increments_df = batch_df.select(
            to_date("issued_at").alias("issue_day"),
            *(
                condition.cast("bigint").alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        totals_df = (
            union_sources(self.counts.read_last(before=batch_id), increments_df)
            .groupBy("issue_day")
            .agg(*(F.sum(name).alias(name) for name in count_conditions))
        )
        self.counts.write(totals_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read_last()


class ScoreAlerts(StreamJob):
    """Alert once per revision that changes a published score by over ``threshold_pct`` percent.

    The published score is the maximum per country and year in the harmonised ``history``, which
    must not change while ``root`` is in use. Redelivered revisions are deduplicated against the
    stored alerts, so the many revisions that raise no alert need no state. Scores and alerts are
    both bucketed by key, and each batch reads only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        threshold_pct: float = 10.0,
    ):
        super().__init__(spark, root)
        self.published = BucketedTable(
            child_path(root, "published"), history, _get_published_scores, KEY_COLUMNS
        )
        self.limit = threshold_pct
        self.alerts = self._table(
            "alerts",
            "revision_id bigint, country_name string, year bigint, "
            "published_score double, revised_score double, pct_change double, bucket bigint",
            BUCKET,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        score_col = HISTORY_NAMES[LADDER]
        upserts_df = drop_null_rows(
            stream_df.filter(~is_delete()), *KEY_COLUMNS, score_col
        )
        return upserts_df.select(
            "revision_id", *KEY_COLUMNS, col(score_col).alias("revised_score")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = self.published.with_bucket(
            batch_df.select(*KEY_COLUMNS).distinct()
        )
        batch_keys = Lookup(batch_keys, KEY_COLUMNS, buckets=collect_set(BUCKET))
        affected_buckets = batch_keys.metrics["buckets"]
        published_df = batch_keys.join(self.published.read(affected_buckets), "semi")
        pct_change = percent_change(col("published_score"), col("revised_score"))
        joined_df = lookup_join(batch_df, published_df, KEY_COLUMNS, "inner")
        alerts_df = joined_df.withColumn("pct_change", pct_change).filter(
            F.abs("pct_change") > self.limit
        )
        previous_alerts_df = self.alerts.read_all(before=batch_id).filter(
            col(BUCKET).isin(affected_buckets)
        )
        alerted_ids_df = previous_alerts_df.selectExpr("revision_id", "true AS raised")
        new_alerts_df = (
            alerts_df.distinct()
            .join(alerted_ids_df, "revision_id", "left")
            .filter("raised IS NULL")
        )
        self.alerts.write(partition_by_bucket(new_alerts_df), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read_all().drop(BUCKET)


def _get_published_scores(history: DataFrame) -> DataFrame:
    scored_df = drop_null_rows(history, *KEY_COLUMNS, LADDER)
    return scored_df.groupBy(*KEY_COLUMNS).agg(F.max(LADDER).alias("published_score"))
