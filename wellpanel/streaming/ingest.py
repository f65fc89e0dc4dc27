"""Exactly-once streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from wellpanel.columns import LADDER, SNAPSHOT_YEAR
from wellpanel.operators import validation
from wellpanel.runtime import run_concurrently
from wellpanel.sources.deliveries import number_lines
from wellpanel.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Validate numbered lines, write them to ``lines`` and record their source files in ``files``.

    Valid lines go to the ``outcome=panel`` partition and invalid lines to ``outcome=quarantine``.
    All lines of a file must arrive in the same batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, snapshot_year: int = SNAPSHOT_YEAR
    ):
        super().__init__(spark, root)
        self.snapshot_year = snapshot_year
        self.lines = self._table(
            "lines", validation.CHECKED_SCHEMA, *validation.PARTITION_COLUMNS
        )
        self.files = self._table("files", "file_id bigint, file_kind string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.lines.write(
                validation.validate_lines(batch_df, self.snapshot_year), batch_id
            ),
            lambda: self.files.write(
                batch_df.select(*self.files.schema.names).distinct(), batch_id
            ),
        )

    def panel(self) -> DataFrame:
        """Return all lines accepted so far as typed rows."""
        return validation.get_accepted_rows(self.lines.read_all())

    def quarantine(self) -> DataFrame:
        """Return all lines rejected so far, with their rejection reasons."""
        return validation.get_rejected_lines(self.lines.read_all())

    def result(self) -> DataFrame:
        """Return the accepted and rejected line counts and the mean score for each file."""
        outcome = col("outcome")
        return (
            self.lines.read_all()
            .unionByName(
                self.files.read_all().select("file_id"), allowMissingColumns=True
            )
            .groupBy("file_id")
            .agg(
                count_if(outcome == validation.PANEL).alias("n_accepted"),
                count_if(outcome == validation.QUARANTINE).alias("n_rejected"),
                avg(LADDER).alias("avg_ladder_score"),
            )
        )


class FileIngest(LineIngest):
    """A :class:`LineIngest` for CSV files in landing folders; ``files`` also records their paths.

    Expects a stream from :func:`wellpanel.sources.deliveries.stream_text`.
    """

    def __init__(
        self, spark: SparkSession, root: str, snapshot_year: int = SNAPSHOT_YEAR
    ):
        super().__init__(spark, root, snapshot_year)
        self.files = self._table(
            "files", "file_id bigint, file_kind string, file_path string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(number_lines(batch_df), batch_id)
