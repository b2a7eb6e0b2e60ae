"""The retention policy for logged predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    to_epoch_micros,
)
from tillwatch.sources.partitions import read_partitions, replace_partitions
from tillwatch.sources.storage import ManagedFolder, get_shared_folder

RETENTION_PERIOD = timedelta(days=90)


class PredictionArchive:
    """A copy of the predictions in a new managed folder, partitioned by ``scored_date``.

    Expiration deletes files, so it operates only on this copy and cannot be pointed at an existing path.
    """

    def __init__(self, predictions_df: DataFrame) -> None:
        self._spark = predictions_df.sparkSession
        self._folder = ManagedFolder(
            self._spark, get_shared_folder(self._spark), "prediction-archive"
        )
        dated_df = predictions_df.withColumn("scored_date", F.to_date("scored_at"))
        self._schema = dated_df.schema
        replace_partitions(dated_df, self.path, ["scored_date"])

    @property
    def path(self) -> str:
        """The path of the archive folder."""
        return self._folder.path

    def read(self) -> DataFrame:
        """Read the predictions currently in the archive."""
        return read_partitions(self._spark, self.path, self._schema)

    def expire(self, retention: timedelta = RETENTION_PERIOD) -> dict[date, int]:
        """Delete predictions more than ``retention`` older than the latest one and return the deleted count per date.

        Fully expired partitions are dropped without a rewrite. At most one partition is rewritten.
        """
        archive_df = self.read()
        latest_micros = archive_df.agg(F.max(to_epoch_micros("scored_at"))).first()[0]
        if latest_micros is None:
            return {}
        cutoff_micros = latest_micros - retention // timedelta(microseconds=1)
        cutoff_date = date(1970, 1, 1) + timedelta(
            days=cutoff_micros // (SECONDS_PER_DAY * MICROS_PER_SECOND)
        )
        is_expired = to_epoch_micros("scored_at") < cutoff_micros
        counts_df = (
            archive_df.filter(F.col("scored_date") <= cutoff_date)
            .groupBy("scored_date")
            .agg(
                F.count_if(is_expired).alias("expired"),
                F.count_if(~is_expired).alias("kept"),
            )
        )
        affected_partitions = counts_df.filter("expired > 0").collect()
        if any(row.kept for row in affected_partitions):
            retained_df = archive_df.filter(
                (F.col("scored_date") == cutoff_date) & ~is_expired
            )
            replace_partitions(retained_df, self.path, ["scored_date"])
        self._folder.remove_children(
            {
                f"scored_date={row.scored_date}"
                for row in affected_partitions
                if not row.kept
            }
        )
        return {row.scored_date: row.expired for row in affected_partitions}
