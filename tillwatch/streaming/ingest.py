"""Exactly-once ingestion of the authorization stream into a date-partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.schema import TABLE_SCHEMAS, to_ddl
from tillwatch.sources.partitions import append_new, read_partitions
from tillwatch.streaming.base import StreamJob
from tillwatch.streaming.lateness import is_late

_OUTPUT_TYPES = {
    **TABLE_SCHEMAS["card_auths"],
    "received_date": "date",
    "is_late": "boolean",
}


class AuthIngest(StreamJob):
    """Ingest every authorization, including late and incomplete records.

    Records are deduplicated against the target table. This works however far apart duplicates arrive, and
    avoids streaming state that grows with the table.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumns(
            {"received_date": F.to_date("received_at"), "is_late": is_late()}
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new(
            batch_df.dropDuplicates(["auth_id"]),
            f"{self.folder}/auths",
            ["auth_id"],
            "received_date",
        )

    def results(self) -> DataFrame:
        return read_partitions(
            self.spark, f"{self.folder}/auths", to_ddl(_OUTPUT_TYPES)
        )
