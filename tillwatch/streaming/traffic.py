"""Streaming request rate metrics computed from the service's access log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import SECONDS_PER_HOUR, window_start_micros
from tillwatch.operators.service import WINDOW_SECONDS, request_rate
from tillwatch.schema import to_ddl
from tillwatch.sources.partitions import (
    append_new,
    collect_partition_values,
    read_partitions,
    replace_partitions,
)
from tillwatch.streaming.base import StreamJob

_SERIES_KEY_TYPES = {
    "endpoint": "string",
    "http_method": "string",
    "status_code": "int",
}


class RequestRate(StreamJob):
    """Count each call exactly once, even if it is logged late or more than once. Results include open windows.

    Calls are partitioned by start hour, and each micro-batch recomputes only the partitions it touches.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("call_id", "started_at", *_SERIES_KEY_TYPES)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        calls = batch_df.withColumn(
            "hour", window_start_micros("started_at", SECONDS_PER_HOUR)
        )
        calls_path = f"{self.folder}/calls"
        append_new(calls.dropDuplicates(["call_id"]), calls_path, ["call_id"], "hour")
        stored_calls = read_partitions(self.spark, calls_path, calls.schema)
        counts = request_rate(
            stored_calls.filter(
                F.col("hour").isin(collect_partition_values(calls, "hour"))
            )
        )
        replace_partitions(
            counts.withColumn("delivery", F.lit(batch_id)),
            f"{self.folder}/changes",
            ["delivery"],
        )

    def results(self) -> DataFrame:
        """Return the latest count and rate for each window. Counts never decrease, so the maximum is the latest."""
        schema = to_ddl(
            {"window_start": "timestamp_ntz", **_SERIES_KEY_TYPES, "n_calls": "bigint"}
        )
        latest_count = F.max("n_calls")
        return (
            read_partitions(self.spark, f"{self.folder}/changes", schema)
            .groupBy("window_start", *_SERIES_KEY_TYPES)
            .agg(
                latest_count.alias("n_calls"),
                (latest_count / WINDOW_SECONDS).alias("requests_per_second"),
            )
        )
