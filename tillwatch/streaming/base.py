"""Base classes for streaming jobs: output folder, checkpointing and state persisted across micro-batches."""

import warnings
from abc import ABC, abstractmethod
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import CLEAN_CHECKPOINTS, apply_default_conf
from tillwatch.sources.partitions import read_partitions, replace_partitions
from tillwatch.sources.storage import exists, materialize
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.sources.versioned import Snapshot, VersionedTable


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that restricts ``column`` to its min/max range in ``df``, so a scan can skip files."""
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    return F.col(column).between(
        *(F.lit(bound).cast(df.schema[column].dataType) for bound in bounds)
    )


def is_replay(state: Snapshot | None, batch_id: int) -> bool:
    """Return whether this micro-batch is already committed to the state. Only the last one may be replayed."""
    last_batch_id = state.notes["delivery"] if state else -1
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"The stored state is at delivery {last_batch_id} but the stream's checkpoint is at {batch_id}"
        )
    return last_batch_id == batch_id


class StreamJob(ABC):
    """A job that stores its checkpoint and output under one folder. It accepts any streaming source."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_default_conf(spark)
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it processes the available data and stops."""
        if (
            trigger_interval
            and self.spark.sparkContext.getConf()
            .get(CLEAN_CHECKPOINTS, "false")
            .lower()
            != "true"
        ):
            warnings.warn(
                f"Without {CLEAN_CHECKPOINTS}, each delivery leaves files in the shared folder",
                stacklevel=2,
            )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.take(materialize(batch_df), batch_id)
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and persist the result. The last one may be replayed after a restart."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the results written so far."""

    def close(self) -> None:
        """Mark the stream as ended and flush any pending results."""

    def reject(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Write the rejected rows of a micro-batch, each with its ``reason``."""
        if not rejected_df.isEmpty():
            replace_partitions(
                rejected_df.withColumn("delivery", F.lit(batch_id)),
                f"{self.folder}/rejected",
                ["delivery"],
            )

    def rejected(self) -> DataFrame:
        """Return all rejected rows, each with its ``reason`` and micro-batch id (``delivery``)."""
        if exists(self.spark, folder := f"{self.folder}/rejected"):
            return self.spark.read.parquet(folder)
        return create_small_dataframe(self.spark, [], "reason string, delivery int")


class MicroBatchResult(NamedTuple):
    """The output of a micro-batch: updated state rows and metadata, finalized results and rejected rows."""

    carried: DataFrame
    notes: dict[str, Any]
    finished: DataFrame | None = None
    rejected: DataFrame | None = None


class StatefulStreamJob(StreamJob):
    """A job whose results may be finalized several micro-batches after their input rows arrive.

    Pending rows are stored in a table rather than in keyed state. Keyed state would send all rows of a hot
    key to one task, while a table can use the same skew-resistant operators as a batch job.
    """

    result_schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.state = VersionedTable(spark, f"{folder}/state")

    @abstractmethod
    def advance(self, batch_df: DataFrame, state: Snapshot | None) -> MicroBatchResult:
        """Apply a non-empty micro-batch to the state."""

    @abstractmethod
    def remainder(self, state: Snapshot) -> DataFrame:
        """Return the pending results, finalized on the assumption that no more input will arrive."""

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        state = self.state.latest()
        if state and state.notes.get("closed"):
            raise RuntimeError(
                f"The stream in {self.folder} was closed and takes no more rows"
            )
        if not is_replay(state, batch_id):
            self._commit(self.advance(batch_df, state), batch_id)

    def close(self) -> None:
        state = self.state.latest()
        if state and not state.notes.get("closed"):
            final_result = MicroBatchResult(
                state.rows.filter("false"),
                {**state.notes, "closed": True},
                self.remainder(state),
            )
            self._commit(final_result, state.notes["delivery"] + 1)

    def results(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.folder}/results", self.result_schema)

    def _commit(self, result: MicroBatchResult, batch_id: int) -> None:
        """Write the results, then the state. If the job stops in between, the replay overwrites the results."""
        if result.finished is not None:
            output_df = result.finished.withColumn("delivery", F.lit(batch_id))
            replace_partitions(output_df, f"{self.folder}/results", ["delivery"])
        if result.rejected is not None:
            self.reject(result.rejected, batch_id)
        self.state.write(result.carried, {**result.notes, "delivery": batch_id})
