"""Drift tests on fixed-size blocks of streamed predictions, to detect drift sooner than the hourly job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.drift import Reference, compute_drift_scores
from tillwatch.plans.ordering import numbered
from tillwatch.plans.reshape import merge_summaries
from tillwatch.schema import REQUEST_FIELDS
from tillwatch.sources.storage import materialize
from tillwatch.sources.versioned import Snapshot
from tillwatch.streaming.base import StatefulStreamJob, MicroBatchResult

BLOCK_SIZE = 1000

_BLOCK_KEYS = ["block_no"]


class BlockDriftJob(StatefulStreamJob):
    """Test each block for drift once it is full. Predictions must arrive in ``prediction_id`` order.

    Only the incomplete block is kept in state, and the reference is summarized once at startup. A prediction
    that arrives after a higher id, whether new or a duplicate, is rejected as 'out_of_order'.
    """

    result_schema = """block_no bigint, n_predictions bigint, first_prediction_id bigint,
        last_prediction_id bigint, drifted_features string, drift_score double, drift_detected boolean,
        severe_drift boolean"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reference: DataFrame,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        super().__init__(spark, folder)
        self.reference = (
            Reference.of(reference, REQUEST_FIELDS)
            .materialized()
            .for_groups_of(block_size)
        )
        self.block_size = block_size

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("prediction_id", *REQUEST_FIELDS)

    def advance(self, batch_df: DataFrame, state: Snapshot | None) -> MicroBatchResult:
        n_seen, last_seen_id = (
            (state.notes["seen"], state.notes["last_id"]) if state else (0, None)
        )
        new_df = (
            batch_df.filter(F.col("prediction_id") > last_seen_id)
            if state
            else batch_df
        )
        out_of_order_df = batch_df.filter(
            F.col("prediction_id") < last_seen_id
        ).withColumn("reason", F.lit("out_of_order"))
        numbered_df = numbered(new_df, [], ["prediction_id"], "place", distinct=True)
        n_new, last_id = numbered_df.agg(F.count("*"), F.max("prediction_id")).first()
        if not n_new:
            return MicroBatchResult(state.rows, state.notes, rejected=out_of_order_df)

        block_no = F.expr(f"({n_seen} + place - 1) div {self.block_size} + 1")
        blocks_df = numbered_df.withColumn("block_no", block_no).drop("place")
        blocks_df = materialize(
            state.rows.unionByName(blocks_df) if state else blocks_df
        )
        n_full_blocks = (n_seen + n_new) // self.block_size
        is_full = F.col("block_no") <= n_full_blocks
        results_df = (
            self._tested(blocks_df.filter(is_full))
            if n_full_blocks > n_seen // self.block_size
            else None
        )
        return MicroBatchResult(
            blocks_df.filter(~is_full),
            {"seen": n_seen + n_new, "last_id": last_id},
            results_df,
            out_of_order_df,
        )

    def remainder(self, state: Snapshot) -> DataFrame:
        return self._tested(state.rows)

    def _tested(self, blocks_df: DataFrame) -> DataFrame:
        block_stats_df = blocks_df.groupBy(*_BLOCK_KEYS).agg(
            F.count("*").alias("n_predictions"),
            F.min("prediction_id").alias("first_prediction_id"),
            F.max("prediction_id").alias("last_prediction_id"),
        )
        scores_df = compute_drift_scores(
            self.reference.test(blocks_df, _BLOCK_KEYS), _BLOCK_KEYS
        )
        return merge_summaries(_BLOCK_KEYS, block_stats_df, scores_df.drop("n_drifted"))
