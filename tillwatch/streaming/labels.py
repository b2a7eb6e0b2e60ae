"""Daily confusion matrix counts, updated incrementally from the prediction and label streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.labels import LABEL_RECORD_COLUMNS, filter_valid_labels
from tillwatch.plans.joins import lookup
from tillwatch.plans.reshape import union_all
from tillwatch.schema import LABEL_COLUMN
from tillwatch.sources.partitions import collect_partition_values, read_partitions
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.sources.versioned import VersionedTable
from tillwatch.streaming.base import StreamJob, is_replay, build_range_filter

_N_BUCKETS = 32

# Maps each count column to its SQL condition; {0} is the name of the label column.
_CONFUSION_CONDITIONS = {
    "true_positives": "is_flagged and {0} = 1",
    "false_positives": "is_flagged and {0} = 0",
    "false_negatives": "not is_flagged and {0} = 1",
    "true_negatives": "not is_flagged and {0} = 0",
    "n_unlabeled": "{0} is null",
}


def union_label_events(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Union both streams so that each row is either a prediction or a valid label (the ``verdict`` struct)."""
    prediction_events = predictions.selectExpr(
        "transaction_id",
        "prediction_id",
        "to_date(scored_at) as scored_date",
        "prediction = 1 as is_flagged",
    )
    return union_all(
        prediction_events,
        filter_valid_labels(labels).select(
            "transaction_id", F.struct(*LABEL_RECORD_COLUMNS).alias("verdict")
        ),
    )


class DailyConfusionJob(StreamJob):
    """Maintain daily confusion counts from :func:`union_label_events`, accepting events in any order.

    A newer label supersedes the previous one. Labels can arrive at any time before or after their prediction, so
    no watermark could bound a stream-stream join. Events go to an append-only log instead. Each micro-batch reads
    the history of only its own transactions from the log and applies the resulting deltas to the counts.

    Reads are pruned to those transactions' hash buckets, and then to the files within their ID range. IDs are
    issued in order, so the scan goes back only as far as the batch's oldest label requires, however old the log is.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = VersionedTable(spark, f"{folder}/counts")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self._counts.latest()
        if is_replay(snapshot, batch_id):
            return
        bucket = F.pmod(F.hash("transaction_id"), F.lit(_N_BUCKETS))
        events = batch_df.withColumns(
            {"delivery": F.lit(batch_id).cast("bigint"), "bucket": bucket}
        )
        event_log = read_partitions(
            self.spark, f"{self.folder}/events", events.schema
        ).filter(F.col("delivery") < batch_id)
        # A replayed batch may append its events again. This is safe because duplicates are counted only once.
        writer = (
            events.distinct()
            .hint("rebalance", "bucket")
            .write.mode("append")
            .partitionBy("bucket")
        )
        writer.parquet(f"{self.folder}/events")
        if snapshot:
            pruning_filter = F.col("bucket").isin(
                collect_partition_values(events, "bucket")
            ) & build_range_filter(events, "transaction_id")
            transaction_ids = batch_df.select("transaction_id").distinct()
            events = lookup(
                event_log.filter(pruning_filter),
                transaction_ids,
                ["transaction_id"],
                "left_semi",
            ).unionByName(events)
        deltas = _changes(events, batch_id)
        grouped_by_date = (
            snapshot.rows.unionByName(deltas) if snapshot else deltas
        ).groupBy("scored_date")
        self._counts.write(
            grouped_by_date.agg(
                *[F.sum(name).alias(name) for name in _CONFUSION_CONDITIONS]
            ),
            {"delivery": batch_id},
        )

    def results(self) -> DataFrame:
        snapshot = self._counts.latest()
        schema = ", ".join(
            ["scored_date date", *(f"{name} bigint" for name in _CONFUSION_CONDITIONS)]
        )
        counts = (
            snapshot.rows
            if snapshot
            else create_small_dataframe(self.spark, [], schema)
        )
        false_negative_rate = F.expr(
            "try_divide(false_negatives, false_negatives + true_positives)"
        )
        return counts.withColumn("false_negative_rate", false_negative_rate)


def _changes(events: DataFrame, batch_id: int) -> DataFrame:
    """Compute confusion count deltas: each transaction's contribution after this batch minus that before it."""
    is_prior_batch = f"delivery < {batch_id}"
    prediction_counts = events.groupBy(
        "transaction_id", "scored_date", "is_flagged", "prediction_id"
    ).agg(
        F.expr(f"int(some({is_prior_batch})) as was_known"),
        F.expr("max(verdict) as verdict"),
        F.expr(f"max(if({is_prior_batch}, verdict, null)) as old_verdict"),
    )
    prediction_counts = prediction_counts.groupBy(
        "transaction_id", "scored_date", "is_flagged"
    ).agg(
        F.expr(
            "struct(scored_date, is_flagged, count(*) as n, sum(was_known) as old_n) as tally"
        ),
        F.expr("max(verdict) as verdict"),
        F.expr("max(old_verdict) as old_verdict"),
    )
    # The collected list stays small: at most two entries per date, however often the transaction was scored.
    transactions = prediction_counts.groupBy("transaction_id").agg(
        F.expr("collect_list(if(scored_date is null, null, tally)) as tallies"),
        F.expr(f"max(verdict).{LABEL_COLUMN} as label"),
        F.expr(f"max(old_verdict).{LABEL_COLUMN} as old_label"),
    )
    delta_exprs = [
        f"if({condition.format('label')}, n, 0) - if({condition.format('old_label')}, old_n, 0) as {name}"
        for name, condition in _CONFUSION_CONDITIONS.items()
    ]
    return transactions.selectExpr("label", "old_label", "inline(tallies)").selectExpr(
        "scored_date", *delta_exprs
    )
