"""Storage for predictions and their latest labels, used by performance monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.labels import filter_valid_labels, with_labels
from tillwatch.operators.predictions import deduplicate_predictions
from tillwatch.plans.joins import lookup
from tillwatch.schema import TABLE_SCHEMAS, to_ddl
from tillwatch.sources.partitions import append_new, read_partitions

_PREDICTION_TYPES = {**TABLE_SCHEMAS["prediction_log"], "scored_date": "date"}
_LABEL_TYPES = {**TABLE_SCHEMAS["fraud_labels"], "labeled_date": "date"}


class LabelledPredictionStore:
    """Idempotent store for predictions and labels, which may arrive out of order or more than once.

    Both tables are append-only, partitioned by their own date column, and joined on read. A write therefore scans
    only the IDs in its target partitions, rewrites nothing, and cannot corrupt existing data if it fails midway.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def add_predictions(self, log_df: DataFrame) -> None:
        """Append the predictions that are not already stored."""
        predictions_df = deduplicate_predictions(log_df).select(*_PREDICTION_TYPES)
        append_new(
            predictions_df,
            f"{self.folder}/predictions",
            ["prediction_id"],
            "scored_date",
        )

    def upsert_verdicts(self, labels_df: DataFrame) -> None:
        """Upsert a batch of labels. The latest label per transaction applies, even if its prediction arrives later."""
        valid_df = (
            filter_valid_labels(labels_df)
            .dropDuplicates(["label_id"])
            .withColumn("labeled_date", F.to_date("labeled_at"))
        )
        append_new(
            valid_df.select(*_LABEL_TYPES),
            f"{self.folder}/verdicts",
            ["label_id"],
            "labeled_date",
        )

    def predictions(self) -> DataFrame:
        """Return the deduplicated predictions, without labels."""
        return read_partitions(
            self.spark, f"{self.folder}/predictions", to_ddl(_PREDICTION_TYPES)
        )

    def verdicts(self, on: DataFrame | None = None) -> DataFrame:
        """Return the deduplicated valid (0 or 1) labels, optionally limited to the transactions in ``on``."""
        labels_df = read_partitions(
            self.spark, f"{self.folder}/verdicts", to_ddl(_LABEL_TYPES)
        )
        if on is None:
            return labels_df
        return lookup(
            labels_df,
            on.select("transaction_id").distinct(),
            ["transaction_id"],
            "left_semi",
            ["label_id"],
        )

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return the predictions with their labels, optionally filtered. Label columns are null until a label arrives."""
        if condition is None:
            return with_labels(self.predictions(), self.verdicts())
        filtered_df = self.predictions().filter(condition)
        return with_labels(filtered_df, self.verdicts(on=filtered_df))
