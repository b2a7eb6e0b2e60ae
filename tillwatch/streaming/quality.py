"""Streaming data quality metrics for transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.rules import ROW_RULE_NAMES, violates_any_rule
from tillwatch.schema import TABLE_SCHEMAS, to_ddl
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.sources.versioned import VersionedTable
from tillwatch.streaming.base import StreamJob


def compute_quality_counts(transactions: DataFrame) -> DataFrame:
    """Count the rows that violate row-level rules per batch date, both overall and by rule type."""
    violation_flags = transactions.select(
        "batch_date", *[violates_any_rule(name).alias(name) for name in ROW_RULE_NAMES]
    )
    n_invalid = F.count_if(F.expr(" or ".join(ROW_RULE_NAMES)))
    return violation_flags.groupBy("batch_date").agg(
        F.count("*").alias("n_rows"),
        n_invalid.alias("n_invalid"),
        (n_invalid / F.count("*")).alias("invalid_share"),
        *[F.count_if(name).alias(f"n_{name}") for name in ROW_RULE_NAMES],
    )


class QualityCounts(StreamJob):
    """Aggregate quality counts with one state row per date and publish them after each micro-batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = VersionedTable(spark, f"{folder}/counts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_quality_counts(stream)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.write(batch_df)

    def results(self) -> DataFrame:
        snapshot = self._counts.latest()
        return (
            snapshot.rows
            if snapshot
            else compute_quality_counts(
                create_small_dataframe(
                    self.spark, [], to_ddl(TABLE_SCHEMAS["card_transactions"])
                )
            )
        )
