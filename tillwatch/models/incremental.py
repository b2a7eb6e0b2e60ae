"""A classifier that is updated incrementally with each daily batch instead of being retrained.

The model is naive Bayes over binned request fields, stored as a table of counts. Training on a batch only
adds to those counts, so earlier batches are never reread.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import NotFittedError
from tillwatch.models.bins import explode_field_bins, with_weight_sum
from tillwatch.operators.evaluation import evaluate
from tillwatch.operators.sampling import labelled
from tillwatch.schema import LABEL_COLUMN, REQUEST_FIELDS
from tillwatch.sources.storage import working_copy
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.sources.versioned import Snapshot, VersionedTable

_BATCH_REPORT_SCHEMA = "batch_date date, batch_rows bigint, batch_frauds bigint, rows_seen_before bigint, auc_roc double"


class IncrementalModel:
    """A naive Bayes model that commits a new version of its counts after each batch, along with the batch's metrics."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._counts = VersionedTable(spark, folder)

    def learn(self, transactions_df: DataFrame) -> None:
        """Process new batches in date order: evaluate on each batch, train on it, then save the model."""
        snapshot = self._counts.latest()
        unprocessed_df = labelled(transactions_df).filter(
            ~F.col("batch_date").isin(list(_get_batch_reports(snapshot)))
        )
        backlog_df = unprocessed_df.select(LABEL_COLUMN, *REQUEST_FIELDS, "batch_date")
        with working_copy(backlog_df, by=["batch_date"]) as batches_df:
            batch_counts_df = batches_df.groupBy("batch_date").agg(
                F.count("*"), F.sum(LABEL_COLUMN)
            )
            for batch_date, n_rows, n_frauds in sorted(batch_counts_df.collect()):
                snapshot = self._learn_batch(
                    snapshot,
                    batches_df.filter(F.col("batch_date") == batch_date),
                    batch_date,
                    n_rows,
                    n_frauds,
                )

    def score(self, payments_df: DataFrame) -> DataFrame:
        """Add ``fraud_evidence``, the increase in fraud log-odds due to the payment's fields. Unseen values add 0."""
        if (snapshot := self._counts.latest()) is None:
            raise NotFittedError(f"No batch has been learned in {self._counts.folder}")
        return _with_weight_of_evidence(payments_df, snapshot)

    def history(self) -> DataFrame:
        """Return one row per processed batch, with the model's AUC on that batch before training on it."""
        reports = _get_batch_reports(self._counts.latest())
        return create_small_dataframe(
            self.spark,
            [[batch_date, *report] for batch_date, report in reports.items()],
            _BATCH_REPORT_SCHEMA,
        )

    def _learn_batch(
        self,
        snapshot: Snapshot | None,
        batch_df: DataFrame,
        batch_date: date,
        n_rows: int,
        n_frauds: int,
    ) -> Snapshot:
        counts_df = explode_field_bins(batch_df, LABEL_COLUMN).selectExpr(
            "field", "bin", f"{LABEL_COLUMN} as frauds", f"1 - {LABEL_COLUMN} as legits"
        )
        metadata = {"n_rows": 0, "n_frauds": 0, "reports": {}}
        auc = None
        if snapshot:
            metadata = snapshot.notes
            counts_df = counts_df.unionByName(snapshot.rows)
            auc = (
                evaluate(
                    _with_weight_of_evidence(batch_df, snapshot), [], "fraud_evidence"
                )
                .first()
                .auc_roc
            )
        reports = {
            **metadata["reports"],
            str(batch_date): [n_rows, n_frauds, metadata["n_rows"], auc],
        }
        metadata = {
            "n_rows": metadata["n_rows"] + n_rows,
            "n_frauds": metadata["n_frauds"] + n_frauds,
            "reports": reports,
        }
        totals_df = counts_df.groupBy("field", "bin").agg(
            F.sum("frauds").alias("frauds"), F.sum("legits").alias("legits")
        )
        return self._counts.write(totals_df, metadata)


def _get_batch_reports(snapshot: Snapshot | None) -> dict[date, list]:
    return (
        {
            date.fromisoformat(batch_date): report
            for batch_date, report in snapshot.notes["reports"].items()
        }
        if snapshot
        else {}
    )


def _with_weight_of_evidence(payments_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the summed weight of evidence: each bin's fraud log-odds relative to the prior, smoothed towards 0 if sparse."""
    n_rows = snapshot.notes["n_rows"]
    n_frauds = snapshot.notes["n_frauds"]
    prior_odds = (n_frauds + 1) / (n_rows - n_frauds + 1)
    weight = F.log((F.col("frauds") + 1) / (F.col("legits") * prior_odds + 1))
    return with_weight_sum(
        payments_df, "fraud_evidence", snapshot.rows.withColumn("weight", weight)
    )
