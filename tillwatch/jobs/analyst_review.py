"""Analyst review job: queue borderline predictions, close cases as labels arrive, and publish training data.

The output directory contains ``evidence``, which stores the borderline predictions and labels received so far, and
the versioned tables ``cases``, ``queue`` and ``training_rows``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.decisions import REVIEW_RANGE
from tillwatch.operators.labels import LABEL_RECORD_COLUMNS
from tillwatch.plans.ordering import numbered
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.reshape import union_all
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN, REQUEST_FIELDS
from tillwatch.sources.labelled import LabelledPredictionStore
from tillwatch.sources.versioned import VersionedTable

ANALYST = "analyst"


def run_analyst_review(log: DataFrame, verdicts: DataFrame, output: str) -> DataFrame:
    """Ingest predictions and labels idempotently, and return all review cases.

    A transaction's earliest borderline prediction opens its case. The case is 'reviewed' once an analyst has labelled
    it, 'settled' if only other sources have, and otherwise 'open'. Open cases get a ``queue_position``, oldest first.
    """
    spark = log.sparkSession
    store = LabelledPredictionStore(spark, f"{output}/evidence")
    borderline_df = log.filter(F.col(PROBABILITY_COLUMN).between(*REVIEW_RANGE))
    run_concurrently(
        spark,
        (
            lambda: store.add_predictions(borderline_df),
            lambda: store.upsert_verdicts(verdicts),
        ),
    )

    def write_snapshot(table_name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(spark, f"{output}/{table_name}").write(df).rows

    cases_df = write_snapshot("cases", _build_cases(store))
    open_df = cases_df.filter("status = 'open'").drop("decision", "decided_at")
    reviewed_df = cases_df.filter("status = 'reviewed'").selectExpr(
        "transaction_id", *REQUEST_FIELDS, f"decision as {LABEL_COLUMN}"
    )
    write_tasks = (
        lambda: write_snapshot(
            "queue",
            numbered(open_df, [], ["opened_at", "prediction_id"], "queue_position"),
        ),
        lambda: write_snapshot("training_rows", reviewed_df),
    )
    queue_df, _ = run_concurrently(spark, write_tasks)
    return union_all(cases_df.filter("status != 'open'"), queue_df).drop(
        *REQUEST_FIELDS
    )


def load_review_queue(spark: SparkSession, output: str) -> DataFrame:
    """Load the open cases from the latest run, including their request fields."""
    return _load_latest_snapshot(spark, f"{output}/queue")


def load_reviewed_training_rows(spark: SparkSession, output: str) -> DataFrame:
    """Load the request fields of reviewed cases, each labelled with its latest analyst decision."""
    return _load_latest_snapshot(spark, f"{output}/training_rows")


def _load_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    if (snapshot := VersionedTable(spark, folder).latest()) is None:
        raise FileNotFoundError(folder)
    return snapshot.rows


def _build_cases(store: LabelledPredictionStore) -> DataFrame:
    predictions_df = store.predictions()
    earliest_prediction = F.min(
        F.struct("scored_at", "prediction_id", PROBABILITY_COLUMN, *REQUEST_FIELDS)
    )
    cases_df = predictions_df.groupBy("transaction_id").agg(
        earliest_prediction.alias("opening")
    )
    latest_review = F.max(
        F.when(F.col("label_source") == ANALYST, F.struct(*LABEL_RECORD_COLUMNS))
    ).alias("review")
    labels_df = (
        store.verdicts(on=predictions_df)
        .groupBy("transaction_id")
        .agg(latest_review, F.count("*").alias("n"))
    )
    return cases_df.join(labels_df, "transaction_id", "left").selectExpr(
        "transaction_id",
        "opening.prediction_id",
        f"opening.{PROBABILITY_COLUMN}",
        "opening.scored_at as opened_at",
        "case when review is not null then 'reviewed' when n > 0 then 'settled' else 'open' end as status",
        f"review.{LABEL_COLUMN} as decision",
        "review.labeled_at as decided_at",
        *[f"opening.{name}" for name in REQUEST_FIELDS],
    )
