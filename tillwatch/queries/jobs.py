"""Scheduled jobs, each run over its full input tables with any output written to a new scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.analyst_review import run_analyst_review
from tillwatch.jobs.daily_data import run_daily_data
from tillwatch.jobs.hourly_monitoring import run_hourly_monitoring, load_alerts
from tillwatch.jobs.model_release import run_model_release
from tillwatch.jobs.raw_transactions import publish_raw_transactions
from tillwatch.jobs.retraining import run_retraining
from tillwatch.jobs.scoring import run_batch_scoring, train_scoring_model
from tillwatch.jobs.validate_files import FileChecks, validate_lines
from tillwatch.jobs.weekly_training import run_weekly_training
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators import validation
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.reshape import union_all
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN
from tillwatch.sources.storage import new_scratch_path, store
from tillwatch.sources.tables import load


def daily_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest, validate, preprocess and publish each daily batch, updating the rolling drift reference."""
    return run_daily_data(
        load(spark, sf_dir, "card_transactions"), new_scratch_path(spark, "daily")
    )


def weekly_training_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split, preprocess and balance the transactions, then train, evaluate and save both boosted models."""
    return run_weekly_training(
        load(spark, sf_dir, "card_transactions"), new_scratch_path(spark, "weekly")
    )


def hourly_monitoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute drift, performance, alerts and the retraining decision for each hour of the prediction log."""
    return run_hourly_monitoring(
        load(spark, sf_dir, "prediction_log"),
        new_scratch_path(spark, "hourly"),
        reference=load(spark, sf_dir, "card_transactions"),
        verdicts=load(spark, sf_dir, "fraud_labels"),
        now=datetime.max,
    )


def drift_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run hourly monitoring without labels and return its alerts, each with a recommended action."""
    output_dir = new_scratch_path(spark, "alerts")
    reference_df = load(spark, sf_dir, "card_transactions")
    run_hourly_monitoring(
        load(spark, sf_dir, "prediction_log"),
        output_dir,
        reference=reference_df,
        now=datetime.max,
    )
    return load_alerts(spark, output_dir)


def validate_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation status and exit code for each input file."""
    return validate_lines(load(spark, sf_dir, "landing_lines")).drop(
        *validation.CHECK_COLUMNS
    )


def validation_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report column errors, malformed lines, rule violations, duplicates and warnings per rejected batch or file."""
    checks = (
        lambda: validation.build_validation_findings(
            load(spark, sf_dir, "card_transactions"), ["batch_date"]
        ),
        lambda: FileChecks.of_lines(load(spark, sf_dir, "landing_lines")).findings(),
    )
    findings_dfs = [
        df.selectExpr(
            f"'{kind}' as source_kind",
            f"string({name_col}) as source_name",
            *validation.FINDING_COLUMN_TYPES,
        )
        for df, kind, name_col in zip(
            run_concurrently(spark, checks),
            ("batch", "file"),
            ("batch_date", "file_name"),
        )
    ]
    return store(union_all(*findings_dfs), new_scratch_path(spark, "findings"))


def batch_scoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model, then predict a fraud probability and label for each item in the pending requests."""
    output_dir = new_scratch_path(spark, "scoring")
    train_scoring_model(load(spark, sf_dir, "card_transactions"), f"{output_dir}/model")
    predictions = run_batch_scoring(
        load(spark, sf_dir, "score_requests"), f"{output_dir}/model", output_dir
    )
    return predictions.select(
        "request_id",
        "item_no",
        "amount",
        PROBABILITY_COLUMN,
        LABEL_COLUMN,
        "risk_level",
    )


def build_raw_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the raw transaction table from card authorizations and publish it as CSV and Parquet."""
    auths = load(spark, sf_dir, "card_auths")
    cardholders = load(spark, sf_dir, "cardholders")
    return publish_raw_transactions(auths, cardholders, new_scratch_path(spark, "raw"))


def retrain_on_drift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain if the latest day shows severe drift, and promote the candidate if it outperforms the serving model."""
    tables = [
        load(spark, sf_dir, name)
        for name in ("card_transactions", "prediction_log", "fraud_labels")
    ]
    return run_retraining(*tables, new_scratch_path(spark, "retraining"))


def model_release_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the week's best model, gate it against a baseline, and score requests with the resulting serving model."""
    output_dir = new_scratch_path(spark, "release")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    registry.adopt(load(spark, sf_dir, "model_versions"))
    transactions = load(spark, sf_dir, "card_transactions")
    requests = load(spark, sf_dir, "score_requests")
    return run_model_release(transactions, requests, registry, output_dir).select(
        *(
            "request_id",
            "item_no",
            "amount",
            "model_version",
            PROBABILITY_COLUMN,
            LABEL_COLUMN,
            "risk_level",
        ),
        *(
            "previous_version",
            "previous_probability",
            "previous_ap",
            "candidate_ap",
            "candidate_recall",
            "promoted",
        ),
    )


def analyst_review_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return review cases for borderline predictions: reviewed, settled by another label source, or still queued."""
    prediction_log = load(spark, sf_dir, "prediction_log")
    labels = load(spark, sf_dir, "fraud_labels")
    return run_analyst_review(prediction_log, labels, new_scratch_path(spark, "review"))
