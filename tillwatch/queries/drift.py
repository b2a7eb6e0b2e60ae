"""Drift detection queries comparing reference (training) data with current traffic."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.drift_report import write_drift_report, write_feature_drift_report
from tillwatch.operators import drift
from tillwatch.operators.drift_size import estimate_ks_distances, stability_index
from tillwatch.operators.predictions import deduplicate_predictions
from tillwatch.plans.reshape import merge_summaries
from tillwatch.queries.periods import split_history_and_latest_week
from tillwatch.schema import (
    LABEL_COLUMN,
    REQUEST_FIELDS,
    REQUEST_BOOLEAN_FIELDS,
    REQUEST_NUMERIC_FIELDS,
    REQUEST_STRING_FIELDS,
)
from tillwatch.sources.storage import new_scratch_path
from tillwatch.sources.tables import load

_CATEGORICAL_COLUMNS = [*REQUEST_STRING_FIELDS, "cardholder_id"]
_DAILY_GROUP_KEYS = ["scored_date"]
_TEST_RESULT_COLUMNS = ["statistic", "p_value", "drifted"]


def drift_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per numeric and boolean request field, with both datasets' summary statistics."""
    reference_df, current_df = _load_reference_and_current(spark, sf_dir)
    report_df = drift.Reference.of(
        reference_df, [*REQUEST_NUMERIC_FIELDS, *REQUEST_BOOLEAN_FIELDS]
    ).report(current_df)
    return report_df.drop("test_name", "ref_categories", "cur_categories")


def drift_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a chi-square test per categorical column, with its reference and current cardinality."""
    count_dfs = [
        drift.category_counts(df, _CATEGORICAL_COLUMNS)
        for df in _load_reference_and_current(spark, sf_dir)
    ]
    return drift.chi_square(*count_dfs).select(
        "feature", "ref_categories", "cur_categories", "dof", *_TEST_RESULT_COLUMNS
    )


def drift_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test the daily proportions of online and weekend payments against the reference data."""
    return drift.run_proportion_tests(
        *_load_reference_and_current(spark, sf_dir),
        REQUEST_BOOLEAN_FIELDS,
        _DAILY_GROUP_KEYS,
    ).drop("test_name")


def category_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare reference and current category counts, flagging new and missing categories."""
    return drift.align_categories(
        *_load_reference_and_current(spark, sf_dir), _CATEGORICAL_COLUMNS
    )


def drift_all_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full drift report comparing the latest week of transactions with the preceding weeks."""
    history_df, latest_week_df = split_history_and_latest_week(
        load(spark, sf_dir, "card_transactions")
    )
    path = f"{new_scratch_path(spark, 'drift')}/report.json"
    report_df = write_drift_report(
        spark,
        history_df,
        latest_week_df,
        path,
        ignore=["row_id", "batch_date", "ts", LABEL_COLUMN],
    )
    return report_df.drop(*drift.REPORT_FIGURES)


def model_feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report drift for all 25 model features, with their means, standard deviations and cardinalities."""
    report_df = write_feature_drift_report(
        spark,
        *_load_reference_and_current(spark, sf_dir),
        f"{new_scratch_path(spark, 'drift')}/report.json",
    )
    return report_df.drop("drift_score", "drift_detected", "severe_drift")


def dataset_drift_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily drift score (the share of drifted request fields) and its severity."""
    reference_df, current_df = _load_reference_and_current(spark, sf_dir)
    test_results_df = drift.Reference.of(reference_df, REQUEST_FIELDS).test(
        current_df, _DAILY_GROUP_KEYS
    )
    daily_counts_df = (
        current_df.groupBy(*_DAILY_GROUP_KEYS)
        .count()
        .withColumnRenamed("count", "n_predictions")
    )
    return merge_summaries(
        _DAILY_GROUP_KEYS,
        daily_counts_df,
        drift.compute_drift_scores(test_results_df, _DAILY_GROUP_KEYS),
    )


def approx_drift_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily KS distance of each numeric request field using a sketch of the reference data."""
    return estimate_ks_distances(
        *_load_reference_and_current(spark, sf_dir),
        REQUEST_NUMERIC_FIELDS,
        _DAILY_GROUP_KEYS,
    )


def population_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily population stability index (PSI) and shift severity of each numeric request field."""
    return stability_index(
        *_load_reference_and_current(spark, sf_dir),
        REQUEST_NUMERIC_FIELDS,
        _DAILY_GROUP_KEYS,
    )


def prediction_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each model version's daily probabilities against its own holdout scores. Labels are not required."""
    current_df = deduplicate_predictions(load(spark, sf_dir, "prediction_log"))
    return drift.detect_prediction_drift(
        load(spark, sf_dir, "holdout_scores"), current_df, _DAILY_GROUP_KEYS
    )


def _load_reference_and_current(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, sf_dir, "card_transactions"), deduplicate_predictions(
        load(spark, sf_dir, "prediction_log")
    )
