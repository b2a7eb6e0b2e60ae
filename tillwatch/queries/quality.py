"""Data quality queries for the ingested transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profiling, rules, validation
from tillwatch.schema import RAW_COLUMNS, RAW_NUMERIC_COLUMNS, RAW_STRING_COLUMNS
from tillwatch.sources.tables import load

_BATCH_KEYS = ["batch_date"]


def violating_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every raw schema violation by row, column and rule."""
    return rules.find_violations(load(spark, sf_dir, "card_transactions"))


def rule_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the failure count and first failing row for each raw schema rule across the whole table."""
    return rules.count_rule_failures(load(spark, sf_dir, "card_transactions"))


def validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the results of the schema, null, duplicate and distribution checks for each daily batch."""
    return validation.build_validation_report(
        load(spark, sf_dir, "card_transactions"), _BATCH_KEYS
    )


def distribution_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each batch's fraud rate, amount outliers, velocity and category mix against the warning thresholds."""
    return validation.build_distribution_report(
        load(spark, sf_dir, "card_transactions"), _BATCH_KEYS
    )


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per batch and raw column."""
    return profiling.count_nulls(
        load(spark, sf_dir, "card_transactions"), _BATCH_KEYS, RAW_COLUMNS
    )


def duplicate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing exact duplicates from conflicting records."""
    return profiling.find_duplicate_keys(load(spark, sf_dir, "card_transactions"))


def timestamp_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count out-of-order transaction timestamps within each batch, comparing rows in arrival order."""
    return profiling.check_timestamp_order(
        load(spark, sf_dir, "card_transactions"), _BATCH_KEYS
    )


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions whose amount is more than three standard deviations from the overall mean."""
    amounts = load(spark, sf_dir, "card_transactions").select(
        "row_id", "transaction_id", "amount"
    )
    return profiling.find_outliers(amounts, "amount")


def summary_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row count, share, date range and exact amount statistics, overall and per fraud label."""
    return profiling.summarize_by_label(load(spark, sf_dir, "card_transactions"))


def category_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank merchant categories by frequency, flagging any that accounts for more than half of the transactions."""
    return profiling.compute_value_frequencies(
        load(spark, sf_dir, "card_transactions"), "merchant_category"
    )


def approx_numeric_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum, maximum and approximate quantiles of each numeric column per batch."""
    return profiling.profile_numeric_columns(
        load(spark, sf_dir, "card_transactions"), _BATCH_KEYS, RAW_NUMERIC_COLUMNS
    )


def approx_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the per-batch and cumulative cardinality of each string column, for sizing encoders."""
    return profiling.estimate_cardinalities(
        load(spark, sf_dir, "card_transactions"), "batch_date", RAW_STRING_COLUMNS
    )
