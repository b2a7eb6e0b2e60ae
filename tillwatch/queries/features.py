"""Queries for feature engineering, preprocessing, train/test splits and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import oversampling
from tillwatch.operators.arrival_velocity import compute_arrival_velocity
from tillwatch.operators.encoding import fit_encoders
from tillwatch.operators.features import (
    ENGINEERED_FEATURES,
    with_engineered_features,
    with_home_location_features,
)
from tillwatch.operators.preprocessing import Preprocessor
from tillwatch.operators.sampling import with_class_weights, with_split
from tillwatch.operators.scaling import fit_scaler
from tillwatch.operators.velocity import deduplicate_payments, with_velocity
from tillwatch.queries.periods import split_history_and_latest_week
from tillwatch.schema import (
    LABEL_COLUMN,
    RAW_NUMERIC_COLUMNS,
    RAW_STRING_COLUMNS,
    REQUEST_BOOLEAN_FIELDS,
)
from tillwatch.sources.storage import new_scratch_path, store
from tillwatch.sources.tables import load

_NEIGHBOUR_TOLERANCE = 0.5


def velocity_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cardholder's trailing 24-hour count and spend, and 1-hour count, for each payment."""
    auths_df = load(spark, sf_dir, "card_auths").select(
        "auth_id", "cardholder_no", "ts", "amount"
    )
    return with_velocity(deduplicate_payments(auths_df)).drop("amount")


def velocity_arrival_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute point-in-time velocity from previously received payments, even those with later event times."""
    return compute_arrival_velocity(
        deduplicate_payments(load(spark, sf_dir, "card_auths"))
    )


def away_from_home(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each payment was made in the cardholder's home city, and the distance from home if not."""
    auths_df = load(spark, sf_dir, "card_auths").dropDuplicates(["auth_id"])
    enriched_df = with_home_location_features(
        auths_df, load(spark, sf_dir, "cardholders")
    )
    return enriched_df.select(
        "auth_id", "home_location", "at_home", "distance_from_home"
    )


def engineer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 14 engineered model features for each transaction."""
    return with_engineered_features(load(spark, sf_dir, "card_transactions")).select(
        "row_id", *ENGINEERED_FEATURES
    )


def fit_label_encoders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save label encoders for all string columns, including IDs and names."""
    encoders = fit_encoders(
        load(spark, sf_dir, "card_transactions"), RAW_STRING_COLUMNS
    )
    return store(encoders.table, new_scratch_path(spark, "encoders"))


def scale_standard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the raw numeric columns to zero mean and unit variance, and save the scaler parameters."""
    return _scale_numeric_columns(spark, sf_dir, "standard")


def scale_robust(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale the raw numeric columns by median and interquartile range, and save the scaler parameters."""
    return _scale_numeric_columns(spark, sf_dir, "robust")


def preprocess_fit_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the full preprocessor, and return the model-ready table."""
    transactions_df = load(spark, sf_dir, "card_transactions")
    return _fit_and_apply_preprocessor(fit_on=transactions_df, rows=transactions_df)


def preprocess_new_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a preprocessor on earlier weeks and apply it to the latest. Unseen categories encode as -1."""
    history_df, latest_week_df = split_history_and_latest_week(
        load(spark, sf_dir, "card_transactions")
    )
    return _fit_and_apply_preprocessor(fit_on=history_df, rows=latest_week_df)


def split_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a deterministic train/test split of all transactions, with exactly 20% in the test set."""
    return with_split(_load_ids_and_labels(spark, sf_dir), stratify=False)


def split_stratified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a deterministic stratified split of labelled transactions, with 20% of each class in the test set."""
    return with_split(_load_ids_and_labels(spark, sf_dir))


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute training weights for each labelled transaction to offset class imbalance."""
    return with_class_weights(_load_ids_and_labels(spark, sf_dir))


def minority_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each fraud among the other frauds."""
    return oversampling.minority_neighbours(_load_valid_transactions(spark, sf_dir))


def approx_minority_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each fraud's five approximate nearest fraud neighbours, within 1.5x the exact distance at each rank."""
    return oversampling.minority_neighbours(
        _load_valid_transactions(spark, sf_dir), tolerance=_NEIGHBOUR_TOLERANCE
    )


def oversample_minority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid transactions plus enough synthetic frauds to balance the classes 1:1."""
    return oversampling.oversample(_load_valid_transactions(spark, sf_dir))


def _load_ids_and_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "card_transactions").select("row_id", LABEL_COLUMN)


def _load_valid_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return oversampling.select_valid_rows(load(spark, sf_dir, "card_transactions"))


def _scale_numeric_columns(spark: SparkSession, sf_dir: str, method: str) -> DataFrame:
    numeric_df = load(spark, sf_dir, "card_transactions").select(
        "row_id", *RAW_NUMERIC_COLUMNS
    )
    scaler = fit_scaler(numeric_df, RAW_NUMERIC_COLUMNS, method)
    scaler.table.hint("rebalance").write.parquet(new_scratch_path(spark, "scaler"))
    return scaler.transform(numeric_df)


def _fit_and_apply_preprocessor(fit_on: DataFrame, rows: DataFrame) -> DataFrame:
    preprocessor = (
        Preprocessor()
        .fit(fit_on)
        .save(new_scratch_path(rows.sparkSession, "preprocessor"))
    )
    return preprocessor.transform(rows).select(
        "row_id", *preprocessor.feature_names, *REQUEST_BOOLEAN_FIELDS, LABEL_COLUMN
    )
