"""Join delayed, and sometimes corrected, fraud labels to logged predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.sampling import labelled
from tillwatch.plans.joins import lookup
from tillwatch.schema import LABEL_COLUMN

LABEL_RECORD_COLUMNS = ["labeled_at", "label_id", LABEL_COLUMN]


def filter_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return the records with a non-null transaction id and a label of 0 or 1."""
    return labelled(labels_df).filter("transaction_id is not null")


def get_latest_labels(labels_df: DataFrame) -> DataFrame:
    """Return the latest valid label for each transaction, ordered by ``labeled_at`` and then ``label_id``."""
    latest_df = (
        filter_valid_labels(labels_df)
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*LABEL_RECORD_COLUMNS)).alias("verdict"))
    )
    return latest_df.select("transaction_id", "verdict.*")


def with_labels(
    predictions_df: DataFrame, labels_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each prediction to its transaction's latest label. An inner join drops unlabelled predictions."""
    return lookup(
        predictions_df,
        get_latest_labels(labels_df),
        ["transaction_id"],
        how,
        spread_by=["prediction_id"],
    )


def get_prediction_outcomes(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Return each transaction's latest prediction, including ``columns``, joined to its latest label.

    A left join keeps unlabelled transactions.
    """
    latest_prediction = F.max(
        F.struct("scored_at", "prediction_id", "prediction", *columns)
    ).alias("last")
    latest_df = (
        predictions_df.groupBy("transaction_id")
        .agg(latest_prediction)
        .select("transaction_id", "last.*")
    )
    return latest_df.join(get_latest_labels(labels_df), "transaction_id", how)
