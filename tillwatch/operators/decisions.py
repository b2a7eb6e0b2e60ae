"""Fraud decisions from model probabilities, with rule-based fallbacks when no probability is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, null_as_false, is_finite
from tillwatch.policy import DECISION_THRESHOLD, HOME_COUNTRY
from tillwatch.schema import PROBABILITY_COLUMN

MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7
REVIEW_RANGE = (0.4, 0.6)
ENSEMBLE_VOTE_THRESHOLD = 0.7
REPORTED_DECIMALS = 4

# Thresholds for the fallback rules used when no model is available.
LARGE_AMOUNT = 500
LATE_HOUR = 22
MAX_HOURLY_PAYMENTS = 5


def risk_level(probability: Column) -> Column:
    """Bucket a probability into 'low', 'medium' or 'high' risk."""
    return (
        F.when(probability < MEDIUM_RISK_THRESHOLD, "low")
        .when(probability < HIGH_RISK_THRESHOLD, "medium")
        .otherwise("high")
    )


def compute_risk_decisions(
    prediction_log: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the default decision for each logged probability and whether it differs from the served prediction."""
    probability = F.col(PROBABILITY_COLUMN)
    is_flagged = probability > threshold
    return (
        prediction_log.filter(is_finite(PROBABILITY_COLUMN))
        .dropDuplicates(["prediction_id"])
        .select(
            "prediction_id",
            F.round(probability, REPORTED_DECIMALS).alias("rounded_probability"),
            is_flagged.alias("is_flagged"),
            risk_level(probability).alias("risk_level"),
            probability.between(*REVIEW_RANGE).alias("needs_review"),
            (is_flagged != (F.col("prediction") == 1)).alias("decision_changed"),
        )
    )


def with_fallback_flags(payments: DataFrame) -> DataFrame:
    """Add the three fallback rule flags and ``flagged``. A rule is false if its numeric input is missing."""
    is_foreign = ~F.col("merchant_country").eqNullSafe(HOME_COUNTRY)
    rules = {
        "large_amount": null_as_false(finite_or_null("amount") > LARGE_AMOUNT),
        "foreign_late": null_as_false(F.col("hour_of_day") >= LATE_HOUR) & is_foreign,
        "high_velocity": null_as_false(
            F.col("transactions_last_1h") > MAX_HOURLY_PAYMENTS
        ),
    }
    return payments.withColumns(rules).withColumn("flagged", F.expr(" or ".join(rules)))


def compute_ensemble_vote(
    scores: DataFrame, vote_threshold: float = ENSEMBLE_VOTE_THRESHOLD
) -> DataFrame:
    """Aggregate finite scores across model versions per example, flagging it if any exceeds ``vote_threshold``."""
    score = finite_or_null(PROBABILITY_COLUMN)
    votes = scores.groupBy("example_id").agg(
        F.count(score).cast("int").alias("n_models"),
        F.count_if(score > vote_threshold).cast("int").alias("n_votes"),
        F.avg(score).alias("mean_probability"),
        F.max(score).alias("max_probability"),
        F.max(F.when(score.isNotNull(), F.struct(score, "model_version")))[
            "model_version"
        ].alias("top_version"),
    )
    return votes.withColumn("flagged", F.col("n_votes") > 0)
