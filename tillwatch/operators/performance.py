"""Performance metrics for serving models, computed on live predictions as their labels arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, null_as_false, or_zero
from tillwatch.functions.times import SECONDS_PER_HOUR, seconds_between
from tillwatch.operators.evaluation import (
    confusion_count_columns,
    evaluate,
    classification_metric_columns,
)
from tillwatch.operators.labels import get_prediction_outcomes, with_labels
from tillwatch.operators.predictions import deduplicate_predictions
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.quantiles import compute_exact_quantiles
from tillwatch.plans.reshape import merge_summaries
from tillwatch.policy import FALSE_ALARM_COST, MIN_SERVING_AUC
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN
from tillwatch.sources.storage import materialize

IS_FLAGGED_SQL = "prediction = 1"
# Alert when average precision falls below this fraction of the holdout baseline.
BASELINE_ALERT_RATIO = 0.95


def compute_live_auc(labelled_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``auc_roc`` per group, falling back to the served prediction where there is no finite probability."""
    score = F.coalesce(
        finite_or_null(PROBABILITY_COLUMN), F.expr(IS_FLAGGED_SQL).cast("double")
    )
    return evaluate(labelled_df.withColumn("score", score), group_by, "score").select(
        *group_by, "auc_roc"
    )


def is_degraded(auc_column: str) -> Column:
    """Return whether the AUC is non-null and below ``MIN_SERVING_AUC``."""
    return null_as_false(F.col(auc_column) < MIN_SERVING_AUC)


def compute_performance_by_version(
    predictions_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, classification metrics and AUC of each model version's labelled predictions."""
    group_by = ["model_version"]
    labelled_df = with_labels(
        deduplicate_predictions(predictions_df), labels_df, "inner"
    )
    labelled_df = materialize(
        labelled_df.select(*group_by, LABEL_COLUMN, PROBABILITY_COLUMN, "prediction")
    )
    counts_df = labelled_df.groupBy(*group_by).agg(
        *confusion_count_columns(IS_FLAGGED_SQL)
    )
    return merge_summaries(
        group_by, counts_df, compute_live_auc(labelled_df, group_by)
    ).select(
        *group_by,
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"),
        F.col("tn").alias("true_negatives"),
        F.expr("(tp + tn) / (tp + fp + fn + tn) as accuracy"),
        *classification_metric_columns(),
        "auc_roc",
        is_degraded("auc_roc").alias("degraded"),
    )


def compute_daily_performance(
    predictions_df: DataFrame, labels_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute daily metrics per model version, with an alert for average precision too far below the holdout baseline."""
    group_by = ["scored_date", "model_version"]

    def compute_daily_metrics() -> DataFrame:
        served_df = with_labels(
            deduplicate_predictions(predictions_df.filter("model_version is not null")),
            labels_df,
        )
        served_df = materialize(
            served_df.select(*group_by, LABEL_COLUMN, PROBABILITY_COLUMN, "prediction")
        )
        counts_df = served_df.groupBy(*group_by).agg(
            F.count("*").alias("n_predictions"),
            F.count(LABEL_COLUMN).alias("n_labeled"),
            *confusion_count_columns(IS_FLAGGED_SQL),
        )
        return merge_summaries(
            group_by,
            counts_df,
            evaluate(served_df, group_by).select(*group_by, "average_precision"),
        )

    def compute_baselines() -> DataFrame:
        return evaluate(holdout_df, ["model_version"]).selectExpr(
            "model_version", "average_precision as baseline_ap"
        )

    daily_df, baseline_df = run_concurrently(
        predictions_df.sparkSession, [compute_daily_metrics, compute_baselines]
    )
    precision, recall, _ = classification_metric_columns()
    return daily_df.join(baseline_df, "model_version", "left").select(
        *group_by,
        "n_predictions",
        "n_labeled",
        F.col("fn").alias("false_negatives"),
        precision,
        recall,
        "average_precision",
        "baseline_ap",
        null_as_false(
            F.col("average_precision") < BASELINE_ALERT_RATIO * F.col("baseline_ap")
        ).alias("alert"),
    )


def compute_business_metrics(
    predictions_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Compute daily caught and missed fraud, false positive rate, estimated savings and wrongly flagged customers."""
    is_fraud = F.col(LABEL_COLUMN) == 1
    is_flagged = F.expr(IS_FLAGGED_SQL)
    daily_df = (
        get_prediction_outcomes(predictions_df, labels_df, ["amount", "cardholder_id"])
        .groupBy(F.to_date("scored_at").alias("scored_date"))
        .agg(
            *confusion_count_columns(IS_FLAGGED_SQL),
            _sum_amount_where(is_fraud & is_flagged).alias("caught_amount"),
            _sum_amount_where(is_fraud & ~is_flagged).alias("missed_amount"),
            F.count_distinct(
                F.when(~is_fraud & is_flagged, F.col("cardholder_id"))
            ).alias("customers_affected"),
        )
    )
    return daily_df.selectExpr(
        "scored_date",
        "tp + fp + fn + tn as n_labeled",
        "try_divide(tp, tp + fn) as catch_rate",
        "try_divide(fp, fp + tn) as false_positive_rate",
        "caught_amount",
        "missed_amount",
        f"caught_amount - {FALSE_ALARM_COST} * fp as estimated_savings",
        "customers_affected",
    )


def summarize_missed_frauds(
    predictions_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Count total and missed frauds per week, merchant category and channel, ranked by misses within each week."""
    is_missed = ~F.expr(IS_FLAGGED_SQL)
    segments_df = materialize(
        get_prediction_outcomes(
            predictions_df, labels_df, ["amount", "merchant_category", "is_online"]
        )
        .filter(F.col(LABEL_COLUMN) == 1)
        .groupBy(
            F.trunc(F.to_date("scored_at"), "week").alias("week_start"),
            "merchant_category",
            "is_online",
        )
        .agg(
            F.count("*").alias("n_frauds"),
            F.count_if(is_missed).alias("n_missed"),
            (F.count_if(is_missed) / F.count("*")).alias("miss_rate"),
            _sum_amount_where(is_missed).alias("missed_amount"),
        )
    )
    # Categories are free text and can have high cardinality, so rank the few distinct miss counts instead.
    preceding_window = (
        Window.partitionBy("week_start")
        .orderBy(F.desc("n_missed"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tie_counts_df = segments_df.groupBy("week_start", "n_missed").count()
    ranks_df = tie_counts_df.withColumn(
        "miss_rank", (or_zero(F.sum("count").over(preceding_window)) + 1).cast("int")
    )
    return segments_df.join(ranks_df, ["week_start", "n_missed"]).select(
        *segments_df.columns, "miss_rank"
    )


def compute_label_delays(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute the daily share of labelled predictions and label delay statistics in hours.

    Frauds are confirmed later than legitimate payments, so a day's metrics are optimistic until its labels mature.
    """
    group_by = ["scored_date"]
    delay_hours = (seconds_between("scored_at", "labeled_at") / SECONDS_PER_HOUR).alias(
        "hours"
    )
    delays_df = materialize(
        with_labels(deduplicate_predictions(predictions_df), labels_df).select(
            *group_by, LABEL_COLUMN, delay_hours
        )
    )
    counts_df = delays_df.groupBy(*group_by).agg(
        F.count("*").alias("n_predictions"),
        (F.count(LABEL_COLUMN) / F.count("*")).alias("labeled_share"),
        F.avg(F.when(F.col(LABEL_COLUMN) == 1, F.col("hours"))).alias(
            "fraud_mean_hours"
        ),
    )
    quantiles_df = compute_exact_quantiles(
        delays_df, group_by, F.col("hours"), {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return merge_summaries(group_by, counts_df, quantiles_df)


def _sum_amount_where(condition: Column) -> Column:
    return or_zero(F.sum(F.when(condition, finite_or_null("amount"))))
