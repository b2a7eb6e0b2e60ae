"""Decision threshold selection.

The candidate thresholds are a group's distinct scores. Each flags the rows scoring at or above it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import fraction_sort_key, or_zero
from tillwatch.operators.evaluation import (
    classification_metric_columns,
    aggregate_by_threshold,
)
from tillwatch.policy import DECISION_THRESHOLD, FALSE_ALARM_COST, MISSED_FRAUD_COST

TARGET_METRICS = ("f1", "precision", "recall")
REQUIRED_RATE = 0.9
PRECISION_TARGET = 0.80


def find_best_thresholds(
    df: DataFrame, by: Sequence[str], metrics: Sequence[str] = TARGET_METRICS
) -> DataFrame:
    """Return the lowest threshold that maximizes each metric, for every group with at least one fraud.

    Flagging no rows is treated as perfect precision, so the precision search falls back to the
    default threshold unless a candidate also has no false positives.
    """
    if unknown_metrics := [name for name in metrics if name not in TARGET_METRICS]:
        raise ValueError(
            f"Unknown metric {unknown_metrics[0]!r}; choose from {TARGET_METRICS}"
        )
    tp = F.col("tp")
    fp = F.col("fp")
    threshold = F.col("threshold")
    candidate = F.struct(threshold, tp, fp)
    default_candidate = F.struct(
        F.lit(DECISION_THRESHOLD).alias("threshold"),
        _count_at_default_threshold("tp").alias("tp"),
        _count_at_default_threshold("fp").alias("fp"),
    )
    f1_sort_key = fraction_sort_key(2 * tp, tp + fp + F.col("n_frauds"))
    best_by_metric = {
        # F1 can only increase at a threshold that adds a true positive.
        "f1": F.max_by(
            candidate, F.when(F.col("frauds") > 0, F.struct(f1_sort_key, -threshold))
        ),
        "precision": F.coalesce(F.min(F.when(fp == 0, candidate)), default_candidate),
        "recall": F.min(candidate),
    }
    best_df = (
        aggregate_by_threshold(df, by)
        .groupBy(*by)
        .agg(
            F.sum("frauds").alias("n_frauds"),
            *[best_by_metric[name].alias(name) for name in metrics],
        )
        .filter("n_frauds > 0")
        .unpivot([*by, "n_frauds"], list(metrics), "target_metric", "best")
    )
    return best_df.select(
        *by,
        "target_metric",
        "best.threshold",
        *classification_metric_columns("best.tp", "best.fp", "(n_frauds - best.tp)"),
    )


def find_min_cost_threshold(
    df: DataFrame,
    by: Sequence[str],
    false_negative_cost: int = MISSED_FRAUD_COST,
    false_positive_cost: int = FALSE_ALARM_COST,
) -> DataFrame:
    """Return each group's lowest threshold that minimizes cost, or a null threshold if flagging no rows costs less."""
    min_cost_sql = f"""min(struct({false_negative_cost} * (n_frauds - tp) + {false_positive_cost} * fp as total_cost, threshold,
        n_frauds - tp as false_negatives, fp as false_positives))"""
    flag_none_sql = f"""struct({false_negative_cost} * sum(frauds) as total_cost, double(null) as threshold,
        sum(frauds) as false_negatives, 0L as false_positives)"""
    default_cost = false_negative_cost * (
        F.sum("frauds") - _count_at_default_threshold("tp")
    ) + false_positive_cost * _count_at_default_threshold("fp")
    best_df = (
        aggregate_by_threshold(df, by)
        .groupBy(*by)
        .agg(
            F.expr(
                f"if({flag_none_sql}.total_cost < {min_cost_sql}.total_cost, {flag_none_sql}, {min_cost_sql}) as best"
            ),
            default_cost.alias("default_cost"),
        )
    )
    output_fields = ("threshold", "false_negatives", "false_positives", "total_cost")
    return best_df.select(
        *by, *[f"best.{name}" for name in output_fields], "default_cost"
    )


def operating_point_aggregates(required_rate: float = REQUIRED_RATE) -> list[Column]:
    """Build aggregates over thresholds for the best precision at the required recall, and vice versa."""
    tp = F.col("tp")
    n_flagged = F.col("tp") + F.col("fp")
    precision = (tp / n_flagged).alias("rate")
    recall = F.try_divide(tp, "n_frauds").alias("rate")
    # A threshold that adds no true positives has lower precision than the one above it and the same recall.
    meets_recall = (F.col("frauds") > 0) & (recall >= required_rate)
    best_precision = F.max(
        F.when(
            meets_recall,
            F.struct(fraction_sort_key(tp, n_flagged), "threshold", precision),
        )
    )
    best_recall = F.max(
        F.when(precision >= required_rate, F.struct(tp, "threshold", recall))
    )
    return [
        best_precision["rate"].alias("precision_at_recall"),
        best_precision["threshold"].alias("recall_threshold"),
        F.when(F.sum("frauds") > 0, or_zero(best_recall["rate"])).alias(
            "recall_at_precision"
        ),
        best_recall["threshold"].alias("precision_threshold"),
    ]


def compute_operating_points(
    df: DataFrame, by: Sequence[str], required_rate: float = REQUIRED_RATE
) -> DataFrame:
    """Compute both operating points, and whether the precision target is met, for each group with at least one fraud."""
    return (
        aggregate_by_threshold(df, by)
        .groupBy(*by)
        .agg(*operating_point_aggregates(required_rate))
        .filter("precision_at_recall is not null")
        .withColumn("meets_target", F.col("precision_at_recall") > PRECISION_TARGET)
    )


def _count_at_default_threshold(cumulative_column: str) -> Column:
    return or_zero(
        F.max(
            F.when(F.col("threshold") >= DECISION_THRESHOLD, F.col(cumulative_column))
        )
    )
