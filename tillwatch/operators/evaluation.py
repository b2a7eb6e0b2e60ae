"""Exact ranking and threshold metrics for scored, labelled rows, computed for all ``by`` groups at once.

Rows are first counted per distinct score. Every metric is then derived from cumulative sums over these
thresholds, which stay distributed across the cluster however large a single group is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import double_sql, is_finite
from tillwatch.plans.joins import lookup
from tillwatch.plans.ordering import overall, scan, cumulative
from tillwatch.plans.quantiles import quantile_cuts_sql, with_cut_ranks
from tillwatch.plans.reshape import prevent_filter_pushdown
from tillwatch.policy import DECISION_THRESHOLD
from tillwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN

METRICS = ["auc_roc", "average_precision", "precision", "recall", "f1"]

# Aggregates over the per-threshold counts. In the AUC, a tie between a fraud and a legitimate row counts as 0.5.
AUC_SQL = (
    "try_divide(sum(legits * (tp - frauds / 2)), double(sum(frauds)) * sum(legits))"
)
AVERAGE_PRECISION_SQL = "try_divide(sum(frauds * (tp / (tp + fp))), sum(frauds))"


def filter_valid_scores(
    df: DataFrame, score_column: str = PROBABILITY_COLUMN
) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite score."""
    return df.filter(F.col(LABEL_COLUMN).isin(0, 1) & is_finite(score_column))


def aggregate_by_threshold(
    df: DataFrame, by: Sequence[str], score_column: str = PROBABILITY_COLUMN
) -> DataFrame:
    """Return one row per group and distinct score (``threshold``), ranked by ``level`` with 1 for the highest.

    ``frauds`` and ``legits`` count rows with exactly that score, and ``tp`` and ``fp`` rows with at least that score.
    ``n_frauds``, ``n_legits`` and ``n_levels`` are group totals.
    """
    scores = df.select(
        *by,
        LABEL_COLUMN,
        prevent_filter_pushdown(F.col(score_column).cast("double")).alias("threshold"),
    )
    counts = (
        filter_valid_scores(scores, "threshold")
        .groupBy(*by, "threshold")
        .agg(
            F.expr(f"count_if({LABEL_COLUMN} = 1) as frauds"),
            F.expr(f"count_if({LABEL_COLUMN} = 0) as legits"),
        )
    )
    return scan(
        counts.withColumn("one", F.lit(1)),
        by,
        [F.desc("threshold")],
        level=cumulative("one"),
        tp=cumulative("frauds"),
        fp=cumulative("legits"),
        n_levels=overall("one"),
        n_frauds=overall("frauds"),
        n_legits=overall("legits"),
    ).drop("one")


def classification_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Return SQL for precision, recall and F1 from confusion counts. Each metric is 0 if its denominator is 0."""
    return {
        "precision": f"coalesce(try_divide({tp}, {tp} + {fp}), 0)",
        "recall": f"coalesce(try_divide({tp}, {tp} + {fn}), 0)",
        "f1": f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0)",
    }


def classification_metric_columns(
    tp: str = "tp", fp: str = "fp", fn: str = "fn"
) -> list[Column]:
    """Build the ``precision``, ``recall`` and ``f1`` columns from confusion counts."""
    return [
        F.expr(f"{sql} as {name}")
        for name, sql in classification_metrics_sql(tp, fp, fn).items()
    ]


def evaluate(
    df: DataFrame,
    by: Sequence[str],
    score_column: str = PROBABILITY_COLUMN,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ROC AUC, non-interpolated average precision, and precision, recall and F1 at ``threshold`` (inclusive)."""
    is_flagged = f"threshold >= {double_sql(threshold)}"
    aggregations = (
        "sum(frauds + legits) as n_rows",
        "sum(frauds) as n_frauds",
        f"{AUC_SQL} as auc_roc",
        f"{AVERAGE_PRECISION_SQL} as average_precision",
        f"sum(if({is_flagged}, frauds, 0)) as caught",
        f"sum(if({is_flagged}, legits, 0)) as false_alarms",
    )
    summary = (
        aggregate_by_threshold(df, by, score_column)
        .groupBy(*by)
        .agg(*map(F.expr, aggregations))
    )
    threshold_metrics = classification_metric_columns(
        "caught", "false_alarms", "(n_frauds - caught)"
    )
    return summary.select(
        *by, "n_rows", "n_frauds", "auc_roc", "average_precision", *threshold_metrics
    )


def estimate_ranking_metrics(
    df: DataFrame, by: Sequence[str], n_cuts: int = 2000
) -> DataFrame:
    """Estimate ROC AUC and average precision in two passes, with no shuffle that grows with the row count.

    Scores are binned at quantiles of the fraud scores, and a score equal to a cut point gets its own bin.
    Only the ordering within bins between cut points is lost, and each holds at most ``1.4 / n_cuts`` of the
    frauds, regardless of the score distribution. The AUC error is at most half of that.
    """
    scored = filter_valid_scores(df).select(*by, LABEL_COLUMN, PROBABILITY_COLUMN)
    frauds = scored.filter(F.col(LABEL_COLUMN) == 1)
    cuts = frauds.groupBy(*by).agg(
        F.expr(quantile_cuts_sql(PROBABILITY_COLUMN, n_cuts)).alias("cuts")
    )
    ranked = with_cut_ranks(
        lookup(scored, cuts, by), PROBABILITY_COLUMN, "cuts", n_cuts
    )
    bin_counts = aggregate_by_threshold(
        ranked.withColumn(
            "bin", F.expr("2 * cuts_below + int(cuts_upto > cuts_below)")
        ),
        by,
        "bin",
    )
    # Even-numbered bins lie between cut points. Assume a fraud there ranks below half of the bin's other rows.
    estimated_tp = "if(threshold % 2 = 0, tp - (frauds - 1) / 2, tp)"
    estimated_fp = "if(threshold % 2 = 0, fp - legits / 2, fp)"
    return bin_counts.groupBy(*by).agg(
        F.expr("sum(frauds + legits) as n_rows"),
        F.expr("sum(frauds) as n_frauds"),
        F.expr(f"{AUC_SQL} as auc_roc"),
        F.expr(
            f"try_divide(sum(frauds * {estimated_tp} / ({estimated_tp} + {estimated_fp})), sum(frauds)) as average_precision"
        ),
    )


def compute_roc_curve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the full ROC curve, starting at the origin, for each group that contains both classes."""
    point = "struct(level as point_no, threshold, fp / n_legits as fpr, tp / n_frauds as tpr)"
    origin = "struct(0L as point_no, double(null) as threshold, 0d as fpr, 0d as tpr)"
    threshold_counts = aggregate_by_threshold(df, by).filter(
        "n_frauds > 0 and n_legits > 0"
    )
    return _build_curve_points(threshold_counts, by, point, origin)


def compute_precision_recall_curve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the full PR curve for each group with a fraud, numbered by ascending score and ending at recall 0."""
    point = """struct(n_levels - level + 1 as point_no, threshold,
        tp / (tp + fp) as precision, tp / n_frauds as recall)"""
    end_point = "struct(n_levels + 1 as point_no, double(null) as threshold, 1d as precision, 0d as recall)"
    return _build_curve_points(
        aggregate_by_threshold(df, by).filter("n_frauds > 0"), by, point, end_point
    )


def confusion_count_columns(is_flagged: str) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates from a SQL predicate for whether a row is flagged."""
    cells = {"tp": (1, ""), "fp": (0, ""), "fn": (1, "not"), "tn": (0, "not")}
    return [
        F.expr(
            f"count_if({LABEL_COLUMN} = {label} and {negation} ({is_flagged})) as {name}"
        )
        for name, (label, negation) in cells.items()
    ]


def compute_confusion_matrix(
    df: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return all four confusion matrix cells for each group, including those with a zero count."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual_label, predicted_label, n_rows)"
    return _aggregate_confusion_counts(df, by, threshold).selectExpr(*by, cells)


def build_classification_report(
    df: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return precision, recall, F1 and support per class, their macro and weighted averages, and accuracy."""
    normal_metrics = classification_metrics_sql("tn", "fn", "fp")
    fraud_metrics = classification_metrics_sql("tp", "fp", "fn")
    n_normal = "(tn + fp)"
    n_fraud = "(tp + fn)"
    n_rows = "(tn + fp + tp + fn)"

    def build_row_sql(
        title: str, normal_weight: str, fraud_weight: str, support: str
    ) -> str:
        weighted_metrics = ", ".join(
            f"({normal_weight} * {normal_metrics[name]} + {fraud_weight} * {fraud_metrics[name]})"
            f" / ({normal_weight} + {fraud_weight}) as {name}"
            for name in normal_metrics
        )
        return f"struct('{title}' as report_line, {weighted_metrics}, {support} as support)"

    report_rows = (
        build_row_sql("Normal", "1", "0", n_normal),
        build_row_sql("Fraud", "0", "1", n_fraud),
        build_row_sql("macro avg", "1", "1", n_rows),
        build_row_sql("weighted avg", n_normal, n_fraud, n_rows),
    )
    return _aggregate_confusion_counts(df, by, threshold).selectExpr(
        *by,
        f"inline(array({', '.join(report_rows)}))",
        f"(tp + tn) / {n_rows} as accuracy",
    )


def _aggregate_confusion_counts(
    df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    counts = confusion_count_columns(f"{PROBABILITY_COLUMN} >= {double_sql(threshold)}")
    return (
        filter_valid_scores(df)
        .groupBy(*by)
        .agg(*counts)
        .filter("tp + fp + fn + tn > 0")
    )


def _build_curve_points(
    threshold_counts: DataFrame, by: Sequence[str], point: str, end_point: str
) -> DataFrame:
    """Emit one curve point per threshold. The highest also emits the end point, where no row is flagged."""
    return threshold_counts.selectExpr(
        *by, f"inline(if(level = 1, array({point}, {end_point}), array({point})))"
    )
