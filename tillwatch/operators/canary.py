"""Canary analysis: test whether a staged model serving a share of traffic catches more fraud than production."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import null_as_false, or_zero
from tillwatch.functions.tails import normal_upper_tail
from tillwatch.operators.evaluation import confusion_count_columns
from tillwatch.operators.labels import get_prediction_outcomes
from tillwatch.operators.performance import IS_FLAGGED_SQL
from tillwatch.schema import PRODUCTION, STAGING
from tillwatch.sources.storage import materialize

SIGNIFICANCE_LEVEL = 0.05

_COMPARISON_GROUPS = ("canary", "production")
_METRIC_SQL_TEMPLATES = {
    "labeled": "{0}.tp + {0}.fp + {0}.fn + {0}.tn",
    "frauds": "{0}.tp + {0}.fn",
    "catch_rate": "try_divide({0}.tp, {0}.tp + {0}.fn)",
    "false_positive_rate": "try_divide({0}.fp, {0}.fp + {0}.tn)",
}


def compare_with_production(
    prediction_log_df: DataFrame,
    verdicts_df: DataFrame,
    versions_df: DataFrame,
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run a one-sided two-proportion z-test of each staged version's recall against the highest production version's.

    Each transaction is attributed to the version that scored it last. Only days on which both versions served traffic
    are compared, so a shift in the fraud mix is not mistaken for a better model. The result is empty if no version
    is in production.
    """
    production_version = (
        versions_df.filter(F.col("model_stage") == PRODUCTION)
        .agg(F.max("model_version"))
        .first()[0]
    )
    canaries_df = versions_df.filter(
        (F.col("model_stage") == STAGING) & F.lit(production_version is not None)
    ).select("model_version")
    daily_counts_df = materialize(
        get_prediction_outcomes(
            prediction_log_df, verdicts_df, ["model_version"], "left"
        )
        .groupBy("model_version", F.to_date("scored_at").alias("day"))
        .agg(F.struct(*confusion_count_columns(IS_FLAGGED_SQL)).alias("canary"))
    )
    production_counts_df = daily_counts_df.filter(
        F.col("model_version") == production_version
    ).selectExpr("day", "canary as production")

    def sum_confusion_counts(group: str) -> Column:
        count_cols = [
            or_zero(F.sum(f"{group}.{outcome}")).alias(outcome)
            for outcome in ("tp", "fp", "fn", "tn")
        ]
        return F.struct(*count_cols).alias(group)

    totals_df = (
        canaries_df.join(
            daily_counts_df.join(production_counts_df, "day"), "model_version", "left"
        )
        .groupBy(F.col("model_version").alias("canary_version"))
        .agg(
            F.count("day").alias("shared_days"),
            *map(sum_confusion_counts, _COMPARISON_GROUPS),
        )
        .withColumn("production_version", F.lit(production_version).cast("bigint"))
    )
    pooled_rate_sql = (
        "try_divide(canary.tp + production.tp, canary_frauds + production_frauds)"
    )
    standard_error_sql = f"sqrt({pooled_rate_sql} * (1 - {pooled_rate_sql}) * (try_divide(1, canary_frauds) + try_divide(1, production_frauds)))"
    results_df = totals_df.selectExpr(
        "canary_version",
        "production_version",
        "shared_days",
        *[
            f"{template.format(group)} as {group}_{metric}"
            for metric, template in _METRIC_SQL_TEMPLATES.items()
            for group in _COMPARISON_GROUPS
        ],
        f"try_divide(canary_catch_rate - production_catch_rate, {standard_error_sql}) as z_score",
    ).withColumn("p_value", normal_upper_tail(F.col("z_score")))
    return results_df.withColumn(
        "canary_better", null_as_false(F.col("p_value") < significance)
    )
