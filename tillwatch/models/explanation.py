"""Explain payment scores with exact Shapley values of the request fields, for any model kind.

Each payment is compared with a baseline legitimate payment. A coalition takes some fields from the payment
and the rest from the baseline. All coalitions are rows of one DataFrame, scored in a single pass. Derived
features are recomputed per coalition, so contributions are attributed to fields that an analyst can see.

No feature depends on more than two fields, so the logistic model's log-odds have no three-way interactions.
A field's Shapley value is then the mean of its marginal contributions when added first and last, which takes
24 coalitions. Tree models need all 2,048 and are explained on the probability scale.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import double_sql, finite_or_null
from tillwatch.models.classifier import FraudModel
from tillwatch.operators.drift import category_counts
from tillwatch.schema import (
    LABEL_COLUMN,
    PROBABILITY_COLUMN,
    REQUEST_FIELDS,
    REQUEST_BOOLEAN_FIELDS,
    REQUEST_NUMERIC_FIELDS,
    REQUEST_STRING_FIELDS,
)

_N_FIELDS = len(REQUEST_FIELDS)


def compute_baseline_payment(transactions_df: DataFrame) -> dict[str, Any]:
    """Return the median of each numeric field and the mode of every other field, over legitimate payments."""
    legitimate_df = transactions_df.filter(F.col(LABEL_COLUMN) == 0)
    medians_df = legitimate_df.select(
        *[
            F.percentile_approx(finite_or_null(name), 0.5).alias(name)
            for name in REQUEST_NUMERIC_FIELDS
        ],
        *[
            (F.avg(finite_or_null(name)) > 0.5).alias(name)
            for name in REQUEST_BOOLEAN_FIELDS
        ],
    )
    counts_df = category_counts(legitimate_df, REQUEST_STRING_FIELDS)
    modes_df = counts_df.groupBy("feature").agg(F.max(F.struct("n", "value"))["value"])
    return {**medians_df.first().asDict(), **dict(modes_df.collect())}


def explain(
    model: FraudModel,
    payments_df: DataFrame,
    baseline: dict[str, Any],
    key_cols: Sequence[str],
) -> DataFrame:
    """Return one row per payment and field, ranked by descending contribution to the fraud score.

    On the reported ``scale`` ('log_odds' or 'probability'), a payment's contributions sum to the difference between
    its score and that of the baseline payment, whose probability is ``baseline_probability``.
    """
    is_linear = model.kind == "logistic"
    weights_by_coalition = _coalition_weights(first_and_last_suffice=is_linear)
    coalition_masks = F.expr(f"array({', '.join(map(str, weights_by_coalition))})")
    coalitions_df = payments_df.select(
        *key_cols,
        F.struct(*REQUEST_FIELDS).alias("own"),
        F.posexplode(coalition_masks).alias("mix_no", "mix"),
    ).withColumns(
        {
            name: F.when(
                F.expr(f"getbit(mix, {bit}) = 1"), F.col(f"own.{name}")
            ).otherwise(baseline[name])
            for bit, name in enumerate(REQUEST_FIELDS)
        }
    )

    def build_contribution(bit: int, name: str) -> Column:
        weights_sql = ", ".join(
            double_sql(field_weights[bit])
            for field_weights in weights_by_coalition.values()
        )
        return F.struct(
            F.expr(f"sum(array({weights_sql})[mix_no] * score) as contribution"),
            F.lit(name).alias("feature"),
            F.col(f"own.{name}").cast("string").alias("feature_value"),
            F.lit(baseline[name]).cast("string").alias("typical_value"),
        )

    contributions = F.array(
        *[build_contribution(bit, name) for bit, name in enumerate(REQUEST_FIELDS)]
    )
    probability = 1 / (1 + F.exp(-F.col("score"))) if is_linear else F.col("score")
    explained_df = (
        (model.with_log_odds if is_linear else model.score)(coalitions_df, "score")
        .groupBy(*key_cols, "own")
        .agg(
            F.max_by(probability, "mix").alias(PROBABILITY_COLUMN),
            F.min_by(probability, "mix").alias("baseline_probability"),
            F.sort_array(contributions, asc=False).alias("reasons"),
        )
    )
    return explained_df.select(
        "*", F.posexplode("reasons").alias("place", "reason")
    ).select(
        *key_cols,
        PROBABILITY_COLUMN,
        "baseline_probability",
        *[
            f"reason.{name}"
            for name in ("feature", "feature_value", "typical_value", "contribution")
        ],
        (F.col("place") + 1).alias("contribution_rank"),
        F.lit("log_odds" if is_linear else "probability").alias("scale"),
    )


def _coalition_weights(first_and_last_suffice: bool) -> dict[int, list[float]]:
    """Map each coalition (a bitmask of the fields taken from the payment) to its score's Shapley weight per field."""
    coalition_sizes = (0, _N_FIELDS - 1) if first_and_last_suffice else range(_N_FIELDS)
    weights_by_coalition = defaultdict(lambda: [0.0] * _N_FIELDS)
    for coalition in range(2**_N_FIELDS):
        for bit in range(_N_FIELDS):
            if coalition.bit_count() in coalition_sizes and not coalition >> bit & 1:
                weight = 1 / (
                    len(coalition_sizes)
                    * math.comb(_N_FIELDS - 1, coalition.bit_count())
                )
                weights_by_coalition[coalition][bit] -= weight
                weights_by_coalition[coalition | 1 << bit][bit] += weight
    return weights_by_coalition
