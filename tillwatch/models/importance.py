"""Feature importance rankings for fraud models."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import double_sql
from tillwatch.models.classifier import FraudModel, prepare_training_data
from tillwatch.operators.oversampling import select_valid_rows
from tillwatch.operators.sampling import balanced_weight, label_counts
from tillwatch.operators.scaling import fit_scaler
from tillwatch.schema import (
    LABEL_COLUMN,
    REQUEST_BOOLEAN_FIELDS,
    REQUEST_NUMERIC_FIELDS,
)
from tillwatch.sources.tables import create_small_dataframe

_MAX_NEWTON_STEPS = 20


def feature_importance(
    spark: SparkSession, model: FraudModel, top_n: int | None = None
) -> DataFrame:
    """Rank features by share of impurity reduction (tree models) or absolute coefficient (logistic model)."""
    classifier = model.classifier
    weights = (
        classifier.coefficients
        if model.kind == "logistic"
        else classifier.featureImportances
    )
    return _rank_feature_importances(
        spark, model.feature_names, weights.toArray().tolist(), top_n
    ).drop("coefficient")


def field_coefficients(
    transactions_df: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Rank the numeric and boolean request fields by absolute coefficient in a class-balanced logistic model.

    The fields are standardized and no derived features are added, so the coefficients are comparable and
    interpretable. Only complete rows are used, and the result is empty unless both classes are present.
    """
    spark = transactions_df.sparkSession
    fields = [*REQUEST_NUMERIC_FIELDS, *REQUEST_BOOLEAN_FIELDS]
    valid_df = select_valid_rows(
        transactions_df.withColumns(
            {name: F.col(name).cast("int") for name in REQUEST_BOOLEAN_FIELDS}
        ),
        fields,
    )
    class_counts = label_counts(valid_df)
    if len(class_counts) < 2:
        return _rank_feature_importances(spark, [], [], top_n)
    scaled_df = fit_scaler(valid_df, fields).transform(valid_df)
    vectors_df = prepare_training_data(
        scaled_df.withColumn("features", array_to_vector(F.array(*fields))),
        class_counts,
    )
    weighted_df = vectors_df.withColumn("weight", balanced_weight(class_counts))
    estimator = LogisticRegression(
        labelCol=LABEL_COLUMN,
        weightCol="weight",
        regParam=1 / sum(class_counts.values()),
        standardization=False,
        maxIter=1000,
    )
    model = estimator.fit(weighted_df)
    *coefficients, _ = _refine_with_newton_steps(
        weighted_df, np.append(model.coefficients.toArray(), model.intercept)
    ).tolist()
    return _rank_feature_importances(spark, fields, coefficients, top_n)


def _refine_with_newton_steps(
    weighted_df: DataFrame, solution: np.ndarray
) -> np.ndarray:
    """Refine a near-optimal solution (intercept last) with Newton's method, running one aggregation per step.

    MLlib stops once the loss plateaus, which leaves the coefficients accurate to only a few digits.
    """
    n_params = len(solution)
    inputs_df = weighted_df.withColumn(
        "x", F.array_append(vector_to_array(F.col("features")), 1.0)
    )
    penalty = np.diag([1.0] * (n_params - 1) + [0.0])
    upper_indices = np.triu_indices(n_params)
    gradient_sql = ", ".join(f"sum(slope * x[{i}])" for i in range(n_params))
    hessian_sql = ", ".join(
        f"sum(bend * x[{i}] * x[{j}])" for i, j in zip(*upper_indices)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        margin_sql = " + ".join(
            f"{double_sql(value)} * x[{i}]" for i, value in enumerate(solution.tolist())
        )
        derivatives_df = inputs_df.selectExpr(
            "x",
            f"1 / (1 + exp(-({margin_sql}))) as p",
            f"weight * (p - {LABEL_COLUMN}) as slope",
            "weight * p * (1 - p) as bend",
        )
        gradient, upper_triangle = derivatives_df.selectExpr(
            f"array({gradient_sql})", f"array({hessian_sql})"
        ).first()
        hessian = np.zeros((n_params, n_params))
        hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ solution)
        solution = solution - step
        # Convergence is quadratic, so the remaining error is roughly the square of the step size.
        if np.abs(step).max() < 1e-6:
            break
    return solution


def _rank_feature_importances(
    spark: SparkSession,
    feature_names: Sequence[str],
    weights: Sequence[float],
    top_n: int | None,
) -> DataFrame:
    ranked_features = sorted(
        zip(feature_names, weights), key=lambda pair: (-abs(pair[1]), pair[0])
    )[:top_n]
    rows = [
        (name, weight, abs(weight), rank)
        for rank, (name, weight) in enumerate(ranked_features, 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, coefficient double, importance double, importance_rank int",
    )
