"""The four fraud classifiers, each paired with its fitted preprocessor.

Models use only the request fields and features derived from them, so they can score transactions, logged
predictions and live requests regardless of which dataset they were trained on.

Small training sets are fitted with MLlib estimators. Large ones use block-wise implementations of the same
algorithms, which train on all rows at a fraction of the per-row cost. Both paths produce an MLlib model.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import NotFittedError
from tillwatch.models.boosting import fit_boosted
from tillwatch.models.forest import fit_forest
from tillwatch.models.logistic import fit_logistic
from tillwatch.operators.oversampling import oversample
from tillwatch.operators.preprocessing import Preprocessor
from tillwatch.operators.sampling import (
    balanced_weight,
    fixed_weight,
    label_counts,
    labelled,
)
from tillwatch.operators.thresholds import find_best_thresholds
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.reshape import prevent_filter_pushdown
from tillwatch.policy import DECISION_THRESHOLD, SEED
from tillwatch.schema import (
    LABEL_COLUMN,
    PROBABILITY_COLUMN,
    REQUEST_FIELDS,
    REQUEST_BOOLEAN_FIELDS,
)
from tillwatch.sources.storage import exists, materialize, read_document, write_document
from tillwatch.sources.tables import create_small_dataframe


class _ModelSpec(NamedTuple):
    estimator: type
    model: type
    defaults: dict[str, Any]
    is_balanced: bool = True


_BOOSTING = {
    "maxIter": 100,
    "maxDepth": 6,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "seed": SEED,
}
_FOREST = {
    "numTrees": 100,
    "maxDepth": 10,
    "minInstancesPerNode": 2,
    "cacheNodeIds": True,
    "seed": SEED,
}
_LOGISTIC = {"maxIter": 1000, "family": "binomial", "standardization": False}
_KINDS = {
    "logistic": _ModelSpec(LogisticRegression, LogisticRegressionModel, _LOGISTIC),
    "random_forest": _ModelSpec(
        RandomForestClassifier, RandomForestClassificationModel, _FOREST
    ),
    "boosted_weighted": _ModelSpec(
        GBTClassifier, GBTClassificationModel, _BOOSTING, is_balanced=False
    ),
    "boosted_balanced": _ModelSpec(GBTClassifier, GBTClassificationModel, _BOOSTING),
}
MODEL_KINDS = tuple(_KINDS)
BOOSTED_KINDS = ("boosted_weighted", "boosted_balanced")
# Clipping bound in standard deviations: far beyond any real value, but small enough that scores cannot overflow.
LARGEST_INPUT = 1e12

_MANIFEST = "model.json"
# Training makes hundreds of passes over the data, so small datasets run faster with fewer tasks.
_LEAST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 1_000_000
# Below this row count, Python task startup overhead outweighs the gain from block-wise training.
_LEAST_ROWS_FOR_BLOCKS = 200_000
# Parameter overrides supported by block-wise training. Any other override falls back to the MLlib estimators.
_BLOCK_PARAMS = set(
    "maxIter regParam maxDepth minInstancesPerNode seed stepSize subsamplingRate numTrees".split()
)
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def validate_model_kind(kind: str) -> None:
    """Raise ``ValueError`` if the model kind is unknown."""
    if kind not in _KINDS:
        raise ValueError(f"Unknown model kind {kind!r}; choose from {MODEL_KINDS}")


@dataclass(frozen=True)
class FraudModel:
    """A trained classifier with its preprocessor, parameters and decision threshold.

    Scaled inputs are clipped to +/- ``largest_input``. ``version`` is 0 unless the model was loaded from a registry.
    """

    kind: str
    params: dict[str, Any]
    preprocessor: Preprocessor
    classifier: Model
    threshold: float = DECISION_THRESHOLD
    largest_input: float = LARGEST_INPUT
    version: int = 0

    @property
    def feature_names(self) -> list[str]:
        """The unprocessed column names, in feature vector order."""
        return [
            *self.preprocessor.scaler.columns,
            *self.preprocessor.encoders.sizes,
            *REQUEST_BOOLEAN_FIELDS,
        ]

    def score(self, rows: DataFrame, output_col: str = PROBABILITY_COLUMN) -> DataFrame:
        """Add the fraud probability column. Rows with missing fields or unseen categories are also scored."""
        return self._with_output(rows, output_col, "probability")

    def with_log_odds(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a logistic model's fraud log-odds, which retain precision when the probability is close to 1."""
        if self.kind != "logistic":
            raise ValueError(f"A {self.kind} model gives no log-odds")
        return self._with_output(rows, output_col, "rawPrediction")

    def predict(self, rows: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add the fraud probability and a ``prediction`` column that is 1 at or above the threshold."""
        threshold = self.threshold if threshold is None else threshold
        return self.score(rows).withColumn(
            "prediction", (F.col(PROBABILITY_COLUMN) >= threshold).cast("int")
        )

    def with_best_threshold(
        self, validation_df: DataFrame, metric: str = "f1"
    ) -> "FraudModel":
        """Return a copy with the threshold optimized for 'f1', 'precision' or 'recall' on labelled rows."""
        best_row = find_best_thresholds(self.score(validation_df), [], [metric]).first()
        if best_row is None:
            raise ValueError("There are no frauds to choose a threshold by")
        return replace(self, threshold=best_row.threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The manifest is written last, so a partial save cannot be loaded."""
        save_tasks = (
            lambda: self.preprocessor.save(f"{folder}/preprocessor"),
            lambda: self.classifier.save(f"{folder}/classifier"),
        )
        run_concurrently(spark, save_tasks)
        manifest = {
            name: getattr(self, name)
            for name in ("kind", "params", "threshold", "largest_input")
        }
        write_document(spark, f"{folder}/{_MANIFEST}", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FraudModel":
        """Load a model written by :meth:`save`."""
        if not exists(spark, f"{folder}/{_MANIFEST}"):
            raise NotFittedError(f"No fitted model in {folder}")
        manifest = read_document(spark, f"{folder}/{_MANIFEST}")
        return cls(
            preprocessor=Preprocessor.load(spark, f"{folder}/preprocessor"),
            classifier=_KINDS[manifest["kind"]].model.load(f"{folder}/classifier"),
            **manifest,
        )

    def _with_output(self, rows: DataFrame, output_col: str, output: str) -> DataFrame:
        packed_df = rows.drop(output_col).select(
            F.struct("*").alias("_row"), *REQUEST_FIELDS
        )
        inputs_df = _build_model_inputs(
            self.preprocessor, self.largest_input, packed_df, "_row"
        )
        scored_df = self.classifier.transform(
            _assemble_vectors(inputs_df, self.preprocessor, "_row")
        )
        return scored_df.select(
            "_row.*",
            prevent_filter_pushdown(vector_to_array(F.col(output))[1]).alias(
                output_col
            ),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, prepared once and reused to train multiple models."""

    preprocessor: Preprocessor
    vectors: DataFrame
    label_counts: dict[int, int]
    largest_input: float = LARGEST_INPUT

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        balance: bool = False,
        largest_input: float = LARGEST_INPUT,
    ) -> "TrainingSet":
        """Fit the preprocessor and vectorize the labelled rows. ``balance`` oversamples the minority class."""
        rows = labelled(rows)
        class_counts, preprocessor = run_concurrently(
            rows.sparkSession,
            (
                lambda: label_counts(rows),
                lambda: Preprocessor().fit(rows.select(*REQUEST_FIELDS)),
            ),
        )
        if not class_counts:
            raise ValueError("There are no rows labelled 0 or 1 to train on")
        if balance and len(class_counts) == 2 and min(class_counts.values()) > 1:
            inputs_df = materialize(
                _build_model_inputs(
                    preprocessor, largest_input, rows, "row_id", LABEL_COLUMN
                )
            )
            inputs_df = oversample(
                inputs_df,
                _input_names(preprocessor),
                minority=min(class_counts, key=class_counts.get),
            )
            class_counts = dict.fromkeys(class_counts, max(class_counts.values()))
        else:
            inputs_df = _build_model_inputs(
                preprocessor, largest_input, rows, LABEL_COLUMN
            )
        return cls(
            preprocessor,
            prepare_training_data(
                _assemble_vectors(inputs_df, preprocessor, LABEL_COLUMN), class_counts
            ),
            class_counts,
            largest_input,
        )

    @property
    def n_rows(self) -> int:
        """The number of training rows, including synthetic ones."""
        return sum(self.label_counts.values())

    def weight(self, kind: str) -> Column:
        """Return the sample weight column: fixed for 'boosted_weighted', class-balanced otherwise."""
        return (
            balanced_weight(self.label_counts)
            if _KINDS[kind].is_balanced
            else fixed_weight()
        )

    def fit(self, kind: str, **overrides: Any) -> FraudModel:
        """Train one of :data:`MODEL_KINDS`. Keyword arguments override the MLlib estimator's parameters."""
        return self.fit_each(kind, [overrides])[0]

    def fit_each(
        self, kind: str, overrides: Sequence[dict[str, Any]]
    ) -> list[FraudModel]:
        """Train one model of the given kind for each set of parameter overrides."""
        validate_model_kind(kind)
        # MLlib averages the loss, so this L2 penalty adds half the squared coefficients to the summed loss.
        regularization = {"regParam": 1 / self.n_rows} if kind == "logistic" else {}
        defaults = _KINDS[kind].defaults | regularization
        param_maps = [defaults | override for override in overrides]
        supports_blocks = all(
            override.keys() <= _BLOCK_PARAMS & defaults.keys() for override in overrides
        )
        use_blocks = (
            supports_blocks
            and is_large_training_set(self.n_rows)
            and len(self.label_counts) == 2
        )
        classifiers = (self._fit_in_blocks if use_blocks else self._fit_with_mllib)(
            kind, param_maps
        )
        return [
            FraudModel(
                kind,
                params,
                self.preprocessor,
                classifier,
                largest_input=self.largest_input,
            )
            for params, classifier in zip(param_maps, classifiers)
        ]

    def _fit_with_mllib(
        self, kind: str, param_maps: Sequence[dict[str, Any]]
    ) -> list[Model]:
        weighted_df = self.vectors.withColumn("weight", self.weight(kind))
        estimators = [
            _KINDS[kind].estimator(labelCol=LABEL_COLUMN, weightCol="weight", **params)
            for params in param_maps
        ]
        return run_concurrently(
            weighted_df.sparkSession,
            [
                lambda estimator=estimator: estimator.fit(weighted_df)
                for estimator in estimators
            ],
        )

    def _fit_in_blocks(
        self, kind: str, param_maps: Sequence[dict[str, Any]]
    ) -> list[Model]:
        labels_df = create_small_dataframe(
            self.vectors.sparkSession, [[0], [1]], f"{LABEL_COLUMN} int"
        )
        class_weights = np.array(
            [
                weight
                for _, weight in sorted(
                    labels_df.select(LABEL_COLUMN, self.weight(kind)).collect()
                )
            ]
        )
        if kind == "logistic":
            return fit_logistic(self.vectors, class_weights, param_maps)
        fit_trees = fit_boosted if kind in BOOSTED_KINDS else fit_forest
        return [
            fit_trees(self.vectors, class_weights, self.n_rows, params)
            for params in param_maps
        ]


def is_large_training_set(n_rows: int) -> bool:
    """Return whether the row count is large enough for block-wise training."""
    return n_rows >= _LEAST_ROWS_FOR_BLOCKS


def prepare_training_data(
    vectors_df: DataFrame, class_counts: dict[int, int]
) -> DataFrame:
    """Repartition labelled vectors evenly and materialize them for iterative training."""
    spark = vectors_df.sparkSession
    n_rows = sum(class_counts.values())
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_large_training_set(n_rows):
        # Every pass incurs per-task overhead, so use the fewest full waves of tasks that the partition size limit allows.
        n_cores = spark.sparkContext.defaultParallelism
        max_partitions = n_cores * math.ceil(n_rows / n_cores / _MOST_ROWS_PER_TASK)
    n_partitions = min(max_partitions, math.ceil(n_rows / _LEAST_ROWS_PER_TASK))
    label = (
        F.col(LABEL_COLUMN).cast("double").alias(LABEL_COLUMN, metadata=_TWO_CLASSES)
    )
    return materialize(vectors_df.select(label, "features").repartition(n_partitions))


def _input_names(preprocessor: Preprocessor) -> list[str]:
    return [*preprocessor.feature_names, *REQUEST_BOOLEAN_FIELDS]


def _build_model_inputs(
    preprocessor: Preprocessor,
    largest_input: float,
    rows: DataFrame,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the preprocessed features as clipped doubles. Nulls are imputed with 0, the training mean after scaling."""
    feature_exprs = [
        f"least(greatest(coalesce(double({name}), 0), -{largest_input}d), {largest_input}d) as {name}"
        for name in _input_names(preprocessor)
    ]
    return preprocessor.transform(
        rows.select(*passthrough_cols, *REQUEST_FIELDS)
    ).selectExpr(*passthrough_cols, *feature_exprs)


def _assemble_vectors(
    inputs_df: DataFrame, preprocessor: Preprocessor, passthrough_col: str
) -> DataFrame:
    return inputs_df.select(
        passthrough_col,
        array_to_vector(F.array(*_input_names(preprocessor))).alias("features"),
    )
