"""Feature engineering, categorical encoding and numeric scaling, fitted once and reused."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tillwatch.errors import NotFittedError
from tillwatch.operators.encoding import Encoders, encoded_name, fit_encoders
from tillwatch.operators.features import with_engineered_features
from tillwatch.operators.rules import LOADER_COLUMNS
from tillwatch.operators.scaling import Scaler, fit_scaler
from tillwatch.plans.parallel import run_concurrently
from tillwatch.schema import LABEL_COLUMN
from tillwatch.sources.storage import exists, read_document, write_document

_MANIFEST_FILENAME = "preprocessor.json"


@dataclass(frozen=True)
class PreprocessorOptions:
    """Configuration for :class:`Preprocessor`.

    Columns in ``passthrough`` are left unchanged, as the label and loader columns always are. If ``by`` is set,
    each group gets its own scaler and encoders, all fitted in the same pass.
    """

    scaling: str = "standard"
    interactions: bool = True
    passthrough: Sequence[str] = ()
    by: Sequence[str] = ()


def split_columns_by_type(
    schema: StructType, excluded_columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the string columns to encode and the numeric columns to scale. Booleans and timestamps are skipped."""
    fields = [field for field in schema if field.name not in excluded_columns]
    return (
        [field.name for field in fields if isinstance(field.dataType, StringType)],
        [field.name for field in fields if isinstance(field.dataType, NumericType)],
    )


class Preprocessor:
    """Transform transactions into numeric features. Accepts :class:`PreprocessorOptions` fields as keywords."""

    def __init__(self, **options: Any) -> None:
        self.options = PreprocessorOptions(**options)
        self._fitted: tuple[Encoders, Scaler] | None = None

    @property
    def encoders(self) -> Encoders:
        """The fitted encoders."""
        return self._parts()[0]

    @property
    def scaler(self) -> Scaler:
        """The fitted scaler."""
        return self._parts()[1]

    @property
    def feature_names(self) -> list[str]:
        """The names of the scaled and encoded output columns."""
        return [*self.scaler.columns, *map(encoded_name, self.encoders.sizes)]

    def fit(self, rows: DataFrame) -> Self:
        """Fit the encoders and scaler on ``rows``, selecting columns by data type."""
        options = self.options
        features_df = with_engineered_features(rows, options.interactions)
        excluded_columns = (
            LABEL_COLUMN,
            *LOADER_COLUMNS,
            *options.passthrough,
            *options.by,
        )
        string_columns, numeric_columns = split_columns_by_type(
            features_df.schema, excluded_columns
        )
        fit_tasks = (
            lambda: fit_encoders(features_df, string_columns, options.by),
            lambda: fit_scaler(
                features_df, numeric_columns, options.scaling, options.by
            ),
        )
        self._fitted = tuple(run_concurrently(rows.sparkSession, fit_tasks))
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply the fitted preprocessing steps. Each row is transformed independently."""
        encoders, scaler = self._parts()
        # Encoding may shuffle, so run it before feature engineering widens the rows.
        features_df = with_engineered_features(
            encoders.transform(rows), self.options.interactions
        )
        return scaler.transform(features_df.drop(*encoders.sizes))

    def fit_transform(self, rows: DataFrame) -> DataFrame:
        """Fit on the rows and transform them."""
        return self.fit(rows).transform(rows)

    def for_group(self, **group_values: Any) -> "Preprocessor":
        """Return one group's preprocessor, e.g. ``for_group(batch_date=day)``, which can be applied to any rows."""
        if set(group_values) != set(self.options.by):
            raise ValueError(f"Name exactly the group columns {list(self.options.by)}")

        def filter_to_group(transformer: Encoders | Scaler) -> Encoders | Scaler:
            params_df = transformer.table
            for name, value in group_values.items():
                params_df = params_df.filter(F.col(name) == value).drop(name)
            return replace(transformer, table=params_df, by=())

        preprocessor = Preprocessor(**{**asdict(self.options), "by": ()})
        preprocessor._fitted = tuple(map(filter_to_group, self._parts()))
        return preprocessor

    def save(self, path: str) -> "Preprocessor":
        """Save to a new directory and return the reloaded preprocessor. The manifest is written last."""
        encoders, scaler = self._parts()
        spark = encoders.table.sparkSession
        group_by = self.options.by
        # Encoders are read one column at a time. Without groups, their sort order is enough for data skipping.
        encoder_partition_columns = [*group_by, "column_name"] if group_by else []
        write_tasks = (
            lambda: encoders.table.write.partitionBy(
                *encoder_partition_columns
            ).parquet(f"{path}/encoders"),
            lambda: scaler.table.hint("rebalance", *group_by)
            .write.partitionBy(*group_by)
            .parquet(f"{path}/scaler"),
        )
        run_concurrently(spark, write_tasks)
        manifest = {
            "options": asdict(self.options),
            "encoded": encoders.sizes,
            "scaled": list(scaler.columns),
            "schemas": {
                "encoders": encoders.table.schema.jsonValue(),
                "scaler": scaler.table.schema.jsonValue(),
            },
        }
        write_document(spark, f"{path}/{_MANIFEST_FILENAME}", manifest)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor written by :meth:`save`."""
        if not exists(spark, f"{path}/{_MANIFEST_FILENAME}"):
            raise NotFittedError(f"No fitted preprocessor in {path}")
        manifest = read_document(spark, f"{path}/{_MANIFEST_FILENAME}")
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in manifest["schemas"].items()
        }
        preprocessor = cls(**manifest["options"])
        group_by = preprocessor.options.by
        preprocessor._fitted = (
            Encoders(tables["encoders"], manifest["encoded"], group_by),
            Scaler(tables["scaler"], manifest["scaled"], group_by),
        )
        return preprocessor

    def _parts(self) -> tuple[Encoders, Scaler]:
        if self._fitted is None:
            raise NotFittedError("Fit or load the preprocessor first")
        return self._fitted
