"""Drift reports that compare two datasets, with per-column statistics describing each distribution shift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.drift import Reference, get_common_columns, with_drift_score
from tillwatch.operators.encoding import encoded_name
from tillwatch.operators.features import ENGINEERED_FEATURES, with_engineered_features
from tillwatch.policy import DEFAULT_DRIFT_POLICY, DriftPolicy
from tillwatch.schema import RAW_STRING_COLUMNS, REQUEST_FIELDS
from tillwatch.sources.files import (
    KNOWN_COLUMN_TYPES,
    infer_format,
    read_table,
    get_column_names,
)
from tillwatch.sources.storage import write_document
from tillwatch.sources.tables import create_small_dataframe

_DRIFT_SUMMARY_COLUMNS = ("drift_score", "drift_detected", "severe_drift")
_PROCESSED_TYPES = dict.fromkeys(
    [*ENGINEERED_FEATURES, *map(encoded_name, RAW_STRING_COLUMNS)], "double"
)


def write_drift_report(
    spark: SparkSession,
    reference: DataFrame | str,
    current: DataFrame | str,
    path: str,
    ignore: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Test the columns common to both datasets for drift, write the report as JSON, and return it.

    Each dataset is a DataFrame or a CSV or Parquet path. The result has one row per column. CSV column types are
    resolved from ``types``, then the other dataset, then the declared and processed table schemas. An unresolved
    type raises an error, because testing a numeric column as strings would hide its drift.
    """
    dfs = _read_typed_datasets(spark, (reference, current), types or {}, ignore=ignore)
    return _write_report(*dfs, path, policy)


def write_feature_drift_report(
    spark: SparkSession,
    reference: DataFrame | str,
    current: DataFrame | str,
    path: str,
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
) -> DataFrame:
    """Like :func:`write_drift_report`, but for the model inputs: the request fields and engineered features."""
    dfs = _read_typed_datasets(spark, (reference, current), {}, columns=REQUEST_FIELDS)
    return _write_report(*map(with_engineered_features, dfs), path, policy)


def _read_typed_datasets(
    spark: SparkSession,
    sources: Sequence[DataFrame | str],
    types: Mapping[str, str],
    columns: Sequence[str] = (),
    ignore: Sequence[str] = (),
) -> list[DataFrame]:
    columns = columns or get_common_columns(
        *(get_column_names(spark, source) for source in sources), ignore
    )
    known_types = KNOWN_COLUMN_TYPES | _PROCESSED_TYPES
    for source in sources:
        if isinstance(source, DataFrame) or infer_format(source) != "csv":
            known_types |= read_table(spark, source).dtypes
    # Integer columns may have been scaled, and the drift tests cast all numeric values to double anyway.
    known_types = {
        name: "double" if data_type.endswith("int") else data_type
        for name, data_type in known_types.items()
    }
    return [
        read_table(
            spark, source, {**known_types, **types}, columns, keep_empty_texts=True
        )
        for source in sources
    ]


def _write_report(
    reference: DataFrame, current: DataFrame, path: str, policy: DriftPolicy
) -> DataFrame:
    spark = reference.sparkSession
    test_results_df = Reference.of(reference, reference.columns).report(
        current, policy=policy
    )
    report_df = with_drift_score(test_results_df, policy=policy)
    rows = sorted(report_df.collect())
    document = {
        **{name: rows[0][name] for name in _DRIFT_SUMMARY_COLUMNS},
        "columns": [
            {name: row[name] for name in test_results_df.columns} for row in rows
        ],
    }
    write_document(spark, path, document)
    return create_small_dataframe(spark, rows, report_df.schema)
