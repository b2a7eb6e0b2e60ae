"""Reads and idempotent writes for date-partitioned datasets."""

import datetime
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources.files import build_writer
from tillwatch.sources.storage import list_children, exists


def replace_partitions(
    df: DataFrame,
    folder: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
    arranged: bool = False,
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Rebalancing splits a large partition across tasks and writes a small one as a single file. Set
    ``arranged`` to skip that shuffle when each task already holds only a few output partitions.
    """
    if not partition_columns:
        raise ValueError(
            "Without a partition column the write would replace the whole folder"
        )
    output_df = df if arranged else df.hint("rebalance", *partition_columns)
    writer = (
        build_writer(output_df, file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_columns).save(folder)


def append_new(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    date_column: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Idempotently append the rows whose keys are not stored yet. ``df`` must already be deduplicated.

    If ``date_column`` is given, the dataset is partitioned by it. Duplicates of a row share its date, so
    existing keys are read only from the partitions present in ``df``.
    """
    new_df = df
    partition_columns = [date_column] if date_column else []
    if exists(df.sparkSession, folder):
        existing_df = read_partitions(df.sparkSession, folder, df.schema, file_format)
        if date_column:
            existing_df = existing_df.filter(
                F.col(date_column).isin(collect_partition_values(df, date_column))
            )
        new_df = df.join(existing_df, list(keys), "left_anti").select(*df.columns)
    build_writer(new_df.hint("rebalance", *partition_columns), file_format).mode(
        "append"
    ).partitionBy(*partition_columns).save(folder)


def read_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the dataset with columns in schema order. Return an empty DataFrame if nothing has been written."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [folder] if exists(spark, folder) else []
    return (
        spark.read.format(file_format)
        .schema(struct_type)
        .load(paths)
        .select(*struct_type.names)
    )


def collect_partition_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the sorted distinct dates or hours. Their count is bounded by the time range, not the data volume."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


def list_partition_dates(spark: SparkSession, folder: str) -> list[datetime.date]:
    """Return the sorted dates of a date-partitioned dataset, parsed from its partition folder names."""
    return [
        datetime.date.fromisoformat(name.partition("=")[2])
        for name in list_children(spark, folder)
        if "=" in name
    ]
