"""Load the declared tables from a folder containing one ``NAME.parquet`` per table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schema import TABLE_SCHEMAS, to_ddl
from tillwatch.session import apply_default_conf
from tillwatch.sources.storage import exists


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        apply_default_conf(spark)
        .read.schema(to_ddl(TABLE_SCHEMAS[table_name]))
        .parquet(f"{folder}/{table_name}.parquet")
    )


def load_if_present(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame | None:
    """Read an optional table, or return None if it does not exist."""
    return (
        load(spark, folder, table_name)
        if exists(spark, f"{folder}/{table_name}.parquet")
        else None
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
