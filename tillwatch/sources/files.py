"""Read and write tables as CSV, JSON or Parquet, selecting the format by file extension.

Column types are always declared explicitly. Schema inference would read ``card_last4`` as a number.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from tillwatch.errors import SchemaError
from tillwatch.functions.numbers import finite_or_null, or_zero, quoted
from tillwatch.plans.joins import lookup
from tillwatch.plans.ordering import before, scan
from tillwatch.schema import TABLE_SCHEMAS, to_ddl
from tillwatch.session import apply_default_conf, register_pickle_by_value
from tillwatch.sources.storage import exists, materialize, generate_unique_name
from tillwatch.sources.tables import create_small_dataframe

FORMATS = ("csv", "json", "parquet")
KNOWN_COLUMN_TYPES = {
    name: dtype for columns in TABLE_SCHEMAS.values() for name, dtype in columns.items()
}

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Approximate size limit per JSON document, since each one is parsed as a whole.
_MAX_DOCUMENT_BYTES = 16 * 2**20


def infer_format(path: str, allowed_formats: tuple[str, ...] = FORMATS) -> str:
    """Infer the file format from the path's extension, raising ``ValueError`` if it is unsupported."""
    for file_format in allowed_formats:
        if path.rstrip("/").endswith(f".{file_format}"):
            return file_format
    raise ValueError(
        f"Unsupported file format: {path} must end in one of {allowed_formats}"
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory.

    In CSV, nulls and NaN are written as empty fields, and empty strings as ``""``. Each JSON file contains one
    array of records, with NaN and infinity written as null.
    """
    file_format = infer_format(path)
    if file_format == "json":
        _to_json_documents(df).write.option("maxRecordsPerFile", 1).text(path)
    else:
        build_writer(df, file_format).save(path)


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Build a CSV, Parquet or JSON Lines writer that preserves full precision and exact string values."""
    if file_format == "csv":
        cleaned_df = df.withColumns(
            {name: F.nanvl(name, F.lit(None)) for name in _get_float_columns(df)}
        )
        return cleaned_df.write.format("csv").options(
            **_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT
        )
    if file_format == "json":
        return df.write.format("json").options(
            ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT
        )
    if file_format == "parquet":
        return df.write.format("parquet")
    raise ValueError(f"Unsupported file format {file_format!r}; choose from {FORMATS}")


def read_table(
    spark: SparkSession,
    source: DataFrame | str,
    column_types: dict[str, str] | None = None,
    columns: Sequence[str] = (),
    keep_empty_texts: bool = False,
) -> DataFrame:
    """Read a table from a DataFrame or a path, optionally selecting ``columns``. Unparseable values fail the read.

    CSV columns are matched by header name, in any order. Their types come from ``column_types``, which defaults to
    the declared table schemas; requesting a column with no known type is an error. Empty fields are read as null, as
    is ``""`` unless ``keep_empty_texts`` is set. JSON has no header, so ``column_types`` must list its columns.
    """
    if isinstance(source, DataFrame):
        df = source
    elif (file_format := _detect_stored_format(spark, source)) == "parquet":
        df = spark.read.parquet(source)
    elif file_format == "json":
        if not column_types:
            raise ValueError(f"Reading {source} needs its columns and their types")
        df = spark.read.json(
            source,
            to_ddl(column_types),
            multiLine=True,
            mode="FAILFAST",
            encoding="UTF-8",
        )
    else:
        column_types, header = column_types or KNOWN_COLUMN_TYPES, get_column_names(
            spark, source
        )
        if unknown_columns := [
            name for name in columns or header if name not in column_types
        ]:
            raise SchemaError(f"Reading {source} needs the types of {unknown_columns}")
        reader = build_csv_reader(spark).schema(
            to_ddl({name: column_types.get(name, "string") for name in header})
        )
        # With a null sentinel that appears in no file, only unquoted empty fields are read as null.
        null_sentinel = generate_unique_name("null") if keep_empty_texts else ""
        df = reader.options(
            enforceSchema=False, mode="FAILFAST", nullValue=null_sentinel
        ).load(source)
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise SchemaError(f"No such columns: {missing_columns}")
    return df.select(*map(quoted, columns)) if columns else df


def get_column_names(spark: SparkSession, source: DataFrame | str) -> list[str]:
    """Return the column names of a DataFrame, or of the CSV or Parquet dataset at a path."""
    is_csv = isinstance(source, str) and _detect_stored_format(spark, source) == "csv"
    return (
        build_csv_reader(spark).load(source) if is_csv else read_table(spark, source)
    ).columns


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path as ``file_name``, ``line_no``, ``overall_line_no`` and ``line_text``.

    Large files are read in parallel, and line numbers are derived from the line counts of preceding splits to avoid
    shuffling the lines. A line with invalid UTF-8 is replaced by an unmatched quote so that it fails CSV parsing.
    """
    text_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(path)
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path as file_name",
            "_metadata.file_block_start as split",
            "monotonically_increasing_id() as serial",
            r"""if(is_valid_utf8(value), trim(trailing '\r' from value), '"') as line_text""",
        )
    )
    split_keys = ["file_name", "split"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.min("serial").alias("first_serial")
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = scan(splits_df, [], split_keys, overall=before("n")).withColumn(
        "in_file", or_zero(F.sum("n").over(preceding_window))
    )
    return lookup(
        lines_df, offsets_df, split_keys, "inner", spread_by=["serial"]
    ).selectExpr(
        "file_name",
        "in_file + serial - first_serial + 1 as line_no",
        "overall + serial - first_serial + 1 as overall_line_no",
        "line_text",
    )


def build_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Build a reader for standard CSV with a header row and multiline quoted values."""
    # If unset, charToEscapeQuoteEscaping defaults to NUL, and the reader would drop NUL characters.
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping='"'
    )


def _detect_stored_format(spark: SparkSession, path: str) -> str:
    file_format = infer_format(path)
    if not exists(apply_default_conf(spark), path):
        raise FileNotFoundError(path)
    return file_format


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def _to_json_documents(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        return create_small_dataframe(df.sparkSession, [("[]",)], "value string")
    cleaned_df = df.withColumns(
        {name: finite_or_null(name) for name in _get_float_columns(df)}
    )
    options = {"ignoreNullFields": "false", "timestampNTZFormat": _TIMESTAMP_FORMAT}
    return cleaned_df.select(F.to_json(F.struct("*"), options)).mapInArrow(
        _join_json_arrays, "value string"
    )


def _join_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's records into JSON arrays of bounded size."""

    def build_document(records: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"value": ["[" + ",\n".join(records) + "]"]})

    # Spark writes a file for the first partition even if it is empty, and that file must also be valid JSON.
    records, buffered_bytes, must_emit = [], 0, TaskContext.get().partitionId() == 0
    for batch in batches:
        records += batch.column(0).to_pylist()
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_DOCUMENT_BYTES:
            yield build_document(records)
            records, buffered_bytes, must_emit = [], 0, False
    if records or must_emit:
        yield build_document(records)


register_pickle_by_value(__name__)
