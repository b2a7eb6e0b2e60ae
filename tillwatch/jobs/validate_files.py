"""File validation job: parse input files and report a verdict, an exit code and any rejection reasons."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import quoted
from tillwatch.operators.rules import LOADER_COLUMNS
from tillwatch.operators.validation import (
    CHECK_COLUMNS,
    FINDING_COLUMN_TYPES,
    require_schema_name,
    build_validation_findings,
    build_validation_report,
)
from tillwatch.plans.joins import lookup
from tillwatch.plans.reshape import merge_summaries, union_all
from tillwatch.schema import LABEL_COLUMN, RAW_TYPES, TABLE_SCHEMAS, to_ddl
from tillwatch.sources.files import build_csv_reader, infer_format, read_lines
from tillwatch.sources.landing import (
    HEADER_ERROR_TYPES,
    IS_CSV,
    parse_file_headers,
    validate_headers,
    parse_records,
    cast_to_declared_types,
)
from tillwatch.sources.storage import exists, materialize
from tillwatch.sources.tables import create_small_dataframe

_FILE_KEY = ["file_name"]
_PROCESSED_TYPES = {"transaction_id": "string", LABEL_COLUMN: "int"}
# Numeric columns are scaled in processed data, so the ones used by the checks are doubles.
_SCALED_TYPES = {"amount": "double", "transactions_last_24h": "double"}
_BAD_RECORD_COLUMN = "_bad_record"
_RESERVED_COLUMNS = (
    "file_name",
    "line_no",
    "overall_line_no",
    "well_formed",
    "bad_fields",
    "status",
)

_TypeResolver = Callable[[list[str]], dict[str, str]]


@dataclass(frozen=True)
class FileChecks:
    """Validation checks over files that are parsed only once.

    ``files`` has one row per file, and ``records`` holds the parsed rows with their ``row_id`` and ``status``.
    """

    files: DataFrame
    records: DataFrame
    schema: str = "raw"

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "FileChecks":
        """Parse a DataFrame of text lines so that each file is validated independently against the raw schema."""
        records = (
            parse_records(lines.filter(IS_CSV))
            .withColumnRenamed("line_no", "row_id")
            .drop("bad_fields")
        )
        return cls(
            parse_file_headers(lines).withColumn("is_supported", F.expr(IS_CSV)),
            materialize(records),
        )

    def verdicts(self) -> DataFrame:
        """Return each file's verdict: the first match among 'unsupported', 'bad_columns', 'unreadable', 'failed' and
        'passed'. The four check results and their metrics are populated only for 'failed' and 'passed'.
        """
        files = self.files.select(
            *_FILE_KEY, "is_supported", "columns_ok", "total_rows"
        )
        parse_status = self.records.groupBy(*_FILE_KEY).agg(
            F.expr("every(status = 'ok') as is_readable")
        )
        reports = build_validation_report(
            self.records.drop("status"), _FILE_KEY, self.schema
        ).drop("total_rows")
        verdict_expr = """case when not is_supported then 'unsupported' when not columns_ok then 'bad_columns'
            when not is_readable then 'unreadable' when overall_valid then 'passed' else 'failed' end"""
        # A file without records has no report: it has no nulls or duplicates, and its fraud rate is undefined.
        empty_file_defaults = {
            "null_columns": "0",
            "duplicates": "0",
            "fraud_rate": "null",
        }
        empty_file_defaults |= dict(
            zip(CHECK_COLUMNS, ("false", "true", "true", "false"))
        )
        return merge_summaries(_FILE_KEY, files, parse_status, reports).selectExpr(
            "file_name",
            f"{verdict_expr} as verdict",
            "total_rows",
            *[
                f"if(verdict in ('failed', 'passed'), coalesce({name}, {default}), null) as {name}"
                for name, default in empty_file_defaults.items()
            ],
            "if(verdict = 'passed', 0, 1) as exit_code",
        )

    def findings(self) -> DataFrame:
        """Return the reasons each rejected file failed validation: one row per file, finding and column."""
        unsupported_findings = self.files.filter("not is_supported").selectExpr(
            "file_name", "'unsupported' as finding"
        )
        supported_files = self.files.filter("is_supported")
        header_errors = supported_files.unpivot(
            _FILE_KEY, list(HEADER_ERROR_TYPES), "fault", "names"
        )
        header_findings = header_errors.selectExpr(
            "file_name",
            "fault || '_column' as finding",
            "explode(names) as column_name",
        )
        empty_file_findings = supported_files.filter(
            "columns_ok and total_rows = 0"
        ).selectExpr("file_name", "'warn_fraud_rate' as finding")
        parse_findings = materialize(
            self.records.filter("status != 'ok'")
            .groupBy(*_FILE_KEY, F.col("status").alias("finding"))
            .agg(F.count("*").alias("failures"), F.min("row_id").alias("first_row"))
        )
        readable_records = lookup(
            self.records,
            parse_findings.select(*_FILE_KEY).distinct(),
            _FILE_KEY,
            "left_anti",
            ["row_id"],
        )
        check_findings = build_validation_findings(
            readable_records.drop("status"), _FILE_KEY, self.schema
        )
        return union_all(
            check_findings,
            unsupported_findings,
            header_findings,
            empty_file_findings,
            parse_findings,
        )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return :meth:`FileChecks.verdicts` for every file in a DataFrame of text lines."""
    return FileChecks.of_lines(lines).verdicts()


def validate_path(
    spark: SparkSession,
    path: str,
    schema: str = "raw",
    loader_columns: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Validate a CSV or Parquet file, or a directory of them as one dataset, against the 'raw' or 'processed' schema.

    Return one :meth:`FileChecks.verdicts` row with an array of its ``findings``. Line numbers continue across a
    directory's files in name order. A missing path, unsupported extension or unknown schema name raises an error.

    CSV is parsed strictly and line by line, so a file of any size can be split across tasks. ``multiline`` allows line
    breaks inside values, but runs one task per file and uses Spark's parser, which tolerates stray quotes.
    ``loader_columns`` allows ``row_id`` and ``batch_date`` in addition to the raw columns.
    """
    require_schema_name(schema)
    is_csv = infer_format(path, ("csv", "parquet")) == "csv"
    if not exists(spark, path):
        raise FileNotFoundError(path)
    reader = (
        _read_parquet if not is_csv else _read_multiline_csv if multiline else _read_csv
    )
    headers, records = reader(
        spark, path, lambda names: _expected_types(names, schema, loader_columns)
    )

    header_summary = headers.agg(
        F.expr("every(columns_ok) as columns_ok"),
        F.expr("sum(total_rows) as total_rows"),
        *[
            F.expr(
                f"array_distinct(flatten(collect_set({error_type}))) as {error_type}"
            )
            for error_type in HEADER_ERROR_TYPES
        ],
    )
    files = materialize(
        header_summary.withColumns(
            {"file_name": F.lit(path), "is_supported": F.lit(True)}
        )
    )
    records = records.filter(F.lit(files.first().columns_ok)).withColumn(
        "file_name", F.lit(path)
    )
    checks = FileChecks(files, materialize(records.drop("bad_fields")), schema)
    verdict = materialize(checks.verdicts())
    findings_array = F.sort_array(
        F.collect_list(F.struct(*FINDING_COLUMN_TYPES))
    ).alias("findings")
    findings = (
        checks.findings()
        if verdict.first().exit_code
        else create_small_dataframe(spark, [], to_ddl(FINDING_COLUMN_TYPES))
    )
    return materialize(merge_summaries([], verdict, findings.agg(findings_array)))


def _expected_types(
    column_names: list[str], schema: str, loader_columns: bool
) -> dict[str, str]:
    """Return the exact set of columns expected for a dataset with this header, mapped to their data types."""
    if schema == "processed":
        return {
            name: _SCALED_TYPES.get(name, "string") for name in column_names
        } | _PROCESSED_TYPES
    extra_columns = [
        name for name in LOADER_COLUMNS if loader_columns and name in column_names
    ]
    return RAW_TYPES | {
        name: TABLE_SCHEMAS["card_transactions"][name] for name in extra_columns
    }


def _read_csv(
    spark: SparkSession, path: str, types_for: _TypeResolver
) -> tuple[DataFrame, DataFrame]:
    lines = read_lines(spark, path)
    first_header = parse_file_headers(lines.filter("overall_line_no = 1")).first()
    types = types_for(first_header.names if first_header else [])
    headers = (
        parse_file_headers(lines, list(types))
        if first_header
        else _validate_header(spark, [], 0, types)
    )
    records = parse_records(
        lines,
        {_escape_column_name(name): dtype for name, dtype in types.items()},
        list(types),
    )
    return headers, records.withColumn("row_id", F.col("overall_line_no")).drop(
        "line_no", "overall_line_no"
    )


def _read_multiline_csv(
    spark: SparkSession, path: str, types_for: _TypeResolver
) -> tuple[DataFrame, DataFrame]:
    column_names = build_csv_reader(spark).load(path).columns
    string_reader = build_csv_reader(spark).schema(
        to_ddl(dict.fromkeys([*column_names, _BAD_RECORD_COLUMN], "string"))
    )
    string_df = materialize(
        string_reader.option("columnNameOfCorruptRecord", _BAD_RECORD_COLUMN).load(path)
    )
    return _cast_columns(string_df, types_for(column_names))


def _read_parquet(
    spark: SparkSession, path: str, types_for: _TypeResolver
) -> tuple[DataFrame, DataFrame]:
    df = spark.read.parquet(path)
    return _cast_columns(
        df.withColumn(_BAD_RECORD_COLUMN, F.lit(None)), types_for(df.columns)
    )


def _cast_columns(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cast columns to their expected types and return the header check and the typed records.

    Columns with a mismatched type are cast via string, so 3.0 is a valid integer and 7.5 is not.
    """
    column_names = df.drop(_BAD_RECORD_COLUMN).columns
    headers = _validate_header(df.sparkSession, column_names, df.count(), types)
    df = df.withColumnsRenamed(
        {name: _escape_column_name(name) for name in column_names}
    )
    actual_types, types = dict(df.dtypes), {
        _escape_column_name(name): dtype for name, dtype in types.items()
    }
    columns_to_cast = {
        name: dtype for name, dtype in types.items() if actual_types.get(name) != dtype
    }
    # Skip columns whose type the schema does not specify, so that NaN values in them still count as missing.
    columns_to_cast = {
        name: dtype
        for name, dtype in columns_to_cast.items()
        if dtype != "string" or RAW_TYPES.get(name) == dtype
    }
    string_columns = {
        name: F.expr(f"string({quoted(name) if name in actual_types else 'null'})")
        for name in columns_to_cast
    }
    typed_df = cast_to_declared_types(df.withColumns(string_columns), columns_to_cast)
    status_expr = f"case when {_BAD_RECORD_COLUMN} is not null then 'malformed' when bad_fields > 0 then 'bad_type' else 'ok' end"
    row_id = (
        F.expr("try_cast(row_id as bigint)")
        if "row_id" in actual_types
        else F.monotonically_increasing_id() + 1
    )
    return headers, typed_df.withColumns(
        {"row_id": row_id, "status": F.expr(status_expr)}
    ).select(*map(quoted, dict.fromkeys(["row_id", "status", *types])))


def _escape_column_name(name: str) -> str:
    """Add a suffix to an input column name that would collide with one of the validator's reserved columns."""
    return f"{name} (column)" if name.lower() in _RESERVED_COLUMNS else name


def _validate_header(
    spark: SparkSession, column_names: list[str], n_rows: int, types: dict[str, str]
) -> DataFrame:
    return validate_headers(
        create_small_dataframe(
            spark, [(column_names, n_rows)], "names array<string>, total_rows bigint"
        ),
        list(types),
    )
