"""Parse delivered CSV files from a DataFrame of lines: ``file_name``, ``line_no`` and ``line_text``.

Each line is parsed independently and joined to its file's column order, so a file never has to be
processed in a single task, and a malformed line does not affect other lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import quoted
from tillwatch.functions.text import csv_fields_sql, strict_cast_sql
from tillwatch.plans.joins import lookup
from tillwatch.plans.parallel import repartition_if_few_splits
from tillwatch.schema import RAW_COLUMNS, RAW_TYPES

IS_CSV = "endswith(file_name, '.csv')"
HEADER_ERROR_TYPES = ("missing", "extra", "repeated")

_IS_RECORD = "line_no > 1 and line_text != ''"


def parse_file_headers(
    lines_df: DataFrame, expected_columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return one row per file with its header ``names``, ``total_rows`` and :func:`validate_headers` results."""
    files_df = lines_df.groupBy("file_name").agg(
        F.expr("max(if(line_no = 1, line_text, null)) as header"),
        F.expr(f"count_if({_IS_RECORD}) as total_rows"),
    )
    names_expr = f"coalesce({csv_fields_sql('header')}, array()) as names"
    return validate_headers(
        files_df.selectExpr("file_name", names_expr, "total_rows"), expected_columns
    )


def validate_headers(
    headers_df: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Add an array of offending names for each of ``HEADER_ERROR_TYPES``, and ``columns_ok`` (true if all are empty)."""
    actual = F.col("names")
    expected = F.lit(list(expected_columns))
    duplicates = F.array_distinct(
        F.filter(actual, lambda name, index: F.array_position(actual, name) <= index)
    )
    errors = dict(
        zip(
            HEADER_ERROR_TYPES,
            (
                F.array_except(expected, actual),
                F.array_except(actual, expected),
                duplicates,
            ),
        )
    )
    return headers_df.withColumns(errors).withColumn(
        "columns_ok", F.size(F.concat(*HEADER_ERROR_TYPES)) == 0
    )


def parse_records(
    lines_df: DataFrame,
    column_types: dict[str, str] = RAW_TYPES,
    header: Sequence[str] = (),
) -> DataFrame:
    """Parse files with a valid header into typed records, each with a ``status``.

    'malformed' lines could not be split into the expected number of fields. For 'bad_type' lines,
    ``bad_fields`` counts the values that failed to cast and were set to null. ``header`` gives the
    column names used in the files, if they differ from those in ``column_types``.
    """
    header = list(header or column_types)
    field_positions = F.transform(
        F.lit(header), lambda name: F.array_position("names", name).cast("int")
    )
    headers_df = parse_file_headers(lines_df.filter("line_no = 1"), header)
    layouts_df = headers_df.filter("columns_ok").select(
        "file_name", field_positions.alias("places")
    )
    records_df = repartition_if_few_splits(
        lines_df.filter(_IS_RECORD), "file_name", "line_no"
    )
    metadata_columns = lines_df.drop("line_text").columns
    split_df = lookup(
        records_df, layouts_df, ["file_name"], "inner", spread_by=["line_no"]
    ).selectExpr(
        *metadata_columns,
        "places",
        f"{csv_fields_sql('line_text')} as fields",
        f"array_size(fields) <=> {len(column_types)} as well_formed",
    )
    raw_df = split_df.selectExpr(
        *metadata_columns,
        "well_formed",
        *[
            f"if(well_formed, nullif(try_element_at(fields, places[{index}]), ''), null) as {quoted(name)}"
            for index, name in enumerate(column_types)
        ],
    )
    return cast_to_declared_types(raw_df, column_types).selectExpr(
        *metadata_columns,
        "case when not well_formed then 'malformed' when bad_fields > 0 then 'bad_type' else 'ok' end as status",
        "if(well_formed, bad_fields, null) as bad_fields",
        *map(quoted, column_types),
    )


def cast_to_declared_types(
    raw_df: DataFrame, column_types: dict[str, str]
) -> DataFrame:
    """Cast string columns to their declared types. Failed casts become null and are counted in ``bad_fields``."""
    cast_types = {
        name: dtype for name, dtype in column_types.items() if dtype != "string"
    }
    cast_df = raw_df.selectExpr(
        "*",
        *[
            f"{strict_cast_sql(name, dtype)} as _typed_{name}"
            for name, dtype in cast_types.items()
        ],
    )
    failure_exprs = [
        f"int({name} is not null and _typed_{name} is null)" for name in cast_types
    ]
    return cast_df.selectExpr(
        *[
            f"_typed_{name} as {name}" if name in cast_types else quoted(name)
            for name in raw_df.columns
        ],
        f"{' + '.join(['0', *failure_exprs])} as bad_fields",
    )
