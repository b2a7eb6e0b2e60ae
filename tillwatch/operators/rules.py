"""Validation rules for raw transactions, and functions that report violations."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import SchemaError
from tillwatch.functions.numbers import finite_or_null_sql, quoted
from tillwatch.functions.text import full_match_sql, string_literal_sql
from tillwatch.plans.joins import lookup
from tillwatch.plans.reshape import union_all
from tillwatch.schema import LABEL_COLUMN, RAW_COLUMNS, RAW_TYPES
from tillwatch.sources.tables import create_small_dataframe

# The formats, lengths, values and inclusive ranges that the raw schema allows. None means no upper bound.
REGEX_PATTERNS = {
    "transaction_id": r"TXN\d{8}",
    "cardholder_id": r"CH\d{6}",
    "card_last4": r"\d{4}",
    "device_fingerprint": r"[a-f0-9]{16}",
    "ip_address": r"\d{1,3}(\.\d{1,3}){3}",
}
LENGTH_LIMITS = {
    "cardholder_name": (2, 100),
    "merchant_name": (2, 200),
    "merchant_city": (2, 100),
    "user_agent": (10, None),
}
ALLOWED_VALUES = {
    "merchant_category": (
        "grocery",
        "gas_station",
        "restaurant",
        "online_retail",
        "entertainment",
        "travel",
        "healthcare",
        "utilities",
    ),
    "merchant_country": (
        "USA",
        "China",
        "Russia",
        "Nigeria",
        "Brazil",
        "India",
        "Philippines",
    ),
    LABEL_COLUMN: (0, 1),
}
VALUE_RANGES = {
    "amount": (0.01, 50_000),
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
    "transactions_last_24h": (0, 1000),
    "total_amount_last_24h": (0, 1_000_000),
    "transactions_last_1h": (0, 100),
    "amount_log": (0, None),
    "distance_from_home": (0, 20_000),
}

LOADER_COLUMNS = ("row_id", "batch_date")


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule for one column. ``broken`` is a SQL predicate that is true on a violation."""

    column: str
    name: str
    broken: str


def is_missing_sql(column: str, dtype: str) -> str:
    """Return a SQL predicate that is true for null, and for NaN in a floating-point column."""
    quoted_name = quoted(column)
    return (
        f"({quoted_name} is null or isnan({quoted_name}))"
        if dtype in ("float", "double")
        else f"({quoted_name} is null)"
    )


def _build_non_missing_rule(
    column: str, rule_name: str, is_valid_sql: str, source_column: str | None = None
) -> Rule:
    """Build a rule that skips missing values, which the 'not_null' rule already reports."""
    is_present_sql = " and ".join(
        f"not {is_missing_sql(c, RAW_TYPES[c])}"
        for c in filter(None, (column, source_column))
    )
    return Rule(
        column, rule_name, f"({is_present_sql} and ({is_valid_sql}) is not true)"
    )


def _in_range_sql(value_sql: str, low: float, high: float | None) -> str:
    return (
        f"{value_sql} >= {low}"
        if high is None
        else f"{value_sql} >= {low} and {value_sql} <= {high}"
    )


_EXPECTED_LOG_AMOUNT_SQL = finite_or_null_sql("log1p(amount)")

ROW_RULES = (
    *(
        Rule(column, "not_null", is_missing_sql(column, dtype))
        for column, dtype in RAW_TYPES.items()
    ),
    *(
        _build_non_missing_rule(column, "pattern", full_match_sql(column, pattern))
        for column, pattern in REGEX_PATTERNS.items()
    ),
    *(
        _build_non_missing_rule(
            column, "length", _in_range_sql(f"length({column})", *bounds)
        )
        for column, bounds in LENGTH_LIMITS.items()
    ),
    *(
        _build_non_missing_rule(column, "allowed", f"{column} in {values}")
        for column, values in ALLOWED_VALUES.items()
    ),
    *(
        _build_non_missing_rule(column, "range", _in_range_sql(column, *bounds))
        for column, bounds in VALUE_RANGES.items()
    ),
    _build_non_missing_rule(
        "is_weekend", "consistent", "is_weekend = (day_of_week >= 5)", "day_of_week"
    ),
    _build_non_missing_rule(
        "hour_of_day", "consistent", "hour_of_day = hour(ts)", "ts"
    ),
    _build_non_missing_rule(
        "amount_log",
        "consistent",
        f"abs(amount_log - {_EXPECTED_LOG_AMOUNT_SQL}) <= 1e-8 + 1e-5 * abs({_EXPECTED_LOG_AMOUNT_SQL})",
        "amount",
    ),
)
ROW_RULE_NAMES = tuple(dict.fromkeys(rule.name for rule in ROW_RULES))
UNIQUE_RULE = ("transaction_id", "unique")


def violates_any_rule(rule_name: str | None = None) -> Column:
    """Return whether the row violates any row-level rule, optionally only those named ``rule_name``. Never null."""
    return F.expr(
        " or ".join(rule.broken for rule in ROW_RULES if rule_name in (None, rule.name))
    )


def require_raw_columns(
    columns: Iterable[str], optional_columns: Iterable[str] = LOADER_COLUMNS
) -> None:
    """Raise :class:`SchemaError` unless ``columns`` are the raw columns, in any order, plus any ``optional_columns``."""
    actual_columns = set(columns)
    missing = set(RAW_COLUMNS) - actual_columns
    extra = actual_columns - set(RAW_COLUMNS) - set(optional_columns)
    if missing or extra:
        raise SchemaError(
            f"Not the raw schema: missing {sorted(missing)}, extra {sorted(extra)}"
        )


def find_violations(transactions_df: DataFrame) -> DataFrame:
    """Validate against the raw schema and return one row per ``row_id``, column and violated rule."""
    require_raw_columns(transactions_df.columns)
    column, rule_name = UNIQUE_RULE
    duplicates_df = find_duplicate_rows(
        transactions_df.filter("transaction_id is not null")
    )
    uniqueness_violations_df = duplicates_df.selectExpr(
        "row_id", f"'{column}' column_name", f"'{rule_name}' rule_name"
    )
    return find_row_rule_violations(transactions_df, ROW_RULES).unionByName(
        uniqueness_violations_df
    )


def find_row_rule_violations(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, ``row_id``, column and violated rule. All rules are evaluated in a single pass."""
    violations_sql = ", ".join(
        f"if({rule.broken}, struct({string_literal_sql(rule.column)} as column_name, '{rule.name}' as rule_name), null)"
        for rule in rules
    )
    invalid_df = df.filter(" or ".join(rule.broken for rule in rules))
    return invalid_df.selectExpr(
        *group_by, "row_id", f"inline(array_compact(array({violations_sql})))"
    )


def find_duplicate_rows(
    transactions_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose transaction id already occurs at a lower ``row_id`` in their group. Nulls compare equal."""
    keys = [*group_by, "transaction_id"]
    ids_df = transactions_df.select(*keys, "row_id")
    key_counts_df = ids_df.groupBy(*keys).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("copies")
    )
    return (
        lookup(ids_df, key_counts_df.filter("copies > 1"), keys, "inner")
        .filter("row_id > first_row_id")
        .select(*ids_df.columns)
    )


def count_rule_failures(transactions_df: DataFrame) -> DataFrame:
    """Return the failure count and first failing row for every rule, including rules that passed."""
    rule_keys = [(rule.column, rule.name) for rule in ROW_RULES] + [UNIQUE_RULE]
    all_rules_df = create_small_dataframe(
        transactions_df.sparkSession, rule_keys, "column_name string, rule_name string"
    )
    return (
        union_all(find_violations(transactions_df), all_rules_df)
        .groupBy("column_name", "rule_name")
        .agg(F.count("row_id").alias("failures"), F.min("row_id").alias("first_row_id"))
        .withColumn("passed", F.col("failures") == 0)
    )
