"""DuckDB SQL reference queries for data quality."""

from tillwatch.queries.shared_sql import (
    ALL_COLUMNS,
    NUMERIC_COLUMNS,
    count_where,
    finite_or_null,
)

_FINITE_AMOUNT = finite_or_null("amount")


def _is_missing(column: str) -> str:
    return (
        f"({column} is null or isnan({column}))"
        if column in NUMERIC_COLUMNS
        else f"({column} is null)"
    )


# Constraints on non-missing values, as (column, rule name, SQL condition).
_RULE_CONDITIONS = [
    ("transaction_id", "pattern", "regexp_full_match(transaction_id, 'TXN[0-9]{8}')"),
    ("cardholder_id", "pattern", "regexp_full_match(cardholder_id, 'CH[0-9]{6}')"),
    ("card_last4", "pattern", "regexp_full_match(card_last4, '[0-9]{4}')"),
    (
        "device_fingerprint",
        "pattern",
        "regexp_full_match(device_fingerprint, '[a-f0-9]{16}')",
    ),
    (
        "ip_address",
        "pattern",
        "regexp_full_match(ip_address, '[0-9]{1,3}([.][0-9]{1,3}){3}')",
    ),
    ("cardholder_name", "length", "length(cardholder_name) between 2 and 100"),
    ("merchant_name", "length", "length(merchant_name) between 2 and 200"),
    ("merchant_city", "length", "length(merchant_city) between 2 and 100"),
    ("user_agent", "length", "length(user_agent) >= 10"),
    (
        "merchant_category",
        "allowed",
        """merchant_category in ('grocery', 'gas_station', 'restaurant', 'online_retail', 'entertainment',
            'travel', 'healthcare', 'utilities')""",
    ),
    (
        "merchant_country",
        "allowed",
        "merchant_country in ('USA', 'China', 'Russia', 'Nigeria', 'Brazil', 'India', 'Philippines')",
    ),
    ("is_fraud", "allowed", "is_fraud in (0, 1)"),
    ("amount", "range", "amount between 0.01 and 50000"),
    ("hour_of_day", "range", "hour_of_day between 0 and 23"),
    ("day_of_week", "range", "day_of_week between 0 and 6"),
    ("transactions_last_24h", "range", "transactions_last_24h between 0 and 1000"),
    ("total_amount_last_24h", "range", "total_amount_last_24h between 0 and 1000000"),
    ("transactions_last_1h", "range", "transactions_last_1h between 0 and 100"),
    ("amount_log", "range", "amount_log >= 0"),
    ("distance_from_home", "range", "distance_from_home between 0 and 20000"),
    ("is_weekend", "consistent", "is_weekend = (day_of_week >= 5)"),
    ("hour_of_day", "consistent", "hour_of_day = hour(ts)"),
    (
        "amount_log",
        "consistent",
        f"""case when {_is_missing("amount")} then true when amount <= -1 or isinf(amount) then false
            else abs(amount_log - ln(1 + amount)) <= 1e-8 + 1e-5 * abs(ln(1 + amount)) end""",
    ),
]
_VIOLATION_CONDITIONS = [
    (column, "not_null", _is_missing(column)) for column in ALL_COLUMNS
] + [
    (column, rule, f"not {_is_missing(column)} and not ({condition})")
    for column, rule, condition in _RULE_CONDITIONS
]


def row_violations_sql(table: str = "card_transactions") -> str:
    """Build SQL that lists violations of the row-level rules."""
    return " union all ".join(
        f"select row_id, '{column}' as column_name, '{rule}' as rule_name from {table} where {violation_condition}\n"
        for column, rule, violation_condition in _VIOLATION_CONDITIONS
    )


def distribution_report_sql(table: str, group_key: str) -> str:
    """Build SQL that runs the distribution checks for each group."""
    return f"""
    with spread as (
        select *, {_FINITE_AMOUNT} as x, avg(x) over (partition by {group_key}) as mean,
            stddev_samp(x) over (partition by {group_key}) as std
        from {table}
    ), figures as (
        select {group_key}, count(*) as n, avg(is_fraud) as fraud_rate, avg(transactions_last_24h) as velocity_mean,
            avg(x) as amount_mean, quantile_cont(x, 0.5) as amount_median, stddev_samp(x) as amount_std,
            {count_where("std > 0 and abs(x - mean) > 3 * std")} as amount_outliers
        from spread group by {group_key}
    ), tops as (
        select {group_key}, merchant_category as top_category,
            count(*) / sum(count(*)) over (partition by {group_key}) as top_share
        from {table} where merchant_category is not null group by {group_key}, merchant_category
        qualify row_number() over (partition by {group_key} order by count(*) desc, merchant_category) = 1
    )
    select * exclude (n), coalesce(fraud_rate not between 0.001 and 0.05, true) as warn_fraud_rate,
        amount_outliers * 20 > n as warn_outliers, coalesce(velocity_mean > 50, false) as warn_velocity,
        coalesce(top_share > 0.5, false) as warn_category,
        not (warn_fraud_rate or warn_outliers or warn_velocity or warn_category) as is_valid
    from figures left join tops using ({group_key})"""


def validation_report_sql(table: str, group_key: str) -> str:
    """Build SQL that reports the schema, null, duplicate and distribution check results for each group."""
    null_column_count = " + ".join(
        f"bool_or({_is_missing(column)})::int" for column in ALL_COLUMNS
    )
    return f"""
    with counts as (
        select {group_key}, count(*) as total_rows, {null_column_count} as null_columns,
            count(*) - count(distinct [transaction_id]) as duplicates,
            bool_or(row_id in (select row_id from ({row_violations_sql(table)}))) as is_broken,
            bool_and(transaction_id is not null and coalesce(is_fraud in (0, 1), false)) as is_usable
        from {table} group by {group_key}
    )
    select {group_key}, total_rows, fraud_rate, null_columns, duplicates,
        not is_broken and duplicates = 0 and not warn_fraud_rate as schema_ok,
        null_columns = 0 as nulls_ok, duplicates = 0 as duplicates_ok, is_valid as distributions_ok,
        schema_ok and nulls_ok and duplicates_ok and distributions_ok as overall_valid,
        is_usable and duplicates = 0 as processed_schema_ok
    from counts join ({distribution_report_sql(table, group_key)}) using ({group_key})"""


VIOLATING_ROWS = f"""
{row_violations_sql()} union all
select row_id, 'transaction_id', 'unique' from card_transactions where transaction_id is not null
qualify row_number() over (partition by transaction_id order by row_id) > 1"""

RULE_FAILURE_COUNTS = f"""
select column_name, rule_name, count(row_id) as failures, min(row_id) as first_row_id, failures = 0 as passed
from (values {", ".join(str(rule[:2]) for rule in _VIOLATION_CONDITIONS)}, ('transaction_id', 'unique'))
    rules (column_name, rule_name)
left join ({VIOLATING_ROWS}) using (column_name, rule_name)
group by column_name, rule_name"""

DISTRIBUTION_REPORT = distribution_report_sql("card_transactions", "batch_date")

VALIDATION_REPORT = validation_report_sql("card_transactions", "batch_date")

NULL_COUNTS = " union all ".join(
    f"""select batch_date, '{column}' as column_name, count(*) as n_rows,
        {count_where(_is_missing(column))} as n_missing, n_missing / n_rows as missing_share
    from card_transactions group by batch_date""" for column in ALL_COLUMNS
)

DUPLICATE_TRANSACTIONS = f"""
select min(row_id) as first_row_id, transaction_id, count(*) - 1 as duplicates,
    count(distinct batch_date) as n_batches, count(distinct ({", ".join(ALL_COLUMNS)})) as n_variants
from card_transactions group by transaction_id having count(*) > 1"""

TIMESTAMP_ORDER = f"""
select batch_date, count(ts) as n_timed, {count_where("back > 0")} as n_decreases,
    greatest(max(back), 0) / 1e6 as max_step_back_seconds, n_decreases = 0 as is_ordered
from (
    select *, epoch_us(lag(ts ignore nulls) over (partition by batch_date order by row_id)) - epoch_us(ts) as back
    from card_transactions
) group by batch_date"""

AMOUNT_OUTLIERS = """
select row_id, transaction_id, amount,
    (amount - avg(amount) over ()) / nullif(stddev_samp(amount) over (), 0) as z_score
from card_transactions where isfinite(amount) qualify abs(z_score) > 3"""

SUMMARY_BY_LABEL = f"""
select label_group, count(*) as n_rows, count(*) / (select count(*) from card_transactions) as row_share,
    min(ts) as first_ts, max(ts) as last_ts, count(x) as n_amounts, avg(x) as amount_mean,
    stddev_samp(x) as amount_std, min(x) as amount_min, quantile_cont(x, 0.25) as amount_q25,
    quantile_cont(x, 0.5) as amount_median, quantile_cont(x, 0.75) as amount_q75, max(x) as amount_max
from (
    select unnest([coalesce(is_fraud::varchar, 'missing'), 'all']) as label_group, ts, {_FINITE_AMOUNT} as x
    from card_transactions
) group by label_group"""

CATEGORY_SHARES = """
select merchant_category, count(*) as n_rows, count(*) / sum(count(*)) over () as share,
    (row_number() over (order by count(*) desc, merchant_category))::int as frequency_rank,
    share > 0.5 as overrepresented
from card_transactions where merchant_category is not null group by merchant_category"""
