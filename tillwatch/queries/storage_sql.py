"""DuckDB SQL equivalents of the file, request and storage queries."""

from tillwatch.queries.shared_sql import (
    ALL_COLUMNS,
    LABELLED_PREDICTIONS,
    PREDICTIONS,
    STRING_COLUMNS,
    count_where,
    finite_or_null,
)
from tillwatch.schema import RAW_TYPES

_DOUBLE_COLUMNS = [name for name, dtype in RAW_TYPES.items() if dtype == "double"]
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"


def _fields(line: str) -> str:
    return f"""case when {line} != '' and regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') then [
        if(f[1] = '"', replace(f[2:-2], '""', '"'), f) for f in regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] end"""


def _cast_column(name: str, dtype: str) -> str:
    double_expr = f"case when regexp_full_match({name}, '{_NUMBER_PATTERN}') then try_cast({name} as double) end"
    return {
        "string": name,
        "double": double_expr,
        "boolean": f"case lower({name}) when 'true' then true when 'false' then false end",
        "timestamp_ntz": f"case when regexp_full_match({name}, '{_TIMESTAMP_PATTERN}') then try_cast({name} as timestamp) end",
    }.get(
        dtype, f"case when {double_expr} % 1 = 0 then try_cast({name} as {dtype}) end"
    )


def _format_name_list(names: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({names})), ','), '')"


def _is_valid_request_number(name: str, condition: str) -> str:
    raw_value = f"(item ->> '$.{name}')"
    return f"regexp_full_match({raw_value}, '{_NUMBER_PATTERN}') and {condition.format(finite_or_null(f'try_cast({raw_value} as double)'))}"


_HEADERS = f"""(
    select file_name, coalesce({_fields("header")}, []) as names
    from (
        select file_name, max(line_text) filter (where line_no = 1) as header from landing_lines group by all
    )
)"""
_FIELD_CONDITIONS = {
    "merchant_category": "json_type(item, '$.merchant_category') = 'VARCHAR'",
    "merchant_country": "json_type(item, '$.merchant_country') = 'VARCHAR'",
    "is_online": "json_type(item, '$.is_online') = 'BOOLEAN'",
    "is_weekend": "json_type(item, '$.is_weekend') = 'BOOLEAN'",
    "amount": _is_valid_request_number("amount", "{0} > 0"),
    "total_amount_last_24h": _is_valid_request_number(
        "total_amount_last_24h", "{0} >= 0"
    ),
    "distance_from_home": _is_valid_request_number("distance_from_home", "{0} >= 0"),
    "transactions_last_24h": _is_valid_request_number(
        "transactions_last_24h", "{0} >= 0 and {0} % 1 = 0"
    ),
    "transactions_last_1h": _is_valid_request_number(
        "transactions_last_1h", "{0} >= 0 and {0} % 1 = 0"
    ),
    "hour_of_day": _is_valid_request_number(
        "hour_of_day", "{0} between 0 and 23 and {0} % 1 = 0"
    ),
    "day_of_week": _is_valid_request_number(
        "day_of_week", "{0} between 0 and 6 and {0} % 1 = 0"
    ),
}

CHECK_FILE_COLUMNS = f"""
select file_name, len(names)::int as n_columns,
    {_format_name_list(f"[c for c in {ALL_COLUMNS} if not list_contains(names, c)]")} as missing_columns,
    {_format_name_list(f"[c for c in names if not list_contains({ALL_COLUMNS}, c)]")} as extra_columns,
    {_format_name_list("[c for c in names if len([d for d in names if d = c]) > 1]")} as repeated_columns,
    list_sort(names) = {sorted(ALL_COLUMNS)} as columns_ok
from {_HEADERS}"""

INGEST_CSV_FILES = f"""
with split as (
    select file_name, line_no, names, {_fields("line_text")} as fields
    from landing_lines join {_HEADERS} using (file_name)
    where file_name like '%.csv' and list_sort(names) = {sorted(ALL_COLUMNS)}
        and line_no > 1 and line_text != ''
), texts as (
    select file_name, line_no, coalesce(len(fields) = 23, false) as is_whole,
        {", ".join(f"if(is_whole, nullif(fields[list_position(names, '{c}')], ''), null) {c}" for c in RAW_TYPES)}
    from split
), counted as (
    select *, {" + ".join(f"({c} is not null and {_cast_column(c, t)} is null)::int" for c, t in RAW_TYPES.items())} bad
    from texts
)
select file_name, line_no,
    case when not is_whole then 'malformed' when bad > 0 then 'bad_type' else 'ok' end as status,
    if(is_whole, bad, null) as bad_fields,
    {", ".join(f"{_cast_column(name, dtype)} as {name}" for name, dtype in RAW_TYPES.items())}
from counted"""

VALIDATE_SCORE_REQUESTS = f"""
with requests as (
    select request_id, case json_type(document) when 'OBJECT' then [document]
        when 'ARRAY' then json_extract(document, '$[*]') end as items
    from (select distinct request_id, try_cast(payload as json) as document from score_requests)
), faults as (
    select request_id,
        list_distinct([{", ".join(f"if({condition}, null, '{name}')" for name, condition in _FIELD_CONDITIONS.items())}]) as names
    from (select request_id, unnest(items) as item from requests)
), totals as (
    select request_id, {count_where("len(names) > 0")} as n, flatten(list(names)) as names
    from faults group by request_id
)
select request_id,
    case when items is null then 'malformed' when n > 0 then 'rejected' else 'accepted' end as verdict,
    len(items)::int as n_items, if(items is null, null, coalesce(n, 0))::int as n_invalid,
    if(items is null, null, {_format_name_list("names")}) as bad_fields
from requests left join totals using (request_id)"""

FILE_INVENTORY = """
select file_name as file_path, split_part(file_name, '.', 2) as suffix,
    sum(coalesce(strlen(line_text), 0) + 1)::bigint as size_bytes
from landing_lines
where file_name like 'raw/%'
    and regexp_full_match(file_name, '([a-z0-9]{1,50}/){0,9}[a-z0-9][a-z0-9_]{0,99}[.][a-z]{1,9}')
group by file_name"""

CSV_EXPORT_RELOAD = f"""
select * replace (
    {", ".join(f"nullif({name}, '') as {name}" for name in STRING_COLUMNS)},
    {", ".join(f"if(isnan({name}), null, {name}) as {name}" for name in _DOUBLE_COLUMNS)}
) from card_transactions"""

JSON_EXPORT_RELOAD = f"""
select * replace ({", ".join(f"{finite_or_null(name)} as {name}" for name in _DOUBLE_COLUMNS)}) from card_transactions"""

WRITE_DAILY_PARTITIONS = f"""
select batch_date, count(*) as n_rows, count(distinct transaction_id) as n_ids,
    {count_where("is_fraud = 1")} as n_frauds, coalesce(sum({finite_or_null("amount")}), 0) as total_amount,
    min(ts) as first_ts, max(ts) as last_ts
from card_transactions group by batch_date"""

SORT_BY_TIME = """
select row_id, row_number() over (order by ts nulls last, row_id) as time_rank, ts, transaction_id
from card_transactions"""

PREVIEW_TRANSACTIONS = (
    "select * from card_transactions order by ts nulls last, row_id limit 10"
)

RECENT_PREDICTIONS = f"""
select prediction_id, transaction_id, scored_at,
    (epoch_us(max(scored_at) over ()) - epoch_us(scored_at)) / 1e6 as age_seconds, fraud_probability, prediction
from {PREDICTIONS} qualify age_seconds < 3600"""

EXPIRE_OLD_PREDICTIONS = f"""
select scored_date, count(*) as rows_before, {count_where("not stays")} as rows_deleted,
    {count_where("stays")} as rows_kept, min(scored_at) filter (where stays) as oldest_kept
from (select *, scored_at >= max(scored_at) over () - interval 90 day as stays from {PREDICTIONS})
group by scored_date"""

ROLLING_REFERENCE = """
with kept as (
    select * from card_transactions, (values (100000), (1000)) sizes (capacity)
    qualify row_number() over (partition by capacity order by batch_date desc, row_id desc) <= capacity
        or count(distinct batch_date) over () = 1
)
select capacity, row_id, row_number() over (partition by capacity order by batch_date, row_id) as ref_position,
    batch_date, transaction_id, is_fraud
from kept"""

MERGE_DELAYED_LABELS = f"""
select prediction_id, transaction_id, scored_at, prediction, fraud_probability, is_fraud, labeled_at,
    (epoch_us(labeled_at) - epoch_us(scored_at)) / 1e6 as delay_seconds
from {LABELLED_PREDICTIONS}"""
