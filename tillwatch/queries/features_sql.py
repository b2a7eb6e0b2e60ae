"""The feature and preprocessing queries in DuckDB SQL."""

from tillwatch.queries.shared_sql import (
    DISTINCT_AUTHS,
    MEASURED_FIELDS,
    NUMERIC_COLUMNS,
    PAYMENTS,
    STRING_COLUMNS,
    count_where,
    finite_or_null,
    spend,
    velocity,
)

_FINITE_AMOUNT = finite_or_null("amount")
ENGINEERED_EXPRESSIONS = {
    "amount_squared": finite_or_null(f"pow({_FINITE_AMOUNT}, 2)"),
    "amount_cubed": finite_or_null(f"pow({_FINITE_AMOUNT}, 3)"),
    "amount_sqrt": f"case when amount >= 0 then sqrt({_FINITE_AMOUNT}) end",
    "velocity_ratio": "transactions_last_1h / nullif(transactions_last_24h::double + 1, 0)",
    "amount_velocity_ratio": finite_or_null(
        f"{_FINITE_AMOUNT} / nullif({finite_or_null('total_amount_last_24h')} + 1, 0)"
    ),
    "is_night": "coalesce(hour_of_day not between 7 and 21, false)::int",
    "is_business_hours": "coalesce(hour_of_day between 9 and 17, false)::int",
    "is_domestic": "coalesce(merchant_country = 'USA', false)::int",
    "is_foreign": "coalesce(merchant_country != 'USA', true)::int",
    "amount_x_hour": finite_or_null("amount * hour_of_day"),
    "amount_x_is_weekend": finite_or_null("amount * is_weekend::int"),
    "amount_x_is_online": finite_or_null("amount * is_online::int"),
    "velocity_x_amount": finite_or_null("amount * transactions_last_24h"),
    "distance_x_amount": finite_or_null("amount * distance_from_home"),
}
ENGINEERED_SELECT_LIST = ", ".join(
    f"{sql} as {name}" for name, sql in ENGINEERED_EXPRESSIONS.items()
)


def _standard_scale_sql(name: str, fitted_on: str = "true") -> str:
    fit_value_sql = f"case when {fitted_on} then {finite_or_null(name)} end"
    stddev_sql = f"coalesce(nullif(stddev_pop({fit_value_sql}) over (), 0), 1)"
    return f"({finite_or_null(name)} - avg({fit_value_sql}) over ()) / {stddev_sql} as {name}"


def _robust_scale_sql(name: str) -> str:
    q1, median, q3 = (
        f"quantile_cont({finite_or_null(name)}, {quantile}) over ()"
        for quantile in (0.25, 0.5, 0.75)
    )
    return f"({finite_or_null(name)} - {median}) / coalesce(nullif({q3} - {q1}, 0), 1) as {name}"


def _fit_encoders_sql(fitted_on: str) -> str:
    return " union all ".join(
        f"""select '{name}' as column_name, coalesce({name}, 'nan') as text_value,
            row_number() over (order by coalesce({name}, 'nan')) - 1 as code, count(*) as n_rows
        from card_transactions where {fitted_on} group by coalesce({name}, 'nan')"""
        for name in STRING_COLUMNS
    )


def _preprocess_sql(fitted_on: str, transform_filter: str) -> str:
    numeric_cols = [*NUMERIC_COLUMNS, *ENGINEERED_EXPRESSIONS]
    encoded_cols_sql = ", ".join(
        f"""coalesce((select code from codes where column_name = '{name}'
            and text_value = coalesce({name}, 'nan')), -1) as {name}_encoded"""
        for name in STRING_COLUMNS
    )
    return f"""
    with codes as ({_fit_encoders_sql(fitted_on)}), scaled as (
        select row_id, {", ".join(_standard_scale_sql(name, fitted_on) for name in numeric_cols)}
        from (select *, {ENGINEERED_SELECT_LIST} from card_transactions)
    )
    select scaled.*, {encoded_cols_sql}, is_online, is_weekend, is_fraud
    from scaled join card_transactions using (row_id) where {transform_filter}"""


VELOCITY_EVENT_TIME = velocity(PAYMENTS)

VELOCITY_ARRIVAL_ORDER = f"""
select p.auth_id, p.cardholder_no, count(e.auth_id) as transactions_last_24h,
    {spend("e.amount")} as total_amount_last_24h,
    {count_where("e.ts > p.ts - interval 1 hour")} as transactions_last_1h
from {PAYMENTS} p left join {PAYMENTS} e on e.cardholder_no = p.cardholder_no
    and (e.received_at, e.auth_id) < (p.received_at, p.auth_id) and e.ts > p.ts - interval 24 hour
group by all"""

AWAY_FROM_HOME = f"""
select auth_id, home as home_location,
    coalesce(merchant_country = 'USA' and merchant_city = home, false) as at_home,
    case when at_home then 0 else geo_km end as distance_from_home
from (
    select a.*, case when c.cardholder_no is null then 'Unknown' else home_location end as home
    from {DISTINCT_AUTHS} a left join cardholders c on a.cardholder_no = c.cardholder_no
)"""

ENGINEER_FEATURES = f"select row_id, {ENGINEERED_SELECT_LIST} from card_transactions"

FIT_LABEL_ENCODERS = _fit_encoders_sql("true")

SCALE_STANDARD = f"select row_id, {', '.join(map(_standard_scale_sql, NUMERIC_COLUMNS))} from card_transactions"

SCALE_ROBUST = f"select row_id, {', '.join(map(_robust_scale_sql, NUMERIC_COLUMNS))} from card_transactions"

PREPROCESS_FIT_TRANSFORM = _preprocess_sql("true", "true")

PREPROCESS_NEW_BATCHES = _preprocess_sql(
    "batch_date < date '2025-03-24'", "batch_date >= date '2025-03-24'"
)

CLASS_WEIGHTS = """
select row_id, is_fraud,
    count(*) over () / (count(distinct is_fraud) over () * count(*) over (partition by is_fraud))
        as balanced_weight,
    (1 + 9 * is_fraud)::double as fixed_weight
from card_transactions where is_fraud in (0, 1)"""

MINORITY_NEIGHBOURS = f"""
with frauds as (
    select *, {", ".join(f"coalesce(nullif(stddev_pop({c}) over (), 0), 1) as unit_{c}" for c in MEASURED_FIELDS)}
    from card_transactions
    where is_fraud in (0, 1) and {" and ".join(f"isfinite({name})" for name in MEASURED_FIELDS)}
    qualify is_fraud = 1
), pairs as (
    select a.row_id, b.row_id as neighbour_row_id,
        sqrt({" + ".join(f"pow((a.{c} - b.{c}) / a.unit_{c}, 2)" for c in MEASURED_FIELDS)}) as distance
    from frauds a join frauds b on a.row_id != b.row_id
)
select row_id,
    (row_number() over (partition by row_id order by distance, neighbour_row_id))::int as neighbour_rank,
    neighbour_row_id, distance
from pairs qualify neighbour_rank <= 5"""
