"""DuckDB SQL fragments shared by the reference queries.

The reference queries import nothing from the operators and use straightforward constructs, such as self-joins
and plain window functions, so that they verify the Spark implementations independently.
"""

STRING_COLUMNS = """transaction_id cardholder_id cardholder_name merchant_name merchant_category merchant_city
    merchant_country card_last4 device_fingerprint ip_address user_agent""".split()
NUMERIC_COLUMNS = (
    """amount hour_of_day day_of_week transactions_last_24h total_amount_last_24h
    transactions_last_1h amount_log distance_from_home""".split()
)
BOOLEAN_COLUMNS = ["is_online", "is_weekend"]
ALL_COLUMNS = [*STRING_COLUMNS, *NUMERIC_COLUMNS, *BOOLEAN_COLUMNS, "ts", "is_fraud"]
MEASURED_FIELDS = [name for name in NUMERIC_COLUMNS if name != "amount_log"]

DISTINCT_AUTHS = "(select distinct * from card_auths)"
PAYMENTS = f"(select * from {DISTINCT_AUTHS} where cardholder_no is not null and ts is not null)"
PREDICTIONS = "(select distinct *, scored_at::date as scored_date from prediction_log)"
LATEST_LABELS = """(
    select transaction_id, is_fraud, labeled_at from fraud_labels where is_fraud in (0, 1)
    qualify row_number() over (partition by transaction_id order by labeled_at desc, label_id desc) = 1
)"""
LABELLED_PREDICTIONS = (
    f"(select * from {PREDICTIONS} left join {LATEST_LABELS} using (transaction_id))"
)


def finite_or_null(expr: str) -> str:
    """Build SQL that casts ``expr`` to double, returning null for NaN and infinite values."""
    return f"(case when isfinite(({expr})::double) then ({expr})::double end)"


def count_where(condition: str) -> str:
    """Build SQL that counts the rows matching ``condition``."""
    return f"count(*) filter (where {condition})"


def safe_divide(numerator: str, denominator: str, default: str = "null") -> str:
    """Build SQL for a division that returns ``default`` if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), {default})"


def spend(amount: str) -> str:
    """Build SQL that sums finite amounts as decimals and rounds to cents, returning 0 if there are none."""
    return (
        f"coalesce(round(sum({finite_or_null(amount)}::decimal(38, 10)), 2), 0)::double"
    )


def velocity(payments: str) -> str:
    """Build SQL that computes event-time velocity features per cardholder using a self-join."""
    return f"""
    select p.auth_id, p.cardholder_no, p.ts, count(e.auth_id) as transactions_last_24h,
        {spend("e.amount")} as total_amount_last_24h,
        {count_where("e.ts > p.ts - interval 1 hour")} as transactions_last_1h
    from {payments} p left join {payments} e
        on e.cardholder_no = p.cardholder_no and e.ts < p.ts and e.ts > p.ts - interval 24 hour
    group by all"""


def ranking_metrics_sql(
    table: str, group_keys: str, score: str = "fraud_probability"
) -> str:
    """Build SQL for per-group ROC AUC (from rank sums) and average precision (mean precision at each fraud row)."""
    return f"""(
    select {group_keys},
        {safe_divide("sum(is_fraud * mid_rank) - sum(is_fraud) * (sum(is_fraud) + 1) / 2",
               "sum(is_fraud) * sum(1 - is_fraud)")} as auc_roc,
        avg(precision_here) filter (where is_fraud = 1) as average_precision
    from (
        select {group_keys}, is_fraud, (rank() over rising + count(*) over rising) / 2 as mid_rank,
            avg(is_fraud) over (partition by {group_keys} order by {score} desc) as precision_here
        from {table} where is_fraud in (0, 1) and isfinite({score})
        window rising as (partition by {group_keys} order by {score})
    ) group by all)"""


LIVE_SCORE = (
    f"coalesce({finite_or_null('fraud_probability')}, (prediction = 1)::double)"
)
