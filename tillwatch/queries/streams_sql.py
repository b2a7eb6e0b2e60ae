"""DuckDB SQL equivalents of the streaming jobs' final results."""

from tillwatch.queries.drift_sql import drift_scores_sql
from tillwatch.queries.monitoring_sql import CONFUSION_COUNTS, REQUEST_RATE
from tillwatch.queries.quality_sql import row_violations_sql
from tillwatch.queries.shared_sql import (
    DISTINCT_AUTHS,
    LABELLED_PREDICTIONS,
    PAYMENTS,
    PREDICTIONS,
    count_where,
    finite_or_null,
    safe_divide,
    spend,
    velocity,
)

_IS_LATE = "received_at > ts + interval 1 hour"
_RULE_NAMES = ("not_null", "pattern", "length", "allowed", "range", "consistent")


def drift_blocks(block_size: int) -> str:
    """Build the SQL that scores drift for each block of ``block_size`` consecutive predictions."""
    return f"""
    with blocks as (select *, (row_number() over (order by prediction_id) - 1) // {block_size} + 1 as grp from {PREDICTIONS})
    select grp as block_no, n_predictions, first_prediction_id, last_prediction_id, drifted_features, drift_score,
        drift_detected, severe_drift
    from {drift_scores_sql("(from blocks)")} join (
        select grp, min(prediction_id) as first_prediction_id, max(prediction_id) as last_prediction_id
        from blocks group by grp
    ) using (grp)"""


STREAM_INGEST = f"""
select auth_id, received_at, ts, cardholder_no, amount, received_at::date as received_date,
    coalesce({_IS_LATE}, false) as is_late
from {DISTINCT_AUTHS}"""

STREAM_VELOCITY = velocity(f"(select * from {PAYMENTS} where not {_IS_LATE})")

STREAM_VELOCITY_STORE = f"""
select cardholder_no, count(*) as transactions_last_24h, {spend("amount")} as total_amount_last_24h,
    {count_where("ts > clock - interval 1 hour")} as transactions_last_1h, max(ts) as last_ts
from (select *, (select max(received_at) from card_auths) as clock from {PAYMENTS})
where ts > clock - interval 24 hour group by cardholder_no"""

STREAM_WINDOW_TOTALS = f"""
select date_trunc('hour', ts) as window_start, merchant_category, count(*) as n_payments,
    {count_where("is_online")} as n_online, coalesce(sum({finite_or_null("amount")}), 0) as total_amount,
    max({finite_or_null("amount")}) as max_amount
from {DISTINCT_AUTHS} where not {_IS_LATE} group by all"""

STREAM_DRIFT_BLOCKS = drift_blocks(1000)

STREAM_QUALITY_COUNTS = f"""
select batch_date, count(*) as n_rows, count(broken) as n_invalid, n_invalid / n_rows as invalid_share,
    {", ".join(f"{count_where(f"'{name}' in broken")} as n_{name}" for name in _RULE_NAMES)}
from card_transactions
left join (select row_id, list(rule_name) as broken from ({row_violations_sql()}) group by row_id) using (row_id)
group by batch_date"""

STREAM_LABEL_JOIN = f"""
select scored_date, {CONFUSION_COUNTS}, {count_where("is_fraud is null")} as n_unlabeled,
    {safe_divide("false_negatives", "false_negatives + true_positives")} as false_negative_rate
from {LABELLED_PREDICTIONS} group by scored_date"""

STREAM_REQUEST_RATE = REQUEST_RATE

STREAM_REJECTED_PAYMENTS = """
select distinct auth_id, cardholder_no, ts, amount, received_at,
    if(cardholder_no is null or ts is null, 'incomplete', 'late') as reason
from card_auths where cardholder_no is null or ts is null or received_at > ts + interval 1 hour"""
