"""DuckDB SQL reference queries for service monitoring."""

from tillwatch.queries.drift_sql import chi_square_p_value_sql
from tillwatch.queries.shared_sql import (
    LABELLED_PREDICTIONS,
    LIVE_SCORE,
    PREDICTIONS,
    count_where,
    finite_or_null,
    ranking_metrics_sql,
    safe_divide,
)

CONFUSION_COUNTS = f"""{count_where("is_fraud = 1 and prediction = 1")} as true_positives,
    {count_where("is_fraud = 0 and prediction = 1")} as false_positives,
    {count_where("is_fraud = 1 and prediction != 1")} as false_negatives,
    {count_where("is_fraud = 0 and prediction != 1")} as true_negatives"""

_PRECISION = safe_divide("true_positives", "true_positives + false_positives", "0")
_RECALL = safe_divide("true_positives", "true_positives + false_negatives", "0")
_OUTCOMES = f"""(
    select *, coalesce({finite_or_null("amount")}, 0) as dollars, prediction = 1 as flagged
    from {LABELLED_PREDICTIONS} where is_fraud is not null
    qualify row_number() over (partition by transaction_id order by scored_at desc, prediction_id desc) = 1
)"""
_CALLS = f"""(
    select distinct *, time_bucket(interval 5 minute, started_at) as window_start,
        coalesce(status_code between 500 and 599, false)::int as is_error,
        case when latency_seconds >= 0 then {finite_or_null("latency_seconds")} end as latency
    from api_calls
)"""
_DRIFT_READINGS = """(
    select distinct replica_name, scraped_at, reading from gauge_samples
    where metric_name = 'drift_score' and isfinite(reading)
)"""

RISK_DECISIONS = f"""
select prediction_id, round(p::varchar::decimal(38, 24), 4)::double as rounded_probability,
    p > 0.5 as is_flagged, case when p < 0.3 then 'low' when p < 0.7 then 'medium' else 'high' end as risk_level,
    p between 0.4 and 0.6 as needs_review, is_flagged != (prediction = 1) as decision_changed
from (select *, fraud_probability as p from {PREDICTIONS}) where isfinite(p)"""

FALLBACK_RULES = f"""
select row_id, coalesce({finite_or_null("amount")} > 500, false) as large_amount,
    coalesce(hour_of_day >= 22, false) and merchant_country is distinct from 'USA' as foreign_late,
    coalesce(transactions_last_1h > 5, false) as high_velocity,
    large_amount or foreign_late or high_velocity as flagged
from card_transactions"""

FLAGGED_SHARE = f"""
select scored_date, count(*) as n_predictions, {count_where("prediction = 1")} as n_flagged,
    n_flagged / n_predictions as flagged_share,
    (sum(n_predictions) over (order by scored_date))::bigint as predictions_total,
    (sum(n_flagged) over (order by scored_date))::bigint as predictions_fraud, flagged_share >= 0.1 as is_spike
from {PREDICTIONS} group by scored_date"""

TRACK_PERFORMANCE = f"""
with counts as (
    select model_version, {CONFUSION_COUNTS}, avg((is_fraud = (prediction = 1)::int)::int) as accuracy
    from {LABELLED_PREDICTIONS} where is_fraud is not null group by model_version
)
select counts.*, {_PRECISION} as precision, {_RECALL} as recall,
    {safe_divide("2 * true_positives", "2 * true_positives + false_positives + false_negatives", "0")} as f1,
    auc_roc, coalesce(auc_roc < 0.75, false) as degraded
from counts join {ranking_metrics_sql(LABELLED_PREDICTIONS, "model_version", LIVE_SCORE)} r
    on counts.model_version is not distinct from r.model_version"""

DAILY_PERFORMANCE = f"""
with counts as (
    select scored_date, model_version, count(*) as n_predictions, count(is_fraud) as n_labeled,
        {CONFUSION_COUNTS}
    from {LABELLED_PREDICTIONS} where model_version is not null group by all
)
select scored_date, model_version, n_predictions, n_labeled, false_negatives, {_PRECISION} as precision,
    {_RECALL} as recall, live.average_precision, holdout.average_precision as baseline_ap,
    coalesce(live.average_precision < 0.95 * baseline_ap, false) as alert
from counts
left join {ranking_metrics_sql(LABELLED_PREDICTIONS, "scored_date, model_version")} live using (scored_date, model_version)
left join {ranking_metrics_sql("holdout_scores", "model_version")} holdout using (model_version)"""

BUSINESS_METRICS = f"""
select scored_date, count(*) as n_labeled, avg(flagged::int) filter (where is_fraud = 1) as catch_rate,
    avg(flagged::int) filter (where is_fraud = 0) as false_positive_rate,
    sum(if(is_fraud = 1 and flagged, dollars, 0)) as caught_amount,
    sum(if(is_fraud = 1 and not flagged, dollars, 0)) as missed_amount,
    caught_amount - 5 * {count_where("is_fraud = 0 and flagged")} as estimated_savings,
    count(distinct cardholder_id) filter (where is_fraud = 0 and flagged) as customers_affected
from {_OUTCOMES} group by scored_date"""

MISSED_FRAUD_REVIEW = f"""
select *, (rank() over (partition by week_start order by n_missed desc))::int as miss_rank from (
    select date_trunc('week', scored_at)::date as week_start, merchant_category, is_online,
        count(*) as n_frauds, {count_where("not flagged")} as n_missed, n_missed / n_frauds as miss_rate,
        sum(if(flagged, 0, dollars)) as missed_amount
    from {_OUTCOMES} where is_fraud = 1 group by week_start, merchant_category, is_online
)"""

LABEL_DELAYS = f"""
select scored_date, count(*) as n_predictions, count(is_fraud) / count(*) as labeled_share,
    avg(delay) filter (where is_fraud = 1) as fraud_mean_hours, quantile_cont(delay, 0.5) as median_hours,
    quantile_cont(delay, 0.9) as p90_hours
from (select *, (epoch_us(labeled_at) - epoch_us(scored_at)) / 3.6e9 as delay from {LABELLED_PREDICTIONS})
group by scored_date"""

REQUEST_RATE = f"""
select window_start, endpoint, http_method, status_code, count(*) as n_calls,
    count(*) / 300 as requests_per_second
from {_CALLS} group by all"""

API_HEALTH = f"""
select window_start, count(*) as n_calls, 100 * sum(is_error) / count(*) as error_percent,
    quantile_cont(latency, 0.5) as latency_p50, quantile_cont(latency, 0.95) as latency_p95,
    quantile_cont(latency, 0.99) as latency_p99,
    case when error_percent > 5 then 'critical' when error_percent > 1 then 'warning' else 'ok' end
        as error_band,
    case when latency_p95 > 0.2 then 'critical' when latency_p95 > 0.1 then 'warning'
        when latency_p95 <= 0.1 then 'ok' end as latency_band,
    coalesce(date_diff('minute', lag(window_start) over (order by window_start), window_start) // 5 - 1, 0)
        as silent_windows_before
from {_CALLS} group by window_start"""

LATENCY_HISTOGRAM = f"""
with buckets as (
    select window_start, endpoint, count(*) as n_calls, [0, 0.01, 0.05, 0.1, 0.5, 1, 5]::double[] as bounds,
        [0, {", ".join(count_where(f"latency <= {bound}") for bound in (0.01, 0.05, 0.1, 0.5, 1, 5))}] as seen
    from {_CALLS} where latency is not null group by window_start, endpoint
)
select window_start, endpoint, n_calls, seen[2] as le_10ms, seen[3] as le_50ms, seen[4] as le_100ms,
    seen[5] as le_500ms, seen[6] as le_1s, seen[7] as le_5s,
    coalesce(bounds[i] + (bounds[i + 1] - bounds[i]) * (0.95 * n_calls - seen[i]) / (seen[i + 1] - seen[i]), 5)
        as bucket_p95
from (select *, len([n for n in seen if n < 0.95 * n_calls]) as i from buckets)"""

CANARY_ROLLBACK = f"""
with hourly as (
    select date_trunc('hour', started_at) as hour_start, model_version, count(*) as n_calls,
        sum(is_error) as errors, avg(latency) as mean_latency, 20 * sum(is_error) > count(*) as breach
    from {_CALLS} where model_version is not null group by all
)
select hour_start, model_version, n_calls, n_calls / sum(n_calls) over same_hour as traffic_share,
    errors / n_calls as error_rate,
    {safe_divide("sum(errors) over same_hour - errors", "sum(n_calls) over same_hour - n_calls")} as others_error_rate,
    mean_latency, breach,
    breach and hour_start = min(hour_start) over (partition by model_version, breach) as roll_back
from hourly window same_hour as (partition by hour_start)"""

DRIFT_GAUGE_HOURLY_MEAN = f"""
select s.*, count(*) as n_samples, avg(e.reading) as hourly_mean
from {_DRIFT_READINGS} s join {_DRIFT_READINGS} e on e.replica_name = s.replica_name
    and e.scraped_at <= s.scraped_at and e.scraped_at > s.scraped_at - interval 1 hour
group by all"""

SUSTAINED_DRIFT_ALERTS = f"""
with marked as (
    select *, coalesce(lag(reading) over timeline > 0.2
        and scraped_at <= lag(scraped_at) over timeline + interval 300 second, false) as continues
    from {_DRIFT_READINGS} window timeline as (partition by replica_name order by scraped_at)
), spells as (
    select *, max(if(continues, null, scraped_at)) over (partition by replica_name order by scraped_at)
        as started_at
    from marked where reading > 0.2
)
select replica_name, started_at,
    min(scraped_at) filter (where scraped_at >= started_at + interval 600 second) as fired_at,
    max(scraped_at) as ended_at, count(*) as n_samples, max(reading) as peak_reading
from spells group by replica_name, started_at having fired_at is not null"""

GAUGE_ALERT_BANDS = f"""
with graded as (
    select distinct *, if(metric_name = 'drift_score', (reading > 0.15)::int + (reading > 0.2)::int,
        (reading < 0.8)::int + (reading < 0.75)::int) as grade
    from gauge_samples where metric_name in ('drift_score', 'model_auc') and isfinite(reading)
)
select metric_name, date_trunc('hour', scraped_at) as hour_start, {count_where("grade = 0")} as n_ok,
    {count_where("grade = 1")} as n_warning, {count_where("grade = 2")} as n_critical,
    count(distinct replica_name) filter (where grade = 2) as critical_replicas,
    ['ok', 'warning', 'critical'][max(grade) + 1] as worst_band
from graded group by metric_name, hour_start"""

CONFIDENCE_DISTRIBUTION = f"""
with banded as (
    select *, case when isfinite(fraud_probability)
        then len([edge for edge in range(1, 10) if edge / 10 <= fraud_probability]) else -1 end as own_band
    from {PREDICTIONS}
)
select scored_date, model_version, band::int as band,
    case when band = -1 then 'none' when band in (0, 1, 8, 9) then 'high' else 'medium' end as confidence,
    {count_where("own_band = band")} as n_predictions, n_predictions / count(*) as band_share,
    {count_where("own_band = band and prediction = 1")} as n_flagged,
    {safe_divide("n_flagged", "n_predictions")} as flagged_share
from banded, range(-1, 10) bands (band) group by scored_date, model_version, bands.band"""


def _aggregate_by_variant(metric_name: str, agg_expr: str, condition: str) -> str:
    return ", ".join(
        f"{agg_expr} filter (where model_version = {variant}_version and {condition}) as {variant}_{metric_name}"
        for variant in ("canary", "production")
    )


VERSION_AB_TEST = f"""
with served as (
    from {LABELLED_PREDICTIONS}
    qualify row_number() over (partition by transaction_id order by scored_at desc, prediction_id desc) = 1
), pairs as (
    select model_version as canary_version,
        (select max(model_version) from model_versions where model_stage = 'Production') as production_version
    from model_versions where model_stage = 'Staging' and 'Production' in (select model_stage from model_versions)
), shared as (
    from pairs join served on model_version in (canary_version, production_version)
    qualify count(distinct model_version) over (partition by canary_version, scored_date) = 2
), tested as (
    select canary_version, production_version, count(distinct scored_date) as shared_days,
        {_aggregate_by_variant("labeled", "count(*)", "is_fraud is not null")},
        {_aggregate_by_variant("frauds", "count(*)", "is_fraud = 1")},
        {_aggregate_by_variant("catch_rate", "avg((prediction = 1)::int)", "is_fraud = 1")},
        {_aggregate_by_variant("false_positive_rate", "avg((prediction = 1)::int)", "is_fraud = 0")},
        avg((prediction = 1)::int) filter (where is_fraud = 1) as p,
        (canary_catch_rate - production_catch_rate)
            / nullif(sqrt(p * (1 - p) * (1 / nullif(canary_frauds, 0) + 1 / nullif(production_frauds, 0))), 0) z_score
    from pairs left join shared using (canary_version, production_version) group by canary_version, production_version
), tails as (
    select *, ({chi_square_p_value_sql("(z_score * z_score)", "1")}) / 2 as half, if(z_score > 0, half, 1 - half) as tail
    from tested
)
select * exclude (p, half, tail), if(tail < 1e-12, 0, tail) as p_value, coalesce(tail < 0.05, false) as canary_better
from tails"""
