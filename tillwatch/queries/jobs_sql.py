"""DuckDB SQL reference queries for the scheduled jobs that do not train a model."""

from tillwatch.queries.drift_sql import drift_scores_sql
from tillwatch.queries.features_sql import AWAY_FROM_HOME
from tillwatch.queries.quality_sql import (
    VALIDATION_REPORT,
    distribution_report_sql,
    row_violations_sql,
    validation_report_sql,
)
from tillwatch.queries.shared_sql import (
    LABELLED_PREDICTIONS,
    LIVE_SCORE,
    PAYMENTS,
    STRING_COLUMNS,
    count_where,
    ranking_metrics_sql,
    velocity,
)
from tillwatch.queries.storage_sql import CHECK_FILE_COLUMNS, INGEST_CSV_FILES

DAILY_DATA_JOB = f"""
with verdicts as materialized ({VALIDATION_REPORT}), accepted as (
    select * from card_transactions where batch_date in (select batch_date from verdicts where overall_valid)
), published as (
    select batch_date, count(*) as n, {" + ".join(f"count(distinct {c})" for c in STRING_COLUMNS)} as entries
    from accepted group by batch_date
), remaining as (
    select run.batch_date, is_fraud from verdicts run join accepted a on a.batch_date <= run.batch_date
    qualify row_number() over (partition by run.batch_date order by a.batch_date desc, row_id desc) <= 100000
        or count(distinct a.batch_date) over (partition by run.batch_date) = 1
), rolled as (
    select batch_date, count(*) as kept, avg(is_fraud) as rate from remaining group by batch_date
)
select batch_date, total_rows as total_samples, fraud_rate,
    if(overall_valid, 'passed', 'failed') as validation_status, coalesce(n, 0) as processed_rows,
    coalesce(entries, 0) as encoder_entries, coalesce(kept, 0) as reference_rows, rate as reference_fraud_rate
from verdicts left join published using (batch_date) left join rolled using (batch_date)"""

HOURLY_MONITORING_JOB = f"""
with hourly as (select *, date_trunc('hour', scored_at) as grp from {LABELLED_PREDICTIONS})
select grp as hour_start, n_predictions as predictions_analyzed, drifted_features, drift_score,
    drift_detected, case when severe_drift then 'SEVERE' when drift_detected then 'MODERATE' end as severity,
    severe_drift as retrain, auc_roc as current_auc, coalesce(auc_roc < 0.75, false) as performance_degraded,
    if(drift_detected or performance_degraded, 'degraded', 'healthy') as status
from {drift_scores_sql("(from hourly)")} left join {ranking_metrics_sql("hourly", "grp", LIVE_SCORE)} using (grp)"""

DRIFT_ALERTS = f"""
select hour_start, severity, drift_score, drifted_features, if(retrain, 'retrain', 'watch') as action
from ({HOURLY_MONITORING_JOB}) where drift_detected"""

VALIDATE_FILES_JOB = f"""
with records as materialized (select *, (file_name, line_no) as row_id from ({INGEST_CSV_FILES})), files as (
    select file_name, {count_where("line_no > 1 and line_text != ''")} as n_lines from landing_lines group by all
), judged as (
    select *, case when file_name not like '%.csv' then 'unsupported' when not columns_ok then 'bad_columns'
        when file_name in (select file_name from records where status != 'ok') then 'unreadable'
        when overall_valid then 'passed' else 'failed' end as verdict
    from files join ({CHECK_FILE_COLUMNS}) using (file_name)
    left join ({validation_report_sql("records", "file_name")}) using (file_name)
)
select file_name, verdict, n_lines as total_rows, if(was_read, coalesce(null_columns, 0), null) as null_columns,
    if(was_read, coalesce(duplicates, 0), null) as duplicates, if(was_read, fraud_rate, null) as fraud_rate,
    (verdict != 'passed')::int as exit_code
from (select *, verdict in ('passed', 'failed') as was_read from judged)"""

BUILD_RAW_TRANSACTIONS = f"""
with adjusted as (
    select * replace (
        case when isfinite(amount) then round(greatest(amount, 1)::varchar::decimal(38, 18), 2)::double end
            as amount
    ) from {PAYMENTS}
)
select auth_id, printf('TXN%08d', auth_id) as transaction_id, ts, printf('CH%06d', cardholder_no) as cardholder_id,
    full_name as cardholder_name, amount, merchant_name, merchant_category, merchant_city, merchant_country,
    card_last4, md5(user_agent || '_' || device_no)[:16] as device_fingerprint, ip_address, user_agent,
    is_online, hour(ts)::int as hour_of_day, (isodow(ts) - 1)::int as day_of_week, isodow(ts) > 5 as is_weekend,
    transactions_last_24h, total_amount_last_24h, transactions_last_1h, ln(1 + amount) as amount_log,
    distance_from_home, is_fraud
from adjusted join ({velocity("adjusted")}) using (auth_id, cardholder_no, ts)
join ({AWAY_FROM_HOME}) using (auth_id) left join cardholders using (cardholder_no)"""


def _findings_sql(table: str) -> str:
    """Build SQL for validation findings per ``source_name``. ``row_id`` must be a ``(source_name, n)`` struct."""
    return f"""
    select row_id.source_name, rule_name as finding, column_name, count(*) as failures, min(row_id.n) as first_row
    from (
        {row_violations_sql(table)}
        union all (select row_id, 'transaction_id', 'unique' from {table} where transaction_id is not null
            qualify row_number() over (partition by source_name, transaction_id order by row_id) > 1)
        union all (select row_id, null, 'duplicates' from {table}
            qualify row_number() over (partition by source_name, transaction_id order by row_id) > 1)
    ) group by all
    union all by name select source_name, finding, observed from (
        select source_name, unnest([warn_fraud_rate, warn_outliers, warn_velocity, warn_category]) as raised,
            unnest(['warn_fraud_rate', 'warn_outliers', 'warn_velocity', 'warn_category']) as finding,
            unnest([fraud_rate, amount_outliers, velocity_mean, top_share]) as observed
        from ({distribution_report_sql(table, "source_name")})
    ) where raised"""


VALIDATION_FINDINGS = f"""
with batches as materialized (
    select * exclude (row_id), batch_date::varchar as source_name,
        {{'source_name': batch_date::varchar, 'n': row_id}} as row_id
    from card_transactions
), judged_files as materialized (
    select *, file_name as source_name from ({VALIDATE_FILES_JOB}) join ({CHECK_FILE_COLUMNS}) using (file_name)
), parsed as materialized (
    select *, file_name as source_name, {{'source_name': file_name, 'n': line_no}} as row_id from ({INGEST_CSV_FILES})
), readable as materialized (
    from parsed where source_name in (select source_name from judged_files where verdict in ('failed', 'passed'))
)
select 'batch' as source_kind, * from ({_findings_sql("batches")})
union all by name select 'file' as source_kind, * from (
    {_findings_sql("readable")}
    union all by name select source_name, verdict as finding from judged_files where verdict = 'unsupported'
    union all by name select source_name, 'warn_fraud_rate' as finding from judged_files
        where verdict = 'failed' and total_rows = 0
    union all by name select source_name, status as finding, count(*) as failures, min(line_no) as first_row
        from parsed where status != 'ok' group by all
    union all by name select source_name, fault[:-2] as finding, unnest(string_split(listed, ',')) as column_name
        from (unpivot judged_files on missing_columns, extra_columns, repeated_columns into name fault value listed)
        where verdict = 'bad_columns' and listed != ''
)"""

ANALYST_REVIEW_JOB = """
with opened as (
    select transaction_id, prediction_id, fraud_probability, scored_at as opened_at from prediction_log
    where fraud_probability between 0.4 and 0.6
    qualify row_number() over (partition by transaction_id order by scored_at, prediction_id) = 1
), decided as (from fraud_labels where is_fraud in (0, 1)), reviews as (
    select transaction_id, is_fraud as decision, labeled_at as decided_at from decided where label_source = 'analyst'
    qualify row_number() over (partition by transaction_id order by labeled_at desc, label_id desc) = 1
), cases as (
    select opened.*, case when decision is not null then 'reviewed'
        when transaction_id in (select transaction_id from decided) then 'settled' else 'open' end as status,
        decision, decided_at
    from opened left join reviews using (transaction_id)
)
select *, if(status = 'open', row_number() over (partition by status order by opened_at, prediction_id), null)
    as queue_position
from cases"""
