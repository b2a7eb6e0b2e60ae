"""The model evaluation queries in DuckDB SQL."""

from tillwatch.queries.shared_sql import (
    count_where,
    finite_or_null,
    ranking_metrics_sql,
    safe_divide,
)

_VALID_SCORES = """(
    select *, fraud_probability as score from holdout_scores
    where is_fraud in (0, 1) and isfinite(fraud_probability)
)"""
_CANDIDATE_THRESHOLDS = f"""(
    select distinct model_version, score as threshold, (sum(is_fraud) over falling)::bigint as tp,
        (sum(1 - is_fraud) over falling)::bigint as fp, (sum(is_fraud) over whole)::bigint as frauds,
        (sum(1 - is_fraud) over whole)::bigint as legits
    from {_VALID_SCORES}
    window falling as (partition by model_version order by score desc), whole as (partition by model_version)
)"""
_DEFAULT_THRESHOLD_COUNTS = f"""(
    select model_version, 0.5::double as threshold, {count_where("is_fraud = 1 and score >= 0.5")} as tp,
        {count_where("is_fraud = 0 and score >= 0.5")} as fp, {count_where("is_fraud = 1")} as frauds,
        {count_where("is_fraud = 0")} as legits
    from {_VALID_SCORES} group by model_version
)"""
_METRIC_COLUMNS = f"""{safe_divide("tp", "tp + fp", "0")} as precision, {safe_divide("tp", "frauds", "0")} as recall,
    {safe_divide("2 * tp", "tp + fp + frauds", "0")} as f1"""

EVALUATE_MODELS = f"""
select model_version, frauds + legits as n_rows, frauds as n_frauds, auc_roc, average_precision, {_METRIC_COLUMNS}
from {_DEFAULT_THRESHOLD_COUNTS} join {ranking_metrics_sql("holdout_scores", "model_version")} using (model_version)"""

ROC_CURVE = f"""
with points as (select * from {_CANDIDATE_THRESHOLDS} where frauds > 0 and legits > 0)
select model_version, row_number() over (partition by model_version order by threshold desc) as point_no,
    threshold, fp / legits as fpr, tp / frauds as tpr
from points
union all select distinct model_version, 0, null, 0, 0 from points"""

PRECISION_RECALL_CURVE = f"""
with points as (select * from {_CANDIDATE_THRESHOLDS} where frauds > 0)
select model_version, row_number() over (partition by model_version order by threshold) as point_no,
    threshold, tp / (tp + fp) as precision, tp / frauds as recall
from points
union all select model_version, count(*) + 1, null, 1, 0 from points group by model_version"""

CONFUSION_MATRIX = f"""
select model_version, unnest([0, 0, 1, 1]) as actual_label, unnest([0, 1, 0, 1]) as predicted_label,
    unnest([legits - fp, fp, frauds - tp, tp]) as n_rows
from {_DEFAULT_THRESHOLD_COUNTS}"""

CLASSIFICATION_REPORT = f"""
with sides as (
    select model_version, 'Fraud' as report_line, tp, fp, frauds, legits from {_DEFAULT_THRESHOLD_COUNTS}
    union all select model_version, 'Normal', legits - fp, frauds - tp, legits, frauds from {_DEFAULT_THRESHOLD_COUNTS}
), classes as (
    select model_version, report_line, {_METRIC_COLUMNS}, frauds as support,
        (tp + legits - fp) / (frauds + legits) as accuracy
    from sides
)
select * from classes
union all
select model_version, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::bigint, max(accuracy)
from classes group by model_version
union all
select model_version, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::bigint, max(accuracy)
from classes group by model_version"""

BEST_THRESHOLDS = f"""
with options as (
    select *, 'f1' as target_metric, 2 * tp / (tp + fp + frauds) as merit from {_CANDIDATE_THRESHOLDS}
    union all select *, 'recall', tp from {_CANDIDATE_THRESHOLDS}
    union all select *, 'precision', 1 from {_CANDIDATE_THRESHOLDS} where fp = 0
    union all select *, 'precision', 0 from {_DEFAULT_THRESHOLD_COUNTS}
)
select model_version, target_metric, threshold, {_METRIC_COLUMNS} from options where frauds > 0
qualify row_number() over (partition by model_version, target_metric order by merit desc, threshold) = 1"""

COST_THRESHOLD = f"""
with options as (
    select model_version, threshold, frauds - tp as false_negatives, fp as false_positives from {_CANDIDATE_THRESHOLDS}
    union all select model_version, null, frauds, 0 from {_DEFAULT_THRESHOLD_COUNTS}
)
select options.*, 100 * false_negatives + 5 * false_positives as total_cost,
    100 * (frauds - tp) + 5 * fp as default_cost
from options join {_DEFAULT_THRESHOLD_COUNTS} using (model_version)
qualify row_number() over (partition by model_version order by total_cost, options.threshold nulls last) = 1"""

OPERATING_POINTS = f"""
with best as (
    select model_version,
        max([tp / (tp + fp), threshold]) filter (where 10 * tp >= 9 * frauds) as precise,
        max([tp / frauds, threshold]) filter (where 10 * tp >= 9 * (tp + fp)) as recalling
    from {_CANDIDATE_THRESHOLDS} where frauds > 0 group by model_version
)
select model_version, precise[1] as precision_at_recall, precise[2] as recall_threshold,
    coalesce(recalling[1], 0) as recall_at_precision, recalling[2] as precision_threshold,
    precise[1] > 0.8 as meets_target
from best"""

ENSEMBLE_VOTE = f"""
select example_id, count(score)::int as n_models, ({count_where("score > 0.7")})::int as n_votes,
    avg(score) as mean_probability, max(score) as max_probability,
    first(model_version order by score desc, model_version desc) filter (where score is not null)
        as top_version,
    n_votes > 0 as flagged
from (select *, {finite_or_null("fraud_probability")} as score from holdout_scores) group by example_id"""
