"""DuckDB SQL reference query for the promotion gate. Trained model outputs cannot be expressed in SQL."""

from tillwatch.queries.evaluation_sql import EVALUATE_MODELS, OPERATING_POINTS

PROMOTION_GATE = f"""
with measured as (
    select model_version, model_stage, average_precision, recall_at_precision from model_versions
    left join ({EVALUATE_MODELS}) using (model_version) left join ({OPERATING_POINTS}) using (model_version)
), judged as (
    select *, coalesce(average_precision > 0.85 and recall_at_precision > 0.8, false) as passes_gate,
        coalesce(average_precision > coalesce((
            select average_precision from measured where model_stage = 'Production'
            order by model_version desc limit 1
        ), -1), false) as beats_current
    from measured
), winner as (
    select model_version from judged where model_stage = 'Staging' and passes_gate and beats_current
    order by average_precision desc, model_version desc limit 1
)
select * exclude (model_stage), model_version in (from winner) as promoted,
    case when model_version in (from winner) then 'Production'
        when model_stage = 'Production' and exists (from winner) then 'Archived' else model_stage end as new_stage
from judged"""
