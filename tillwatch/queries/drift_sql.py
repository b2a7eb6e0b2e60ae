"""The drift queries in DuckDB SQL. Each group is compared with a full copy of the reference data."""

from tillwatch.queries.features_sql import (
    ENGINEERED_EXPRESSIONS,
    ENGINEERED_SELECT_LIST,
)
from tillwatch.queries.shared_sql import (
    BOOLEAN_COLUMNS,
    MEASURED_FIELDS,
    NUMERIC_COLUMNS,
    PREDICTIONS,
    STRING_COLUMNS,
    count_where,
    finite_or_null,
    safe_divide,
)

_NUMERIC_FIELDS = [*MEASURED_FIELDS, *BOOLEAN_COLUMNS]
_TEXT_FIELDS = ["merchant_category", "merchant_country"]
_CATEGORICAL_COLUMNS = [*_TEXT_FIELDS, "cardholder_id"]
_ALL_PREDICTIONS = f"(select *, 0 as grp from {PREDICTIONS})"
_DAILY_PREDICTIONS = f"(select *, scored_date as grp from {PREDICTIONS})"
_DECILE_LEVELS = f"{[decile / 10 for decile in range(1, 10)]}::double[]"
_TEST_RESULT_COLUMNS = "case when tail < 1e-12 then 0 else tail end as p_value, coalesce(tail < 0.05, false) as drifted"
_SEVERITY_COLUMNS = (
    "drift_score >= 0.15 as drift_detected, drift_score >= 0.20 as severe_drift"
)


def chi_square_p_value_sql(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square p-value: one minus the regularized lower incomplete gamma series."""
    x = f"({statistic} / 2)"
    exponent = f"({dof} / 2 + i)"
    term = f"exp({exponent} * ln({x}) - {x} - lgamma({exponent} + 1))"
    return f"""case when {statistic} = 0 then 1 when {statistic} > {dof} + 15 * sqrt({dof}) + 60 then 0
        else 1 - list_sum([{term} for i in range((300 + 30 * sqrt({dof}))::bigint)]) end"""


def _counts(reference: str, current: str, value_exprs: dict[str, str]) -> str:
    """Build SQL for reference (``a``) and current (``b``) value counts and totals per current ``grp`` and feature."""
    groups_sql = f"(select distinct grp from {current})"
    union_sql = " union all ".join(
        f"""select grp, '{name}' as feature, {sql} as x, 1 as a, 0 as b from {reference}, {groups_sql}
        union all select grp, '{name}', {sql}, 0, 1 from {current}"""
        for name, sql in value_exprs.items()
    )
    return _aggregate_counts_sql(union_sql)


def _aggregate_counts_sql(union_sql: str) -> str:
    return f"""(
    select *, (sum(a) over whole)::bigint as n_ref, (sum(b) over whole)::bigint as n_cur
    from (
        select grp, feature, x, count(x) filter (where a = 1) as a, count(x) filter (where b = 1) as b
        from ({union_sql}) group by all
    ) window whole as (partition by grp, feature))"""


def _ks_test_sql(reference: str, current: str, columns: list[str]) -> str:
    return _ks_test_from_counts_sql(
        _counts(reference, current, {name: finite_or_null(name) for name in columns})
    )


def _ks_test_from_counts_sql(counts_sql: str) -> str:
    return f"""(
    with gaps as (
        select *, abs(sum(a) over rising / nullif(n_ref, 0) - sum(b) over rising / nullif(n_cur, 0)) as gap
        from {counts_sql}
        window rising as (partition by grp, feature order by x)
    ), distances as (
        select grp, feature, n_ref, n_cur, max(gap) as statistic,
            max(gap) * sqrt(n_ref * n_cur / nullif(n_ref + n_cur, 0)) as z
        from gaps group by grp, feature, n_ref, n_cur
    )
    select *, 'kolmogorov_smirnov' as test_name, {_TEST_RESULT_COLUMNS} from (
        select *, case when z < 0.1 then 1
            else 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) for k in range(1, 101)]) end as tail
        from distances
    ))"""


def _chi_square_test_sql(reference: str, current: str, columns: list[str]) -> str:
    def cell_term_sql(observed: str, total: str) -> str:
        expected = f"((a + b) * {total} / (n_ref + n_cur))"
        return f"pow(greatest(abs({observed} - {expected}) - if(k = 2, 0.5, 0), 0), 2) / nullif({expected}, 0)"

    return f"""(
    with statistics as (
        select grp, feature, n_ref, n_cur, {count_where("a > 0")} as ref_categories,
            {count_where("b > 0")} as cur_categories, if(n_ref * n_cur > 0, count(x) - 1, null) as dof,
            sum({cell_term_sql("a", "n_ref")} + {cell_term_sql("b", "n_cur")}) as statistic
        from (
            select *, count(x) over (partition by grp, feature) as k
            from {_counts(reference, current, {name: name for name in columns})}
        ) group by grp, feature, n_ref, n_cur
    )
    select *, 'chi_square' as test_name, {_TEST_RESULT_COLUMNS}
    from (select *, {chi_square_p_value_sql("statistic", "dof")} as tail from statistics))"""


def _all_tests_sql(
    reference: str, current: str, numeric_cols: list[str], categorical_cols: list[str]
) -> str:
    return f"""(select * from {_ks_test_sql(reference, current, numeric_cols)}
        union all by name select * from {_chi_square_test_sql(reference, current, categorical_cols)})"""


def drift_scores_sql(current: str) -> str:
    """Build SQL for the row count and request-field drift score of each ``grp`` in the current data."""
    return f"""(
    with current as materialized {current}
    select *, {_SEVERITY_COLUMNS} from (select grp, count(*) as n_predictions from current group by grp) join (
        select grp, ({count_where("drifted")})::int as n_drifted,
            coalesce(string_agg(feature, ',' order by feature) filter (where drifted), '') as drifted_features,
            n_drifted / 11 as drift_score
        from {_all_tests_sql("card_transactions", "current", _NUMERIC_FIELDS, _TEXT_FIELDS)} group by grp
    ) using (grp))"""


def _per_feature_stats_sql(
    table: str, columns: list[str], agg_template: str, group_cols_sql: str = ""
) -> str:
    selects = (
        f"select {group_cols_sql} '{c}' as feature, {agg_template.format(finite_or_null(c))} from {table} group by all"
        for c in columns
    )
    return f"({' union all '.join(selects)})"


DRIFT_NUMERIC = f"""
select feature, n_ref, n_cur, ref_mean, cur_mean, ref_std, cur_std, statistic, p_value, drifted
from {_ks_test_sql("card_transactions", _ALL_PREDICTIONS, _NUMERIC_FIELDS)}
join {_per_feature_stats_sql("card_transactions", _NUMERIC_FIELDS, "avg({0}) ref_mean, stddev_samp({0}) ref_std")}
    using (feature)
join {_per_feature_stats_sql(PREDICTIONS, _NUMERIC_FIELDS, "avg({0}) cur_mean, stddev_samp({0}) cur_std")}
    using (feature)"""

DRIFT_CATEGORICAL = f"""
select feature, ref_categories, cur_categories, dof, statistic, p_value, drifted
from {_chi_square_test_sql("card_transactions", _ALL_PREDICTIONS, _CATEGORICAL_COLUMNS)}"""

DRIFT_BINARY = f"""
with shares as (
    select *, (ref_share * n_ref + cur_share * n_cur) / (n_ref + n_cur) as p,
        {safe_divide("cur_share - ref_share", "sqrt(p * (1 - p) * (1 / n_ref + 1 / n_cur))")} as z_score
    from {_per_feature_stats_sql(PREDICTIONS, BOOLEAN_COLUMNS, "count({0}) n_cur, avg({0}) cur_share", "scored_date,")}
    join {_per_feature_stats_sql("card_transactions", BOOLEAN_COLUMNS, "count({0}) n_ref, avg({0}) ref_share")}
        using (feature)
)
select scored_date, feature, n_ref, n_cur, ref_share, cur_share, z_score, {_TEST_RESULT_COLUMNS}
from (select *, {chi_square_p_value_sql("(z_score * z_score)", "1")} as tail from shares)"""

CATEGORY_ALIGNMENT = f"""
select feature, x as text_value, a as n_ref, b as n_cur, {safe_divide("a", "c.n_ref")} as ref_share,
    {safe_divide("b", "c.n_cur")} as cur_share,
    case when a = 0 then 'new' when b = 0 then 'gone' else 'both' end as presence
from {_counts("card_transactions", _ALL_PREDICTIONS, {name: name for name in _CATEGORICAL_COLUMNS})} c
where x is not null"""

DRIFT_ALL_COLUMNS = f"""
with history as (select * from card_transactions where batch_date < date '2025-03-24'),
    latest as (select *, 0 as grp from card_transactions where batch_date >= date '2025-03-24')
select feature, test_name, n_ref, n_cur, statistic, p_value, drifted,
    sum(drifted::int) over () / 21 as drift_score, {_SEVERITY_COLUMNS}
from {_all_tests_sql("history", "latest", [*NUMERIC_COLUMNS, *BOOLEAN_COLUMNS], STRING_COLUMNS)}"""

DATASET_DRIFT_SCORE = f"""
select grp as scored_date, * exclude (grp)
from {drift_scores_sql(_DAILY_PREDICTIONS)}"""

PREDICTION_DRIFT = f"""
with live as (
    select scored_date as grp, model_version as feature, {finite_or_null("fraud_probability")} as x
    from {PREDICTIONS} where model_version is not null
), sides as (
    select *, 0 as a, 1 as b from live
    union all select grp, feature, {finite_or_null("fraud_probability")}, 1, 0
    from (select distinct grp, feature from live) join holdout_scores on model_version = feature
)
select grp as scored_date, feature as model_version, n_ref, n_cur, statistic, p_value, drifted
from {_ks_test_from_counts_sql(_aggregate_counts_sql("from sides"))}"""

POPULATION_STABILITY = f"""
with counts as {_counts("card_transactions", _DAILY_PREDICTIONS, {name: finite_or_null(name) for name in MEASURED_FIELDS})},
deciles as {_per_feature_stats_sql("card_transactions", MEASURED_FIELDS, f"quantile_cont({{0}}, {_DECILE_LEVELS}) as cuts")},
shares as (
    select grp, feature, n_ref, n_cur,
        (sum(if(len([c for c in cuts if c < x]) = bin, a, 0)) + 0.5) / (n_ref + 5) as ref_share,
        (sum(if(len([c for c in cuts if c < x]) = bin, b, 0)) + 0.5) / (n_cur + 5) as cur_share
    from counts join deciles using (feature), range(10) bins (bin)
    where n_ref > 0 and n_cur > 0 group by grp, feature, n_ref, n_cur, bin
)
select grp as scored_date, feature, n_ref, n_cur,
    sum((cur_share - ref_share) * ln(cur_share / ref_share)) as stability_index,
    case when stability_index >= 0.25 then 'major' when stability_index >= 0.1 then 'moderate' else 'stable' end
        as shift
from shares group by grp, feature, n_ref, n_cur"""

_NUMERIC_MODEL_FEATURES = [*_NUMERIC_FIELDS, *ENGINEERED_EXPRESSIONS]

MODEL_FEATURE_DRIFT = f"""
with history as materialized (select *, {ENGINEERED_SELECT_LIST} from card_transactions),
    live as materialized (select *, {ENGINEERED_SELECT_LIST} from {_ALL_PREDICTIONS})
select feature, test_name, n_ref, n_cur, ref_mean, cur_mean, ref_std, cur_std, ref_categories, cur_categories,
    statistic, p_value, drifted
from {_all_tests_sql("history", "live", _NUMERIC_MODEL_FEATURES, _TEXT_FIELDS)}
left join {_per_feature_stats_sql("history", _NUMERIC_MODEL_FEATURES, "avg({0}) ref_mean, stddev_samp({0}) ref_std")} using (feature)
left join {_per_feature_stats_sql("live", _NUMERIC_MODEL_FEATURES, "avg({0}) cur_mean, stddev_samp({0}) cur_std")} using (feature)"""
