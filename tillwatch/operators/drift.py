"""Two-sample tests for distribution drift between reference and current data.

Both datasets are first aggregated to counts per column and value. All columns, and all ``by`` groups of
the current data (days, hours, blocks), are then tested together. The reference is never replicated per
group, so a year of hourly tests costs one pass over it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tillwatch.errors import SchemaError
from tillwatch.functions.numbers import (
    finite_or_null_sql,
    null_as_false,
    quoted,
    sample_std_sql,
)
from tillwatch.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from tillwatch.functions.text import join_distinct_names
from tillwatch.plans.joins import join_on, lookup
from tillwatch.plans.ordering import overall, scan, cumulative
from tillwatch.plans.parallel import run_concurrently
from tillwatch.plans.quantiles import with_cut_ranks
from tillwatch.plans.reshape import (
    merge_summaries,
    summarize_columns,
    unpivot_columns,
    union_all,
)
from tillwatch.policy import DEFAULT_DRIFT_POLICY, DriftPolicy
from tillwatch.schema import PROBABILITY_COLUMN
from tillwatch.session import HOT_KEY_ROWS, get_tuning_value
from tillwatch.sources.storage import materialize
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.sources.versioned import VersionedTable

REPORT_FIGURES = {
    **dict.fromkeys(("ref_mean", "cur_mean", "ref_std", "cur_std"), "double"),
    **dict.fromkeys(("ref_categories", "cur_categories"), "bigint"),
}

_SIZES = ["feature", "test_name", "n_ref", "n_cur"]
_VERDICT = ["statistic", "p_value", "drifted"]
_TABLES = ("number_counts", "category_counts", "moments")
# More cut points prune more candidates for the maximum CDF gap. The result is exact with any number.
_N_CUTS = 1000


@dataclass(frozen=True)
class Reference:
    """Reference data summary: numeric (including boolean) value counts, categorical value counts and moments."""

    numbers: list[str]
    categories: list[str]
    number_counts: DataFrame | None
    category_counts: DataFrame | None
    moments: DataFrame | None
    cuts: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "Reference":
        """Summarize the given columns of the reference rows."""
        _require_columns(rows, columns)
        numeric_columns = [
            c
            for c in columns
            if isinstance(rows.schema[c].dataType, (NumericType, BooleanType))
        ]
        categorical_columns = [name for name in columns if name not in numeric_columns]
        return cls(
            numeric_columns,
            categorical_columns,
            number_counts(rows, numeric_columns) if numeric_columns else None,
            category_counts(rows, categorical_columns) if categorical_columns else None,
            _compute_moments(rows, numeric_columns, "ref") if numeric_columns else None,
        )

    def materialized(self) -> "Reference":
        """Return a copy with its summary tables materialized, for reuse across repeated tests."""
        return self._with_tables(lambda _, table: materialize(table))

    def kept_in(self, directory: str) -> "Reference":
        """Return a copy persisted in ``directory``, reusing earlier runs' tables. The directory must not be shared."""

        def load_or_write(name: str, table: DataFrame) -> DataFrame:
            versioned_table = VersionedTable(table.sparkSession, f"{directory}/{name}")
            return (versioned_table.latest() or versioned_table.write(table)).rows

        return self._with_tables(load_or_write)

    def for_groups_of(self, n_rows: int) -> "Reference":
        """Return a reference tuned for groups of at most ``n_rows`` rows. For small groups, tests shuffle far less."""
        if not self.numbers or n_rows > get_tuning_value(
            self.number_counts.sparkSession, HOT_KEY_ROWS
        ):
            return self
        return replace(
            self, cuts=materialize(_compute_quantile_cuts(self.number_counts))
        )

    def test(
        self,
        current: DataFrame,
        by: Sequence[str] = (),
        policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
    ) -> DataFrame:
        """Return one drift test result per group and column, choosing the test by column type."""
        return self._tests(current, by, policy).select(*by, *_SIZES, *_VERDICT)

    def report(
        self,
        current: DataFrame,
        by: Sequence[str] = (),
        policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
    ) -> DataFrame:
        """Return the test results with the ``REPORT_FIGURES``: means, standard deviations and category counts."""
        tests = self._tests(current, by, policy)
        if self.numbers:
            moments = join_feature_table(
                _compute_moments(current, self.numbers, "cur", by), self.moments
            )
            tests = merge_summaries([*by, "feature"], tests, moments)
        missing_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in REPORT_FIGURES.items()
            if name not in tests.columns
        }
        return tests.withColumns(missing_columns).select(
            *by, *_SIZES, *REPORT_FIGURES, *_VERDICT
        )

    def _tests(
        self, current: DataFrame, by: Sequence[str], policy: DriftPolicy
    ) -> DataFrame:
        _require_columns(current, [*self.numbers, *self.categories])
        tasks = []
        if self.numbers:
            numeric_counts = number_counts(current, self.numbers, by)
            tasks.append(
                lambda: kolmogorov_smirnov(
                    self.number_counts, numeric_counts, by, policy, self.cuts
                )
            )
        if self.categories:
            categorical_counts = category_counts(current, self.categories, by)
            tasks.append(
                lambda: chi_square(self.category_counts, categorical_counts, by, policy)
            )
        return union_all(*run_concurrently(current.sparkSession, tasks))

    def _with_tables(
        self, transform: Callable[[str, DataFrame], DataFrame]
    ) -> "Reference":
        tables = {
            name: table
            for name in _TABLES
            if (table := getattr(self, name)) is not None
        }
        return replace(
            self, **{name: transform(name, table) for name, table in tables.items()}
        )


def get_common_columns(
    reference: Sequence[str], current: Sequence[str], ignore: Sequence[str] = ()
) -> list[str]:
    """Return the columns present in both datasets, in reference order. Raise ``SchemaError`` if there are none."""
    common = [name for name in reference if name in current and name not in ignore]
    if not common:
        raise SchemaError("The reference and the current data have no column in common")
    return common


def number_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``feature`` and finite ``value``, treating booleans as 0 or 1."""
    return _count_values(
        rows, {name: finite_or_null_sql(quoted(name)) for name in columns}, by
    )


def category_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``feature`` and ``value`` cast to string."""
    return _count_values(
        rows, {name: f"string({quoted(name)})" for name in columns}, by
    )


def kolmogorov_smirnov(
    reference: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Run the two-sample KS test on :func:`number_counts`. The statistic is the exact maximum gap between the CDFs.

    Passing ``cuts`` from :meth:`Reference.for_groups_of` selects a cheaper plan that processes each group in one task.
    """
    gaps = (
        _compute_cdf_gaps_by_group(reference, current, by, cuts)
        if by
        else _compute_cdf_gaps(reference, current)
    )
    return (
        gaps.groupBy(*by, "feature")
        .agg(
            F.max("n_ref").alias("n_ref"),
            F.max("n_cur").alias("n_cur"),
            F.max("gap").alias("statistic"),
        )
        .withColumn(
            "scaled",
            F.expr(
                "statistic * sqrt(try_divide(double(n_ref) * n_cur, n_ref + n_cur))"
            ),
        )
        .transform(
            _with_test_result,
            "kolmogorov_smirnov",
            kolmogorov_tail(F.col("scaled")),
            policy,
        )
        .drop("scaled")
    )


def chi_square(
    reference: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
) -> DataFrame:
    """Run Pearson's chi-square test on :func:`category_counts`, with Yates' correction for two categories.

    Given a category's reference count a and current count b, the statistic depends on the categories only through
    the sum of ab / (a + b). Categories absent from a group contribute nothing, so they need no rows in that group.
    """
    ref_totals = reference.groupBy("feature").agg(
        F.sum("n").alias("n_ref"), F.count("value").alias("ref_categories")
    )
    ref_counts = reference.filter("n > 0").withColumnRenamed("n", "a")
    # When grouping, a common value has a row in every group, which makes it a hot join key.
    cells = (lookup if by else join_on)(
        current.withColumnRenamed("n", "b"), ref_counts, ["feature", "value"]
    )
    group_totals = cells.groupBy(*by, "feature").agg(
        F.expr("sum(b) as n_cur"),
        F.expr("count(value) as cur_categories"),
        F.expr("count(a) as shared"),
        F.expr("coalesce(sum(a * (b / (a + b))), 0) as overlap"),
        F.expr("max(struct(b, coalesce(a, 0) as a)) as cell"),
    )
    n = "double(n_ref + n_cur)"
    size_product = "(double(n_ref) * n_cur)"
    category_total = "(cell.a + cell.b)"
    pearson = f"greatest({n} * (1 - {n} * overlap / {size_product}), 0)"
    corrected_diff = (
        f"greatest(abs(double(cell.a) * n_cur - double(cell.b) * n_ref) - {n} / 2, 0)"
    )
    yates = f"{n} * pow({corrected_diff}, 2) / ({size_product} * {category_total} * ({n} - {category_total}))"
    statistic = f"case when dof = 0 then 0 when dof = 1 then {yates} when dof > 1 then {pearson} end"
    return (
        join_feature_table(group_totals, ref_totals)
        .withColumn(
            "dof",
            F.expr(
                f"if({size_product} > 0, ref_categories + cur_categories - shared - 1, null)"
            ),
        )
        .withColumn("statistic", F.expr(statistic))
        .drop("shared", "overlap", "cell")
        .transform(
            _with_test_result,
            "chi_square",
            chi_square_tail(F.col("statistic"), F.col("dof")),
            policy,
        )
    )


def run_proportion_tests(
    reference: DataFrame,
    current: DataFrame,
    flag_columns: Sequence[str],
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
) -> DataFrame:
    """Run a pooled two-proportion z-test on each boolean column, without continuity correction."""

    def count_flags(rows: DataFrame, group_keys: Sequence[str], side: str) -> DataFrame:
        aggregations = {f"n_{side}": "count({0})", f"{side}_true": "count_if({0})"}
        return summarize_columns(
            rows,
            group_keys,
            {name: quoted(name) for name in flag_columns},
            aggregations,
            "feature",
        )

    pooled = "try_divide(ref_true + cur_true, n_ref + n_cur)"
    std_error = f"sqrt({pooled} * (1 - {pooled}) * (try_divide(1, n_ref) + try_divide(1, n_cur)))"
    proportions = join_feature_table(
        count_flags(current, by, "cur"), count_flags(reference, [], "ref")
    ).selectExpr(
        *by,
        "feature",
        "n_ref",
        "n_cur",
        "try_divide(ref_true, n_ref) as ref_share",
        "try_divide(cur_true, n_cur) as cur_share",
        f"try_divide(cur_share - ref_share, {std_error}) as z_score",
    )
    return _with_test_result(
        proportions, "two_proportions", normal_two_sided_tail(F.col("z_score")), policy
    )


def detect_prediction_drift(
    holdout: DataFrame,
    live: DataFrame,
    by: Sequence[str],
    policy: DriftPolicy = DEFAULT_DRIFT_POLICY,
) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each model version's live probabilities against its holdout scores."""

    def count_scores(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        scores = rows.filter("model_version is not null").selectExpr(
            *group_keys,
            "model_version as feature",
            f"{finite_or_null_sql(PROBABILITY_COLUMN)} as value",
        )
        return scores.groupBy(*scores.columns).agg(F.count("value").alias("n"))

    tests = kolmogorov_smirnov(
        count_scores(holdout, []), count_scores(live, by), by, policy
    )
    return tests.withColumnRenamed("feature", "model_version").drop("test_name")


def align_categories(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each category's count and proportion in both datasets, with its presence: 'new', 'gone' or 'both'."""
    aligned = _align_value_counts(
        category_counts(reference, columns), category_counts(current, columns)
    )
    aligned = materialize(aligned.filter("value is not null"))
    totals = aligned.groupBy("feature").agg(
        F.sum("a").alias("all_ref"), F.sum("b").alias("all_cur")
    )
    return join_feature_table(aligned, totals).selectExpr(
        "feature",
        "value as text_value",
        "a as n_ref",
        "b as n_cur",
        "try_divide(a, all_ref) as ref_share",
        "try_divide(b, all_cur) as cur_share",
        "case when a = 0 then 'new' when b = 0 then 'gone' else 'both' end as presence",
    )


def compute_drift_scores(
    tests: DataFrame, by: Sequence[str] = (), policy: DriftPolicy = DEFAULT_DRIFT_POLICY
) -> DataFrame:
    """Return each group's drifted columns, drift score (the fraction of columns that drifted) and severity flags."""
    scores = tests.groupBy(*by).agg(
        F.count_if("drifted").cast("int").alias("n_drifted"),
        join_distinct_names(
            F.collect_list(F.when(F.col("drifted"), F.col("feature")))
        ).alias("drifted_features"),
        F.avg(F.col("drifted").cast("int")).alias("drift_score"),
    )
    return _with_drift_severity(scores, policy)


def with_drift_score(
    tests: DataFrame, by: Sequence[str] = (), policy: DriftPolicy = DEFAULT_DRIFT_POLICY
) -> DataFrame:
    """Add the group's drift score and severity flags to each test result. A group has one row per column."""
    score = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy(*by))
    return _with_drift_severity(tests.withColumn("drift_score", score), policy)


def join_feature_table(rows: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Broadcast-join a table with one row per tested column, which stays small regardless of data volume."""
    return rows.join(F.broadcast(feature_table), "feature")


def _compute_moments(
    rows: DataFrame, columns: Sequence[str], side: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and sample standard deviation of each column's finite values."""
    aggregations = {f"{side}_mean": "avg({0})", f"{side}_std": sample_std_sql("{0}")}
    return summarize_columns(
        rows,
        by,
        {name: finite_or_null_sql(quoted(name)) for name in columns},
        aggregations,
        "feature",
    )


def _with_drift_severity(scores: DataFrame, policy: DriftPolicy) -> DataFrame:
    score = F.col("drift_score")
    return scores.withColumns(
        {
            "drift_detected": score >= policy.detected_from,
            "severe_drift": score >= policy.severe_from,
        }
    )


def _with_test_result(
    tests: DataFrame, name: str, p_value: Column, policy: DriftPolicy
) -> DataFrame:
    """Add the test name, p-value and ``drifted`` flag. A column that could not be tested counts as not drifted."""
    results = tests.withColumns({"test_name": F.lit(name), "p_value": p_value})
    return results.withColumn(
        "drifted", null_as_false(F.col("p_value") < policy.significance)
    )


def _require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    if missing := [name for name in columns if name not in rows.columns]:
        raise SchemaError(f"No such columns to test for drift: {missing}")


def _count_values(
    rows: DataFrame, value_exprs: dict[str, str], by: Sequence[str]
) -> DataFrame:
    """Count rows per group, feature and value. Nulls are kept with count 0, so an empty column still gets a result."""
    unpivoted = unpivot_columns(rows, by, value_exprs, "feature")
    if not by:
        unpivoted = union_all(
            unpivoted,
            create_small_dataframe(
                rows.sparkSession, [(name,) for name in value_exprs], "feature string"
            ),
        )
    return unpivoted.groupBy(*by, "feature", "value").agg(F.count("value").alias("n"))


def _align_value_counts(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Return each value's reference count ``a`` and current count ``b``."""
    combined = reference.selectExpr(
        "feature", "value", "n as a", "0L as b"
    ).unionByName(current.selectExpr("feature", "value", "0L as a", "n as b"))
    return combined.groupBy("feature", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")
    )


def _compute_cdf_gaps(reference: DataFrame, current: DataFrame) -> DataFrame:
    aggregations = {
        "ref_seen": cumulative("a"),
        "cur_seen": cumulative("b"),
        "n_ref": overall("a"),
        "n_cur": overall("b"),
    }
    cumulative_counts = scan(
        _align_value_counts(reference, current), ["feature"], ["value"], **aggregations
    )
    return cumulative_counts.withColumn(
        "gap", F.expr("abs(try_divide(ref_seen, n_ref) - try_divide(cur_seen, n_cur))")
    )


def _compute_cdf_gaps_by_group(
    reference: DataFrame, current: DataFrame, by: Sequence[str], cuts: DataFrame | None
) -> DataFrame:
    """Compute CDF gaps only at and just below each group's own values, since the maximum must occur there.

    The evaluation points of all groups are sorted together with the reference values to get their cumulative count.
    """
    has_small_groups = cuts is not None
    cumulative_counts = scan(
        current,
        [*by, "feature"],
        ["value"],
        has_small_groups,
        seen=cumulative("n"),
        n_cur=overall("n"),
    )
    if has_small_groups:
        cumulative_counts = materialize(
            _find_max_gap_candidates(cumulative_counts, cuts, by)
        )
    eval_points = cumulative_counts.selectExpr(
        *by,
        "feature",
        "value",
        "n_cur",
        "stack(2, -1, seen - n, 1, seen) as (side, cur_seen)",
    )
    combined = union_all(eval_points, reference.withColumn("side", F.lit(0)))
    ranked = scan(
        combined,
        ["feature"],
        ["value", "side", *by],
        ref_seen=cumulative("n"),
        n_ref=overall("n"),
    )
    gap = F.expr("abs(try_divide(ref_seen, n_ref) - try_divide(cur_seen, n_cur))")
    return ranked.filter("side != 0").withColumn("gap", gap)


def _compute_quantile_cuts(reference: DataFrame) -> DataFrame:
    """Return, per feature, the ``_N_CUTS`` sorted values at which its CDF reaches each multiple of 1 / _N_CUTS."""
    cumulative_counts = scan(
        reference.filter("n > 0"),
        ["feature"],
        ["value"],
        seen=cumulative("n"),
        n_ref=overall("n"),
    )
    n_cuts_at_value = (
        f"int(seen * {_N_CUTS} div n_ref - (seen - n) * {_N_CUTS} div n_ref)"
    )
    cuts = cumulative_counts.selectExpr(
        "feature", f"explode(array_repeat(value, {n_cuts_at_value})) as cut"
    )
    return cuts.groupBy("feature").agg(
        F.sort_array(F.collect_list("cut")).alias("cuts")
    )


def _find_max_gap_candidates(
    cumulative_counts: DataFrame, cuts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Keep the values at or just below which the maximum CDF gap can occur; at least one per group and feature.

    The cut points estimate every gap with an error below one unit of 1 / _N_CUTS. A value whose estimate is more than
    two units below the largest therefore cannot be the maximum, and a third unit allows for rounding error.
    """
    ranked = with_cut_ranks(
        cumulative_counts.join(F.broadcast(cuts), "feature", "left"),
        "value",
        "cuts",
        _N_CUTS,
    )
    gap_below = f"abs(cuts_below - try_divide((seen - n) * {_N_CUTS}, n_cur))"
    gap_at = f"abs(cuts_upto - try_divide(seen * {_N_CUTS}, n_cur))"
    max_estimate = F.max("_estimate").over(Window.partitionBy(*by, "feature"))
    estimates = ranked.withColumn(
        "_estimate", F.expr(f"greatest({gap_below}, {gap_at}, 0)")
    ).withColumn("_best", max_estimate)
    return estimates.filter("_estimate >= _best - 3").select(*cumulative_counts.columns)
