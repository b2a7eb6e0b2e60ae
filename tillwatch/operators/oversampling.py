"""Balance classes by generating synthetic minority rows (SMOTE; Chawla et al., 2002)."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite, quoted, uniform_hash
from tillwatch.operators.neighbours import find_nearest_neighbours
from tillwatch.operators.sampling import label_counts, labelled
from tillwatch.operators.scaling import fit_scaler
from tillwatch.plans.joins import lookup
from tillwatch.plans.ordering import numbered
from tillwatch.plans.reshape import union_all
from tillwatch.policy import SEED
from tillwatch.schema import LABEL_COLUMN, REQUEST_NUMERIC_FIELDS

N_NEIGHBOURS = 5

_SYNTHETIC_ROWS_PER_TASK = 1_000_000


def select_valid_rows(
    transactions_df: DataFrame, columns: Sequence[str] = REQUEST_NUMERIC_FIELDS
) -> DataFrame:
    """Select the id, label and ``columns`` (cast to double) of labelled rows where all ``columns`` are finite."""
    valid_df = labelled(transactions_df).filter(reduce(and_, map(is_finite, columns)))
    return valid_df.select(
        "row_id", LABEL_COLUMN, *[F.col(name).cast("double") for name in columns]
    )


def minority_neighbours(
    valid_df: DataFrame,
    columns: Sequence[str] = REQUEST_NUMERIC_FIELDS,
    minority: int = 1,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return each minority row's nearest minority neighbours, with the columns standardized over all rows."""
    scales = {
        name: scale or 1.0
        for name, (_, scale) in fit_scaler(valid_df, columns).parameters().items()
    }
    return find_nearest_neighbours(
        valid_df.filter(F.col(LABEL_COLUMN) == minority),
        scales,
        N_NEIGHBOURS,
        tolerance,
    )


def oversample(
    valid_df: DataFrame,
    columns: Sequence[str] = REQUEST_NUMERIC_FIELDS,
    distance_columns: Sequence[str] = REQUEST_NUMERIC_FIELDS,
    minority: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Return the input rows plus enough synthetic minority rows to balance the classes.

    Each synthetic row is interpolated at a random ``fraction`` between a minority row and one of its nearest
    minority neighbours. Distance is computed over ``distance_columns``, and all ``columns`` are interpolated.
    No rows are added if the minority class is at least as large as the other class or has fewer than two rows.
    """
    class_counts = label_counts(valid_df)
    n_minority = class_counts.get(minority, 0)
    n_synthetic = class_counts.get(1 - minority, 0) - n_minority
    original_df = valid_df.selectExpr(
        "false as is_synthetic",
        LABEL_COLUMN,
        "row_id",
        "bigint(null) as neighbour_row_id",
        "double(null) as fraction",
        *map(quoted, columns),
    )
    if n_synthetic <= 0 or n_minority < 2:
        return original_df

    vectors_df = valid_df.filter(F.col(LABEL_COLUMN) == minority).select(
        "row_id", F.array(*columns).alias("start")
    )
    pairs_df = numbered(
        minority_neighbours(valid_df, distance_columns, minority),
        [],
        ["row_id", "neighbour_rank"],
        "pair",
    )
    segments_df = pairs_df.join(vectors_df, "row_id").join(
        vectors_df.toDF("neighbour_row_id", "end"), "neighbour_row_id"
    )
    n_pairs = n_minority * min(N_NEIGHBOURS, n_minority - 1)

    samples_df = valid_df.sparkSession.range(
        n_synthetic, numPartitions=1 + n_synthetic // _SYNTHETIC_ROWS_PER_TASK
    ).select(
        (
            F.pmod(F.xxhash64(F.lit(seed), F.lit("pair"), "id"), F.lit(n_pairs)) + 1
        ).alias("pair"),
        uniform_hash(F.lit(seed), F.lit("fraction"), F.col("id")).alias("fraction"),
    )
    synthetic_df = lookup(samples_df, segments_df, ["pair"], "inner").selectExpr(
        "true as is_synthetic",
        f"{minority} as {LABEL_COLUMN}",
        "row_id",
        "neighbour_row_id",
        "fraction",
        *[
            f"start[{i}] + fraction * (end[{i}] - start[{i}]) as {quoted(c)}"
            for i, c in enumerate(columns)
        ],
    )
    return union_all(original_df, synthetic_df)
