"""Point-in-time velocity features, using only the data available when each payment arrived.

Each payment aggregates the payments that arrived before it and have an event time after a cutoff. A window
frame cannot express both orderings, and a self-join would be quadratic for a high-volume cardholder. Instead,
each payment becomes one *point* (its values) and one *probe* (a range query) per cutoff, partitioned two ways:

1. By arrival order, into blocks of bounded size. Probes aggregate the points in their own block.
2. By event time, for the few cardholders that span blocks. Probes aggregate the points from earlier arrival
   blocks, and points in later event-time blocks are pre-aggregated into one carry-over total per arrival block.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import microdollars_to_dollars, to_microdollars
from tillwatch.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_epoch_micros,
)
from tillwatch.plans.ordering import numbered
from tillwatch.session import BLOCK_ROWS, register_pickle_by_value, get_tuning_value

_MAX_EVENT_TIME = 2**63 - 1
_PROBE_RESULT_SCHEMA = (
    "auth_id bigint, cardholder_no bigint, reach int, n double, spend double"
)


def compute_arrival_velocity(payments_df: DataFrame) -> DataFrame:
    """Compute each payment's velocity from the cardholder's earlier arrivals, including those with a later event time."""
    projected_df = payments_df.select(
        "auth_id",
        "cardholder_no",
        "received_at",
        to_epoch_micros("ts").alias("at"),
        to_microdollars("amount").alias("spend"),
    )
    arrivals_df = numbered(
        projected_df, [], ["cardholder_no", "received_at", "auth_id"], "turn"
    )
    n_payments = arrivals_df.count()
    # This minimum block size keeps the number of carry-over totals below the number of payments.
    block_rows = max(
        get_tuning_value(payments_df.sparkSession, BLOCK_ROWS),
        2 * math.isqrt(n_payments),
    )
    arrivals_df = arrivals_df.withColumn("block", _block_index("turn", block_rows))

    probe_totals_df = _compute_probe_totals(_build_points_and_probes(arrivals_df))
    if n_payments > block_rows:
        probe_totals_df = probe_totals_df.unionByName(
            _compute_probe_totals(_build_cross_block_events(arrivals_df, block_rows))
        )

    def sum_for_lookback(column: str, lookback_seconds: int) -> Column:
        return F.sum(F.when(F.col("reach") == lookback_seconds, F.col(column)))

    return probe_totals_df.groupBy("auth_id", "cardholder_no").agg(
        sum_for_lookback("n", SECONDS_PER_DAY)
        .cast("bigint")
        .alias("transactions_last_24h"),
        microdollars_to_dollars(sum_for_lookback("spend", SECONDS_PER_DAY)).alias(
            "total_amount_last_24h"
        ),
        sum_for_lookback("n", SECONDS_PER_HOUR)
        .cast("bigint")
        .alias("transactions_last_1h"),
    )


def _block_index(row_number_col: str, block_rows: int) -> Column:
    return F.expr(f"({row_number_col} - 1) div {block_rows}")


def _build_points_and_probes(arrivals_df: DataFrame) -> DataFrame:
    """Explode each payment into a point (``reach`` 0) holding its count and spend, and probes ``reach`` seconds earlier."""
    return arrivals_df.withColumn(
        "reach", F.explode(F.lit([0, SECONDS_PER_HOUR, SECONDS_PER_DAY]))
    ).selectExpr(
        "block",
        "cardholder_no",
        "turn",
        "auth_id",
        "reach",
        f"at - reach * {MICROS_PER_SECOND}L as at",
        "if(reach = 0, 1d, 0d) as n",
        "if(reach = 0, spend, 0d) as spend",
    )


def _build_cross_block_events(arrivals_df: DataFrame, block_rows: int) -> DataFrame:
    """Build event-time blocks for cardholders that span arrival blocks. ``turn`` becomes the arrival block index."""
    block_bounds_df = arrivals_df.groupBy("block").agg(
        F.array(F.min("cardholder_no"), F.max("cardholder_no")).alias("ends")
    )
    boundary_cardholders_df = block_bounds_df.select(
        F.explode(F.array_distinct("ends")).alias("cardholder_no")
    )
    # At most one cardholder spans each block boundary, which limits the size of both broadcasts.
    spanning_cardholders_df = (
        boundary_cardholders_df.groupBy("cardholder_no").count().where("count > 1")
    )
    spanning_arrivals_df = arrivals_df.join(
        F.broadcast(spanning_cardholders_df), "cardholder_no", "left_semi"
    )

    sort_keys = ["cardholder_no", F.desc("at"), F.desc("reach"), "auth_id"]
    events = numbered(
        _build_points_and_probes(
            spanning_arrivals_df.withColumn("turn", F.col("block"))
        ),
        [],
        sort_keys,
        "place",
    )
    events = events.withColumn("block", _block_index("place", block_rows)).drop("place")
    last_blocks_df = events.groupBy("cardholder_no").agg(
        F.max("block").alias("last_block")
    )

    block_totals_df = (
        events.where("reach = 0")
        .groupBy("cardholder_no", "turn", "block")
        .sum("n", "spend")
    )
    block_window = Window.partitionBy("cardholder_no", "turn").orderBy("block")
    running_totals_df = block_totals_df.join(
        F.broadcast(last_blocks_df), "cardholder_no"
    ).select(
        "cardholder_no",
        "turn",
        "block",
        F.coalesce(F.lead("block").over(block_window), "last_block").alias("until"),
        F.sum("sum(n)").over(block_window).alias("n"),
        F.sum("sum(spend)").over(block_window).alias("spend"),
    )
    carry_over_df = running_totals_df.where("until > block").selectExpr(
        "explode(sequence(block + 1, until)) as block",
        "cardholder_no",
        "turn",
        "0L as auth_id",
        "0 as reach",
        f"{_MAX_EVENT_TIME}L as at",
        "n",
        "spend",
    )
    return events.unionByName(carry_over_df)


def _compute_probe_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("block").applyInPandas(
        _compute_block_probe_totals, _PROBE_RESULT_SCHEMA
    )


def _compute_block_probe_totals(events: pd.DataFrame) -> pd.DataFrame:
    """For each probe, sum the cardholder's points with an earlier arrival position (``turn``) and a later event time.

    Uses bottom-up divide and conquer over arrival positions. At each level, the earlier half of a pair is summed
    cumulatively by descending event time and added to the later half, so any two positions are combined exactly once.
    """
    events = events.sort_values(["at", "reach"], ascending=False, ignore_index=True)
    group_ids = events.groupby(["cardholder_no", "turn"]).ngroup()
    ids_by_cardholder = group_ids.groupby(events["cardholder_no"])
    min_group_id = ids_by_cardholder.transform("min").to_numpy()
    rank = group_ids.to_numpy() - min_group_id
    max_rank = ids_by_cardholder.transform("max").to_numpy() - min_group_id

    values = events[["n", "spend"]].to_numpy()
    totals = np.zeros_like(values)
    for level in range(int(max_rank.max()).bit_length()):
        active_indices = np.flatnonzero(max_rank >> level)
        is_later_half = (rank[active_indices] >> level & 1).astype(bool)
        pair_ids = min_group_id[active_indices] + (rank[active_indices] >> (level + 1))
        earlier_half_values = pd.DataFrame(
            np.where(is_later_half[:, None], 0.0, values[active_indices])
        )
        totals[active_indices[is_later_half]] += (
            earlier_half_values.groupby(pair_ids, sort=False)
            .cumsum()
            .to_numpy()[is_later_half]
        )

    events[["n", "spend"]] = totals
    return events.loc[
        events["reach"] > 0, ["auth_id", "cardholder_no", "reach", "n", "spend"]
    ]


register_pickle_by_value(__name__)
