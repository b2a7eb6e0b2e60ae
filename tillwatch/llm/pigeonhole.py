"""Partition 64-bit fingerprints into bounded cells so that every near pair shares one, using only the DataFrame API.

By the pigeonhole principle, two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1``
disjoint bit blocks. A cell holds the fingerprints that match on a block. Oversized cells are split recursively on
their remaining bits, so no pair is missed and cell size does not grow with the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.groups import settle
from tillwatch.plans.joins import lookup
from tillwatch.plans.reshape import union_all

# A cell is keyed by the ``mask`` of the bit positions its members share and by the values of those ``bits``.
CELL_KEY = ["mask", "bits"]


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``CELL_KEY`` and ``fingerprint``, at most ``cell_size`` rows per cell, for distinct materialized input."""
    if not 0 <= max_distance < 64 or cell_size < 2**max_distance:
        raise ValueError(
            "The distance must be from 0 to 63, and a cell must hold 2 ** distance fingerprints"
        )
    levels, pending, masks = (
        [],
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
    )
    while masks:
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(_refine_masks(mask, max_distance + 1))})"
            for mask in masks
        )
        cells = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) as mask"
        )
        cells = cells.selectExpr("mask", "fingerprint & mask as bits", "fingerprint")
        oversized = settle(
            cells.groupBy(*CELL_KEY)
            .count()
            .filter(F.col("count") > cell_size)
            .select(*CELL_KEY)
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if masks:
            flagged = lookup(
                cells, oversized.withColumn("crowded", F.lit(True)), CELL_KEY
            )
            cells = flagged.filter("crowded is null").drop("crowded")
            pending = settle(flagged.filter("crowded"))
        levels.append(cells)
    return union_all(*levels)


def _refine_masks(mask: int, n_blocks: int) -> list[str]:
    """Split the mask's unset bits into blocks and return a SQL literal for the mask ORed with each block."""
    bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [
        bits[len(bits) * block // n_blocks : len(bits) * (block + 1) // n_blocks]
        for block in range(n_blocks)
    ]
    return [f"{((mask | sum(block)) + 2**63) % 2**64 - 2**63}L" for block in blocks]
