"""Near-duplicate document detection with SimHash, using pivot distance tables to find close fingerprints.

Each fingerprint is mapped to its Hamming distances from a fixed set of reference fingerprints (pivots). By the triangle
inequality, the largest difference between two fingerprints' pivot distances is a lower bound on their distance, so
pairs are pruned by that bound and only the remaining candidates are compared. Spark partitions the distinct
fingerprints into bounded cells, each task searches its own cells, and the edges are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    map_chunks,
    deduplicate_documents,
    text_hash,
    texts,
    exclude_documents,
)
from tillwatch.llm.groups import (
    connected_components,
    with_group_aggregates,
    settle,
    spread_join,
)
from tillwatch.llm.pigeonhole import CELL_KEY, partition_into_cells
from tillwatch.llm.words import Words, mix, expand_segments
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_N_PIVOTS = 16
_CELLS_PER_TABLE = 256
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = 2_048,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each component is identified by
    its smallest id, and that document is kept. ``cell_size`` bounds a task's distance table without affecting results.

    A text shorter than ``shingle_words`` is treated as one shingle. Null, empty and blank texts have fingerprint 0 and
    are matched like any other. Duplicate rows count as one document, null ids sort last, other columns are ignored,
    and empty input returns an empty result.
    """
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    fingerprints = settle(
        map_chunks(
            texts(docs, text_hash()),
            partial(_fingerprint_documents, shingle_words),
            schema,
        ).distinct()
    )
    cells = partition_into_cells(
        settle(fingerprints.select("fingerprint").distinct()), max_distance, cell_size
    )
    candidate_cells = (
        cells.groupBy(*CELL_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    edges = candidate_cells.select("members").mapInArrow(
        partial(_build_spanning_edges, max_distance), "one bigint, other bigint"
    )

    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = settle(
        spread_join(fingerprints, roots, ["fingerprint"]).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    return with_group_aggregates(with_roots, ["root"], eldest=F.min(sort_key)).select(
        "doc_id",
        "fingerprint",
        F.col("eldest.doc_id").alias("component_id"),
        (sort_key == F.col("eldest")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`."""
    return exclude_documents(
        deduplicate_documents(docs),
        find_near_duplicates(docs, shingle_words, max_distance).filter("not kept"),
    )


def compute_simhashes(text_array: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the text's XXH64 shingle hashes."""
    words = Words.of(text_array)
    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    doc_indices, positions = expand_segments(n_shingles)
    starts = words.bounds[doc_indices] + positions
    shingles = words.passages(
        starts, np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, _HASH_SEED) for shingle in shingles], "<u8")
    # Counting byte values takes eight passes instead of one per bit.
    bit_counts = [
        np.bincount(256 * doc_indices + byte, minlength=256 * len(text_array)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs of unsigned fingerprints that share a cell and are within ``max_distance``.

    The distance table is sorted by cell and distance to the first pivot. Each row is compared with subsequent rows at
    increasing offsets until their distances to that pivot differ by more than ``max_distance``.
    """
    pivots = mix(np.arange(_N_PIVOTS, dtype=np.uint64))
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    sort_keys = 256 * cell_ids + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    pivot_distances = pivot_distances[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        left = order[candidates]
        right = order[candidates + offset]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]
        offset += 1


def _fingerprint_documents(shingle_words: int, chunk: pa.RecordBatch) -> dict:
    fingerprints = compute_simhashes(chunk["text"], shingle_words).view(np.int64)
    return {
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "fingerprint": fingerprints,
    }


def _build_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest that preserves the connectivity of each cell's close pairs, at most one edge per member."""
    for batch in batches:
        for start in range(0, len(batch), _CELLS_PER_TABLE):
            members = batch["members"].slice(start, _CELLS_PER_TABLE)
            fingerprints = members.flatten().to_numpy()
            cell_ids = expand_segments(pc.list_value_length(members).to_numpy())[0]
            roots = np.arange(len(fingerprints))
            for left, right in find_close_pairs(
                fingerprints.view(np.uint64), cell_ids, max_distance
            ):
                roots = _union_pairs(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "one": fingerprints[non_roots],
                    "other": fingerprints[roots[non_roots]],
                }
            )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (vectorized union-find) and return each element's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
