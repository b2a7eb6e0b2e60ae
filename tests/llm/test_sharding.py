import zlib
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    corpus,
    sort_rows,
    random_sentence,
    with_conflicting_columns,
)
from tillwatch.llm.sharding import assign_shards, write_shards

UNIFORM_ROWS = [(1_000 - i, random_sentence(i, 1 + i % 40)) for i in range(900)]


def brute_force_shards(rows, n_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    doc_stats = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in encoded
    ]
    total_size = sum(size for _, size, _ in doc_stats)
    offset = 0
    shard_row_counts = Counter()
    for doc_id, size, checksum in sorted(
        doc_stats, key=lambda row: (row[0] is None, row[0] or 0, row[2], row[1])
    ):
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, checksum, shard, shard_row_counts[shard]
        offset += size
        shard_row_counts[shard] += 1


@pytest.mark.parametrize(
    "rows, n_shards",
    [
        (UNIFORM_ROWS + EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS, 40),
        (EDGE_CASE_ROWS[:3], 9),
        (EDGE_CASE_ROWS, 1),
    ],
)
def test_shards_match_sequential_running_sum(spark, spread_out, rows, n_shards):
    result = assign_shards(with_conflicting_columns(corpus(spark, rows)), n_shards)
    assert sort_rows(result.collect()) == sort_rows(brute_force_shards(rows, n_shards))


def test_shard_sizes_are_within_one_row_of_target(spark):
    result = assign_shards(corpus(spark, UNIFORM_ROWS), 7).toPandas()
    sizes = result.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(7))
        and (sizes - sizes.mean()).abs().max() <= result["size"].max()
    )


def test_written_shards_contain_full_rows(spark, spread_out, tmp_path):
    docs = with_conflicting_columns(
        corpus(spark, UNIFORM_ROWS + NULL_AND_DUPLICATE_ID_ROWS)
    )
    write_shards(docs, f"{tmp_path}/shards", 5)
    written_rows = spark.read.parquet(f"{tmp_path}/shards").orderBy("rank").collect()
    assert sort_rows(row.document for row in written_rows) == sort_rows(docs.collect())
    expected = [
        (doc_id, shard)
        for doc_id, _, _, shard, _ in brute_force_shards(
            UNIFORM_ROWS + NULL_AND_DUPLICATE_ID_ROWS, 5
        )
    ]
    assert [(row.document.doc_id, row.shard) for row in written_rows] == expected


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(corpus(spark, []), 40).collect() == []
    with pytest.raises(ValueError):
        assign_shards(corpus(spark, []), 0)
