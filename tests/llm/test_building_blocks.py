import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import ascii_words, corpus, brute_force_components
from tillwatch.llm.corpus import chunk_slices, texts
from tillwatch.llm.groups import connected_components, with_group_aggregates, settle
from tillwatch.llm.pigeonhole import partition_into_cells
from tillwatch.llm.words import Words, ngram_hashes
from tillwatch.sources.tables import create_small_dataframe


@settings(deadline=None)
@given(st.lists(st.text("aAbÉ\x00😀 \t\n", max_size=40), min_size=1, max_size=6))
def test_word_tokenization_and_hashing(values):
    words = Words.of(pa.array(values))
    expected = [word for text in values for word in ascii_words(text)]
    positions = np.arange(len(expected))
    assert [
        word.decode() for word in words.passages(positions, positions + 1)
    ] == expected
    assert words.counts.tolist() == [len(ascii_words(text)) for text in values]
    hashes = words.hashes()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
    bigrams = list(zip(expected, expected[1:]))
    bigram_hashes = ngram_hashes(hashes, 2)
    assert (
        len(set(zip(bigrams, bigram_hashes, strict=True)))
        == len(set(bigrams))
        == len(set(bigram_hashes))
    )


def test_chunks_cover_every_text_once():
    values = pa.array(
        ["", "x" * 600_000, *["abc"] * 5_000, "y" * 200_000, "y" * 200_000]
    )
    chunks = [values[chunk_slice] for chunk_slice in chunk_slices(values)]
    assert pa.concat_arrays(chunks) == values and len(chunks) > 4


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = corpus(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a\xffb").cast("string")
    )
    assert texts(malformed_df).first().text == "a�b"


def test_materialization_preserves_session_conf_and_allows_repeated_reads(spark):
    original_conf = spark.conf.getAll
    materialized_df = settle(spark.range(100).groupBy(F.col("id") % 7).count())
    assert materialized_df.count() == len(materialized_df.collect()) == 7
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf


def test_group_aggregates_keep_skewed_key_spread_across_partitions(spark, spread_out):
    df = spark.range(0, 6_000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, null, id % 500) as key"
    )
    result = with_group_aggregates(
        df, ["key"], n=F.count("*"), least=F.min("id")
    ).withColumn("task", F.spark_partition_id())
    result = result.collect()
    ids_by_key = defaultdict(list)
    for row in result:
        ids_by_key[row.key].append(row.id)
    assert len(result) == 6_000
    assert all(
        (row.n, row.least) == (len(ids_by_key[row.key]), min(ids_by_key[row.key]))
        for row in result
    )
    assert len({row.task for row in result if row.key is None}) == 6


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(400, leaf) for leaf in range(100, 600)],
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(90)] * 2
    symmetric_edges = {*edges, *[edge[::-1] for edge in edges]}
    expected = brute_force_components(
        {node for edge in edges for node in edge}, lambda *edge: edge in symmetric_edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_plan_size_estimate_stays_bounded_over_many_iterations_with_hub_node(spark):
    edges = [
        *((0, leaf) for leaf in range(1, 400)),
        *((node, node + 1) for node in range(1_000, 1_032)),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert Counter(row.root for row in components_df.collect()) == {0: 399, 1_000: 32}
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 200
    )


@pytest.mark.parametrize("max_distance", [0, 2])
def test_fingerprints_within_hamming_distance_share_a_bounded_cell(spark, max_distance):
    rng = random.Random(2)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), 3)) - 2**63
        for _ in range(150)
    }
    fingerprints = sorted(dense_cluster | {rng.getrandbits(63) for _ in range(50)})
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    cells = defaultdict(set)
    for row in partition_into_cells(df, max_distance, cell_size=16).collect():
        cells[row.fingerprint].add((row.mask, row.bits))
    assert (
        max(
            Counter(
                cell for assigned_cells in cells.values() for cell in assigned_cells
            ).values()
        )
        <= 16
    )
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert len(cells) == len(fingerprints) and bool(near_pairs) == bool(max_distance)
    assert all(cells[a] & cells[b] for a, b in near_pairs)
