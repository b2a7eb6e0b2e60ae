import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    ascii_words,
    corpus,
    sort_rows,
    random_words,
    brute_force_components,
    with_conflicting_columns,
)
from tillwatch.llm.simhash import find_close_pairs, find_near_duplicates


def reference_simhash(text, shingle_size=3):
    words = ascii_words(text)
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def make_near_duplicate_chain(seed, n_copies):
    """Yield texts that each differ from the previous text by one word."""
    rng = random.Random(seed)
    words = random_words(seed, 700)
    for _ in range(n_copies):
        words[rng.randrange(len(words))] = str(rng.random())
        yield " ".join(words)


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_pivot_tables_find_all_close_pairs(max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 4))
        for i in range(400)
    ]
    cells = np.arange(400) % 3
    batches = find_close_pairs(np.array(fingerprints, np.uint64), cells, max_distance)
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    close_pairs = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert actual and actual == [(a, b) for a, b in close_pairs if cells[a] == cells[b]]


@pytest.mark.parametrize(
    "shingle_words, max_distance, cell_size", [(3, 2, 8), (1, 3, 2_048)]
)
def test_components_match_brute_force(
    spark, spread_out, shingle_words, max_distance, cell_size
):
    texts = [
        *make_near_duplicate_chain("a", 60),
        *make_near_duplicate_chain("b", 30),
        *["The same, TEXT"] * 150,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(random.Random(0).sample(range(100, 900), len(texts)), texts),
    ]
    fingerprints = {
        doc_id: reference_simhash(text, shingle_words) for doc_id, text in rows
    }
    roots = brute_force_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > max_distance
        for doc_id, root in roots.items()
    )

    result = find_near_duplicates(
        with_conflicting_columns(corpus(spark, rows)),
        shingle_words,
        max_distance,
        cell_size,
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in result.collect()
    ]
    assert sorted(actual) == sorted(
        (doc_id, fingerprints[doc_id], roots[doc_id], doc_id == roots[doc_id])
        for doc_id in fingerprints
    )


def test_null_ids_and_duplicate_rows(spark):
    result = find_near_duplicates(
        corpus(spark, [*NULL_AND_DUPLICATE_ID_ROWS, (30, "")])
    ).select("doc_id", "component_id", "kept")
    root_rows = [(doc_id, doc_id, True) for doc_id in (None, None, 20, 21, 21, 30)]
    assert sort_rows(result.collect()) == sort_rows([*root_rows, (None, 30, False)])


def test_empty_input(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []
