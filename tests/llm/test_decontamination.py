import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    ascii_words,
    collect_by_id,
    corpus,
    sort_rows,
    random_sentence,
    with_conflicting_columns,
)
from tillwatch.llm import decontamination
from tillwatch.llm.decontamination import find_contamination, winnow
from tillwatch.llm.words import mix
from tillwatch.sources.tables import create_small_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = ascii_words(text, WORD_PATTERN)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = ascii_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(item_ids - {None})
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 13))
def test_equal_windows_have_equal_fingerprints(values, width):
    runs = zip(
        *winnow(mix(np.array(values, np.uint64)), np.zeros(len(values), int), width)
    )
    windows = [
        (pos, fingerprint)
        for fingerprint, start, end in runs
        for pos in range(start, end - width + 1)
    ]
    assert [pos for pos, _ in windows] == list(range(len(values) - width + 1))
    pairs = {
        (tuple(values[pos : pos + width]), fingerprint) for pos, fingerprint in windows
    }
    assert len(pairs) == len(dict(pairs))


def test_hits_match_brute_force_even_with_saturated_prefilter(
    spark, spread_out, monkeypatch
):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [(i, random_text(30)) for i in range(5, 25)]
    items += [
        (5, random_text(14)),
        (30, random_text(9)),
        (31, "ONE"),
        (32, "two-words"),
        (33, None),
        (34, "?!"),
        (34, "?!"),
    ]
    items += [
        (35, "again " * 20),
        (36, LONG_TEXT[5_000:5_400]),
        (None, NULL_AND_DUPLICATE_ID_ROWS[0][1]),
        (37, NULL_AND_DUPLICATE_ID_ROWS[3][1]),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *NULL_AND_DUPLICATE_ID_ROWS,
        *((100 + i, random_text(i)) for i in range(120)),
    ]
    expected = sort_rows(brute_force_contamination(rows, items))
    docs = with_conflicting_columns(corpus(spark, rows))
    benchmark = with_conflicting_columns(make_benchmark_df(spark, items))
    assert (
        sort_rows(find_contamination(docs, benchmark).drop("text_hash").collect())
        == expected
    )
    monkeypatch.setattr(decontamination, "_MOST_SIEVE_BITS", 64)
    assert (
        sort_rows(find_contamination(docs, benchmark).drop("text_hash").collect())
        == expected
    )


def test_contamination_threshold_is_five_percent_inclusive(spark):
    item = random_sentence("item", 13)
    rows = [
        (1, f"{item} {random_sentence(1, 247)}"),
        (2, f"{random_sentence(2, 248)} {item}"),
        (3, item.rpartition(" ")[0]),
    ]
    result = collect_by_id(
        find_contamination(corpus(spark, rows), make_benchmark_df(spark, [(0, item)]))
    )
    assert [
        (result[doc_id].n_hit, result[doc_id].contaminated) for doc_id in (1, 2, 3)
    ] == [(13, True), (13, False), (0, False)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            corpus(spark, []), make_benchmark_df(spark, [(0, "a b")])
        ).collect()
        == []
    )
    clean_df = find_contamination(
        corpus(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).drop("text_hash")
    assert clean_df.collect() == [(1, 2, 0, [], False)]
