import random
import re

import numpy as np
import pytest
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
    random_words,
    with_conflicting_columns,
)
from tillwatch.llm.compact_windows import build_compact_windows, find_signature_runs
from tillwatch.llm.passages import Excerpt, find_fuzzy_matches
from tillwatch.llm.substring_dedup import PassageMatchConfig, remove_repeated_passages
from tillwatch.llm.words import mix


def grams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def find_duplicate_word_positions(rows, n):
    """Map each document ID to the word positions covered by n-grams that also occur in a document with a lower ID."""
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(rows):
        ngrams = grams(ascii_words(text), n)
        duplicate_positions[doc_id] = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(n)
        }
        seen.update(ngrams)
    return duplicate_positions


def get_removed_word_positions(text, passages):
    words = re.finditer(r"[^\x20\x09-\x0D]+", text or "")
    return {
        i
        for i, word in enumerate(words)
        if any(passage.start <= word.start() < passage.end for passage in passages)
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=60), st.integers(0, 60), st.integers(1, 9))
def test_compact_windows_and_signature_runs_cover_every_subsequence(
    values, split_index, width
):
    tokens = np.array(values, np.uint64)
    split_index = min(split_index, len(values))
    starts = np.array([0, split_index])
    ends = np.array([split_index, len(values)])
    for left, centre, end in zip(*build_compact_windows(tokens, starts, ends, width)):
        assert (
            end - left >= width
            and left <= centre < end
            and tokens[centre] == tokens[left:end].min()
        )

    runs = find_signature_runs(tokens, starts, ends, width, range(3))
    window_signatures = [
        (start, signature)
        for signature, first, last in zip(*runs)
        for start in range(first, last + 1)
    ]
    assert [start for start, _ in window_signatures] == [
        *range(split_index - width + 1),
        *range(split_index, len(values) - width + 1),
    ]
    pairs = {
        (
            signature,
            tuple(mix(tokens[start : start + width], seed).min() for seed in range(3)),
        )
        for start, signature in window_signatures
    }
    assert len(pairs) == len(dict(pairs)) == len({minhashes for _, minhashes in pairs})


def test_removes_all_exact_duplicates_even_when_shorter_matches_come_first_in_group(
    spark, spread_out
):
    rng = random.Random(3)
    phrases = [random_words(f"phrase {i}", rng.randint(8, 30)) for i in range(7)]
    rows = [
        (i, " ".join(word for phrase in rng.choices(phrases, k=8) for word in phrase))
        for i in range(100, 220)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, f"😀 {LONG_TEXT[100_000:200_000].upper()}"),
        (301, "Again " * 50),
        (302, "again " * 49),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    exact_result = collect_by_id(
        remove_repeated_passages(docs, PassageMatchConfig(min_similarity=1.0))
    )
    default_result = collect_by_id(remove_repeated_passages(docs))
    expected = find_duplicate_word_positions(rows, 50)
    assert sum(map(bool, expected.values())) > 60 and len(exact_result) == len(
        default_result
    ) == len(rows)
    for doc_id, text in rows:
        row = exact_result[doc_id]
        assert (
            get_removed_word_positions(text, row.passages)
            == expected[doc_id]
            <= get_removed_word_positions(text, default_result[doc_id].passages)
        )
        assert row.n_removed_words == len(expected[doc_id])
        remaining_words = [
            word
            for i, word in enumerate(ascii_words(text))
            if i not in expected[doc_id]
        ]
        assert ascii_words(row.text) == remaining_words


def test_near_duplicate_passages_are_verified_and_other_text_is_unchanged(spark):
    rows, n_pairs = [], 40
    for pair_id in range(n_pairs):
        shared = random_words(f"shared {pair_id}", 90)
        edited = shared[:45] + ["changed"] * (pair_id % 3) + shared[46:]
        rewritten = shared.copy()
        rewritten[::12] = random_words(f"rewritten {pair_id}", 8)
        for offset, middle in (
            (0, shared),
            (100, edited),
            (200, rewritten),
            (300, shared[:49]),
        ):
            padding = random_words(f"around {pair_id} {offset}", 80)
            rows.append(
                (offset + pair_id, " ".join(padding[:30] + middle + padding[30:]))
            )
    rows.append((400, " ".join(random_words("within one document", 80) * 3)))
    result = collect_by_id(remove_repeated_passages(corpus(spark, rows)))
    texts = dict(rows)

    assert all(
        result[doc_id].text == text for doc_id, text in rows if not 100 <= doc_id < 200
    )
    matches = {
        pair_id: result[100 + pair_id].passages[0]
        for pair_id in range(n_pairs)
        if result[100 + pair_id].passages
    }
    assert len(matches) >= 0.9 * n_pairs
    for pair_id, passage in matches.items():
        passage_shingles = set(
            grams(texts[100 + pair_id][passage.start : passage.end].split(), 5)
        )
        source_shingles = grams(texts[pair_id].split(), 5)
        positions = [
            i
            for i, shingle in enumerate(source_shingles)
            if shingle in passage_shingles
        ]
        source_span_shingles = set(source_shingles[positions[0] : positions[-1] + 1])
        assert passage.source_id == pair_id and 0.8 <= passage.similarity < 1
        assert passage.similarity == pytest.approx(
            len(passage_shingles & source_span_shingles)
            / len(passage_shingles | source_span_shingles)
        )


def test_finds_near_duplicate_pair_despite_boilerplate_in_many_earlier_documents(spark):
    pair_rows, boilerplate_rows = [], []
    for pair_id in range(30):
        boilerplate = random_words(f"common {pair_id}", 40)
        for copy_index in range(100):
            padding = random_words(f"holder {pair_id} {copy_index}", 20)
            boilerplate_rows.append(
                (
                    100 * pair_id + copy_index,
                    " ".join(padding[:10] + boilerplate + padding[10:]),
                )
            )
        words = (
            random_words(f"before {pair_id}", 10)
            + boilerplate
            + random_words(f"after {pair_id}", 10)
        )
        pair_rows += [
            (5_000 + pair_id, " ".join(words)),
            (6_000 + pair_id, " ".join([*words[:30], "changed", *words[31:]])),
        ]

    def find_matches(rows):
        result = remove_repeated_passages(corpus(spark, rows)).collect()
        return {
            (row.doc_id, passage.source_id)
            for row in result
            for passage in row.passages
        }

    baseline_matches = find_matches(pair_rows)
    assert len(baseline_matches) >= 24 and baseline_matches <= find_matches(
        boilerplate_rows + pair_rows
    ) <= {(6_000 + i, 5_000 + i) for i in range(30)}


def test_passages_at_similarity_threshold_are_found_and_fully_extended(spark):
    rows = []
    for pair_id, n_words in enumerate([50] * 400 + [300] * 50):
        words = random_words(f"threshold {pair_id}", n_words)
        edited = ["changed" if i % 50 == 25 else word for i, word in enumerate(words)]
        rows += [(pair_id, " ".join(words)), (1_000 + pair_id, " ".join(edited))]
    result = collect_by_id(remove_repeated_passages(corpus(spark, rows)))
    assert (
        sum(result[doc_id].n_removed_words == 50 for doc_id in range(1_000, 1_400))
        >= 0.92 * 400
    )
    assert all(result[doc_id].n_removed_words == 300 for doc_id in range(1_400, 1_450))


def test_finds_match_across_split_point_of_rejected_span():
    positions = np.arange(71)
    edited = np.where((positions - 3) % 30 < 5, positions + 100, positions)
    matches = find_fuzzy_matches(
        Excerpt(positions, edited), Excerpt(positions, positions), 46, 0.8
    )
    assert {i for first, last, _ in matches for i in range(first, last + 1)} == set(
        range(8, 63)
    )


def test_null_ids_and_duplicate_rows(spark):
    duplicate_text = NULL_AND_DUPLICATE_ID_ROWS[0][1]
    result = remove_repeated_passages(
        corpus(spark, [*NULL_AND_DUPLICATE_ID_ROWS, (30, duplicate_text)])
    ).select("doc_id", "text")
    expected = [
        (None, ""),
        (30, duplicate_text),
        *{(doc_id, text or "") for doc_id, text in NULL_AND_DUPLICATE_ID_ROWS[1:]},
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        PassageMatchConfig(min_words=4)
