import os
import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    corpus,
    sort_rows,
    with_conflicting_columns,
)
from tillwatch.llm import merge_trees
from tillwatch.llm.bpe import DEFAULT_VOCABULARY, BytePairTokenizer
from tillwatch.llm.merge_trees import GONE, MergeRules
from tillwatch.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer.load(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")


@pytest.mark.parametrize("tallest_in_step", [0, 10])
@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40)),
    st.permutations(list(product(range(5), repeat=2))),
)
def test_merge_trees_match_naive_bpe(tallest_in_step, pieces, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs[:12])}
    merged_ids = [sum(pair) % 5 for pair in pairs]
    rules = MergeRules.of(
        np.array([(*pair, merged_ids[rank]) for pair, rank in ranks.items()])
    )
    with patch.object(merge_trees, "_TALLEST_IN_STEP", tallest_in_step):
        result = rules.apply(
            np.array(sum(pieces, []), int), np.array(list(map(len, pieces)), int)
        )
    for piece in pieces:
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(piece, piece[1:]))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            piece[pos : pos + 2] = [merged_ids[rank]]
    assert result[result != GONE].tolist() == sum(pieces, [])


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, library
):
    rng = random.Random(0)
    fragments = [
        *"aS \n\t'’.1²\x1c\x85 é😀",
        "'s",
        "'LL",
        "  ",
        " the",
        "<|endoftext|>",
        "<|endoftext",
        "\r\n",
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x40000, 5)]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i::20])
        for i in range(20)
    ]
    rows = [*EDGE_CASE_ROWS, *NULL_AND_DUPLICATE_ID_ROWS, *enumerate(texts, 100)]
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    result = tokenizer.round_trip(with_conflicting_columns(corpus(spark, rows)))
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_decoding_matches_reference_tokenizer(spark, tokenizer, library):
    encoded_df = tokenizer.encode(
        corpus(spark, [(0, "Stored, 😀 and read.<|endoftext|>")])
    )
    assert (
        tokenizer.decode(encoded_df).first().text == "Stored, 😀 and read.<|endoftext|>"
    )
    rng = random.Random(1)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(20)]
        for _ in range(100)
    ]
    tokens_df = create_small_dataframe(
        spark,
        enumerate([*sequences, None, [], [None, -1]]),
        "doc_id bigint, token_ids array<bigint>",
    )
    decoded = [
        row.text for row in tokenizer.decode(tokens_df).orderBy("doc_id").collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "",
        "",
    ]


def test_empty_input_and_unsupported_vocabulary(spark, tokenizer):
    assert tokenizer.round_trip(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load(
            spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
