import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import test_secret_scan, test_sharding
from tests.llm.samples import collect_by_id, sort_rows
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_substring_dedup import find_duplicate_word_positions
from tests.support import assert_same_rows, run_sql
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.bpe import DEFAULT_VOCABULARY


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_column_by_id(data_dir, table, column):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(medium_tables):
    return read_column_by_id(medium_tables, "documents", "text")


@pytest.mark.parametrize("name", ["exact_dedup", "benchmark_decontamination"])
def test_query_matches_reference_sql(spark, medium_tables, name):
    expected = run_sql(medium_tables, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, medium_tables).toArrow(), expected)


def test_balanced_shards(spark, medium_tables, texts):
    expected = [
        (*row[:3], "bytes", *row[3:], None)
        for row in test_sharding.brute_force_shards(texts.items(), 40)
    ]
    assert sort_rows(
        queries.balanced_shards(spark, medium_tables).collect()
    ) == sort_rows(expected)


def test_secret_counts_and_digests(spark, medium_tables, texts):
    result = collect_by_id(queries.secret_scan(spark, medium_tables))
    assert any(row.live_spans for row in result.values())
    for doc_id, text in texts.items():
        expected_secrets = test_secret_scan.brute_force_secrets(
            text, whole_matches=True
        )
        spans = [":".join(map(str, span)) for span in expected_secrets]
        counts = [
            sum(span[0] == kind for span in expected_secrets)
            for kind in ("assign", "access", "hex")
        ]
        assert result[doc_id][1:5] == (*counts, sha256(",".join(spans)))
        assert set(spans) <= set(result[doc_id].spans.split(","))


@pytest.mark.parametrize(
    "query, table, truth, guess",
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.language_id, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_accuracy(spark, medium_tables, texts, query, table, truth, guess):
    result = collect_by_id(query(spark, medium_tables))
    labels = read_column_by_id(medium_tables, table, truth)
    assert {doc_id: row.held_out for doc_id, row in result.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    }
    is_correct = [
        result[doc_id][guess] == label
        for doc_id, label in labels.items()
        if result[doc_id].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_substring_dedup_removes_duplicates_and_preserves_unique_documents(
    spark, medium_tables, texts
):
    result = collect_by_id(queries.substring_dedup(spark, medium_tables))
    duplicate_positions = find_duplicate_word_positions(texts.items(), 50)
    assert all(
        result[doc_id].n_removed_words >= len(positions)
        for doc_id, positions in duplicate_positions.items()
    )
    unique_doc_ids = [
        doc_id
        for doc_id, positions in find_duplicate_word_positions(
            texts.items(), 20
        ).items()
        if not positions
    ]
    assert any(duplicate_positions.values()) and all(
        result[doc_id].text == texts[doc_id] for doc_id in unique_doc_ids
    )


def test_simhash_fingerprints_are_hex_encoded(spark, small_tables):
    result = collect_by_id(queries.simhash_near_dedup(spark, small_tables))
    texts = read_column_by_id(small_tables, "documents", "text")
    assert all(
        result[doc_id].fingerprint == f"{reference_simhash(text):016x}"
        for doc_id, text in texts.items()
    )


def test_bpe_round_trip(spark, medium_tables, texts):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    result = collect_by_id(queries.bpe_round_trip(spark, medium_tables))
    for doc_id, text in texts.items():
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert result[doc_id] == (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )
