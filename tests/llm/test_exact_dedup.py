import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    corpus,
    sort_rows,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import list_data_files, stopping_at
from tillwatch.llm import exact_dedup
from tillwatch.llm.exact_dedup import (
    Snapshot,
    find_exact_duplicates,
    select_new_documents,
    find_origin_generation,
)
from tillwatch.llm.fuse_filter import FuseFilter

DUPLICATE_ROWS = [
    *[
        (100 + i, random_sentence(i % 9, 12).replace(" ", " \t\n"[: 1 + i % 3]))
        for i in range(60)
    ],
    *[(200 + i, "tied text") for i in range(300)],
    (600, "Tied text"),
    (601, "tied text"),
    (602, "😀😀"),
    (603, "😀 😀"),
]


def brute_force_duplicates(rows):
    dedup_keys = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    for (doc_id, _), key in zip(rows, dedup_keys):
        group = [row for row, other_key in zip(rows, dedup_keys) if other_key == key]
        keep_id = min(group, key=lambda row: (-len(row[1] or ""), row[0]))[0]
        yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
            key.encode()
        ).hexdigest()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50, 3_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63 - 1, n_keys + 100_000)
    fuse_filter = FuseFilter.of(np.tile(keys[:n_keys], 2))
    assert fuse_filter.may_hold(keys[:n_keys]).all()
    assert fuse_filter.may_hold(keys[n_keys:]).mean() < 1.3 / 256
    assert len(fuse_filter.table) < 1.2 * n_keys + 1_200


@pytest.mark.parametrize("n_batches", [1, 3])
def test_duplicate_groups_match_brute_force(spark, spread_out, n_batches):
    rows = EDGE_CASE_ROWS + DUPLICATE_ROWS
    result = find_exact_duplicates(
        with_conflicting_columns(corpus(spark, rows)), n_batches
    ).drop("text_hash")
    assert sort_rows(result.collect()) == sort_rows(brute_force_duplicates(rows))


def test_finds_origin_in_reopened_snapshots_despite_digest_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: (F.xxhash64("text_sha256") % 2).alias("digest")
    )
    first_snapshot = Snapshot.seal(
        corpus(spark, [(i, f"text {i}") for i in range(10)]), f"{tmp_path}/0"
    )
    Snapshot.seal(
        corpus(spark, [(10 + i, f"text{i}") for i in range(5, 15)]),
        f"{tmp_path}/1",
        [first_snapshot],
    )
    snapshots = [
        Snapshot.open(spark, f"{tmp_path}/{generation}") for generation in range(2)
    ]
    origins_df = find_origin_generation(
        corpus(spark, [(i, f"text\n{i}") for i in range(20)]), snapshots
    )
    assert [row.origin for row in origins_df.orderBy("doc_id").collect()] == [
        0
    ] * 10 + [1] * 5 + [2] * 5
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("snapshot")
    ]


def test_snapshot_filters_out_unseen_digests_and_buckets_avoid_shuffle(
    spark, spread_out, tmp_path
):
    snapshot = Snapshot.seal(
        corpus(spark, [(i, f"text {i}") for i in range(100)]), f"{tmp_path}/0"
    )
    stored_digests = snapshot.buckets().select("digest")
    assert snapshot.n_shards > 1 and snapshot.screen(stored_digests, 100).count() == 100
    assert snapshot.screen(spark.range(3_000).toDF("digest"), 3_000).count() < 30
    plan = (
        spark.range(9)
        .toDF("digest")
        .join(snapshot.buckets(), "digest")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1
    with pytest.raises(Exception, match="already exists"):
        Snapshot.seal(corpus(spark, []), snapshot.folder)


def test_snapshot_supports_relative_path_with_space(spark, tmp_path):
    docs = corpus(spark, [(1, "some text")])
    snapshot = Snapshot.seal(docs, os.path.relpath(tmp_path / "first batch"))
    assert (tmp_path / "first batch" / snapshot.attempt / "buckets").exists()
    assert find_origin_generation(docs, [snapshot]).first().origin == 0


def test_null_ids_and_duplicate_rows(spark):
    result = find_exact_duplicates(
        corpus(spark, [*NULL_AND_DUPLICATE_ID_ROWS, (30, "")])
    ).select("doc_id", "keep_id", "group_size", "kept")
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (None, None, 20, 21, 21)]
    assert sort_rows(result.collect()) == sort_rows(
        [*singletons, (None, 30, 2, False), (30, 30, 2, True)]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []


def test_snapshot_write_can_be_retried_after_failure_but_not_after_commit(
    spark, tmp_path
):
    with stopping_at(exact_dedup, "write_document"):
        Snapshot.seal(corpus(spark, [(1, "lost")]), str(tmp_path))
    Snapshot.seal(corpus(spark, [(2, "sealed")]), str(tmp_path))
    committed_files = list_data_files(tmp_path)
    with pytest.raises(FileExistsError):
        Snapshot.seal(corpus(spark, [(3, "refused")]), str(tmp_path))
    assert list_data_files(tmp_path) == committed_files
    origins_df = find_origin_generation(
        corpus(spark, [(4, "lost"), (5, "sealed")]),
        [Snapshot.open(spark, str(tmp_path))],
    )
    assert sorted(origins_df.select("doc_id", "origin").collect()) == [(4, 1), (5, 0)]


def test_select_new_documents_deduplicates_within_batch_and_against_snapshots(
    spark, spread_out, tmp_path
):
    snapshot = Snapshot.seal(
        corpus(spark, [(900, "old text"), (901, None)]), str(tmp_path)
    )
    new_rows = [
        (3, "new  text"),
        (4, "tied"),
        (None, "no id"),
        (900, "an id used again"),
    ]
    duplicate_rows = [
        (1, " old  text "),
        (2, "new text"),
        (5, "tied"),
        (None, "tied"),
        (6, ""),
        (7, None),
        new_rows[0],
    ]
    batch_df = with_conflicting_columns(corpus(spark, new_rows + duplicate_rows))
    result = select_new_documents(batch_df, [snapshot])
    assert result.dtypes == batch_df.dtypes
    assert sort_rows(row[:2] for row in result.collect()) == sort_rows(new_rows)
    assert select_new_documents(corpus(spark, []), [snapshot]).collect() == []
