import csv
import json
import os
import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql,
    make_valid_transaction,
    stopping_at,
    make_table,
)
from tillwatch.queries import storage_sql
from tillwatch.sources import versioned
from tillwatch.sources.files import read_table, write_table
from tillwatch.sources.inventory import list_files, store_files
from tillwatch.sources.labelled import LabelledPredictionStore
from tillwatch.sources.partitions import replace_partitions
from tillwatch.sources.reference import RollingReference
from tillwatch.sources.retention import PredictionArchive
from tillwatch.sources.storage import get_shared_folder, fingerprint_paths
from tillwatch.sources.tables import load, create_small_dataframe
from tillwatch.sources.versioned import VersionedTable


@pytest.fixture(scope="module")
def noisy_texts(spark):
    # Random strings built from characters that file formats treat specially.
    rng = random.Random(5)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "😀",
        "a",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(1500)]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    return create_small_dataframe(
        spark, rows, "first string, row_id bigint, last string"
    )


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_export_round_trips_special_characters(spark, noisy_texts, tmp_path, suffix):
    write_table(noisy_texts, f"{tmp_path}/texts.{suffix}")
    loaded_df = read_table(
        spark, f"{tmp_path}/texts.{suffix}", dict(noisy_texts.dtypes)
    )
    assert (
        sorted(loaded_df.collect(), key=lambda row: row.row_id) == noisy_texts.collect()
    )


def test_exports_are_readable_by_standard_parsers(noisy_texts, tmp_path):
    expected = {row.row_id: row.last for row in noisy_texts.collect()}
    for suffix, parse in (("csv", csv.DictReader), ("json", json.load)):
        write_table(noisy_texts, f"{tmp_path}/texts.{suffix}")
        records = []
        for path in list_data_files(tmp_path / f"texts.{suffix}"):
            with path.open(newline="", encoding="utf-8") as stream:
                records += parse(stream)
        assert {int(record["row_id"]): record["last"] for record in records} == expected


def test_empty_table_exports_as_valid_json(noisy_texts, tmp_path):
    write_table(noisy_texts.filter("false"), f"{tmp_path}/none.json")
    assert [json.loads(path.read_text()) for path in list_data_files(tmp_path)] == [[]]


def test_writers_reject_unsupported_formats_and_full_directory_overwrites(
    noisy_texts, tmp_path
):
    with pytest.raises(ValueError, match="Unsupported"):
        write_table(noisy_texts, f"{tmp_path}/texts.xlsx")
    (tmp_path / "taken.csv").mkdir()
    with pytest.raises(AnalysisException):
        write_table(noisy_texts, f"{tmp_path}/taken.csv")
    with pytest.raises(ValueError, match="whole folder"):
        replace_partitions(noisy_texts, str(tmp_path), [])


def test_replace_partitions_overwrites_only_matching_partitions(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(date(2025, 3, day), day) for day in (3, 4)], "day date, n int"
    )
    replace_partitions(df, str(tmp_path), ["day"])
    files_before = list_data_files(tmp_path)
    replace_partitions(df.filter("n = 4"), str(tmp_path), ["day"])
    assert [path.parent.name for path in files_before & list_data_files(tmp_path)] == [
        "day=2025-03-03"
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_store_files_preserves_line_order_across_blocks(spark, tmp_path):
    lines_df = spark.range(1, 3000).selectExpr(
        "'raw/a/big.txt' as file_name",
        "id as line_no",
        "nullif(string(id), '2') as line_text",
    )
    store_files(lines_df.orderBy(F.rand(0)), f"{tmp_path}/root")
    assert (tmp_path / "root/raw/a/big.txt").read_text() == "1\n\n" + "".join(
        f"{n}\n" for n in range(3, 3000)
    )
    assert [
        row.file_path for row in list_files(spark, f"{tmp_path}/root").collect()
    ] == ["raw/a/big.txt"]
    assert list_files(spark, f"{tmp_path}/root", "absent").isEmpty()


def test_list_files_includes_empty_files_and_skips_marker_files(spark, tmp_path):
    for name, text in {
        "raw/a b/c/none.csv": "",
        "raw/x": "123",
        "raw/_SUCCESS": "",
        "other/y.csv": "1",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    listed_files = list_files(spark, str(tmp_path), "raw").collect()
    assert sorted(listed_files) == [("raw/a b/c/none.csv", "csv", 0), ("raw/x", "", 3)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_versioned_table_prunes_only_versions_from_same_writer(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for size in range(2, 7):
        table.write(spark.range(size), {"size": size})
    assert sorted(int(path.name[1:13]) for path in tmp_path.iterdir()) == [1, 4, 5, 6]
    assert table.latest().rows.count() == table.latest().notes["size"] == 6


@pytest.fixture(scope="module")
def batches(spark):
    days = [3] * 9 + [4] * 2 + [5] * 3 + [6] * 8
    records = [
        make_valid_transaction(
            10_000 * (n % 7) + n,
            batch_date=date(2025, 3, day),
            is_fraud=[0, 1, 0, None][n % 4],
        )
        for n, day in enumerate(days)
    ]
    return make_table(spark, "card_transactions", records).select(
        "batch_date", "row_id", "is_fraud"
    )


def test_bulk_append_matches_sequential_appends(spark, batches, tmp_path):
    retained_rows, expected_history = [], {}
    for day in sorted({row.batch_date for row in batches.collect()}):
        batch = sorted(batches.filter(F.col("batch_date") == day).collect())
        retained_rows = (retained_rows + batch)[-6:] if retained_rows else batch
        labels = [row.is_fraud for row in retained_rows if row.is_fraud is not None]
        expected_history[day] = (len(retained_rows), sum(labels) / len(labels))

    reference = RollingReference(spark, str(tmp_path), capacity=6)
    reference.append(batches)
    reference.append(batches)
    assert reference.history() == expected_history
    assert sorted(reference.read().collect()) == retained_rows


def test_late_arriving_batch_is_inserted_in_date_order(spark, batches, tmp_path):
    reference = RollingReference(spark, str(tmp_path), capacity=12)
    reference.append(batches.filter("day(batch_date) != 5"))
    reference.append(batches)
    assert sorted(reference.read().collect()) == sorted(batches.collect())[-12:]


def test_interrupted_append_preserves_previous_reference(spark, batches, tmp_path):
    reference = RollingReference(spark, str(tmp_path), capacity=6)
    reference.append(batches.filter("day(batch_date) = 3"))
    with stopping_at(versioned, "write_document"):
        reference.append(batches)
    assert reference.read().count() == 9
    reference.append(batches)
    assert sorted(reference.read().collect()) == sorted(batches.collect())[-6:]


def test_expire_leaves_other_partitions_untouched_and_is_idempotent(
    spark, awkward_tables
):
    archive = PredictionArchive(
        load(spark, awkward_tables, "prediction_log").distinct()
    )
    files_before = list_data_files(archive.path)
    removed = archive.expire()
    assert sorted(removed.values()) == [1, 2]
    assert {
        path.parent.name for path in files_before - list_data_files(archive.path)
    } == {f"scored_date={day}" for day in removed}
    assert archive.expire() == {}


def test_label_upsert_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    predictions_df = load(spark, awkward_tables, "prediction_log")
    labels_df = load(spark, awkward_tables, "fraud_labels")
    bulk_store, reversed_store = (
        LabelledPredictionStore(spark, f"{tmp_path}/{name}")
        for name in ("at_once", "backwards")
    )
    bulk_store.add_predictions(predictions_df)
    bulk_store.upsert_verdicts(labels_df)

    reversed_store.add_predictions(predictions_df)
    reversed_store.upsert_verdicts(labels_df.filter("day(labeled_at) = 31"))
    reversed_store.upsert_verdicts(labels_df.filter("day(labeled_at) = 30"))
    files_before = list_data_files(reversed_store.folder)
    reversed_store.add_predictions(predictions_df)
    reversed_store.upsert_verdicts(labels_df)
    assert list_data_files(reversed_store.folder) == files_before
    assert_same_rows(reversed_store.read().toArrow(), bulk_store.read().toArrow())


def test_early_label_joins_late_prediction_without_rewriting_files(
    spark, small_tables, tmp_path
):
    predictions_df = load(spark, small_tables, "prediction_log")
    labels_df = load(spark, small_tables, "fraud_labels")
    store = LabelledPredictionStore(spark, str(tmp_path))
    store.add_predictions(predictions_df.filter("prediction_id % 10 > 0"))
    files_before = list_data_files(tmp_path)
    store.upsert_verdicts(labels_df)
    store.add_predictions(predictions_df.filter("prediction_id % 10 = 0"))
    columns = ["prediction_id", "is_fraud", "labeled_at"]
    expected = run_sql(small_tables, storage_sql.MERGE_DELAYED_LABELS).select(columns)
    assert files_before < list_data_files(tmp_path)
    assert_same_rows(store.read().select(columns).toArrow(), expected)


def test_fingerprint_tracks_nested_files_and_ignores_directory_mtime(spark, tmp_path):
    part_file = tmp_path / "year=2025/month 3/part-0"
    part_file.parent.mkdir(parents=True)
    part_file.write_text("first")
    original = fingerprint_paths(spark, str(tmp_path))
    os.utime(tmp_path, (1, 1))
    assert (
        fingerprint_paths(spark, str(tmp_path))
        == fingerprint_paths(spark, str(part_file))
        == original
        != fingerprint_paths(spark)
    )
    part_file.write_text("other")
    os.utime(part_file, (2, 2))
    assert fingerprint_paths(spark, str(tmp_path)) != original
