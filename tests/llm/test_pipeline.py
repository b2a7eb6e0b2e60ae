from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    corpus,
    sort_rows,
    random_sentence,
    with_conflicting_columns,
)
from tests.llm.test_quality import example
from tests.support import list_data_files, stopping_at
from tillwatch.llm.bpe import DEFAULT_VOCABULARY
from tillwatch.sources.tables import create_small_dataframe

FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])


def test_stages_drop_expected_rows_and_interrupted_run_resumes(spark, tmp_path, capsys):
    rows = list(map(example, range(200)))
    # Add an exact duplicate (extra whitespace), a near duplicate (different case) and a leaked benchmark item.
    rows += [(300, rows[0][1].replace(" ", "  ", 1)), (301, rows[2][1].capitalize())]
    benchmark_items = [(0, rows[4][1]), (1, random_sentence("unused item", 30))]
    tables = {
        "documents": corpus(spark, rows),
        "labels": create_small_dataframe(
            spark,
            [(i, 1 - i % 2) for i in range(200)] + [(301, 1)],
            "doc_id long, quality int",
        ),
        "benchmark": create_small_dataframe(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with stopping_at(corpus_pipeline, "drop_near_duplicates"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    checkpoint_files = list_data_files(tmp_path / "out/exact_dedup")
    corpus_pipeline.main(["--tables", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert capsys.readouterr().out.split()[1::2] == ["102", "101", "100", "99", "99"]
    assert list_data_files(tmp_path / "out/exact_dedup") == checkpoint_files

    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted(row.doc_id for row in result) == [2, *range(6, 200, 2), 300]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)


def test_changed_input_reruns_from_first_dependent_stage(spark, tmp_path, monkeypatch):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []

    def spy_stage(name, spark, docs, sf_dir):
        executed_stages.append(name)
        return docs

    def append_row(table, doc_id):
        corpus(spark, [(doc_id, "text")]).write.mode("append").parquet(
            f"{tmp_path}/{table}.parquet"
        )

    def run_pipeline():
        executed_stages.clear()
        n_rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
        return executed_stages, n_rows

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(spy_stage, name)) for name in stage_names],
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    (tmp_path / DEFAULT_VOCABULARY).write_text("{}")
    for table in ("documents", "labels", "benchmark"):
        append_row(table, 1)
    assert run_pipeline() == (stage_names, 1)
    assert run_pipeline() == ([], 1)
    append_row("documents", 2)
    assert run_pipeline() == (stage_names, 2)
    append_row("labels", 2)
    assert run_pipeline() == (stage_names, 2)
    append_row("benchmark", 2)
    assert run_pipeline() == (["benchmark_decontamination", "bpe_encoding"], 2)
    (tmp_path / DEFAULT_VOCABULARY).write_text("{ }")
    assert run_pipeline() == (["bpe_encoding"], 2)


@pytest.mark.parametrize(
    "name, dropped",
    [
        (
            "exact_dedup",
            [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[1], *NULL_AND_DUPLICATE_ID_ROWS[2:5]],
        ),
        (
            "simhash_near_dedup",
            [EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[2], *NULL_AND_DUPLICATE_ID_ROWS[2:5]],
        ),
        ("benchmark_decontamination", []),
    ],
)
def test_filter_stages_handle_edge_cases_and_preserve_columns(
    spark, spread_out, small_tables, name, dropped
):
    rows = EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS
    docs = with_conflicting_columns(corpus(spark, rows)).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    filtered_df = FILTER_STAGES[name](spark, docs, small_tables)
    for row in dropped:
        rows.remove(row)
    extra_values = docs.first()[2:]
    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(filtered_df.collect()) == sort_rows(
        (*row, *extra_values) for row in rows
    )


def test_quality_and_encoding_stages_handle_edge_cases(spark, small_tables):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS)
    )
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs, small_tables)
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.exceptAll(docs).isEmpty()
        and filtered_df.filter("doc_id = -10").isEmpty()
    )
    assert (
        len(corpus_pipeline.encode(spark, docs, small_tables).collect()) == docs.count()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input(spark, small_tables, name, stage):
    assert stage(spark, corpus(spark, []), small_tables).collect() == []
