"""Check that each step of the daily pipeline reads only the batches it needs and reuses upstream results."""

import re
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.support import (
    assert_same_rows,
    get_formatted_plan,
    make_valid_transaction,
    make_table,
)
from tillwatch.jobs import daily_data
from tillwatch.operators.validation import build_validation_findings
from tillwatch.schema import RAW_STRING_COLUMNS
from tillwatch.sources.partitions import replace_partitions

ACCEPTED = [date(2025, 3, 3), date(2025, 3, 5)]
REFUSED = [date(2025, 3, 4), date(2025, 3, 6)]

# Synthetic data: two valid batches, one with duplicate and null IDs, and one with a single row of nulls.
RECORDS = [
    *(
        make_valid_transaction(n, is_fraud=int(n == 0), merchant_name=f"Shop {n % 7}")
        for n in range(20)
    ),
    *(
        make_valid_transaction(n, is_fraud=int(n == 20), batch_date=ACCEPTED[1])
        for n in range(20, 45)
    ),
    *(
        make_valid_transaction(
            50 + n,
            batch_date=REFUSED[0],
            transaction_id=transaction_id,
            transactions_last_24h=60,
        )
        for n, transaction_id in enumerate(
            ["TXN00000001", "TXN00000001", None, None, ""]
        )
    ),
    {"row_id": 60, "batch_date": REFUSED[1]},
]


@pytest.fixture(scope="module")
def flow(spark, tmp_path_factory):
    input_df = make_table(spark, "card_transactions", RECORDS)
    output_dir = str(tmp_path_factory.mktemp("daily"))
    plans = {}

    def capture_plan_and_write(df, path, *args):
        plans[path.rpartition("/")[2]] = get_formatted_plan(df)
        replace_partitions(df, path, *args)

    with patch.object(daily_data, "replace_partitions", capture_plan_and_write):
        runs = daily_data.run_daily_data(input_df, output_dir).collect()
    return SimpleNamespace(rows=input_df, output=output_dir, plans=plans, runs=runs)


def test_findings_scan_only_rejected_dates_once_for_rules_and_once_for_duplicates(flow):
    plan = flow.plans["findings"]
    assert (
        plan.count(") Scan parquet")
        == len(re.findall(r"PushedFilters: .*GreaterThan\(batch_date", plan))
        == 2
    )


def test_each_encoder_read_uses_partition_pruning(flow):
    assert len(
        re.findall("PartitionFilters: .*column_name", flow.plans["processed"])
    ) == len(RAW_STRING_COLUMNS)


def test_stored_findings_match_findings_recomputed_from_rows(spark, flow):
    stored_df = daily_data.load_rejection_findings(spark, flow.output)
    # Empty strings are read back from the landed CSV as null.
    landed_df = flow.rows.replace("", None)
    assert_same_rows(
        stored_df.toArrow(),
        build_validation_findings(landed_df, ["batch_date"]).toArrow(),
    )
    assert {"warn_fraud_rate", "warn_velocity", "duplicates", "not_null"} <= {
        row.finding for row in stored_df.collect()
    }


def test_encoder_entries_count_distinct_strings_per_accepted_batch(flow):
    expected = dict.fromkeys(REFUSED, (0, 0))
    for batch_date in ACCEPTED:
        batch = [record for record in RECORDS if record["batch_date"] == batch_date]
        expected[batch_date] = (
            len(batch),
            len(
                {
                    (name, record[name])
                    for record in batch
                    for name in RAW_STRING_COLUMNS
                }
            ),
        )
    assert {
        run.batch_date: (run.processed_rows, run.encoder_entries) for run in flow.runs
    } == expected


def test_findings_are_written_when_all_batches_fail_validation(spark, flow, tmp_path):
    (run,) = daily_data.run_daily_data(
        flow.rows, str(tmp_path), first_date=REFUSED[1]
    ).collect()
    assert run == (REFUSED[1], 1, None, "failed", 0, 0, 0, None)
    expected = daily_data.load_rejection_findings(spark, flow.output).filter(
        f"batch_date = '{REFUSED[1]}'"
    )
    assert_same_rows(
        daily_data.load_rejection_findings(spark, str(tmp_path)).toArrow(),
        expected.toArrow(),
    )


def test_empty_input_produces_no_runs(flow, tmp_path):
    assert daily_data.run_daily_data(flow.rows.filter("false"), str(tmp_path)).isEmpty()
