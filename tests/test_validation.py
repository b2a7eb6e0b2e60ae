import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, settings, make_valid_transaction, make_table
from tillwatch.errors import SchemaError
from tillwatch.jobs.validate_files import FileChecks, validate_path
from tillwatch.operators.profiling import find_duplicate_keys, find_outliers
from tillwatch.operators.rules import count_rule_failures, find_violations
from tillwatch.operators.validation import build_validation_report
from tillwatch.schema import RAW_COLUMNS
from tillwatch.sources.files import write_table
from tillwatch.sources.tables import load


@pytest.fixture(scope="module")
def sound_batch(spark):
    return make_table(
        spark,
        "card_transactions",
        [make_valid_transaction(n, is_fraud=int(n == 0)) for n in range(20)],
    )


def test_invalid_values_violate_exactly_the_expected_rules(spark):
    # Each case pairs synthetic field overrides with the (column, rule) violations they should trigger.
    cases = [
        ({}, set()),
        ({"transaction_id": "TXN00000000"}, {("transaction_id", "unique")}),
        ({"card_last4": "1234\n"}, {("card_last4", "pattern")}),
        ({"card_last4": "١٢٣٤"}, {("card_last4", "pattern")}),
        ({"merchant_name": "😀"}, {("merchant_name", "length")}),
        ({"merchant_category": "Grocery"}, {("merchant_category", "allowed")}),
        ({"is_fraud": 2}, {("is_fraud", "allowed")}),
        ({"amount": 50_000.0}, set()),
        ({"amount": math.nan}, {("amount", "not_null")}),
        ({"amount": -1.0}, {("amount", "range"), ("amount_log", "consistent")}),
        (
            {"hour_of_day": 25},
            {("hour_of_day", "range"), ("hour_of_day", "consistent")},
        ),
        ({"ts": None}, {("ts", "not_null")}),
        ({"day_of_week": 5}, {("is_weekend", "consistent")}),
    ]
    df = make_table(
        spark,
        "card_transactions",
        [
            make_valid_transaction(n, **overrides)
            for n, (overrides, _) in enumerate(cases)
        ],
    )
    assert set(find_violations(df).collect()) == {
        (n, *rule) for n, (_, rules) in enumerate(cases) for rule in rules
    }


def test_missing_or_extra_column_raises_schema_error(sound_batch):
    with pytest.raises(SchemaError, match=r"missing \['amount'\]"):
        count_rule_failures(sound_batch.drop("amount"))
    with pytest.raises(SchemaError, match=r"extra \['note'\]"):
        count_rule_failures(sound_batch.withColumn("note", F.lit("")))


def test_validation_report_without_grouping_keys_covers_whole_table(sound_batch):
    report = build_validation_report(sound_batch, []).first()
    assert report.fraud_rate == 0.05 and report.overall_valid
    assert (
        build_validation_report(sound_batch.filter("false"), []).first().overall_valid
        is False
    )


def test_find_duplicate_keys_supports_custom_key_columns(sound_batch):
    duplicates_df = find_duplicate_keys(
        sound_batch, ["cardholder_id", "merchant_category"]
    )
    stats_df = duplicates_df.select("first_row_id", "duplicates", "n_variants")
    assert sorted(stats_df.collect()) == [(0, 6, 7), (1, 6, 7), (2, 5, 6)]


def test_constant_column_has_no_outliers(sound_batch):
    assert find_outliers(
        sound_batch.withColumn("amount", F.lit(0.1)).repartition(3), "amount"
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "schema", "change", "verdict"),
    [
        ("sound.csv", "raw", {}, "passed"),
        ("whole_doubles.parquet", "raw", {"hour_of_day": "14.0d"}, "passed"),
        ("fractions.csv", "raw", {"hour_of_day": "7.5d"}, "unreadable"),
        ("resent.parquet", "raw", {"transaction_id": "'TXN00000001'"}, "failed"),
        ("extra.csv", "raw", {"note": "'x'"}, "bad_columns"),
        ("scaled.csv", "processed", {"note": "'x'", "hour_of_day": "-0.3d"}, "passed"),
        ("clashing.csv", "processed", {"status": "'x'", "file_name": "'y'"}, "passed"),
        ("clashing.parquet", "processed", {"status": "double('NaN')"}, "failed"),
    ],
)
def test_validate_path_returns_expected_verdict(
    spark, sound_batch, tmp_path, name, schema, change, verdict
):
    df = sound_batch.select(*reversed(RAW_COLUMNS)).withColumns(
        {c: F.expr(sql) for c, sql in change.items()}
    )
    write_table(df, f"{tmp_path}/{name}")
    report = validate_path(spark, f"{tmp_path}/{name}", schema).first()
    assert (report.verdict, report.total_rows, report.exit_code) == (
        verdict,
        20,
        int(verdict != "passed"),
    )


def test_validate_path_raises_on_missing_file_unsupported_format_or_unknown_schema(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        validate_path(spark, f"{tmp_path}/absent.csv")
    with pytest.raises(ValueError, match="Unsupported"):
        validate_path(spark, f"{tmp_path}/batch.json")
    with pytest.raises(ValueError, match="Unknown schema"):
        validate_path(spark, f"{tmp_path}/batch.csv", "cooked")


def test_file_validation_matches_landing_lines_validation(
    spark, small_tables, tmp_path
):
    checks = FileChecks.of_lines(load(spark, small_tables, "landing_lines"))
    verdicts = checks.verdicts().collect()
    findings = checks.findings().collect()
    content_expr = "string_agg(coalesce(line_text, '') || chr(10), '' order by line_no)"
    files = run_sql(
        small_tables,
        f"select file_name, {content_expr} from landing_lines group by all",
    )
    content_by_file = dict(zip(*files.to_pydict().values()))

    def assert_report_matches(expected):
        path = tmp_path / expected.file_name.replace("/", "-")
        path.write_text(content_by_file[expected.file_name], newline="")
        report = validate_path(spark, str(path)).first()
        assert report[1:-1] == pytest.approx(expected[1:])
        assert set(report.findings) == {
            row[1:] for row in findings if row.file_name == expected.file_name
        }

    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4096"}
    ), ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                assert_report_matches,
                [verdict for verdict in verdicts if verdict.verdict != "unsupported"],
            )
        )


def test_malformed_csv_is_rejected_and_loader_columns_and_multiline_are_opt_in(
    spark, sound_batch, tmp_path
):
    def validate_file(name, **options):
        report = validate_path(spark, f"{tmp_path}/{name}", **options).first()
        return report.verdict, [row[:4] for row in report.findings][:2]

    write_table(sound_batch.select(RAW_COLUMNS).coalesce(1), f"{tmp_path}/plain.csv")
    csv_bytes = next(tmp_path.glob("plain.csv/part-*")).read_bytes()
    # Deliberately malformed inputs: an unescaped quote, invalid UTF-8 and an empty file.
    (tmp_path / "quote.csv").write_bytes(
        csv_bytes.replace(b"Test Shop", b'Joe"s Bar', 1).replace(b"\n", b"\r\n")
    )
    (tmp_path / "bytes.csv").write_bytes(csv_bytes.replace(b"Test Shop", b"Caf\xe9", 2))
    (tmp_path / "empty.csv").touch()
    assert validate_file("quote.csv") == ("unreadable", [("malformed", None, 1, 2)])
    assert validate_file("bytes.csv") == ("unreadable", [("malformed", None, 2, 2)])
    assert validate_file("empty.csv")[0] == "bad_columns"

    write_table(
        sound_batch.drop("batch_date").withColumn("merchant_name", F.lit("A\nB")),
        f"{tmp_path}/own.csv",
    )
    assert validate_file("own.csv") == (
        "bad_columns",
        [("extra_column", "row_id", None, None)],
    )
    assert validate_file("own.csv", loader_columns=True)[0] == "unreadable"
    assert validate_file("own.csv", loader_columns=True, multiline=True) == (
        "passed",
        [],
    )
