"""Small edge-case tables with skewed keys, duplicates, ties, boundary values, nulls and malformed text.

All data is synthetic, including the corrupted lines and payloads.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_valid_transaction
from tillwatch.schema import RAW_COLUMNS, RAW_TYPES, REQUEST_FIELDS, TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 30, 22)
EDGE_CASE_VALUES = {
    "string": [
        None,
        "",
        " ",
        "nan",
        "usa",
        "USA ",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf\r",
        "#é￮",
        "😀",
        "1234\n",
    ],
    "double": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        -7.5,
        0.0,
        0.01,
        2.675,
        50_000.0,
        50_000.01,
    ],
    "int": [None, -1, 0, 6, 7, 23, 24],
    "bigint": [None, -1, 0, 100, 101, 1001],
    "boolean": [None, True, False],
    "timestamp_ntz": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 9, 2, 30),
    ],
}
_ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def write_edge_case_tables(output_dir, seed=7):
    """Write every declared table as Parquet in random row order and return the output directory."""
    draw = random.Random(seed)
    generators = {
        "card_transactions": _generate_transactions,
        "card_auths": _generate_auths,
        "cardholders": _generate_cardholders,
        "landing_lines": _generate_landing_lines,
        "score_requests": _generate_requests,
        "prediction_log": _generate_predictions,
        "fraud_labels": _generate_verdicts,
        "holdout_scores": _generate_holdout,
        "model_versions": _generate_model_versions,
        "api_calls": _generate_calls,
        "gauge_samples": _generate_gauges,
    }
    for name, generate in generators.items():
        records = list(generate(draw))
        draw.shuffle(records)
        write_table(output_dir, name, records)
    return str(output_dir)


def write_table(output_dir, name, records):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES.get(dtype, dtype))
            for column, dtype in TABLE_SCHEMAS[name].items()
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
    )


def _inject_edge_cases(draw, record, columns, rate):
    return {
        **record,
        **{
            name: draw.choice(EDGE_CASE_VALUES[RAW_TYPES[name]])
            for name in columns
            if draw.random() < rate
        },
    }


def _add_duplicates_and_skew(draw, records):
    """Duplicate ten random rows and repeat one row until it makes up about a third of the table."""
    return [*records, *draw.sample(records, 10), *[records[5]] * (len(records) // 2)]


def _make_transaction(draw, row_id, **changes):
    defaults = {
        "amount": round(draw.lognormvariate(3.5, 0.6), 2),
        "cardholder_id": f"CH{draw.choice([7, 7, draw.randrange(30), draw.randrange(30)]):06d}",
        "merchant_country": draw.choice(["USA", "USA", "USA", "India"]),
        "is_online": draw.random() < 0.4,
        "ts": datetime(2025, 3, 3, 14, draw.randrange(60)),
        "distance_from_home": draw.choice([0.0, draw.uniform(0, 900)]),
    }
    return make_valid_transaction(row_id, **{**defaults, **changes})


def _generate_transactions(draw):
    for row_id in range(-20, 460):
        day = date(2025, 3, 20) + timedelta(days=min((row_id + 20) // 50, 6))
        record = _make_transaction(
            draw, row_id * 40_003, batch_date=day, is_fraud=int(row_id % 25 == 0)
        )
        if day.day in (21, 26):
            record = _inject_edge_cases(
                draw,
                {**record, "is_fraud": int(draw.random() < 0.3)},
                RAW_COLUMNS,
                0.06,
            )
        if day.day == 26 and draw.random() < 0.4:
            duplicate = make_valid_transaction(
                1, is_fraud=1, amount=draw.choice([25.0, 25.0, math.nan])
            )
            record = {**duplicate, "row_id": record["row_id"], "batch_date": day}
        yield record
    yield {"row_id": 2**62, "batch_date": date(2025, 3, 28)}


def _generate_auths(draw):
    records = []
    for auth_id in [-3, 123_456_789, *range(400)]:
        ts = START_TIME + timedelta(
            minutes=30 * draw.randrange(150), microseconds=draw.choice([0, 0, 1, -1])
        )
        delay = draw.choice([0, 0, 5, 5, 1800, 3600, 3600.000001, -9000, 200_000])
        record = {
            **_inject_edge_cases(
                draw, _make_transaction(draw, auth_id), RAW_COLUMNS, 0.1
            ),
            "auth_id": auth_id,
            "ts": ts if draw.random() < 0.97 else None,
            "received_at": ts + timedelta(seconds=delay),
            "cardholder_no": draw.choice(
                [7, 7, 7, 7, 8, 8, -1, 1_234_567, None, draw.randrange(12)]
            ),
            "device_no": draw.choice([1, -2, None]),
            "geo_km": draw.choice([12.5, math.nan, None]),
        }
        records.append(record)
    return _add_duplicates_and_skew(draw, records)


def _generate_cardholders(draw):
    for cardholder_no in range(-1, 10):
        home = (
            "Testville"
            if cardholder_no == 7
            else draw.choice(["Testville", "testville", None])
        )
        yield {
            "cardholder_no": cardholder_no,
            "full_name": draw.choice(["Test Person", None]),
            "home_location": home,
        }


def _generate_landing_lines(draw):
    def to_csv_line(record, columns=RAW_COLUMNS):
        return ",".join(str(record.get(name, "x")) for name in columns)

    header = ",".join(RAW_COLUMNS)
    valid_records = [
        _make_transaction(draw, row_id, is_fraud=int(row_id % 30 == 0))
        for row_id in range(90)
    ]
    edge_cases = {
        "amount": ["1e2", "+.5", "5.", "NaN", " 5", "0x10", "1d", '"7.25"', '""'],
        "hour_of_day": ["14.0", "7.5", "+14", "2147483648", "1.4e1", "٣"],
        "transactions_last_24h": ["9007199254740993", "9223372036854775808"],
        "is_online": ["TRUE", "fAlse", "yes", "1"],
        "ts": [
            "2025-02-30 10:00:00",
            "2025-03-03T14:00:00",
            "2025-03-03 14:00:00.1234567",
            "2025-03-03 24:00:00",
        ],
        "merchant_name": [
            '"Shop, ""The"" \\"',
            'stray"quote',
            '"unclosed',
            '"a"b',
            '"' + 'long""' * 9000 + '"',
        ],
    }
    edge_case_lines = [
        to_csv_line({**valid_records[0], name: text})
        for name, values in edge_cases.items()
        for text in values
    ]
    reversed_columns = RAW_COLUMNS[::-1]
    files = {
        "raw/sound.csv": [header, *map(to_csv_line, valid_records), "", None],
        "raw/a/b/backwards.csv": [
            ",".join(f'"{c}"' for c in reversed_columns),
            *(to_csv_line(r, reversed_columns) for r in valid_records[:30]),
        ],
        "raw/damaged.csv": [
            header,
            *edge_case_lines,
            "too,short",
            to_csv_line(valid_records[0]) + ",",
        ],
        "raw/resent.csv": [
            header,
            *map(to_csv_line, valid_records[:30]),
            to_csv_line(valid_records[1]),
            to_csv_line({**valid_records[31], "amount": ""}),
        ],
        "raw/header_only.csv": [header],
        "raw/twice.csv": [header + ",amount,b,B,", to_csv_line(valid_records[0])],
        "raw/null_header.csv": [None, to_csv_line(valid_records[0])],
        "raw/Upper.CSV": [header, to_csv_line(valid_records[0])],
        "raw/../escape.csv": ['"' + header],
        "rawhide/other.txt": ["é"],
    }
    for name, lines in files.items():
        yield from (
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        )
    yield {"file_name": "raw/headless.gz", "line_no": 5000, "line_text": "😀"}


def _generate_requests(draw):
    def make_item(**changes):
        return {
            name: value
            for name, value in _make_transaction(draw, 1).items()
            if name in REQUEST_FIELDS
        } | changes

    edge_cases = {
        "amount": [0, "12.5", "lots", None, True, [5], 1e-30, 1e300],
        "hour_of_day": [3.0, 3.5, "23", 24],
        "is_online": ["true", 1],
        "merchant_category": ["", "never seen", 5, {"a": 1}],
        "transactions_last_1h": [-1, 10**20],
        "extra": [{"amount": -1}],
    }
    items = [
        make_item(**{name: value})
        for name, values in edge_cases.items()
        for value in values
    ]
    documents = [
        *items,
        [],
        {},
        [make_item(), make_item()],
        [make_item(), 7, None, [make_item()]],
        items,
        "text",
        42,
        None,
    ]
    valid_json = json.dumps(make_item(), indent=1)
    malformed = [
        None,
        "",
        valid_json[:-9],
        valid_json + " x",
        valid_json + "]",
        valid_json + ",1",
        valid_json.replace('"', "'"),
    ]
    payloads = [
        *map(json.dumps, documents),
        *malformed,
        f"\n {valid_json}\n",
        valid_json.replace('"amount"', '"Amount"'),
    ]
    records = [
        {
            "request_id": i,
            "received_at": START_TIME + timedelta(hours=i),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    return _add_duplicates_and_skew(draw, records)


def _generate_predictions(draw):
    end_time = START_TIME + timedelta(hours=5)
    boundaries = [
        end_time - timedelta(days=days, microseconds=offset)
        for days in (0, 1 / 24, 90, 95)
        for offset in (0, 1)
    ]
    timestamps = [
        *boundaries,
        *(START_TIME + timedelta(minutes=5 * draw.randrange(60)) for _ in range(300)),
    ]
    records = []
    for i, scored_at in enumerate(timestamps):
        drifted = (
            {"amount": draw.uniform(300, 900), "is_online": True, "hour_of_day": 3}
            if scored_at.hour == 1
            else {}
        )
        record = {
            **_inject_edge_cases(
                draw, _make_transaction(draw, i, **drifted), REQUEST_FIELDS, 0.05
            ),
            "prediction_id": 3 * i,
            "transaction_id": draw.choice(["hot", f"T{i}", f"T{i // 2}"]),
            "scored_at": scored_at,
            "model_version": draw.choice([1, 2, 2, 9, None]),
            "fraud_probability": draw.choice(
                [None, math.nan, 0.3, 0.5, 0.7, 0.00005, draw.random(), draw.random()]
            ),
            "prediction": draw.choice([0, 0, 1, 2]),
        }
        records.append(record)
    records.append(
        {
            "prediction_id": -1,
            "transaction_id": "bare",
            "scored_at": datetime(2025, 2, 1),
            "prediction": 0,
        }
    )
    return _add_duplicates_and_skew(draw, records)


def _generate_verdicts(draw):
    records = [
        {
            "label_id": label_id,
            "transaction_id": draw.choice(
                ["hot", None, f"T{draw.randrange(330)}", f"T{draw.randrange(150)}"]
            ),
            "labeled_at": START_TIME + timedelta(hours=draw.randrange(-1, 8)),
            "is_fraud": draw.choice([0, 0, 1, 1, -1, None]),
        }
        for label_id in range(500)
    ]
    return _add_duplicates_and_skew(draw, records)


def _generate_holdout(draw):
    for example_id in range(120):
        label = draw.choice([0, 0, 0, 1, 1, None, 2])
        scores = {
            1: draw.choice([draw.random(), draw.random(), None, math.nan, math.inf]),
            2: round(draw.random() * 0.6 + 0.4 * (label == 1), 1),
            3: 0.9 + draw.random() / 1e9 if label == 1 else draw.random() / 1e9,
            4: 0.7 if label == 1 else draw.choice([0.0, -0.0]),
            5: 0.5 if label == 0 else None,
            6: -draw.random() if label == 1 else None,
        }
        for version, score in scores.items():
            yield {
                "example_id": example_id,
                "model_version": version,
                "is_fraud": label,
                "fraud_probability": score,
            }
    yield {"example_id": -1, "model_version": 7}


def _generate_model_versions(_):
    stages = [
        "Production",
        "Production",
        "Staging",
        "Staging",
        "Staging",
        "staging",
        None,
        "None",
    ]
    return [
        {"model_version": n, "model_stage": stage, "registered_at": START_TIME}
        for n, stage in enumerate(stages, 1)
    ]


def _generate_calls(draw):
    def random_offset():
        return draw.choice([7, 150 * draw.randrange(30), 900 * draw.randrange(20)])

    records = [
        {
            "call_id": call_id,
            "started_at": START_TIME + timedelta(seconds=random_offset()),
            "endpoint": draw.choice(["/predict", "/predict", "/predict/", None]),
            "http_method": draw.choice(["POST", "POST", None]),
            "status_code": draw.choice([200] * 40 + [499, 500, 599, 600, None]),
            "latency_seconds": draw.choice(
                [draw.random() / 8] * 30 + [0.01, 0.1, 5.0, 9.0, -1.0, math.nan, None]
            ),
            "model_version": draw.choice([1, 1, 2, None]),
        }
        for call_id in range(400)
    ]
    records.append(
        {
            "call_id": -1,
            "started_at": datetime(1969, 12, 31, 23, 58),
            "model_version": 3,
        }
    )
    return _add_duplicates_and_skew(draw, records)


def _generate_gauges(draw):
    records = []
    for replica, n_samples in (("busy", 300), ("quiet", 30), ("once", 1)):
        for metric in ("drift_score", "model_auc", "Drift_Score"):
            ts = START_TIME
            for _ in range(n_samples):
                ts += timedelta(
                    seconds=draw.choice(
                        [60] * 10 + [300] * 3 + [300.000001, 299.999999]
                    )
                )
                reading = draw.choice(
                    [draw.uniform(0.2, 0.9)] * 30
                    + [0.15, 0.2, 0.75, 0.8, math.nan, None]
                )
                records.append(
                    {
                        "replica_name": replica,
                        "metric_name": metric,
                        "scraped_at": ts,
                        "reading": reading,
                    }
                )
    return _add_duplicates_and_skew(draw, records)
