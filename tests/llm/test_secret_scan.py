"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    collect_by_id,
    corpus,
    sort_rows,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwatch.llm.queries import secret_scan
from tillwatch.llm.secret_scan import find_secrets


def fake_secret(seed, length):
    return hashlib.sha256(seed.encode()).hexdigest()[:length]


def fake_access_key(seed):
    return "AKIA" + fake_secret(seed, 16).upper()


def brute_force_secrets(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_known_formats_match_reference_regexes(spark, spread_out):
    edge_case_texts = [
        f'😀é token = "{fake_secret("a", 40)}" and {fake_access_key("a")}.',
        "token=token: abcdefg, secret=short, PassWD':'longer-one' apiKEY=token=abcdef",
        f"{fake_secret('b', 23)} {fake_secret('b', 24)} {fake_secret('b', 30).upper()}",
        f"{fake_access_key('b')[:19]} AKIA{fake_access_key('b')}",
        "toKen=abcdefgh ſecret=abcdefgh password\t=abcdefgh api_key   :   abcdef",
        " é ".join(f"secret={fake_secret(str(i), i % 30)}" for i in range(2_000)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *NULL_AND_DUPLICATE_ID_ROWS,
        *enumerate(edge_case_texts, 100),
        (100, edge_case_texts[0]),
        (None, edge_case_texts[1]),
    ]
    result = find_secrets(
        with_conflicting_columns(corpus(spark, rows)), F.col("doc_id"), F.col("row")
    )
    assert not uses_python_udf(result)
    actual = [
        (
            row.doc_id,
            [
                (secret.kind, secret.start, secret.end)
                for secret in row.secrets
                if secret.kind != "owned"
            ],
        )
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force_secrets(text)) for doc_id, text in rows
    )


def test_ownership_separates_examples_from_live_credentials(spark, spread_out):
    unknown_format, copied_format = (
        f"zq_{fake_secret(seed, 12)}Q{fake_secret(seed, 12).upper()}" for seed in "uv"
    )
    rows = [
        (
            i,
            f"{fake_access_key('manual')} {copied_format}",
            f"repo {i}",
            f"owner {i % 4}",
        )
        for i in range(200)
    ]
    rows += [
        (200 + i, fake_access_key("own"), f"repo {i}", "owner 0") for i in range(9)
    ]
    rows += [
        (210 + i, fake_access_key("forked"), f"repo {i}", f"owner {i}")
        for i in range(2)
    ]
    rows += [
        (220, f"use {unknown_format} here", "repo 0", "owner 0"),
        (
            221,
            "password=changeme1 in src/main/java/Version2Reader",
            "repo 0",
            "owner 0",
        ),
        (222, fake_access_key("nobody's"), None, None),
    ]
    docs = corpus(spark, rows, ", repository string, owner string")
    result = collect_by_id(find_secrets(docs, F.col("repository"), F.col("owner")))

    def get_verdicts(doc_id):
        return [
            (secret.kind, secret.verdict, secret.n_repositories, secret.n_owners)
            for secret in result[doc_id].secrets
        ]

    assert get_verdicts(0) == [("access", "example", 200, 4)]
    assert get_verdicts(200) == [("access", "live", 9, 1)]
    assert get_verdicts(210) == [("access", "shared", 2, 2)]
    assert get_verdicts(220) == [("owned", "live", 1, 1)]
    assert (result[220].secrets[0].start, result[220].secrets[0].end) == (
        4,
        4 + len(unknown_format),
    )
    assert get_verdicts(221) == [("assign", "weak", 1, 1)]
    assert get_verdicts(222) == [("access", "live", 1, 1)]


def test_reported_span_covers_full_match(spark, tmp_path):
    text = f'😀 Token = "{fake_secret("a", 24)}" secret=short api_key:{fake_access_key("a")}'
    corpus(spark, [(1, text, "web")], ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = secret_scan(spark, str(tmp_path)).collect()
    spans = "assign:2:35,hex:11:35,assign:50:78,access:58:78"
    assert row[:6] == (1, 2, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_empty_input(spark):
    assert (
        find_secrets(corpus(spark, []), F.col("doc_id"), F.col("doc_id")).collect()
        == []
    )
