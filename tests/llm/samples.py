"""Sample corpora and shared test helpers. All text is synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from tillwatch.sources.tables import create_small_dataframe

# Names the operators use for intermediate and output columns, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = """row id twin text_hash kept score size shard slot rank part line lines count root fingerprint
    passages matches words digest content origin turn quality contaminated token_ids _salt a.b""".split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed, n_words):
    """Return ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def random_sentence(seed, n_words):
    return " ".join(random_words(seed, n_words))


LONG_TEXT = "\n".join(random_sentence(f"long {line}", 40) for line in range(1_200))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "two WORDS"),
    (6, "Ünïcödé 漢字 😀 \x00 ΣΑΣ tight line İ"),
    (7, "12345 ?! --- 67"),
    (8, LONG_TEXT),
    (9, "z" * 20_000),
    (-10, "again " * 3_000),
    (2**62, random_sentence("large id", 70)),
]
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, random_sentence("no id", 70)),
    (None, random_sentence("no id either", 70)),
    (None, None),
    *[(20, random_sentence("repeated", 70))] * 3,
    (21, random_sentence("one version", 70)),
    (21, random_sentence("another version", 70)),
]


def corpus(spark, rows, extra_schema=""):
    return create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    )


def with_conflicting_columns(docs):
    extra_columns = [
        F.lit(None if i % 2 else name).cast("string").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    ]
    return docs.select("*", *extra_columns)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def ascii_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using pairwise edge checks."""
    roots = {}
    for start in sorted(nodes):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbors, start)
            stack += neighbors
    return roots


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
