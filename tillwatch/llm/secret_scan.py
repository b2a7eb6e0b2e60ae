"""Detect credentials in text and classify them as live or examples by ownership, using only the DataFrame API.

A value that appears under many owners and in many repositories was copied from documentation. A random-looking
value with a single owner is probably that owner's credential. Candidates are hashed with SHA-256 during the scan, so
no plaintext secret is shuffled or stored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import texts
from tillwatch.llm.groups import settle
from tillwatch.plans.joins import lookup


class SecretPattern(NamedTuple):
    """A regex that ends with its only capture group, the secret. Secrets shorter than ``least_length`` are dropped."""

    name: str
    pattern: str
    least_length: int


# Formats that are reported regardless of ownership, listed in tie-breaking order for spans.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
# Any other long token containing a digit. Most are harmless, so they are reported only if the verdict is "live".
GENERIC_SECRET_PATTERN = SecretPattern(
    "owned", r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+[0-9])([\w+/-]++)", 20
)
SECRET_PATTERNS = (*KNOWN_SECRET_PATTERNS, GENERIC_SECRET_PATTERN)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{5}|0{8}|123456"
)
# Identifiers and paths contain delimited words; generated tokens rarely do.
_WORD_LIKE_PATTERN = "(?:^|[/_.-])[A-Za-z][a-z]++[/_.-][A-Za-z][a-z]++(?:[/_.-]|$)"


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array sorted by start offset and then by kind.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and the ``match_start`` of the
    full match, which for an assignment begins at the key name. It also has ``secret_sha256``, the corpus-wide counts
    ``n_repositories`` and ``n_owners``, and a ``verdict``:

    - ``example``: appears under at least ``example_owners`` owners and ``example_repositories`` repositories;
    - ``weak``: less widespread, but is a placeholder, an identifier, or too regular to be randomly generated;
    - ``live``: looks randomly generated and has a single owner;
    - ``shared``: looks randomly generated and has a few owners.

    Matches of the same kind are leftmost and non-overlapping. Null and empty texts have no secrets. A null repository
    or owner counts as one distinct value. Duplicate rows and null ids are preserved and do not inflate the counts.
    Other columns are ignored, and empty input produces empty output.
    """
    scanned = texts(docs, repository.alias("repository"), owner.alias("owner")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "repository",
        "owner",
        F.concat(
            *[_extract_matches(rank, kind) for rank, kind in enumerate(SECRET_PATTERNS)]
        ).alias("matches"),
    )
    scanned = settle(scanned)
    matches = scanned.select("row", "repository", "owner", F.inline("matches"))
    ownership_counts = (
        matches.filter("long_enough")
        .groupBy("secret_sha256")
        .agg(
            F.count_distinct(F.struct("repository")).alias("n_repositories"),
            F.count_distinct(F.struct("owner")).alias("n_owners"),
        )
    )
    end = F.sum("advance").over(Window.partitionBy("row", "rank").orderBy("turn"))
    spans = (
        lookup(matches, ownership_counts, ["secret_sha256"])
        .withColumn("end", end)
        .filter("long_enough")
    )

    is_widespread = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = F.when(is_widespread, "example").when(~F.col("looks_generated"), "weak")
    verdict = verdict.when(F.col("n_owners") == 1, "live").otherwise("shared")
    start_cols = {
        "start": F.col("end") - F.col("length"),
        "match_start": F.col("end") - F.col("match_length"),
    }
    classified = spans.withColumns({**start_cols, "verdict": verdict})
    is_known = F.col("kind") != GENERIC_SECRET_PATTERN.name
    generic_only = ~F.bool_or(is_known).over(Window.partitionBy("row", "start", "end"))
    reported = classified.withColumn(
        "report", is_known | (generic_only & (F.col("verdict") == "live"))
    ).filter("report")

    secret = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "verdict",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "match_start",
    )
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list(secret)), lambda x: x.dropFields("rank")
    )
    findings = reported.groupBy("row").agg(sorted_secrets.alias("secrets"))
    return scanned.join(findings, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _extract_matches(rank: int, kind: SecretPattern) -> Column:
    """Extract a text's matches for one pattern. ``advance`` is each match's end offset relative to the previous end."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("secret"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            index.alias("turn"),
            (F.length(segment.gap) + F.length(segment.whole)).alias("advance"),
            F.length(segment.whole).alias("match_length"),
            F.length(segment.secret).alias("length"),
            (F.length(segment.secret) >= kind.least_length).alias("long_enough"),
            F.sha2(segment.secret, 256).alias("secret_sha256"),
            _looks_generated(segment.secret).alias("looks_generated"),
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()), to_match_struct
    )
    # Most texts have no match, so checking with ``rlike`` first scans them only once.
    return F.when(text.rlike(kind.pattern), matches).otherwise(F.array())


def _looks_generated(secret: Column) -> Column:
    has_varied_chars = F.size(F.array_distinct(F.split(secret, ""))) >= F.least(
        F.length(secret) / 2, F.lit(8)
    )
    has_digit_and_letter = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    return (
        has_digit_and_letter
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & ~secret.rlike(_WORD_LIKE_PATTERN)
        & has_varied_chars
    )
