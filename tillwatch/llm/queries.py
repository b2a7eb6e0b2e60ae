"""Predefined corpus queries. Each runs one operator, with production settings, on a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``)
and ``benchmark`` (``item_id``, ``text``). Long outputs are returned as SHA-256 digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.bpe import BytePairTokenizer
from tillwatch.llm.corpus import held_out, read_table
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.exact_dedup import find_exact_duplicates
from tillwatch.llm.language import LanguageProfiles
from tillwatch.llm.quality import ACCEPT_THRESHOLD, QualityClassifier
from tillwatch.llm.secret_scan import (
    SECRET_PATTERNS,
    KNOWN_SECRET_PATTERNS,
    find_secrets,
)
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.simhash import find_near_duplicates
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.plans.parallel import repartition_if_few_splits

N_SHARDS = 40


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "text_hash"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. Changing the shard count moves rows across all shards."""
    return assign_shards(read_table(spark, sf_dir, "documents"), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's full-match secret spans, using ``doc_id`` as repository and ``source`` as owner."""
    findings = find_secrets(
        read_table(spark, sf_dir, "documents"),
        repository=F.col("doc_id"),
        owner=F.col("source"),
    )

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(
            F.lit([kind.name for kind in SECRET_PATTERNS]), secret.kind
        )
        span = F.concat_ws(":", secret.kind, secret.match_start, secret.end)
        return F.struct(
            secret.match_start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return findings.select(
        "doc_id",
        *[
            F.size(filter_secrets("kind", kind.name))
            .cast("long")
            .alias(f"n_{kind.name}")
            for kind in KNOWN_SECRET_PATTERNS
        ],
        F.sha2(
            format_spans(
                filter_secrets("kind", *[kind.name for kind in KNOWN_SECRET_PATTERNS])
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    source_ids_expr = "sort_array(array_distinct(passages.source_id)) as source_ids"
    return cleaned.selectExpr(
        "*", "bigint(size(passages)) as n_passages", source_ids_expr
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third."""
    scores = train_quality_classifier(spark, sf_dir).score(
        _read_repartitioned_documents(spark, sf_dir)
    )
    predicted = (F.col("score") >= ACCEPT_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language with profiles trained without the held-out third."""
    docs = _read_repartitioned_documents(spark, sf_dir)
    languages = LanguageProfiles.train(docs.filter(~held_out())).identify(docs)
    return languages.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(
        _read_repartitioned_documents(spark, sf_dir)
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') as fingerprint",
        "component_id",
        "kept",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = BytePairTokenizer.load(spark).round_trip(
        _read_repartitioned_documents(spark, sf_dir)
    )
    return tokens.select("doc_id", *token_digests())


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag those too contaminated for training."""
    overlap = find_contamination(
        _read_repartitioned_documents(spark, sf_dir),
        read_table(spark, sf_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "contaminated",
    )


def train_quality_classifier(spark: SparkSession, sf_dir: str) -> QualityClassifier:
    """Train a classifier on the labelled documents in ``sf_dir``, excluding the held-out third."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return QualityClassifier.train(read_table(spark, sf_dir, "documents"), labels)


def token_digests() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for a tokenizer round trip."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    ]


def _read_repartitioned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_few_splits(read_table(spark, sf_dir, "documents"), "doc_id")
