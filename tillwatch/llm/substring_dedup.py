"""Remove passages that are exact or near duplicates of a passage in a document with a smaller id.

1. Texts are tokenized into word shingles. For each band of hash functions, a text's compact windows are merged into
   runs of passages that share every MinHash value in the band.
2. Runs are grouped by signature, and each is a candidate match for the group's first run (the leader). This avoids
   enumerating all pairs.
3. Only the requested shingle blocks are fetched from source documents, and each document verifies its candidates
   against them. Both sides are padded by one passage length, so a match can extend to where no band collides.
4. A candidate that does not match the leader may still duplicate another member of its group. Exact duplicates are
   resolved by grouping on passage hashes.
5. For near duplicates, candidates are regrouped by each shingle missing from their source and verified against the
   first document with that shingle, so boilerplate or an old version leading a group does not mask the other members.

Every word of an exact duplicate of ``min_words`` words is therefore removed, regardless of the hash values. A near
duplicate becomes a candidate with the usual MinHash probability, and is removed only if its similarity is verified.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.compact_windows import find_signature_runs
from tillwatch.llm.corpus import (
    DOCUMENT_KEY,
    distinct_documents,
    doc_id_from_key,
    map_chunks,
)
from tillwatch.llm.groups import with_group_aggregates, settle, spread_join
from tillwatch.llm.passages import (
    Excerpt,
    Passage,
    covered_positions,
    remove_passages,
    find_fuzzy_matches,
    find_exact_match_starts,
)
from tillwatch.llm.words import Words, ngram_hashes, mix, consecutive_ranges
from tillwatch.session import register_pickle_by_value
from tillwatch.sources.storage import working_copy

register_pickle_by_value(__name__)

_BLOCK_SHINGLES = 64
_SOURCE_KEY = ["source_id", "source_twin"]
_PASSAGES_TYPE = (
    "array<struct<first int, end int, source_id bigint, similarity double>>"
)
_SPANS_TYPE = (
    "array<struct<start bigint, end bigint, source_id bigint, similarity double>>"
)
_FINDING_TYPES = {
    "verified": _PASSAGES_TYPE,
    **dict.fromkeys(
        ["starts", "hashes", "checks", "places", "shingles"], "array<bigint>"
    ),
    "unsettled": "array<boolean>",
}


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for matching duplicate passages. Words are split on ASCII whitespace, with A-Z lowercased."""

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.min_words
            or min(self.n_bands, self.hashes_per_band) < 1
        ):
            raise ValueError(
                "A passage must hold at least one shingle, and a signature at least one hash"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_removed_words`` and removed ``passages``.

    Each passage has a ``start`` and exclusive ``end`` in code points of the original text, the ``source_id`` of an
    earlier document containing it, and the Jaccard ``similarity`` of their shingles. Passages may overlap. Text that
    is repeated only within a single document is kept.

    Empty and short texts are returned unchanged, and null text becomes empty. Duplicate rows count as one document.
    Null ids sort last, other columns are ignored, and empty input returns an empty result.
    """
    documents = distinct_documents(docs)
    first_pass = _verify_candidates(
        documents, _find_candidates(documents, rule), rule, list(_FINDING_TYPES)
    )
    second_pass = _verify_candidates(
        documents, _find_fallback_candidates(first_pass, rule), rule, ["verified"]
    )
    verified = (
        first_pass.select(second_pass.columns)
        .union(second_pass)
        .select(*DOCUMENT_KEY, F.inline("verified"))
    )
    passages = verified.unionByName(_find_exact_among_unmatched(first_pass, rule))
    passages_by_doc = passages.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*Passage._fields)).alias("passages")
    )
    schema = f"id bigint, text string, n_removed_words bigint, passages {_SPANS_TYPE}"
    cleaned = map_chunks(
        documents.join(passages_by_doc, DOCUMENT_KEY, "left"),
        _remove_chunk_passages,
        schema,
    )
    return cleaned.select(
        doc_id_from_key("id").alias("doc_id"), "text", "n_removed_words", "passages"
    )


def _find_candidates(documents: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return the candidate run bounds and the source blocks to compare them with, per document and source."""
    schema = "id bigint, twin bigint, signature bigint, first int, last int"
    run = F.struct(*DOCUMENT_KEY, "first", "last")
    with working_copy(
        map_chunks(documents, partial(_extract_signature_runs, rule), schema)
    ) as runs:
        grouped = with_group_aggregates(
            runs,
            ["signature"],
            leader=F.min(run),
            latest=F.max(F.struct(*DOCUMENT_KEY)),
        )
        candidate_runs = grouped.filter(run != F.col("leader")).filter(
            "leader.id != latest.id or leader.twin != latest.twin"
        )
        return _group_by_source(candidate_runs, rule)


def _find_fallback_candidates(
    findings: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Pair the passages around each shingle missing from a source with the first document that reported that shingle."""
    missing_shingles = findings.select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("places", "shingles", "unsettled"))
    )
    bounds = (
        f"int(greatest(places - {rule.width - 1}, 0)) as first",
        "int(places) as last",
    )
    runs = missing_shingles.selectExpr(*DOCUMENT_KEY, "shingles", "unsettled", *bounds)
    grouped = with_group_aggregates(
        runs, ["shingles"], leader=F.min(F.struct(*DOCUMENT_KEY, "first", "last"))
    )
    return _group_by_source(
        grouped.filter("unsettled and (id != leader.id or twin != leader.twin)"), rule
    )


def _group_by_source(candidate_runs: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    first_sql = f"greatest(leader.first - {rule.width}, 0)"
    last_sql = f"(leader.last + {2 * rule.width - 1})"
    blocks_sql = (
        f"sequence({first_sql} div {_BLOCK_SHINGLES}, {last_sql} div {_BLOCK_SHINGLES})"
    )
    return settle(
        candidate_runs.withColumns(
            {"source_id": F.col("leader.id"), "source_twin": F.col("leader.twin")}
        )
        .groupBy(*DOCUMENT_KEY, *_SOURCE_KEY)
        .agg(
            F.collect_list("first").alias("firsts"),
            F.collect_list("last").alias("lasts"),
            F.array_distinct(F.flatten(F.collect_list(F.expr(blocks_sql)))).alias(
                "blocks"
            ),
        )
    )


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    rule: PassageMatchConfig,
    output_columns: list[str],
) -> DataFrame:
    """Verify candidates against their sources and return ``output_columns`` for each document that has candidates.

    The available columns are the ``verified`` passages, the starts and hashes of unmatched passages, and the positions
    (``places``) of the ``shingles`` missing from a source. A missing shingle is ``unsettled`` if a passage containing
    it still has a retained word.
    """
    cross_doc_candidates = candidates.filter("id != source_id or twin != source_twin")
    requests = cross_doc_candidates.select(
        *DOCUMENT_KEY, *_SOURCE_KEY, F.explode("blocks").alias("block")
    )
    requests_by_source = (
        requests.groupBy(*_SOURCE_KEY)
        .agg(F.collect_set("block"))
        .toDF(*DOCUMENT_KEY, "blocks")
    )
    schema = "source_id bigint, source_twin bigint, block bigint, shingles binary"
    blocks = map_chunks(
        documents.join(requests_by_source, DOCUMENT_KEY),
        partial(_extract_shingle_blocks, rule),
        schema,
    )
    blocks_by_doc = settle(
        spread_join(requests, blocks, [*_SOURCE_KEY, "block"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct(*blocks.columns)).alias("blocks"))
    )
    candidates_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*_SOURCE_KEY, "firsts", "lasts")).alias("claims")
    )
    docs_to_verify = documents.join(
        candidates_by_doc.join(blocks_by_doc, DOCUMENT_KEY, "left"), DOCUMENT_KEY
    )
    schema = "id bigint, twin bigint, " + ", ".join(
        f"{name} {data_type}" for name, data_type in _FINDING_TYPES.items()
    )
    return settle(
        map_chunks(docs_to_verify, partial(_verify_chunk, rule), schema).select(
            *DOCUMENT_KEY, *output_columns
        )
    )


def _find_exact_among_unmatched(
    findings: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return the unmatched candidates whose 128-bit hash also occurs in an earlier document."""
    unmatched = findings.select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("starts", "hashes", "checks"))
    )
    grouped = with_group_aggregates(
        unmatched, ["hashes", "checks"], earliest=F.min(F.struct(*DOCUMENT_KEY))
    )
    return grouped.filter(F.struct(*DOCUMENT_KEY) != F.col("earliest")).selectExpr(
        *DOCUMENT_KEY,
        "int(starts) as first",
        f"int(starts + {rule.min_words}) as end",
        "earliest.id as source_id",
        "1d as similarity",
    )


def _extract_signature_runs(rule: PassageMatchConfig, chunk: pa.RecordBatch) -> dict:
    words = Words.of(chunk["text"])
    shingles = ngram_hashes(words.hashes(), rule.shingle_words)
    doc_starts = words.bounds[:-1]
    doc_ends = words.bounds[1:] - rule.shingle_words + 1
    band_size = rule.hashes_per_band
    bands = [
        range(band * band_size, (band + 1) * band_size) for band in range(rule.n_bands)
    ]
    runs = [
        find_signature_runs(shingles, doc_starts, doc_ends, rule.width, seeds)
        for seeds in bands
    ]
    signatures, firsts, lasts = map(np.concatenate, zip(*runs))
    doc_indices = words.owners[firsts]
    return {
        "id": chunk["id"].take(doc_indices),
        "twin": chunk["twin"].take(doc_indices),
        "signature": signatures.view(np.int64),
        "first": firsts - doc_starts[doc_indices],
        "last": lasts - doc_starts[doc_indices],
    }


def _extract_shingle_blocks(rule: PassageMatchConfig, chunk: pa.RecordBatch) -> dict:
    words = Words.of(chunk["text"])
    shingles = ngram_hashes(words.hashes(), rule.shingle_words).astype(np.uint32)
    block_ids = chunk["blocks"].flatten().to_numpy()
    doc_indices = np.repeat(
        np.arange(len(chunk)), pc.list_value_length(chunk["blocks"]).to_numpy()
    )
    starts = words.bounds[doc_indices] + block_ids * _BLOCK_SHINGLES
    ends = np.minimum(
        starts + _BLOCK_SHINGLES, words.bounds[doc_indices + 1] - rule.shingle_words + 1
    )
    return {
        "source_id": chunk["id"].take(doc_indices),
        "source_twin": chunk["twin"].take(doc_indices),
        "block": block_ids,
        "shingles": [
            shingles[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
    }


def _verify_chunk(rule: PassageMatchConfig, chunk: pa.RecordBatch) -> list[dict]:
    words = Words.of(chunk["text"])
    word_hashes = words.hashes()
    shingles_64 = ngram_hashes(word_hashes, rule.shingle_words).view(np.int64)
    shingles_32 = shingles_64.astype(np.uint32)
    passage_hashes = [
        ngram_hashes(mix(word_hashes, seed), rule.min_words).view(np.int64)
        for seed in range(2)
    ]
    rows = []
    for row, doc_start, doc_end in zip(
        chunk.drop_columns("text").to_pylist(), words.bounds, words.bounds[1:]
    ):
        doc_shingles = shingles_32[doc_start : doc_end - rule.shingle_words + 1]
        verified, starts, positions = _verify_document(
            rule, doc_shingles, row["claims"], _build_excerpts(row["blocks"] or [])
        )
        unmatched = {
            "starts": starts,
            "hashes": passage_hashes[0][doc_start + starts],
            "checks": passage_hashes[1][doc_start + starts],
        }
        is_unresolved = _near_retained_words(
            rule, positions, verified, doc_end - doc_start
        )
        missing = {
            "places": positions,
            "shingles": shingles_64[doc_start + positions],
            "unsettled": is_unresolved,
        }
        rows.append(
            {
                "id": row["id"],
                "twin": row["twin"],
                "verified": verified,
                **unmatched,
                **missing,
            }
        )
    return rows


def _near_retained_words(
    rule: PassageMatchConfig,
    positions: np.ndarray,
    verified: list[Passage],
    n_words: int,
) -> np.ndarray:
    """Return, per shingle, whether any minimum-length passage containing it has a word outside the verified passages."""
    is_retained = np.ones(n_words, bool)
    for passage in verified:
        is_retained[passage.first : passage.end] = False
    retained = np.flatnonzero(is_retained)
    return np.searchsorted(retained, positions - rule.width + 1) < np.searchsorted(
        retained, positions + rule.min_words
    )


def _verify_document(
    rule: PassageMatchConfig,
    shingles: np.ndarray,
    candidates: list[dict],
    sources: dict[tuple, Excerpt],
) -> tuple[list[Passage], np.ndarray, np.ndarray]:
    """Return the verified passages, the unmatched starts, and the positions of shingles missing from a leader.

    A start is unmatched if it is a candidate in every band but matches no leader exactly. An exact duplicate shares
    all its signatures with its first occurrence. If that occurrence leads any of the groups, the duplicate is verified
    here; otherwise both are among the unmatched starts.
    """
    passages = []
    is_matched = np.zeros(len(shingles) + 1, bool)
    band_count_deltas = np.zeros(len(shingles) + 1, np.int64)
    is_missing = np.zeros(len(shingles), bool)
    for candidate in candidates:
        firsts, lasts, source_id = (
            np.array(candidate["firsts"]),
            np.array(candidate["lasts"]),
            candidate["source_id"],
        )
        lasts = np.minimum(lasts, len(shingles) - rule.width)
        np.add.at(band_count_deltas, firsts, 1)
        np.subtract.at(band_count_deltas, lasts + 1, 1)
        ends = lasts + rule.width
        positions = covered_positions(firsts, ends)
        if source := sources.get((source_id, candidate["source_twin"])):
            padded_positions = covered_positions(
                np.maximum(firsts - rule.width, 0),
                np.minimum(ends + rule.width, len(shingles)),
            )
            excerpt = Excerpt(padded_positions, shingles[padded_positions])
            starts = find_exact_match_starts(excerpt, source, rule.width)
            is_matched[starts] = True
            passages += [
                Passage(first, last + rule.min_words, source_id, 1.0)
                for first, last in consecutive_ranges(starts)
            ]
            for first, last, similarity in find_fuzzy_matches(
                excerpt, source, rule.width, rule.min_similarity
            ):
                passages.append(
                    Passage(first, last + rule.shingle_words, source_id, similarity)
                )
            positions = positions[~np.isin(shingles[positions], source.shingles)]
        is_missing[positions] = True
    return (
        passages,
        np.flatnonzero((np.cumsum(band_count_deltas) == rule.n_bands) & ~is_matched),
        np.flatnonzero(is_missing),
    )


def _build_excerpts(blocks: list[dict]) -> dict[tuple, Excerpt]:
    parts_by_source: dict[tuple, list[tuple]] = {}
    for block in sorted(blocks, key=lambda b: b["block"]):
        shingles = np.frombuffer(block["shingles"], np.uint32)
        positions = block["block"] * _BLOCK_SHINGLES + np.arange(len(shingles))
        parts_by_source.setdefault(
            (block["source_id"], block["source_twin"]), []
        ).append((positions, shingles))
    return {
        source_key: Excerpt(*map(np.concatenate, zip(*parts)))
        for source_key, parts in parts_by_source.items()
    }


def _remove_chunk_passages(chunk: pa.RecordBatch) -> list[dict]:
    no_removals = {"n_removed_words": 0, "passages": []}
    return [
        row
        | (
            remove_passages(
                row["text"], [Passage(**passage) for passage in row["passages"]]
            )
            if row["passages"]
            else no_removals
        )
        for row in chunk.to_pylist()
    ]
