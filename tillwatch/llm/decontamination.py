"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its word k-grams. Adjacent windows usually share a fingerprint, so each
text has few, and two texts with a common window are guaranteed to share its fingerprint. Documents are joined with the
benchmark on fingerprint, and each candidate match is expanded into its windows, whose words are compared exactly.

A size-capped bitmap filter discards nearly all fingerprints that are absent from the benchmark during the scan.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    map_chunks,
    text_hash,
    texts,
    text_or_empty,
    exclude_documents,
)
from tillwatch.llm.groups import settle
from tillwatch.llm.words import (
    Words,
    make_normalization_table,
    ngram_hashes,
    run_starts,
)
from tillwatch.plans.joins import lookup
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_AT_ALL_BUT_LETTERS_AND_DIGITS = make_normalization_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)
_FINGERPRINTS = (
    "array<struct<fingerprint bigint, width int, first int, passage string>>"
)
_SIEVE_BITS_PER_FINGERPRINT = 1_024
_MOST_SIEVE_BITS = 2**27


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and ``text_hash`` for each row.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if it is
    shorter. A word counts towards ``n_hit`` if it lies inside an occurrence of a window. A document is contaminated if
    at least ``threshold_percent`` percent of its words, and at least one word, match. ``item_ids`` lists the matching
    items as sorted strings.

    Null and empty texts have no words, in either input. Items with a null id can match but are omitted from
    ``item_ids``, and items that share an id count as one item. Duplicate rows and null ids each produce an output row,
    and other columns are ignored. An empty benchmark matches nothing, and empty input produces empty output.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    winnowed_df = map_chunks(
        items,
        partial(_fingerprint_benchmark_items, window_words),
        f"item_id string, prints {_FINGERPRINTS}",
    )
    item_fingerprints = settle(winnowed_df.select("item_id", F.inline("prints")))
    n_fingerprints, widths = item_fingerprints.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints, n_fingerprints)
    )

    schema = f"doc_id bigint, text_hash bigint, n_words bigint, prints {_FINGERPRINTS}"
    scanned_df = map_chunks(
        texts(docs, text_hash()),
        partial(_fingerprint_documents, widths, bitmap_broadcast),
        schema,
    )
    scanned_df = settle(scanned_df.withColumn("row", F.monotonically_increasing_id()))
    distinct_fingerprints = item_fingerprints.select("fingerprint").distinct()
    candidates = lookup(
        scanned_df.select("row", F.inline("prints")),
        distinct_fingerprints,
        ["fingerprint"],
        "left_semi",
    )

    item_windows = (
        _explode_windows(item_fingerprints, "item_id")
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    matches = lookup(
        _explode_windows(candidates, "row"), item_windows, ["window"], "inner"
    )
    match_stats = matches.groupBy("row").agg(
        F.expr(
            "size(array_distinct(flatten(collect_list(sequence(first, first + width - 1))))) as n_hit"
        ),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(item_ids)))) as item_ids"
        ),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return scanned_df.join(match_stats, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        "text_hash",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark).filter("contaminated")
    )


def winnow(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of all ``width``-word windows, with the start and exclusive end of the span each covers."""
    # Longer k-grams produce fewer chance matches; shorter ones produce fewer fingerprints.
    k = (3 * width + 4) // 5
    kgram_hashes = ngram_hashes(hashes, k)
    n_windows = max(0, len(hashes) - width + 1)
    min_hashes = reduce(
        np.minimum,
        (kgram_hashes[shift : shift + n_windows] for shift in range(width - k + 1)),
    )
    starts = np.flatnonzero(text_indices[:n_windows] == text_indices[width - 1 :])
    first_windows = run_starts(min_hashes[starts], text_indices[starts])
    last_windows = np.append(first_windows, len(starts))[1:] - 1
    return (
        min_hashes[starts[first_windows]].view(np.int64),
        starts[first_windows],
        starts[last_windows] + width,
    )


def _explode_windows(prints: DataFrame, key: str) -> DataFrame:
    """Explode each fingerprint into one row per ``window``, with its ``first`` word position and ``width``."""
    words_df = prints.selectExpr(key, "first", "width", "split(passage, ' ') as words")
    exploded_df = words_df.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) as shift"
    )
    window_expr = "array_join(slice(words, shift + 1, width), ' ') as window"
    return exploded_df.selectExpr(key, "first + shift as first", "width", window_expr)


def _build_bitmap_filter(prints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, at most 16 MB, setting the bit indexed by each fingerprint's low bits."""
    n_bits = min(
        _MOST_SIEVE_BITS, _SIEVE_BITS_PER_FINGERPRINT << n_fingerprints.bit_length()
    )
    slots_df = prints.groupBy(
        F.expr(f"(fingerprint & {n_bits - 1}) >> 6").alias("slot")
    ).agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) as bits"))
    slots = slots_df.toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return bitmap


def _fingerprint_benchmark_items(window_words: int, chunk: pa.RecordBatch) -> dict:
    words = Words.of(chunk["text"], _AT_ALL_BUT_LETTERS_AND_DIGITS)
    hashes = words.hashes()
    text_indices = words.owners
    widths = np.minimum(words.counts, window_words)
    prints_per_text = [[] for _ in range(len(chunk))]
    for width in set(widths.tolist()) - {0}:
        prints, starts, ends = winnow(hashes, text_indices, width)
        matches_width = widths[text_indices[starts]] == width
        _append_fingerprints(
            prints_per_text,
            words,
            width,
            prints[matches_width],
            starts[matches_width],
            ends[matches_width],
        )
    return {"item_id": chunk["item_id"], "prints": prints_per_text}


def _fingerprint_documents(
    widths: list[int], shared: Broadcast, chunk: pa.RecordBatch
) -> dict:
    words = Words.of(chunk["text"], _AT_ALL_BUT_LETTERS_AND_DIGITS)
    bitmap = shared.value
    hashes = words.hashes()
    text_indices = words.owners
    prints_per_text = [[] for _ in range(len(chunk))]
    for width in widths:
        prints, starts, ends = winnow(hashes, text_indices, width)
        is_candidate = (
            bitmap[(prints >> 6) & (len(bitmap) - 1)] >> (prints & 63)
        ) & 1 == 1
        _append_fingerprints(
            prints_per_text,
            words,
            width,
            prints[is_candidate],
            starts[is_candidate],
            ends[is_candidate],
        )
    return {
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "n_words": words.counts,
        "prints": prints_per_text,
    }


def _append_fingerprints(
    prints_per_text: list[list],
    words: Words,
    width: int,
    prints: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Append each fingerprint and the passage it covers to the list for its source text."""
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    positions = (starts - words.bounds[text_indices]).tolist()
    for text_index, fingerprint, position, passage in zip(
        text_indices.tolist(), prints.tolist(), positions, words.passages(starts, ends)
    ):
        prints_per_text[text_index].append((fingerprint, width, position, passage))
