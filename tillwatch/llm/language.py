"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams by descending frequency. The n-grams are the unigrams, bigrams and trigrams of the
lowercased words, each word padded with a space on both sides. A text is assigned the language whose profile has the
smallest out-of-place distance to the text's own n-grams.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import map_chunks, texts
from tillwatch.llm.words import run_starts, expand_segments
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Each n-gram is packed into an integer: 21 bits per code point, right-padded with zeros.
_CODE_POINT_BITS = 21
_MAX_LANGUAGES = 2_000


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, in rank order. Ties are broken by code point."""

    grams: dict[str, list[int]]
    size: int

    @classmethod
    def train(cls, docs: DataFrame, size: int = 1_000) -> "LanguageProfiles":
        """Build profiles from the n-gram counts of rows with a non-null ``lang``. Rows are not deduplicated."""
        labelled = (
            texts(docs, F.col("lang").cast("string").alias("lang"))
            .filter("lang is not null")
            .drop("doc_id")
        )
        counts = map_chunks(
            labelled, _count_ngrams_by_language, "lang string, gram bigint, n bigint"
        )
        totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        # Spark limits each task's rows to the top ``size`` per language before the shuffle.
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        )
        top_ngrams = totals.withColumn("rank", rank).filter(F.col("rank") <= size)
        profiles = top_ngrams.groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
        )
        profile_rows = profiles.orderBy("lang").take(_MAX_LANGUAGES + 1)
        if len(profile_rows) > _MAX_LANGUAGES:
            raise ValueError(f"Column lang has over {_MAX_LANGUAGES} values")
        return cls(dict(profile_rows), size)

    def identify(self, docs: DataFrame, document_size: int = 300) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred`` and ``score``, based on its top ``document_size`` n-grams.

        The score is 1 minus the normalized out-of-place distance. Ties are broken by language name. Null texts and
        texts without letters get ``und`` and 0, as do all texts when there are no profiles. Duplicate rows and null
        ids are preserved, other columns are ignored, and empty input produces empty output.
        """
        broadcast_index = docs.sparkSession.sparkContext.broadcast(self._index())
        identify_chunk = partial(
            _identify_languages,
            broadcast_index,
            self.size,
            min(document_size, self.size),
        )
        return map_chunks(
            texts(docs), identify_chunk, "doc_id bigint, lang_pred string, score double"
        )

    def _index(self) -> tuple[list[str], np.ndarray]:
        """Return the language names and an inverted index of n-grams, language ids and ranks, sorted by n-gram."""
        names = sorted(self.grams)
        entries = [
            (gram, i, rank)
            for i, name in enumerate(names)
            for rank, gram in enumerate(self.grams[name])
        ]
        return names, np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()


def count_ngrams(
    values: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct n-grams in each group of texts and return arrays of group ids, n-grams and counts."""
    strings = values.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    observed = np.flatnonzero(np.bincount(code_points))
    folded = [
        ord(char.lower()[0]) if (char := chr(point)).isalpha() else ord(" ")
        for point in observed.tolist()
    ]
    # Dictionary-encode the letters (0 is padding, 1 is the space) so that keys are short and sort quickly.
    alphabet, char_ids = np.unique([0, *folded], return_inverse=True)
    bits = (len(alphabet) - 1).bit_length()
    key_dtype = (
        np.uint32 if int(groups.max()).bit_length() + 3 * bits <= 32 else np.uint64
    )
    code_lookup = np.zeros(observed[-1] + 1, key_dtype)
    code_lookup[observed] = char_ids[1:]
    codes = code_lookup[code_points]

    is_letter = codes > 1
    group_ids = np.repeat(groups.astype(key_dtype), [len(text) + 1 for text in strings])
    unigrams = ((group_ids << bits) | codes[:-1]) << (2 * bits)
    bigrams = unigrams | (codes[1:] << bits)
    trigrams = bigrams[:-1] | codes[2:]
    keys = np.concatenate(
        [
            unigrams[is_letter[:-1]],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
    keys.sort()
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    grams = sum(
        alphabet[(distinct_keys >> (i * bits)) & (2**bits - 1)]
        << (i * _CODE_POINT_BITS)
        for i in range(3)
    )
    return (
        (distinct_keys >> (3 * bits)).astype(np.int64),
        grams,
        np.diff(starts, append=len(keys)),
    )


def _count_ngrams_by_language(chunk: pa.RecordBatch) -> dict:
    languages = chunk["lang"].dictionary_encode()
    language_ids, grams, counts = count_ngrams(
        chunk["text"], languages.indices.to_numpy()
    )
    return {"lang": languages.dictionary.take(language_ids), "gram": grams, "n": counts}


def _identify_languages(
    shared: Broadcast, size: int, document_size: int, chunk: pa.RecordBatch
) -> dict:
    names, (profile_grams, language_ids, profile_ranks) = shared.value
    doc_indices, grams, counts = count_ngrams(chunk["text"], np.arange(len(chunk)))
    n_grams = np.bincount(doc_indices, minlength=len(chunk))
    ranks = expand_segments(n_grams)[1]
    is_top = ranks < document_size
    grams = grams[np.argsort((doc_indices << 32) - counts, kind="stable")[is_top]]
    doc_indices = doc_indices[is_top]
    ranks = ranks[is_top]

    # An n-gram missing from a profile gets the maximum penalty, ``size``, so only matches add to the similarity.
    match_starts = np.searchsorted(profile_grams, grams)
    gram_idx, match_offsets = expand_segments(
        np.searchsorted(profile_grams, grams, side="right") - match_starts
    )
    entry_idx = match_starts[gram_idx] + match_offsets
    similarity = np.zeros((len(chunk), max(1, len(names))))
    np.add.at(
        similarity,
        (doc_indices[gram_idx], language_ids[entry_idx]),
        size - np.abs(profile_ranks[entry_idx] - ranks[gram_idx]),
    )

    predicted_ids = np.where(n_grams > 0, similarity.argmax(axis=1), len(names))
    return {
        "doc_id": chunk["doc_id"],
        "lang_pred": pa.array([*names, UNDETERMINED]).take(predicted_ids),
        "score": similarity.max(axis=1) / (size * np.clip(n_grams, 1, document_size)),
    }
