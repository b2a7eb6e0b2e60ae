"""Text quality classifier: an additive model over document-level surface features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import uniform_hash
from tillwatch.llm.additive_model import AdditiveModel
from tillwatch.llm.corpus import chunk_slices, map_chunks, texts, text_or_empty
from tillwatch.llm.groups import settle
from tillwatch.llm.words import Words, ngram_hashes, run_starts
from tillwatch.session import register_pickle_by_value
from tillwatch.sources.storage import read_document, write_document

register_pickle_by_value(__name__)

ACCEPT_THRESHOLD = 0.5

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "symbol_share": b"!?#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(0x80, 0x100)),
    "line_break_share": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores quality from 0 to 1 using only the text. Null text is treated as empty, with all features 0."""

    model: AdditiveModel

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> "QualityClassifier":
        """Train on a deterministic sample of at most ``max_examples`` ``labels`` (``doc_id``, ``quality``).

        Labels other than 0 and 1, or without a matching document, are ignored. Conflicting labels resolve to 0. If no
        labels remain, every score is 0.5.
        """
        valid = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
        )
        matched = settle(valid.join(docs.select("doc_id"), "doc_id", "left_semi"))
        sample_key = uniform_hash(F.col("doc_id"))
        # Downsample first to keep the final sort small, regardless of the number of labels.
        downsampled = matched.filter(
            sample_key < 1.1 * max_examples / max(1, matched.count())
        )
        sampled_labels = downsampled.orderBy(sample_key, "doc_id").limit(max_examples)
        labelled = texts(docs).join(F.broadcast(sampled_labels), "doc_id")
        examples = map_chunks(
            labelled,
            _featurize_examples,
            "doc_id bigint, quality double, features array<double>",
        )
        # Limit again, since duplicate ids could push the joined row count above ``max_examples``.
        sample = (
            examples.distinct()
            .orderBy("doc_id", "features")
            .limit(max_examples)
            .toArrow()
        )
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        return cls(AdditiveModel.fit(features, sample["quality"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, including duplicates and null ids. Other columns are ignored."""
        return texts(docs).select(
            "doc_id", self._score_of(F.col("text")).alias("score")
        )

    def keep_accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, keeping all columns. Requires no shuffle."""
        return docs.filter(self._score_of(text_or_empty()) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's lookup tables to a new JSON document."""
        write_document(spark, path, {"features": FEATURES, **self.model.to_document()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved classifier."""
        document = read_document(spark, path)
        if tuple(document["features"]) != FEATURES:
            raise ValueError(f"{path} was trained on other features")
        return cls(AdditiveModel.from_document(document))

    def _score_of(self, text: Column) -> Column:
        model = self.model

        def score_batch(values: pa.Array) -> pa.Array:
            features = [
                extract_text_features(values[chunk]) for chunk in chunk_slices(values)
            ]
            return pa.array(
                model.probability(
                    np.concatenate([np.empty((0, len(FEATURES))), *features])
                )
            )

        return F.arrow_udf(score_batch, "double")(text)


def extract_text_features(values: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    words = Words.of(values)
    doc_indices = words.owners
    lengths = words.lengths
    hashes = words.hashes()

    def mean_per_word(
        weights: np.ndarray, indices: np.ndarray = doc_indices
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(values)) / np.maximum(words.counts, 1)

    def repeated_ngram_share(length: int) -> np.ndarray:
        indices, counts = _count_word_ngrams(doc_indices, hashes, length)
        return mean_per_word(counts - 1, indices)

    word_doc_indices, word_counts = _count_word_ngrams(doc_indices, hashes, 1)
    max_repeats = np.zeros(len(values), np.int64)
    np.maximum.at(max_repeats, word_doc_indices, word_counts - 1)
    features = {
        **_byte_shares(values),
        "n_words": words.counts,
        "mean_word_length": mean_per_word(lengths),
        "short_word_share": mean_per_word(lengths <= 3),
        "long_word_share": mean_per_word(lengths >= 12),
        "stutter_share": mean_per_word(
            (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1]),
            doc_indices[1:],
        ),
        "top_word_share": max_repeats / np.maximum(words.counts, 1),
        "repeated_word_share": mean_per_word(word_counts - 1, word_doc_indices),
        "repeated_pair_share": repeated_ngram_share(2),
        "repeated_phrase_share": repeated_ngram_share(5),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _byte_shares(values: pa.Array) -> dict[str, np.ndarray]:
    encoded = values.cast(pa.large_binary()).to_pylist()
    counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    sizes = np.maximum(counts.sum(axis=1), 1)
    return {
        name: counts[:, list(members)].sum(axis=1) / sizes
        for name, members in _BYTE_CLASSES.items()
    }


def _count_word_ngrams(
    doc_indices: np.ndarray, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and count of each distinct ``length``-word n-gram in each document."""
    grams = ngram_hashes(hashes, length)
    gram_docs = doc_indices[: len(grams)]
    keys = np.sort(
        ((gram_docs.astype(np.uint64) << 48) | (grams >> 16))[
            gram_docs == doc_indices[length - 1 :]
        ]
    )
    starts = run_starts(keys)
    return (keys[starts] >> 48).astype(np.int64), np.diff(starts, append=len(keys))


def _featurize_examples(chunk: pa.RecordBatch) -> dict:
    features = extract_text_features(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "quality": chunk["quality"].cast(pa.float64()),
        "features": list(features),
    }
