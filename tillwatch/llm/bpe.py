"""Byte-level BPE encoding and decoding of a corpus, using a vocabulary file from the ``tokenizers`` library.

Each task pre-tokenizes a few megabytes of text at a time, applies the merges once per distinct piece using a segment
tree over its pair ranks, and assembles each text's tokens from those of its pieces. No shuffle is needed.

Null text is treated as empty and produces no tokens. Duplicate rows and null ids each produce an output row, other
columns are ignored, and empty input produces empty output.
"""

import os
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, pre_tokenizers

from tillwatch.llm.corpus import chunk_slices, texts
from tillwatch.llm.merge_trees import GONE, MergeRules
from tillwatch.llm.words import offsets, consecutive_ranges
from tillwatch.session import register_pickle_by_value
from tillwatch.sources.storage import read_document

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The byte-level pre-tokenizer regex and the character classes it references.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASS_PATTERNS = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_CHUNK_BYTES = 2**23
_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer with a broadcast vocabulary. The broadcast size depends on the file, not on the corpus."""

    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "BytePairTokenizer":
        """Load a vocabulary from any file system. ``path`` defaults to :func:`default_vocabulary_path`."""
        return cls(
            spark.sparkContext.broadcast(
                _build_lookup_tables(
                    read_document(spark, path or default_vocabulary_path())
                )
            )
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` per row. Special tokens are matched in the text but never inserted."""
        return texts(docs).mapInArrow(
            partial(_encode_batches, self.tables), _ENCODED_SCHEMA
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids`` and ``text``. Skips null and unknown ids; invalid UTF-8 becomes U+FFFD."""
        tokens_df = encoded_df.selectExpr(
            "bigint(doc_id) as doc_id", "cast(token_ids as array<int>) as token_ids"
        )
        return tokens_df.mapInArrow(
            partial(_decode_batches, self.tables), _DECODED_SCHEMA
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in one pass, avoiding a second transfer from the JVM to Python."""
        tables = self.tables
        return texts(docs).mapInArrow(
            lambda batches: _decode_batches(tables, _encode_batches(tables, batches)),
            _DECODED_SCHEMA,
        )


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary in the local ``TOKENIZER_DIR``."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"


def _build_lookup_tables(config: dict) -> dict:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")

    # The vocabulary file maps printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    vocab = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    token_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
    }
    token_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    return {
        "byte_ids": np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        "rules": np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ],
            int,
        ).reshape(-1, 3),
        "added": {token["content"]: token["id"] for token in added_tokens},
        "spellings": [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
        ],
        "classes": _character_class_ranges(),
    }


@cache
def _character_class_ranges() -> dict[str, list[tuple[int, int]]]:
    """Return the code point ranges of each character class, querying ``tokenizers`` to match its Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    candidates = "".join(
        regex.findall(f"[{''.join(_CHARACTER_CLASS_PATTERNS.values())}]+", all_chars)
    )

    def match_code_points(pattern: str) -> np.ndarray:
        matches = pre_tokenizers.Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str(candidates)
        return np.array([ord(char) for piece, _ in matches for char in piece])

    return {
        name: consecutive_ranges(match_code_points(pattern))
        for name, pattern in _CHARACTER_CLASS_PATTERNS.items()
    }


def _build_pretokenizer(
    class_ranges: dict[str, list[tuple[int, int]]],
) -> Callable[[str], list[str]]:
    def compile_pattern(max_code_point: int) -> re.Pattern:
        class_patterns = {
            name: "".join(
                f"{chr(first)}-{chr(last)}"
                for first, last in ranges
                if first <= max_code_point
            )
            for name, ranges in class_ranges.items()
        }
        return re.compile(_PRETOKENIZER_PATTERN.format(**class_patterns))

    # Ranges outside the Basic Multilingual Plane (BMP) are scanned linearly, so use them only for texts that need them.
    bmp_re = compile_pattern(0xFFFF)
    full_re = compile_pattern(sys.maxunicode)
    non_bmp_re = re.compile(r"[^\x00-\uffff]")
    return lambda text: (full_re if non_bmp_re.search(text) else bmp_re).findall(text)


def _encode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = shared.value
    added_vocab = tables["added"]
    pretokenize = _build_pretokenizer(tables["classes"])
    rules = MergeRules.of(tables["rules"])
    added_tokens = pa.array(
        [[token_id] for token_id in added_vocab.values()], pa.list_(pa.int32())
    )
    added_token_re = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_vocab, key=len, reverse=True))) or '(?!)'})"
    )

    def encode_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        piece_to_id = defaultdict(
            count(len(added_vocab)).__next__, zip(added_vocab, count())
        )
        piece_ids, text_offsets = array("i"), [0]
        for text in chunk["text"]:
            for i, part in enumerate(added_token_re.split(text.as_py())):
                piece_ids.extend(
                    map(piece_to_id.__getitem__, [part] if i % 2 else pretokenize(part))
                )
            text_offsets.append(len(piece_ids))
        merged = _apply_merges(
            [piece.encode() for piece in piece_to_id if piece not in added_vocab],
            tables["byte_ids"],
            rules,
        )
        tokens_by_piece = pa.concat_arrays([added_tokens, merged])
        for row_slice in chunk_slices(chunk["text"]):
            bounds = np.array(text_offsets[row_slice.start : row_slice.stop + 1])
            ordered_tokens = tokens_by_piece.take(
                np.frombuffer(piece_ids, np.int32)[bounds[0] : bounds[-1]]
            )
            token_ids = pa.ListArray.from_arrays(
                ordered_tokens.offsets.take(bounds - bounds[0]), ordered_tokens.values
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"][row_slice], "token_ids": token_ids}
            )

    for batch in batches:
        for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES, len(batch)):
            yield from encode_chunk(batch[row_slice])


def _apply_merges(
    pieces: list[bytes], byte_ids: np.ndarray, rules: MergeRules
) -> pa.Array:
    """Apply the BPE merge rules and return a list of token ids for each piece."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    tokens = rules.apply(byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], lengths)
    remaining_indices = np.flatnonzero(tokens != GONE)
    return pa.ListArray.from_arrays(
        np.searchsorted(remaining_indices, offsets(lengths)), tokens[remaining_indices]
    )


def _decode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_by_id = pa.array([*shared.value["spellings"], b""])
    empty_token_id = len(bytes_by_id) - 1
    for batch in batches:
        ids = batch["token_ids"].flatten().fill_null(empty_token_id).to_numpy()
        token_bytes = bytes_by_id.take(
            np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        )
        bounds = offsets(
            pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, token_bytes), b""
        ).to_pylist()
        yield batch.append_column(
            "text",
            pa.array([text.decode(errors="replace") for text in joined], pa.string()),
        )
