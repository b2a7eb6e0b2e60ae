"""Word tokenization and hashing for a chunk of texts, using flat NumPy arrays."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE = " \t\n\x0b\x0c\r"
# 2**64 divided by the golden ratio: an odd number whose multiples are evenly distributed.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")


def make_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    separator_set = set(separators)
    return bytes(
        _SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_NORMALIZATION_TABLE = make_normalization_table(WHITESPACE.encode())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    In ``joined`` each word is followed by one space. Word ``i`` begins at byte offset ``starts[i]``, and text ``t``
    spans the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, table: bytes = WHITESPACE_NORMALIZATION_TABLE
    ) -> "Words":
        """Normalize texts with a table from :func:`make_normalization_table` and split them on spaces."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b" ".join([*encoded, b""]).translate(table), np.uint8)
        keep_mask = data != _SPACE
        transitions = np.flatnonzero(np.diff(keep_mask, prepend=False))
        word_starts = transitions[::2]
        word_ends = transitions[1::2]
        keep_mask[word_ends] = True
        bounds = np.searchsorted(
            word_starts, offsets([len(text) + 1 for text in encoded])
        )
        return cls(
            data[keep_mask].tobytes(), offsets(word_ends - word_starts + 1), bounds
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.diff(self.starts) - 1

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        lengths = self.lengths
        n_blocks = (lengths + 7) >> 3
        word_indices, block_indices = expand_segments(n_blocks)
        uint64_windows = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(7), strides=(1,)
        )
        excess_bytes = np.maximum(
            8 * (block_indices + 1) - lengths[word_indices], 0
        ).astype(np.uint64)
        values = uint64_windows[self.starts[word_indices] + 8 * block_indices] << (
            8 * excess_bytes
        )
        return np.add.reduceat(
            mix(values + block_indices.astype(np.uint64) * GOLDEN_RATIO_64)
            + excess_bytes,
            offsets(n_blocks)[:-1],
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each ``[start, end)`` range of word indices."""
        joined = self.joined
        return [
            joined[a:b]
            for a, b in zip(
                self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
            )
        ]


def offsets(counts: Iterable[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - offsets(counts)[segment_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: the first index, and wherever any of the equal-length arrays changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def consecutive_ranges(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the first and last value of each run of consecutive integers."""
    first_indices = run_starts(values - np.arange(len(values)))
    last_indices = np.append(first_indices, len(values))[1:] - 1
    return list(zip(values[first_indices].tolist(), values[last_indices].tolist()))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply SplitMix64, a seeded pseudorandom permutation of the unsigned 64-bit integers."""
    values = values + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash of every window of ``length`` hashes, including windows that cross text boundaries."""
    n_grams = max(0, len(hashes) - length + 1)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(n_grams, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    return mix((prefix_sums[length:] - prefix_sums[:n_grams]) * inverse_powers)
