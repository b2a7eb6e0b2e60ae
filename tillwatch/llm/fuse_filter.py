"""A static binary fuse filter (Graf and Lemire, 2022): about nine bits per key, and no false negatives."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillwatch.llm.words import mix
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter with a false positive rate of 1/256.

    Each key maps to three slots in consecutive segments of ``table``, whose XOR equals the key's 8-bit fingerprint.
    """

    seed: int
    segment_length: int
    table: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys. Duplicate keys are allowed."""
        keys = np.unique(keys).view(np.uint64)
        log_n_keys = math.log(max(len(keys), 2))
        # Sizing formulas from the paper for 3-wise filters.
        segment_length = min(2**18, 2 ** int(log_n_keys / math.log(3.33) + 2.25))
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n_keys)
        size = max(3, math.ceil(capacity / segment_length)) * segment_length
        for seed in count():
            slots, fingerprints = _slots_and_fingerprints(
                keys, seed, segment_length, size
            )
            if (layers := _peel(slots, size)) is not None:
                break
        table = np.zeros(size, np.uint8)
        for key_indices, assigned_slots in reversed(layers):
            table[assigned_slots] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
                table[slots[:, key_indices]]
            )
        return cls(seed, segment_length, table.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is True for keys that may be present and False for keys that are definitely absent."""
        table = np.frombuffer(self.table, np.uint8)
        slots, fingerprints = _slots_and_fingerprints(
            keys.view(np.uint64), self.seed, self.segment_length, len(table)
        )
        return np.bitwise_xor.reduce(table[slots]) == fingerprints


def _slots_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(keys, seed)
    first = ((hashes >> 32) * (size - 2 * segment_length)) >> 32
    second = (first + segment_length) ^ ((hashes >> 18) & (segment_length - 1))
    third = (first + 2 * segment_length) ^ (hashes & (segment_length - 1))
    return np.stack([first, second, third]).astype(np.int64), mix(hashes).astype(
        np.uint8
    )


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Repeatedly remove keys that occupy a singleton slot. Return the peeled layers, or None if any keys remain."""
    key_counts = np.bincount(slots.ravel(), minlength=size)
    # Once a slot has only one key left, the sum of its key indices is that key's index.
    key_index_sums = np.zeros(size, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        key_indices, first_seen = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_seen]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(key_indices, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return None if key_counts.any() else layers
