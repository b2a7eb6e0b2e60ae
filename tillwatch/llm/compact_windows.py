"""MinHash signatures for all passages of a text, computed from compact windows (Peng, Wang and Deng, 2023).

Each node in the Cartesian tree of a text's token hashes is a compact window: the widest span in which its token has
the minimum hash. Every subsequence of that span that contains the token has the same MinHash value, so about
``2n / width`` windows represent all subsequences of at least ``width`` tokens.
"""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.words import mix, run_starts
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LOW_32_MASK = np.uint64(2**32 - 1)
# Ties between equal hashes are broken by hashed position, so the tree stays shallow even for one repeated word.
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**32))


class CompactWindows(NamedTuple):
    """Compact windows sorted by centre; ``ends`` are exclusive."""

    lefts: np.ndarray
    centres: np.ndarray
    ends: np.ndarray


class SignatureRuns(NamedTuple):
    """Inclusive intervals of start positions whose subsequences share a signature."""

    signatures: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> CompactWindows:
    """Build a Cartesian tree over each span of 32-bit hashes and return the nodes at least ``width`` wide.

    Spans must be in ascending order. All trees are built together, top-down, one level at a time.
    """
    keys = np.append(
        (hashes << 32)
        | ((np.arange(len(hashes), dtype=np.uint64) * _HASH_MULTIPLIER) & _LOW_32_MASK),
        np.uint64(0),
    )
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide_enough := ends - starts >= width).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        min_keys = np.minimum.reduceat(keys, _interleave(starts, ends))[::2]
        centres = ((min_keys * _HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).astype(
            np.int64
        )
        levels.append(np.stack([starts, centres, ends]))
        starts = _interleave(starts, centres + 1)
        ends = _interleave(centres, ends)
    nodes = np.concatenate(levels, axis=1)
    return CompactWindows(*nodes[:, np.argsort(nodes[1])])


def find_signature_runs(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, seeds: range
) -> SignatureRuns:
    """Group the subsequences of ``width`` tokens by their MinHash values across all seeds.

    For each seed, the windows' intervals of start positions partition each text. Intersecting the intervals of all
    seeds gives the runs over which every MinHash value is constant. No run is longer than ``width``.
    """
    runs_per_seed = []
    for seed in seeds:
        hashes = mix(tokens, seed) >> 32
        windows = build_compact_windows(hashes, starts, ends, width)
        firsts = np.maximum(windows.lefts, windows.centres - width + 1)
        runs_per_seed.append(
            SignatureRuns(
                hashes[windows.centres],
                firsts,
                np.minimum(windows.centres, windows.ends - width),
            )
        )

    boundaries = np.sort(np.concatenate([runs.firsts for runs in runs_per_seed]))
    firsts = boundaries[run_starts(boundaries)]
    signatures = np.zeros(len(firsts), np.uint64)
    lasts = firsts + width
    for seed, runs in zip(seeds, runs_per_seed):
        run_indices = np.searchsorted(runs.firsts, firsts, side="right") - 1
        signatures = mix(signatures ^ runs.signatures[run_indices], seed)
        lasts = np.minimum(lasts, runs.lasts[run_indices])
    return SignatureRuns(signatures, firsts, lasts)


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
