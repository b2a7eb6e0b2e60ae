"""Per-document steps of substring deduplication: verify candidates against their sources and remove the matches."""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.words import WHITESPACE, ngram_hashes, mix, expand_segments
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Passage(NamedTuple):
    """A word range, from ``first`` to ``end`` (exclusive), that duplicates a passage of an earlier document."""

    first: int
    end: int
    source_id: int
    similarity: float


class Excerpt(NamedTuple):
    """A subset of a document's shingles, stored as ascending positions and 32-bit hashes."""

    places: np.ndarray
    shingles: np.ndarray

    def spans(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each contiguous window of ``width`` shingles."""
        hashes = ngram_hashes(mix(self.shingles.astype(np.uint64)), width)
        starts = self.places[: len(hashes)]
        is_contiguous = self.places[width - 1 :] - starts == width - 1
        return starts[is_contiguous], hashes[is_contiguous]


def covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sorted positions in the union of the intervals. Starts and ends need not be paired or sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    interval_idx, offsets = expand_segments(ends - starts)
    return starts[interval_idx] + offsets


def find_exact_match_starts(target: Excerpt, source: Excerpt, width: int) -> np.ndarray:
    """Return the start positions of the target's windows of ``width`` shingles that also occur in the source."""
    starts, hashes = target.spans(width)
    return starts[_first_index_of(hashes, source.spans(width)[1]) >= 0]


def find_fuzzy_matches(
    target: Excerpt, source: Excerpt, width: int, threshold: float
) -> list[tuple[int, int, float]]:
    """Return the first shingle, last shingle and Jaccard similarity of spans that approximately match the source.

    A span starts and ends with a shared shingle, is at least ``width`` long, and has no gap over ``width // 4``. A
    span that fails verification is split where the two texts diverge most, and both parts are retried. A split may
    fall inside a match, so a final pass checks the minimum-length spans not covered by the verified ones.
    """
    match_idx = _first_index_of(target.shingles, source.shingles)
    target_idx = np.flatnonzero(match_idx >= 0)
    source_idx = match_idx[target_idx]
    target_pos = target.places[target_idx]
    source_pos = source.places[source_idx]
    gaps = np.diff(target_pos)
    max_gaps = np.maximum(gaps, np.abs(np.diff(source_pos)))
    splits = [
        0,
        *(
            np.flatnonzero((gaps > width // 4) | (gaps != np.diff(target_idx))) + 1
        ).tolist(),
        len(target_pos),
    ]
    verified = []
    pending = list(zip(splits, splits[1:]))

    def try_accept_span(start: int, end: int) -> bool:
        length = target_pos[end - 1] - target_pos[start] + 1
        low = source_idx[start:end].min()
        high = source_idx[start:end].max()
        if (
            source.places[high] - source.places[low] != high - low
            or min(end - start, high - low + 1) < threshold * length
        ):
            return False
        similarity = _jaccard(
            target.shingles[target_idx[start] : target_idx[end - 1] + 1],
            source.shingles[low : high + 1],
        )
        if similarity >= threshold:
            verified.append(
                (int(target_pos[start]), int(target_pos[end - 1]), similarity)
            )
            covered[start:end] = True
        return similarity >= threshold

    covered = np.zeros(len(target_pos), bool)
    while pending:
        start, end = pending.pop()
        length = target_pos[end - 1] - target_pos[start] + 1 if end > start else 0
        if length < width or length == end - start or try_accept_span(start, end):
            continue
        widest_gaps = np.flatnonzero(
            max_gaps[start : end - 1] == max_gaps[start : end - 1].max()
        )
        split = start + 1 + widest_gaps[len(widest_gaps) // 2]
        pending += [(start, split), (split, end)]
    last_idx = np.searchsorted(target_pos, target_pos + width - 1)
    last_idx = last_idx[last_idx < len(target_pos)]
    first_idx = np.arange(len(last_idx))
    distances = target_pos[last_idx] - target_pos[first_idx]
    for start in np.flatnonzero(
        (distances == target_idx[last_idx] - target_idx[first_idx])
        & (last_idx - first_idx < distances)
    ):
        if (
            last_idx[start] + 1 - start >= threshold * width
            and not covered[start : last_idx[start] + 1].all()
        ):
            try_accept_span(start, last_idx[start] + 1)
    return verified


def remove_passages(text: str, passages: list[Passage]) -> dict:
    """Return the cleaned ``text``, ``n_removed_words``, and the removed ``passages`` with their code point offsets."""
    is_whitespace = np.isin(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), list(WHITESPACE.encode())
    )
    word_boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
    kept_parts = []
    spans = []
    n_removed = 0
    word_cursor = 0
    char_cursor = 0
    for passage in _merge_passages(passages):
        start = int(word_boundaries[2 * passage.first])
        end = int(word_boundaries[2 * passage.end - 1])
        spans.append(
            {
                "start": start,
                "end": end,
                "source_id": passage.source_id,
                "similarity": passage.similarity,
            }
        )
        kept_parts.append(text[char_cursor:start])
        n_removed += passage.end - max(passage.first, word_cursor)
        word_cursor, char_cursor = passage.end, end
    return {
        "text": "".join([*kept_parts, text[char_cursor:]]),
        "n_removed_words": n_removed,
        "passages": spans,
    }


def _merge_passages(passages: list[Passage]) -> list[Passage]:
    """Sort passages by position, drop nested ones, and merge overlapping exact matches from the same source."""
    result: list[Passage] = []
    for passage in sorted(
        passages, key=lambda p: (p.first, -p.end, -p.similarity, p.source_id)
    ):
        last = result[-1] if result else Passage(0, 0, 0, 0.0)
        if passage.end <= last.end:
            continue
        both_exact = passage.similarity == last.similarity == 1
        if (
            both_exact
            and passage.first < last.end
            and passage.source_id == last.source_id
        ):
            result[-1] = last._replace(end=passage.end)
        else:
            result.append(passage)
    return result


def _first_index_of(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``candidates``, or -1 if it is absent."""
    if not len(candidates):
        return np.full(len(values), -1)
    order = np.argsort(candidates, kind="stable")
    nearest = order[
        np.minimum(np.searchsorted(candidates[order], values), len(candidates) - 1)
    ]
    return np.where(candidates[nearest] == values, nearest, -1)


def _jaccard(first: np.ndarray, second: np.ndarray) -> float:
    left = set(first.tolist())
    right = set(second.tolist())
    return len(left & right) / len(left | right)
