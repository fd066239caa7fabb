"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import BASE, lengths_to_offsets

INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Tile(NamedTuple):
    """A run of matching tokens, given by its length and its start positions in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A sequence with a mask of marked tokens, and prefix sums that give any window's Karp-Rabin hash in O(1)."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.append(
            np.uint64(0), np.cumsum(tokens * np.cumprod(np.full(len(tokens), BASE)))
        )
        self._undo = np.cumprod(np.full(len(tokens), INVERSE_BASE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows that contain no marked tokens."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._undo[starts],
        )


def _find_matching_windows(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[tuple[int, np.ndarray]]:
    """Match unmarked windows by hash, returning each matched pattern start with its sorted text starts."""
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    order = np.argsort(text_hashes, kind="stable")
    text_starts, text_hashes = text_starts[order], text_hashes[order]
    lo = np.searchsorted(text_hashes, pattern_hashes, "left")
    hi = np.searchsorted(text_hashes, pattern_hashes, "right")
    return [
        (int(pattern_starts[i]), text_starts[lo[i] : hi[i]])
        for i in np.flatnonzero(hi > lo)
    ]


def greedy_tiles(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked 64-bit tokens, down to ``min_match`` tokens.

    Tiles never overlap and may appear in any order, so reordered passages are detected. The longest match length is
    found by binary search on window hashes, and tokens are compared before marking to rule out hash collisions. Ties
    are broken by the earliest position in the pattern, then in the text.
    """
    pattern = _MarkedSequence(pattern_tokens)
    text = _MarkedSequence(text_tokens)
    tiles = []
    max_length = min(len(pattern_tokens), len(text_tokens))
    while max_length >= min_match and (
        matches := _find_matching_windows(pattern, text, min_match)
    ):
        length, candidate_length = min_match, max_length
        while length < max_length:
            if longer_matches := _find_matching_windows(
                pattern, text, candidate_length
            ):
                length, matches = candidate_length, longer_matches
            else:
                max_length = candidate_length - 1
            candidate_length = (length + max_length + 1) // 2
        for pattern_start, text_starts in matches:
            span = slice(pattern_start, pattern_start + length)
            for text_start in () if pattern.marked[span].any() else text_starts:
                text_span = slice(text_start, text_start + length)
                if not text.marked[text_span].any() and np.array_equal(
                    pattern.tokens[span], text.tokens[text_span]
                ):
                    pattern.marked[span] = text.marked[text_span] = True
                    tiles.append(Tile(pattern_start, int(text_start), length))
                    break
        max_length = length - 1
    return tiles
