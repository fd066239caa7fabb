"""Vectorized byte-pair encoding (BPE) merges over batches of words, in NumPy."""

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets, concat_ranges

NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Ranked BPE merges, given as (left id, right id, merged id) rows and stored as sorted pair keys."""

    def __init__(self, merges: np.ndarray):
        ranks = np.arange(len(merges))
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        creation_rank[merges[:, 2]] = ranks
        if (creation_rank[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError("A merge must rank after those that make its parts.")
        keys = self._key(merges[:, 0], merges[:, 1])
        order = np.lexsort([-ranks, keys])
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)
        self._merged = merges[:, 2].astype(np.int32)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _rank_at(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = self._key(symbols[positions], symbols[positions + 1])
        key_idx = np.searchsorted(self._keys, keys)
        return np.where(self._keys[key_idx] == keys, self._ranks[key_idx], NO_MERGE)

    def merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to concatenated non-empty words; return the merged symbols and word sizes.

        Each round merges all occurrences of every word's lowest-ranked pair, from left to right. Only pairs adjacent to
        a merge are looked up again, and finished words are removed from the working array.
        """
        output_starts = lengths_to_offsets(sizes)[:-1]
        final_sizes = sizes.copy()
        output = np.empty_like(symbols)
        active_words = np.arange(len(sizes))
        symbols = symbols.copy()
        is_last = np.zeros(len(symbols), bool)
        rank = np.full(len(symbols), NO_MERGE, np.int32)
        is_last[output_starts + sizes - 1] = True
        stale = np.flatnonzero(~is_last)
        while len(active_words):
            rank[stale] = self._rank_at(stale, symbols)
            starts = lengths_to_offsets(sizes)[:-1]
            min_rank = np.minimum.reduceat(rank, starts)
            done = min_rank == NO_MERGE
            done_positions = concat_ranges(starts[done], sizes[done])
            output[concat_ranges(output_starts[active_words[done]], sizes[done])] = (
                symbols[done_positions]
            )
            final_sizes[active_words[done]] = sizes[done]

            positions = np.flatnonzero(
                rank == np.repeat(np.where(done, -1, min_rank), sizes)
            )
            # Pairs overlap in a run such as "aaaa", so merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_start) % 2 == 0]
            symbols[positions], is_last[positions], rank[positions] = (
                self._merged[rank[positions]],
                is_last[positions + 1],
                NO_MERGE,
            )

            keep = np.ones(len(symbols), bool)
            is_dirty = np.zeros(len(symbols), bool)
            keep[done_positions] = keep[positions + 1] = False
            is_dirty[positions] = is_dirty[positions - 1] = True
            keep = np.flatnonzero(keep)
            active_words = active_words[~done]
            symbols = symbols[keep]
            rank = rank[keep]
            is_last = is_last[keep]
            sizes = np.diff(np.flatnonzero(is_last), prepend=-1)
            stale = np.flatnonzero(is_dirty[keep] & ~is_last)
        return output[concat_ranges(output_starts, final_sizes)], final_sizes
