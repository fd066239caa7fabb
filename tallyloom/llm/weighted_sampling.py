"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import BASE, mix_hash64, lengths_to_offsets, concat_ranges

POOL_SIZE = 1 << 19
FEATURES_PER_BATCH = 512


class WeightedMinHashSampler:
    """Draws samples whose collision probability for two weighted sets equals their weighted Jaccard similarity.

    Each feature needs two gamma variates and one uniform variate per sample. These are looked up by feature hash in a
    seeded pool, which is as consistent as regenerating them and many times faster.
    """

    def __init__(self, samples: int, seed: int):
        rng = np.random.default_rng(seed)
        size = POOL_SIZE + samples
        pools = (
            rng.standard_gamma(2, size),
            np.log(rng.standard_gamma(2, size)),
            rng.random(size),
        )
        self._pools = [
            sliding_window_view(pool.astype(np.float32), samples) for pool in pools
        ]
        self._samples = np.arange(samples)

    def signature(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected feature and its quantised weight for each sample. Weights must be positive."""
        min_log_rank = np.full(len(self._samples), np.inf)
        hashes = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(features), FEATURES_PER_BATCH):
            batch = slice(start, start + FEATURES_PER_BATCH)
            pool_indices = (features[batch] % np.uint64(POOL_SIZE)).astype(np.intp)
            step, log_cost, shift = (pool[pool_indices] for pool in self._pools)
            level = np.floor(
                np.log(weights[batch]).astype(np.float32)[:, None] / step + shift
            )
            log_rank = log_cost - step * (level - shift + 1)
            min_indices = log_rank.argmin(axis=0), self._samples
            batch_hashes = (
                features[batch][min_indices[0]]
                + level[min_indices].astype(np.int64).view(np.uint64) * BASE
            )
            hashes = np.where(
                log_rank[min_indices] < min_log_rank, batch_hashes, hashes
            )
            min_log_rank = np.minimum(min_log_rank, log_rank[min_indices])
        return hashes

    def band_keys(
        self, features: np.ndarray, weights: np.ndarray, bands: int
    ) -> np.ndarray:
        """Return one LSH key per signature band, salted by sample index so that different bands do not collide."""
        salted_hashes = mix_hash64(
            mix_hash64(self.signature(features, weights))
            + self._samples.astype(np.uint64)
        )
        return salted_hashes.reshape(bands, -1).sum(axis=1).view(np.int64)


def find_spanning_edges(
    features: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    split: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges connecting sets whose weighted Jaccard similarity is at least ``threshold``.

    Sets before index ``split`` are compared with the remaining sets, or with each other if none remain. Sets with equal
    ``labels`` are already in the same connected component and are not compared.
    """
    unique_features, feature_ids = np.unique(features, return_inverse=True)
    sizes = np.diff(offsets)
    weight_sums = np.add.reduceat(weights, offsets[:-1])
    labels = labels.copy()
    dense_weights = np.zeros(len(unique_features))
    for src in range(split):
        start = split if split < len(labels) else src + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[src])
        src_slice = slice(offsets[src], offsets[src + 1])
        dst_indices = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[feature_ids[src_slice]] = weights[src_slice]
        min_weights = np.minimum(
            dense_weights[feature_ids[dst_indices]], weights[dst_indices]
        )
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[candidates])[:-1]
        )
        dense_weights[feature_ids[src_slice]] = 0
        for dst in candidates[
            intersection
            >= threshold * (weight_sums[src] + weight_sums[candidates] - intersection)
        ]:
            if labels[dst] != labels[src]:
                labels[labels == labels[dst]] = labels[src]
                yield src, dst
