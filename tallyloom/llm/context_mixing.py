"""An adaptive context-mixing model over token ids that combines orders 0, 1 and 2, vectorized across lanes.

Order 0 is a frequency table. Orders 1 and 2 each store, per context, the dominant next token and a confidence counter.
A symbol's probability is its weighted order-0 probability plus the weight of each higher order that predicts it.
Weights are learned by online expectation-maximization, separately for each combination of confidence levels. All
arithmetic uses integers, so data encoded on one machine can be decoded on any other.
"""

import numpy as np

WEIGHT_BITS, ORDER_2_BITS = 8, 18
# Odd multipliers that hash two symbols into a slot of the order-2 table.
HASH_LAST, HASH_BEFORE = 0x2545F491, 0x9E3779B1
# Deltas for each confidence level (0 to 3) on a miss, then on a hit. A miss at 0 replaces the slot's symbol.
CONFIDENCE_STEPS = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)
MIXTURES = 32
UPDATE_INTERVAL = 8


class ContextMixingModel:
    """Call :meth:`predict`, then :meth:`symbols_at` or :meth:`interval`, then :meth:`update`, once per step."""

    def __init__(self, alphabet_size: int, num_lanes: int, decoding: bool):
        self._frequency_bits = max(12, alphabet_size.bit_length() + 3)
        self.bits = self._frequency_bits + WEIGHT_BITS
        self._alphabet = alphabet_size
        self._decoding = decoding
        self._steps = 0
        self._counts = np.ones(alphabet_size, np.int64)
        self._uncounted = []
        # Each slot packs (predicted symbol << 2) | confidence. Order-1 slots come first, then order-2 slots.
        self._slots = np.zeros(alphabet_size + (1 << ORDER_2_BITS), np.int32)
        self._places = np.repeat([[0], [alphabet_size]], num_lanes, axis=1)
        self._credit = np.repeat([[6 << 12], [1 << 12], [1 << 12]], MIXTURES, axis=1)
        self._recount()
        self._reweigh()

    def _recount(self) -> None:
        if self._uncounted:
            self._counts += 4 * np.bincount(
                np.concatenate(self._uncounted), minlength=self._alphabet
            )
            self._uncounted = []
        remaining_mass = (1 << self._frequency_bits) - self._alphabet
        cumulative_freq = np.cumsum(
            self._counts
        ) * remaining_mass // self._counts.sum() + np.arange(1, self._alphabet + 1)
        self._frequency = np.diff(cumulative_freq, prepend=0).astype(np.int32)
        self._below = (cumulative_freq - self._frequency).astype(np.int32)
        if self._decoding:
            self._symbol_at = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._frequency
            )

    def _reweigh(self) -> None:
        higher_order_weights = (
            self._credit[1:] * ((1 << WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        )
        order_0_weights = (1 << WEIGHT_BITS) - higher_order_weights.sum(axis=0)
        self._weights = np.vstack(
            [order_0_weights, higher_order_weights << self._frequency_bits]
        ).astype(np.int32)

    def predict(self) -> None:
        """Look up each lane's predictions and their weights."""
        self._slot = self._slots.take(self._places)
        self._guess, self._confidence = self._slot >> 2, self._slot & 3
        self._mixture = (
            self._confidence[0] * 8
            + self._confidence[1] * 2
            + (self._guess[0] == self._guess[1])
        )
        weights = self._weights.take(self._mixture, axis=1)
        self._base, self._bonus = weights[0], weights[1:]

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's coding interval within a range of ``2 ** bits``."""
        self._hit = self._guess == symbols
        self._shares = self._base * self._frequency.take(symbols), *(
            self._bonus * self._hit
        )
        preceding_mass = self._bonus * (self._guess < symbols)
        return self._base * self._below.take(symbols) + preceding_mass[
            0
        ] + preceding_mass[1], sum(self._shares[1:], self._shares[0])

    def symbols_at(self, cdf_values: np.ndarray) -> np.ndarray:
        """Find the symbol whose interval contains each value: subtract higher-order mass, then look up order 0."""
        starts = self._base * self._below.take(self._guess)
        order_2_is_lower = self._guess[1] < self._guess[0]
        starts[0] += self._bonus[1] * order_2_is_lower
        starts[1] += self._bonus[0] * ~order_2_is_lower
        preceding_mass = np.minimum(np.maximum(cdf_values - starts, 0), self._bonus)
        return self._symbol_at.take(
            (cdf_values - preceding_mass[0] - preceding_mass[1]) // self._base,
            mode="clip",
        )

    def update(self, symbols: np.ndarray) -> None:
        """Update the model with the symbols last passed to :meth:`interval` and advance each lane's context."""
        updated_slots = self._slot + CONFIDENCE_STEPS.take(
            self._confidence + (self._hit << np.int32(2))
        )
        # When multiple lanes share a slot, the last write wins.
        self._slots.put(
            self._places,
            np.where(self._hit | (self._confidence > 0), updated_slots, symbols << 2),
        )
        previous_hash = self._places[0] * HASH_BEFORE
        self._places[0] = symbols
        self._places[1] = (
            (previous_hash + self._places[0] * HASH_LAST) >> 14
            & (1 << ORDER_2_BITS) - 1
        ) + self._alphabet

        self._steps += 1
        self._uncounted.append(symbols)
        if self._steps.bit_count() == 1:
            self._recount()
        if self._steps % UPDATE_INTERVAL == 0:
            order_mass = np.array(self._shares, np.int64)
            responsibilities = [
                np.bincount(self._mixture, posterior, MIXTURES)
                for posterior in (order_mass << 12) // order_mass.sum(axis=0)
            ]
            self._credit += np.array(responsibilities, np.int64) - (self._credit >> 3)
            self._reweigh()
