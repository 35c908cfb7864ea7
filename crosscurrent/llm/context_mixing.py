"""An adaptive mixture of order-0, order-1 and order-2 predictions of the next token id.

``P(id) = successor2(id) + w2 * (successor1(id) + w1 * frequency(id))``. Each order assigns
discounted probabilities to its context's most frequent successors, and the remaining mass backs off
to the next lower order. The model is fitted only on ids already coded, so a decoder stays in sync.

Probabilities are represented as integer intervals. Within an id's interval, the higher order's
contribution comes first, so a point is decoded by subtracting the contributions order by order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from crosscurrent.llm.batches import lengths_to_offsets, enumerate_runs

_FREQUENCY_BITS, _WEIGHT_BITS = 20, 5
_ORDER1_SLOTS, _ORDER2_SLOTS = 32, 4
_REFIT_AFTER_STEPS = (2, 12, 96)
_WEIGHT_ITERATIONS = 3
_NEVER = np.iinfo(np.int32).max

TOTAL_BITS = _FREQUENCY_BITS + 2 * _WEIGHT_BITS
MAX_ALPHABET = 1 << (_FREQUENCY_BITS - 1)

Intervals = tuple[np.ndarray, np.ndarray]


class _SuccessorTable:
    """Table for one model order, with a row of frequent successors per context, sorted by id.

    Slot 0 of a row covers the ids below its first successor, and row 0 covers unknown contexts.
    """

    def __init__(
        self,
        contexts: np.ndarray,
        ids: np.ndarray,
        n_contexts: int,
        n_slots: int,
        backoff_bits: int,
        backoff_model: Callable[[np.ndarray, np.ndarray], Intervals],
    ):
        pairs, counts = np.unique(
            contexts.astype(np.int64) << 32 | ids, return_counts=True
        )
        pairs = pairs[counts > 1]
        counts = counts[counts > 1]
        known_contexts, sizes = np.unique(pairs >> 32, return_counts=True)
        by_count_desc = np.lexsort((-counts, pairs >> 32))
        top_idx = np.sort(by_count_desc[enumerate_runs(sizes)[1] < n_slots - 1])
        context = pairs[top_idx] >> 32
        successor = pairs[top_idx] & _NEVER
        sizes = np.minimum(sizes, n_slots - 1)
        (row, position), row_starts = (
            enumerate_runs(sizes),
            lengths_to_offsets(sizes)[:-1],
        )
        backoff_start, backoff_width = backoff_model(context, successor)
        totals = np.bincount(contexts, minlength=1)[known_contexts]
        # Discount each count by one, then subtract the count expected from the weighted backoff.
        excess = discounted = counts[top_idx] - 1
        for _ in range(_WEIGHT_ITERATIONS):
            residual = totals - np.add.reduceat(excess, row_starts)
            excess = np.maximum(
                discounted - (residual[row] * backoff_width >> backoff_bits), 0
            )
        row_excess = np.add.reduceat(excess, row_starts)
        context_weights = (row_excess << _WEIGHT_BITS) // totals
        mass = (
            (context_weights[row] << backoff_bits)
            * excess
            // np.maximum(row_excess, 1)[row]
        )
        cumulative_mass = lengths_to_offsets(mass)
        mass_below = cumulative_mass[:-1] - cumulative_mass[row_starts][row]
        backoff_weights = (1 << _WEIGHT_BITS) - np.append(0, context_weights).astype(
            np.int32
        )

        def build_table(
            values: np.ndarray, first_value: int, fill_value: int
        ) -> np.ndarray:
            slots = np.full((len(known_contexts) + 1, n_slots), fill_value, np.int32)
            slots[:, 0], slots[row + 1, position + 1] = first_value, values
            return slots.reshape(-1)

        self.ids = build_table(successor, -1, _NEVER)
        self._starts = build_table(
            backoff_weights[row + 1] * backoff_start + mass_below, 0, _NEVER
        )
        self._below = build_table(mass_below, 0, 0)
        self._extra = build_table(mass, 0, 0)
        self._weights = backoff_weights.repeat(n_slots)
        self._strides = [n_slots >> shift for shift in range(1, n_slots.bit_length())]
        self._first_slot = np.zeros(n_contexts, np.intp)
        self._first_slot[known_contexts] = (
            np.arange(1, len(known_contexts) + 1) * n_slots
        )

    def slots_of_ids(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self._last_at_most(contexts, self.ids, ids)

    def trace(
        self, contexts: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot at or before each point, and a point for the same id one order lower."""
        slots = self._last_at_most(contexts, self._starts, points)
        offsets = np.minimum(points - self._starts.take(slots), self._extra.take(slots))
        return slots, (
            points - self._below.take(slots) - offsets
        ) // self._weights.take(slots)

    def mix(self, slots: np.ndarray, ids: np.ndarray, backoff: Intervals) -> Intervals:
        weights = self._weights.take(slots)
        mass = self._extra.take(slots)
        id_mass = mass * (self.ids.take(slots) == ids)
        return (
            weights * backoff[0] + self._below.take(slots) + mass - id_mass,
            weights * backoff[1] + id_mass,
        )

    def _last_at_most(self, contexts: np.ndarray, keys: np.ndarray, limits: np.ndarray):
        slots = self._first_slot.take(contexts)
        for stride in self._strides:
            slots += stride * (keys[stride:].take(slots) <= limits)
        return slots


class ContextMixer:
    """A model shared by ``n_lanes`` sequences coded in lockstep, one id per sequence per step."""

    def __init__(self, alphabet_size: int, n_lanes: int, n_steps: int):
        self._alphabet, self._step = alphabet_size, 0
        self._seen = np.zeros((n_steps + 1, n_lanes), np.int32)
        self.history = self._seen[1:]
        self._learn()

    def encode(self, ids: np.ndarray) -> Intervals:
        """Record the next ids; return interval starts and widths scaled to ``2 ** TOTAL_BITS``."""
        order1_slots = self._order1.slots_of_ids(self._seen[self._step], ids)
        return self._advance(
            ids, order1_slots, self._order2.slots_of_ids(self._pairs, ids)
        )

    def decode(self, points: np.ndarray) -> Intervals:
        """Add the ids whose intervals contain ``points`` to the history; return those intervals."""
        order2_slots, points = self._order2.trace(self._pairs, points)
        order1_slots, points = self._order1.trace(self._seen[self._step], points)
        if self._ids_by_point is None:
            self._ids_by_point = np.arange(self._alphabet, dtype=np.int32).repeat(
                self._widths
            )
        return self._advance(
            self._ids_by_point.take(points, mode="clip"), order1_slots, order2_slots
        )

    def _advance(
        self, ids: np.ndarray, order1_slots: np.ndarray, order2_slots: np.ndarray
    ) -> Intervals:
        intervals = self._order2.mix(
            order2_slots, ids, self._order1.mix(order1_slots, ids, self._order0(ids))
        )
        self._pairs = self._pair_contexts(order1_slots, ids)
        self.history[self._step] = ids
        self._step += 1
        if self._step in _REFIT_AFTER_STEPS:
            self._learn()
        return intervals

    def _order0(self, ids: np.ndarray) -> Intervals:
        return self._starts.take(ids), self._widths.take(ids)

    def _pair_contexts(self, slots: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each bigram's order-2 context id: its slot in the order-1 table, or 0 if absent."""
        return slots * (self._order1.ids.take(slots) == ids)

    def _learn(self) -> None:
        n_lanes = self._seen.shape[1]
        previous_ids = self._seen[: self._step].ravel()
        ids = self.history[: self._step].ravel()
        counts = 64 * np.bincount(ids, minlength=self._alphabet) + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - self._alphabet
        self._widths = (1 + counts * remaining_mass // counts.sum()).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._ids_by_point = None

        def predict_order0(_: np.ndarray, successors: np.ndarray) -> Intervals:
            return self._order0(successors)

        def predict_order1(pairs: np.ndarray, successors: np.ndarray) -> Intervals:
            slots = self._order1.slots_of_ids(self._order1.ids[pairs], successors)
            return self._order1.mix(slots, successors, self._order0(successors))

        self._order1 = _SuccessorTable(
            previous_ids,
            ids,
            self._alphabet,
            _ORDER1_SLOTS,
            _FREQUENCY_BITS,
            predict_order0,
        )
        pairs = self._pair_contexts(self._order1.slots_of_ids(previous_ids, ids), ids)
        pairs, self._pairs = np.split(np.pad(pairs, (n_lanes, 0)), [len(ids)])
        self._order2 = _SuccessorTable(
            pairs[pairs > 0],
            ids[pairs > 0],
            len(self._order1.ids),
            _ORDER2_SLOTS,
            _FREQUENCY_BITS + _WEIGHT_BITS,
            predict_order1,
        )
