"""An adaptive, context-mixing range coder for one block of token ids.

The next-token probability mixes three models: token frequencies (order 0), the likely successor of
the previous token (order 1), and the likely successor of the previous two tokens (order 2). Mixing
weights adapt to each predictor's hit rate at the same confidence levels.

A block is split into lanes that advance in lockstep and share one model, so each step takes a few
vectorised operations over thousands of ids. All arithmetic is exact, so the output is identical
across platforms.
"""

from __future__ import annotations

import numpy as np

from flatdock.llm.arrays import lengths_to_offsets

MAX_VOCAB_SIZE = 1 << 19

_IDS_PER_LANE = 512
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# Order 0 gets the remaining weight, so every id has a non-zero probability.
_MAX_PREDICTION_WEIGHT = (1 << _WEIGHT_BITS) - 1
_PAIR_SLOTS = 1 << 17
_MAX_CONFIDENCE = 3
_VOTE_BITS = 21
# Four confidence levels for each of the two predictions, and a flag for whether they agree.
_NUM_WEIGHT_CONTEXTS = 32

_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_FULL_RANGE = 1 << 62
_MIN_RANGE = _FULL_RANGE >> _DIGIT_BITS


def _less_than_mask(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return all bits set where ``left < right``, else 0. Bitmasks are faster than booleans."""
    return (left - right) >> 31


class _SuccessorTable:
    """Predicts the next id per context by streaming majority vote, with a confidence of 0 to 3.

    Each entry packs, from high bits to low: the step that wrote it, the id, and the confidence.
    """

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._votes = self._entries.take(contexts) & (1 << _VOTE_BITS) - 1
        self.guess = self._votes >> 2
        self.confidence = self._votes & _MAX_CONFIDENCE

    def learn(self, ids: np.ndarray, hit_mask: np.ndarray, step: int) -> None:
        votes = (
            self._votes
            + ~hit_mask
            - (hit_mask & _less_than_mask(self.confidence, _MAX_CONFIDENCE))
        )
        replace_mask = ~hit_mask & _less_than_mask(self.confidence, 1)
        votes ^= replace_mask & (votes ^ ids << 2)
        # Lanes may share a context. Taking the maximum makes the result independent of write order.
        np.maximum.at(self._entries, self._contexts, votes | step << _VOTE_BITS)


class _ProbabilityModel:
    """Maps each id to an interval sized by its order-0 frequency plus any prediction mass."""

    def __init__(self, vocabulary: int, n_lanes: int):
        self._counts = np.zeros(vocabulary, np.int64)
        self._outcomes = np.zeros(4 * _NUM_WEIGHT_CONTEXTS, np.int64)
        self._order1 = _SuccessorTable(vocabulary)
        self._order2 = _SuccessorTable(_PAIR_SLOTS)
        self._last = self._pair = np.zeros(n_lanes, np.int64)
        self._uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._rescale()

    def predict(self) -> None:
        if self._steps.bit_count() == 1:
            self._count()
            self._rescale()
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(self._pair)
        agree_mask = _less_than_mask(order1.guess ^ order2.guess, 1)
        self._situation = (order1.confidence << 3 | order2.confidence << 1) - agree_mask
        weights = self._weights.take(self._situation)
        weight1 = weights >> _WEIGHT_BITS
        weight2 = weights & _MAX_PREDICTION_WEIGHT
        self._scale = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._mass1, self._mass2 = (
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``targets``."""
        prediction1 = self._order1.guess
        prediction2 = self._order2.guess
        second_is_lower = _less_than_mask(prediction2, prediction1)
        start1 = self._scale * self._below.take(prediction1) + (
            self._mass2 & second_is_lower
        )
        start2 = self._scale * self._below.take(prediction2) + (
            self._mass1 & ~second_is_lower
        )
        # Subtracting the prediction mass below a target maps it into the order-0 table.
        mass_below = np.minimum(np.maximum(targets, start1) - start1, self._mass1)
        mass_below += np.minimum(np.maximum(targets, start2) - start2, self._mass2)
        if self._owners is None:
            ids = np.arange(
                len(self._shares), dtype=np.min_scalar_type(len(self._shares))
            )
            self._owners = ids.repeat(self._shares)
        # Double-precision division is exact for values this small, and faster than integer division.
        slots = ((targets - mass_below) / self._scale).astype(np.intp)
        return self._owners.take(slots, mode="clip")

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return their pre-update interval starts and sizes."""
        order1, order2 = self._order1, self._order2
        ids_int64 = ids.astype(np.int64)
        hit_mask1 = _less_than_mask(order1.guess ^ ids, 1)
        hit_mask2 = _less_than_mask(order2.guess ^ ids, 1)
        starts = self._scale * self._below.take(ids_int64)
        sizes = self._scale * self._shares.take(ids_int64)
        starts += self._mass1 & _less_than_mask(order1.guess, ids)
        starts += self._mass2 & _less_than_mask(order2.guess, ids)
        sizes += (self._mass1 & hit_mask1) + (self._mass2 & hit_mask2)
        self._steps += 1
        order1.learn(ids, hit_mask1, self._steps)
        order2.learn(ids, hit_mask2, self._steps)
        self._pair = ((self._last * 0x9E3779B1 >> 9) + ids_int64) & (_PAIR_SLOTS - 1)
        self._last = ids_int64
        self._uncounted.append((ids, 4 * self._situation - 2 * hit_mask2 - hit_mask1))
        return starts, sizes

    def _count(self) -> None:
        ids, outcomes = map(np.concatenate, zip(*self._uncounted))
        self._counts += np.bincount(ids, minlength=len(self._counts))
        self._outcomes += np.bincount(outcomes, minlength=len(self._outcomes))
        self._uncounted.clear()

    def _rescale(self) -> None:
        """Rebuild the frequency and weight tables. Called each time the step count doubles."""
        smoothed_counts = 64 * self._counts + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - len(smoothed_counts)
        self._shares = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._below = lengths_to_offsets(self._shares).astype(np.int32)
        self._owners = None
        neither, only1, only2, both = self._outcomes.reshape(_NUM_WEIGHT_CONTEXTS, 4).T
        trials = neither + only1 + only2 + both + 1
        weight1 = only1 * _MAX_PREDICTION_WEIGHT // trials
        weight2 = (only2 + both) * _MAX_PREDICTION_WEIGHT // trials
        self._weights = (weight1 << _WEIGHT_BITS | weight2).astype(np.int32)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode ``ids`` as a header of per-lane digit counts, followed by each lane's 32-bit digits."""
    if not len(ids):
        return b""
    if not 0 <= ids.min() <= ids.max() < vocabulary <= MAX_VOCAB_SIZE:
        raise ValueError(
            f"Token ids must be from 0 to {min(vocabulary, MAX_VOCAB_SIZE) - 1}"
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    id_matrix = np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids))).reshape(
        n_lanes, n_steps
    )
    model = _ProbabilityModel(vocabulary, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    # On renormalisation, a lane flushes the increase in its lower bound since the previous flush.
    lane_indices, increments = [], []
    for step_ids in np.ascontiguousarray(id_matrix.T):
        model.predict()
        starts, sizes = model.accept(step_ids)
        unit = width >> _TOTAL_BITS
        low += unit * starts
        width = unit * sizes
        (renorm_lanes,) = (width < _MIN_RANGE).nonzero()
        lane_indices.append(renorm_lanes)
        increments.append(low.take(renorm_lanes))
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _DIGIT_BITS
    return _pack_digits(
        np.concatenate([*lane_indices, np.arange(n_lanes)]),
        np.concatenate([*increments, low]),
    )


def _pack_digits(lane_indices: np.ndarray, increments: np.ndarray) -> bytes:
    """Sum and serialise each lane's two-digit increments, each offset one digit from the last."""
    order = lane_indices.astype(np.min_scalar_type(lane_indices[-1])).argsort(
        kind="stable"
    )
    lengths = np.bincount(lane_indices) + 1
    offsets = np.arange(len(order)) + lane_indices[order]
    increments = increments[order]
    digits = np.zeros(lengths.sum(), np.int64)
    digits[offsets] = increments >> _DIGIT_BITS
    digits[offsets + 1] += increments & _DIGIT_MASK
    while (carries := digits >> _DIGIT_BITS).any():
        digits &= _DIGIT_MASK
        digits[:-1] += carries[1:]
    return lengths.astype("<u2").tobytes() + digits.astype("<u4").tobytes()


def decode(encoded: bytes, n_tokens: int, vocabulary: int) -> np.ndarray:
    """Decode ``n_tokens`` token ids from the output of :func:`encode`."""
    if not n_tokens:
        return np.zeros(0, np.int32)
    n_lanes, n_steps = _lane_shape(n_tokens)
    digits = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.int64)
    cursor = lengths_to_offsets(np.frombuffer(encoded, "<u2", n_lanes))[:-1] + 1
    code = digits[cursor - 1] << _DIGIT_BITS | digits[cursor]
    width = np.full(n_lanes, _FULL_RANGE)
    model = _ProbabilityModel(vocabulary, n_lanes)
    id_matrix = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        model.predict()
        unit = width >> _TOTAL_BITS
        id_matrix[step] = model.find((code // unit).astype(np.int32))
        starts, sizes = model.accept(id_matrix[step])
        code -= unit * starts
        width = unit * sizes
        (renorm_lanes,) = (width < _MIN_RANGE).nonzero()
        cursor[renorm_lanes] = offsets = cursor.take(renorm_lanes) + 1
        code[renorm_lanes] = code.take(renorm_lanes) << _DIGIT_BITS | digits.take(
            offsets
        )
        width[renorm_lanes] <<= _DIGIT_BITS
    return id_matrix.T.ravel()[:n_tokens]


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // _IDS_PER_LANE)
    return n_lanes, -(-n_tokens // n_lanes)
