"""An adaptive context-mixing range coder for one block of token ids.

Range coding is sequential, so each block is split into lanes of consecutive symbols. Each lane has its own coder,
and all lanes advance in lockstep as one vectorized operation. They share a model that is reset for each block and
updated after every step. All arithmetic is exact, so the decoder reproduces the encoder's model exactly.
"""

import numpy as np

from quarterbook.llm.arrays import take_unchecked, lengths_to_offsets, concat_ranges

LANE_LENGTH = 512

_WORD_BITS = 32
_WEIGHT_BITS = 10
_STEPS_PER_UPDATE = 32
_ORDER_2_SLOTS = 1 << 17
_CONTEXT_MULTIPLIER = 40503


class ContextMixer:
    """Models each lane's next-symbol probabilities as a weighted sum of three predictions.

    Order 0 uses the frequencies of all symbols seen so far. Orders 1 and 2 each predict, with a confidence, the
    symbol that recently followed the lane's last one or two symbols. Their weights are their historical hit rates
    in the same state (both confidences and whether the predictions agree). Frequencies and weights are recomputed
    every few steps, and more often at the start.
    """

    def __init__(self, alphabet_size: int, steps: int, lanes: int):
        self._frequency_bits = min(
            max(alphabet_size.bit_length() + 4, 12), _WORD_BITS - _WEIGHT_BITS - 1
        )
        if alphabet_size > 1 << self._frequency_bits:
            raise ValueError(f"A block cannot hold {alphabet_size} distinct ids.")
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self.symbols = np.zeros((steps, lanes), np.int32)
        self._outcomes = np.zeros((steps, lanes), np.uint8)
        self._symbol_counts = np.zeros(alphabet_size, np.int64)
        self._outcome_counts = np.zeros(128, np.int64)
        # Each slot packs symbol * 4 + confidence. The order-1 slots are stored after the order-2 slots.
        self._slots = np.zeros(_ORDER_2_SLOTS + alphabet_size, np.int32)
        self._contexts = np.repeat([[_ORDER_2_SLOTS], [0]], lanes, axis=1)
        self._step = self._renewed_at = 0
        self._renew()
        self._predict()

    def intervals(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval within ``[0, 2 ** total_bits)``."""
        mass_below = self._masses * (self._predicted < symbols)
        mass_at = self._masses * (self._predicted == symbols)
        indices = symbols.astype(np.intp)
        starts = (
            self._weight * take_unchecked(self._starts, indices)
            + mass_below[0]
            + mass_below[1]
        )
        widths = (
            self._weight * take_unchecked(self._frequencies, indices)
            + mass_at[0]
            + mass_at[1]
        )
        return starts.astype(np.uint64), widths.astype(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Find the symbol for each point: subtract the order-1 and order-2 masses, then use the order-0 table."""
        order1, order2 = self._predicted
        mass_starts = self._weight * take_unchecked(self._starts, self._predicted)
        mass_starts[0] += self._masses[1] * (order2 < order1)
        mass_starts[1] += self._masses[0] * (order1 <= order2)
        mass_below = np.minimum(np.maximum(points - mass_starts, 0), self._masses)
        return take_unchecked(
            self._symbol_at,
            ((points - mass_below[0] - mass_below[1]) / self._weight).astype(np.intp),
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with this step's symbols and predict the next ones."""
        hits = (self._predicted == symbols).view(np.uint8)
        self.symbols[self._step] = symbols
        self._outcomes[self._step] = self._state * 4 + hits[0] + hits[1] * 2
        # A hit increments the confidence, saturating at 3. A miss decrements it, or replaces the prediction at 0.
        is_confident = (self._confidence > 0).view(np.uint8)
        confidence = (
            self._confidence + (hits & (self._confidence < 3)) - (is_confident & ~hits)
        )
        predictions = symbols + (self._predicted - symbols) * is_confident
        self._slots[self._contexts.ravel()] = (predictions * 4 + confidence).ravel()
        self._contexts[1] = (self._contexts[0] * _CONTEXT_MULTIPLIER + symbols) & (
            _ORDER_2_SLOTS - 1
        )
        self._contexts[0] = symbols + _ORDER_2_SLOTS
        self._step += 1
        if self._step >= min(
            2 * self._renewed_at, self._renewed_at + _STEPS_PER_UPDATE
        ):
            self._renew()
        self._predict()

    def _predict(self) -> None:
        slots = take_unchecked(self._slots, self._contexts)
        self._predicted, self._confidence = slots >> 2, slots.astype(np.uint8) & 3
        self._state = (
            self._confidence[0] * 8
            + self._confidence[1] * 2
            + (self._predicted[0] == self._predicted[1])
        )
        self._masses = self._masses_by_state.take(self._state, axis=1, mode="wrap")
        self._weight = (1 << _WEIGHT_BITS) - (
            (self._masses[0] + self._masses[1]) >> self._frequency_bits
        )

    def _renew(self) -> None:
        new_steps, self._renewed_at = slice(self._renewed_at, self._step), self._step
        size = len(self._symbol_counts)
        self._symbol_counts += np.bincount(
            self.symbols[new_steps].ravel(), minlength=size
        )
        self._outcome_counts += np.bincount(
            self._outcomes[new_steps].ravel(), minlength=128
        )

        counts = self._symbol_counts * 4 + 1
        self._frequencies = (
            1 + counts * ((1 << self._frequency_bits) - size) // counts.sum()
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_at = np.repeat(np.arange(size, dtype=np.int32), self._frequencies)

        misses, order1_hits, order2_hits, joint_hits = self._outcome_counts.reshape(
            -1, 4
        ).T
        scores = np.array(
            [
                2 * misses + 8,
                2 * order1_hits + joint_hits + 1,
                2 * order2_hits + joint_hits + 1,
            ]
        )
        weights = scores[1:] * ((1 << _WEIGHT_BITS) - 1) // scores.sum(axis=0)
        self._masses_by_state = (weights << self._frequency_bits).astype(np.int32)


def lane_count(symbol_count: int) -> int:
    """Return the number of lanes used to encode a block of ``symbol_count`` symbols."""
    return max(-(-symbol_count // LANE_LENGTH), 1)


def encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols in ``[0, alphabet_size)``. Returns the concatenated 32-bit words and the word count per lane."""
    lanes = lane_count(len(symbols))
    steps = -(-len(symbols) // lanes)
    by_step = (
        np.pad(symbols.astype(np.int32), (0, lanes * steps - len(symbols)))
        .reshape(lanes, steps)
        .T.copy()
    )
    model = ContextMixer(alphabet_size, steps, lanes)
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
    words = np.zeros(lanes * (steps + 2), np.uint32)
    lane_starts = np.arange(lanes) * (steps + 2)
    next_word = lane_starts.copy()
    for step_symbols in by_step:
        starts, widths = model.intervals(step_symbols)
        scale = span >> model.total_bits
        new_low = low + scale * starts
        span = scale * widths
        # If the lower bound overflows, propagate the carry into the words already written.
        carry_at = next_word[np.flatnonzero(new_low < low)] - 1
        while len(carry_at):
            words[carry_at] += 1
            carry_at = carry_at[words[carry_at] == 0] - 1
        low = new_low
        renorm_lanes = np.flatnonzero(span < 1 << _WORD_BITS)
        words[next_word[renorm_lanes]] = low[renorm_lanes] >> _WORD_BITS
        next_word[renorm_lanes] += 1
        low[renorm_lanes] <<= _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
        model.learn(step_symbols)
    words[next_word], words[next_word + 1] = low >> _WORD_BITS, low
    word_counts = next_word + 2 - lane_starts
    return words[concat_ranges(lane_starts, word_counts)], word_counts


def decode(
    words: np.ndarray, word_counts: np.ndarray, symbol_count: int, alphabet_size: int
) -> np.ndarray:
    """Decode the output of ``encode`` back into the original symbols."""
    lanes = len(word_counts)
    steps = -(-symbol_count // lanes)
    model = ContextMixer(alphabet_size, steps, lanes)
    next_word = lengths_to_offsets(word_counts)[:-1] + 2
    code_offset = (
        words[next_word - 2].astype(np.uint64) << _WORD_BITS | words[next_word - 1]
    )
    span = np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
    for _ in range(steps):
        scale = span >> model.total_bits
        step_symbols = model.symbols_at((code_offset // scale).astype(np.int32))
        starts, widths = model.intervals(step_symbols)
        code_offset = code_offset - scale * starts
        span = scale * widths
        renorm_lanes = np.flatnonzero(span < 1 << _WORD_BITS)
        code_offset[renorm_lanes] = (
            code_offset[renorm_lanes] << _WORD_BITS | words[next_word[renorm_lanes]]
        )
        next_word[renorm_lanes] += 1
        span[renorm_lanes] <<= _WORD_BITS
        model.learn(step_symbols)
    return model.symbols.T.ravel()[:symbol_count]
