"""Compress blocks of token ids with an adaptive, context-mixing range coder.

The model mixes three predictors: the frequencies of all ids seen so far (order 0), the id that usually
follows the previous id (order 1), and the id that usually follows the previous two (order 2). Mixing
weights are learned from each predictor's hit rate at the current confidence levels.

A block is split into lanes that are coded in lockstep. Each lane has its own range coder and all lanes
share one model, so each step is a few vectorised operations. The model is reset for each block and
uses only integer arithmetic, so any block can be decoded independently on any machine.

Layout (little-endian): ``TRC1``, the CRC-32 of the rest of the block, the number of ids (8 bytes), their
CRC-32 and the number of distinct ids; then, as 32-bit words, the distinct ids, lane lengths and lane data.
"""

import struct
import zlib

import numpy as np

_MAGIC = b"TRC1"
_HEADER = struct.Struct("<QII")
_IDS_PER_LANE = 512
_WEIGHT_BITS, _PAIR_BITS = 8, 17
_REFRESH_STEPS = 32
_WORD_MASK = (1 << 32) - 1

# Update to a prediction's saturating confidence counter (0 to 3), indexed by hit * 4 + confidence.
_CONFIDENCE_CHANGE = np.array([0, -1, -1, -1, 1, 1, 1, 0])


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode(ids: np.ndarray) -> bytes:
    """Encode one or more unsigned 32-bit ids as a block. The vocabulary size must not exceed four million."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    n_lanes, n_steps = _get_lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    (np.cumsum(is_used, dtype=np.int32) - 1).take(ids, out=symbols[: len(ids)])

    model = _Model(len(alphabet), n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, (1 << 64) - 1, np.uint64)
    words = np.zeros((n_steps + 2) * n_lanes, np.uint64)
    cursor = np.arange(n_lanes)
    has_carry = np.zeros(n_lanes, bool)
    for column in np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T):
        start, size = model.take(column.astype(np.int64))
        width >>= model.bits
        start *= width
        low += start
        has_carry |= low < start
        width *= size
        renorm_lanes = np.flatnonzero(width <= _WORD_MASK)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words[positions] = (
            renorm_low >> 32 | has_carry[renorm_lanes].astype(np.uint64) << 32
        )
        cursor[renorm_lanes], low[renorm_lanes], has_carry[renorm_lanes] = (
            positions + n_lanes,
            renorm_low << 32,
            False,
        )
        width[renorm_lanes] <<= 32
    words[cursor], words[cursor + n_lanes] = (
        low >> 32 | has_carry.astype(np.uint64) << 32,
        low & _WORD_MASK,
    )

    lengths = cursor // n_lanes + 2
    stream = words.reshape(-1, n_lanes)[: lengths.max()].T[
        np.arange(lengths.max()) < lengths[:, None]
    ]
    while (carries := stream[1:] >> 32).any():
        stream &= _WORD_MASK
        stream[:-1] += carries
    header = _HEADER.pack(
        len(ids), zlib.crc32(ids.astype("<u4", copy=False)), len(alphabet)
    )
    body = b"".join(
        [header, *(part.astype("<u4") for part in (alphabet, lengths, stream))]
    )
    return _build_checksum_prefix(body) + body


def decode(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises :class:`CorruptBlockError` if the block or the decoded ids fail their checksum."""
    body = memoryview(block)[8:]
    if block[:8] != _build_checksum_prefix(body):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    n_ids, checksum, alphabet_size = _HEADER.unpack_from(body)
    n_lanes, n_steps = _get_lane_shape(n_ids)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size)
    alphabet, lengths, stream = np.split(
        words, [alphabet_size, alphabet_size + n_lanes]
    )

    model = _Model(alphabet_size, n_lanes)
    cursor = np.cumsum(lengths, dtype=np.int64) - lengths + 2
    offset = stream[cursor - 2].astype(np.uint64) << 32 | stream[cursor - 1]
    width = np.full(n_lanes, (1 << 64) - 1, np.uint64)
    columns = np.empty((n_steps, n_lanes), "<u4")
    for column in columns:
        width >>= model.bits
        symbols = model.symbols_at((offset // width).view(np.int64))
        column[:] = alphabet.take(symbols)
        start, size = model.take(symbols)
        offset -= start * width
        width *= size
        renorm_lanes = np.flatnonzero(width <= _WORD_MASK)
        positions = cursor[renorm_lanes]
        offset[renorm_lanes], cursor[renorm_lanes] = (
            offset[renorm_lanes] << 32 | stream[positions],
            positions + 1,
        )
        width[renorm_lanes] <<= 32
    ids = columns.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _build_checksum_prefix(body: bytes | memoryview) -> bytes:
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little")


class _Model:
    """Adaptive probability model that divides a total frequency of ``2 ** bits`` among each lane's possible next symbols.

    A symbol's frequency is its order-0 frequency times the order-0 weight, plus a bonus from each higher
    order that predicts it. In two-row arrays, the rows correspond to orders 1 and 2.
    """

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._frequency_bits = max(16, alphabet_size.bit_length() + 2)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        if self.bits > 32:
            raise ValueError("too many different ids for one block")
        self._counts = np.ones(alphabet_size, np.int64)
        # Outcome counts, indexed by (order-1 hit, order-1 confidence, order-2 hit, order-2 confidence).
        self._outcomes = np.ones((2, 4, 2, 4), np.int64)
        # Maps each context to prediction * 4 + confidence. Order-1 contexts come first, then hashed order-2 contexts.
        self._table = np.zeros(alphabet_size + (1 << _PAIR_BITS), np.int64)
        self._contexts = np.repeat([[0], [alphabet_size]], n_lanes, axis=1)
        self._recent_symbols: list[np.ndarray] = []
        self._recent_outcomes: list[np.ndarray] = []
        self._steps = 0
        self._reweigh()
        self._predict()

    def take(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's symbol, then update the model and advance one step."""
        hits = self._guesses == symbols
        preceding_bonuses = self._bonuses * (self._guesses < symbols)
        hit_bonuses = self._bonuses * hits
        start = (
            self._weight * self._below.take(symbols)
            + preceding_bonuses[0]
            + preceding_bonuses[1]
        )
        size = (
            self._weight * self._frequencies.take(symbols)
            + hit_bonuses[0]
            + hit_bonuses[1]
        )
        self._learn(symbols, hits)
        self._predict()
        return start.view(np.uint64), size.view(np.uint64)

    def symbols_at(self, cumulative_frequencies: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's cumulative frequency.

        Subtracting the preceding bonuses reduces this to an order-0 table lookup.
        """
        is_in_order = self._guesses[0] <= self._guesses[1]
        bonus_offsets = cumulative_frequencies - self._weight * self._below.take(
            self._guesses
        )
        bonus_offsets[0] -= self._bonuses[1] * ~is_in_order
        bonus_offsets[1] -= self._bonuses[0] * is_in_order
        preceding_bonuses = np.minimum(np.maximum(bonus_offsets, 0), self._bonuses)
        return self._symbol_at.take(
            (cumulative_frequencies - preceding_bonuses[0] - preceding_bonuses[1])
            // self._weight
        )

    def _predict(self) -> None:
        self._entries = self._table.take(self._contexts)
        self._guesses, self._confidences = self._entries >> 2, self._entries & 3
        state = self._confidences[0] << 2 | self._confidences[1]
        self._weight, self._bonuses = self._weights.take(state), self._bonus_table.take(
            state, axis=1
        )

    def _learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        outcomes = hits * 4 + self._confidences
        new_entries = symbols << 2
        retained_deltas = (self._entries - new_entries) * (self._confidences > 0)
        self._table[self._contexts.ravel()] = (
            retained_deltas + new_entries + _CONFIDENCE_CHANGE.take(outcomes)
        ).ravel()
        self._contexts[1] = (
            self._contexts[0] * 40503 + symbols & (1 << _PAIR_BITS) - 1
        ) + len(self._counts)
        self._contexts[0] = symbols
        self._recent_symbols.append(symbols)
        self._recent_outcomes.append(outcomes[0] << 3 | outcomes[1])
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_STEPS == 0:
            for totals, recent in (
                (self._counts, self._recent_symbols),
                (self._outcomes, self._recent_outcomes),
            ):
                totals += np.bincount(
                    np.concatenate(recent), minlength=totals.size
                ).reshape(totals.shape)
                recent.clear()
            self._reweigh()

    def _reweigh(self) -> None:
        frequency_budget = (1 << self._frequency_bits) - len(self._counts)
        self._frequencies = 1 + self._counts * frequency_budget // self._counts.sum()
        self._below = np.cumsum(self._frequencies) - self._frequencies
        self._symbol_at = np.repeat(np.arange(len(self._counts)), self._frequencies)
        # When both orders predict correctly, attribute the hit to order 2.
        hit_counts = np.stack(
            [self._outcomes[1, :, 0], self._outcomes[:, :, 1].sum(axis=0)]
        )
        mixing_weights = (
            hit_counts * ((1 << _WEIGHT_BITS) - 1) // self._outcomes.sum(axis=(0, 2))
        ).reshape(2, -1)
        self._weights, self._bonus_table = (1 << _WEIGHT_BITS) - mixing_weights.sum(
            axis=0
        ), mixing_weights << self._frequency_bits
