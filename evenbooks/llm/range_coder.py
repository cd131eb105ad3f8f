"""Compress blocks of token ids with an adaptive context-mixing range coder.

The probability of the next id is a weighted sum of three predictions, based on id frequencies
(order 0), the previous id (order 1), and the previous two ids (order 2). Counts, predictions and
weights are updated during coding and reset for every block.

Arithmetic coding is serial, so a block is split into lanes that run in lockstep, one per element of a
NumPy array, and update a shared model. Results do not depend on platform-specific rounding.

An encoded block contains a CRC-32 of the rest of the block; a header with the CRC-32 of the ids, the id
count and the directory size; the deflate-compressed directory, which holds each lane's digit count and
the delta-encoded distinct ids; and the lanes' 24-bit digits. All numbers are little-endian.
"""

import struct
import zlib

import numpy as np

from evenbooks.llm.arrays import lengths_to_offsets
from evenbooks.llm.tokens import TOKEN_ID_DTYPE

_HEADER_FORMAT = "<III"
_IDS_PER_LANE = 256
_DIGIT_BITS = 24
_PROBABILITY_BITS = 24
# The interval width stays between 2^28 and 2^52, so double-precision division is exact.
_NARROW_BITS = 28
_WIDE_BITS = _NARROW_BITS + _DIGIT_BITS
_ORDER_2_SLOTS = 1 << 16
_COUNT_SHARES = 1 << 17


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, which must be below 2^22."""
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros((n_lanes, n_steps), np.int32)
    symbols.ravel()[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)

    model = _Mixer(n_lanes, len(alphabet))
    digits = np.zeros((n_steps + 1) * n_lanes, np.int32)
    cursor = np.arange(n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _WIDE_BITS)
    for symbol in symbols.T:
        model.predict()
        start, size = model.learn(symbol.copy())
        width >>= _PROBABILITY_BITS
        low += width * start
        width *= size
        # Renormalize: once the interval is narrow, only a carry can still change its top digit.
        is_narrow = (width < 1 << _NARROW_BITS).astype(np.int64)
        digits[cursor] = (low >> _NARROW_BITS).astype(np.int32)
        cursor += is_narrow * n_lanes
        shift = is_narrow * _DIGIT_BITS
        low <<= shift
        low &= ((2 << _WIDE_BITS) - 1) >> is_narrow
        width <<= shift
    digits[cursor] = -(-low >> _NARROW_BITS)

    digits = digits.reshape(-1, n_lanes)
    counts = cursor // n_lanes + 1
    for position in range(counts.max() - 1, 0, -1):
        digits[position - 1] += digits[position] >> _DIGIT_BITS
    used_digits = digits[: counts.max()][
        np.arange(counts.max())[:, None] < counts
    ].astype("<u4")
    directory = zlib.compress(
        np.concatenate([counts, np.diff(alphabet, prepend=0)]).astype("<u4"), 1
    )
    header = struct.pack(
        _HEADER_FORMAT,
        zlib.crc32(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
        len(ids),
        len(directory),
    )
    body = (
        header
        + directory
        + used_digits.view(np.uint8).reshape(-1, 4).T[:3].copy().tobytes()
    )
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `ValueError` on a checksum mismatch."""
    body = block[4:]
    header_size = struct.calcsize(_HEADER_FORMAT)
    if len(body) < header_size or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise ValueError("a stored block does not match its checksum")
    checksum, length, directory_size = struct.unpack_from(_HEADER_FORMAT, body)
    n_lanes, n_steps = _lane_shape(length)
    directory = np.frombuffer(
        zlib.decompress(body[header_size : header_size + directory_size]), "<u4"
    )
    counts = directory[:n_lanes]
    alphabet = np.cumsum(directory[n_lanes:], dtype=TOKEN_ID_DTYPE)
    planes = (
        np.frombuffer(body, np.uint8, offset=header_size + directory_size)
        .reshape(3, -1)
        .astype(np.int32)
    )
    digits = np.zeros((counts.max() + 3, n_lanes), np.int32)
    digits[np.arange(len(digits))[:, None] < counts] = (
        planes[0] | planes[1] << 8 | planes[2] << 16
    )

    # The interval spans two digits plus a few extra bits, so later digits are read at that bit offset.
    extra_bits = _NARROW_BITS - _DIGIT_BITS
    next_digits = (
        digits[1:-1] << extra_bits | digits[2:] >> (_DIGIT_BITS - extra_bits)
    ).ravel()
    code = digits[0].astype(np.int64) << _NARROW_BITS | next_digits[:n_lanes]
    next_digits &= (1 << _DIGIT_BITS) - 1
    cursor = np.arange(n_lanes) + n_lanes
    width = np.full(n_lanes, 1 << _WIDE_BITS)

    model = _Mixer(n_lanes, len(alphabet))
    ids = np.empty((n_steps, n_lanes), TOKEN_ID_DTYPE)
    for step in range(n_steps):
        model.predict()
        width >>= _PROBABILITY_BITS
        symbol = model.symbol_at((code / width).astype(np.int32))
        ids[step] = alphabet.take(symbol)
        start, size = model.learn(symbol)
        code -= width * start
        width *= size
        is_narrow = (width < 1 << _NARROW_BITS).astype(np.int64)
        shift = is_narrow * _DIGIT_BITS
        code <<= shift
        code += next_digits.take(cursor) * is_narrow
        cursor += is_narrow * n_lanes
        width <<= shift
    ids = ids.T.ravel()[:length]
    if zlib.crc32(ids) != checksum:
        raise ValueError("the decoded ids of a block do not match their checksum")
    return ids


def _lane_shape(length: int) -> tuple[int, int]:
    n_lanes = -(-length // _IDS_PER_LANE)
    return n_lanes, -(-length // n_lanes)


class _Mixer:
    """Adaptive context-mixing model. Symbols are the ranks of a block's distinct ids."""

    def __init__(self, n_lanes: int, alphabet_size: int):
        self._step = 0
        self._counts = np.ones(alphabet_size, np.int64)
        # One entry per order-1 or order-2 context, packed as 4 * predicted symbol + confidence.
        self._entries = np.zeros(alphabet_size + _ORDER_2_SLOTS, np.int32)
        self._previous = np.zeros(n_lanes, np.int32)
        self._contexts = np.stack(
            [self._previous + _ORDER_2_SLOTS, self._previous], dtype=np.intp
        )
        # The two confidences, and whether the predictions agree, select one of 32 weight sets.
        self._credit = np.full((2, 32), 64.0)
        self._uses = np.full(32, 4)
        self._refresh()

    def predict(self) -> None:
        """Look up both context predictions, their probability masses, and the order-0 frequency weight."""
        self._entry = self._entries.take(self._contexts)
        self._guesses, self._confidence = (
            self._entry >> 2,
            self._entry.astype(np.int8) & 3,
        )
        agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._confidence[0] * 8 + self._confidence[1] * 2 + agree.view(np.int8)
        ).astype(np.intp)
        weights = self._weights.take(self._state, axis=1)
        self._masses, self._per_share = weights[:2], weights[2]

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative probability interval contains `target`."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._shares), dtype=np.int32), self._shares
            )
        offsets = target - self._below.take(self._guesses) * self._per_share
        swapped = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._masses[1] * swapped
        offsets[1] -= self._masses[0] * ~swapped
        mass_below = np.minimum(offsets * (offsets > 0), self._masses)
        return self._owners.take(
            ((target - mass_below[0] - mass_below[1]) / self._per_share).astype(np.intp)
        )

    def learn(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with `symbol`, and return the start and size of its interval before the update."""
        index = symbol.astype(np.intp)
        is_hit = self._guesses == symbol
        hit_mass = self._masses * is_hit
        mass_below = self._masses * (self._guesses < symbol)
        start = (
            self._below.take(index) * self._per_share + mass_below[0] + mass_below[1]
        )
        size = self._shares.take(index) * self._per_share + hit_mass[0] + hit_mass[1]

        # A wrong prediction loses confidence and is replaced at zero. On write conflicts, the last lane wins.
        is_miss = ~is_hit
        self._entry += (is_hit & (self._confidence < 3)).view(np.int8) - is_miss.view(
            np.int8
        )
        self._entry += (symbol * 4 + 1 - self._entry) * (
            is_miss & (self._confidence < 2)
        )
        self._entries[self._contexts.ravel()] = self._entry.ravel()
        self._contexts[0] = symbol + _ORDER_2_SLOTS
        self._contexts[1] = (self._previous * 40503 + symbol) & (_ORDER_2_SLOTS - 1)
        self._previous = symbol
        np.add.at(self._counts, index, 1)

        self._step += 1
        if self._step.bit_count() == 1 or self._step % 32 == 0:
            # Credit each prediction with its fraction of the symbol's probability, in units of 1/256.
            credit = [
                np.bincount(self._state, mass.astype(np.int64) * 256 // size, 32)
                for mass in hit_mass
            ]
            self._credit = self._credit // 2 + credit
            self._uses = self._uses // 2 + 1 + np.bincount(self._state, minlength=32)
            self._refresh()
        return start, size

    def _refresh(self) -> None:
        """Recompute the scaled frequencies and mixing weights, keeping every symbol's probability nonzero."""
        self._shares = (self._counts * _COUNT_SHARES // self._counts.sum() + 1).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._shares).astype(np.int32)
        self._owners = None
        total_mass = 1 << _PROBABILITY_BITS
        total_freq = int(self._below[-1])
        masses = (
            self._credit.astype(np.int64)
            * (total_mass - total_freq)
            // (256 * self._uses)
        )
        self._weights = np.vstack(
            [masses, (total_mass - masses.sum(axis=0)) // total_freq]
        ).astype(np.int32)
