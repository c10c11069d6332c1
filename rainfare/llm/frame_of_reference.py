"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers (Zukowski et al., 2006).

A block stores `BLOCK_VALUES` values as offsets from their minimum. It is laid out as:

- a header: the minimum, the bit width, the exception count, and the number of bytes per exception;
- the low `width` bits of every offset, bit-packed starting from the least significant bit;
- the positions of the exceptions (offsets that need more than `width` bits), one byte each;
- the remaining high bits of each exception.

The bit width is the smallest that fits a given percentile of the offsets. All fields are little-endian.
"""

import math

import numpy as np

BLOCK_VALUES = 128
WIDTH_PERCENTILE = 90.0

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_WORD_BITS = 32
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode_blocks(
    values: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the bytes and each block's size. The last block is padded with the last value."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, not {percentile}"
        )
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), mode="edge"
    ).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    offsets = blocks - headers["minimum"][:, None]
    percentile_index = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    headers["width"] = _bit_lengths(
        np.partition(offsets, percentile_index, axis=1)[:, percentile_index]
    )
    high_bits = offsets >> headers["width"][:, None]
    block_ids, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_VALUES)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    table = _BlockTable(headers)
    table.headers[:] = headers.view(np.uint8).reshape(table.headers.shape)
    for width, rows in _group_by_width(headers):
        table.packed[rows, : _BYTES_PER_BIT * width] = _pack(offsets[rows], width)
    slots = table.exception_slots()
    table.positions[slots] = positions
    table.highs[slots] = high_bits[block_ids, positions].view(np.uint8).reshape(-1, 4)
    return table.cells[table.used], table.sizes


def decode_blocks(encoded: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode all blocks in `encoded`, given the byte offset of each. The result includes padding values."""
    headers = (
        encoded[block_starts[:, None] + np.arange(_HEADER.itemsize)]
        .ravel()
        .view(_HEADER)
    )
    table = _BlockTable(headers)
    table.cells[table.used] = encoded
    offsets = np.zeros((len(headers), BLOCK_VALUES), "<u4")
    for width, rows in _group_by_width(headers):
        offsets[rows] = _unpack(table.packed[rows, : _BYTES_PER_BIT * width], width)
    slots = block_ids, _ = table.exception_slots()
    offsets[block_ids, table.positions[slots]] |= (
        table.highs[slots].ravel().view("<u4") << headers["width"][block_ids]
    )
    return (offsets + headers["minimum"][:, None]).ravel()


class _BlockTable:
    """A byte matrix with one block per row and each section padded to a common width. `used` masks out the padding."""

    def __init__(self, headers: np.ndarray):
        width, n_exceptions, high_bytes = (
            headers[name].astype(np.int16)[:, None] for name in _HEADER.names[1:]
        )
        n_blocks = len(headers)
        n_slots = int(n_exceptions.max(initial=0))
        self._filled_slots = np.arange(n_slots) < n_exceptions
        section_masks = [
            np.ones((n_blocks, _HEADER.itemsize), bool),
            np.arange(_BYTES_PER_BIT * width.max(initial=0), dtype=np.int16)
            < _BYTES_PER_BIT * width,
            self._filled_slots,
            self._filled_slots.repeat(4, axis=1)
            & (np.arange(4 * n_slots, dtype=np.int16) % 4 < high_bytes),
        ]
        self.used = np.hstack(section_masks)
        self.sizes = (
            _HEADER.itemsize + _BYTES_PER_BIT * width + n_exceptions * (1 + high_bytes)
        ).ravel()
        self.cells = np.zeros(self.used.shape, np.uint8)
        boundaries = np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
        self.headers, self.packed, self.positions, high_bits = np.split(
            self.cells, boundaries, axis=1
        )
        self.highs = high_bits.reshape(n_blocks, n_slots, 4, copy=False)

    def exception_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and slot index of every exception, in order."""
        return np.nonzero(self._filled_slots)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _group_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = headers["width"]
    return [
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths).tolist()
        if width
    ]


def _pack(offsets: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the offsets' low bits. Every 32 values fill `width` words, so one loop over 32 lanes packs them all."""
    lanes = np.ascontiguousarray(offsets.reshape(-1, _WORD_BITS).T) & np.uint32(
        (1 << width) - 1
    )
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, _WORD_BITS)
        words[word] |= values << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= values >> (_WORD_BITS - shift)
    return words.T.ravel().view(np.uint8).reshape(len(offsets), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.ravel().view("<u4").reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), "<u4")
    for lane in range(_WORD_BITS):
        word, shift = divmod(lane * width, _WORD_BITS)
        lanes[lane] = words[word] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane] |= words[word + 1] << (_WORD_BITS - shift)
    return (lanes & np.uint32((1 << width) - 1)).T.reshape(-1, BLOCK_VALUES)
