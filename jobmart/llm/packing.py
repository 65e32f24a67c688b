"""Patched frame-of-reference packing of whole numbers below 2**32.

A stream is cut into blocks of 1024.  A block stores its minimum, how far each
number lies above it in as many bits as 90% of them need, and the others whole in
a list of exceptions.  Layout, little-endian: minimum (u4), width (u1), count of
exceptions (u2), packed bits (128 * width bytes), exception places (u2 each),
exception distances (u4 each).
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
WORD_BITS = 64
_head = struct.Struct("<IBH")
_percentile = BLOCK * 9 // 10


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 1024 numbers below 2**width as rows of bytes."""
    lanes = np.ascontiguousarray(values.reshape(-1, WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for k, lane in enumerate(lanes):
        word, shift = divmod(k * width, WORD_BITS)
        words[word : word + 1] |= lane << np.uint64(shift)
        if shift + width > WORD_BITS:
            words[word + 1] |= lane >> np.uint64(WORD_BITS - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), -1).view(np.uint8)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view(np.uint64).reshape(-1, width).T)
    lanes, mask = np.zeros((WORD_BITS, words.shape[1]), np.uint64), np.uint64((1 << width) - 1)
    for k in range(WORD_BITS):
        word, shift = divmod(k * width, WORD_BITS)
        lanes[k] = words[word] >> np.uint64(shift)
        if shift + width > WORD_BITS:
            lanes[k] |= words[word + 1] << np.uint64(WORD_BITS - shift)
    return (lanes & mask).T.reshape(len(packed), BLOCK)


def pack(numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed blocks, and where each starts."""
    if not len(numbers):
        return b"", np.zeros(0, np.int64)
    blocks = np.pad(numbers.astype(np.uint32), (0, -len(numbers) % BLOCK), mode="edge").reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    above = blocks - least[:, None]
    usual = np.partition(above, _percentile, axis=1)[:, _percentile]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.int64)
    limits = (np.uint64(1) << widths.astype(np.uint64))[:, None]
    patched = above >= limits
    low = np.where(patched, 0, above).astype(np.uint64)
    bits: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        for k, row in zip(chosen.tolist(), _pack_bits(low[chosen], width)):
            bits[k] = row.tobytes()
    counts = patched.sum(axis=1)
    places, ends = np.nonzero(patched)[1].astype("<u2"), np.cumsum(counts)
    outliers = above[patched].astype("<u4")
    parts = [
        _head.pack(low_value, width, count) + packed + places[end - count : end].tobytes() + outliers[end - count : end].tobytes()
        for low_value, width, count, end, packed in zip(least.tolist(), widths.tolist(), counts.tolist(), ends.tolist(), bits)
    ]
    return b"".join(parts), np.cumsum([0, *map(len, parts[:-1])])


def unpack(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first `count` numbers of packed blocks that start at `starts`."""
    heads = [_head.unpack_from(data, start) for start in starts.tolist()]
    least, widths, exceptions = (np.array(x, np.int64) for x in zip(*heads)) if heads else (np.zeros(0, np.int64),) * 3
    blocks, raw = np.zeros((len(heads), BLOCK), np.uint64), np.frombuffer(data, np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        at = starts[chosen] + _head.size
        blocks[chosen] = _unpack_bits(np.stack([raw[a : a + BLOCK * width // 8] for a in at.tolist()]), width)
    for k in np.flatnonzero(exceptions).tolist():
        at, n = int(starts[k]) + _head.size + BLOCK * int(widths[k]) // 8, int(exceptions[k])
        blocks[k, np.frombuffer(data, "<u2", n, at)] = np.frombuffer(data, "<u4", n, at + 2 * n)
    return (blocks + least[:, None].astype(np.uint64)).astype(np.uint32).ravel()[:count]
