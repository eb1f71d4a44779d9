"""Static range asymmetric numeral coding of token ids in interleaved lanes.

A block holds its ids in rows of ``lanes`` ids; every lane has a coder state
of its own, so numpy codes a whole row at once. All blocks of a file share
one frequency table. A block can be decoded on its own, and from each of its
checkpoints, which store the lane states and the place in the payload.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
LANES = 1024
BLOCK_ROWS = 512
CHECKPOINT_ROWS = 256
_HEAD = struct.Struct("<6I")


class BadBlock(ValueError):
    """A block whose bytes or ids don't match their checksums."""


@dataclass(frozen=True)
class FrequencyTable:
    """Share of each id in units of ``2**-SCALE_BITS``; ids that don't occur have none."""

    share: np.ndarray
    below: np.ndarray
    symbol: np.ndarray

    @classmethod
    def of(cls, share: np.ndarray) -> FrequencyTable:
        share = share.astype(np.uint64)
        below = np.cumsum(share) - share
        return cls(share, below, np.repeat(np.arange(share.size, dtype=np.uint32), share.astype(np.int64)))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """At least one unit for each id that occurs; what rounding leaves goes to the most frequent id."""
        used = counts > 0
        share = np.where(used, 1 + counts * ((1 << SCALE_BITS) - int(used.sum())) // max(int(counts.sum()), 1), 0)
        if used.any():
            share[int(np.argmax(counts))] += (1 << SCALE_BITS) - int(share.sum())
        return cls.of(share)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One block; all ids must have a share in the table."""
    lanes = int(min(LANES, max(1, -(-ids.size // CHECKPOINT_ROWS))))
    rows = -(-ids.size // lanes)
    state = np.full(lanes, LOW)
    chunks, marks = [], []
    shift, wide = np.uint64(63 - SCALE_BITS), np.uint64(32)
    share, below = table.share[ids], table.below[ids]
    for row in range(rows - 1, -1, -1):
        f, c = share[row * lanes:(row + 1) * lanes], below[row * lanes:(row + 1) * lanes]
        x = state[:f.size]
        full = x >= (f << shift)
        chunks.append(x[full].astype(np.uint32))
        x = np.where(full, x >> wide, x)
        turns = x // f
        state[:f.size] = (turns << np.uint64(SCALE_BITS)) + (x - turns * f) + c
        if row % CHECKPOINT_ROWS == 0:
            marks.append((row, state.copy()))
    chunks.reverse()
    words = np.concatenate(chunks) if chunks else np.zeros(0, np.uint32)
    place = np.concatenate([[0], np.cumsum([c.size for c in chunks])]).astype(np.uint32)
    points = b"".join(struct.pack("<I", place[row]) + saved.tobytes() for row, saved in reversed(marks))
    body = points + words.tobytes()
    return _HEAD.pack(ids.size, lanes, len(marks), len(body), zlib.crc32(body), zlib.crc32(ids.astype("<u4").tobytes())) + body


def decode_block(data: memoryview, table: FrequencyTable, checkpoint: int = 0) -> tuple[np.ndarray, int]:
    """Ids from a checkpoint of the block on, and the size of the block in bytes."""
    n, lanes, marks, size, body_sum, ids_sum = _HEAD.unpack_from(data)
    body = data[_HEAD.size:_HEAD.size + size]
    if len(body) != size or zlib.crc32(body) != body_sum:
        raise BadBlock("the payload of a block doesn't match its checksum")
    point = 4 + 8 * lanes
    words = np.frombuffer(body, np.uint32, offset=marks * point).astype(np.uint64)
    first = checkpoint * CHECKPOINT_ROWS * lanes
    out = np.empty(max(n - first, 0), np.uint32)
    if out.size:
        at = struct.unpack_from("<I", body, checkpoint * point)[0]
        state = np.frombuffer(body, np.uint64, lanes, checkpoint * point + 4).copy()
        mask, bits, wide = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32)
        for row in range(0, out.size, lanes):
            x = state[:min(lanes, out.size - row)]
            slot = x & mask
            found = table.symbol[slot]
            out[row:row + lanes] = found
            x = table.share[found] * (x >> bits) + slot - table.below[found]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << wide) | words[at:at + low.size]
            at += low.size
            state[:x.size] = x
    if not checkpoint and zlib.crc32(out.tobytes()) != ids_sum:
        raise BadBlock("the ids of a block don't match their checksum")
    return out, _HEAD.size + size
