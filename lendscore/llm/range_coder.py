"""A static range asymmetric numeral system over token ids, vectorised over interleaved lanes.

A frame holds one frequency table and the blocks coded with it.  Each block is
decoded on its own, and from any of its checkpoints: the lane states and the
place in the block's words, with a checksum of the ids up to the next one.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

MAGIC = b"RANS0001"
LANES = 2048
BLOCK = 1 << 20
CHECKPOINT_ROWS = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Symbols with frequencies that sum to 2**bits."""

    symbols: np.ndarray
    freqs: np.ndarray
    bits: int

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        symbols, counts = np.unique(ids, return_counts=True)
        bits = max(18, int(len(symbols)).bit_length() + 1)
        freqs = np.maximum(1, counts * (1 << bits) // max(1, counts.sum()))
        order = np.argsort(-freqs, kind="stable")
        excess = int(freqs.sum()) - (1 << bits)
        if excess > 0:
            spare = freqs[order] - 1
            freqs[order] -= np.clip(excess - (np.cumsum(spare) - spare), 0, spare)
        elif len(freqs):
            freqs[order[0]] -= excess
        return cls(symbols.astype("<u4"), freqs.astype("<u4"), bits)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.freqs, dtype=np.uint64) - self.freqs


def encode(ids: np.ndarray) -> bytes:
    """A frame that holds the ids."""
    table = Table.of(ids)
    packed = zlib.compress(table.symbols.tobytes() + table.freqs.tobytes(), 6)
    places = np.searchsorted(table.symbols, ids)
    freqs, starts = table.freqs.astype(np.uint64), table.starts
    blocks = [
        _encode_block(ids[at : at + BLOCK], places[at : at + BLOCK], freqs, starts, table.bits)
        for at in range(0, len(ids), BLOCK)
    ]
    head = struct.pack("<8sIIII", MAGIC, len(table.symbols), table.bits, len(packed), len(blocks))
    return b"".join([head, packed, np.array([len(b) for b in blocks], "<u8").tobytes(), *blocks])


def _encode_block(ids: np.ndarray, places: np.ndarray, freqs: np.ndarray, starts: np.ndarray, bits: int) -> bytes:
    lanes = min(LANES, max(1, len(ids) // 64))
    rows = -(-len(ids) // lanes)
    state = np.full(lanes, LOW, dtype=np.uint64)
    shift, top = np.uint64(bits), np.uint64(63 - bits)
    words: list[np.ndarray] = [np.empty(0, "<u4")] * rows
    checkpoints = []
    for row in range(rows - 1, -1, -1):
        at = places[row * lanes : (row + 1) * lanes]
        x, f = state[: len(at)], freqs[at]
        full = x >= (f << top)
        words[row] = x[full].astype("<u4")
        x[full] >>= WORD
        whole = x // f
        x[:] = (whole << shift) + (x - whole * f) + starts[at]
        if row % CHECKPOINT_ROWS == 0:
            checkpoints.append(state.copy())
    before = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    marks = range(0, rows, CHECKPOINT_ROWS)
    sums = [zlib.crc32(ids[r * lanes : (r + CHECKPOINT_ROWS) * lanes].astype("<u4").tobytes()) for r in marks]
    return b"".join([
        struct.pack("<IIII", len(ids), lanes, len(checkpoints), int(before[-1])),
        np.array([before[r] for r in marks], "<u4").tobytes(),
        np.array(sums, "<u4").tobytes(),
        np.concatenate(checkpoints[::-1]).astype("<u8").tobytes(),
        *(w.tobytes() for w in words),
    ])


class Frame:
    """Reads a frame; ``part(block, checkpoint)`` decodes one stretch without what comes before it."""

    def __init__(self, data: bytes):
        magic, symbols, self.bits, packed, blocks = struct.unpack_from("<8sIIII", data)
        if magic != MAGIC:
            raise ValueError("not a frame of coded token ids")
        at = struct.calcsize("<8sIIII")
        table = np.frombuffer(zlib.decompress(data[at : at + packed]), "<u4")
        self.symbols, freqs = table[:symbols], table[symbols:]
        self.freqs = freqs.astype(np.uint64)
        self.starts = np.cumsum(self.freqs, dtype=np.uint64) - self.freqs
        self.slots = np.repeat(np.arange(symbols, dtype=np.uint32), freqs)
        sizes = np.frombuffer(data, "<u8", blocks, at + packed)
        ends = np.cumsum(sizes, dtype=np.int64) + at + packed + 8 * blocks
        self.blocks = [memoryview(data)[int(e - s) : int(e)] for e, s in zip(ends, sizes.astype(np.int64), strict=True)]

    def checkpoints(self, block: int) -> int:
        return struct.unpack_from("<IIII", self.blocks[block])[2]

    def part(self, block: int, checkpoint: int) -> np.ndarray:
        data = self.blocks[block]
        n, lanes, marks, n_words = struct.unpack_from("<IIII", data)
        places, sums = np.frombuffer(data, "<u4", 2 * marks, 16).reshape(2, marks)
        states = 16 + 8 * marks
        x = np.frombuffer(data, "<u8", lanes, states + 8 * lanes * checkpoint).astype(np.uint64)
        words = np.frombuffer(data, "<u4", n_words, states + 8 * lanes * marks)
        first = checkpoint * CHECKPOINT_ROWS * lanes
        out = np.empty(min(n - first, CHECKPOINT_ROWS * lanes), np.uint32)
        shift, mask, at = np.uint64(self.bits), np.uint64((1 << self.bits) - 1), int(places[checkpoint])
        for row in range(0, len(out), lanes):
            live = x[: min(lanes, len(out) - row)]
            slot = live & mask
            place = self.slots[slot]
            out[row : row + len(live)] = place
            live[:] = self.freqs[place] * (live >> shift) + slot - self.starts[place]
            low = np.flatnonzero(live < LOW)
            live[low] = (live[low] << WORD) | words[at : at + len(low)]
            at += len(low)
        ids = self.symbols[out]
        if zlib.crc32(ids.tobytes()) != sums[checkpoint]:
            raise ValueError(f"checksum differs in block {block}, checkpoint {checkpoint}")
        return ids

    def ids(self) -> np.ndarray:
        parts = [self.part(b, c) for b in range(len(self.blocks)) for c in range(self.checkpoints(b))]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)
