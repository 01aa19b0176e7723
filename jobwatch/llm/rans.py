"""A static range coder (asymmetric numeral system) for arrays of token ids.

A block is coded by many interleaved states: id i belongs to lane i modulo the
number of lanes, so each step of the coder handles one id in every lane with
array operations. Blocks share a frequency table but are independent of each
other. Checkpoints inside a block hold the states and the position in the
payload, so a reader can start in the middle, and a checksum covers the ids.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 512
STEPS_PER_CHECKPOINT = 128

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


@dataclass
class FrequencyTable:
    """Shares of the ids that occur, as whole numbers that sum to 2**20."""

    ids: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> FrequencyTable:
        """Count every id; each that occurs gets a share of at least one."""
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        if len(ids) == 0:
            return cls(np.zeros(0, np.uint32), np.zeros(0, np.uint32))
        shares = np.maximum(1, counts[ids] * ((1 << SCALE_BITS) - len(ids)) // counts.sum())
        shares[shares.argmax()] += (1 << SCALE_BITS) - shares.sum()
        return cls(ids.astype(np.uint32), shares.astype(np.uint32))

    def to_bytes(self) -> bytes:
        return zlib.compress(np.diff(self.ids, prepend=np.uint32(0)).astype("<u4").tobytes()
                             + self.shares.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        both = np.frombuffer(zlib.decompress(data), "<u4")
        return cls(np.cumsum(both[:len(both) // 2], dtype=np.uint32), both[len(both) // 2:])

    def starts(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.shares)))[:-1].astype(np.uint64)


class Coder:
    """Encodes and decodes blocks with one frequency table."""

    def __init__(self, table: FrequencyTable) -> None:
        self.table = table
        self.shares, self.begins = table.shares.astype(np.uint64), table.starts()
        self.slots = np.repeat(np.arange(len(table.ids), dtype=np.uint32), table.shares)
        self.rank = np.zeros(int(table.ids[-1]) + 1 if len(table.ids) else 0, np.uint32)
        self.rank[table.ids] = np.arange(len(table.ids), dtype=np.uint32)

    def encode(self, tokens: np.ndarray) -> bytes:
        """One block: header, checkpoints, payload words. Every id must be in the table."""
        steps = -(-len(tokens) // LANES)
        ranks = np.zeros(steps * LANES, np.uint32)
        ranks[:len(tokens)] = self.rank[tokens]
        ranks = ranks.reshape(steps, LANES)
        states, words, marks = np.full(LANES, _LOW, np.uint64), [], []
        written = 0
        for step in range(steps - 1, -1, -1):
            share, begin = self.shares[ranks[step]], self.begins[ranks[step]]
            full = states >= share << np.uint64(63 - SCALE_BITS)
            if full.any():
                words.append(states[full].astype("<u4"))
                written += len(words[-1])
                states[full] >>= _WORD
            quotient, rest = np.divmod(states, share)
            states = (quotient << _SCALE) + rest + begin
            if step % STEPS_PER_CHECKPOINT == 0:
                marks.append((written, states.copy()))
        payload = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
        header = struct.pack("<QII", len(tokens), len(marks), zlib.crc32(tokens.astype("<u4").tobytes()))
        points = b"".join(struct.pack("<Q", written - at) + s.astype("<u8").tobytes() for at, s in marks[::-1])
        return header + points + payload.tobytes()

    def decode(self, block: bytes, first_checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The ids from one checkpoint on, ``checkpoints`` stretches of them or all; a whole block is verified."""
        total, marks, checksum = struct.unpack_from("<QII", block)
        size = 8 + 8 * LANES
        if total == 0 or first_checkpoint >= marks:
            return np.zeros(0, np.uint32)
        payload = np.frombuffer(block, "<u4", offset=16 + marks * size)
        at = 16 + first_checkpoint * size
        place = struct.unpack_from("<Q", block, at)[0]
        states = np.frombuffer(block, "<u8", LANES, at + 8).astype(np.uint64)
        first = first_checkpoint * STEPS_PER_CHECKPOINT
        steps = -(-total // LANES)
        last = steps if checkpoints is None else min(steps, first + checkpoints * STEPS_PER_CHECKPOINT)
        ranks = np.empty((last - first, LANES), np.uint32)
        for step in range(last - first):
            slot = states & _MASK
            rank = ranks[step] = self.slots[slot]
            states = self.shares[rank] * (states >> _SCALE) + slot - self.begins[rank]
            short = np.flatnonzero(states < _LOW)
            if len(short):
                states[short] = states[short] << _WORD | payload[place:place + len(short)]
                place += len(short)
        tokens = self.table.ids[ranks.reshape(-1)[:total - first * LANES]]
        if first == 0 and last == steps and zlib.crc32(tokens.astype("<u4").tobytes()) != checksum:
            raise ValueError("block checksum does not match its ids")
        return tokens
