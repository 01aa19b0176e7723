"""Hashes of words and word sequences, computed for many texts at once.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return. Those six bytes never occur inside a
multi-byte character, so the functions work on the UTF-8 bytes of an Arrow
string column without making Python strings. Sums of ``value * base ** position``
modulo 2**64 give the hash of any stretch from two prefix sums, because an odd
base has an inverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` for i below ``length``, kept for the next call."""
    if len(_powers["up"]) < length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(length + length // 4, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:length], _powers["down"][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch ``values[start:end]``; equal stretches have equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some consecutive texts of a batch.

    ``first`` is the batch row of the first text. ``data`` holds the bytes of
    all texts; word i is ``data[starts[i]:ends[i]]`` with hash ``hashes[i]``,
    and text t has the words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words inside one text, their first word, and bounds by text."""
        counts = np.diff(self.bounds)
        kept = np.maximum(counts - width + 1, 0)
        bounds = np.concatenate(([0], np.cumsum(kept)))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], kept)
        return sequence_hashes(self.hashes, at, at + width), at, bounds


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def batch_words(column: pa.Array, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words of a string column in chunks of about ``chunk_bytes``; a longer text is a chunk of its own.

    ``lower`` folds A-Z to a-z in the hashes. Null and empty texts have no words.
    """
    data, offsets = text_buffers(column)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        text, local = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        solid = np.zeros(len(text) + 2, bool)
        np.logical_not(SPACES[text], out=solid[1:-1])
        inside = solid[1:] & solid[:-1]  # between two bytes of one word
        inside[local] = False
        starts = np.flatnonzero(solid[1:-1] & ~inside[:-1])
        ends = np.flatnonzero(solid[1:-1] & ~inside[1:]) + 1
        yield Words(row, text, starts, ends, sequence_hashes(values[text], starts, ends),
                    np.searchsorted(starts, local))
        row = stop


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A string column of the stretches ``data[start:end]``, which may overlap."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())


def single_spaced(column: pa.Array) -> pa.Array:
    """Each text's words joined by one space; null texts become empty."""
    parts = [pa.array([], pa.string())]
    for words in batch_words(column):
        data = np.append(words.data, np.uint8(32))
        last = np.zeros(len(words.starts), bool)
        last[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
        keep = np.zeros(len(data) + 1, np.int8)
        keep[words.starts] += 1
        keep[words.ends] -= 1
        keep = np.cumsum(keep[:-1]).astype(bool)
        # A word's last byte is followed by a space in its place, or by the next text's word.
        lengths = words.ends - words.starts + ~last
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        out = np.full(offsets[-1], 32, np.uint8)
        solid = np.ones(offsets[-1], bool)
        solid[offsets[1:][~last] - 1] = False
        out[solid] = data[keep]
        parts.append(pa.LargeStringArray.from_buffers(
            len(words.bounds) - 1, pa.py_buffer(offsets[words.bounds].astype(np.int64)), pa.py_buffer(out)).cast(pa.string()))
    return pa.concat_arrays(parts)
