"""Entropy coding of token ids with a static asymmetric numeral system.

Frequencies are counted once and shared by all blocks. A block's ids are dealt in turn to many
lanes, each with a coder state of its own, so one NumPy operation codes an id in every lane. The
lanes write to one stream of 32-bit words. Checkpoints hold all states and the place in the
stream at regular steps: the parts between them decode side by side, or alone.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT_STEPS = 256
_LEAST = np.uint64(1 << 31)  # states stay from here up to 2^63
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
_DAMAGED = "a block of token ids is damaged"


class Frequencies:
    """How often each id occurs, scaled to sum up to a power of two.

    ``ids`` are distinct and ascending. Every id keeps a frequency of at least 1, so rare ones can
    be coded, too.
    """

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids = np.asarray(ids, dtype=np.uint32)
        counts = np.asarray(counts, dtype=np.float64)
        self.bits = max(12, 4 + math.ceil(math.log2(max(1, len(self.ids)))))
        total, scaled = 1 << self.bits, np.zeros(0, dtype=np.int64)
        if len(self.ids):
            scaled = 1 + np.floor((total - len(self.ids)) * (counts / counts.sum())).astype(np.int64)
            scaled[np.argmax(scaled)] += total - scaled.sum()
        self.size = scaled.astype(np.uint64)
        self.first = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.symbol_at = np.repeat(np.arange(len(self.ids), dtype=np.int32), scaled)

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        """Places of ``ids`` in the table."""
        found = np.searchsorted(self.ids, ids)
        if len(ids) and (not len(self.ids) or found.max() == len(self.ids) or (self.ids[found] != ids).any()):
            raise ValueError("an id has no frequency")
        return found


@dataclass(frozen=True)
class Block:
    """Coded ids. ``states`` (one row of lane states for each checkpoint) and ``places`` (the next
    word there) say how to go on from every ``CHECKPOINT_STEPS`` steps; ``checksum`` is the ids'
    CRC-32 as little-endian unsigned 32-bit numbers."""

    count: int
    words: np.ndarray
    states: np.ndarray
    places: np.ndarray
    checksum: int


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))


def encode(ids: np.ndarray, table: Frequencies) -> Block:
    """The block for ``ids``. Few ids get fewer lanes, so states don't outweigh them."""
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    symbols, bits = table.symbols(ids), np.uint64(table.bits)
    sizes, firsts = table.size[symbols], table.first[symbols]
    limits = sizes << np.uint64(63 - table.bits)
    state = np.full(lanes, _LEAST)
    words, written, states, places = [], 0, [], []
    for step in reversed(range(-(-len(ids) // lanes))):
        at = slice(step * lanes, (step + 1) * lanes)
        size, now = sizes[at], state[:len(sizes[at])]
        full = now >= limits[at]
        if full.any():
            words.append((now[full] & _LOW).astype("<u4"))
            written += len(words[-1])
            now = np.where(full, now >> _WORD, now)
        times = now // size
        state[:len(size)] = (times << bits) + (now - times * size) + firsts[at]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            places.append(written)
    return Block(len(ids), np.concatenate(words[::-1]) if words else np.empty(0, dtype="<u4"),
                 np.array(states[::-1], dtype="<u8").reshape(-1, lanes),
                 written - np.array(places[::-1], dtype=np.int64), checksum(ids))


def _advance(table: Frequencies, words: np.ndarray, states: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The next ``count`` ids from each checkpoint (rows of ``states``)."""
    parts, lanes = states.shape
    bits, low = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    states, places = states.astype(np.uint64), places.copy()
    out = np.empty((parts, count), dtype=np.uint32)
    for at in range(0, count, lanes):
        now = states[:, :min(lanes, count - at)]
        spot = now & low
        symbol = table.symbol_at[spot]
        out[:, at:at + lanes] = table.ids[symbol]
        now = table.size[symbol] * (now >> bits) + spot - table.first[symbol]
        short = now < _LEAST
        reads = short.sum(axis=1)
        if reads.any():
            # lanes of one part read neighbouring words, in the lanes' order
            places += reads
            if places.max() > len(words):
                raise ValueError(_DAMAGED)
            ends = np.cumsum(reads)
            now[short] = (now[short] << _WORD) | words[np.repeat(places - ends, reads) + np.arange(ends[-1])]
        states[:, :now.shape[1]] = now
    return out


def decode(block: Block, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The block's ids from number ``first`` up to ``last`` (exclusive; default: all).

    Only the parts between checkpoints that hold them are decoded. All ids together are compared
    with the checksum; a damaged block is an error.
    """
    last = block.count if last is None else min(last, block.count)
    if first >= last:
        return np.empty(0, dtype=np.uint32)
    part = block.states.shape[1] * CHECKPOINT_STEPS
    begin, end, whole = first // part, -(-last // part), last // part
    found = [_advance(table, block.words, block.states[begin:whole], block.places[begin:whole], part).reshape(-1)]
    if end > whole:
        found.append(_advance(table, block.words, block.states[whole:end], block.places[whole:end],
                              last - whole * part).reshape(-1))
    ids = np.concatenate(found)[first - begin * part:]
    if len(ids) == block.count and checksum(ids) != block.checksum:
        raise ValueError(_DAMAGED)
    return ids
