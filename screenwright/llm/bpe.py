"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into pre-tokens. A minimal perfect hash over the vocabulary resolves those that are
tokens themselves; any other is merged from its bytes, the best-ranked pair first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from screenwright.llm.tables import texts_of
from screenwright.llm.tokenizing import SPLIT_PATTERN, parse_ranks

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS_AT_ONCE = 32
_PLACE_BITS = 32
_PLACE = (1 << _PLACE_BITS) - 1
_CACHED = 250_000   # pre-tokens in each of the two generations a worker remembers
_TEXTS_AT_ONCE = 256


# The standard library's patterns are faster but know letters and digits only together, as word
# characters. They cut a text the same way unless it has an underscore, a number that is no
# decimal digit, or one of four control characters that they count as white space.
_PLAIN = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?[^\s\w]+|\s+(?!\S)|\s+""").findall
_FULL = regex.compile(SPLIT_PATTERN).findall
# From U+0900 on, where most such numbers are, texts always take the full pattern.
_UNPLAIN = re.compile("[_\x1c-\x1f²³¹¼½¾\u0900-\U0010ffff]").search


def split(text: str) -> list[str]:
    """The pre-tokens of a text, by :data:`SPLIT_PATTERN`."""
    return _FULL(text) if _UNPLAIN(text) else _PLAIN(text)


class PerfectHash:
    """Gives each of ``n`` keys a slot of its own from 0 to ``n - 1``.

    Keys fall into buckets by one half of a 128-bit hash. Each bucket, the largest first, gets the
    first seed that sends all its keys' other halves to free slots; buckets of one key are
    assigned a slot directly. Only a number for each bucket is kept. A string that is no key gets
    some key's slot, so the caller compares it with the key there.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.seeds = np.zeros(max(1, self.size // 3), dtype=np.int64)
        bucket, half = self._hashes(keys)
        order = np.argsort(bucket, kind="stable")
        groups = [g for g in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(g)]
        free = np.ones(self.size, dtype=bool)
        for group in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
            first, found = 0, np.empty(0, dtype=np.int64)
            while not len(found):
                seeds = np.arange(first, first + _SEEDS_AT_ONCE)
                slots = np.sort(self._seeded(half[group][None, :], seeds[:, None]), axis=1)
                found = np.flatnonzero(free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1))
                first += _SEEDS_AT_ONCE
            free[slots[found[0]]] = False
            self.seeds[bucket[group[0]]] = seeds[found[0]]
        single = [bucket[g[0]] for g in groups if len(g) == 1]
        self.seeds[single] = -1 - np.flatnonzero(free)

    def _hashes(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(map(xxh3_128_digest, keys)), dtype=np.uint64).reshape(-1, 2)
        return (halves[:, 0] % np.uint64(len(self.seeds))).astype(np.int64), halves[:, 1]

    def _seeded(self, half: np.ndarray, seed: np.ndarray) -> np.ndarray:
        mixed = (half ^ (seed.astype(np.uint64) * _ODD)) * _ODD
        return ((mixed >> np.uint64(32)) % np.uint64(max(1, self.size))).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        bucket, half = self._hashes(keys)
        seed = self.seeds[bucket]
        return np.where(seed < 0, -1 - seed, self._seeded(half, seed))


class BytePairCodec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        by_id: list[bytes | None] = [None] * (1 + max(ranks.values(), default=-1))
        for token, rank in ranks.items():
            by_id[rank] = token
        self.tokens = pa.array(by_id, pa.large_binary())
        keys = list(ranks)
        self.hash = PerfectHash(keys)
        self.slot_keys: list[bytes] = [b""] * len(keys)
        for key, slot in zip(keys, self.hash.slots(keys).tolist()):
            self.slot_keys[slot] = key
        # ranks of two-byte tokens by first and second byte, as heap entries for place 0
        self.byte_pairs = [[(ranks[pair] << _PLACE_BITS) if (pair := bytes((a, b))) in ranks else -1
                            for b in range(256)] for a in range(256)]
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Ids of a pre-token that is no token itself.

        ``after`` links the start of each part to the start of the next, ``before`` to the one
        before. The heap holds neighbours that form a token, by rank and then by place. ``due``
        has the entry that still holds for each place, so entries of parts that have changed since
        are skipped.
        """
        rank, size = self.ranks.get, len(word)
        after, before = [*range(1, size + 1), size], [*range(-1, size)]
        due = [row[b] for row, b in zip(map(self.byte_pairs.__getitem__, word), word[1:])]
        due = [pair + at if pair >= 0 else -1 for at, pair in enumerate(due)]
        due.append(-1)
        heap = [entry for entry in due if entry >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            at = entry & _PLACE
            if due[at] != entry:
                continue
            middle = after[at]
            after[at] = end = after[middle]
            due[middle] = due[at] = -1
            before[end] = at
            if end < size and (r := rank(word[at:after[end]])) is not None:
                due[at] = entry = (r << _PLACE_BITS) + at
                heappush(heap, entry)
            left = before[at]
            if left >= 0:
                if (r := rank(word[left:end])) is None:
                    due[left] = -1
                else:
                    due[left] = entry = (r << _PLACE_BITS) + left
                    heappush(heap, entry)
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[word[at:after[at]]])
            at = after[at]
        return tuple(ids)

    def learn(self, pieces: list[str]) -> None:
        """Add pre-tokens to those whose ids are known."""
        raw = [piece.encode() for piece in pieces]
        for piece, word, slot in zip(pieces, raw, self.hash.slots(raw).tolist()):
            self.known[piece] = ((self.ranks[word],) if self.slot_keys[slot] == word
                                 else self.merge(word))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        cut = [split(text) for text in texts]
        used = set().union(*cut)
        new = used.difference(self.known)
        if len(self.known) + len(new) > _CACHED:
            # words not used since the last change of generation are forgotten
            self.older, self.known, new = self.known, {}, used
        seen = new.intersection(self.older)
        self.known.update(zip(seen, map(self.older.__getitem__, seen)))
        self.learn(list(new - seen))
        ids = self.known.__getitem__
        for pieces in cut:
            yield list(chain.from_iterable(map(ids, pieces)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; an id outside the vocabulary is an error.

        The tokens of all lists are laid one after the other at once and then cut where lists end.
        """
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        sizes = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        _, offsets, data = tokens.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64, count=tokens.offset + len(tokens) + 1)[tokens.offset:][sizes]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data]).cast(pa.binary())


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> BytePairCodec:
    """The codec of a rank file's contents, built once in each process."""
    return BytePairCodec(parse_ranks(rank_file))


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every document; a NULL or empty text has no ids.

    Text that spells a special token is encoded like any other text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                ids = [np.array(x, dtype=np.int32) for x in own.encode(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["doc_id", "ids"])

    return texts_of(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the bytes the ids stand for as ``decoded``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                yield part.append_column("decoded", own.decode(part["ids"]))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
