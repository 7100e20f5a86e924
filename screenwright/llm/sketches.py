"""Document fingerprints: the k smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole. Two sketches estimate how much their texts
resemble each other, how much of one the other contains, and how many shingles each has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

SIZE = 128
WORDS = 5
_PART = 1 << 18      # words of a long text that are sketched at once
_TEXTS_AT_ONCE = 500
_ODD = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)  # odd, so multiplying loses nothing


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD
    return hashes ^ (hashes >> np.uint64(29))


def _shingle_hashes(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hashes of runs of words; ``words`` has a hash for each word."""
    count = max(1, len(words) - shingle_words + 1)
    out = np.zeros(count, dtype=np.uint64)
    for n in range(min(shingle_words, len(words))):
        out = _mixed(out + words[n:n + count])
    return out


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.union1d(a, b)[:size]


def sketch(text: str, size: int = SIZE, shingle_words: int = WORDS) -> np.ndarray:
    """The ``size`` smallest distinct shingle hashes, ascending.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of fewer words is one
    shingle; one without words has an empty sketch.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    found = None
    for at in range(0, max(1, len(words) - shingle_words + 1), _PART):
        part = np.array([xxh3_64_intdigest(w) for w in words[at:at + _PART + shingle_words - 1]],
                        dtype=np.uint64)
        least = np.unique(_shingle_hashes(part, shingle_words))[:size]
        found = least if found is None else merge(found, least, size)
    return found


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the two texts' distinct shingles that both have (1 for two texts
    without words)."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b), both)) / len(both)


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Number of distinct shingles: exact below ``size``, else estimated."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2.0 ** 64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's distinct shingles that the second has, too."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def compare_texts(rows: DataFrame, text_col: str, other_cols: Sequence[str], size: int = SIZE,
                  shingle_words: int = WORDS) -> DataFrame:
    """``rows`` with the fingerprints of ``text_col`` and of each of ``other_cols``, and how alike
    the texts are.

    Adds ``sketch`` and ``n_shingles`` for the text, and for each other column ``c``
    ``c_sketch``, ``c_resemblance`` and ``c_containment`` (how much of the text it contains). The
    text columns themselves are left out. A sketch is the hex text of its hashes. NULL counts as
    the empty text.
    """
    texts = [text_col, *other_cols]
    kept = [f for f in rows.schema if f.name not in texts]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # neighbouring rows often share a text
        sketched = lru_cache(maxsize=8)(lambda text: sketch(text, size, shingle_words))
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                found = [[sketched(text or "") for text in row]
                         for row in zip(*(part[c].to_pylist() for c in texts))]
                columns = {f.name: part[f.name] for f in kept}
                columns["sketch"] = pa.array([_hex(own) for own, *_ in found], pa.string())
                columns["n_shingles"] = pa.array([distinct_shingles(own, size) for own, *_ in found], pa.float64())
                for n, c in enumerate(other_cols, 1):
                    columns[f"{c}_sketch"] = pa.array([_hex(row[n]) for row in found], pa.string())
                    columns[f"{c}_resemblance"] = pa.array(
                        [resemblance(row[0], row[n], size) for row in found], pa.float64())
                    columns[f"{c}_containment"] = pa.array(
                        [containment(row[0], row[n], size) for row in found], pa.float64())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    added = ["sketch string", "n_shingles double"]
    for c in other_cols:
        added += [f"`{c}_sketch` string", f"`{c}_resemblance` double", f"`{c}_containment` double"]
    return rows.select(*[f"`{f.name}`" for f in kept], *texts).mapInArrow(
        compare, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *added]))


def _hex(found: np.ndarray) -> str:
    return found.astype(">u8").tobytes().hex()
