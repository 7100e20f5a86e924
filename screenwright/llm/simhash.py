"""SimHash fingerprints of texts and the groups of texts whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from screenwright.llm.components import connected_components
from screenwright.llm.tables import texts_of, written

BITS = 64
SEED = 42
_AT_ONCE = 1 << 16  # shingles whose bits are counted together


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Each run of
    ``shingle_words`` words votes with the bits of its XXH64 hash, as often as it occurs; a bit is
    set when more than half of the votes set it. A text with fewer words votes once, as a whole,
    and one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = (zip(*(words[n:] for n in range(shingle_words))) if len(words) > shingle_words
            else [words])
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        bits = np.unpackbits(hashes[at:at + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (:func:`fingerprint`) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())],
                                             names=["doc_id", "simhash"])

    return texts_of(docs).mapInArrow(compute, "doc_id long, simhash long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one leaves out any given ``radius`` bits.

    Bit positions get non-zero labels of ``radius + 1`` binary digits in turn. The mask of a
    non-zero vector holds the positions whose label has odd overlap with it. ``radius`` labels
    never span all ``radius + 1`` dimensions, so some vector has even overlap with each of them.
    """
    vectors = range(1, 1 << (radius + 1))
    labels = [1 + position % len(vectors) for position in range(BITS)]
    return [sum(1 << position for position, label in enumerate(labels)
                if (label & vector).bit_count() % 2) for vector in vectors]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that join any two distinct values of ``simhash`` within ``radius``
    (1 or 2) differing bits, directly or through a third value within ``radius`` of both.

    One table for each covering mask brings every such pair together under some masked value, and
    most fingerprints, alone in all tables, end there. Those left are compared without forming
    pairs: two values differ in at most 2 bits exactly when some value is at most one bit away
    from each, and no value has more than 65 others that near. So each group gathered by such a
    middle value is small, however many near copies there are.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = F.array(*[F.struct(F.lit(n).alias("mask"),
                               F.col("simhash").bitwiseAND(F.lit(_signed(m))).alias("masked"))
                      for n, m in enumerate(covering_masks(radius))])
    tables = prints.select("simhash", F.explode(masks).alias("at")).select("simhash", "at.*")
    shared = written(tables.groupBy("mask", "masked").count().where("count > 1").drop("count"),
                     "simhash-buckets")
    near = written(tables.join(shared, ["mask", "masked"]).select("simhash").distinct(),
                   "simhash-candidates")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << n)) for n in range(BITS)])
    middles = near.select("simhash", F.explode(flips).alias("flip")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("middle"))
    if radius == 1:  # the middle value must be one of the two
        middles = middles.join(near.select(F.col("simhash").alias("middle")), "middle", "left_semi")
    groups = (middles.groupBy("middle").agg(F.collect_list("simhash").alias("group"))
              .where(F.size("group") > 1))
    if radius == 1:
        return groups.select(F.explode("group").alias("a"), F.col("middle").alias("b")).where("a != b")
    return groups.select(F.array_min("group").alias("a"), F.explode("group").alias("b")).where("a != b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document
    itself included. Equal fingerprints are handled as one, so copies cost nothing beyond their
    own row. Texts without words share fingerprint 0 and are linked like any others.
    """
    prints = written(fingerprints(docs, shingle_words), "simhash")
    distinct = written(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")),
                       "simhash-distinct")
    roots = written(connected_components(near_links(distinct.select("simhash"), radius))
                    .withColumnRenamed("node", "simhash"), "simhash-roots")
    grouped = distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    least = grouped.where(F.col("root").isNotNull()).groupBy("root").agg(
        F.min("first_id").alias("component_id"))
    components = written(grouped.join(least, "root").select("simhash", "component_id"),
                         "simhash-components")
    return prints.join(components, "simhash").select("doc_id", "simhash", "component_id")
