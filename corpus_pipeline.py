"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the Spark session, the documents that the step
before kept and the folder of input tables, and returns documents again, with their columns as they
are; the last returns where each piece of a document lies in the training sequences. :func:`run`
applies them all, writing each step's result to shared storage before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.llm import jobs
from screenwright.llm.exact import exact_duplicates
from screenwright.llm.packing import pack, token_pieces
from screenwright.llm.secrets import find_secrets, redact
from screenwright.llm.simhash import near_duplicate_groups
from screenwright.llm.tables import written
from screenwright.llm.toxicity import score_toxicity, train


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``row_id``, different for each row, and the row itself (``row``).

    ``doc_id`` may be missing or repeated, so it can't tell rows apart. The table is written, since
    ids given again could differ.
    """
    return written(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "rows")


def _texts(rows: DataFrame) -> DataFrame:
    """The rows' texts with ``row_id`` in place of ``doc_id``."""
    return rows.select(F.col("row_id").alias("doc_id"), F.col("row.text").alias("text"))


def _one_of_each(rows: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """The row with the largest or smallest ``doc_id`` of each group (``row_id``, ``group_id``), as it
    was; one without ``doc_id`` only if no row of its group has one.

    The ids grow with the documents, so they are merged with them at every size, never broadcast.
    """
    best, any_row = (F.max_by, F.max) if largest else (F.min_by, F.min)
    kept = written(groups.join(rows.select("row_id", "row.doc_id").hint("merge"), "row_id").groupBy("group_id")
                   .agg(F.coalesce(best("row_id", "doc_id"), any_row("row_id")).alias("row_id"))
                   .select("row_id"), "kept-rows")
    return rows.join(kept.hint("merge"), "row_id", "left_semi").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those likely to be toxic, by a tagger fitted to the folder's labels."""
    tagger = train(jobs.documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, tagger, with_rows=True).where(F.col("score") < jobs.TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id."""
    rows = _with_row_ids(docs)
    groups = exact_duplicates(_texts(rows)).select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group_id"))
    return _one_of_each(rows, groups, largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly equal SimHash fingerprints, the one with the smallest id."""
    rows = _with_row_ids(docs)
    groups = near_duplicate_groups(_texts(rows), shingle_words=3, radius=2).select(
        F.col("doc_id").alias("row_id"), F.col("component_id").alias("group_id"))
    return _one_of_each(rows, groups, largest=False)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = find_secrets(docs.select("text", F.struct("*").alias("row")), keep=("text", "row"))
    masked = found.select("row", redact(F.col("text"), F.col("secrets")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return masked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents and where each lies in the training sequences."""
    pieces = token_pieces(docs, jobs.english_token_ids(), jobs.SEQUENCE_TOKENS, jobs.END_ID)
    return pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences made of the folder's documents."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
