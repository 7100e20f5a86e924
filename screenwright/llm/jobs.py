"""Runnable corpus jobs: each takes a Spark session and a folder of tables and returns a DataFrame.

They apply the operators of this package to the folder's ``documents`` and report each document's
outcome with digests of the texts and ids involved, so results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.llm.bpe import decode_documents, encode_documents
from screenwright.llm.exact import exact_duplicates
from screenwright.llm.filter_audit import audit_filters
from screenwright.llm.lines import drop_shared_lines
from screenwright.llm.packing import pack, token_pieces
from screenwright.llm.secrets import find_secrets, spans_text
from screenwright.llm.sharding import assign_shards
from screenwright.llm.simhash import near_duplicate_groups
from screenwright.llm.token_store import read_token_store, write_token_store
from screenwright.llm.tokenizing import TokenIds
from screenwright.llm.toxicity import score_toxicity, train
from screenwright.llm.word_tokens import word_token_ids
from screenwright.session import new_run_folder

SEQUENCE_TOKENS = 1024
END_ID = 2
WORD_END_ID = 1
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
TOXIC_FROM = 0.3


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def document_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def rank_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary's rank file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as f:
        return f.read()


def english_token_ids(folder: str | None = None) -> TokenIds:
    return TokenIds(rank_file("byte_bpe_50k", folder), SPECIAL_TOKENS)


def word_vocabulary(folder: str | None = None) -> str:
    """Definition of the tokenizer that drops white space, in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = token_pieces(documents(spark, root), english_token_ids(), SEQUENCE_TOKENS, END_ID)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")),
                SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group within 2 bits."""
    groups = near_duplicate_groups(documents(spark, root), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's ids in the multilingual vocabulary, and of the ids decoded."""
    ranks = rank_file("byte_bpe_multi_50k")
    return decode_documents(encode_documents(documents(spark, root), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact_duplicates(documents(spark, root))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal bytes."""
    return assign_shards(documents(spark, root), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def texts_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because 3 or more documents share them."""
    return drop_shared_lines(documents(spark, root), least_docs=3).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, and all spans."""
    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(documents(spark, root)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("secrets").alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by a tagger that learns from three quarters of the labels; the
    rest (``held_out``) measure it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs, labels = documents(spark, root), document_labels(spark, root)
    return score_toxicity(docs, train(docs, labels.where(~held_out))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and a checksum of its ids, read back from compressed token files."""
    path = new_run_folder(spark, "token-store")
    width = "<u2"  # the vocabulary has under 65,536 ids
    write_token_store(word_token_ids(documents(spark, root), word_vocabulary(), WORD_END_ID, width), path, width)
    return read_token_store(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of the filters."""
    return audit_filters(documents(spark, root), document_labels(spark, root))
