"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_one_row_stays_of_rows_with_the_same_id_or_none(spark, scratch_dir):
    one, two, three = ("first text of some words", "second text, quite another", "third one, unlike both others")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (1, three), (None, "a fourth without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = Counter(tuple(r) for r in stage(spark, docs, scratch_dir).collect())
        assert kept == Counter(set(rows) - {(None, one)})


def test_masking_keeps_columns_named_like_its_own(spark, scratch_dir):
    # an invented credential
    docs = spark.createDataFrame([(1, "token=hunter2hunter2 x", "b", "s", "r")], "doc_id long, text string, base string, secrets string, row string")
    assert [tuple(r) for r in corpus_pipeline.mask_secrets(spark, docs, scratch_dir).collect()] == [(1, "[SECRET] x", "b", "s", "r")]
