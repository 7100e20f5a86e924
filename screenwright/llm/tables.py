"""Helpers shared by the corpus operators: the text projection and written intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.session import new_run_folder


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             more: Sequence[Column] = ()) -> DataFrame:
    """``doc_id``, ``text`` and the columns ``more`` of each row; a NULL text is the empty text,
    other columns go."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *more)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared storage and read back.

    This cuts the lineage: later steps read the files, also after an executor is lost, instead of
    repeating the work above them, and see the same rows each time.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
