"""Reading the fetch tables and rule tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenwright.schemas import ENVELOPE, RULE_TABLES, SCREENER_LISTINGS
from screenwright.sources.rules import load_seed


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None
               ) -> DataFrame:
    """``{root}/{name}.parquet``, projected and cast to ``schema`` when one is given."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """One endpoint's fetch rows in the fixed eight-column envelope."""
    return read_table(spark, root, f"raw_{endpoint}", ENVELOPE)


def read_rules(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A rule table, checked against its declared schema; a mismatch raises."""
    return load_seed(spark, f"{root.rstrip('/')}/{name}.parquet", RULE_TABLES[name])


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "screener_listings", SCREENER_LISTINGS)
