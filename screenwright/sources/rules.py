"""Rule tables: exchange mapping, scoring bands, scoring models and analyst moat ratings.

They are read with declared column types and never inferred. A stored column whose type differs
from the declaration, or a value that does not fit it, fails the load of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenwright.schemas import RULE_TABLES


class RuleTableError(ValueError):
    """A rule table does not match its declared schema."""


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a rule table from CSV (with a header) or Parquet under ``schema``.

    CSV is parsed in FAILFAST mode, so a value of the wrong type raises. Parquet columns must
    exist and already carry the declared type; values are then cast strictly.
    """
    if path.endswith(".csv"):
        return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
                .option("enforceSchema", False).csv(path))
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in stored:
            raise RuleTableError(f"{path}: missing column {f.name}")
        if stored[f.name] != f.dataType:
            raise RuleTableError(
                f"{path}: column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_rule_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four rule tables from ``{root}/{name}.{fmt}``, each checked against its schema."""
    return {name: load_seed(spark, f"{root.rstrip('/')}/{name}.{fmt}", schema)
            for name, schema in RULE_TABLES.items()}


def _rows_read_whole(df: DataFrame) -> int:
    """The row count, with every column read: a plain count would not parse the values."""
    return df.agg(F.count(F.lit(1)), F.max(F.xxhash64(*df.columns))).first()[0]


def rule_table_counts(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Load every rule table and report its row count; any mismatch raises."""
    rows = [(name, _rows_read_whole(df)) for name, df in load_rule_tables(spark, root, fmt).items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
