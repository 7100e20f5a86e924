"""Silver tables advanced run by run equal tables rebuilt from all fetches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, rows_of_spark
from screenwright import jobs
from screenwright.plans.refresh import KEYS, table_changes
from screenwright.plans.warehouse import Warehouse
from screenwright.schemas import ENDPOINTS


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_advanced_tables_equal_a_full_rebuild(spark, data_root, scratch_dir, folder_name):
    folder, path = f"{data_root}/{folder_name}", f"{scratch_dir}/silver"
    wh = jobs.warehouse(spark, folder)
    dates = sorted(r[0] for r in wh.stg_quote.select("snapshot_date").distinct().collect())[-2:]
    for date in dates:  # the first run builds the state before it, the second one reads the first one's
        changes = {r.table_name: r for r in jobs.incremental_silver_refresh(spark, folder, date, path).collect()}
    assert set(changes) == set(KEYS)
    assert all(r.rows_before + r.inserted - r.deleted == r.rows_after for r in changes.values())
    assert changes["fct_financials_snapshot"].inserted > 0
    again = jobs.incremental_silver_refresh(spark, folder, dates[-1], path).collect()
    assert {r.table_name: r for r in again} == changes
    rebuilt = Warehouse(spark, wh.inputs | {f"raw_{e}": wh.raw(e).where(F.col("snapshot_date") <= F.lit(dates[-1])) for e in ENDPOINTS},
                        store=f"{scratch_dir}/rebuilt")
    for name in KEYS:
        expected = getattr(rebuilt, name)
        stored = spark.read.parquet(f"{path}/{name}/run_date={dates[-1]}").select(expected.columns)
        assert (name, diff_rows(rows_of_spark(stored), rows_of_spark(expected))) == (name, ([], [], 0, 0))


def test_changes_between_two_states(spark):
    schema = "ticker string, fiscal_year long, dividend_per_share double, num_payments long"
    before = spark.createDataFrame([("A", 1, 1.0, 4), ("A", 2, None, 4), ("B", None, 2.0, 1), ("C", 1, 3.0, 1), ("D", 1, 1.0, 1)], schema)
    after = spark.createDataFrame([("A", 1, 1.0 + 1e-12, 4), ("A", 2, 0.5, 4), ("B", None, 2.0, 2), ("D", 1, 1.0, 1), ("E", 1, None, None)],
                                  schema)
    assert tuple(table_changes("fct_dividend_history", before, after).first()) == ("fct_dividend_history", 5, 1, 2, 1, 5)
