"""Every table and query with a reference statement gives the same rows as that statement.

The Spark plans and the SQL are two independent formulations of each definition; DuckDB runs the
SQL over the same Parquet files. Rows are compared as multisets, floats to 6 significant digits.
"""

from __future__ import annotations

import os

import pytest

from frames import diff_rows, duckdb_over, rows_of_spark
from screenwright import jobs
from screenwright.plans.sql import names, reference_sql

FOLDERS = ["sf0.01", "odd"]
# Jobs that rebuild and write every layer; checked on the folder with NULLs and repeated rows.
BUILDS = {"silver_build", "gold_build", "weekly_warehouse_build", "quality_gate"}
CASES = [(name, f) for name in names() for f in FOLDERS if name not in BUILDS or f == "odd"]


@pytest.mark.parametrize("name,folder_name", CASES)
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    con = duckdb_over(folder)
    rel = con.sql(reference_sql(name))
    expected_cols, expected = rel.columns, rel.fetchall()
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == expected_cols
    got = rows_of_spark(df)
    only_spark, only_sql, n_spark, n_sql = diff_rows(got, expected)
    assert (n_spark, n_sql) == (0, 0), (
        f"{name}: {n_spark} rows only from Spark, e.g. {only_spark}; "
        f"{n_sql} only from SQL, e.g. {only_sql}")


def test_every_sql_file_names_a_job():
    missing = [n for n in names() if not hasattr(jobs, n)]
    assert missing == []
