"""Spark jobs against their DuckDB reference SQL on the landed tables."""

import os

import duckdb
import pytest

from tests.helpers import assert_same_bag
from vitalgrid import jobs
from vitalgrid.plans.sql import reference_sql

LANDED = ["places_raw", "acs_detail_raw", "acs_profile_raw"]
SQL = reference_sql()


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(jobs, name)(spark, data_dir).collect()
    expected = duck_rows(data_dir, SQL[name])
    assert_same_bag(got, expected, f"{name}@{folder}")
