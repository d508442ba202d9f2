"""Each job with reference SQL returns what DuckDB computes from the same tables."""

import os

import duckdb
import pytest

from spillway.plans import batch_jobs
from spillway.plans.reference_sql import reference_sql
from spillway.sources.log import table_path

from compare import duck_rows, spark_rows

TABLES = ["messages", "dest_tables", "dest_columns", "subscriptions", "launch_options"]
JOBS = reference_sql()


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base, t)}')")
    return con


def spark_maps_as_dicts(rows):
    return rows


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    got = spark_rows(getattr(batch_jobs, name)(spark, base))
    want = duck_rows(duck(base).sql(JOBS[name]))
    assert len(got) == len(want)
    assert got == want
