"""The Spark load agrees with a plain-Python loader on every outcome count."""

import os

import pytest

from spillway.plans import batch_jobs

from brute_force import outcome_counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_batch_matches_brute_force(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    want = outcome_counts(base)
    got = {(r["dataset"], r["table_name"], r["outcome"]): r["messages"]
           for r in batch_jobs.ingest_batch(spark, base).collect()}
    assert got == dict(want)
