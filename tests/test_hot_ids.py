"""Ids with many copies take the broadcast path of the kept-copy join and give
the same answer as the shuffled path."""

import os

from spillway.operators import dedup
from spillway.plans import batch_jobs
from spillway.plans.reference_sql import reference_sql

from compare import duck_rows, spark_rows
from test_reference_sql import duck


def test_hot_path_matches(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "odd")
    monkeypatch.setattr(dedup, "HOT_ID_COPIES", 1)
    for name in ("duplicate_rate_per_table", "republish_delays"):
        got = spark_rows(getattr(batch_jobs, name)(spark, base))
        want = duck_rows(duck(base).sql(reference_sql()[name]))
        assert got == want, name
