"""Streaming: dedup within a horizon, restarts from a checkpoint, batch agreement."""

import os

import pytest
from pyspark.sql import functions as F
from spillway.sources import log

from envelopes import envelopes, message


def write_log_files(spark, folder, parts):
    """One Parquet file per part, written in order so modification times increase."""
    for i, rows in enumerate(parts):
        df = envelopes(spark, rows) if isinstance(rows, list) else rows
        df.coalesce(1).write.parquet(f"{folder}/part={i:04d}")
        os.utime(folder, None)


def test_window_boundaries(spark):
    from spillway.plans.batch_jobs import window_cols

    rows = [message(str(s), None, "{}", 0) for s in range(3)]
    df = envelopes(spark, rows).withColumn(
        "publish_time",
        F.element_at(F.array(F.lit("1970-01-01 00:00:00"), F.lit("1970-01-01 00:00:09.999999"),
                              F.lit("1970-01-01 00:00:10")).cast("array<timestamp>"),
                     F.col("message_id").cast("int") + 1))
    got = [r["window_start"] for r in df.select(*window_cols("publish_time", 10)).orderBy("window_start").collect()]
    assert got[0] == got[1] and got[2] > got[1]
