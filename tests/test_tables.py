"""Stored tables: attempts, compaction, ordinary catalog tables and reconciliation."""

import pytest
from pyspark.sql import functions as F

from spillway.operators.catalog import TableSchema
from spillway.plans.reconcile import row_differences
from spillway.session import matching_paths, new_run_dir
from spillway.sinks import registered
from spillway.sinks import tables as tables_module
from spillway.sinks.tables import PartitionedLog


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n long")


def held(log, schema):
    return sorted(r["n"] for r in log.read(schema).collect())


def test_of_two_attempts_at_one_write_the_first_to_finish_counts(spark, monkeypatch):
    root, rows = new_run_dir(spark, "test-attempts"), numbers(spark, 1, 2)
    slow, fast = PartitionedLog(spark, root), PartitionedLog(spark, root)
    publish = slow._publish

    def overtaken(path, text):
        assert fast.write(rows, "w")
        return publish(path, text)

    monkeypatch.setattr(slow, "_publish", overtaken)
    assert not slow.write(rows, "w")
    assert len(matching_paths(spark, f"{root}/_write=w/*")) == 2
    assert held(slow, rows.schema) == held(fast, rows.schema) == [1, 2]


def test_compaction_keeps_rows_and_replays_add_nothing(spark, monkeypatch):
    log = PartitionedLog(spark, new_run_dir(spark, "test-compact"))
    schema = numbers(spark, 1).schema
    assert not log.compact(schema)
    for i in range(5):
        log.write(numbers(spark, i, i), f"b{i}")
    want = sorted([*range(5)] * 2)
    with monkeypatch.context() as stopped:
        stopped.setattr(tables_module, "rename_new", lambda *_: (_ for _ in ()).throw(OSError("made up: stops before the switch")))
        with pytest.raises(OSError):
            log.compact(schema)
    assert held(log, schema) == want and len(log.files()) > 1
    assert log.compact(schema)
    assert held(log, schema) == want and len(log.files()) == 1
    assert not log.compact(schema)
    assert not log.write(numbers(spark, 3, 3), "b3")
    assert log.write(numbers(spark, 9), "b9")
    assert held(PartitionedLog(spark, log.root), schema) == [*want, 9]
    assert log.compact(schema) and held(log, schema) == [*want, 9]


def test_ordinary_table_gets_each_row_once(spark, monkeypatch):
    folder = new_run_dir(spark, "test-registered")
    spark.sql("CREATE DATABASE IF NOT EXISTS made_up")
    spark.sql("DROP TABLE IF EXISTS made_up.views")
    spark.sql(f"CREATE TABLE made_up.views (name string, n bigint) USING parquet LOCATION '{folder}/table'")
    spark.sql("INSERT INTO made_up.views VALUES ('earlier', 0)")

    class Listed:
        tables = {1: TableSchema(1, "p", "made_up", "views")}

    store = registered.RegisteredTables(spark, Listed, f"{folder}/log")
    rows = spark.createDataFrame([(i, f"r{i}") for i in range(6)], "n long, name string").repartition(3)
    move, moved = registered.rename_new, []

    def stops_after_one(spark, source, target):
        if moved:
            raise OSError("made up: the job stops between two files")
        moved.append(target)
        return move(spark, source, target)

    with monkeypatch.context() as stopped:
        stopped.setattr(registered, "rename_new", stops_after_one)
        with pytest.raises(OSError, match="made up"):
            store.append(1, rows, "w")
    assert store.append(1, rows, "w")
    assert not store.append(1, rows, "w")
    got = sorted(tuple(r) for r in spark.table("made_up.views").collect())
    assert got == [("earlier", 0), *((f"r{i}", i) for i in range(6))]


def test_row_differences_count_repeated_nested_rows(spark):
    schema = "a struct<x:int,y:array<string>>, b double"
    one, two, empty, none = ((1, ["p", None]), 0.5), ((1, [None, "p"]), 0.5), ((None, None), None), (None, None)
    expected = spark.createDataFrame([one, one, two, empty], schema)
    held = spark.createDataFrame([one, two, two, two, none], schema)
    got = {(str(r["row"]["a"]), r["expected"], r["held"]) for r in row_differences(expected, held).collect()}
    assert got == {("Row(x=1, y=['p', None])", 2, 1), ("Row(x=1, y=[None, 'p'])", 1, 3), ("Row(x=None, y=None)", 1, 0), ("None", 0, 1)}
    assert row_differences(expected, expected.orderBy(F.rand(1))).isEmpty()
