"""Loads: every input row accounted for, rows written once, tables never created."""

import json
import os

import pytest
from pyspark.sql import functions as F

from spillway.operators.catalog import Catalog
from spillway.plans import batch_jobs, loads
from spillway.plans.ingest import LoadPaths, Loader, create_catalog_tables, load_batch, typed_rows
from spillway.plans.loader import classify
from spillway.session import new_run_dir
from spillway.sinks import tables as tables_module
from spillway.sources import log

from envelopes import catalog_frames, envelopes, message


@pytest.fixture(scope="module")
def batch_load(spark, sf):
    catalog = Catalog(spark, log.read_dest_tables(spark, sf), log.read_dest_columns(spark, sf))
    loader = Loader(spark, catalog, LoadPaths(new_run_dir(spark, "test-load")))
    create_catalog_tables(catalog, loader.store)
    counts = load_batch(loader, log.read_messages(spark, sf), "batch")
    return catalog, loader, {tuple(r[:3]): (r["messages"], r["wire_bytes"]) for r in counts.collect()}


def test_every_input_row_is_counted_once(spark, sf, batch_load):
    _, _, counts = batch_load
    m = log.read_messages(spark, sf)
    assert sum(v[0] for v in counts.values()) == m.count()
    assert sum(v[1] for v in counts.values()) == m.select(F.sum(F.octet_length("payload"))).first()[0]


def test_kept_rows_are_rejects_plus_written(spark, sf, batch_load):
    _, loader, counts = batch_load
    kept = batch_jobs.dedup_messages(spark, sf).count()
    written = sum(v[0] for k, v in counts.items() if k[2] == "written")
    assert loader.rejects().count() + written == kept


def test_tables_hold_exactly_the_written_rows(spark, batch_load):
    catalog, loader, counts = batch_load
    for tid, table in catalog.tables.items():
        expected = counts.get((table.dataset, table.table_name, "written"), (0, 0))[0]
        assert loader.store.read(tid).count() == expected


def test_replayed_batch_adds_nothing(spark, sf, batch_load):
    catalog, loader, _ = batch_load
    before = {tid: loader.store.read(tid).count() for tid in catalog.tables}
    rejects = loader.rejects().count()
    kept = batch_jobs.dedup_messages(spark, sf).drop("id_kind", "dedup_id", "copies")
    loader.load(kept, "batch")
    assert {tid: loader.store.read(tid).count() for tid in catalog.tables} == before
    assert loader.rejects().count() == rejects


def test_unknown_destinations_get_no_table(spark):
    tables, columns = catalog_frames(spark)
    catalog = Catalog(spark, tables, columns)
    loader = Loader(spark, catalog, LoadPaths(new_run_dir(spark, "test-no-create")), project="p")
    create_catalog_tables(catalog, loader.store)
    rows = [
        message("a", {"dataset": "web", "table": "views"}, '{"view_id":1}'),
        message("b", {"dataset": "web", "table": "missing"}, '{"view_id":2}'),
    ]
    load_batch(loader, envelopes(spark, rows))
    assert loader.store.read(1).count() == 1
    assert sorted(os.listdir(loader.paths.tables)) == ["table_id=1", "table_id=2"]
    assert [r["reject_reason"] for r in loader.rejects().collect()] == ["unknown_table"]


def test_interrupted_load_counts_every_row_once_when_repeated(spark, monkeypatch):
    """The first load stops between two tables, with one of them half-written."""
    tables, columns = catalog_frames(spark)
    catalog = Catalog(spark, tables, columns)
    loader = Loader(spark, catalog, LoadPaths(new_run_dir(spark, "test-interrupted")), project="p")
    create_catalog_tables(catalog, loader.store)
    rows = envelopes(spark, [
        message("a", {"dataset": "web", "table": "views"}, '{"view_id":1}'),
        message("b", {"dataset": "shop", "table": "orders"}, '{"order_id":2}'),
        message("c", {"dataset": "web", "table": "missing"}, '{"view_id":3}'),
        message("a", {"dataset": "web", "table": "views"}, '{"view_id":1}', received_after=9),
    ])
    with monkeypatch.context() as broken:
        marker = tables_module.write_text_file

        def stop_at_orders(spark, path, text):
            if "table_id=2" in path:
                raise OSError("made up: the job stops before the write counts")
            marker(spark, path, text)

        broken.setattr(tables_module, "write_text_file", stop_at_orders)
        with pytest.raises(OSError, match="made up"):
            load_batch(loader, rows, "night")
    assert loader.store.read(2).count() == 0
    for _ in range(2):
        counts = {(r["table_name"], r["outcome"]): r["messages"] for r in load_batch(loader, rows, "night").collect()}
        assert counts == {("views", "written"): 1, ("orders", "written"): 1, ("missing", "unknown_table"): 1, ("views", "duplicate"): 1}
        assert [loader.store.read(t).count() for t in (1, 2)] == [1, 1]
        assert loader.rejects().count() == 1
        assert {r["counter_name"]: r["messages"] for r in loader.byte_totals().collect()} == {"web.views": 1, "shop.orders": 1, "web.missing": 1}


def test_earlier_rows_stay(spark, sf):
    from spillway.plans.loads import append_rows

    for r in append_rows(spark, sf).collect():
        assert r["rows_after"] == r["rows_before"] + r["rows_added"]


def test_routed_rows_reach_exactly_their_tables(spark, sf, monkeypatch):
    paths = LoadPaths(new_run_dir(spark, "test-route"))
    monkeypatch.setattr(batch_jobs, "_run", lambda *_: paths)
    want = {}
    for row in batch_jobs.route_to_tables(spark, sf).collect():
        want.setdefault(row["table_id"], []).append(json.loads(row["typed_json"]))
    catalog = Catalog(spark, log.read_dest_tables(spark, sf), log.read_dest_columns(spark, sf))
    store = tables_module.TableStore(spark, paths.tables)
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    assert want
    for tid, table in catalog.tables.items():
        held = store.read(tid)
        assert held.columns == [name for name, _ in table.columns]
        got = [json.loads(r[0]) for r in held.select(F.to_json(F.struct("*"), options)).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, want.get(tid, [])))


def test_each_table_is_written_from_its_own_staged_files(spark, sf, tmp_path):
    catalog = batch_jobs._catalog(spark, sf)
    staged = Loader(spark, catalog, LoadPaths(str(tmp_path))).stage(batch_jobs._kept(spark, sf), "all")
    rows = typed_rows(staged, catalog, min(catalog.tables))
    scan = rows._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert "table_id" in scan.split("PushedFilters")[0]
    assert rows.count() == staged.where(F.col("table_id") == min(catalog.tables)).count() > 0


def test_rejects_are_replayed_without_checking_the_log_again(spark, sf, monkeypatch):
    def again(*_args, **_options):
        raise AssertionError("the log is checked again")

    monkeypatch.setattr(batch_jobs, "_classified", again)
    assert loads.reingest_rejects(spark, sf).where("outcome = 'written'").count() > 0


def test_only_messages_of_the_stand_in_day_are_checked_for_earlier_rows(spark, sf, monkeypatch):
    days = []

    def noting(kept, *args):
        days.extend(r[0] for r in kept.select(F.to_date("publish_time").cast("string")).distinct().collect())
        return classify(kept, *args)

    monkeypatch.setattr(loads, "classify", noting)
    loads.append_rows(spark, sf)
    assert days == [loads.STAND_IN_DAY]
