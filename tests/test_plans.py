"""Plan shapes: stateless steps add no shuffle, Python helpers run once per row,
deduplication combines before its exchange, catalog joins are broadcast."""

from spillway.operators.catalog import Catalog
from spillway.operators.dedup import dedup_messages
from spillway.plans import batch_jobs
from spillway.plans.loader import classify
from spillway.sources import log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stateless_operators_do_not_shuffle(spark, sf):
    for job in (batch_jobs.filter_routable, batch_jobs.derive_destination, batch_jobs.filter_compression,
                batch_jobs.assign_windows, batch_jobs.decompress_payloads, batch_jobs.decode_payloads):
        assert "Exchange" not in plan(job(spark, sf)), job.__name__


def test_filters_reach_the_scan(spark, sf):
    text = plan(batch_jobs.derive_destination(spark, sf))
    assert "ReadSchema: struct<message_id:string,received_at:timestamp,attributes:map<string,string>>" in text


def test_dedup_combines_before_exchange(spark, sf):
    text = plan(dedup_messages(log.read_messages(spark, sf)))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_min_by" in text and "partial_count" in text


def test_each_python_helper_runs_once_and_catalog_is_broadcast(spark, sf):
    catalog = Catalog(spark, log.read_dest_tables(spark, sf), log.read_dest_columns(spark, sf))
    text = plan(classify(dedup_messages(log.read_messages(spark, sf)), catalog).select("reject_reason", "facts"))
    assert text.count("ArrowEvalPython [_inflate") == 1
    assert text.count("ArrowEvalPython [_facts") == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("BroadcastHashJoin") == 2


def test_only_messages_without_a_table_are_parsed_for_missing_destinations(spark, sf):
    text = plan(batch_jobs.missing_destinations(spark, sf))
    below_python = text[text.rindex("ArrowEvalPython [_inflate"):]
    assert "isnull(table_id" in below_python.lower()
