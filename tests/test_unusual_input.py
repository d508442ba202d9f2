"""Input that is valid but unusual; all messages are made up for these tests."""

from pyspark.sql import functions as F

from envelopes import catalog_frames, envelopes, message
from spillway.functions.types import BIGINT_TEXT
from spillway.operators.catalog import Catalog
from spillway.operators.routing import SAFE_NAME
from spillway.plans.ingest import LoadPaths, Loader, create_catalog_tables, load_batch
from spillway.session import new_run_dir
from spillway.sources import log

VIEWS = {"dataset": "web", "table": "views"}


def new_loader(spark):
    catalog = Catalog(spark, *catalog_frames(spark))
    loader = Loader(spark, catalog, LoadPaths(new_run_dir(spark, "test-unusual")), project="p")
    create_catalog_tables(catalog, loader.store)
    return loader


def test_a_load_without_messages_has_no_outcomes(spark):
    assert load_batch(new_loader(spark), envelopes(spark, [])).count() == 0


def test_a_final_line_break_is_not_part_of_a_number_or_name(spark):
    row = spark.range(1).select(F.lit("12\n").rlike(BIGINT_TEXT).alias("number"), F.lit("views\n").rlike(SAFE_NAME).alias("name")).first()
    assert not row.number and not row.name


def test_a_topic_without_start_time_is_read_from_its_beginning(spark):
    rows = envelopes(spark, [message("a", VIEWS, "{}", topic="t"), message("b", VIEWS, "{}", topic="u")])
    assert [r.message_id for r in log.from_topic(rows, "t", None).collect()] == ["a"]
