"""Fields that plainly fit their columns are not listed for the schema checks; all others are."""

import pytest
from pyspark.sql import types as T
from spillway.operators.catalog import Catalog
from spillway.plans.loader import classify

from envelopes import catalog_frames, envelopes, message

VIEWS = {"dataset": "web", "table": "views"}


def test_only_fields_in_doubt_are_listed(spark):
    # made-up messages
    rows = [
        message("fits", VIEWS, '{"view_id":7,"ts":"2026-05-04T00:00:00Z","device":{"os":"x"},"tags":["a",null]}'),
        message("month end", VIEWS, '{"view_id":7,"ts":"2026-05-31T00:00:00Z"}'),
        message("inside", VIEWS, '{"view_id":7,"device":{"os":1}}'),
        message("no table", {"dataset": "web", "table": "none"}, '{"view_id":7}'),
    ]
    found = classify(envelopes(spark, rows), Catalog(spark, *catalog_frames(spark)), "p")
    found = {r["message_id"]: (r["reject_reason"], r["segs"], r["present_columns"]) for r in
             found.selectExpr("message_id", "reject_reason", "facts.nodes.segs", "present_columns").collect()}
    assert found == {
        "fits": (None, [], ["device", "tags", "ts", "view_id"]),
        "month end": (None, [["ts"]], ["ts", "view_id"]),
        "inside": ("type_mismatch", [["device"], ["device", "os"]], ["device", "view_id"]),
        "no table": ("unknown_table", [["view_id"]], None),
    }
