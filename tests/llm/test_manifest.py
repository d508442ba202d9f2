"""The Merkle manifest against trees built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spillway.llm.manifest import folded, manifest, record_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root, and for each leaf the digests beside its way up."""
    ways, below = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for i in range(0, len(digests) - 1, 2):
            for leaf in below[i]:
                ways[leaf] += digests[i + 1]
            for leaf in below[i + 1]:
                ways[leaf] += digests[i]
        digests = [sha("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return digests[0], ways


@pytest.mark.parametrize("block_levels", [2, 12])
def test_digests_and_proofs(spark, block_levels):
    sizes = {None: 1, "": 2, "a": 3, "b": 37, "é": 16}
    rows = [(part, key, sha(f"{part}{key}"), f"note {key}") for part, n in sizes.items() for key in range(n)]
    items = spark.createDataFrame(rows[::-1], "part string, key long, leaf string, tree string")
    out = manifest(items, block_levels)
    got = {(r.part, r.key): r for r in out.withColumn("end", folded(F.col("leaf"), "proof", "path")).withColumn(
        "other", folded(F.sha2(F.lit("changed"), 256), "proof", "path")).collect()}
    parts = [tree([sha(f"{part}{key}") for key in range(n)]) for part, n in sizes.items()]
    root, over = tree([digest for digest, _ in parts])
    assert len(got) == len(rows)
    for (part, n), (digest, ways), way in zip(sizes.items(), parts, over, strict=True):
        for key in range(n):
            r = got[part, key]
            assert (r.part_digest, r.root, r.proof, r.end, r.tree) == (digest, root, ways[key] + way, root, f"note {key}")
            assert r.other != root


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a int, b string, c string, d string").select(record_digest(*map(F.col, "abcd")))
    assert row.first()[0] == sha("2:12-2:é0:")


def test_repeated_rows_single_part_and_no_rows(spark):
    schema = "part string, key long, leaf string"
    digest, ways = tree([sha("x"), sha("x")])
    got = manifest(spark.createDataFrame([("a", None, sha("x"))] * 2, schema)).collect()
    assert [(r.root, r.part_digest, r.proof) for r in got] == [(digest, digest, ways[0])] * 2
    assert manifest(spark.createDataFrame([], schema)).collect() == []
