"""Per-key computations when one key holds a large share of all rows."""

import random

from pyspark.sql import functions as F

from tidemark.operators import ordering
from tidemark.operators.ordering import prior_max, top_n_per_group


def brute_prior_max(rows):
    best = {}
    out = {}
    for part, key, order, value in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        k = (part, key)
        out[(part, key, order)] = best.get(k)
        best[k] = value if best.get(k) is None else max(best[k], value)
    return out


def test_prior_max_splits_a_hot_key_and_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 7 if i % 2 == 0 else rng.randint(1, 200)  # key 7 holds half the rows
        rows.append((rng.randint(0, 2), key, i * 3 + rng.randint(0, 2), rng.randint(0, 10_000)))
    df = spark.createDataFrame(rows, "part INT, key BIGINT, pos BIGINT, value BIGINT")
    out = prior_max(df, ["part", "key"], "pos", "value", "prior", chunks=16)
    got = {(r.part, r.key, r.pos): r.prior for r in out.collect()}
    assert got == brute_prior_max(rows)
    sliced = df.repartitionByRange(16, "part", "key", "pos").withColumn("s", F.spark_partition_id())
    assert sliced.filter("key = 7").select("s").distinct().count() > 1


def test_top_n_per_group_ranks_by_order_and_ties(spark):
    rows = [("a", i, 100 - i // 3) for i in range(30)] + [("b", 1, 5), ("b", 2, 5)]
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, n BIGINT")
    top = top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("id").asc()], 4)
    got = sorted((r.g, r["rank"], r.id) for r in top.collect())
    assert got == [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("a", 4, 3), ("b", 1, 1), ("b", 2, 2)]


def test_slices_multiply_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 50)
    rows = [(7 if i % 2 else i % 90, i, i * 31 % 1000) for i in range(1500)]  # key 7 holds half the rows
    df = spark.createDataFrame(rows, "key BIGINT, pos BIGINT, value BIGINT")
    last, expected = {}, {}
    for key, pos, value in rows:
        expected[key, pos], last[key] = last.get(key), value
    found = ordering.preceding(df, ["key"], ["pos"], "value", "before").collect()
    assert {(r.key, r.pos): r.before and r.before.value for r in found} == expected
    sliced, n = ordering._slices(df, ["key"], ["pos"], None)
    assert n == 30
    assert max(r["count"] for r in sliced.groupBy("_slice").count().collect()) < 150
