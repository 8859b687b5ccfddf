"""Record decoding against a plain Python reading of the same Parquet file."""

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tidemark.plans import feed

ORDERS_TOPIC = "dbserver1.public.orders"


def python_records(folder):
    table = pq.read_table(os.path.join(folder, "change_feed.parquet")).to_pylist()
    out = []
    for r in table:
        v = r["value"]
        text = None if v is None else bytes(v).decode("utf-8", "replace")
        out.append((r["topic"], r["partition"], r["offset"], text, None if v is None else len(v)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decode_value_matches_python(spark, scale):
    folder = data_dir(scale)
    want = sorted(python_records(folder), key=repr)
    got = sorted(
        ((r.topic, r.partition, r.offset, r.raw_value, r.n_bytes) for r in feed.decode_value(spark, folder).collect()),
        key=repr,
    )
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_project_records_and_drop_tombstones_match_python(spark, scale):
    folder = data_dir(scale)
    recs = python_records(folder)
    projected = sorted(
        ((r.topic, r.partition, r.offset, r.raw_value) for r in feed.project_records(spark, folder).collect()), key=repr
    )
    assert projected == sorted(((t, p, o, v) for t, p, o, v, _ in recs), key=repr)
    kept = sorted(
        ((r.topic, r.partition, r.offset, r.raw_value) for r in feed.drop_tombstones(spark, folder).collect()), key=repr
    )
    assert kept == sorted(((t, p, o, v) for t, p, o, v, _ in recs if t == ORDERS_TOPIC and v is not None), key=repr)


def test_audit_stamp_is_one_value_per_run_or_the_given_clock(spark):
    import datetime as dt

    folder = data_dir("sf0.001")
    stamps = {r.processed_at for r in feed.audit_stamp_orders(spark, folder).collect()}
    assert len(stamps) == 1
    clock = dt.datetime(2026, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    fixed = {r.processed_at for r in feed.audit_stamp_orders(spark, folder, clock).collect()}
    assert fixed == {dt.datetime(2026, 3, 5, 12, 0)}


def test_snapshot_events_expand_back_to_the_export(spark):
    folder = data_dir("odd")
    events = feed.snapshot_to_changes(spark, folder)
    export = spark.read.parquet(os.path.join(folder, "product_export.parquet"))
    expanded = events.select("after.*")
    assert expanded.exceptAll(export).count() == 0 and export.exceptAll(expanded).count() == 0
    assert events.filter("cdc_op <> 'r' OR src_lsn <> 0 OR before IS NOT NULL").count() == 0
