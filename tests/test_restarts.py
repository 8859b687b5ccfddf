"""Failures in the middle of a streaming run: the restarted run gives the uninterrupted answer."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators.parse import classify, parse_changes
from tidemark.plans.context import Shop
from tidemark.sources import stream_records
from tidemark.streaming.jobs import BACKFILL, await_all
from tidemark.streaming.workspace import checkpoint_root


class Crash(RuntimeError):
    pass


def test_every_subscribed_record_is_either_applicable_or_quarantined(spark):
    shop = Shop(spark, data_dir("odd"))
    for table in ("orders", "customers"):
        spec = shop.spec(table)
        classified = classify(parse_changes(shop.records(table), spec), spec)
        total = shop.records(table).count()
        valid = classified.filter(F.col("failure_reason").isNull()).count()
        quarantined = classified.filter(F.col("failure_reason").isNotNull()).count()
        assert valid + quarantined == total
        assert quarantined > 0 and valid > 0


def test_capped_micro_batches_never_exceed_the_cap(spark):
    shop = Shop(spark, data_dir("odd"))
    run = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    inbox = f"{run}/inbox"
    shop.feed.coalesce(1).write.option("maxRecordsPerFile", 500).parquet(inbox)
    sizes = []

    def count(batch, batch_id):
        sizes.append(batch.count())

    q = (
        stream_records(spark, inbox, max_files_per_trigger=1)
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    await_all(spark, [q])
    assert sizes and max(sizes) <= 500
    assert sum(sizes) == shop.feed.count()


def test_an_archive_with_no_records_reads_as_empty(spark):
    from tidemark.streaming.jobs import read_archive, start_archive
    from tidemark.spec import TableSpec

    shop = Shop(spark, data_dir("sf0.001"))
    quiet = TableSpec("nothing_here", shop.spec("orders").row_schema)
    run = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    q = start_archive(stream_records(spark, shop.path("change_feed") + "*"), quiet, f"{run}/raw", f"{run}/ck", BACKFILL)
    await_all(spark, [q])
    out = read_archive(spark, f"{run}/raw")
    assert out.count() == 0 and out.columns[-3:] == ["year", "month", "day"]
