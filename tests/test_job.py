"""The submitted job: its settings, formats, timed trigger and restarts."""

import logging
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import job
from tidemark.plans import tables
from tidemark.streaming.jobs import read_archive


def test_counts_agree_with_the_feed(spark):
    folder = data_dir("odd")
    feed = spark.read.parquet(f"{folder}/change_feed.parquet").union(spark.read.parquet(f"{folder}/change_feed_next.parquet"))
    counts = {r.table_name: r for r in tables.replication_job(spark, folder, "orc").collect()}
    assert {"orders", "customers"} <= set(counts)
    for name, row in counts.items():
        values = feed.filter((F.col("topic") == f"dbserver1.public.{name}") & F.col("value").isNotNull())
        assert row.archived == values.count()
        assert row.live_rows > 0


def test_timed_job_goes_on_after_a_restart(spark, tmp_path, caplog):
    folder = data_dir("odd")
    arguments = [
        "--feed", f"{folder}/change_feed.parquet*", "--registry", f"{folder}/capture_tables.parquet", "--target", str(tmp_path),
        "--topics", "dbserver1.public.orders", "--interval", "1 second",
    ]
    settings = job.read_settings(arguments)
    found = []
    with caplog.at_level(logging.INFO):
        for _ in range(2):
            running = job.start(spark, settings)
            try:
                for _ in range(60):
                    time.sleep(1)
                    if all(q.lastProgress and not q.status["isTriggerActive"] for q in running.queries):
                        break
                assert all(q.isActive for q in running.queries)
            finally:
                for q in running.queries:
                    q.stop()
            found.append((read_archive(spark, running.archives["orders"]).count(), running.states["orders"].rows().count()))
    assert found[0] == found[1] and min(found[0]) > 0
    assert "delete keys" in caplog.text


def test_unknown_topics_are_an_error(spark, tmp_path):
    settings = job.Settings("feed", f"{data_dir('odd')}/capture_tables.parquet", str(tmp_path), topics="dbserver1.public.nothing")
    with pytest.raises(ValueError, match="nothing"):
        job.start(spark, settings)
