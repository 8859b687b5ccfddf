"""Streaming queries: archive, current state, dead letters and quarantine per table.

Each sink is its own streaming query with its own checkpoint, so a restart resumes each
one exactly where it committed.  Sinks are idempotent per micro-batch:

* the archive and the dead-letter log are Spark file sinks, which commit files through
  the query's metadata log (exactly once);
* the current state is appended and merged by log position at read time, so
  re-applying a batch changes no row;
* the quarantine log is a Spark file sink as well;
* nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import audit_stamp
from tidemark.operators.parse import (
    archive_rows,
    null_value_dead_letters,
    parse_changes,
    parse_mixed,
    quarantine_rows,
    valid_changes,
)
from tidemark.operators.records import drop_tombstones, on_topic
from tidemark.operators.state import batch_counts, change_candidates
from tidemark.spec import TableSpec
from tidemark.streaming.state_table import StateTable

log = logging.getLogger(__name__)

# Interval between micro-batches when running continuously.
DEFAULT_INTERVAL = "30 seconds"


@dataclass(frozen=True)
class Trigger:
    """How a query fires: every `interval`, or once over everything available then stop."""

    interval: str | None = DEFAULT_INTERVAL
    available_now: bool = False

    def kwargs(self) -> dict:
        if self.available_now:
            return {"availableNow": True}
        return {"processingTime": self.interval}


CONTINUOUS = Trigger()
BACKFILL = Trigger(interval=None, available_now=True)


def _start(writer, checkpoint: str, trigger: Trigger, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger.kwargs())
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_archive(
    records: DataFrame,
    spec: TableSpec,
    path: str,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS,
    server: str = "dbserver1",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append every non-tombstone record of a table, decoded and stamped, by UTC event date."""
    events = parse_changes(drop_tombstones(on_topic(records, spec.topic(server))), spec)
    rows = archive_rows(events)
    writer = (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .partitionBy("year", "month", "day")
        .option("path", path)
    )
    return _start(writer, checkpoint, trigger, None)


def start_dead_letters(
    records: DataFrame,
    topics: list[str],
    path: str,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS,
) -> StreamingQuery:
    """The null-value dead-letter rule: every null-valued record of the topics, as JSON lines."""
    rows = null_value_dead_letters(on_topic(records, topics))
    writer = rows.writeStream.format("json").outputMode("append").option("path", path)
    return _start(writer, checkpoint, trigger, None)


def quarantined(records: DataFrame, topics: Mapping[str, TableSpec]) -> DataFrame:
    """Records of the given topics that fail a test, each parsed with its own table's spec, in one pass."""
    return quarantine_rows(parse_mixed(on_topic(records, topics), topics))


def start_quarantine(
    records: DataFrame,
    topics: Mapping[str, TableSpec],
    path: str,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS,
) -> StreamingQuery:
    """Divert every record that cannot be applied to the dead-letter log with one reason.

    A JSON file sink: files are committed through the query's metadata log, so a replayed
    micro-batch neither loses nor repeats a dead letter.
    """
    rows = quarantined(records, topics)
    writer = rows.writeStream.format("json").outputMode("append").option("path", path)
    return _start(writer, checkpoint, trigger, None)


def start_current_state(
    records: DataFrame,
    state: StateTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS,
    server: str = "dbserver1",
    register_as: tuple[str | None, str] | None = None,
    on_batch: Callable[[int, int], None] | None = None,
    log_counts: bool = False,
) -> StreamingQuery:
    """Keep a current-state table up to date from a stream of change records.

    Records that cannot be applied change nothing and do not fail the query (the quarantine
    query sets them aside); each micro-batch's valid ones are reduced to one winner per key
    and appended to the state, where the log position decides.  Empty batches write nothing.
    `register_as=(database, name)` points a catalog view at the state once it exists. With
    `log_counts`, each batch's events, upserts and delete keys are logged; for that, it is
    parsed a second time, as a batch can be too large to keep.
    """
    spec = state.spec
    raw = on_topic(records, spec.topic(server))
    # Parsing belongs to the stream's own plan, which is built once and not for every batch.
    stream = raw if log_counts else change_candidates(valid_changes(parse_changes(raw, spec), spec), spec, stamped=False)
    registered: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        # An empty batch (or one with no valid change) reduces to no winners and writes nothing.
        if log_counts:
            events = parse_changes(batch, spec)
            counts = batch_counts(events.filter("not is_tombstone"), spec).first()
            log.info("%s batch %d: %d events, %d upserts, %d delete keys", spec.name, batch_id, *counts)
            touched = state.apply(events)
        else:
            touched = state.seed(batch.withColumn("_cdc_processed_at", audit_stamp()))
        if touched == 0:
            return
        # The view reduces the live generations at query time, so once it exists it always
        # shows the latest committed batches; it is (re)created once per run.
        if register_as is not None and not registered:
            registered.append(state.register(register_as[1], register_as[0]))
        if on_batch is not None:
            on_batch(batch_id, touched)

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger, None)


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has stopped; the first failure stops the others and is raised.

    Queries are polled together rather than awaited in order, so a failing sink is noticed
    while the others are still running.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(poll_seconds):
                    pending.remove(q)
    except Exception:
        for q in pending:
            if q.isActive:
                q.stop()
        raise


# Columns of an archive as the archive writer commits them (date parts are folder names).
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("is_tombstone", T.BooleanType()),
        T.StructField("cdc_op", T.StringType()),
        T.StructField("cdc_ts_ms", T.LongType()),
        T.StructField("src_db", T.StringType()),
        T.StructField("src_table", T.StringType()),
        T.StructField("src_lsn", T.LongType()),
        T.StructField("src_tx_id", T.LongType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("op_label", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Archived rows as committed by the file sink (empty, not an error, when none were)."""
    return spark.read.schema(ARCHIVE_SCHEMA).format(fmt).load(path)


def read_json_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """A JSON-lines log (dead letters or quarantine) with its declared columns."""
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())
