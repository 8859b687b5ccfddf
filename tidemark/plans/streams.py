"""Streaming jobs: replicate the change feed into archives, current state and dead letters.

Every job here runs real Structured Streaming queries over the feed folder.  The
`availableNow` trigger processes everything present and stops, which is how a backfill
or a scheduled catch-up runs; `CONTINUOUS` fires every 30 seconds for a live pipeline.
Outputs go to a fresh folder under the session's shared checkpoint folder, and each job
returns what its sinks committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import state as st
from tidemark.operators.parse import parse_changes
from tidemark.operators.records import on_topic
from tidemark.plans.context import UTC, Shop
from tidemark.sources import snapshot_to_changes, stream_records
from tidemark.spec import TableSpec
from tidemark.streaming.jobs import (
    BACKFILL,
    Trigger,
    await_all,
    read_archive,
    read_json_log,
    start_archive,
    start_current_state,
    start_dead_letters,
    start_quarantine,
)
from tidemark.streaming.replication import start_replication
from tidemark.streaming.state_table import StateTable
from tidemark.streaming.workspace import new_run_folder

# Rows of the first micro-batch of `bootstrap_state`: records appended before this instant.
FIRST_BATCH_BEFORE = dt.datetime(2026, 3, 3, tzinfo=UTC)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)

ARCHIVE_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "kafka_ts",
    "raw_value",
    "is_tombstone",
    "cdc_op",
    "cdc_ts_ms",
    "src_db",
    "src_table",
    "src_lsn",
    "src_tx_id",
    "tx_id",
    "event_time",
    "op_label",
    "processed_at",
    "year",
    "month",
    "day",
]


def feed_stream_path(shop: Shop) -> str:
    """The feed as a file-stream path: a file or a folder of record files."""
    return shop.path("change_feed") + "*"


def run_current_state(
    spark: SparkSession,
    input_path: str,
    state: StateTable,
    checkpoint: str,
    trigger: Trigger = BACKFILL,
    max_files_per_trigger: int | None = None,
    register_as: tuple[str | None, str] | None = None,
    quarantine_path: str | None = None,
    server: str = "dbserver1",
) -> None:
    """Run a current-state query over a feed folder until it stops (or fails).

    With `quarantine_path`, a quarantine query for the same table runs alongside with
    its own checkpoint (`<checkpoint>_quarantine`), setting invalid records aside.
    """
    records = stream_records(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    queries = [start_current_state(records, state, checkpoint, trigger, server=server, register_as=register_as)]
    if quarantine_path is not None:
        spec = state.spec
        queries.append(
            start_quarantine(
                stream_records(spark, input_path, max_files_per_trigger=max_files_per_trigger),
                {spec.topic(server): spec},
                quarantine_path,
                f"{checkpoint}_quarantine",
                trigger,
            )
        )
    await_all(spark, queries)


def _stream_state(
    spark: SparkSession, root: str, table: str, name: str, database: str | None = None
) -> tuple[StateTable, str]:
    shop = Shop(spark, root)
    spec = shop.spec(table)
    run = new_run_folder(spark, f"{table}_state")
    state = StateTable(spark, f"{run}/current/{table}", spec, shop.state_buckets)
    run_current_state(
        spark,
        feed_stream_path(shop),
        state,
        f"{run}/checkpoints/{table}_state",
        register_as=(database, name),
        quarantine_path=f"{run}/quarantine/{table}",
        server=shop.server,
    )
    return state, state.register(name, database)


def orders_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the orders current-state table and return its live rows."""
    return _stream_state(spark, root, "orders", "orders")[0].rows()


def customers_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the customers current-state table and return its live rows."""
    return _stream_state(spark, root, "customers", "customers")[0].rows()


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Ad hoc SQL over the registered orders state: live orders per exact status."""
    _, name = _stream_state(spark, root, "orders", "orders")
    return spark.sql(f"SELECT status, COUNT(*) AS orders FROM {name} GROUP BY status")


def register_table(spark: SparkSession, root: str, database: str = "shop") -> DataFrame:
    """Run the orders and customers state jobs, register both, and count rows by name."""
    parts = []
    for table in ("orders", "customers"):
        state, qualified = _stream_state(spark, root, table, table, database)
        name = state.path.rsplit("/", 1)[-1]
        parts.append(
            spark.table(qualified)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(database).alias("database"), F.lit(name).alias("table_name"), "row_count")
        )
    return parts[0].unionByName(parts[1])


def products_current_state(spark: SparkSession, root: str, snapshot_lsn: int = 0) -> DataFrame:
    """Seed products state from the bulk export, then stream the flat products topic on top.

    Any change outranks the export, even one without a log position, so exported rows are
    stored without one. They are returned with `snapshot_lsn`.
    """
    shop = Shop(spark, root)
    spec = shop.spec("products")
    run = new_run_folder(spark, "products_state")
    state = StateTable(spark, f"{run}/current/products", spec, shop.state_buckets)
    state.seed(snapshot_candidates(shop.table("product_export"), spec))
    run_current_state(
        spark,
        feed_stream_path(shop),
        state,
        f"{run}/checkpoints/products_state",
        register_as=(None, "products"),
        server=shop.server,
    )
    state.register("products")
    rows = state.rows(spec.row_fields + ["_cdc_event_time", "_cdc_op", "_cdc_lsn", "_cdc_offset"])
    exported = F.col("_cdc_offset").isNull()
    return rows.withColumn("_cdc_lsn", F.when(exported, F.lit(snapshot_lsn).cast("bigint")).otherwise(F.col("_cdc_lsn"))).drop("_cdc_offset")


def snapshot_candidates(export: DataFrame, spec: TableSpec) -> DataFrame:
    """State candidates for a bulk export: snapshot events timed by each row's `updated_at`."""
    events = snapshot_to_changes(export, spec, lsn=None).withColumn(
        "cdc_ts_ms", F.col("after.updated_at")
    ).withColumns({"offset": F.lit(None).cast("bigint"), "_row": F.col("after")})
    return st.change_candidates(events, spec)


def change_archive(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream every non-tombstone record of a table into its date-partitioned archive."""
    shop = Shop(spark, root)
    run = new_run_folder(spark, f"{table}_archive")
    path = f"{run}/raw/{table}"
    records = stream_records(spark, feed_stream_path(shop))
    q = start_archive(records, shop.spec(table), path, f"{run}/checkpoints/{table}_archive", BACKFILL, shop.server)
    await_all(spark, [q])
    return read_archive(spark, path).select(*ARCHIVE_COLUMNS)


def orders_change_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stream every non-tombstone orders record into the date-partitioned archive."""
    return change_archive(spark, root, "orders")


def customers_change_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stream every non-tombstone customers record into the date-partitioned archive."""
    return change_archive(spark, root, "customers")


def products_change_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the flat products topic; its records carry LSN, table and commit time inline."""
    return change_archive(spark, root, "products")


def dead_letter_stream(spark: SparkSession, root: str) -> DataFrame:
    """The null-value dead-letter rule over the subscribed topics, run as its own stream."""
    shop = Shop(spark, root)
    run = new_run_folder(spark, "dead_letters")
    path = f"{run}/dlq"
    topics = list(shop.registry.topics(shop.server, subscribed_only=True))
    records = stream_records(spark, feed_stream_path(shop))
    q = start_dead_letters(records, topics, path, f"{run}/checkpoints/dlq", BACKFILL)
    await_all(spark, [q])
    return read_json_log(spark, path, DEAD_LETTER_SCHEMA)


def quarantine_stream(spark: SparkSession, root: str) -> DataFrame:
    """Divert every record of the subscribed tables that cannot be applied, with one reason.

    All other records go on to each table's archive and current state.
    """
    shop = Shop(spark, root)
    run = new_run_folder(spark, "quarantine")
    src = feed_stream_path(shop)
    rep = start_replication(
        spark, shop.registry, lambda topics: stream_records(spark, src), run, f"{run}/checkpoints",
        shop.state_buckets, BACKFILL, shop.server, latest_specs=False,
    )
    await_all(spark, rep.queries)
    return read_json_log(spark, rep.dead_letters, QUARANTINE_SCHEMA)


def bootstrap_state(spark: SparkSession, root: str, before: dt.datetime = FIRST_BATCH_BEFORE) -> DataFrame:
    """Create the orders state from a first micro-batch when no target exists yet.

    The first batch is the records appended before `before`.  Its deletes are honoured:
    the batch is reduced as a whole, so a delete after an insert leaves no row.
    """
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    run = new_run_folder(spark, "orders_bootstrap")
    state = StateTable(spark, f"{run}/current/orders", spec, shop.state_buckets)
    batch = on_topic(shop.feed, spec.topic(shop.server)).filter(F.col("timestamp") < F.lit(before))
    state.apply(parse_changes(batch, spec))
    return state.rows()


def rebuild_state_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write the orders archive from the feed, then rebuild current state from it alone."""
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    run = new_run_folder(spark, "orders_rebuild")
    path = f"{run}/raw/orders"
    records = stream_records(spark, feed_stream_path(shop))
    q = start_archive(records, spec, path, f"{run}/checkpoints/orders_archive", BACKFILL, shop.server)
    await_all(spark, [q])
    archived = read_archive(spark, path).select("topic", "partition", "offset", "kafka_ts", "raw_value")
    rebuilt = st.current_state(parse_changes(archived, spec), spec)
    return rebuilt.drop("_cdc_processed_at")


def replicate_tables(spark: SparkSession, root: str, trigger: Trigger = BACKFILL) -> DataFrame:
    """Fan the change stream out: one quarantine log, plus an archive and a state per table.

    Tables and topics come from the registry (subscribed tables only).  Each sink is its
    own query with its own checkpoint; all run concurrently and the job fails if any does.
    Returns the number of rows each sink holds afterwards.
    """
    shop = Shop(spark, root)
    run = new_run_folder(spark, "replicate")
    src = feed_stream_path(shop)
    rep = start_replication(
        spark, shop.registry, lambda topics: stream_records(spark, src), run, f"{run}/checkpoints", shop.state_buckets, trigger, shop.server
    )
    await_all(spark, rep.queries)
    parts = [
        read_json_log(spark, rep.dead_letters, QUARANTINE_SCHEMA)
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.regexp_extract("topic", r"([^.]+)$", 1).alias("table_name"), F.lit("dead_letters").alias("sink"), "rows")
    ]
    for name, state in rep.states.items():
        parts.append(
            read_archive(spark, rep.archives[name])
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), F.lit("archive").alias("sink"), "rows")
        )
        parts.append(
            state.rows()
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), F.lit("current_state").alias("sink"), "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "bootstrap_state",
    "change_archive",
    "customers_change_archive",
    "customers_current_state",
    "dead_letter_stream",
    "orders_by_status",
    "orders_change_archive",
    "orders_current_state",
    "products_change_archive",
    "products_current_state",
    "quarantine_stream",
    "rebuild_state_from_archive",
    "register_table",
    "replicate_tables",
    "run_current_state",
]
