"""Batch jobs over the broker records: decoding, routing, parsing and rewriting changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import audit_stamp, date_parts, decimal_text, epoch_millis
from tidemark.functions import event_time as to_event_time
from tidemark.functions import op_label as label_op
from tidemark.functions import parse_decimal, topic_name as make_topic
from tidemark.operators import records as rec
from tidemark.operators import rewrite as rw
from tidemark.operators import state as st
from tidemark.operators.parse import deletes, parse_changes, parse_mixed, upserts
from tidemark.plans.context import UTC, Shop
from tidemark.sources import snapshot_to_changes as to_snapshot

# Snapshot position and time given to exported rows by `snapshot_to_changes`.
SNAPSHOT_LSN = 0
SNAPSHOT_TS_MS = 1772406000000
# Reference instants of the retention jobs.
CHANGE_RETENTION_AS_OF = dt.datetime(2026, 3, 16, tzinfo=UTC)
CHANGE_RETENTION_DAYS = 7
DEAD_LETTER_AS_OF = dt.datetime(2026, 3, 2, tzinfo=UTC)
DEAD_LETTER_RETENTION_DAYS = 60
# Allow-list of `schema.table` names for `include_tables`.
INCLUDED_TABLES = ("public.orders", "public.customers")


def project_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record's coordinates, broker time as `kafka_ts`, and its value as text."""
    return rec.project_records(Shop(spark, root).feed)


def decode_value(spark: SparkSession, root: str) -> DataFrame:
    """Every record's value decoded as UTF-8 text, with its length in bytes."""
    return rec.decode_values(Shop(spark, root).feed)


def drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Orders records without the null-valued ones."""
    shop = Shop(spark, root)
    return rec.project_records(rec.drop_tombstones(shop.records("orders"))).select(
        "topic", "partition", "offset", "raw_value"
    )


def drop_internal_topics(spark: SparkSession, root: str) -> DataFrame:
    """The feed without heartbeat and connector-error topics."""
    feed = rec.drop_internal_topics(Shop(spark, root).feed)
    return feed.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"))


def route_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Records of registered, subscribed tables tagged with their table name."""
    shop = Shop(spark, root)
    routed = rec.route_by_table(shop.feed, shop.registry.topics(shop.server, subscribed_only=True))
    return routed.select("table_name", "topic", "partition", "offset")


def include_tables(spark: SparkSession, root: str, allow: tuple[str, ...] = INCLUDED_TABLES) -> DataFrame:
    """Changes whose source `schema.table` is on an allow-list (the source block decides)."""
    return rw.include_tables(Shop(spark, root).feed, list(allow))


def parse_changes_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders records decoded against the registered row schema, both images as structs."""
    shop = Shop(spark, root)
    return shop.events("orders").select(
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
        "before",
        "after",
        "tx_id",
    )


def flatten_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Customers envelopes lifted into columns: op, times, source position, both image keys."""
    shop = Shop(spark, root)
    spec = shop.spec("customers")
    events = parse_changes(rec.drop_tombstones(shop.records("customers")), spec)
    return events.select(
        "partition",
        "offset",
        "cdc_op",
        "cdc_ts_ms",
        "src_ts_ms",
        "src_db",
        "src_schema",
        "src_table",
        "src_lsn",
        "src_tx_id",
        "tx_id",
        F.col("before.id").alias("before_id"),
        F.col("after.id").alias("after_id"),
    )


def parse_flat_changes(spark: SparkSession, root: str) -> DataFrame:
    """Flat products records as change events with rebuilt before and after images."""
    shop = Shop(spark, root)
    spec = shop.spec("products")
    events = parse_changes(shop.records("products"), spec)
    return events.filter(~F.col("_no_payload") & F.col("cdc_op").isNotNull()).select(
        "partition", "offset", "cdc_op", "src_lsn", "cdc_ts_ms", "src_table", "deleted", "before", "after"
    )


def unwrap_new_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders upserts as flat new rows with `__op`, `__table`, `__lsn`, `__source_ts_ms`."""
    shop = Shop(spark, root)
    return rw.unwrap_new_state(shop.events("orders"), shop.spec("orders"))


def rewrite_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Orders changes flattened with deletes kept as before images marked `__deleted`."""
    shop = Shop(spark, root)
    return rw.rewrite_deletes(shop.events("orders"), shop.spec("orders"))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each orders record's `payload.ts_ms` as an exact timestamp."""
    shop = Shop(spark, root)
    events = parse_changes(rec.drop_tombstones(shop.records("orders")), shop.spec("orders"))
    return events.select("partition", "offset", "cdc_ts_ms", to_event_time("cdc_ts_ms").alias("event_time"))


def op_label(spark: SparkSession, root: str) -> DataFrame:
    """Operation codes of orders and customers records with their labels."""
    shop = Shop(spark, root)
    tables = ["orders", "customers"]
    specs = {shop.topic(t): shop.spec(t).keys_only() for t in tables}
    events = parse_mixed(rec.drop_tombstones(shop.records_of(tables)), specs)
    return events.select("topic", "partition", "offset", "cdc_op", label_op("cdc_op").alias("op_label"))


def date_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Archive partition values (UTC year, month, day) of each orders record's event time."""
    shop = Shop(spark, root)
    events = parse_changes(rec.drop_tombstones(shop.records("orders")), shop.spec("orders"))
    return events.select("partition", "offset", "cdc_ts_ms", *date_parts("cdc_ts_ms"))


def audit_stamp_orders(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Every orders record stamped with the run's processing time (or a fixed clock)."""
    shop = Shop(spark, root)
    return shop.records("orders").select("partition", "offset", audit_stamp(clock).alias("processed_at"))


def select_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and snapshot events of orders that carry an after image."""
    shop = Shop(spark, root)
    return upserts(shop.events("orders")).select(
        "partition", "offset", "cdc_op", "src_lsn", F.col("after.id").alias("id")
    )


def select_deletes(spark: SparkSession, root: str) -> DataFrame:
    """The key of each orders delete event that carries a before image."""
    shop = Shop(spark, root)
    return deletes(shop.events("orders")).select("partition", "offset", "src_lsn", F.col("before.id").alias("id"))


def distinct_delete_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deletes of one orders key collapsed into one key."""
    shop = Shop(spark, root)
    return st.delete_keys(shop.events("orders"), shop.spec("orders"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The highest-LSN orders upsert per key, null LSNs last, ties to the later offset."""
    shop = Shop(spark, root)
    latest = st.latest_upserts(shop.events("orders"), shop.spec("orders"))
    return latest.select(
        "id",
        F.col("_u.partition").alias("partition"),
        F.col("_u.offset").alias("offset"),
        F.col("_u.lsn").alias("src_lsn"),
        F.col("_u.op").alias("cdc_op"),
    )


def rows_with_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each orders upsert's after image as columns plus the four lineage columns."""
    shop = Shop(spark, root)
    return st.rows_with_lineage(shop.events("orders"), shop.spec("orders"))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct upsert keys and distinct delete keys of the orders feed as one batch."""
    shop = Shop(spark, root)
    events = parse_changes(rec.drop_tombstones(shop.records("orders")), shop.spec("orders"))
    return st.batch_counts(events, shop.spec("orders"))


def emit_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Orders records, each delete followed by a null-valued tombstone for the same key."""
    shop = Shop(spark, root)
    out = rw.emit_tombstones(rec.drop_tombstones(shop.records("orders")), shop.spec("orders"))
    # Redeliveries are exact copies: remove them after parsing, on small columns only.
    return rec.dedupe_positions(out, ["topic", "partition", "offset", "is_tombstone"]).drop("topic")


def expire_change_records(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = CHANGE_RETENTION_AS_OF,
    days: int = CHANGE_RETENTION_DAYS,
) -> DataFrame:
    """Change records appended within the retention window before `as_of`."""
    return rec.expire_before(Shop(spark, root).feed, "timestamp", as_of, days)


def expire_dead_letters(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = DEAD_LETTER_AS_OF,
    days: int = DEAD_LETTER_RETENTION_DAYS,
) -> DataFrame:
    """Dead letters no older than the retention window at `as_of`."""
    return rec.expire_before(Shop(spark, root).table("dlq_history"), "failed_at", as_of, days)


def decimal_strings(spark: SparkSession, root: str) -> DataFrame:
    """Exported prices as exact decimals and back as canonical two-decimal text."""
    export = Shop(spark, root).table("product_export")
    dec = parse_decimal("price")
    return export.select("id", "price", dec.alias("price_dec"), decimal_text(dec).alias("price_text"))


def epoch_temporals(spark: SparkSession, root: str) -> DataFrame:
    """Stored order times as UTC timestamps, and back to epoch milliseconds."""
    state = Shop(spark, root).table("order_state")
    return state.select(
        "id",
        to_event_time("created_at").alias("created_ts"),
        to_event_time("updated_at").alias("updated_ts"),
        epoch_millis(to_event_time("updated_at")).alias("updated_ms"),
    )


def topic_name(spark: SparkSession, root: str) -> DataFrame:
    """Each registered table's topic: server, schema and table joined with dots."""
    shop = Shop(spark, root)
    tables = shop.table("capture_tables").select("table_name", "schema_name").distinct()
    return tables.select("table_name", "schema_name", make_topic(F.lit(shop.server), "schema_name", "table_name").alias("topic"))


def snapshot_to_changes(
    spark: SparkSession, root: str, lsn: int = SNAPSHOT_LSN, ts_ms: int = SNAPSHOT_TS_MS
) -> DataFrame:
    """The products export as snapshot change events that seed the change log."""
    shop = Shop(spark, root)
    return to_snapshot(shop.table("product_export"), shop.spec("products"), lsn, ts_ms)
