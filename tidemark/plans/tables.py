"""Jobs that derive or maintain whole tables: wide orders, order history, compaction, comparison."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import job
from tidemark.operators import state as st
from tidemark.operators.erase import erase_rows
from tidemark.operators.ordering import following
from tidemark.operators.parse import valid_changes
from tidemark.operators.records import dedupe_positions
from tidemark.plans.context import UTC, Shop
from tidemark.plans.streams import QUARANTINE_SCHEMA, feed_stream_path, snapshot_candidates
from tidemark.sources import stream_records
from tidemark.streaming.jobs import (
    ARCHIVE_SCHEMA,
    BACKFILL,
    await_all,
    read_archive,
    read_json_log,
    start_archive,
    start_current_state,
)
from tidemark.streaming.state_table import StateTable
from tidemark.streaming.workspace import new_run_folder, remove_own_folder

log = logging.getLogger(__name__)

# Delete markers are kept as long as the broker may still deliver an older change.
MARKER_RETENTION = dt.timedelta(days=7)
COMPACTED_AS_OF = dt.datetime(2026, 3, 16, tzinfo=UTC)


def orders_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each order with the time span in which it was valid.

    Versions follow the log position, not arrival. A delete ends a version and has none
    of its own.
    """
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    changes = valid_changes(shop.events("orders"), spec).filter(F.col("src_lsn").isNotNull())
    changes = dedupe_positions(
        changes.select("topic", "partition", "offset", "id", "after", "cdc_op", "src_lsn", "src_ts_ms")
    )
    versions = following(changes, list(spec.keys), ["src_lsn", "offset", "partition"], "src_ts_ms", "next")
    return versions.filter(F.col("cdc_op") != "d").select(
        "partition",
        "offset",
        *[F.col("after")[f].alias(f) for f in spec.row_fields],
        "cdc_op",
        "src_lsn",
        F.timestamp_millis("src_ts_ms").alias("valid_from"),
        F.timestamp_millis("next.src_ts_ms").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Live orders with their customer and product; `*_found` is false where the reference leads nowhere."""
    shop = Shop(spark, root)
    orders, customers, products = (shop.spec(t) for t in ("orders", "customers", "products"))
    changes = st.latest_changes(shop.events("products"), products)
    exported = snapshot_candidates(shop.table("product_export"), products)
    live_products = st.live_rows(st.reduce_latest(exported.unionByName(changes), products), products)
    customer = st.current_state(shop.events("customers"), customers).select(
        F.col("id").alias("customer_id"),
        F.lit(True).alias("customer_found"),
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
    )
    product = live_products.select(
        F.col("id").alias("product_id"),
        F.lit(True).alias("product_found"),
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
    )
    return (
        st.current_state(shop.events("orders"), orders)
        .join(customer, "customer_id", "left")
        .join(product, "product_id", "left")
        .select(
            "id", "status", "quantity", "total_price", "created_at",
            "customer_id", F.coalesce("customer_found", F.lit(False)).alias("customer_found"), "customer_name", "customer_email",
            "product_id", F.coalesce("product_found", F.lit(False)).alias("product_found"), "product_name", "product_category",
        )
    )


def state_diff_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Orders that differ between the stored state and a rebuilt one, write times aside."""
    shop = Shop(spark, root)
    return st.state_diff(shop.table("order_state"), shop.table("order_state_rebuilt"), shop.spec("orders"))


def _rows_and_markers(state: DataFrame) -> str:
    rows, markers = state.agg(F.count("*"), F.count_if(F.col("_cdc_op") == "d")).first()
    return f"{rows} rows, {markers} of them delete markers"


def compact_orders_state(spark: SparkSession, root: str, as_of: dt.datetime = COMPACTED_AS_OF) -> DataFrame:
    """Fold the generations of the stored orders state into one, written to a folder of its own.

    The old generations are only read, so a job that stops halfway leaves them as they
    were. Row and marker counts are logged before and after.
    """
    shop = Shop(spark, root)
    generations = shop.table("order_state_generations")
    log.info("orders state before compaction: %s", _rows_and_markers(generations))
    path = new_run_folder(spark, "orders_compacted")
    st.fold_generations(generations, shop.spec("orders"), as_of - MARKER_RETENTION).write.parquet(path)
    compacted = spark.read.parquet(path)
    log.info("orders state after compaction: %s", _rows_and_markers(compacted))
    return compacted


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Archive customers' changes, then rewrite the archive without the values of deleted customers.

    The rewritten archive is complete before the first one is removed, so a job that stops
    halfway leaves one that can be read.
    """
    shop = Shop(spark, root)
    spec = shop.spec("customers")
    run = new_run_folder(spark, "customers_erased")
    state = StateTable(spark, f"{run}/current/customers", spec, shop.state_buckets)
    first, clean = f"{run}/raw/customers", f"{run}/erased/customers"
    records = stream_records(spark, feed_stream_path(shop))
    archiving = start_archive(records, spec, first, f"{run}/checkpoints/archive", BACKFILL, shop.server)
    await_all(spark, [archiving, start_current_state(records, state, f"{run}/checkpoints/state", BACKFILL, shop.server)])
    winners = state.stored()
    if winners is None:
        winners = spark.createDataFrame([], T.StructType([*spec.key_fields, T.StructField("_cdc_op", T.StringType())]))
    erased = erase_rows(read_archive(spark, first), winners.filter(F.col("_cdc_op") == "d"), spec)
    erased.write.partitionBy("year", "month", "day").parquet(clean)
    remove_own_folder(spark, first)
    schema = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("erased", T.BooleanType())])
    return spark.read.schema(schema).parquet(clean).select("partition", "offset", "kafka_ts", "raw_value", "erased")


def replication_job(spark: SparkSession, root: str, archive_format: str = "parquet") -> DataFrame:
    """Run the submitted job over both parts of the feed; count what reached each table's sinks."""
    shop = Shop(spark, root)
    settings = job.Settings(
        feed=f"{root.rstrip('/')}/change_feed*.parquet",
        registry=shop.path("capture_tables"),
        target=new_run_folder(spark, "replication"),
        archive_format=archive_format,
        once=True,
    )
    running = job.start(spark, settings)
    await_all(spark, running.queries)
    failed = read_json_log(spark, running.dead_letters, QUARANTINE_SCHEMA)
    topics = {state.spec.topic(shop.server): name for name, state in running.states.items()}
    table = F.element_at(F.create_map(*[F.lit(x) for pair in topics.items() for x in pair]), F.col("topic"))
    # A table without records has its row too.
    subscribed = spark.createDataFrame([(name, None) for name in running.states], "table_name string, sink string")
    sinks = [subscribed, failed.select(table, F.lit("quarantined"))]
    for name, state in running.states.items():
        archive = read_archive(spark, running.archives[name], archive_format)
        sinks.append(archive.select(F.lit(name), F.lit("archived")))
        sinks.append(state.rows().select(F.lit(name), F.lit("live_rows")))
    reached = [F.count_if(F.col("sink") == sink).alias(sink) for sink in ("archived", "quarantined", "live_rows")]
    return reduce(DataFrame.union, sinks).groupBy("table_name").agg(*reached)
