"""Jobs for auditors and downstream loaders: what changed, from what to what, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import state as st
from tidemark.operators.audit import field_changes, field_values, logged_changes, net_changes
from tidemark.operators.ordering import prior_max
from tidemark.operators.parse import parse_changes
from tidemark.operators.records import on_topic
from tidemark.plans.context import Shop
from tidemark.sources import read_records
from tidemark.spec import TableSpec
from tidemark.streaming.workspace import new_run_folder


def field_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every customer or order that changed: when, from what and to what."""
    shop = Shop(spark, root)

    def values(table: str) -> DataFrame:
        spec = shop.spec(table)
        return field_values(logged_changes(shop.events(table), spec), spec).withColumn("table_name", F.lit(table))

    changed = field_changes(values("orders").unionByName(values("customers")), ["table_name", "id"])
    return changed.select(
        "table_name", "partition", "offset", "field", "id", F.col("cdc_op").alias("op"), "old_value", "new_value",
        F.timestamp_millis("src_ts_ms").alias("changed_at"),
    )


def orders_with_customer_then(spark: SparkSession, root: str) -> DataFrame:
    """Each newly placed order with its customer as of that moment in the log, not as of today.

    Orders and customers' changes are put in one sequence for each customer, in which an
    order finds the latest change before it. A customer with very many orders is spread
    over tasks.
    """
    shop = Shop(spark, root)
    customers = logged_changes(shop.events("customers"), shop.spec("customers"))
    orders = logged_changes(shop.events("orders"), shop.spec("orders")).filter(F.col("cdc_op") == "c")
    contact = ("name", "email", "phone")
    versions = customers.select(
        F.col("id").alias("customer_id"),
        F.struct("src_lsn", F.lit(0).alias("turn")).alias("at"),  # before an order at the same position
        F.struct("src_lsn", "offset", "partition", "cdc_op", *[F.col("row")[c].alias(c) for c in contact]).alias("version"),
    )
    placed = orders.select(
        F.col("row.customer_id").alias("customer_id"),
        F.struct("src_lsn", F.lit(1).alias("turn")).alias("at"),
        F.struct("partition", "offset", "id", F.timestamp_millis("src_ts_ms").alias("placed_at")).alias("placed"),
    )
    both = versions.unionByName(placed, allowMissingColumns=True)
    found = prior_max(both, ["customer_id"], "at", "version", "then").filter(F.col("placed").isNotNull())
    exists = F.coalesce(F.col("then.cdc_op") != "d", F.lit(False))
    return found.select(
        "placed.partition", "placed.offset", "placed.id", "customer_id", "placed.placed_at", exists.alias("customer_found"),
        *[F.when(exists, F.col("then")[c]).alias(f"customer_{c}") for c in contact],
    )


def write_net_changes(records: DataFrame, spec: TableSpec, folder: str, last: str | None = None) -> DataFrame:
    """Write the net effect of `records` to `folder`, along with the state that the next run starts from.

    `last` is the folder of the run before; a first run has none. A run that fails leaves that
    folder as it was and can be repeated in a new one.
    """
    spark = records.sparkSession
    winners = st.latest_changes(parse_changes(records, spec), spec)
    winners.write.parquet(f"{folder}/winners")
    winners = spark.read.schema(winners.schema).parquet(f"{folder}/winners")
    before = spark.read.schema(winners.schema).parquet(f"{last}/state") if last else winners.limit(0)
    st.merge_winners(before, winners, spec).write.parquet(f"{folder}/state")
    changes = net_changes(before, winners, spec)
    changes.write.parquet(f"{folder}/changes")
    return spark.read.schema(changes.schema).parquet(f"{folder}/changes")


def orders_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """One insert, update or delete for each order that the second part of the feed really changed."""
    shop = Shop(spark, root)
    spec, runs = shop.spec("orders"), new_run_folder(spark, "orders_net_changes")
    write_net_changes(shop.records("orders"), spec, f"{runs}/1")
    since = on_topic(read_records(spark, shop.path("change_feed_next")), shop.topic("orders"))
    found = write_net_changes(since, spec, f"{runs}/2", last=f"{runs}/1")
    return found.select("id", "action", *[f for f in spec.row_fields if f != "id"], "_cdc_lsn")
