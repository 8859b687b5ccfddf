"""Batch jobs over the stored orders state and the orders change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import state as st
from tidemark.operators.parse import valid_changes
from tidemark.plans.context import UTC, Shop

# Instant the orders state is reconstructed at by `state_as_of` unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2026, 3, 9, tzinfo=UTC)


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply every valid orders change to the stored orders state, greatest LSN winning per id."""
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    return st.apply_changes(shop.table("order_state"), shop.events("orders"), spec)


def merge_evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """As `apply_changes`, but changes are read with the widest orders spec.

    Columns the new spec adds (here `coupon_code`) are appended to the stored state;
    stored rows that never carried them get null.
    """
    shop = Shop(spark, root)
    spec = shop.registry.latest("orders")
    return st.apply_changes(shop.table("order_state"), shop.events("orders", spec.version), spec)


def orders_unordered_merge(spark: SparkSession, root: str) -> DataFrame:
    """The unordered batch merge on stored state: upsert the latest change per id, then delete.

    No log position is compared with stored rows, and every id deleted anywhere in the
    batch is removed even when a newer change re-inserted it.
    """
    shop = Shop(spark, root)
    events = shop.events("orders").filter(~F.col("_no_payload"))
    return st.unordered_merge(shop.table("order_state"), events, shop.spec("orders"))


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Replace or insert stored rows with the latest upsert per id; deletes ignored."""
    shop = Shop(spark, root)
    return st.merge_upsert(shop.table("order_state"), shop.events("orders"), shop.spec("orders"))


def hard_delete(spark: SparkSession, root: str) -> DataFrame:
    """Remove stored orders whose id is deleted anywhere in the feed; LSNs not compared."""
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    return st.hard_delete(shop.table("order_state"), st.delete_keys(shop.events("orders"), spec), spec)


def unordered_vs_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose presence or LSN differs between the unordered merge and the log-ordered apply.

    Sizes the effect of moving a table from the unordered merge to the log-ordered one.
    """
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    target = shop.table("order_state")
    events = shop.events("orders")
    ref = st.unordered_merge(target, events.filter(~F.col("_no_payload")), spec).select(
        "id", F.lit(True).alias("in_reference"), F.col("_cdc_lsn").alias("reference_lsn")
    )
    cor = st.apply_changes(target, events, spec).select(
        "id", F.lit(True).alias("in_corrected"), F.col("_cdc_lsn").alias("corrected_lsn")
    )
    both = ref.filter(F.col("id").isNotNull()).join(cor, "id", "full_outer")
    in_ref = F.coalesce(F.col("in_reference"), F.lit(False))
    in_cor = F.coalesce(F.col("in_corrected"), F.lit(False))
    differs = (in_ref != in_cor) | ~F.col("reference_lsn").eqNullSafe(F.col("corrected_lsn"))
    return both.select(
        "id",
        in_ref.alias("in_reference"),
        in_cor.alias("in_corrected"),
        "reference_lsn",
        "corrected_lsn",
    ).filter(differs)


def state_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders state as it stood at an instant: stored rows plus changes committed before it."""
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    cutoff_ms = int(as_of.timestamp() * 1000)
    events = shop.events("orders").filter(F.col("src_ts_ms").isNotNull() & (F.col("src_ts_ms") < cutoff_ms))
    out = st.apply_changes(shop.table("order_state"), events, spec)
    return out.select(*spec.row_fields, "_cdc_op", "_cdc_lsn")


def stale_state_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders that no valid change ever mentions, which no change will ever remove."""
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    keys = spec.keys_only()
    mentioned = valid_changes(shop.events("orders", spec=keys), keys, strict=False).select("id").distinct()
    return (
        shop.table("order_state")
        .join(mentioned, "id", "left_anti")
        .select("id", "status", "updated_at", "_cdc_lsn")
    )


def preview_table(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first `n` live orders by id: the ad hoc look at current state (a top-n, not a sort)."""
    shop = Shop(spark, root)
    spec = shop.spec("orders")
    live = st.current_state(shop.events("orders"), spec)
    return live.orderBy("id").limit(n).select(*spec.row_fields)
