"""Operators on broker records before any JSON is parsed.

All of these are narrow transformations (filter / project) except `dedupe_positions`,
which shuffles on the record position (topic, partition, offset).  Positions are
unique up to redelivery, so that shuffle has no hot key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import decode_utf8
from tidemark.spec import TableSpec

POSITION = ["topic", "partition", "offset"]

# Topic prefixes of connector-internal traffic: heartbeats and connector error topics.
INTERNAL_TOPIC_PREFIXES = ("__", "debezium")


def project_records(feed: DataFrame) -> DataFrame:
    """Keep the coordinates, rename `timestamp` to `kafka_ts`, decode the value as text."""
    return feed.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        decode_utf8("value").alias("raw_value"),
    )


def decode_values(feed: DataFrame) -> DataFrame:
    """Value bytes as UTF-8 text (invalid sequences replaced) and the byte length."""
    return feed.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("value").alias("raw_value"),
        F.length("value").alias("n_bytes"),
    )


def is_tombstone(value: Column | str = "value") -> Column:
    """A record whose value is null.  An empty value is not a tombstone."""
    return (F.col(value) if isinstance(value, str) else value).isNull()


def drop_tombstones(records: DataFrame, value: str = "value") -> DataFrame:
    """Remove null-valued records from a table's stream."""
    return records.filter(~is_tombstone(value))


def on_topic(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Records whose topic equals one of the given names exactly (no substring match)."""
    if isinstance(topics, str):
        return records.filter(F.col("topic") == topics)
    return records.filter(F.col("topic").isin(list(topics)))


def drop_internal_topics(records: DataFrame, prefixes: Iterable[str] = INTERNAL_TOPIC_PREFIXES) -> DataFrame:
    """Exclude heartbeat and connector-error topics (case-sensitive prefix tests)."""
    cond = F.lit(True)
    for p in prefixes:
        cond = cond & ~F.col("topic").startswith(p)
    return records.filter(cond)


def route_by_table(records: DataFrame, topics: Mapping[str, TableSpec]) -> DataFrame:
    """Tag each record of a registered topic with its table name; other topics give no rows.

    The topic map comes from the registry, so routing is a literal IN filter plus a CASE
    expression: no join and nothing broadcast.
    """
    names = list(topics)
    label = F
    for t, spec in topics.items():
        label = label.when(F.col("topic") == t, F.lit(spec.name))
    table = label.otherwise(F.lit(None)) if names else F.lit(None).cast("string")
    return on_topic(records, names).withColumn("table_name", table)


def dedupe_positions(records: DataFrame, position: list[str] = POSITION) -> DataFrame:
    """Keep one copy of each broker position; redeliveries are exact copies."""
    return records.dropDuplicates(position)


def expire_before(rows: DataFrame, time_col: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Age-based retention: keep rows at or after `as_of - days` (all columns unchanged)."""
    cutoff = as_of - dt.timedelta(days=days)
    return rows.filter(F.col(time_col) >= F.lit(cutoff).cast("timestamp"))

