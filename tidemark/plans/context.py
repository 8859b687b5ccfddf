"""Shared access to a data folder's tables and the table registry."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.parse import parse_changes
from tidemark.operators.records import on_topic
from tidemark.sources import read_records, read_table, table_path
from tidemark.spec import DEFAULT_SERVER, Registry, TableSpec

UTC = dt.timezone.utc


class Shop:
    """The tables of one change-data-capture data folder."""

    def __init__(self, spark: SparkSession, root: str, server: str = DEFAULT_SERVER):
        self.spark = spark
        self.root = root
        self.server = server

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def feed(self) -> DataFrame:
        """All broker records, every topic, redeliveries included."""
        return read_records(self.spark, self.path("change_feed"))

    @cached_property
    def registry(self) -> Registry:
        return Registry.from_table(self.table("capture_tables"))

    @property
    def state_buckets(self) -> int:
        """Buckets of a new state table: as many as the session deals shuffled data into."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def spec(self, name: str, version: int | None = 1) -> TableSpec:
        return self.registry.spec(name, version)

    def topic(self, name: str) -> str:
        return self.spec(name).topic(self.server)

    def records(self, name: str) -> DataFrame:
        """Records on the table's topic (exact match)."""
        return on_topic(self.feed, self.topic(name))

    def records_of(self, names: list[str]) -> DataFrame:
        """Records on the topics of several tables."""
        return on_topic(self.feed, [self.topic(n) for n in names])

    def events(self, name: str, version: int | None = 1, spec: TableSpec | None = None) -> DataFrame:
        """Records on the table's topic parsed with the given spec version (or a given spec)."""
        spec = spec or self.spec(name, version)
        return parse_changes(on_topic(self.feed, spec.topic(self.server)), spec)
