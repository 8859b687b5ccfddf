"""The replication job to submit: every sink of every subscribed table, from named settings.

    python -m tidemark.job --feed ... --registry ... --target ...

`spark.checkpoint.dir` must name a shared folder in Spark's configuration. A restart with the same settings goes on where each sink stopped.
"""

from __future__ import annotations

import argparse
import logging
from dataclasses import MISSING, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.feed import stream_kafka, stream_records
from tidemark.spec import DEFAULT_SERVER, Registry
from tidemark.streaming.jobs import BACKFILL, DEFAULT_INTERVAL, Trigger, await_all
from tidemark.streaming.replication import Replication, start_replication


@dataclass(frozen=True)
class Settings:
    """Settings of a replication job; each is a command-line option of the same name."""

    feed: str  # folder of record files, or the broker's servers with `kafka`
    registry: str  # Parquet table of captured tables
    target: str  # folder of archives, states and the dead-letter log
    checkpoints: str = ""  # by default, a folder below the target
    topics: str = ""  # comma-separated; by default those of all subscribed tables
    starting_position: str = "earliest"  # of a first run from a broker; files are always read from the first
    database: str = ""  # where the states are registered
    archive_format: str = "parquet"
    server: str = DEFAULT_SERVER
    interval: str = DEFAULT_INTERVAL
    batch_cap: int = 0  # records in a batch from a broker, or files in one from a folder; 0 for no cap
    state_buckets: int = 0  # by default, as many as the session's shuffle partitions
    kafka: bool = False
    once: bool = False  # stop after everything that is there, instead of going on every interval


def start(spark: SparkSession, settings: Settings) -> Replication:
    """Start all sinks and return their handles."""

    def source(topics: list[str]) -> DataFrame:
        cap = settings.batch_cap or None
        if settings.kafka:
            return stream_kafka(spark, settings.feed, topics, settings.starting_position, cap)
        return stream_records(spark, settings.feed, cap)

    return start_replication(
        spark,
        Registry.from_table(spark.read.parquet(settings.registry)),
        source,
        settings.target,
        settings.checkpoints or f"{settings.target}/checkpoints",
        settings.state_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
        BACKFILL if settings.once else Trigger(settings.interval),
        settings.server,
        settings.database or None,
        latest_specs=False,
        archive_format=settings.archive_format,
        only_topics=settings.topics.split(",") if settings.topics else None,
        log_counts=True,
    )


def read_settings(arguments: list[str] | None = None) -> Settings:
    parser = argparse.ArgumentParser(prog="tidemark.job", description="Replicate a change feed.")
    for f in fields(Settings):
        name = f"--{f.name.replace('_', '-')}"
        if f.default is MISSING:
            parser.add_argument(name, required=True)
        elif isinstance(f.default, bool):
            parser.add_argument(name, action="store_true")
        else:
            parser.add_argument(name, type=type(f.default), default=f.default)
    return Settings(**vars(parser.parse_args(arguments)))


def main(arguments: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("tidemark").getOrCreate()
    await_all(spark, start(spark, read_settings(arguments)).queries)


if __name__ == "__main__":
    main()
