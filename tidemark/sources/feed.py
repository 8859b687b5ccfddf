"""Reading broker records: tables of records for batch jobs, streams for continuous ones.

The stream is either a directory of record files (Parquet with the Kafka record
schema) or, where the Kafka connector is on the classpath, a Kafka subscription.  Both
give the same columns, so every operator downstream is shared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidemark.spec import TRANSPORT_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Broker records at rest (a Parquet file or folder with the record schema)."""
    return spark.read.schema(TRANSPORT_SCHEMA).parquet(path)


def stream_records(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """Broker records as a stream of files, oldest first.

    Each file is read exactly once across restarts (the source logs what it has seen in
    the query's checkpoint).  `max_files_per_trigger` caps a micro-batch; with files of
    at most N records it caps a batch at N records.
    """
    reader = spark.readStream.schema(TRANSPORT_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to an exact list of topics (needs the spark-sql-kafka package).

    Starts at the earliest offset by default so a snapshot taken before the job started
    is not skipped, and fails rather than silently skipping expired offsets.  Security
    and reconnect settings are passed through `options` unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions is not None:
        # Split each topic partition's offset range so parsing is not capped at one
        # task per topic partition.
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
