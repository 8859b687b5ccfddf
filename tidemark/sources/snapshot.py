"""Seeding a change log from a table's existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import TableSpec


def snapshot_to_changes(rows: DataFrame, spec: TableSpec, lsn: int | None = 0, ts_ms: int | None = None) -> DataFrame:
    """Turn existing rows into snapshot (`r`) change events, values verbatim.

    The snapshot LSN must be lower than that of every later change so any change made
    after the snapshot outranks it; a null LSN is lower than any.  A bulk export read with `spark.read.jdbc` using a
    partition column, or a Parquet export, feeds in the same way.
    """
    row_type = spec.row_schema
    after = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in row_type.fields])
    return rows.select(
        *[F.col(k) for k in spec.keys],
        F.lit("r").alias("cdc_op"),
        F.lit(lsn).cast("bigint").alias("src_lsn"),
        F.lit(ts_ms).cast("bigint").alias("cdc_ts_ms"),
        F.lit(spec.name).alias("src_table"),
        F.lit(None).cast(row_type).alias("before"),
        after.alias("after"),
    )


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a source table for a snapshot in `partitions` parallel range queries on `column`.

    The JDBC driver for the database must be on the classpath; this reader is not
    exercised by the tests here (they seed snapshots from a Parquet export).
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )
