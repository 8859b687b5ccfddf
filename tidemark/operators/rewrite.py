"""Reshaping change events: the connector's record transforms, expressed as Spark columns.

Change-capture connectors can unwrap envelopes into flat rows, keep deletes as flagged
rows, follow deletes with tombstones and filter tables by an allow-list.  These
operators do the same on Spark so either wire format can be produced or consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.parse import CHANGE_OPS, UPSERT_OPS, parse_changes, read_fields, upserts
from tidemark.spec import TableSpec


def include_tables(records: DataFrame, allow: list[str]) -> DataFrame:
    """Records whose `payload.source` names a `schema.table` on the allow-list (exact match).

    Only the source block is parsed (a two-field schema), so the test costs little more
    than reading the value.
    """
    parsed = read_fields(records, "payload STRUCT<source: STRUCT<schema: STRING, table: STRING>>")
    src = F.col("p.payload.source")
    return parsed.select(
        "topic", "partition", "offset", src["schema"].alias("src_schema"), src["table"].alias("src_table")
    ).filter(F.concat(F.col("src_schema"), F.lit("."), F.col("src_table")).isin(allow))


def unwrap_new_state(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Each upsert as its flat new row plus `__op`, `__table`, `__lsn`, `__source_ts_ms`.

    Deletes, tombstones and records without an after image give no row.
    """
    return upserts(events).select(
        "partition",
        "offset",
        *[F.col("after")[f].alias(f) for f in spec.row_fields],
        F.col("cdc_op").alias("__op"),
        F.col("src_table").alias("__table"),
        F.col("src_lsn").alias("__lsn"),
        F.col("src_ts_ms").alias("__source_ts_ms"),
    )


def rewrite_deletes(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Flat rows where a delete keeps its before image with `__deleted = 'true'`.

    Other changes keep their after image with `__deleted = 'false'`; a missing image
    gives null row fields.  Tombstones pass through with null fields, null `__op` and
    null `__deleted`.  Records that are neither tombstones nor changes give no row.
    """
    op = F.col("cdc_op")
    is_change = ~F.col("_no_payload") & F.coalesce(op.isin(*CHANGE_OPS), F.lit(False))
    keep = F.col("is_tombstone") | is_change
    img = F.when(op == "d", F.col("before")).when(op.isin(*UPSERT_OPS), F.col("after"))
    return (
        events.filter(keep)
        .select(
            "partition",
            "offset",
            *[img[f].alias(f) for f in spec.row_fields],
            op.alias("__op"),
            F.when(op == "d", F.lit("true")).when(op.isin(*UPSERT_OPS), F.lit("false")).alias("__deleted"),
        )
    )


def emit_tombstones(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Every record as it is, plus a tombstone with the same position and key after each delete.

    One pass: each delete record is exploded into itself and its tombstone, no union.
    """
    events = parse_changes(records, spec)
    is_delete = (F.col("cdc_op") == "d") & F.col("before").isNotNull()
    flags = F.when(is_delete, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return events.select(
        "topic", "partition", "offset", F.explode(flags).alias("is_tombstone"), F.col("record_key").alias("key_text")
    )


def encode_changes(
    log: DataFrame,
    spec: TableSpec,
    server: str = "dbserver1",
    db: str = "shopdb",
    partitions: int = 6,
) -> DataFrame:
    """Serialise a change log as keyed JSON broker records under `payload`.

    The log has the key, the row fields, `op`, `lsn` and `ts_ms`.  Every image field is
    written, null ones as JSON null; a delete's row goes in `before`, others in `after`.
    The record partition follows the key, so a key always lands in one partition.
    """
    row = F.struct(*[F.col(f) for f in spec.row_fields])
    is_delete = F.col("op") == "d"
    source = F.struct(
        F.lit(db).alias("db"),
        F.lit(spec.schema_name).alias("schema"),
        F.lit(spec.name).alias("table"),
        F.col("lsn").alias("lsn"),
    )
    payload = F.struct(
        F.when(is_delete, row).alias("before"),
        F.when(~is_delete | F.col("op").isNull(), row).alias("after"),
        source.alias("source"),
        F.col("op").alias("op"),
        F.col("ts_ms").alias("ts_ms"),
    )
    key = F.struct(*[F.col(k) for k in spec.keys])
    opts = {"ignoreNullFields": "false"}
    return log.select(
        F.lit(spec.topic(server)).alias("topic"),
        F.pmod(F.xxhash64(*[F.col(k) for k in spec.keys]), F.lit(partitions)).cast("int").alias("partition")
        if len(spec.keys) > 1
        else F.pmod(F.col(spec.keys[0]), F.lit(partitions)).cast("int").alias("partition"),
        *[F.col(k) for k in spec.keys],
        F.to_json(key, opts).cast("binary").alias("key_json"),
        F.to_json(F.struct(payload.alias("payload")), opts).cast("binary").alias("value"),
    )
