"""Erasing what an archive of changes still holds about deleted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.parse import read_object
from tidemark.operators.records import POSITION
from tidemark.spec import TableSpec


def _keys(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Each record's position with every key that it names, in its own key or in either image."""
    key = T.StructType(spec.key_fields)
    images = T.StructType([T.StructField("payload", T.StructType([T.StructField(i, key) for i in ("before", "after")]))])
    parsed = read_object(read_object(records, F.col("record_key"), key, "_key"), F.col("raw_value"), images, "_value")
    own, payload = F.get("_key.list", F.lit(1)), F.get("_value.list", F.lit(1))["payload"]
    named = [F.struct(*[source[k].alias(k) for k in spec.keys]) for source in (own, payload["before"], payload["after"])]
    return parsed.select(*POSITION, F.explode(F.array_distinct(F.array(*named))).alias("named")).select(*POSITION, "named.*")


def erase_rows(archive: DataFrame, deleted: DataFrame, spec: TableSpec) -> DataFrame:
    """`archive` without the values of records that belong to a deleted key; `erased` marks those.

    A record belongs to every key that its message key, its before image or its after image
    names, so a damaged value is erased through its message key. `deleted` has one row for
    each deleted key. Rows that an earlier run erased stay so.

    Only positions and keys are joined with `deleted`; values are moved once.
    """
    found = _keys(archive, spec).join(deleted.select(*spec.keys), list(spec.keys), "left_semi").select(*POSITION).distinct()
    earlier = F.col("erased") if "erased" in archive.columns else F.lit(False)
    marked = archive.withColumn("_earlier", earlier).drop("erased").join(found.withColumn("_found", F.lit(True)), POSITION, "left")
    erased = F.col("_earlier") | F.coalesce("_found", F.lit(False))
    return (
        marked.withColumn("erased", erased)
        .withColumn("raw_value", F.when(~F.col("erased"), F.col("raw_value")))
        .drop("_earlier", "_found")
    )
