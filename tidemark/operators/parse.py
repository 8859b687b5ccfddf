"""Decoding change records into events, and classifying the ones that cannot be applied.

A record is parsed with `from_json` in PERMISSIVE mode and an explicit corrupt-record
column.  Spark then keeps every field it could convert and reports the record text in the
corrupt column when anything was not JSON, not an object, or of the wrong JSON type.  Text
fields and metadata are read as VARIANT, which tells a string from a number or an object.
That single parse feeds three views of a record:

* the permissive view (absent or wrongly typed fields are null), used by the
  operators that read records as leniently as Spark's JSON reader does;
* the strict view (`failure_reason` is null), used for everything that changes state;
* the quarantine view (`failure_reason` is set), written to the dead-letter log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import audit_stamp, date_parts, decode_utf8, event_time, is_utf8, op_label
from tidemark.spec import CORRUPT_COLUMN, FLAT, TableSpec

CHANGE_OPS = ("c", "u", "r", "d")
UPSERT_OPS = ("c", "u", "r")

# Reasons a record is set aside, in the order they are tested.
TOMBSTONE = "tombstone"
MALFORMED = "malformed"
UNKNOWN_OP = "unknown_op"
MISSING_IMAGE = "missing_image"
NULL_KEY = "null_key"
REASONS = (TOMBSTONE, MALFORMED, UNKNOWN_OP, MISSING_IMAGE, NULL_KEY)

# Reason the null-value dead-letter rule gives every null-valued record.
NULL_VALUE_REASON = "null_value_or_parse_error"


#: Only what the JSON standard allows counts as JSON.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _decoded(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Broker coordinates plus the value and key as text; the raw bytes are not kept.

    `_text` is the value where it was valid UTF-8.
    Records that already carry their value as text (`raw_value`, as in the archive) are
    taken as they are.
    """
    ts = F.col("timestamp") if "timestamp" in records.columns else F.col("kafka_ts")
    if "value" in records.columns:
        text = [
            decode_utf8("value").alias("raw_value"),
            F.col("value").isNull().alias("is_tombstone"),
            F.when(is_utf8("value"), F.col("value").cast("string")).alias("_text"),
        ]
    else:
        text = [
            F.col("raw_value"),
            F.col("raw_value").isNull().alias("is_tombstone"),
            F.col("raw_value").alias("_text"),
        ]
    if "key" in records.columns:
        key = decode_utf8("key").alias("record_key")
    elif "record_key" in records.columns:
        key = F.col("record_key")
    else:
        key = F.lit(None).cast("string").alias("record_key")
    return records.select("topic", "partition", "offset", ts.alias("kafka_ts"), *text, key, *keep)


def read_object(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Add the struct `name`, where `list[1]` is the JSON object in `text`, next to the corrupt column.

    It is null unless the text is one JSON object with only white space around it. To tell,
    the text is parsed between two marks in a list. The marks hold the text's own hash, so
    neither further text nor anything that closes the list early passes for them.

    The struct comes from a generator: predicate pushdown does not go through it, so each
    text is parsed once however many fields are used later.
    """
    mark = F.concat(F.lit('{"_mark":'), F.xxhash64(text).cast("string"), F.lit("}"))
    wrapped = F.concat(F.lit('{"list":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))
    element = T.StructType([T.StructField("_mark", T.LongType()), *schema.fields])
    wire = T.StructType([T.StructField("list", T.ArrayType(element)), T.StructField(CORRUPT_COLUMN, T.StringType())])

    def alone(parsed: Column) -> Column:
        marks = [F.get(parsed["list"], F.lit(i))["_mark"] == F.xxhash64(text) for i in (0, 2)]
        return (F.size(parsed["list"]) == 3) & F.get(parsed["list"], F.lit(1)).isNotNull() & marks[0] & marks[1]

    return df.select("*", F.explode_outer(F.filter(F.array(F.from_json(wrapped, wire, JSON_OPTIONS)), alone)).alias(name))


def read_fields(records: DataFrame, ddl: str) -> DataFrame:
    """Add `p`, a few fields of each record's value; null unless that is one JSON object in UTF-8."""
    text = F.when(is_utf8("value"), F.col("value").cast("string"))
    parsed = read_object(records, text, T.StructType.fromDDL(ddl), "_parsed")
    return parsed.withColumn("p", F.get("_parsed.list", F.lit(1)))


def _typed(value: Column, path: str, kind: str) -> Column:
    """What a VARIANT holds at `path`; null where that has another type."""
    at = value if path == "$" else F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(at) == kind.upper(), F.try_variant_get(at, "$", kind))


def _text(value: Column, path: str = "$") -> Column:
    return _typed(value, path, "string")


def _integer(value: Column, path: str = "$") -> Column:
    return _typed(value, path, "bigint")


def _op(op: Column, path: str) -> Column:
    """An operation code; a number or anything else but a string is null.

    Known codes are what they seem; only for others is the record read again to tell.
    """
    return F.when(op.isin(*CHANGE_OPS), op).when(op.isNotNull(), _text(F.try_parse_json("_text"), path))


def _row(img: Column, spec: TableSpec) -> Column:
    """The fields of a parsed row image with their declared types; a struct even where the image is null."""
    text = spec.text_fields
    return F.struct(*[(_text(img[f]) if f in text else img[f]).alias(f) for f in spec.row_fields])


def _envelope(payload: Column, spec: TableSpec) -> dict[str, Column]:
    source = payload["source"]
    return {
        "cdc_op": _op(payload["op"], "$.payload.op"),
        "cdc_ts_ms": _integer(payload["ts_ms"]),
        "src_ts_ms": _integer(source, "$.ts_ms"),
        "src_db": _text(source, "$.db"),
        "src_schema": _text(source, "$.schema"),
        "src_table": _text(source, "$.table"),
        "src_lsn": _integer(source, "$.lsn"),
        "src_tx_id": _integer(source, "$.txId"),
        "tx_id": _text(payload["transaction"], "$.id"),
        "deleted": F.lit(None).cast("boolean"),
        "before": F.when(payload["before"].isNotNull(), _row(payload["before"], spec)),
        "after": F.when(payload["after"].isNotNull(), _row(payload["after"], spec)),
    }


def _flat(payload: Column, spec: TableSpec) -> dict[str, Column]:
    row, op = F.when(payload.isNotNull(), _row(payload, spec)), payload["__op"]
    return {
        "cdc_op": _op(op, "$.payload.__op"),
        "cdc_ts_ms": _integer(payload["__source_ts_ms"]),
        "src_ts_ms": _integer(payload["__source_ts_ms"]),
        "src_db": F.lit(None).cast("string"),
        "src_schema": F.lit(None).cast("string"),
        "src_table": _text(payload["__table"]),
        "src_lsn": _integer(payload["__lsn"]),
        "src_tx_id": F.lit(None).cast("bigint"),
        "tx_id": F.lit(None).cast("string"),
        "deleted": _text(payload["__deleted"]) == "true",
        "before": F.when(op == "d", row),
        "after": F.when(~F.coalesce(op == "d", F.lit(False)), row),
    }


#: What an event holds besides its row images, with the same types for every table.
_COMMON = ("cdc_op", "cdc_ts_ms", "src_ts_ms", "src_db", "src_schema", "src_table", "src_lsn", "src_tx_id", "tx_id", "deleted")
_COORDINATES = ("topic", "partition", "offset", "kafka_ts", "raw_value", "record_key", "is_tombstone")


def _event(parsed: Column, spec: TableSpec) -> dict[str, Column]:
    """An event's fields from what `read_object` gives.

    `_row` is the image that carries the key, as a struct that is never null: Spark reads a
    field of it without building the whole. `_no_row` tells whether the image is missing.
    """
    found = F.get(parsed["list"], F.lit(1))
    payload, flat = found["payload"], spec.wire_format == FLAT
    fields = (_flat if flat else _envelope)(payload, spec)
    images = [payload] if flat else [payload["before"], payload["after"]]
    wrong = found.isNull() | parsed[CORRUPT_COLUMN].isNotNull()
    for img in images:
        for f in spec.text_fields:
            wrong |= ~F.coalesce(F.schema_of_variant(img[f]).isin("STRING", "VOID"), F.lit(True))
    fields["_op"] = payload["__op"] if flat else payload["op"]
    is_delete = fields["_op"] == "d"
    rows = [_row(img, spec) for img in images]
    fields["_row"] = F.struct(*[F.when(is_delete, rows[0][f]).otherwise(rows[-1][f]).alias(f) for f in spec.row_fields])
    fields["_no_row"] = F.when(is_delete, images[0].isNull()).otherwise(images[-1].isNull())
    fields["_malformed"] = ~F.col("is_tombstone") & wrong
    fields["_not_json"] = found.isNull()
    fields["_no_payload"] = payload.isNull()
    return fields


def parse_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode change records against a table spec, in the wire format it declares, into one event per record.

    Absent fields and fields of the wrong JSON type are null while the rest of the record
    still parses; a tombstone or a value that is not one JSON object gives null fields. Flat
    records (row fields plus `__op`, `__lsn`, ... under payload) get their images rebuilt: a
    delete's row goes to `before`, any other change's to `after`.
    """
    parsed = read_object(_decoded(records), F.col("_text"), spec.record_schema, "_parsed")
    return parsed.select(*_COORDINATES, *[c.alias(name) for name, c in _event(F.col("_parsed"), spec).items()])


def parse_mixed(
    records: DataFrame,
    specs: Mapping[str, TableSpec],
    route: Column | None = None,
    strict: bool = True,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Events of many tables from one pass over their records, without row images.

    `route`, by default the topic, picks each record's spec. `failure_reason` is what
    `classify` gives with that spec. Key columns that all the tables have are there too; they
    come from the image that carries the key. A record that no spec is for has null fields.
    """
    coordinates = [*_COORDINATES, *keep]
    parsed = _decoded(records, keep).withColumn("_route", F.col("topic") if route is None else route)
    shared = [f.name for f in next(iter(specs.values())).key_fields if all(f in s.key_fields for s in specs.values())]
    events = []
    for i, (name, spec) in enumerate(specs.items()):
        own = F.col("_route") == name
        parsed = read_object(parsed, F.when(own, F.col("_text")), spec.record_schema, f"_parsed_{i}")
        fields = _event(F.col(f"_parsed_{i}"), spec)
        found = {c: fields[c] for c in _COMMON} | {k: fields["_row"][k] for k in shared}
        found["failure_reason"] = failure_reason(spec.keys, strict, fields.get)
        events.append((own, found))

    def chosen(field: str) -> Column:
        return F.coalesce(*[F.when(own, found[field]) for own, found in events]).alias(field)

    return parsed.select(*coordinates, *[chosen(c) for c in (*_COMMON, *shared, "failure_reason")])


def failure_reason(keys: Iterable[str], strict: bool = True, field: Callable[[str], Column] = F.col) -> Column:
    """First failing test, or null for a change that can be applied.

    With `strict`, a declared field of the wrong JSON type makes the record malformed
    (it cannot be applied faithfully).  Without it only the structure is tested: JSON
    object with an object payload, a known op, the image and its key, which is enough
    to attribute a change to a key. `field` finds an event's field by name.
    """
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | field("_row")[k].isNull()
    op = field("_op")
    malformed = field("_malformed") if strict else (~F.col("is_tombstone") & field("_not_json"))
    return (
        F.when(F.col("is_tombstone"), F.lit(TOMBSTONE))
        .when(malformed, F.lit(MALFORMED))
        .when(field("_no_payload") | op.isNull() | ~op.isin(*CHANGE_OPS), F.lit(UNKNOWN_OP))
        .when(field("_no_row"), F.lit(MISSING_IMAGE))
        .when(key_null, F.lit(NULL_KEY))
    )


def classify(events: DataFrame, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Add `failure_reason`: null for an applicable change, else the first failing test."""
    return events.withColumn("failure_reason", failure_reason(spec.keys, strict))


def valid_changes(events: DataFrame, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Applicable changes only, with the key columns lifted out of the image."""
    return (
        events.filter(failure_reason(spec.keys, strict).isNull())
        .select("*", *[F.col("_row")[k].alias(k) for k in spec.keys])
    )


def upserts(events: DataFrame) -> DataFrame:
    """Insert, update and snapshot events that carry an after image (permissive view)."""
    return events.filter(F.col("cdc_op").isin(*UPSERT_OPS) & F.col("after").isNotNull())


def deletes(events: DataFrame) -> DataFrame:
    """Delete events that carry a before image (permissive view)."""
    return events.filter((F.col("cdc_op") == "d") & F.col("before").isNotNull())


def archive_rows(events: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Archive view of events: both images dropped, times and labels added, UTC date parts.

    The message key stays, as it tells whose record a damaged value is.
    """
    stamp = processed_at if processed_at is not None else audit_stamp()
    return events.select(
        "topic",
        "partition",
        "offset",
        "kafka_ts",
        "raw_value",
        "is_tombstone",
        "cdc_op",
        "cdc_ts_ms",
        "src_db",
        "src_table",
        "src_lsn",
        "src_tx_id",
        "tx_id",
        event_time("cdc_ts_ms").alias("event_time"),
        op_label("cdc_op").alias("op_label"),
        stamp.alias("processed_at"),
        *date_parts("cdc_ts_ms"),
        "record_key",
    )


def quarantine_rows(classified: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Dead-letter view of records that failed a test, with their key text and the reason."""
    stamp = failed_at if failed_at is not None else audit_stamp()
    return classified.filter(F.col("failure_reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "kafka_ts",
        "raw_value",
        "record_key",
        stamp.alias("failed_at"),
        "failure_reason",
    )


def null_value_dead_letters(records: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """The null-value dead-letter rule: every null-valued record, with a fixed reason."""
    stamp = failed_at if failed_at is not None else audit_stamp()
    return records.filter(F.col("value").isNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        F.lit(None).cast("string").alias("raw_value"),
        stamp.alias("failed_at"),
        F.lit(NULL_VALUE_REASON).alias("failure_reason"),
    )
