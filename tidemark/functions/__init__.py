"""Column functions: decoding, times, labels and conversions, all built-in Spark expressions."""

from tidemark.functions.scalars import (
    OP_LABELS,
    audit_stamp,
    date_parts,
    decode_utf8,
    decimal_text,
    epoch_millis,
    event_time,
    is_utf8,
    op_label,
    parse_decimal,
    topic_name,
    utc_date,
    utc_hour,
)

__all__ = [
    "OP_LABELS",
    "audit_stamp",
    "date_parts",
    "decode_utf8",
    "decimal_text",
    "epoch_millis",
    "event_time",
    "is_utf8",
    "op_label",
    "parse_decimal",
    "topic_name",
    "utc_date",
    "utc_hour",
]
