"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation.  Times never depend on the session time zone: dates and hours are derived
from epoch milliseconds with integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Operation codes of a change event and their labels; anything else is UNKNOWN.
OP_LABELS = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds to an exact timestamp (no detour through a double)."""
    return F.timestamp_millis(_col(ms))


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp back to epoch milliseconds."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a timestamp."""
    return F.timestamp_millis(F.floor(_col(ms) / MS_PER_HOUR) * MS_PER_HOUR)


def date_parts(ms: Column | str) -> list[Column]:
    """Year, month and day of the UTC date of an epoch-millisecond instant."""
    d = utc_date(ms)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def op_label(op: Column | str) -> Column:
    """INSERT, UPDATE, DELETE, SNAPSHOT for c, u, d, r; UNKNOWN otherwise, null included."""
    op = _col(op)
    expr = F
    for code, label in OP_LABELS.items():
        expr = expr.when(op == code, label)
    return expr.otherwise("UNKNOWN")


def audit_stamp(clock: dt.datetime | None = None) -> Column:
    """Processing time of the current run or micro-batch, or a fixed clock when given."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def parse_decimal(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal carried as text to an exact decimal; null unless it is a plain decimal number."""
    text = _col(text)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def decimal_text(dec: Column | str) -> Column:
    """Exact decimal back to canonical text with its full scale, e.g. 12.50."""
    return _col(dec).cast("string")


def topic_name(server: Column | str, schema: Column | str, table: Column | str) -> Column:
    """Topic of a table: server, schema and table joined with single dots."""
    return F.concat(_col(server), F.lit("."), _col(schema), F.lit("."), _col(table))
