"""Builders for small broker records used by the unit tests.

All values built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from tidemark.spec import TRANSPORT_SCHEMA, TableSpec

ORDERS_DDL = (
    "id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, total_price STRING, "
    "status STRING, created_at BIGINT, updated_at BIGINT"
)
ORDERS = TableSpec(
    "orders",
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("total_price", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("created_at", T.LongType()),
            T.StructField("updated_at", T.LongType()),
        ]
    ),
)
ORDERS_TOPIC = ORDERS.topic()
BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def row(id, status="PAID", quantity=1, **extra):
    out = {
        "id": id,
        "customer_id": 7,
        "product_id": 3,
        "quantity": quantity,
        "total_price": "19.90",
        "status": status,
        "created_at": 1704067200300,
        "updated_at": 1704153600300,
    }
    out.update(extra)
    return out


def envelope(op, id, lsn, ts_ms=1772409863102, image=None, **fields):
    """A change record as a connector writes it; `image=None` builds the default row."""
    img = image if image is not None else row(id, **fields)
    return json.dumps(
        {
            "payload": {
                "before": img if op == "d" else None,
                "after": None if op == "d" else img,
                "source": {"db": "shopdb", "schema": "public", "table": "orders", "lsn": lsn, "ts_ms": ts_ms},
                "op": op,
                "ts_ms": ts_ms,
                "transaction": None,
            }
        }
    )


def records(spark, values, topic=ORDERS_TOPIC, partition=0, start_offset=100):
    """Broker records with increasing offsets; values are str, bytes or None (tombstone)."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, tuple):
            offset, v = v
        else:
            offset = start_offset + i
        value = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((topic, partition, offset, BASE + dt.timedelta(seconds=i), b'{"id":1}', value))
    return spark.createDataFrame(rows, TRANSPORT_SCHEMA)
