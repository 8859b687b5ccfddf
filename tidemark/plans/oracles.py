"""Reference SQL (DuckDB dialect) stating what jobs return, used as independent tests.

Each statement reads the tables as views under their own names (`change_feed`,
`order_state`, `product_export`, `dlq_history`, `capture_tables`).  The statements
restate the rules with DuckDB's own JSON functions, so they do not share code or
parsing behaviour with the Spark jobs they check.

Statements whose job stamps a write time (`_cdc_processed_at`, `processed_at`,
`failed_at`) select every other column; tests compare those columns only.
"""

from __future__ import annotations

# Declared row fields and their JSON kinds: int (64-bit integer), int32, str, bool.
ORDERS_FIELDS = {
    "id": "int",
    "customer_id": "int",
    "product_id": "int",
    "quantity": "int32",
    "total_price": "str",
    "status": "str",
    "created_at": "int",
    "updated_at": "int",
}
CUSTOMERS_FIELDS = {"id": "int", "name": "str", "email": "str", "phone": "str", "created_at": "int"}
PRODUCTS_FIELDS = {
    "id": "int",
    "name": "str",
    "category": "str",
    "price": "str",
    "in_stock": "bool",
    "updated_at": "int",
}
SQL_TYPES = {"int": "BIGINT", "int32": "INTEGER", "str": "VARCHAR", "bool": "BOOLEAN"}


def _kind_ok(doc: str, path: str, kind: str) -> str:
    """The JSON value at `path` is absent, null, or of the declared kind."""
    t = f"json_type({doc}, '{path}')"
    if kind == "str":
        return f"({t} IS NULL OR {t} IN ('VARCHAR', 'NULL'))"
    if kind == "bool":
        return f"({t} IS NULL OR {t} IN ('BOOLEAN', 'NULL'))"
    if kind == "int":
        return f"({t} IS NULL OR {t} IN ('UBIGINT', 'BIGINT', 'NULL'))"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('UBIGINT', 'BIGINT') "
        f"AND TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) IS NOT NULL))"
    )


def _value(doc: str, path: str, kind: str) -> str:
    """The typed value at `path`, null when absent, null or of another kind."""
    t = f"json_type({doc}, '{path}')"
    v = f"json_extract_string({doc}, '{path}')"
    if kind == "str":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {v} END"
    if kind == "bool":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) END"
    return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({v} AS {SQL_TYPES[kind]}) END"


def _envelope_changes(topic: str, fields: dict[str, str], strict: bool, source: str = "change_feed") -> str:
    """Valid enveloped changes of one topic, one row per broker position.

    Columns: part, off, op, lsn, ts_ms, src_ts_ms, then the image's row fields.
    """
    img_fields = ",\n        ".join(f"{_value('img', '$.' + f, k)} AS {f}" for f, k in fields.items())
    type_tests = " AND ".join(
        _kind_ok("s", f"$.payload.{side}.{f}", k) for side in ("before", "after") for f, k in fields.items()
    )
    strict_sql = f"AND {type_tests}" if strict else ""
    return f"""
    SELECT DISTINCT part, off, op, lsn, ts_ms, src_ts_ms,
        {img_fields}
    FROM (
        SELECT part, off, s,
            json_extract_string(s, '$.payload.op') AS op,
            {_value('s', '$.payload.source.lsn', 'int')} AS lsn,
            {_value('s', '$.payload.ts_ms', 'int')} AS ts_ms,
            {_value('s', '$.payload.source.ts_ms', 'int')} AS src_ts_ms,
            CASE WHEN json_extract_string(s, '$.payload.op') = 'd'
                 THEN json_extract(s, '$.payload.before') ELSE json_extract(s, '$.payload.after') END AS img
        FROM (
            SELECT "partition" AS part, "offset" AS off, try(decode(value)) AS s
            FROM {source}
            WHERE topic = '{topic}' AND value IS NOT NULL
        ) AS rec
        WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
          AND json_type(s, '$.payload') = 'OBJECT'
          AND json_type(s, '$.payload.op') = 'VARCHAR'
          AND json_extract_string(s, '$.payload.op') IN ('c', 'u', 'r', 'd')
          {strict_sql}
    ) AS ev
    WHERE json_type(img) = 'OBJECT' AND json_type(img, '$.id') IN ('UBIGINT', 'BIGINT')
    """


def _latest_state(candidates: str, fields: dict[str, str], extra: str = "") -> str:
    cols = ", ".join(fields)
    return f"""
    SELECT {cols}, {extra} op, lsn FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY id ORDER BY lsn DESC NULLS LAST, prio DESC, off DESC NULLS LAST) AS rn
        FROM ({candidates}) AS cand
    ) AS ranked
    WHERE rn = 1 AND op <> 'd'
    """


ORDERS_TOPIC = "dbserver1.public.orders"
CUSTOMERS_TOPIC = "dbserver1.public.customers"
PRODUCTS_TOPIC = "dbserver1.public.products"

VALID_ORDERS_CHANGES = _envelope_changes(ORDERS_TOPIC, ORDERS_FIELDS, strict=True)
ORDERS_CHANGES_ANY_TYPES = _envelope_changes(ORDERS_TOPIC, ORDERS_FIELDS, strict=False)
VALID_CUSTOMERS_CHANGES = _envelope_changes(CUSTOMERS_TOPIC, CUSTOMERS_FIELDS, strict=True)
CUSTOMERS_CHANGES_ANY_TYPES = _envelope_changes(CUSTOMERS_TOPIC, CUSTOMERS_FIELDS, strict=False)

_ORDER_COLS = ", ".join(ORDERS_FIELDS)
_CUSTOMER_COLS = ", ".join(CUSTOMERS_FIELDS)

# Orders current state over the whole feed, without the write-time column.
ORDERS_CURRENT_STATE_SQL = f"""
SELECT {_ORDER_COLS}, make_timestamp(ts_ms * 1000) AS _cdc_event_time, op AS _cdc_op, lsn AS _cdc_lsn
FROM ({_latest_state(f"SELECT *, 1 AS prio FROM ({VALID_ORDERS_CHANGES}) AS c", ORDERS_FIELDS, "ts_ms,")}) AS s
"""

# Customers current state over the whole feed, without the write-time column.
CUSTOMERS_CURRENT_STATE_SQL = f"""
SELECT {_CUSTOMER_COLS}, make_timestamp(ts_ms * 1000) AS _cdc_event_time, op AS _cdc_op, lsn AS _cdc_lsn
FROM ({_latest_state(f"SELECT *, 1 AS prio FROM ({VALID_CUSTOMERS_CHANGES}) AS c", CUSTOMERS_FIELDS, "ts_ms,")}) AS s
"""

# The customers archive without what it holds about customers whose latest change is a delete.
ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH deleted AS (
    SELECT id FROM (
        SELECT id, op, ROW_NUMBER() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, off DESC) AS rn
        FROM ({VALID_CUSTOMERS_CHANGES}) AS c
    ) AS ranked WHERE rn = 1 AND op = 'd'
), archived AS (
    SELECT "partition", "offset", "timestamp" AS kafka_ts, try(decode(value)) AS text, try(decode("key")) AS key_text
    FROM change_feed WHERE topic = '{CUSTOMERS_TOPIC}' AND value IS NOT NULL
), named AS (
    SELECT *,
        CASE WHEN json_valid(key_text) THEN {_value('key_text', '$.id', 'int')} END IN (SELECT id FROM deleted) AS by_key,
        CASE WHEN json_valid(text) THEN {_value('text', '$.payload.before.id', 'int')} END IN (SELECT id FROM deleted) AS by_before,
        CASE WHEN json_valid(text) THEN {_value('text', '$.payload.after.id', 'int')} END IN (SELECT id FROM deleted) AS by_after
    FROM archived
), marked AS (
    SELECT *, COALESCE(by_key, FALSE) OR COALESCE(by_before, FALSE) OR COALESCE(by_after, FALSE) AS erased FROM named
)
SELECT "partition", "offset", kafka_ts, CASE WHEN NOT erased THEN text END AS raw_value, erased FROM marked
"""

_STORED_CANDIDATES = f"""
SELECT NULL::BIGINT AS part, NULL::BIGINT AS off, _cdc_op AS op, _cdc_lsn AS lsn,
       NULL::BIGINT AS ts_ms, NULL::BIGINT AS src_ts_ms, {_ORDER_COLS},
       0 AS prio, _cdc_event_time AS stored_time
FROM order_state
"""


def _stored_plus(changes: str) -> str:
    return f"""
    {_STORED_CANDIDATES}
    UNION ALL
    SELECT *, 1 AS prio, NULL::TIMESTAMP AS stored_time FROM ({changes}) AS c
    """


# Stored orders state with every valid change applied, without the write-time column.
APPLY_CHANGES_SQL = f"""
SELECT {_ORDER_COLS},
       CASE WHEN prio = 0 THEN CAST(stored_time AS TIMESTAMP) ELSE make_timestamp(ts_ms * 1000) END AS _cdc_event_time,
       op AS _cdc_op, lsn AS _cdc_lsn
FROM ({_latest_state(_stored_plus(VALID_ORDERS_CHANGES), ORDERS_FIELDS, "ts_ms, prio, stored_time,")}) AS s
"""

# Orders state as of 2026-03-09 00:00 UTC from stored rows and changes committed before it.
STATE_AS_OF_SQL = f"""
SELECT {_ORDER_COLS}, op AS _cdc_op, lsn AS _cdc_lsn
FROM ({_latest_state(_stored_plus(
    f"SELECT * FROM ({VALID_ORDERS_CHANGES}) AS v WHERE src_ts_ms IS NOT NULL AND src_ts_ms < 1773014400000"
), ORDERS_FIELDS, "ts_ms, prio,")}) AS s
"""

# Live orders per exact status.
ORDERS_BY_STATUS_SQL = f"""
SELECT status, COUNT(*) AS orders FROM ({ORDERS_CURRENT_STATE_SQL}) AS s GROUP BY status
"""

# The 100 live orders with the smallest ids.
PREVIEW_TABLE_SQL = f"""
SELECT {_ORDER_COLS} FROM ({ORDERS_CURRENT_STATE_SQL}) AS s ORDER BY id LIMIT 100
"""

# Stored orders never mentioned by a change that names a key.
STALE_STATE_ROWS_SQL = f"""
SELECT id, status, updated_at, _cdc_lsn FROM order_state
WHERE id NOT IN (SELECT id FROM ({ORDERS_CHANGES_ANY_TYPES}) AS c)
"""

# Top ten keys per table topic by number of changes.
HOT_KEYS_SQL = f"""
SELECT topic, CAST(rk AS INTEGER) AS rank, id, changes FROM (
    SELECT topic, id, changes,
           ROW_NUMBER() OVER (PARTITION BY topic ORDER BY changes DESC, id ASC) AS rk
    FROM (
        SELECT '{ORDERS_TOPIC}' AS topic, id, COUNT(*) AS changes FROM ({ORDERS_CHANGES_ANY_TYPES}) AS o GROUP BY id
        UNION ALL
        SELECT '{CUSTOMERS_TOPIC}' AS topic, id, COUNT(*) AS changes FROM ({CUSTOMERS_CHANGES_ANY_TYPES}) AS c GROUP BY id
    ) AS counts
) AS ranked WHERE rk <= 10
"""

# Orders changes delivered after a newer change of the same key in the same partition.
LATE_RECORDS_SQL = f"""
SELECT part AS "partition", off AS "offset", id, lsn AS src_lsn, op AS cdc_op, max_prior_lsn FROM (
    SELECT *, MAX(lsn) OVER (PARTITION BY part, id ORDER BY off
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_lsn
    FROM ({ORDERS_CHANGES_ANY_TYPES}) AS c WHERE lsn IS NOT NULL
) AS w WHERE max_prior_lsn > lsn
"""

# Archived changes per table topic, UTC event day and operation label.
CHANGE_COUNTS_BY_DAY_SQL = f"""
SELECT topic, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day,
       CASE op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
               WHEN 'r' THEN 'SNAPSHOT' ELSE 'UNKNOWN' END AS op_label,
       COUNT(*) AS changes
FROM (
    SELECT DISTINCT topic, "partition", "offset",
        CASE WHEN json_valid(s) AND json_type(s, '$.payload.op') = 'VARCHAR'
             THEN json_extract_string(s, '$.payload.op') END AS op,
        CASE WHEN json_valid(s) THEN {_value('s', '$.payload.ts_ms', 'int')} END AS ts_ms
    FROM (SELECT topic, "partition", "offset", try(decode(value)) AS s FROM change_feed
          WHERE topic IN ('{ORDERS_TOPIC}', '{CUSTOMERS_TOPIC}') AND value IS NOT NULL) AS r
) AS e
GROUP BY ALL
"""

_LAGS = f"""
SELECT DISTINCT topic, "partition", "offset", epoch_ms("timestamp") AS append_ms,
    CASE WHEN topic = '{PRODUCTS_TOPIC}' THEN {_value('s', '$.payload.__source_ts_ms', 'int')}
         ELSE {_value('s', '$.payload.source.ts_ms', 'int')} END AS commit_ms
FROM (SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS s FROM change_feed
      WHERE topic IN ('{ORDERS_TOPIC}', '{CUSTOMERS_TOPIC}', '{PRODUCTS_TOPIC}')) AS r
WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
"""

# Per data topic and UTC commit hour: count, largest and mean commit-to-append lag.
CAPTURE_LAG_SQL = f"""
SELECT topic, make_timestamp((commit_ms // 3600000) * 3600000 * 1000) AS hour,
       COUNT(*) AS events, MAX(append_ms - commit_ms) AS max_lag_ms, AVG(append_ms - commit_ms) AS avg_lag_ms
FROM ({_LAGS}) AS l WHERE commit_ms IS NOT NULL
GROUP BY ALL
"""

# Per topic partition: records, distinct offsets, offset range, next position.
PARTITION_POSITIONS_SQL = """
SELECT topic, "partition", COUNT(*) AS records, COUNT(DISTINCT "offset") AS distinct_offsets,
       MIN("offset") AS min_offset, MAX("offset") AS max_offset, MAX("offset") + 1 AS next_offset
FROM change_feed GROUP BY topic, "partition"
"""

# Positions delivered more than once and whether the copies are identical.
REDELIVERIES_SQL = """
SELECT topic, "partition", "offset", COUNT(*) AS copies,
       COUNT(DISTINCT (epoch_us("timestamp"), coalesce(hex(key), '~'), coalesce(hex(value), '~'))) = 1
       AND COUNT(DISTINCT (key IS NULL, value IS NULL)) = 1 AS identical
FROM change_feed GROUP BY topic, "partition", "offset" HAVING COUNT(*) > 1
"""

# Dead letters per topic, reason and UTC day of failure.
DEAD_LETTER_SUMMARY_SQL = """
SELECT topic, failure_reason, CAST(timezone('UTC', failed_at) AS DATE) AS day,
       COUNT(*) AS "rows", COUNT(DISTINCT ("partition", "offset")) AS records
FROM dlq_history GROUP BY ALL
"""

# Dead letters no older than 60 days at 2026-03-02 00:00 UTC.
EXPIRE_DEAD_LETTERS_SQL = """
SELECT * FROM dlq_history WHERE failed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

# Change records appended on or after 2026-03-09 00:00 UTC.
EXPIRE_CHANGE_RECORDS_SQL = """
SELECT * FROM change_feed WHERE "timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""

# Topic of each registered table.
TOPIC_NAME_SQL = """
SELECT DISTINCT table_name, schema_name, 'dbserver1.' || schema_name || '.' || table_name AS topic
FROM capture_tables
"""

# Feed rows outside heartbeat and connector-error topics.
DROP_INTERNAL_TOPICS_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS kafka_ts FROM change_feed
WHERE NOT starts_with(topic, '__') AND NOT starts_with(topic, 'debezium')
"""

# Feed rows of subscribed registered tables, tagged with the table name.
ROUTE_BY_TABLE_SQL = """
SELECT t.table_name, f.topic, f."partition", f."offset"
FROM change_feed AS f
JOIN (SELECT DISTINCT table_name, 'dbserver1.' || schema_name || '.' || table_name AS topic
      FROM capture_tables WHERE subscribed) AS t ON f.topic = t.topic
"""

# Exported prices as decimals and canonical text.
DECIMAL_STRINGS_SQL = r"""
SELECT id, price,
       CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(18, 2)) END AS price_dec,
       CAST(CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(18, 2)) END AS VARCHAR) AS price_text
FROM product_export
"""

# Stored order times as timestamps and back.
EPOCH_TEMPORALS_SQL = """
SELECT id, make_timestamp(created_at * 1000) AS created_ts, make_timestamp(updated_at * 1000) AS updated_ts,
       updated_at AS updated_ms
FROM order_state
"""

# Distinct delete keys of orders (null counts once), permissive reading.
_ORDERS_PERMISSIVE = f"""
SELECT DISTINCT "partition" AS part, "offset" AS off, s,
    CASE WHEN json_type(s, '$.payload.op') = 'VARCHAR' THEN json_extract_string(s, '$.payload.op') END AS op,
    {_value('s', '$.payload.source.lsn', 'int')} AS lsn,
    json_type(s, '$.payload.before') = 'OBJECT' AS has_before,
    json_type(s, '$.payload.after') = 'OBJECT' AS has_after,
    {_value('s', '$.payload.before.id', 'int')} AS before_id,
    {_value('s', '$.payload.after.id', 'int')} AS after_id
FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
      WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL) AS r
WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
"""

DISTINCT_DELETE_KEYS_SQL = f"""
SELECT DISTINCT before_id AS id FROM ({_ORDERS_PERMISSIVE}) AS e WHERE op = 'd' AND has_before
"""

# Stored orders without those deleted anywhere in the feed.
HARD_DELETE_SQL = f"""
SELECT * FROM order_state
WHERE id NOT IN (SELECT id FROM ({DISTINCT_DELETE_KEYS_SQL}) AS d WHERE id IS NOT NULL)
"""

# Highest-LSN upsert per after-image key.
LATEST_PER_KEY_SQL = f"""
SELECT after_id AS id, CAST(part AS INTEGER) AS "partition", off AS "offset", lsn AS src_lsn, op AS cdc_op FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY after_id ORDER BY lsn DESC NULLS LAST, off DESC) AS rn
    FROM ({_ORDERS_PERMISSIVE}) AS e WHERE op IN ('c', 'u', 'r') AND has_after
) AS r WHERE rn = 1
"""

# Events, distinct upsert keys and distinct delete keys of the orders feed (null counts once).
BATCH_COUNTS_SQL = f"""
SELECT
  (SELECT COUNT(*) FROM change_feed WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL) AS events,
  (SELECT COUNT(*) FROM (SELECT DISTINCT after_id FROM ({_ORDERS_PERMISSIVE}) AS e
                         WHERE op IN ('c', 'u', 'r') AND has_after) AS u) AS upserts,
  (SELECT COUNT(*) FROM (SELECT DISTINCT before_id FROM ({_ORDERS_PERMISSIVE}) AS e
                         WHERE op = 'd' AND has_before) AS d) AS delete_keys
"""

# After-image fields of orders missing from the declared schema.
UNDECLARED_FIELDS_SQL = f"""
SELECT field, COUNT(*) AS records, MIN(ts) AS first_ts_ms FROM (
    SELECT DISTINCT "partition", "offset", unnest(json_keys(s, '$.payload.after')) AS field,
           {_value('s', '$.payload.source.ts_ms', 'int')} AS ts
    FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
          WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL) AS r
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s, '$.payload.after') = 'OBJECT'
) AS k
WHERE field NOT IN ({", ".join(f"'{f}'" for f in ORDERS_FIELDS)})
GROUP BY field
"""

# Products state: export rows as LSN-0 snapshots, then the flat products topic.
_VALID_PRODUCTS_CHANGES = f"""
SELECT DISTINCT part, off, op, lsn, ts_ms, {", ".join(PRODUCTS_FIELDS)} FROM (
    SELECT "partition" AS part, "offset" AS off,
        json_extract_string(s, '$.payload.__op') AS op,
        {_value('s', '$.payload.__lsn', 'int')} AS lsn,
        {_value('s', '$.payload.__source_ts_ms', 'int')} AS ts_ms,
        {", ".join(f"{_value('s', '$.payload.' + f, k)} AS {f}" for f, k in PRODUCTS_FIELDS.items())}
    FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
          WHERE topic = '{PRODUCTS_TOPIC}' AND value IS NOT NULL) AS r
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.payload') = 'OBJECT'
      AND json_type(s, '$.payload.__op') = 'VARCHAR'
      AND json_extract_string(s, '$.payload.__op') IN ('c', 'u', 'r', 'd')
      AND json_type(s, '$.payload.id') IN ('UBIGINT', 'BIGINT')
      AND {" AND ".join(_kind_ok('s', '$.payload.' + f, k) for f, k in PRODUCTS_FIELDS.items())}
) AS p
"""

PRODUCTS_CURRENT_STATE_SQL = f"""
SELECT {", ".join(PRODUCTS_FIELDS)}, make_timestamp(ts_ms * 1000) AS _cdc_event_time, op AS _cdc_op,
       CASE WHEN prio = 0 THEN 0 ELSE lsn END AS _cdc_lsn
FROM ({_latest_state(f'''
    SELECT NULL::BIGINT AS part, NULL::BIGINT AS off, 'r' AS op, NULL::BIGINT AS lsn, updated_at AS ts_ms,
           {", ".join(PRODUCTS_FIELDS)}, 0 AS prio FROM product_export
    UNION ALL
    SELECT *, 1 AS prio FROM ({_VALID_PRODUCTS_CHANGES}) AS c''', PRODUCTS_FIELDS, "ts_ms, prio,")}) AS s
"""

# Every version of each order, by log position, up to the next change of the same order.
ORDERS_HISTORY_SQL = f"""
SELECT part AS "partition", off AS "offset", {_ORDER_COLS}, op AS cdc_op, lsn AS src_lsn,
       make_timestamp(src_ts_ms * 1000) AS valid_from, make_timestamp(next_ms * 1000) AS valid_to, is_last AS is_current
FROM (
    SELECT *, LEAD(src_ts_ms) OVER w AS next_ms, LEAD(off) OVER w IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM ({VALID_ORDERS_CHANGES}) AS v WHERE lsn IS NOT NULL) AS c
    WINDOW w AS (PARTITION BY id ORDER BY lsn, off)
) AS h WHERE op <> 'd'
"""



def _field_changes(table: str, field: str) -> str:
    """Changes of `table` (a CTE) that gave `field` another value than the change before."""
    new = f"CASE WHEN op <> 'd' THEN CAST({field} AS VARCHAR) END"
    return f"""
    SELECT '{table}' AS table_name, part AS "partition", off AS "offset", '{field}' AS field, id, op, old_value, new_value,
           make_timestamp(src_ts_ms * 1000) AS changed_at
    FROM (
        SELECT *, {new} AS new_value, LAG({new}) OVER w AS old_value, ROW_NUMBER() OVER w AS place
        FROM {table} WHERE lsn IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY lsn, off, part)
    ) AS c
    WHERE (place > 1 OR op = 'c') AND old_value IS DISTINCT FROM new_value"""


_AUDITED = [("orders", f) for f in ORDERS_FIELDS if f != "id"] + [("customers", f) for f in CUSTOMERS_FIELDS if f != "id"]

# Each field of orders and customers that a change gave another value.
FIELD_AUDIT_TRAIL_SQL = f"""
WITH orders AS MATERIALIZED ({VALID_ORDERS_CHANGES}), customers AS MATERIALIZED ({VALID_CUSTOMERS_CHANGES})
{" UNION ALL ".join(_field_changes(*a) for a in _AUDITED)}
"""

# Each new order with the latest customer change up to its log position.
ORDERS_WITH_CUSTOMER_THEN_SQL = f"""
SELECT o.part AS "partition", o.off AS "offset", o.id, o.customer_id, make_timestamp(o.src_ts_ms * 1000) AS placed_at,
       COALESCE(c.op <> 'd', FALSE) AS customer_found,
       CASE WHEN c.op <> 'd' THEN c.name END AS customer_name,
       CASE WHEN c.op <> 'd' THEN c.email END AS customer_email,
       CASE WHEN c.op <> 'd' THEN c.phone END AS customer_phone
FROM (SELECT * FROM ({VALID_ORDERS_CHANGES}) AS v WHERE op = 'c' AND lsn IS NOT NULL) AS o
LEFT JOIN ({VALID_CUSTOMERS_CHANGES}) AS c ON c.id = o.customer_id AND c.lsn <= o.lsn
QUALIFY ROW_NUMBER() OVER (PARTITION BY o.part, o.off ORDER BY c.lsn DESC NULLS LAST, c.off DESC, c.part DESC) = 1
"""


def _winning_orders(source: str) -> str:
    changes = _envelope_changes(ORDERS_TOPIC, ORDERS_FIELDS, strict=True, source=source)
    return f"SELECT * FROM ({changes}) AS c QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, off DESC) = 1"


_BOTH_FEEDS = "(SELECT * FROM change_feed UNION ALL BY NAME SELECT * FROM change_feed_next) AS feeds"
_REST = [f for f in ORDERS_FIELDS if f != "id"]

# Orders whose row differs between the first part of the feed and both parts.
ORDERS_NET_CHANGES_SQL = f"""
SELECT a.id, CASE WHEN a.op = 'd' THEN 'delete' WHEN b.id IS NULL THEN 'insert' ELSE 'update' END AS action,
       {", ".join(f"CASE WHEN a.op <> 'd' THEN a.{f} END AS {f}" for f in _REST)}, a.lsn AS _cdc_lsn
FROM ({_winning_orders(_BOTH_FEEDS)}) AS a
LEFT JOIN (SELECT * FROM ({_winning_orders("change_feed")}) AS w WHERE op <> 'd') AS b ON a.id = b.id
WHERE CASE WHEN a.op = 'd' THEN b.id IS NOT NULL
           ELSE b.id IS NULL OR {" OR ".join(f"a.{f} IS DISTINCT FROM b.{f}" for f in _REST)} END
"""

# Live orders with the live customer and product that they name.
ORDERS_ENRICHED_SQL = f"""
SELECT o.id, o.status, o.quantity, o.total_price, o.created_at,
       o.customer_id, c.id IS NOT NULL AS customer_found, c.name AS customer_name, c.email AS customer_email,
       o.product_id, p.id IS NOT NULL AS product_found, p.name AS product_name, p.category AS product_category
FROM ({ORDERS_CURRENT_STATE_SQL}) AS o
LEFT JOIN ({CUSTOMERS_CURRENT_STATE_SQL}) AS c ON o.customer_id = c.id
LEFT JOIN ({PRODUCTS_CURRENT_STATE_SQL}) AS p ON o.product_id = p.id
"""

_COMPARED = [*list(ORDERS_FIELDS)[1:], "_cdc_event_time", "_cdc_op", "_cdc_lsn"]
_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)

# Orders that differ between two stored states.
STATE_DIFF_SQL = f"""
SELECT * FROM (
    SELECT COALESCE(a.id, b.id) AS id,
           CASE WHEN b.id IS NULL THEN 'missing' WHEN a.id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
           CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL
                THEN list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_columns
    FROM order_state AS a FULL OUTER JOIN order_state_rebuilt AS b ON a.id = b.id
) AS d WHERE changed_columns IS NULL OR len(changed_columns) > 0
"""

# The stored row that stays of each order, without delete markers from before 2026-03-09 00:00 UTC.
COMPACT_ORDERS_STATE_SQL = """
SELECT * EXCLUDE (generation, rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY _cdc_lsn DESC NULLS LAST, _cdc_offset DESC NULLS LAST,
                                 generation DESC) AS rn
    FROM order_state_generations
) AS g WHERE rn = 1 AND NOT (_cdc_op = 'd' AND epoch_ms(_cdc_processed_at) < 1773014400000)
"""

# Orders whose presence or LSN differs between the unordered merge and the log-ordered apply.
_UNORDERED_UPSERTS = f"""
SELECT * FROM (
    SELECT e.*, ROW_NUMBER() OVER (PARTITION BY after_id ORDER BY lsn DESC NULLS LAST, off DESC) AS rn
    FROM ({_ORDERS_PERMISSIVE}) AS e
    WHERE json_type(s, '$.payload') = 'OBJECT' AND op IN ('c', 'u', 'r') AND has_after
) AS r WHERE rn = 1
"""

_UNORDERED_MERGE = f"""
SELECT id, _cdc_lsn FROM (
    SELECT id, _cdc_lsn FROM order_state WHERE id NOT IN (SELECT after_id FROM ({_UNORDERED_UPSERTS}) AS u
                                                         WHERE after_id IS NOT NULL)
    UNION ALL
    SELECT after_id AS id, lsn AS _cdc_lsn FROM ({_UNORDERED_UPSERTS}) AS u
) AS m
WHERE id IS NULL OR id NOT IN (SELECT before_id FROM ({_ORDERS_PERMISSIVE}) AS e
                               WHERE json_type(s, '$.payload') = 'OBJECT' AND op = 'd' AND has_before
                                 AND before_id IS NOT NULL)
"""

UNORDERED_VS_CORRECTED_SQL = f"""
SELECT COALESCE(r.id, c.id) AS id, r.id IS NOT NULL AS in_reference, c.id IS NOT NULL AS in_corrected,
       r._cdc_lsn AS reference_lsn, c._cdc_lsn AS corrected_lsn
FROM (SELECT * FROM ({_UNORDERED_MERGE}) AS m WHERE id IS NOT NULL) AS r
FULL OUTER JOIN ({APPLY_CHANGES_SQL}) AS c ON r.id = c.id
WHERE (r.id IS NULL) <> (c.id IS NULL) OR r._cdc_lsn IS DISTINCT FROM c._cdc_lsn
"""


def _reason(doc: str, fields: dict[str, str]) -> str:
    """First failing test of an enveloped record held as text in `doc` (null when valid)."""
    op = f"json_extract_string({doc}, '$.payload.op')"
    img = f"CASE WHEN {op} = 'd' THEN '$.payload.before' ELSE '$.payload.after' END"
    shape = " OR ".join(
        f"coalesce(json_type({doc}, '{p}') NOT IN ('OBJECT', 'NULL'), FALSE)"
        for p in ("$.payload", "$.payload.before", "$.payload.after")
    )
    types = " AND ".join(
        _kind_ok(doc, f"$.payload.{side}.{f}", k) for side in ("before", "after") for f, k in fields.items()
    )
    img_type = f"CASE WHEN {op} = 'd' THEN json_type({doc}, '$.payload.before') ELSE json_type({doc}, '$.payload.after') END"
    id_type = f"CASE WHEN {op} = 'd' THEN json_type({doc}, '$.payload.before.id') ELSE json_type({doc}, '$.payload.after.id') END"
    return f"""CASE
        WHEN NOT json_valid({doc}) OR json_type({doc}) <> 'OBJECT' OR {shape} OR NOT ({types}) THEN 'malformed'
        WHEN coalesce(json_type({doc}, '$.payload'), 'NULL') = 'NULL' OR {op} IS NULL
             OR {op} NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
        WHEN coalesce({img_type}, 'NULL') = 'NULL' THEN 'missing_image'
        WHEN coalesce({id_type}, 'NULL') = 'NULL' THEN 'null_key'
    END"""


def _quarantine(topic: str, fields: dict[str, str]) -> str:
    return f"""
    SELECT * FROM (
        SELECT topic, "partition", "offset", "timestamp" AS kafka_ts, s AS raw_value,
               try(decode(key)) AS record_key,
               CASE WHEN value IS NULL THEN 'tombstone' WHEN s IS NULL THEN 'malformed'
                    ELSE {_reason('s', fields)} END AS failure_reason
        FROM (SELECT *, try(decode(value)) AS s FROM change_feed WHERE topic = '{topic}') AS r
    ) AS q WHERE failure_reason IS NOT NULL
    """


# Records of the subscribed tables that cannot be applied, with the first failing test.
QUARANTINE_STREAM_SQL = f"""
{_quarantine(ORDERS_TOPIC, ORDERS_FIELDS)}
UNION ALL
{_quarantine(CUSTOMERS_TOPIC, CUSTOMERS_FIELDS)}
"""

# Stored dead letters (latest copy per position) re-tested against the current rules.
RECHECK_DEAD_LETTERS_SQL = f"""
SELECT topic, "partition", "offset", failure_reason AS old_reason,
       CASE WHEN raw_value IS NULL THEN 'tombstone'
            ELSE COALESCE(CASE regexp_extract(topic, '([^.]+)$', 1)
                 WHEN 'orders' THEN {_reason('raw_value', ORDERS_FIELDS)}
                 WHEN 'customers' THEN {_reason('raw_value', CUSTOMERS_FIELDS)}
                 WHEN 'products' THEN {_reason('raw_value', PRODUCTS_FIELDS)} END, 'valid') END AS verdict
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, "partition", "offset"
                                 ORDER BY failed_at DESC, failure_reason DESC) AS rn
    FROM dlq_history
) AS d WHERE rn = 1
"""

# Null-valued records of the subscribed topics, as the null-value dead-letter rule writes them.
DEAD_LETTER_STREAM_SQL = f"""
SELECT topic, "partition", "offset", "timestamp" AS kafka_ts, NULL::VARCHAR AS raw_value,
       'null_value_or_parse_error' AS failure_reason
FROM change_feed
WHERE value IS NULL AND topic IN (
    SELECT DISTINCT 'dbserver1.' || schema_name || '.' || table_name FROM capture_tables WHERE subscribed)
"""

def _topic_events(topic: str) -> str:
    """Every record of an enveloped topic with its envelope fields (null when not an object)."""
    return f"""
SELECT topic, "partition", "offset", kafka_ts, s AS raw_value, is_tombstone,
       json_extract_string(js, '$.payload.op') AS cdc_op,
       {_value('js', '$.payload.ts_ms', 'int')} AS cdc_ts_ms,
       {_value('js', '$.payload.source.db', 'str')} AS src_db,
       {_value('js', '$.payload.source.table', 'str')} AS src_table,
       {_value('js', '$.payload.source.lsn', 'int')} AS src_lsn,
       {_value('js', '$.payload.source.txId', 'int')} AS src_tx_id,
       {_value('js', '$.payload.transaction.id', 'str')} AS tx_id
FROM (
    SELECT *, CASE WHEN coalesce(json_valid(s), FALSE) AND json_type(s) = 'OBJECT'
                        AND json_type(s, '$.payload') = 'OBJECT' THEN s END AS js
    FROM (SELECT topic, "partition", "offset", "timestamp" AS kafka_ts, value IS NULL AS is_tombstone,
                 try(decode(value)) AS s
          FROM change_feed WHERE topic = '{topic}') AS d
) AS r
"""


_ORDERS_EVENTS = _topic_events(ORDERS_TOPIC)


def _archive(events: str) -> str:
    return f"""
SELECT topic, "partition", "offset", kafka_ts, raw_value, is_tombstone, cdc_op, cdc_ts_ms, src_db, src_table,
       src_lsn, src_tx_id, tx_id, make_timestamp(cdc_ts_ms * 1000) AS event_time,
       CASE cdc_op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                   WHEN 'r' THEN 'SNAPSHOT' ELSE 'UNKNOWN' END AS op_label,
       CAST(year(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS day
FROM ({events}) AS e WHERE NOT is_tombstone
"""


_PRODUCTS_EVENTS = f"""
SELECT topic, "partition", "offset", kafka_ts, s AS raw_value, is_tombstone,
       {_value('js', '$.payload.__op', 'str')} AS cdc_op,
       {_value('js', '$.payload.__source_ts_ms', 'int')} AS cdc_ts_ms,
       NULL::VARCHAR AS src_db,
       {_value('js', '$.payload.__table', 'str')} AS src_table,
       {_value('js', '$.payload.__lsn', 'int')} AS src_lsn,
       NULL::BIGINT AS src_tx_id, NULL::VARCHAR AS tx_id
FROM (
    SELECT *, CASE WHEN coalesce(json_valid(s), FALSE) AND json_type(s) = 'OBJECT'
                        AND json_type(s, '$.payload') = 'OBJECT' THEN s END AS js
    FROM (SELECT topic, "partition", "offset", "timestamp" AS kafka_ts, value IS NULL AS is_tombstone,
                 try(decode(value)) AS s
          FROM change_feed WHERE topic = '{PRODUCTS_TOPIC}') AS d
) AS r
"""

# The flat products archive without its write-time column.
PRODUCTS_CHANGE_ARCHIVE_SQL = _archive(_PRODUCTS_EVENTS)

# The customers archive without its write-time column.
CUSTOMERS_CHANGE_ARCHIVE_SQL = _archive(_topic_events(CUSTOMERS_TOPIC))

# The orders archive without its write-time column.
ORDERS_CHANGE_ARCHIVE_SQL = f"""
SELECT topic, "partition", "offset", kafka_ts, raw_value, is_tombstone, cdc_op, cdc_ts_ms, src_db, src_table,
       src_lsn, src_tx_id, tx_id, make_timestamp(cdc_ts_ms * 1000) AS event_time,
       CASE cdc_op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                   WHEN 'r' THEN 'SNAPSHOT' ELSE 'UNKNOWN' END AS op_label,
       CAST(year(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS day
FROM ({_ORDERS_EVENTS}) AS e WHERE NOT is_tombstone
"""

# Operation labels of orders and customers records.
OP_LABEL_SQL = f"""
SELECT topic, "partition", "offset", cdc_op,
       CASE cdc_op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                   WHEN 'r' THEN 'SNAPSHOT' ELSE 'UNKNOWN' END AS op_label
FROM (
    SELECT topic, "partition", "offset",
           CASE WHEN json_valid(s) AND json_type(s, '$.payload') = 'OBJECT'
                THEN json_extract_string(s, '$.payload.op') END AS cdc_op
    FROM (SELECT *, try(decode(value)) AS s FROM change_feed
          WHERE topic IN ('{ORDERS_TOPIC}', '{CUSTOMERS_TOPIC}') AND value IS NOT NULL) AS r
) AS e
"""

# Each orders record's event time and its UTC date parts.
DATE_PARTITIONS_SQL = f"""
SELECT "partition", "offset", cdc_ts_ms,
       CAST(year(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(cdc_ts_ms * 1000)) AS INTEGER) AS day
FROM ({_ORDERS_EVENTS}) AS e WHERE NOT is_tombstone
"""

EVENT_TIME_SQL = f"""
SELECT "partition", "offset", cdc_ts_ms, make_timestamp(cdc_ts_ms * 1000) AS event_time
FROM ({_ORDERS_EVENTS}) AS e WHERE NOT is_tombstone
"""

# Upserts and deletes of orders as the lenient reader sees them.
SELECT_UPSERTS_SQL = f"""
SELECT CAST(part AS INTEGER) AS "partition", off AS "offset", op AS cdc_op, lsn AS src_lsn, after_id AS id
FROM (SELECT "partition" AS part, "offset" AS off, * EXCLUDE ("partition", "offset") FROM (
    SELECT "partition", "offset", s,
        CASE WHEN json_type(s, '$.payload.op') = 'VARCHAR' THEN json_extract_string(s, '$.payload.op') END AS op,
        {_value('s', '$.payload.source.lsn', 'int')} AS lsn,
        json_type(s, '$.payload.after') = 'OBJECT' AS has_after,
        {_value('s', '$.payload.after.id', 'int')} AS after_id
    FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
          WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL) AS r
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
)) AS e WHERE op IN ('c', 'u', 'r') AND has_after
"""

SELECT_DELETES_SQL = f"""
SELECT CAST("partition" AS INTEGER) AS "partition", "offset", lsn AS src_lsn, before_id AS id FROM (
    SELECT "partition", "offset",
        CASE WHEN json_type(s, '$.payload.op') = 'VARCHAR' THEN json_extract_string(s, '$.payload.op') END AS op,
        {_value('s', '$.payload.source.lsn', 'int')} AS lsn,
        json_type(s, '$.payload.before') = 'OBJECT' AS has_before,
        {_value('s', '$.payload.before.id', 'int')} AS before_id
    FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
          WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL) AS r
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
) AS e WHERE op = 'd' AND has_before
"""

# Changes whose source schema.table is on the allow-list.
INCLUDE_TABLES_SQL = f"""
SELECT topic, "partition", "offset", src_schema, src_table FROM (
    SELECT topic, "partition", "offset",
           {_value('s', '$.payload.source.schema', 'str')} AS src_schema,
           {_value('s', '$.payload.source.table', 'str')} AS src_table
    FROM (SELECT *, try(decode(value)) AS s FROM change_feed WHERE value IS NOT NULL) AS r
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
) AS e WHERE src_schema || '.' || src_table IN ('public.orders', 'public.customers')
"""

# Orders records plus a tombstone after each delete, positions once.
EMIT_TOMBSTONES_SQL = f"""
SELECT CAST("partition" AS INTEGER) AS "partition", "offset", FALSE AS is_tombstone, key_text
FROM (SELECT DISTINCT "partition", "offset", try(decode(key)) AS key_text FROM change_feed
      WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL) AS r
UNION ALL
SELECT CAST(part AS INTEGER), off, TRUE, key_text FROM (
    SELECT DISTINCT "partition" AS part, "offset" AS off, try(decode(key)) AS key_text, try(decode(value)) AS s
    FROM change_feed WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL
) AS d
WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.payload.op') = 'VARCHAR'
  AND json_extract_string(s, '$.payload.op') = 'd' AND json_type(s, '$.payload.before') = 'OBJECT'
"""

# Products export rows as snapshot events.
SNAPSHOT_TO_CHANGES_SQL = """
SELECT id, 'r' AS cdc_op, 0::BIGINT AS src_lsn, 1772406000000::BIGINT AS cdc_ts_ms, 'products' AS src_table
FROM product_export
"""


def _lenient(topic: str, fields: dict[str, str], image: str) -> str:
    """Every record of a topic whose text is a JSON object with an object payload, all copies kept.

    Columns: part, off, op, lsn, ts_ms, src_ts_ms, src_table, has_before, has_after, and the
    row fields of `image` ('before', 'after', or 'by_op' for before on deletes, after otherwise).
    """
    if image == "by_op":
        row = ", ".join(
            f"CASE WHEN op = 'd' THEN {_value('js', '$.payload.before.' + f, k)} "
            f"WHEN op IN ('c', 'u', 'r') THEN {_value('js', '$.payload.after.' + f, k)} END AS {f}"
            for f, k in fields.items()
        )
    else:
        row = ", ".join(f"{_value('js', f'$.payload.{image}.' + f, k)} AS {f}" for f, k in fields.items())
    return f"""
    SELECT part, off, op, lsn, ts_ms, src_ts_ms, src_table, has_before, has_after, {row}
    FROM (
        SELECT "partition" AS part, "offset" AS off, js,
            CASE WHEN json_type(js, '$.payload.op') = 'VARCHAR' THEN json_extract_string(js, '$.payload.op') END AS op,
            {_value('js', '$.payload.source.lsn', 'int')} AS lsn,
            {_value('js', '$.payload.ts_ms', 'int')} AS ts_ms,
            {_value('js', '$.payload.source.ts_ms', 'int')} AS src_ts_ms,
            {_value('js', '$.payload.source.table', 'str')} AS src_table,
            coalesce(json_type(js, '$.payload.before') = 'OBJECT', FALSE) AS has_before,
            coalesce(json_type(js, '$.payload.after') = 'OBJECT', FALSE) AS has_after
        FROM (
            SELECT "partition", "offset",
                   CASE WHEN coalesce(json_valid(s), FALSE) AND json_type(s) = 'OBJECT'
                             AND json_type(s, '$.payload') = 'OBJECT' THEN s END AS js
            FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
                  WHERE topic = '{topic}' AND value IS NOT NULL) AS r
        ) AS o WHERE js IS NOT NULL
    ) AS e
    """


_ORDERS_UPSERTS = f"""
SELECT * FROM ({_lenient(ORDERS_TOPIC, ORDERS_FIELDS, 'after')}) AS e WHERE op IN ('c', 'u', 'r') AND has_after
"""

_LATEST_UPSERTS = f"""
SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, off DESC) AS rn
    FROM ({_ORDERS_UPSERTS}) AS u
) AS r WHERE rn = 1
"""

_MERGED_UPSERTS = f"""
SELECT {_ORDER_COLS}, _cdc_event_time, _cdc_op, _cdc_lsn FROM order_state
WHERE id NOT IN (SELECT id FROM ({_LATEST_UPSERTS}) AS l WHERE id IS NOT NULL)
UNION ALL
SELECT {_ORDER_COLS}, make_timestamp(ts_ms * 1000), op, lsn FROM ({_LATEST_UPSERTS}) AS l
"""

# Stored orders with the latest upsert per id replacing or inserting rows; no LSN check.
MERGE_UPSERT_SQL = f"SELECT * FROM ({_MERGED_UPSERTS}) AS m"

# The unordered merge: upserts as above, then every id deleted anywhere removed.
ORDERS_REFERENCE_MERGE_SQL = f"""
SELECT * FROM ({_MERGED_UPSERTS}) AS m
WHERE id IS NULL OR id NOT IN (
    SELECT before_id FROM (
        SELECT {_value('s', '$.payload.before.id', 'int')} AS before_id FROM (
            SELECT try(decode(value)) AS s FROM change_feed WHERE topic = '{ORDERS_TOPIC}' AND value IS NOT NULL
        ) AS r
        WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.payload') = 'OBJECT'
          AND json_type(s, '$.payload.op') = 'VARCHAR' AND json_extract_string(s, '$.payload.op') = 'd'
          AND json_type(s, '$.payload.before') = 'OBJECT'
    ) AS d WHERE before_id IS NOT NULL)
"""

# Each orders upsert's after image with its lineage, copies kept.
ROWS_WITH_LINEAGE_SQL = f"""
SELECT {_ORDER_COLS}, make_timestamp(ts_ms * 1000) AS _cdc_event_time, op AS _cdc_op, lsn AS _cdc_lsn
FROM ({_ORDERS_UPSERTS}) AS u
"""

# Orders upserts as flat rows with connector metadata.
UNWRAP_NEW_STATE_SQL = f"""
SELECT CAST(part AS INTEGER) AS "partition", off AS "offset", {_ORDER_COLS},
       op AS __op, src_table AS __table, lsn AS __lsn, src_ts_ms AS __source_ts_ms
FROM ({_ORDERS_UPSERTS}) AS u
"""

# Orders changes flattened with deletes kept as before images; tombstones pass through.
REWRITE_DELETES_SQL = f"""
SELECT CAST(part AS INTEGER) AS "partition", off AS "offset", {_ORDER_COLS}, op AS __op,
       CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM ({_lenient(ORDERS_TOPIC, ORDERS_FIELDS, 'by_op')}) AS e WHERE op IN ('c', 'u', 'r', 'd')
UNION ALL
SELECT CAST("partition" AS INTEGER), "offset", {", ".join(f"NULL::{SQL_TYPES[k]}" for k in ORDERS_FIELDS.values())},
       NULL::VARCHAR, NULL::VARCHAR
FROM change_feed WHERE topic = '{ORDERS_TOPIC}' AND value IS NULL
"""

# Customers envelopes lifted into columns.
FLATTEN_ENVELOPE_SQL = f"""
SELECT CAST("partition" AS INTEGER) AS "partition", "offset",
       json_extract_string(js, '$.payload.op') AS cdc_op,
       {_value('js', '$.payload.ts_ms', 'int')} AS cdc_ts_ms,
       {_value('js', '$.payload.source.ts_ms', 'int')} AS src_ts_ms,
       {_value('js', '$.payload.source.db', 'str')} AS src_db,
       {_value('js', '$.payload.source.schema', 'str')} AS src_schema,
       {_value('js', '$.payload.source.table', 'str')} AS src_table,
       {_value('js', '$.payload.source.lsn', 'int')} AS src_lsn,
       {_value('js', '$.payload.source.txId', 'int')} AS src_tx_id,
       {_value('js', '$.payload.transaction.id', 'str')} AS tx_id,
       {_value('js', '$.payload.before.id', 'int')} AS before_id,
       {_value('js', '$.payload.after.id', 'int')} AS after_id
FROM (
    SELECT "partition", "offset",
           CASE WHEN coalesce(json_valid(s), FALSE) AND json_type(s) = 'OBJECT'
                     AND json_type(s, '$.payload') = 'OBJECT' THEN s END AS js
    FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
          WHERE topic = '{CUSTOMERS_TOPIC}' AND value IS NOT NULL) AS r
) AS e
"""

_V2_FIELDS = {**ORDERS_FIELDS, "coupon_code": "str"}
_V2_COLS = ", ".join(_V2_FIELDS)
_VALID_ORDERS_V2 = _envelope_changes(ORDERS_TOPIC, _V2_FIELDS, strict=True)

# Stored orders state widened with coupon_code, every valid change read with the wide spec applied.
MERGE_EVOLVE_SCHEMA_SQL = f"""
SELECT {_V2_COLS},
       CASE WHEN prio = 0 THEN CAST(stored_time AS TIMESTAMP) ELSE make_timestamp(ts_ms * 1000) END AS _cdc_event_time,
       op AS _cdc_op, lsn AS _cdc_lsn
FROM ({_latest_state(f"""
    SELECT NULL::BIGINT AS part, NULL::BIGINT AS off, _cdc_op AS op, _cdc_lsn AS lsn,
           NULL::BIGINT AS ts_ms, NULL::BIGINT AS src_ts_ms, {_ORDER_COLS}, NULL::VARCHAR AS coupon_code,
           0 AS prio, _cdc_event_time AS stored_time
    FROM order_state
    UNION ALL
    SELECT *, 1 AS prio, NULL::TIMESTAMP AS stored_time FROM ({_VALID_ORDERS_V2}) AS c""",
    _V2_FIELDS, "ts_ms, prio, stored_time,")}) AS s
"""

_FIRST_BATCH = "(SELECT * FROM change_feed WHERE \"timestamp\" < TIMESTAMPTZ '2026-03-03 00:00:00+00')"

# Orders state created from the first micro-batch (records appended before 2026-03-03 00:00 UTC).
BOOTSTRAP_STATE_SQL = f"""
SELECT {_ORDER_COLS}, make_timestamp(ts_ms * 1000) AS _cdc_event_time, op AS _cdc_op, lsn AS _cdc_lsn
FROM ({_latest_state(
    f"SELECT *, 1 AS prio FROM ({_envelope_changes(ORDERS_TOPIC, ORDERS_FIELDS, True, _FIRST_BATCH)}) AS c",
    ORDERS_FIELDS, "ts_ms,")}) AS s
"""

# Row counts of the registered orders and customers states.
REGISTER_TABLE_SQL = f"""
SELECT 'shop' AS database, 'orders' AS table_name, COUNT(*) AS row_count FROM ({ORDERS_CURRENT_STATE_SQL}) AS o
UNION ALL
SELECT 'shop', 'customers', COUNT(*) FROM ({CUSTOMERS_CURRENT_STATE_SQL}) AS c
"""


def _struct(doc: str, prefix: str, fields: dict[str, str]) -> str:
    members = ", ".join(f"{f} := {_value(doc, prefix + '.' + f, k)}" for f, k in fields.items())
    return f"CASE WHEN json_type({doc}, '{prefix}') = 'OBJECT' THEN struct_pack({members}) END"


# Orders records decoded against the row schema, both images as structs.
PARSE_CHANGES_SQL = f"""
SELECT topic, CAST("partition" AS INTEGER) AS "partition", "offset", kafka_ts, s AS raw_value, is_tombstone,
       json_extract_string(js, '$.payload.op') AS cdc_op,
       {_value('js', '$.payload.ts_ms', 'int')} AS cdc_ts_ms,
       {_value('js', '$.payload.source.db', 'str')} AS src_db,
       {_value('js', '$.payload.source.table', 'str')} AS src_table,
       {_value('js', '$.payload.source.lsn', 'int')} AS src_lsn,
       {_value('js', '$.payload.source.txId', 'int')} AS src_tx_id,
       {_struct('js', '$.payload.before', ORDERS_FIELDS)} AS before,
       {_struct('js', '$.payload.after', ORDERS_FIELDS)} AS after,
       {_value('js', '$.payload.transaction.id', 'str')} AS tx_id
FROM (
    SELECT *, CASE WHEN coalesce(json_valid(s), FALSE) AND json_type(s) = 'OBJECT'
                        AND json_type(s, '$.payload') = 'OBJECT' THEN s END AS js
    FROM (SELECT topic, "partition", "offset", "timestamp" AS kafka_ts, value IS NULL AS is_tombstone,
                 try(decode(value)) AS s
          FROM change_feed WHERE topic = '{ORDERS_TOPIC}') AS d
) AS r
"""

# Flat products records as change events with rebuilt images.
PARSE_FLAT_CHANGES_SQL = f"""
SELECT CAST("partition" AS INTEGER) AS "partition", "offset", op AS cdc_op,
       {_value('js', '$.payload.__lsn', 'int')} AS src_lsn,
       {_value('js', '$.payload.__source_ts_ms', 'int')} AS cdc_ts_ms,
       {_value('js', '$.payload.__table', 'str')} AS src_table,
       {_value('js', '$.payload.__deleted', 'str')} = 'true' AS deleted,
       CASE WHEN op = 'd' THEN {_struct('js', '$.payload', PRODUCTS_FIELDS)} END AS before,
       CASE WHEN op <> 'd' THEN {_struct('js', '$.payload', PRODUCTS_FIELDS)} END AS after
FROM (
    SELECT "partition", "offset", js, json_extract_string(js, '$.payload.__op') AS op FROM (
        SELECT "partition", "offset",
               CASE WHEN coalesce(json_valid(s), FALSE) AND json_type(s) = 'OBJECT'
                         AND json_type(s, '$.payload') = 'OBJECT' THEN s END AS js
        FROM (SELECT "partition", "offset", try(decode(value)) AS s FROM change_feed
              WHERE topic = '{PRODUCTS_TOPIC}' AND value IS NOT NULL) AS r
    ) AS o WHERE js IS NOT NULL
) AS e WHERE op IS NOT NULL
"""

# Statements whose every column is deterministic, keyed by the job they check.
ORACLES: dict[str, str] = {
    "field_audit_trail": FIELD_AUDIT_TRAIL_SQL,
    "orders_with_customer_then": ORDERS_WITH_CUSTOMER_THEN_SQL,
    "orders_net_changes": ORDERS_NET_CHANGES_SQL,
    "state_as_of": STATE_AS_OF_SQL,
    "orders_by_status": ORDERS_BY_STATUS_SQL,
    "orders_history": ORDERS_HISTORY_SQL,
    "orders_enriched": ORDERS_ENRICHED_SQL,
    "state_diff_between_runs": STATE_DIFF_SQL,
    "compact_orders_state": COMPACT_ORDERS_STATE_SQL,
    "erase_deleted_customers": ERASE_DELETED_CUSTOMERS_SQL,
    "preview_table": PREVIEW_TABLE_SQL,
    "stale_state_rows": STALE_STATE_ROWS_SQL,
    "expire_dead_letters": EXPIRE_DEAD_LETTERS_SQL,
    "expire_change_records": EXPIRE_CHANGE_RECORDS_SQL,
    "topic_name": TOPIC_NAME_SQL,
    "drop_internal_topics": DROP_INTERNAL_TOPICS_SQL,
    "route_by_table": ROUTE_BY_TABLE_SQL,
    "decimal_strings": DECIMAL_STRINGS_SQL,
    "epoch_temporals": EPOCH_TEMPORALS_SQL,
    "distinct_delete_keys": DISTINCT_DELETE_KEYS_SQL,
    "hard_delete": HARD_DELETE_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "batch_counts": BATCH_COUNTS_SQL,
    "products_current_state": PRODUCTS_CURRENT_STATE_SQL,
    "reference_vs_corrected": UNORDERED_VS_CORRECTED_SQL,
    "rebuild_state_from_archive": ORDERS_CURRENT_STATE_SQL,
    "op_label": OP_LABEL_SQL,
    "date_partitions": DATE_PARTITIONS_SQL,
    "event_time": EVENT_TIME_SQL,
    "select_upserts": SELECT_UPSERTS_SQL,
    "select_deletes": SELECT_DELETES_SQL,
    "include_tables": INCLUDE_TABLES_SQL,
    "emit_tombstones": EMIT_TOMBSTONES_SQL,
    "unwrap_new_state": UNWRAP_NEW_STATE_SQL,
    "rewrite_deletes": REWRITE_DELETES_SQL,
    "flatten_envelope": FLATTEN_ENVELOPE_SQL,
    "register_table": REGISTER_TABLE_SQL,
    "parse_changes": PARSE_CHANGES_SQL,
    "parse_flat_changes": PARSE_FLAT_CHANGES_SQL,
}

# Statements for jobs that also stamp a write time; compared on the listed columns.
PARTIAL_ORACLES: dict[str, str] = {
    "apply_changes": APPLY_CHANGES_SQL,
    "orders_current_state": ORDERS_CURRENT_STATE_SQL,
    "customers_current_state": CUSTOMERS_CURRENT_STATE_SQL,
    "quarantine_stream": QUARANTINE_STREAM_SQL,
    "dead_letter_stream": DEAD_LETTER_STREAM_SQL,
    "orders_change_archive": ORDERS_CHANGE_ARCHIVE_SQL,
    "snapshot_to_changes": SNAPSHOT_TO_CHANGES_SQL,
    "customers_change_archive": CUSTOMERS_CHANGE_ARCHIVE_SQL,
    "products_change_archive": PRODUCTS_CHANGE_ARCHIVE_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
    "orders_reference_merge": ORDERS_REFERENCE_MERGE_SQL,
    "rows_with_lineage": ROWS_WITH_LINEAGE_SQL,
    "merge_evolve_schema": MERGE_EVOLVE_SCHEMA_SQL,
    "bootstrap_state": BOOTSTRAP_STATE_SQL,
}
