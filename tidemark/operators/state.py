"""Keyed current state: ranking changes per key and applying them to a stored table.

Ordering.  Every candidate row for a key (a stored row or a change) carries an ordering
struct `(lsn, prio, offset)`.  Spark orders structs field by field with nulls lowest, so
`max` over it picks the greatest log position, a null LSN ranking last, a change beating
a stored row on an equal LSN, and the later broker offset breaking the remaining ties.

Reduction.  "Latest per key" is a `groupBy(key).agg(max(struct))`, not a window sort.
The aggregate is split into a partial step before the shuffle and a final step after it,
so a hot key that holds a large share of all changes is already collapsed to one row
per map task before anything is exchanged.  `max` is idempotent and commutative: any
split of the changes into batches, any order, and any replay give the same winners.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import audit_stamp, event_time
from tidemark.operators.parse import UPSERT_OPS, deletes, upserts, valid_changes
from tidemark.spec import TableSpec

# Public lineage columns of a current-state row, in order.
LINEAGE = ["_cdc_event_time", "_cdc_op", "_cdc_lsn", "_cdc_processed_at"]
# Hidden columns a stored state keeps so later batches can be ordered against it.
ORDER = ["_cdc_lsn", "_cdc_prio", "_cdc_offset"]
PRIO_STORED = 0
PRIO_CHANGE = 1

_WIN = "_win"


def _value_fields(spec: TableSpec) -> list[str]:
    return [f for f in spec.row_fields if f not in spec.keys]


def state_columns(spec: TableSpec) -> list[str]:
    """Public columns of a current-state table: row fields, then lineage."""
    return spec.row_fields + LINEAGE


def change_candidates(
    changes: DataFrame, spec: TableSpec, processed_at: Column | None = None, stamped: bool = True
) -> DataFrame:
    """Valid change events as state candidates: key, row fields from the image, lineage.

    Without `stamped`, the time of processing is left for the caller to add.

    A delete becomes a marker row (op `d`) so it can outrank older changes that arrive
    later; markers are hidden from the public view.
    """
    stamp = processed_at if processed_at is not None else audit_stamp()
    return changes.select(
        *[F.col(k) for k in spec.keys],
        *[F.col("_row")[f].alias(f) for f in _value_fields(spec)],
        event_time("cdc_ts_ms").alias("_cdc_event_time"),
        F.col("cdc_op").alias("_cdc_op"),
        F.col("src_lsn").alias("_cdc_lsn"),
        *([stamp.alias("_cdc_processed_at")] if stamped else []),
        F.lit(PRIO_CHANGE).alias("_cdc_prio"),
        F.col("offset").alias("_cdc_offset"),
    )


def stored_candidates(state: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a stored state table as candidates.

    Columns the table lacks (a row field added by a wider spec, or the hidden ordering
    columns of a table written elsewhere) are null; a stored row without a priority
    ranks below a change with the same LSN.
    """
    have = set(state.columns)
    types = {f.name: f.dataType for f in spec.row_schema.fields}

    def col(name: str, dtype) -> Column:
        return F.col(name) if name in have else F.lit(None).cast(dtype).alias(name)

    return state.select(
        *[col(f, types[f]) for f in spec.row_fields],
        col("_cdc_event_time", "timestamp"),
        col("_cdc_op", "string"),
        col("_cdc_lsn", "bigint"),
        col("_cdc_processed_at", "timestamp"),
        (F.col("_cdc_prio") if "_cdc_prio" in have else F.lit(PRIO_STORED)).alias("_cdc_prio"),
        col("_cdc_offset", "bigint"),
    )


def reduce_latest(candidates: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: the candidate with the greatest (lsn, prio, offset)."""
    rest = [c for c in candidates.columns if c not in spec.keys and c not in ORDER]
    win = F.struct(*[F.col(c) for c in ORDER + rest])
    # Only the ordering fields are compared: a row may hold a map, which has no order.
    return (
        candidates.groupBy(*spec.keys)
        .agg(F.max_by(win, F.struct(*ORDER)).alias(_WIN))
        .select(*spec.keys, *[F.col(f"{_WIN}.{c}").alias(c) for c in ORDER + rest])
        .select(*candidates.columns)
    )


def live_rows(state: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Public view of a state: rows whose winner is not a delete, public columns only."""
    cols = list(columns) if columns is not None else state_columns(spec)
    return state.filter(~F.col("_cdc_op").eqNullSafe("d")).select(*cols)


def latest_changes(events: DataFrame, spec: TableSpec, processed_at: Column | None = None) -> DataFrame:
    """Winning valid change per key, delete markers included (hidden columns kept)."""
    return reduce_latest(change_candidates(valid_changes(events, spec), spec, processed_at), spec)


def current_state(events: DataFrame, spec: TableSpec, processed_at: Column | None = None) -> DataFrame:
    """Current state from scratch: the latest valid change per key, deletes honoured."""
    return live_rows(latest_changes(events, spec, processed_at), spec)


def apply_changes(
    state: DataFrame | None,
    events: DataFrame,
    spec: TableSpec,
    processed_at: Column | None = None,
    keep_markers: bool = False,
) -> DataFrame:
    """Apply all valid changes to a stored state, the greatest log position winning per key.

    Changes are reduced to one winner per key first (partial aggregation absorbs hot
    keys).  The stored state already holds one row per key, so it is not aggregated
    again: it is joined with the winners on the key (full outer) and each key keeps the
    greater of its two candidates by `(lsn, prio, offset)`.  The state side goes straight
    to the shuffle without a sort-based partial aggregate, and a state bucketed by the
    key is joined without moving it.  With `keep_markers` the result keeps delete markers
    and hidden ordering columns, which is what a stored state needs so that later, older
    changes cannot revive a row.
    """
    winners = latest_changes(events, spec, processed_at)
    if state is None:
        merged = winners
    else:
        merged = merge_winners(stored_candidates(state, spec), winners, spec)
    if keep_markers:
        return merged
    return live_rows(merged, spec)


def merge_winners(stored: DataFrame, winners: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the greater of a stored row and a change winner (both unique per key)."""
    rest = [c for c in stored.columns if c not in spec.keys and c not in ORDER]
    fields = ORDER + rest

    def side(df: DataFrame, tag: str) -> DataFrame:
        present = F.lit(True).alias(f"_{tag}")
        return df.select(*spec.keys, present, F.struct(*[F.col(c) for c in fields]).alias(tag))

    joined = side(stored, "s").join(side(winners.select(*stored.columns), "w"), list(spec.keys), "full_outer")
    s_cand = F.when(F.col("_s"), F.col("s"))
    w_cand = F.when(F.col("_w"), F.col("w"))
    order = [F.struct(*[side[c] for c in ORDER]) for side in (s_cand, w_cand)]
    stored_wins = F.col("_w").isNull() | (F.col("_s").isNotNull() & (order[0] > order[1]))
    best = F.when(stored_wins, s_cand).otherwise(w_cand).alias(_WIN)
    return joined.select(*spec.keys, best).select(
        *spec.keys, *[F.col(f"{_WIN}.{c}").alias(c) for c in fields]
    ).select(*stored.columns)


# ---------------------------------------------------------------------------
# The unordered batch merge, kept for comparison and migration sizing.
# It ranks upserts per key but never compares with stored rows and removes every
# deleted key after upserting, whatever the order of the two.
# ---------------------------------------------------------------------------


def latest_upserts(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Per after-image key (null keys one group) the upsert with the greatest (lsn, offset).

    Uses the permissive view: wrongly typed fields are null but the upsert still counts.
    """
    up = upserts(events)
    rows = up.select(
        *[F.col("after")[k].alias(k) for k in spec.keys],
        F.struct(
            F.col("src_lsn").alias("lsn"),
            F.col("offset").alias("offset"),
            F.col("partition").alias("partition"),
            F.col("cdc_op").alias("op"),
            F.col("cdc_ts_ms").alias("ts_ms"),
            F.col("after").alias("after"),
        ).alias("_u"),
    )
    return rows.groupBy(*spec.keys).agg(
        F.max_by("_u", F.struct("_u.lsn", "_u.offset", "_u.partition")).alias("_u")
    )


def rows_with_lineage(events: DataFrame, spec: TableSpec, processed_at: Column | None = None) -> DataFrame:
    """Each upsert's after image as row columns (each once), plus the four lineage columns."""
    stamp = processed_at if processed_at is not None else audit_stamp()
    return upserts(events).select(
        *[F.col("after")[f].alias(f) for f in spec.row_fields],
        event_time("cdc_ts_ms").alias("_cdc_event_time"),
        F.col("cdc_op").alias("_cdc_op"),
        F.col("src_lsn").alias("_cdc_lsn"),
        stamp.alias("_cdc_processed_at"),
    )


def delete_keys(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct keys of delete events with a before image; a null key is one row."""
    return deletes(events).select(*[F.col("before")[k].alias(k) for k in spec.keys]).distinct()


def _merge(target: DataFrame, events: DataFrame, spec: TableSpec, processed_at: Column | None, delete: bool) -> DataFrame:
    """The unordered merge from one pass over the events: one row per key, then one join."""
    stamp = processed_at if processed_at is not None else audit_stamp()
    upserted = F.col("cdc_op").isin(*UPSERT_OPS) & F.col("after").isNotNull()
    deleted = F.lit(delete) & (F.col("cdc_op") == "d") & F.col("before").isNotNull()
    new = F.struct(
        *[F.col("after")[f].alias(f) for f in _value_fields(spec)],
        event_time("cdc_ts_ms").alias("_cdc_event_time"),
        F.col("cdc_op").alias("_cdc_op"),
        F.col("src_lsn").alias("_cdc_lsn"),
        stamp.alias("_cdc_processed_at"),
    )
    changed = (
        events.filter(upserted | deleted)
        .select(
            *[F.when(upserted, F.col("after")[k]).otherwise(F.col("before")[k]).alias(k) for k in spec.keys],
            F.when(upserted, F.struct("src_lsn", "offset", "partition")).alias("_order"),
            F.when(upserted, new).alias("_new"),
            deleted.alias("_deleted"),
        )
        .groupBy(*spec.keys)
        .agg(F.max_by("_new", "_order").alias("_new"), F.bool_or("_deleted").alias("_deleted"))
    )
    fields = [c for c in state_columns(spec) if c not in spec.keys]
    stored = target.select(*spec.keys, F.struct(*fields).alias("_old"))
    row = F.coalesce("_new", "_old")
    # A null key matches no stored row and removes none.
    gone = F.coalesce(F.col("_deleted"), F.lit(False))
    for k in spec.keys:
        gone = gone & F.col(k).isNotNull()
    return (
        stored.join(changed, list(spec.keys), "full_outer")
        .filter(~gone & row.isNotNull())
        .select(*spec.keys, row.alias("_row"))
        .select(*[c if c in spec.keys else f"_row.{c}" for c in state_columns(spec)])
    )


def merge_upsert(target: DataFrame, events: DataFrame, spec: TableSpec, processed_at: Column | None = None) -> DataFrame:
    """Replace whole rows on a key match with the latest upsert, insert the rest; no LSN check."""
    return _merge(target, events, spec, processed_at, delete=False)


def hard_delete(target: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove rows whose key is in the delete set; null keys remove nothing."""
    return target.join(keys, list(spec.keys), "left_anti")


def unordered_merge(target: DataFrame, events: DataFrame, spec: TableSpec, processed_at: Column | None = None) -> DataFrame:
    """Unordered merge: upsert the latest change per key, then delete every deleted key."""
    return _merge(target, events, spec, processed_at, delete=True)


def batch_counts(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Events in a batch, distinct upsert keys and distinct delete keys (null counts once).

    Two-level aggregation: keys are first grouped per kind (one shuffle, no hot key
    because partial aggregation runs first), then counted in a single-row aggregate.
    """
    kind = (
        F.when(F.col("cdc_op").isin(*UPSERT_OPS) & F.col("after").isNotNull(), F.lit("upsert"))
        .when((F.col("cdc_op") == "d") & F.col("before").isNotNull(), F.lit("delete"))
        .otherwise(F.lit("other"))
    )
    key = F.when(kind != "other", F.struct(*[F.col("_row")[k] for k in spec.keys]))
    per_key = events.select(kind.alias("kind"), key.alias("key")).groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("events"),
        F.count(F.when(F.col("kind") == "upsert", F.lit(1))).alias("upserts"),
        F.count(F.when(F.col("kind") == "delete", F.lit(1))).alias("delete_keys"),
    )


def state_diff(first: DataFrame, second: DataFrame, spec: TableSpec, ignore: Sequence[str] = ("_cdc_processed_at",)) -> DataFrame:
    """Rows that differ between two stored states of a table: key, difference, changed_columns.

    `difference` is `missing` for a key only in `first`, `extra` for one only in `second`,
    else `changed`. `changed_columns` names the differing columns in table order. Null
    equals null, and text is compared exactly. Keys are unique in each state and not null.
    """
    compared = [c for c in first.columns if c not in (*spec.keys, *ignore)]
    sides = [df.select(*spec.keys, F.struct(*compared).alias(name)) for df, name in ((first, "_a"), (second, "_b"))]
    a, b = F.col("_a"), F.col("_b")
    differing = F.array_compact(F.array(*[F.when(~a[c].eqNullSafe(b[c]), F.lit(c)) for c in compared]))
    changed = a.isNotNull() & b.isNotNull()
    return (
        sides[0].join(sides[1], list(spec.keys), "full_outer")
        .select(
            *spec.keys,
            F.when(b.isNull(), "missing").when(a.isNull(), "extra").otherwise("changed").alias("difference"),
            F.when(changed, differing).alias("changed_columns"),
        )
        .filter(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0))
    )


def fold_generations(rows: DataFrame, spec: TableSpec, markers_before: dt.datetime) -> DataFrame:
    """One row per key from the appended generations of a state, expired delete markers dropped.

    The greatest LSN stays, null lowest, then the greatest offset and generation. A key
    whose winner is a delete marker written before `markers_before` is gone for good.
    """
    columns = [c for c in rows.columns if c != "generation"]
    rest = [c for c in columns if c not in spec.keys]
    winner = F.max_by(F.struct(*rest), F.struct("_cdc_lsn", "_cdc_offset", "generation")).alias(_WIN)
    expired = F.col("_cdc_op").eqNullSafe("d") & (F.col("_cdc_processed_at") < F.lit(markers_before))
    return (
        rows.groupBy(*spec.keys)
        .agg(winner)
        .select(*spec.keys, f"{_WIN}.*")
        .select(*columns)
        .filter(~F.coalesce(expired, F.lit(False)))
    )
