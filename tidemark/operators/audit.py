"""What changes did to a table: fields that got another value, and net effects between two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import preceding
from tidemark.operators.parse import valid_changes
from tidemark.operators.records import POSITION, dedupe_positions
from tidemark.operators.state import ORDER
from tidemark.spec import TableSpec

LOG_ORDER = ["src_lsn", "offset", "partition"]


def logged_changes(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Valid changes with a log position, each broker position once.

    `row` is the row that a change leaves, null after a delete.
    """
    changes = valid_changes(events, spec).filter(F.col("src_lsn").isNotNull())
    row = F.when(F.col("cdc_op") != "d", F.col("after")).alias("row")
    return dedupe_positions(changes.select(*POSITION, *spec.keys, "cdc_op", "src_lsn", "src_ts_ms", row))


def field_values(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """`changes` with `values` in place of the row: each field but the key's, and its value as text."""
    fields = [f for f in spec.row_fields if f not in spec.keys]
    values = [F.struct(F.lit(f).alias("field"), F.col("row")[f].cast("string").alias("value")) for f in fields]
    return changes.withColumn("values", F.array(*values)).drop("row")


def field_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """`changes` (with `values`) once for each field whose value differs from the one before: field, old_value, new_value.

    The value before is what the key's preceding change by log position left, whenever it
    arrived. Before an insert that comes first there was none. Before another first change
    the values are unknown, and it gives no rows. Null equals null.
    """
    nothing = F.transform("values", lambda v: F.struct(v["field"].alias("field"), F.lit(None).cast("string").alias("value")))
    before = F.when(F.col("_before").isNotNull(), F.col("_before.values")).when(F.col("cdc_op") == "c", nothing)
    both = F.zip_with(
        "values", before,
        lambda new, old: F.struct(new["field"].alias("field"), old["value"].alias("old_value"), new["value"].alias("new_value")),
    )
    differing = F.filter(both, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    found = preceding(changes, keys, LOG_ORDER, "values", "_before").withColumn("_changed", F.explode(differing))
    return found.select(*[c for c in changes.columns if c != "values"], "_changed.*")


def net_changes(before: DataFrame, winners: DataFrame, spec: TableSpec) -> DataFrame:
    """One insert, update or delete for each key whose row really differs after `winners`.

    `before` is a state with its delete markers, and `winners` holds the latest change of each
    key since. Only keys among the winners are looked up. A change that lost against the
    state, or that led back to the same row, gives nothing. A deleted row's fields are null.
    """
    fields = [f for f in spec.row_fields if f not in spec.keys]
    sides = [df.select(*spec.keys, F.struct(*ORDER, "_cdc_op", *fields).alias(name)) for df, name in ((winners, "_new"), (before, "_old"))]
    new, old = F.col("_new"), F.col("_old")
    order = [F.struct(*[side[c] for c in ORDER]) for side in (new, old)]
    lives, lived = new["_cdc_op"] != "d", old.isNotNull() & (old["_cdc_op"] != "d")
    same = [F.struct(*[side[f] for f in fields]) for side in (new, old)]
    action = F.when(lives & ~lived, "insert").when(~lives & lived, "delete").when(lives & lived & ~same[0].eqNullSafe(same[1]), "update")
    return (
        sides[0].join(sides[1], list(spec.keys), "left")
        .filter(old.isNull() | (order[0] > order[1]))
        .select(*spec.keys, action.alias("action"), *[F.when(lives, new[f]).alias(f) for f in fields], new["_cdc_lsn"].alias("_cdc_lsn"))
        .filter(F.col("action").isNotNull())
    )
