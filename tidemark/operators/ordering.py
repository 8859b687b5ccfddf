"""Order-dependent per-key computations that stay balanced when one key is very hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.streaming.workspace import checkpoint_root


#: Rows that a slice holds at most, about; its tasks sort so many in memory.
SLICE_ROWS = 100_000


def _slices(df: DataFrame, keys: list[str], order: list[str], chunks: int | None) -> tuple[DataFrame, int]:
    """`df` in contiguous slices by key and order, numbered in `_slice`, and their number.

    A hot key has several slices. By default there are as many as the session deals shuffled
    data into, and more where these would grow beyond `SLICE_ROWS`. The slice number is the
    range partition's index; it is materialized once (reliable checkpoint) so that all uses
    see the same slicing, even if a task is retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not chunks:
        df = df.checkpoint(eager=True)
        chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // SLICE_ROWS))
    sliced = df.repartitionByRange(chunks, *keys, *order).withColumn("_slice", F.spark_partition_id())
    return sliced.checkpoint(eager=True), chunks


def _crossing(sliced: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the keys that have several slices: one key at most for each border between two."""
    ends = sliced.groupBy(*keys).agg(F.min("_slice").alias("_first"), F.max("_slice").alias("_last"))
    return sliced.join(F.broadcast(ends.filter("_first < _last").select(*keys)), keys, "left_semi")


def following(
    df: DataFrame, keys: list[str], order: list[str], value_col: str, out_col: str, chunks: int | None = None
) -> DataFrame:
    """Add, per row, a struct that holds `value_col` of the same key's next row; null for its last row."""
    return _neighbour(df, keys, order, value_col, out_col, chunks, ahead=True)


def preceding(
    df: DataFrame, keys: list[str], order: list[str], value_col: str, out_col: str, chunks: int | None = None
) -> DataFrame:
    """Add, per row, a struct that holds `value_col` of the same key's row before it; null for its first row."""
    return _neighbour(df, keys, order, value_col, out_col, chunks, ahead=False)


def _neighbour(
    df: DataFrame, keys: list[str], order: list[str], value_col: str, out_col: str, chunks: int | None, ahead: bool
) -> DataFrame:
    """The neighbour is looked up inside each slice of a key; at a slice's edge it is in the key's next slice."""
    sliced, n = _slices(df, keys, order, chunks)
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    value = F.struct(value_col)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    edges = _crossing(sliced, keys).groupBy(*keys, "_slice").agg(edge(value, F.struct(*order)).alias("_edge"))
    beyond = edges.select(*keys, "_slice", step("_edge").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_beyond"))
    return (
        sliced.repartition(n, *keys, "_slice")
        .withColumn("_near", step(value).over(in_slice))
        .join(F.broadcast(beyond), [*keys, "_slice"], "left")
        .withColumn(out_col, F.coalesce("_near", "_beyond"))
        .drop("_near", "_beyond", "_slice")
    )


def prior_max(
    df: DataFrame, keys: list[str], order_col: str, value_col: str, out_col: str, chunks: int | None = None
) -> DataFrame:
    """Add, per row, the max of `value_col` over rows of the same key with a smaller `order_col`.

    A plain window partitioned by key would put every row of a hot key into one task.
    Instead the rows are range-partitioned on (key, order) into `chunks` contiguous
    slices, so a hot key is spread over several slices of bounded size.  The running
    max is computed inside each slice, and the max of all earlier slices of the same key
    (a per-key sequence of at most `chunks` rows) is folded in afterwards.
    """
    sliced, n = _slices(df, keys, [order_col], chunks)
    slice_key = keys + ["_slice"]
    in_slice = Window.partitionBy(*slice_key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.repartition(n, *slice_key).withColumn("_local", F.max(value_col).over(in_slice))
    per_slice = _crossing(sliced, keys).groupBy(*slice_key).agg(F.max(value_col).alias("_slice_max"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.withColumn("_carry", F.max("_slice_max").over(earlier)).drop("_slice_max")
    joined = local.join(F.broadcast(carried), slice_key, "left")
    return joined.withColumn(out_col, F.greatest("_local", "_carry")).drop("_local", "_carry", "_slice")


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """First `n` rows per group by the given ordering, with their 1-based rank.

    A `row_number() <= n` filter lets Spark insert a partial group limit before the
    shuffle, so each task sends at most `n` rows per group however large the group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
