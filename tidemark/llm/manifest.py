"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for each row.

Each language's rows are the leaves of a tree, whose nodes are labelled with the interval of
leaf ranks that they cover. Runs of consecutive nodes are hashed into their parent. The
roots of the languages are the leaves of a last tree, whose root stands for the dataset.

Ten levels at a time are built in one step: a node lies in the block whose interval contains
its own, and a division of its lower end finds that block, so each containment is an
equality join. Within a parent, the siblings of a node cover what is left of the parent's
interval without its own.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored

#: Consecutive nodes that are hashed into one.
RUN = 2
#: Levels in a block, which one task holds with all its nodes.
BLOCK_LEVELS = 10
_SPAN = RUN**BLOCK_LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
_PATH = T.ArrayType(_STEP)
_ARROW_PATHS = pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """The digest of a row: SHA-256 over each column's length in bytes, a colon and its value, or `-` for null.

    `columns` replaces some of the row's columns by other values.
    """
    parts = []
    for name in LEAF_COLUMNS:
        value = (columns or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _levels(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level, from its leaves to `levels` above them."""
    found = [digests]
    for _ in range(levels):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
    return found


@F.arrow_udf(T.StringType())
def _top(digests: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array([_levels(d, n)[-1][0] for d, n in zip(digests.to_pylist(), levels.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(T.ArrayType(_PATH))
def _paths(digests: pa.Array, levels: pa.Array) -> pa.Array:
    """For each leaf of a block, what stands left and right of its ancestor on each level, within their parent."""
    blocks = []
    for leaves, n in zip(digests.to_pylist(), levels.to_pylist(), strict=True):
        steps = []
        for nodes in _levels(leaves, n)[:-1]:
            starts = [i - i % RUN for i in range(len(nodes))]
            steps.append([{"left": "".join(nodes[s:i]), "right": "".join(nodes[i + 1 : s + RUN])} for i, s in enumerate(starts)])
        blocks.append([[level[i // RUN**k] for k, level in enumerate(steps)] for i in range(len(leaves))])
    return pa.array(blocks, _ARROW_PATHS)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """`leaves` with `low`, the rank in the own tree from 0, and `size`, that tree's number of leaves.

    Trees can be large, so ranks are counted in slices of the sorted leaves.
    """
    slices = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(leaves.repartitionByRange(slices, "tree", *order).withColumn("slice", F.spark_partition_id()), "manifest-leaves")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = sliced.groupBy("tree", "slice").agg(F.count("*").alias("rows")).select("tree", "slice", before.alias("before"), F.sum("rows").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "slice").orderBy(*order))
    return sliced.withColumn("place", place).join(counted, ["tree", "slice"]).withColumn("low", F.col("before") + F.col("place") - 1)


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of nodes from the leaves (tree, low, size, digest, item) up to where each tree is one block."""
    tiers: list[DataFrame] = []
    nodes, largest = leaves, leaves.agg(F.max("size")).first()[0] or 0
    while not tiers or _SPAN ** len(tiers) < largest:
        width = _SPAN ** len(tiers)
        height = sum(((F.col("size") > RUN**k).cast("int") for k in range(BLOCK_LEVELS * (len(tiers) + 1))), F.lit(0))
        blocks = (
            nodes.groupBy("tree", "size", F.expr(f"low div {width * _SPAN}").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("low", "digest", "item"))).alias("nodes"))
            .withColumn("levels", F.greatest(F.lit(0), height - BLOCK_LEVELS * len(tiers)))
            .withColumn("low", F.col("block") * width * _SPAN)
            .withColumn("high", F.least("size", F.col("low") + width * _SPAN))
            .withColumn("digest", _top("nodes.digest", "levels"))
        )
        tiers.append(stored(blocks, "manifest-nodes"))
        nodes = tiers[-1].select("tree", "low", "size", "digest", F.lit(None).cast("int").alias("item"))
    return tiers


def _descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their `path` to the last root, and the other columns of `tops` (tree, path, ...)."""
    known = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("low", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        inside = blocks.select("tree", "low", "nodes", _paths("nodes.digest", "levels").alias("paths"))
        above = (
            inside.join(above, ["tree", "low"])
            .select("tree", "path", *known, F.explode(F.arrays_zip("nodes", "paths")).alias("node"))
            .select("tree", "node.nodes.*", *known, F.concat("node.paths", "path").alias("path"))
        )
    return above


def dataset_manifest(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path) for every row of `docs`, and the columns named in `carry`.

    `leaf` is the row's digest, `subroot` that of all rows of its language and `root` that of
    the dataset. `path` holds what `fold` needs to get from the leaf to the root. Leaves go by
    doc_id, nulls first, and repeated ids by digest; languages go by their bytes, null first.
    Repeated rows are leaves of their own. An empty table gives no rows.
    """
    item = F.struct("doc_id", *(carry or []))
    # A name for every language that is never null, in the same order.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"), item.alias("item"))
    tiers = _climb(_ranked(leaves, ["doc_id", "digest"]))
    subroots = tiers[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"))
    last = _climb(_ranked(subroots, ["item"]))
    roots = last[-1].select("tree", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    tops = _descend(last, roots).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _descend(tiers, tops).select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to; another one than the manifest's if the row has changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """SHA-256 over all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
