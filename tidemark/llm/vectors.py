"""Near-duplicate vectors by small-world graphs.

Vectors are dealt into shards of bounded size by their content, and each shard gets a
hierarchical navigable small-world graph. The vectors of every shard are looked up in their
own graph and in those of all later shards. What comes back is verified by its cosine, and
links are united to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.components import connected_components
from tidemark.llm.smallworld import SmallWorld

MIN_COSINE = 0.9
#: Vectors of a shard, about. A pair of shards is one row, which a task holds in memory.
SHARD_ROWS = 8192
#: Width of the first beam, and how many queries of a shard are compared with all vectors to audit it.
BEAM_WIDTH = 32
AUDITED = 256
#: The share of the audited links that a beam has to find.
LEAST_RECALL = 0.99
#: Rows with one and the same vector are dealt over so many tasks when they get their results.
_SALTS = 8


def _scan(queries: np.ndarray, vectors: np.ndarray, least: float) -> np.ndarray:
    return queries @ vectors.T >= least


def close_pairs(queries: np.ndarray, graph: SmallWorld, vectors: np.ndarray, least: float, width: int = BEAM_WIDTH) -> np.ndarray:
    """A matrix that tells which queries have a cosine of `least` or more with which vectors of the graph.

    The beam is widened for all queries until the audited ones have the links that a
    comparison with every vector gives, and for single queries until it reaches beyond their
    links. The widest beam, for what is left then, holds the whole shard.
    """
    hits = np.zeros((len(queries), len(vectors)), bool)
    audited = np.linspace(0, len(queries) - 1, min(len(queries), AUDITED)).astype(int)
    expected = _scan(queries[audited], vectors, least)
    left = np.arange(len(queries))
    while len(left) and 32 * width <= len(vectors):
        ids, scores = graph.search(queries[left], width)
        row, col = np.nonzero((ids < len(vectors)) & (scores >= least - 1e-3))
        ids = ids[row, col]
        exact = np.einsum("ij,ij->i", queries[left[row]], vectors[ids]) >= least
        hits[left[row[exact]], ids[exact]] = True
        full = (scores >= least - 1e-3).all(axis=1)
        judged = np.isin(audited, left[~full])
        if hits[audited[judged]][expected[judged]].sum() >= LEAST_RECALL * expected[judged].sum():
            left = left[full]
        width *= 4
    for i in range(0, len(left), 1024):
        hits[left[i : i + 1024]] = _scan(queries[left[i : i + 1024]], vectors, least)
    return hits


def local_components(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A component number for each row and column of a matrix of links; -1 for those without links."""
    rows, cols = (np.full(n, -1) for n in hits.shape)
    for start in np.flatnonzero(hits.any(axis=1)):
        new = np.array([start]) if rows[start] < 0 else []
        while len(new):
            rows[new] = start
            met = np.flatnonzero(hits[new].any(axis=0) & (cols < 0))
            cols[met] = start
            new = np.flatnonzero(hits[:, met].any(axis=1) & (rows < 0))
    return rows, cols


def _sums(hits: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many copies each row and each column is linked with."""
    of_rows, of_cols = np.zeros(len(rows), np.int64), np.zeros(len(cols), np.int64)
    for i in range(0, len(rows), 1024):
        row, col = np.nonzero(hits[i : i + 1024])
        np.add.at(of_rows, row + i, cols[col])
        np.add.at(of_cols, col, rows[row + i])
    return of_rows, of_cols


_SHARD = "dim int, shard int, nodes binary, copies binary, vectors binary, levels array<binary>"


def _build(groups: Iterator[pa.RecordBatch] | pa.Table) -> pa.Table:
    """One row for a shard: its vectors in a fixed order, and their graph."""
    rows = groups.sort_by("node")
    vectors = np.array(rows["embedding"].combine_chunks().flatten(), np.float64).reshape(rows.num_rows, -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.random.default_rng(0).permutation(len(vectors))
    graph = SmallWorld(vectors[order])
    packed = {
        "dim": pa.array([vectors.shape[1]], pa.int32()),
        "shard": pa.array([rows["shard"][0].as_py()], pa.int32()),
        "nodes": [rows["node"].to_numpy()[order].tobytes()],
        "copies": [rows["copies"].to_numpy()[order].tobytes()],
        "vectors": [vectors[order].tobytes()],
        "levels": [[level.tobytes() for level in graph.levels]],
    }
    return pa.table(packed)


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in (p for i in range(batch.num_rows) for p in batch.slice(i, 1).to_pylist()):
                dim, same = pair["dim"], pair["shard"] == pair["other_shard"]
                nodes, copies = ([np.frombuffer(pair[side + c], np.int64) for side in ("", "other_")] for c in ("nodes", "copies"))
                queries, vectors = (np.frombuffer(pair[side + "vectors"], np.float64).reshape(-1, dim) for side in ("", "other_"))
                levels = [np.frombuffer(level, np.int32).reshape(len(vectors) + 1, -1) for level in pair["other_levels"]]
                hits = close_pairs(queries, SmallWorld(vectors, levels), vectors, least)
                if same:
                    hits |= hits.T
                    np.fill_diagonal(hits, False)
                found = local_components(hits)
                links = _sums(hits, *copies)
                for side in range(1 if same else 2):
                    own = np.flatnonzero(found[side] >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[side][own]), pa.array(nodes[0][found[side][own]]), pa.array(links[side][own])],
                        ["node", "with", "links"],
                    )

    return compare


def _usable(vector: Column) -> Column:
    """Neither null nor empty nor all zero, and without null or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `embeddings` (vec_id, embedding).

    Vectors are linked at a cosine of `min_cosine` or more, in double precision. `n_links`
    counts the other rows that a row is linked with, `component_id` is the smallest vec_id
    that links lead to, the own one included, and `kept` tells whether that is the own.
    Links are missed only where an audited beam missed them; none is wrong.

    Null, empty and zero vectors and those with null or non-finite components are linked
    with nothing, and so are vectors of different lengths. Equal vectors are compared as one.
    Repeated rows count as rows of their own. A null id names no component unless it has no
    other. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    key = [F.xxhash64("embedding").alias("key"), F.hash("embedding").alias("key2")]
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.filter(_usable(F.col("embedding")))
    classes = usable.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    classes = stored(classes.select(F.monotonically_increasing_id().alias("node"), *key, "*"), "vector-classes")
    shards = max(1, ceil(classes.count() / shard_rows))
    dealt = classes.select(
        "node", "copies", "embedding", F.size("embedding").alias("dim"), F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard")
    )
    index = stored(dealt.groupBy("dim", "shard").applyInArrow(_build, _SHARD), "vector-graphs")
    later = index.select(*[F.col(c).alias(c if c == "dim" else f"other_{c}") for c in index.columns])
    pairs = (
        index.drop("levels")
        .withColumn("other_shard", F.explode(F.sequence("shard", F.lit(shards - 1))))
        .join(later.hint("shuffle_hash"), ["dim", "other_shard"])
        .repartition(shards * (shards + 1) // 2, "dim", "shard", "other_shard")
    )
    found = stored(pairs.mapInArrow(_compare(min_cosine), "node long, `with` long, links long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("with").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.select("node", "key", "key2", "copies", "first")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    results = named.join(smallest, "component").select(
        "key", "key2", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id",
    )
    keyed = rows.select(
        "vec_id", *[F.when(_usable(F.col("embedding")), k).alias(n) for k, n in zip(key, ("key", "key2"), strict=True)],
        F.pmod(F.xxhash64("vec_id"), F.lit(_SALTS)).cast("int").alias("salt"),
    )
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(results, ["key", "key2", "salt"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
