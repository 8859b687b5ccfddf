"""Remove passages that occur more than once in a collection.

The texts form a De Bruijn graph: every run of 35 words (a window) is an edge from its
first 34 words to its last 34. A window that occurs twice is a repeated edge, and its
words are to go. Storing each edge would multiply the collection, so edges are compacted
first. Each window names as its anchor the 10-word run in it with the smallest hash.
Consecutive windows mostly share an anchor, and together they are a path. Equal windows
have equal anchors, so only paths with the same anchor can share one:

* an anchor that occurs once has no repeated edge;
* if all paths of an anchor are equal, they don't branch, and all their edges repeat;
* where paths branch, their windows are read again at the paths' source coordinates and
  compared one by one, one copy of each different path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored

WINDOW_WORDS = 35
ANCHOR_WORDS = 10
_REMEMBERED = 1_000_000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LOW = np.uint64(0xFFFFFFFF)


class _Hasher:
    """Hashes of runs of words, from sums over a text's beginning.

    A run's hash is the sum of its words' hashes times rising powers of a base, modulo
    2**64, so it is the difference of two such sums, shifted back to power 0.
    """

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self._powers(1 << 12)

    def _powers(self, n: int) -> None:
        bases = _BASE, pow(_BASE, -1, 1 << 64)
        self.up, self.down = (np.append(np.uint64(1), np.full(n, b, np.uint64)).cumprod(dtype=np.uint64) for b in bases)

    def sums(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                self.known[word] = xxhash.xxh3_64_intdigest(word)
        if len(words) >= len(self.up):
            self._powers(2 * len(words))
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.up[: len(words)], dtype=np.uint64)])

    def runs(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (sums[ends] - sums[starts]) * self.down[starts]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)


def _paths(hasher: _Hasher, words: list[bytes], window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, path hash, first window, number of windows) of each path of a text."""
    n = len(words) - window + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = hasher.sums(words)
    at = np.arange(len(words) - anchor + 1)
    anchors = hasher.runs(sums, at, at + anchor)
    # The smallest hash of each window, with its place in the low bits so that the first one wins.
    low, width, reach = (anchors & ~_LOW) | at.astype(np.uint64), 1, window - anchor + 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    chosen = (low & _LOW).astype(np.int64)
    firsts = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    counts = np.diff(np.concatenate([firsts, [n]]))
    return anchors[chosen[firsts]], hasher.runs(sums, firsts, firsts + counts + window - 1), firsts, counts


_PATHS = "doc_id {id}, text_hash long, anchor long, path long, first int, windows int"


def _columns(batch: pa.RecordBatch, names: list[str], counts: list[int], parts: list[tuple]) -> pa.RecordBatch:
    """The rows of `parts`, each with the `names` columns of the batch's row that it came from."""
    rows = pa.array(np.repeat(np.arange(len(counts)), counts))
    own = [np.concatenate(c) if parts else np.zeros(0, np.int64) for c in zip(*parts, strict=True)]
    return [batch.column(n).take(rows) for n in names], own


def find_paths(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for batch in batches:
            found = [_paths(hasher, (t or "").encode().split(), window, anchor) for t in batch.column("text").to_pylist()]
            if found:
                kept, (anchors, paths, firsts, counts) = _columns(batch, ["doc_id", "text_hash"], [len(f[0]) for f in found], found)
                own = [anchors.view(np.int64), paths.view(np.int64), firsts.astype(np.int32), counts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *map(pa.array, own)], ["doc_id", "text_hash", "anchor", "path", "first", "windows"]
                )

    return docs.mapInArrow(scan, _PATHS.format(id=id_type))


def read_windows(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_hash, place, window, copies) of the windows of `paths`, a column of (first, windows, copies)."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for batch in batches:
            found = []
            for text, paths in zip(batch.column("text").to_pylist(), batch.column("paths").to_pylist(), strict=True):
                sums = hasher.sums(text.encode().split())
                places = np.concatenate([np.arange(p["first"], p["first"] + p["windows"]) for p in paths])
                copies = np.repeat([p["copies"] for p in paths], [p["windows"] for p in paths])
                found.append((places, hasher.runs(sums, places, places + window).view(np.int64), copies))
            if found:
                kept, own = _columns(batch, ["doc_id", "text_hash"], [len(f[0]) for f in found], found)
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, own)], ["doc_id", "text_hash", "place", "window", "copies"])

    return texts.mapInArrow(scan, f"doc_id {id_type}, text_hash long, place long, window long, copies long")


_REMOVED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


@F.arrow_udf(_REMOVED)
def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        words = (text or "").encode().split()
        edges = np.zeros(len(words) + 1, np.int64)
        if own:
            np.add.at(edges, [s["start"] for s in own], 1)
            np.add.at(edges, [s["end"] for s in own], -1)
        kept = [w for w, depth in zip(words, np.cumsum(edges).tolist(), strict=False) if not depth]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def _same_document(left: DataFrame, right: DataFrame):
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, text_hash, start, end) in words: spans that hold every repeated window of `docs`, and nothing else.

    `docs` has the columns doc_id, text and text_hash, the `xxhash64` of the text.
    """
    paths = stored(find_paths(docs, window, anchor), "paths")
    anchors = (
        paths.groupBy("anchor")
        .agg(F.count("*").alias("copies"), (F.min("path") != F.max("path")).alias("branches"))
        .filter("copies > 1")
        .select("anchor", "branches")
    )
    shared = stored(paths.join(anchors, "anchor"), "shared-paths")
    branching = shared.filter("branches")
    different = branching.groupBy("anchor", "path").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "first", "windows")).alias("source")
    )
    again = branching.join(different.filter("copies > 1").select("anchor", "path"), ["anchor", "path"], "left_semi")
    whole = shared.filter("not branches").unionByName(again)

    sources = (
        different.select("source.*", "copies")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("first", "windows", "copies")).alias("paths"))
    )
    texts = docs.join(sources, _same_document(docs, sources)).select(docs["doc_id"], docs["text_hash"], "text", "paths")
    windows = stored(read_windows(texts, window), "windows")
    met_again = windows.groupBy("window").agg(F.sum("copies").alias("all")).filter("all > 1").select("window")
    single = windows.filter("copies = 1").join(met_again, "window", "left_semi")
    return whole.select("doc_id", "text_hash", F.col("first").alias("start"), F.expr("first + windows").alias("end")).union(
        single.select("doc_id", "text_hash", F.col("place").cast("int"), F.expr("int(place + 1)"))
    ).withColumn("end", F.col("end") + (window - 1))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of `docs`.

    A word goes if it lies in a run of `window` words that also starts anywhere else,
    in the same document or another; all copies go. `kept` is what is left, joined by
    single spaces. Words are told apart by ASCII white space. A null text has no words.
    Repeated rows are copies like any others, so those of `window` words or more lose
    everything. Rows that share an id but not their text are different documents, null
    ids included. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    spans = (
        repeated_spans(docs, window, anchor)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return (
        docs.join(spans, _same_document(docs, spans), "left")
        .select(docs["doc_id"], _remove("text", "spans").alias("result"))
        .select("doc_id", "result.*")
    )
