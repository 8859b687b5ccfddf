"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits, and documents are linked
when few bits differ. Fingerprints are split into six blocks. Up to three differing
bits touch three blocks at most, so linked fingerprints agree in three others: each
fingerprint goes into a bucket for every choice of three blocks, and only fingerprints
that share a bucket are compared.

A template can fill a bucket with any number of different fingerprints. Those of a large
bucket aren't compared: each is noted at all points that one or two changed bits lead to, and
whatever meets at a point is linked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import numbered, stored
from tidemark.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: More blocks than bits may differ; the more are left over, the smaller the buckets.
BLOCKS = 6
SEED = 42
#: Fingerprints that one task compares with each other, which takes seconds at most.
BUCKET_ROWS = 32_768
_PIECE = 65_536

_LINKS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint: a bit is set if it is set in over half the shingles' XXH64 hashes.

    Words are told apart by ASCII white space and A-Z are lower-cased. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = zip(*(words[i:] for i in range(size)), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _PIECE):
        octets = hashes[i : i + _PIECE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by links of up to `distance` bits.

    There are fewer links than fingerprints, not one for each close pair.
    """
    links, left = [], prints
    queue: list = []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        of = queue.pop()
        near = np.bitwise_count((left ^ of).view(np.uint64)) <= distance  # of signed numbers, it counts the absolute value's bits
        if near.any():
            found = left[near]
            links += [(int(of), int(x)) for x in found]
            queue.extend(found)
            left = left[~near]
    return links


def _block_masks(blocks: int, distance: int) -> list[int]:
    """As signed longs, the bits of each choice of blocks that `distance` bits can leave alone."""
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, blocks - distance)]
    return [_signed(m) for m in chosen]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _meeting_links(members: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Links (a, b) that connect what is close among `members` (fingerprint, key), however many share a key.

    Of two fingerprints that differ in `distance` bits, one reaches a point between them by
    half of these bits, the other by the rest. So all that reach a point are close to any that
    does by the smaller half. At a point no more can meet than there are ways to change so few bits.
    """
    inner = distance // 2
    flips = [
        (choice, _signed(sum(bits)), n <= inner)
        for choice, mask in enumerate(masks)
        for n in range(distance - inner + 1)
        for bits in combinations([1 << b for b in range(64) if not mask >> b & 1], n)
    ]
    changes = members.sparkSession.createDataFrame(flips, "choice int, flip long, inner boolean")
    return (
        members.join(F.broadcast(changes), F.col("key.choice") == F.col("choice"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
        .agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("met"))
        .filter("a IS NOT NULL AND size(met) > 1")
        .select("a", F.explode("met").alias("b"))
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; `fingerprint` is a signed long.

    Documents are linked when their fingerprints differ in `max_distance` bits or fewer,
    and `component_id` is the smallest doc_id that links lead to, the own one included.
    Null and empty texts have fingerprint 0 and are linked like any other. Null ids
    never name a component unless it has no other. Repeated rows stay; other columns are
    ignored.

    Documents with equal fingerprints count as one from the start, so a bucket holds
    only different fingerprints that agree in half their bits.
    """
    printed, classes = _grouped(docs.select("doc_id", "text"), shingle_words, max_distance, blocks)
    named = classes.select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their fingerprint for their text, and (fingerprint, first).

    `first` is a struct of the rows' other columns: the smallest of the fingerprint's
    component, doc_id before the others and null ids last.
    """
    if not 0 <= max_distance < blocks:
        raise ValueError("there must be more blocks than bits that may differ")

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    @F.arrow_udf(_LINKS)
    def links(buckets: pa.Array) -> pa.Array:
        found = [spanning_links(np.array(b.values, np.int64), max_distance) for b in buckets]
        return pa.array([[{"a": a, "b": b} for a, b in f] for f in found], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    others = [c for c in docs.columns if c != "text"]
    printed = stored(docs.select(*others, fingerprints("text").alias("fingerprint")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), *others)
    distinct = stored(printed.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    masks = _block_masks(blocks, max_distance)
    keys = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(masks)
    ]
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    # Stored, so that Spark knows its size before it chooses how to join.
    large = stored(keyed.groupBy("key").count().filter(F.col("count") > BUCKET_ROWS), "large-buckets")
    close = (
        keyed.join(large, "key", "left_anti")
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("bucket"))
        .filter(F.size("bucket") > 1)
        .select(F.explode(links("bucket")).alias("link"))
        .select("link.a", "link.b")
        .union(_meeting_links(keyed.join(large, "key", "left_semi"), masks, max_distance))
    )
    members = connected_components(close)
    named = distinct.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    return printed, named.drop("first").join(smallest, "component").select("fingerprint", "first")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    It is a row with the group's smallest id, or one without an id if no other is there.
    Rows that share an id count as documents of their own.
    """
    rows = numbered(docs, "near-duplicate-rows")
    printed, classes = _grouped(rows.select("doc.doc_id", "row", "doc.text"), shingle_words, max_distance, blocks)
    extra = printed.join(classes, "fingerprint").filter("row != first.row").select("row")
    return rows.join(extra, "row", "left_anti").select("doc.*")
