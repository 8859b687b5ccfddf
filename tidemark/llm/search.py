"""Ranked lexical search with bit-sliced Bloom signatures.

Each document has a signature, a Bloom filter over its terms. Signatures are stored by bit:
a slice holds one bit of many documents, and the slices of a term's bits tell at once which
documents may hold it. They never miss one, so the weights of the terms found that way, summed
up, bound a document's score from above. Only documents whose bound reaches the score of an
item's last hit are read again and scored exactly.

So that frequent terms count for more, a term that occurs 2, 4 or 8 times is in the filter
again under another name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored

HITS = 20
#: Times as many likely documents as hits are scored first, as some of them only seem to have a high score.
FIRST_SHARE = 5
BITS = 4096
#: Times that a term occurs at least, each with a name of its own in the filter.
TIMES = (1, 2, 4, 8)
#: Documents of a slice, and items that are searched for together.
SLICE_DOCS = 2048
BLOCK_ITEMS = 500
_REMEMBERED = 1_000_000
#: Turns A-Z into a-z and what separates terms (other ASCII characters than letters and digits) into blanks.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class _Positions(dict):
    """The two bits of each term, the same for each of its names but for a shift."""

    def __missing__(self, term: bytes) -> tuple[int, int]:
        if len(self) > _REMEMBERED:
            self.clear()
        h = xxhash.xxh3_64_intdigest(term)
        found = self[term] = h % BITS, (h >> 32) % BITS
        return found


def _shift(level: int) -> int:
    return 977 * level


def index_signatures(docs: DataFrame) -> DataFrame:
    """Rows of up to 2,048 documents: ids, text hashes, numbers of terms, highest counts of a term, and slices."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions = _Positions()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(start, SLICE_DOCS)
                bits = np.zeros((BITS, part.num_rows), bool)
                lengths, most = np.zeros((2, part.num_rows), np.int64)
                for i, text in enumerate(part.column("text").to_pylist()):
                    counts = Counter(terms(text))
                    lengths[i], most[i] = counts.total(), max(counts.values(), default=0)
                    for level, times in enumerate(TIMES):
                        found = [positions[t] for t, n in counts.items() if n >= times]
                        if found:
                            bits[(np.array(found).ravel() + _shift(level)) % BITS, i] = True
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(batch.schema.field("doc_id").type)),
                        "texts": [part.column("text_hash").to_pylist()],
                        "lengths": [lengths.tobytes()],
                        "most": [most.tobytes()],
                        "slices": [np.packbits(bits, axis=1).tobytes()],
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"ids array<{id_type}>, texts array<long>, lengths binary, most binary, slices binary")


def count_documents(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """How many documents have terms, how many terms those are, and how many documents hold each of `wanted`."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        with_terms = total = 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = terms(text)
                with_terms, total = with_terms + bool(found), total + len(found)
                holding.update(shared.value.intersection(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holding], pa.binary()), pa.array([with_terms, *holding.values()]), pa.array([total] + [0] * len(holding))],
            ["term", "docs", "terms"],
        )

    counted = docs.select("text").mapInArrow(scan, "term binary, docs long, terms long").groupBy("term").agg(F.sum("docs"), F.sum("terms"))
    found = {r[0] if r[0] is None else bytes(r[0]): (r[1], r[2]) for r in counted.collect()}  # one row for each wanted term
    n, total = found.pop(None, (0, 0))
    return n, total, {t: c[0] for t, c in found.items()}


def term_score(times, length_share):
    """How much a term's occurrences count, in millionths, for whole numbers and arrays of them."""
    return (1_000_000_000 * times) // (1000 * times + 12 * length_share)


class _Query:
    """The weights of each item's terms, and the figures of the collection that scores need."""

    def __init__(self, texts: list[str | None], n: int, total: int, holding: dict[bytes, int]):
        self.n, self.total = n, total
        weight = {t: floor(1000 * log((2 * n + 2) / (2 * held + 1))) for t, held in holding.items()}
        self.items = [{t: c * weight[t] for t, c in Counter(terms(text)).items() if t in weight} for text in texts]
        self.known = {t for own in self.items for t in own}

    def share(self, length):
        return 75 + (25 * length * self.n) // self.total

    def scores(self, items: list[int], counts: Counter) -> list[int]:
        share = self.share(counts.total())
        held = {t: term_score(counts[t], share) for t in counts.keys() & self.known}
        return [sum([w * held[t] for t, w in self.items[i].items() if t in held]) for i in items]

    def bounds(self, row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each item and each document of an index row, a score that it can't exceed, and a likely one.

        In a full signature many terms seem to be there by chance; the likely score leaves out as many.
        """
        lengths, most = (np.frombuffer(row[c], np.int64) for c in ("lengths", "most"))
        slices = np.frombuffer(row["slices"], np.uint8).reshape(BITS, -1)
        known = {t: i for i, t in enumerate(self.known)}
        if not known:
            return
        positions = _Positions()
        bits = np.array([positions[t] for t in known])
        share, (sums, likely) = self.share(lengths), np.zeros((2, len(self.items), len(lengths)))
        chance = np.unpackbits(slices, axis=1, count=len(lengths)).mean(axis=0) ** 2
        lower, least = np.zeros((2, len(lengths)))
        for level, times in enumerate(TIMES):
            # Up to the next name, a term occurs one time less than that stands for.
            often = np.minimum(most, TIMES[level + 1] - 1) if level + 1 < len(TIMES) else most
            upper = np.where(often >= times, term_score(np.maximum(often, 1), share), lower)
            at = (bits + _shift(level)) % BITS
            held = np.unpackbits(slices[at[:, 0]] & slices[at[:, 1]], axis=1, count=len(lengths)).astype(np.float32)
            for item, own in enumerate(self.items):
                if own:
                    weights = np.fromiter(own.values(), np.float32, len(own))
                    weight = weights @ held[[known[t] for t in own]]
                    sums[item] += weight * (upper - lower)
                    likely[item] += np.maximum(weight - chance * weights.sum(), 0) * (term_score(times, share) - least)
            lower, least = upper, term_score(times, share)
        yield from zip(range(len(sums)), np.ceil(sums * (1 + 1e-5)), likely, strict=True)  # more than single precision loses


def _candidates(index: DataFrame, query, hits: int, least: dict[int, int] | None = None) -> DataFrame:
    """Documents that may score `least` or more for an item; without it, the `hits` likeliest of each row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):
                row = batch.slice(place, 1)
                ids, texts = (row.column(c).flatten() for c in ("ids", "texts"))
                for item, bound, likely in query.value.bounds(row.drop_columns(["ids", "texts"]).to_pylist()[0]):
                    if least is None:
                        chosen = np.argsort(-likely, kind="stable")[:hits]
                        chosen = chosen[likely[chosen] > 0]
                    else:
                        chosen = np.flatnonzero(bound >= least.get(item, 1))
                    if len(chosen):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(chosen), item, np.int32)), ids.take(pa.array(chosen)), texts.take(pa.array(chosen)), pa.array(likely[chosen])],
                            ["item", "doc_id", "text_hash", "likely"],
                        )

    id_type = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(scan, f"item int, doc_id {id_type}, text_hash long, likely double")


def _scored(docs: DataFrame, candidates: DataFrame, query) -> DataFrame:
    """(item, doc_id, score) of the candidates, from their whole texts."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def scores(texts: pa.Array, items: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), items.to_pylist(), strict=True):
            counts = Counter(terms(text))
            rows.append(query.value.scores(own, counts))
        return pa.array(rows, pa.list_(pa.int64()))

    wanted = candidates.groupBy(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash")).agg(F.collect_set("item").alias("items"))
    found = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash")))
    return (
        found.select("doc_id", "items", scores("text", "items").alias("scores"))
        .select("doc_id", F.explode(F.arrays_zip("items", "scores")).alias("s"))
        .select(F.col("s.items").alias("item"), "doc_id", F.col("s.scores").alias("score"))
        .filter("score > 0")
    )


def search_documents(docs: DataFrame, items: DataFrame, hits: int = HITS) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's `hits` best documents, all if fewer score above 0.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. A
    term weighs more the fewer documents hold it, and counts for less in a long document.
    Equal scores go by doc_id, null last. Null and empty texts have no terms, so they find nothing and
    are never found. Repeated documents are found separately; of items with the same id, the
    one with the greatest text counts. Other columns are ignored.

    Items are searched for in blocks, each of which goes to every executor.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    index = stored(index_signatures(docs), "signatures")
    items = items.groupBy("item_id").agg(F.max("text").alias("text"))
    blocks = max(1, ceil(items.count() / BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        n, total, holding = count_documents(docs, {t for r in own for t in terms(r.text)})
        query = docs.sparkSession.sparkContext.broadcast(_Query([r.text for r in own], n, total, holding))
        likeliest = Window.partitionBy("item").orderBy(F.desc("likely"), "doc_id")
        scores = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        # A fixed number of documents an item, so these may go to every executor.
        likely = _candidates(index, query, FIRST_SHARE * hits).withColumn("place", F.row_number().over(likeliest))
        first = stored(likely.filter(F.col("place") <= FIRST_SHARE * hits), "first-candidates")
        last = _scored(docs, F.broadcast(first), query).withColumn("rank", F.row_number().over(scores)).filter(F.col("rank") == hits)
        least = {r.item: r.score for r in last.collect()}
        candidates = stored(_candidates(index, query, hits, least), "candidates")
        best = _scored(docs, candidates, query).withColumn("rank", F.row_number().over(scores)).filter(F.col("rank") <= hits)
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(own)], T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]])
        )
        best = best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.union(best)
    return found
