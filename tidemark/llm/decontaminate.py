"""Find benchmark items that occur inside documents.

Items are short and documents long, so a plain MinHash comparison of the two says
little. The search is therefore for containment. Items are partitioned by size, and
each partition gets the sketch length that its largest item needs: an item with `n`
shingles of which a document holds the share `t` misses at most `n - t*n` of them, so
one more than that many minimum hashes always include a shared one. A document becomes
a candidate for an item when it holds any hash of the item's sketch, and no item that
reaches the threshold is missed. Candidates are then verified by looking up every
shingle of the item in the document's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
_WORD = r"[\p{L}\p{N}]+"
_NOT_WORD = r"[^\p{L}\p{N}]+"


def _bound(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, also where `body` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def _shingles(text: Column, size: int, join) -> Column:
    """`join` applied to each run of `size` words; a shorter text is one shingle."""

    def build(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - size)
        return (
            F.when(F.size(words) >= size, F.transform(starts, lambda i: join([F.get(words, i + j) for j in range(size)])))
            .when(F.size(words) > 0, F.array(join([F.get(words, F.lit(j)) for j in range(size)])))
        )

    return _bound(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), build)


def _hash(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def _phrase(words: list[Column]) -> Column:
    return F.concat_ws(" ", *words)


def _sketches(items: DataFrame, size: int, threshold: float) -> DataFrame:
    """(hash, item_id, item_text): the minimum hashes of each item."""
    hashed = items.withColumn("hashes", F.array_sort(F.array_distinct(_shingles(F.col("item_text"), size, _hash))))
    n = F.size("hashes")
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1) - 1  # of the item's size partition
    length = F.floor(F.lit(1 - threshold) * largest + 1e-9).cast("int") + 1
    return (
        hashed.filter(n > 0)
        .select("item_id", "item_text", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """(doc_id, item_id, containment) of each item found in a document.

    Words are runs of letters and digits in lower case. `containment` is the share of
    the item's distinct shingles that the document holds. An item with fewer words than
    a shingle is found wherever its words follow each other. Null or empty
    texts match nothing. Rows that share an id count as one document or item, null ids
    included, and the pair gets the largest share found. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
    sketches = _sketches(items, shingle_words, min_containment)
    # Items shorter than a shingle are looked up among runs of their own length.
    n_words = F.regexp_count(F.lower("item_text"), F.lit(_WORD))
    short = items.select(n_words.alias("n")).filter((F.col("n") > 0) & (F.col("n") < shingle_words)).distinct().collect()
    runs = [_shingles(F.col("text"), size, _hash) for size in (shingle_words, *sorted(r.n for r in short))]
    hashes = docs.select("doc_id", F.explode(F.concat(*runs)).alias("hash"))
    candidates = hashes.join(sketches, "hash").select("doc_id", "item_id", "item_text").distinct()

    found = candidates.withColumnRenamed("doc_id", "candidate_id")
    phrases = F.array_distinct(_shingles(F.col("item_text"), shingle_words, _phrase))
    plain = F.regexp_replace(F.concat(F.lit(" "), F.lower("text"), F.lit(" ")), _NOT_WORD, " ")
    share = _bound(
        plain,
        lambda words: _bound(
            phrases,
            lambda own: F.size(F.filter(own, lambda p: F.contains(words, F.concat(F.lit(" "), p, F.lit(" "))))) / F.size(own),
        ),
    )
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("candidate_id")))
        .select("doc_id", "item_id", share.alias("containment"))
        .filter(F.col("containment") >= min_containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Takes the options of `find_benchmark_items`. Rows that share the id of a document
    with an item go too.
    """
    found = find_benchmark_items(docs, benchmark, **options).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
