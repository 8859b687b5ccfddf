"""Mix sources to target weights.

Each source gets a target in words. A document gets the whole copies that the target
allows every document of its source, and a sample of documents gets one more. The
sample is drawn by Pareto order sampling: documents are ranked by their random odds
divided by the odds of their inclusion, and taken from the top until the source's
words are reached. The order needs one pass and gives a sample of fixed size although
the documents' inclusion probabilities differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD_PATTERN, numbered, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
#: Slices of each source in rank order; only their sums meet in one place.
SLICES = 65_536


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources take the weights in turn, in order of their names' code points, null last.
    The targets add up to `share` times all sizes, in proportion to the weights, but none
    is above `max_copies` times its source's size; what a source can't take goes to the
    others by weight. There is one row per source, and they are ranked in one task.
    """
    if not 0 <= share <= max_copies:
        raise ValueError("share must lie between 0 and max_copies")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    # In order of the level at which a source is full, the first that isn't full sets the level for all after it.
    by_level = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_copies))
        .withColumn("full_level", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(whole) * share - before) / open_weight)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_level"), F.struct("full_level", "level"))).over(whole)["level"])
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def _random(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document alone, so reruns agree."""
    return (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(2**52 - 1) + 0.5) / float(2**52)


def longer_texts() -> Column:
    """A preference for longer texts: 1 for an empty one, one more for each tenfold length."""
    return F.log10(F.coalesce(F.length("text"), F.lit(0)) + 10.0)


def mix_sources(
    docs: DataFrame,
    weights=WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document.

    `size` is the number of words. A source's copies hold its target in words up to half
    a document. `preference` multiplies a document's odds of an extra copy within its
    source (positive; 1 by default).

    A null or empty text has size 0. Documents without a source form one of their own.
    Repeated rows are documents of their own; equal ones tie, and any of them may be
    taken. Other columns are ignored unless `preference` names them; those in `carry` are
    returned after the rest.
    """
    odds = F.lit(1.0) if preference is None else preference.cast("double")
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            _random(seed).alias("random"),
            odds.alias("preference"),
            *carry,
        ),
        "mix-sizes",
    )
    targets = source_targets(sized, weights, share, max_copies).withColumnRenamed("source", "of_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = F.col("ratio") - F.col("whole")  # the inclusion probability of a document with preference 1
    rank = (F.col("random") / (1 - F.col("random"))) / (part / (1 - part) * F.col("preference"))
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("ratio", ratio)
        .withColumn("whole", F.floor("ratio"))
        .withColumn("rank", F.when(part > 0, rank))
        .withColumn("slice", F.floor(F.coalesce(F.col("rank") / (1 + F.col("rank")), "random") * SLICES))
    )
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ranked.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("slice_source"),
            F.col("slice").alias("slice_no"),
            F.coalesce(F.sum("words").over(in_order), F.lit(0)).alias("before"),
        )
    )
    within = Window.partitionBy("source", "slice").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    extra = F.col("rank").isNotNull() & (F.col("middle") < F.col("target") - F.col("whole") * F.col("source_size"))
    return (
        ranked.join(slices, F.col("source").eqNullSafe(F.col("slice_source")) & F.col("slice").eqNullSafe(F.col("slice_no")))
        .withColumn("middle", middle)
        .select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"), *carry)
    )


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """Each row as often as `mix_sources` takes it, preferring longer texts, with all its columns.

    Rows without an id and rows that share one are documents of their own.
    """
    rows = numbered(docs, "mix-rows")
    mixed = mix_sources(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), preference=longer_texts(), carry=("row",))
    taken = rows.join(mixed.filter("copies > 0").select("row", "copies"), "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
