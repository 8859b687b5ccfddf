"""Quality rules that tell prose from junk by how well it compresses.

Repetitive text compresses far better than prose, random strings far worse. How well
prose compresses depends on its length and on the language and subject of a collection, so
each class of lengths has its own band of ratios, set from the collection itself. The whole text shows repetition across a document; fixed chunks show a stretch of junk
that a long document would hide.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import SPACES


class Band(NamedTuple):
    """Ratios of text bytes to compressed bytes that pass, for texts below `below` bytes."""

    below: float
    least: float
    most: float


#: Limits that hold for prose of any kind; only repetition and random strings lie outside.
PROSE_BANDS = (
    Band(64, 0.0, 1.5),
    Band(256, 0.7, 2.2),
    Band(1_024, 1.1, 2.6),
    Band(4_096, 1.4, 3.2),
    Band(65_536, 1.6, 4.0),
    Band(float("inf"), 1.6, 5.0),
)
#: Upper ends of the length classes that a collection's own bands have.
CLASSES = (64, 96, 128, 181, 256, 362, 512, 724, 1_024, 1_448, 2_048, 2_896, 4_096, 5_793, 8_192, 11_585, 16_384, 65_536, 262_144, float("inf"))
#: Different texts that a class needs for a band of its own.
MIN_TEXTS = 30
#: A band reaches so many times the distance between the quartiles beyond them; that distance counts as 0.05 at least.
REACH, LEAST_DISTANCE = 2.0, 0.05
CHUNK_BYTES = 4_096
#: The share of a text's bytes that may lie in chunks outside their band.
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
SYMBOLS = "#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in _COUNTS]
    + [T.StructField("ratio", T.DoubleType()), T.StructField("chunk_ratios", T.ArrayType(T.DoubleType()))]
)
_ARROW = pa.struct(
    [(c, pa.int64()) for c in _COUNTS] + [("ratio", pa.float64()), ("chunk_ratios", pa.list_(pa.float64()))]
)


def repeated_words(words: list, size: int = REPEAT_WORDS) -> int:
    """How many words lie in a run of `size` words that occurs twice or more.

    Runs of 1, 2, 4, ... words are numbered by content, each from two of the last; the
    search ends as soon as no run repeats.
    """
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    length, counts = 1, None
    while length < size:
        step = min(length, size - length)
        pairs = ids[: len(ids) - step] * (int(ids.max()) + 1) + ids[step:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(ids):
            return 0
        length += step
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[ids] > 1) if counts is not None else np.arange(0)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _ratio(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(data) / len(compressor.compress(data))


@F.arrow_udf(_SCHEMA)
def _measure(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    rows = []
    for text in texts.to_pylist():
        text = text or ""
        data = text.encode()
        words = data.split()
        rows.append(
            {
                "n_words": len(words),
                "word_chars": len(text) - sum(map(text.count, SPACES)),
                "n_symbols": sum(map(text.count, SYMBOLS)),
                "n_dup_lines": _duplicate_lines(text),
                "n_repeat_words": repeated_words(words),
                "ratio": _ratio(data, compressor),
                "chunk_ratios": [
                    _ratio(data[i : i + CHUNK_BYTES], compressor)
                    for i in range(0, len(data), CHUNK_BYTES)
                ],
            }
        )
    return pa.array(rows, _ARROW)


def _in_band(ratio: Column, size: Column, bands) -> Column:
    inside = F.lit(False)
    for band in reversed(bands):
        inside = F.when(size < band.below, ratio.between(band.least, band.most)).otherwise(inside)
    return inside


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def prose_ratios(docs: DataFrame) -> DataFrame:
    """(place, size, ratio) of each text: its class of lengths, its bytes, and its ratio or null if it fails the base rules.

    Failed texts stay as nulls: a filter on what was measured would measure each text a second time,
    in Python workers of its own.
    """
    size = F.octet_length("text")
    place = sum(((size >= c).cast("int") for c in CLASSES[:-1]), F.lit(0))
    ratio = F.transform(F.array(_measure("text")), lambda m: F.when(~_base_failed(m), m["ratio"]))[0]
    return docs.select(place.alias("place"), size.alias("size"), ratio.alias("ratio"))


def fit_bands(docs: DataFrame) -> tuple[Band, ...]:
    """Bands for the texts of `docs`, from the quartiles of their ratios in each class of lengths.

    Most texts of a collection have to be prose. Those that fail the base rules don't count,
    and copies count once. Classes with few texts get the limits of `PROSE_BANDS`.
    """
    quartiles = F.percentile_approx("ratio", [0.25, 0.75], 10_000).alias("q")
    rows = prose_ratios(docs).distinct().groupBy("place").agg(quartiles, F.count("ratio").alias("n")).collect()
    fitted = {r.place: r.q for r in rows if r.n >= MIN_TEXTS}
    bands = []
    for i, below in enumerate(CLASSES):
        general = next(b for b in PROSE_BANDS if below <= b.below)
        if i in fitted:
            low, high = fitted[i]
            reach = REACH * max(high - low, LEAST_DISTANCE)
            bands.append(Band(below, low - reach, high + reach))
        else:
            bands.append(general._replace(below=below))
    return tuple(bands)


def rate_quality(text: Column, bands=PROSE_BANDS) -> Column:
    """A struct that rates a text.

    Its counts are n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words in 8-word
    runs that the text holds twice or more). `ratio` is the whole text's compression
    ratio and `chunk_ratios` those of its 4 KB chunks, the last of which may be shorter. `base_failed` is true below
    20 words or when over 30% of the words are repeated. `kept` is false then, or when
    the ratio lies outside the band for the text's length, or when over a quarter of the
    bytes are in chunks outside the band for the chunk's length.

    A null text counts as an empty one, which fails.
    """

    def judge(m: Column) -> Column:
        size = F.coalesce(F.octet_length(text), F.lit(0))
        failed = _base_failed(m)

        def bad_bytes(ratio: Column, i: Column) -> Column:
            length = F.least(F.lit(CHUNK_BYTES), size - i * CHUNK_BYTES)
            return F.when(_in_band(ratio, length, bands), 0).otherwise(length)

        bad = F.aggregate(F.transform(m["chunk_ratios"], bad_bytes), F.lit(0), lambda a, b: a + b)
        good = _in_band(m["ratio"], size, bands) & (bad <= MAX_BAD_CHUNKS * size)
        fields = [m[c].alias(c) for c in (*_COUNTS, "ratio", "chunk_ratios")]
        return F.struct(*fields, failed.alias("base_failed"), (~failed & good).alias("kept"))

    return F.transform(F.array(_measure(text)), judge)[0]


def keep_good(docs: DataFrame, bands=None) -> DataFrame:
    """The documents whose text `rate_quality` keeps, with all their columns; by default with bands fitted to `docs`."""
    return docs.filter(rate_quality(F.col("text"), bands or fit_bands(docs))["kept"])
