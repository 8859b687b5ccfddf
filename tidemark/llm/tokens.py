"""Write documents as token ids in ORC files, and read them back.

ORC stores the ids run-length encoded and bit-packed. Its stripes can be read in
parallel, and its row indexes and Bloom filters on the document ids let a reader of a
few documents skip the rest of a file.
"""

from __future__ import annotations

import json
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidemark.llm.common import stored

END_ID = 1
_SCHEMA = "doc_id long, ids array<int>"
_WRITER = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
#: Distinct words whose ids a Python worker remembers; beyond that it starts anew.
_REMEMBERED = 1_000_000
_MARKS = b".,!?;:*$%&#"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """The ids of words as bytes, encoded when they are first asked for.

    Splitting a text at ASCII white space changes no ids: the tokenizer must itself treat
    white space as a boundary and drop it, as the word-level vocabularies do. Most new
    words are known ones with a capital or a mark at the end. If the tokenizer ignores
    case and parts letters from marks, such a word gets the ids of its two parts, and one
    of only the letters a-z skips the steps before the vocabulary. Added tokens are matched
    with their case, so a word that holds one in any case is encoded as it stands.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition, self.tokenizer, self.parts = definition, Tokenizer.from_str(definition), False
        self.vocabulary = self.tokenizer.model
        added = [re.escape(t["content"].lower().encode()) for t in json.loads(definition).get("added_tokens") or []]
        self.holds_added = re.compile(b"|".join(added) or b"(?!)").search
        self.parts = self._encode(b"word") == self._look_up(b"word") and all(
            self._encode(b"Word" + mark) == self._encode(b"word") + self._encode(mark)
            for mark in (bytes([m]) for m in _MARKS)
        )

    def _look_up(self, word: bytes) -> bytes:
        return _packed([piece.id for piece in self.vocabulary.tokenize(word.decode())])

    def _encode(self, word: bytes) -> bytes:
        if self.parts and word.isalpha() and word.islower() and not self.holds_added(word):
            return self._look_up(word)
        return _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        parted = self.parts and not self.holds_added(word.lower())
        stem = word.lower().rstrip(_MARKS) if parted else word
        # A stem that ends in another mark would be parted inside a run of marks.
        if stem != word and stem.decode()[-1:].isalnum():
            marks = word[len(stem) :]
            encoded = self[stem] + (self[marks] if marks else b"")
        else:
            encoded = self._encode(word)
        self[word] = encoded
        return encoded


#: Kept from task to task in each Python worker, as rare words take most of the time.
_known: list[WordIds] = []


def encode_texts(texts: list[str | None], definition: str, end_id: int) -> pa.Array:
    """The ids of each text and `end_id`."""
    if not _known or _known[0].definition != definition or len(_known[0]) > _REMEMBERED:
        _known[:] = [WordIds(definition)]
    ids_of, end = _known[0].__getitem__, _packed([end_id])
    encoded = [b"".join([*map(ids_of, (text or "").encode().split()), end]) for text in texts]
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write (doc_id, ids) to ORC files in a new folder `path`, in ascending order of doc_id.

    Each text's ids are followed by `end_id`; a null text is an empty one. Null ids come
    first, and repeated rows stay side by side. Other columns are not written.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        # Imported by name, so that all tasks of a worker share what it remembers.
        from tidemark.llm import tokens

        return tokens.encode_texts(texts.to_pylist(), definition.value, end_id)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select("doc_id", encode("text").alias("ids")).write.options(**_WRITER).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, ids) from a folder of `write_tokens`; with `doc_ids`, only stripes that may hold them are read."""
    tokens = spark.read.schema(_SCHEMA).orc(path)
    return tokens if doc_ids is None else tokens.filter(F.col("doc_id").isin(doc_ids))


@F.arrow_udf(T.LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    values = np.asarray(ids.values).astype("<u4", copy=False)
    bounds = np.asarray(ids.offsets)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64())


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in a folder of `write_tokens`.

    `start` is the number of ids in all documents before it. `ids_crc32` is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """
    rows = stored(
        read_tokens(spark, path).select(
            "doc_id",
            F.input_file_name().alias("file"),
            F.size("ids").cast("long").alias("n_tokens"),
            _crc32("ids").alias("ids_crc32"),
        ),
        "token-index",
    )
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        rows.groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"), F.min(F.struct("doc_id"))["doc_id"].alias("first_id"))
        .select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    )
    in_file = Window.partitionBy("file").orderBy("doc_id", "ids_crc32", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(files, "file").select(
        "doc_id",
        (F.col("before") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
