"""Find credentials in every version of a collection's texts.

Texts are addressed by their content, so a text that occurs under many ids, or in many
snapshots, is one blob. A ledger keeps what each blob holds under each version of the
rules. A scan looks only at pairs of blob and rule version that the ledger lacks, and
the findings are joined back to every id that has the blob.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A keyword, a separator and the value given to it; the value is group 2.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE, LEAST_ACCESS_KEY = 12, 18
KINDS = ("assign", "access", "hex")
#: Changes with the rules, which makes the next scan look at every blob again.
RULES_VERSION = hashlib.sha256(
    repr((ASSIGNMENT.pattern, LEAST_VALUE, ACCESS_KEY.pattern, LEAST_ACCESS_KEY, HEX_STRING.pattern)).encode()
).hexdigest()[:16]

_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
#: What a ledger holds: the spans of each blob under each version of the rules.
LEDGER = T.StructType([T.StructField("blob", T.StringType()), T.StructField("rules_version", T.StringType()), T.StructField("spans", _SPANS)])
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind as listed, in code points, end exclusive."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
    found += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(_SPANS)
def _scan(texts: pa.Array) -> pa.Array:
    return pa.array(
        [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t)] for t in texts.to_pylist()],
        _ARROW_SPANS,
    )


def _blob() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows (blob, rules_version, spans) for the blobs of `docs` that `ledger` lacks.

    One document is read for each blob. Append the result to the ledger. A null text is
    an empty one; other columns than doc_id and text are ignored.
    """
    carriers = docs.groupBy(_blob().alias("blob")).agg(F.min("doc_id").alias("carrier"))
    if ledger is not None:
        carriers = carriers.join(ledger.filter(F.col("rules_version") == RULES_VERSION), "blob", "left_anti")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(carriers, F.col("doc_id").eqNullSafe(F.col("carrier")) & (_blob() == F.col("blob")))
        .select("blob", F.lit(RULES_VERSION).alias("rules_version"), _scan("text").alias("spans"))
        .dropDuplicates(["blob"])
    )


def update_ledger(docs: DataFrame, path: str) -> DataFrame:
    """The ledger in the folder `path`, after a scan of those blobs of `docs` that it lacked.

    The folder may be missing or empty at first. Only one job at a time may update a ledger. A
    job that fails leaves it as it was, and the next one scans what is missing.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    ledger = spark.read.schema(LEDGER).parquet(path)
    scan_unseen(docs, ledger).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def find_secrets(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of `docs`, from a ledger that covers its blobs.

    A row whose blob was not scanned under the present rules has null spans. Repeated
    rows and null ids are kept as they are.
    """
    current = ledger.filter(F.col("rules_version") == RULES_VERSION).select("blob", "spans")
    return docs.select("doc_id", _blob().alias("blob")).join(current, "blob", "left").select("doc_id", "spans")


def spans_of(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
