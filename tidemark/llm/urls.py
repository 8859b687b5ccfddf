"""Allow and block urls by rules on hosts and paths.

The rules form a trie: host labels from the right, then path segments from the left.
One walk along a url finds the longest rule that fits, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"
#: Bounds what is sent to each executor, some 200 bytes a rule.
MAX_RULES = 2_000_000
_PATHS = "/"  # no host label holds a slash

_VERDICT = T.StructType([T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])


def rule_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """The trie of (verdict, rule) pairs; a rule is a host, a slash and the rest of a path.

    Below the labels of a rule's host, `_PATHS` leads to the path's whole segments. The
    last, perhaps cut segments are in that node's tables under the empty tuple, one for
    each length, so that a url's segment is only cut where some rule ends.
    """
    trie: dict = {}
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK) or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        host, *segments = rule.split("/")
        node = trie
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        for segment in segments[:-1]:
            node = node.setdefault(segment, {})
        node.setdefault((), {}).setdefault(len(segments[-1]), {})[segments[-1]] = (rule, verdict)
    return trie


def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
    best = None
    for segment in path.split("/")[1:]:
        ends = node.get((), {})
        best = next((ends[n][segment[:n]] for n in sorted(ends, reverse=True) if segment[:n] in ends[n]), best)
        node = node.get(segment)
        if node is None:
            break
    return best


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the rule with the longest host that fits, and among those the longest path."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        best = _longest_path(node.get(_PATHS, {}), path) or best
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """(page_id, host, path, rule, verdict) of each page's url.

    The host is what follows the first `://`, in lower case (A-Z), up to a slash,
    question mark or number sign; the path goes on to a question mark or number sign.
    Both are empty for a null url or one without `://`. A rule fits its host and all
    subdomains when the path starts with the rule's. A later rule replaces an equal one.
    A url that no rule fits has a null rule and the verdict `otherwise`. Repeated rows
    stay; other columns are ignored.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the trie is sent to every executor and holds {MAX_RULES} at most")
    shared = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.arrow_udf(_VERDICT)
    def verdicts(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [match(shared.value, h, p) or (None, otherwise) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.array([{"rule": r, "verdict": v} for r, v in found], pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return (
        pages.select(
            "page_id",
            F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()).alias("host"),
            F.regexp_extract(url, parts, 2).alias("path"),
        )
        .withColumn("found", verdicts("host", "path"))
        .select("page_id", "host", "path", "found.rule", "found.verdict")
    )
