"""Score texts for toxicity with a classifier trained on few labels.

Confirmed toxic texts are the positives; all other texts are unlabelled, and some of
them are toxic too. Non-negative positive-unlabelled learning accounts for that: the
share of toxic texts (the class prior) corrects the risk of calling unlabelled texts
clean, and the corrected risk is kept from turning negative, which would be overfitting.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bounds of the training sample, in documents. It is the only sample; every document is scored.
MAX_POSITIVES, MAX_UNLABELLED = 3_000, 9_000
FEATURE_BITS = 18
STEPS, LEARNING_RATE, PENALTY = 300, 0.1, 1e-5
#: A feature is used if so many positives have it, and their share is so many times that of clean texts.
LEAST_POSITIVES, LEAST_LIFT = 3, 10
_PREFIXES = (4, 5, 6, 7)
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 500_000


class Model(NamedTuple):
    weights: dict[int, float]
    bias: float


def _words(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself, and its beginnings, which inflected forms share."""
    parts = [f"{word} ", *(word[:n] for n in _PREFIXES if n <= len(word))]
    return [xxhash.xxh3_64_intdigest(p) >> (64 - FEATURE_BITS) for p in parts]


def _scale(n_words) -> np.ndarray:
    """A text's features count less the longer it is, as long texts have more of them by chance."""
    return 5 / np.sqrt(np.maximum(1, n_words))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(features: list[np.ndarray], n_words: np.ndarray, positive: np.ndarray, prior: float) -> Model:
    """A logistic model of feature sets, fitted to the non-negative positive-unlabelled risk.

    Without positives or other texts, every text gets the prior as its score.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    bias = float(np.log(prior / (1 - prior)))
    n_pos, n_unl = int(positive.sum()), int((~positive).sum())
    if not n_pos or not n_unl:
        return Model({}, bias)
    flat = np.concatenate(features).astype(np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    in_pos, in_unl = (np.bincount(flat, side[row], 1 << FEATURE_BITS) for side in (positive, ~positive))
    in_clean = in_unl / n_unl - prior * in_pos / n_pos  # the share of all texts that are clean and have it
    useful = np.flatnonzero((in_pos >= LEAST_POSITIVES) & (in_pos / n_pos > LEAST_LIFT * in_clean))
    used = np.isin(flat, useful)
    column, row = np.searchsorted(useful, flat[used]), row[used]
    value = _scale(n_words)[row]

    weights = np.append(np.zeros(len(useful)), bias)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p = _sigmoid(np.bincount(row, weights[column] * value, len(features)) + weights[-1])
        loss_if_clean = -np.log(np.maximum(1 - p, 1e-12))
        clean_risk = loss_if_clean[~positive].sum() / n_unl - prior * loss_if_clean[positive].sum() / n_pos
        of_clean = np.where(positive, -prior * p / n_pos, p / n_unl)
        of_toxic = np.where(positive, prior * (p - 1) / n_pos, 0)
        slope = of_toxic + of_clean if clean_risk >= 0 else -of_clean
        gradient = np.append(np.bincount(column, slope[row] * value, len(useful)) + PENALTY * weights[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(dict(zip(useful.tolist(), weights[:-1].tolist(), strict=True)), float(weights[-1]))


_FEATURES = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("features", T.ArrayType(T.IntegerType()))])


@F.arrow_udf(_FEATURES)
def _features(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        words = _words(text)
        rows.append({"n_words": len(words), "features": sorted({f for w in set(words) for f in word_features(w)})})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("features", pa.list_(pa.int32()))]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> Model:
    """A model from the texts of `docs` that `labels` (doc_id, toxic) marks with 1, and other texts.

    At most `max_positives` and `max_unlabelled` documents are used, chosen by a hash of
    their ids; their features are brought to the driver. `prior`, the share of toxic
    documents, is by default that among the labels. Null labels and ids are ignored.
    """
    chance = F.xxhash64(F.lit("sample"), "doc_id")
    toxic = labels.filter("toxic = 1").select("doc_id").distinct()
    ids = docs.select("doc_id").filter("doc_id is not null")
    positives = ids.join(toxic, "doc_id", "left_semi").orderBy(chance, "doc_id").limit(max_positives)
    # Drawn from all documents, as the prior is the share of toxic ones among them.
    others = ids.orderBy(chance, "doc_id").limit(max_unlabelled)
    sample = positives.withColumn("positive", F.lit(True)).union(others.withColumn("positive", F.lit(False)))
    if prior is None:
        prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    # The sample's size is bounded by the two limits.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select("positive", _features("text").alias("of")).select("positive", "of.*").toArrow()
    features = [np.asarray(f.values) for f in rows["features"]]
    return fit(features, rows["n_words"].to_numpy(), rows["positive"].to_numpy().astype(bool), prior)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row; `score` is the probability that its text is toxic.

    A text without words, or a null one, gets the score of a text without any toxic sign.
    Repeated rows stay; other columns than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, tuple[int, ...]] = {}

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        weights, bias = shared.value
        sums, n_words = [], []
        for text in texts.to_pylist():
            words = _words(text)
            different = set(words)
            if len(known) > _REMEMBERED:
                known.clear()
            for word in different:
                if word not in known:
                    known[word] = tuple(f for f in word_features(word) if f in weights)
            sums.append(sum(weights[f] for f in set().union(*map(known.__getitem__, different))))
            n_words.append(len(words))
        return pa.array(_sigmoid(np.array(sums) * _scale(np.array(n_words)) + bias), pa.float64())

    return docs.select("doc_id", scores("text").alias("score"))
