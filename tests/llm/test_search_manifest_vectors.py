"""Search, manifest and vector operators against plain restatements, on small rows with the odd cases in."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import manifest, search, vectors

rng = random.Random(11)
WORDS = [f"w{i}" for i in range(80)] + ["Über", "naïve", "X1"]


def plain_search(docs, items, hits):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]
    counts = [(i, Counter(split(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m, score = 75 + (25 * c.total() * n) // max(total, 1), 0
            for t in split(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                    score += w * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
            scores.append((-score, doc is None, doc))
        best = sorted(s for s in scores if s[0] < 0)[:hits]
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1)]
    return found


def test_search_finds_the_best_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ITEMS", 4)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.choice([0, 3, 30, 300])))) for i in range(150)]
    rows += [(900, None), (901, "w1 W1,w1; " * 4000), (902, rows[5][1]), (903, "w2")]
    items = [(i, " ".join(rng.choices(WORDS, k=12))) for i in range(6)] + [(7, None), (8, "nowhere"), (9, "w2 w2 über!")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, item_id string").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = [tuple(r) for r in search.search_documents(docs, asked, hits=7).orderBy("item_id", "rank").collect()]
    assert found == plain_search(rows, items, 7)
    assert search.search_documents(docs.limit(0), asked).count() == 0 and search.search_documents(docs, asked.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root and each leaf's siblings on the way to it."""
    proofs, groups, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        for i in range(len(nodes)):
            siblings = [n for j, n in enumerate(nodes) if j // 2 == i // 2 and j != i]
            for leaf in groups[i]:
                proofs[leaf] += siblings
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [10, 2])
def test_manifest_proves_each_row(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "_SPAN", 2**levels)
    langs = [None, "de", "en", "en", "en", "é", "one"]
    rows = [(i, rng.choice(["web", None]), langs[i % 6], rng.choice([None, i]), rng.choice([None, "", "text é"])) for i in range(61)] + [(99, "x", "one", 1, "alone")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, root string")
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {lang: [(r[0], digest(*map(encode, r))) for r in rows if r[2] == lang] for lang in trees}
    built = {lang: plain_tree([h for _, h in own]) for lang, own in leaves.items()}
    root, tops = plain_tree([built[lang][0] for lang in trees])
    expected = {
        doc: (h, built[lang][0], root, digest(*proof, *top))
        for lang, top in zip(trees, tops, strict=True) for (doc, h), proof in zip(leaves[lang], built[lang][1], strict=True)
    }
    found = manifest.dataset_manifest(docs.repartition(4)).withColumn("proof", manifest.proof_digest()).withColumn("folded", manifest.fold("leaf")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected and len(found) == len(rows)
    assert all(r.folded == root for r in found)
    assert manifest.dataset_manifest(docs.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(500, 24))
    near = np.repeat(base[:40], 5, axis=0) + random_.normal(size=(200, 24)) * 0.12
    crowd = base[50] + random_.normal(size=(300, 24)) * 0.1
    rows = [[float(x) for x in v] for v in np.vstack([base, near, crowd])]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] + [1.0] * 23, rows[3], rows[3], [2 * x for x in rows[3]], [1e-200] * 24, [1.0], [2.0]]
    table = list(enumerate(rows + odd))
    df = spark.createDataFrame([(i, v, 0) for i, v in table], "vec_id long, embedding array<double>, n_links int").repartition(4)
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in table if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _ in table}
    for size in {len(v) for v in usable.values()}:
        ids = [i for i, v in usable.items() if len(v) == size]
        unit = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
        for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9), strict=True):
            links[ids[a]] |= {ids[b]} - {ids[a]}
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(df, shard_rows=400).collect()}
    assert len(found) == len(table)
    total = sum(map(len, links.values()))
    assert all(r.n_links <= len(links[i]) for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.95 * total
    for i, r in found.items():
        seen, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - seen
            seen |= new
        assert r.component_id == min(seen) and r.kept == (i == min(seen))
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0
