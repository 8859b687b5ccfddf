"""Plain restatements of the text operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def removed_passages(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    """(words, removed words, kept text) of each text."""
    split = [words(t) for t in texts]
    starts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for w in split:
        gone = {i + j for i in range(len(w) - window + 1) if starts[tuple(w[i : i + window])] > 1 for j in range(window)}
        result.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return result


def repeated_words(w: list[str], size: int = 8) -> int:
    runs = Counter(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    return len({i + j for i in range(len(w) - size + 1) if runs[tuple(w[i : i + size])] > 1 for j in range(size)})


def fingerprint(text: str | None) -> int:
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids: list, prints: list[int], distance: int = 3) -> list:
    """The smallest id that links lead to, for each id."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                parent[root(i)] = root(j)
    members = defaultdict(list)
    for i in range(len(ids)):
        members[root(i)].append(ids[i])
    return [min(members[root(i)]) for i in range(len(ids))]


def secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, place of the kind, text of the span) of each secret, in order."""
    text = text or ""
    letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    keyword = "|".join(map(letters, ("password", "passwd", "secret", "token"))) + "|" + letters("api") + "_?" + letters("key")
    assign = rf"""({keyword})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def targets(sizes: dict[str | None, int], weights=(3, 1, 2), share: float = 1.5, most: float = 2) -> dict:
    """Each source's target, by handing out the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above
