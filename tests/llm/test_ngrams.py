"""Near-equal groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from innsight.llm.ngrams import near_equal_documents
from tests.llm.conftest import WORDS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = [(r[0], shingles(r[1])) for r in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    first = {}
    for i, (doc, _) in enumerate(sets):
        first[find(i)] = min(doc, first.get(find(i), doc))
    return sorted((doc, len(s), first[find(i)]) for i, (doc, s) in enumerate(sets))


def edited(rng, text, share):
    return " ".join(rng.choice(WORDS) + str(rng.random()) if rng.random() < share else w for w in text.split(" "))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(make_docs, odd_rows, seed):
    rng = random.Random(seed)
    new = lambda n: " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 60)}" for _ in range(n))
    passage = new(60)
    rows = list(odd_rows)
    for g in range(30):
        text = new(rng.randint(4, 300))
        for k in range(rng.randint(1, 9)):
            # Each copy may come from the copy before, so groups form chains.
            text = edited(rng, text, rng.choice([0, 0.01, 0.02, 0.04]))
            rows.append((1000 + 50 * g + k, text.upper() if k == 2 else text))
    rows += [(5000 + i, f"{passage} {new(rng.randint(3, 60))}") for i in range(60)]
    rng.shuffle(rows)
    got = near_equal_documents(make_docs(rows)).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_no_documents(make_docs):
    assert near_equal_documents(make_docs([])).count() == 0
