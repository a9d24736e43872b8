"""Mixture targets against step-by-step resharing; what is taken stays near them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from innsight.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights, most):
    """Share by weight, cap, and reshare the excess until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        rest = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if target[s] > most * sizes[s]]
        if not over:
            return capped | target
        capped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sources", [["a"] * 300 + ["b"] * 20 + ["c"] * 80 + [None] * 5, ["a"] * 50, ["x", "y"] * 40])
def test_targets_and_taken(make_docs, sources):
    rows = [(i, "w " * (5 + i * 7 % 40), "en", s) for i, s in enumerate(sources)] + [(900, None, "en", "a"), (901, "", "en", "a")]
    got = mix_sources(make_docs(rows)).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = defaultdict(int), Counter(), {}
    for r in got:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
        assert r.copies <= 3
    assert target == pytest.approx(plain_targets(sizes, (5, 2, 1), 3))
    for s in target:
        assert abs(taken[s] - target[s]) <= 2 * 45
    assert len(got) == len(rows)


def test_mix_is_repeatable_and_returns_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, mix_sources(docs).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter()
    for r in mix_sources(docs).collect():
        copies[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: n for k, n in copies.items() if n})


def test_no_documents(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    assert mixed_documents(make_docs([])).count() == 0
