"""Fixed forms against the plain expressions; the tagger on data written in other ways. All data are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from innsight.llm.private_data import (
    KINDS, REACH, SEARCHED, find_private_data, gradients, labelled_windows, luhn, new_tagger, pattern_spans, tagged_spans, train,
    windows,
)

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m.group(), flags=re.A)
            good = [True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True,
                    13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "25", "4111 1111 1111 1111", "10.0.0.255", "x.y@b.org", "+1 (213) 555-2625", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain(text), text


@pytest.fixture(scope="module")
def net():
    return train(*labelled_windows(["plain words of running text without any numbers in between them "] * 20))


def test_gradients_match_differences():
    x, y = labelled_windows(["some words "] * 5, count=3)
    net = new_tagger()
    for weight, slope in zip(net.parts(), gradients(net, x, y)[1]):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, around = weight[at], []
        for step in (1e-5, -1e-5):
            weight[at] = value + step
            around.append(gradients(net, x, y)[0])
        weight[at] = value
        assert slope[at] == pytest.approx((around[0] - around[1]) / 2e-5, rel=1e-3)


def test_tagger_adds_other_forms(net):
    texts = ["please call (213) 555-2625 in the morning", "the card 4111.1111.1111.1111 was used", "no number here", "in 1998 we had 12 of 345"]
    assert [{KINDS[k] for k, *_ in spans} for spans in tagged_spans(texts, net)] == [{"phone"}, {"card"}, set(), set()]


def test_long_addresses_are_found_whole(net):
    names = ["jonathan.fitzgerald", "maximiliane.oberhuber", "bartholomew.wigglesworth"]
    texts = [f"{'plain words of running text ' * 3}{name} @ example.com and more words after it" for name in names]
    assert [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, tagged_spans(texts, net))] == [[f"{n} @ example.com"] for n in names]


def test_windows_hold_every_span_whole():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices("a1", [rng.choice([3, 30, 300]), 1], k=rng.randint(1, 600)))
        starts = windows(text)
        for at in (m.start() for m in re.finditer("1", text)):
            for a in range(max(0, at - REACH + 1), at + 1):
                b = min(len(text), a + REACH)
                assert any((s < a or s == a == 0) and (b < s + SEARCHED or b == len(text) <= s + SEARCHED) for s in starts)


def test_documents(make_docs, odd_rows, net):
    far = "word " * 30_000 + "jo@mail.example.org" + " 7" * 3000
    rows = odd_rows + [(500, far), (501, "\U0001F600 10.1.2.3, +44 20 7946 0958 and (213) 555-2625")]
    got = {r.doc_id: r for r in find_private_data(make_docs(rows), net).collect()}
    for i, text, *_ in rows:
        base = sorted(plain(text or ""))
        assert got[i].base_spans == ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base)
        assert set(got[i].base_spans.split(",")) - {""} <= set(got[i].spans.split(","))
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(s[0] == n for s in base) for n in range(4)]
    assert got[500].n_email == 1 and got[501].n_ip == 1 and "phone:33:47" in got[501].spans
