"""Quality measures against plain Python, and verdicts on clean and on bad rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from innsight.llm.quality import RANKS, RATES, group_limits, judge, measures


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_python(make_docs, odd_rows):
    rows = odd_rows + [(400, "a b c a b c a b"), (401, "x # y | <b> & % $$\nx # y | <b> & % $$\n"), (402, "a a a a")]
    got = measures(make_docs(rows)).collect()
    have = sorted((r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in got)
    assert have == sorted((r[0], plain(r[1])) for r in rows)


def prose(i, marks=0):
    """80 words, the first ``marks`` of them with three symbols."""
    return " ".join(f"word{i * k % 97}{chr(97 + k % 26)}{k}" + "###" * (k < marks) for k in range(80))


def test_verdicts(make_docs):
    clean = [(i, prose(i), "en", "a") for i in range(400)]
    bad = [(1000 + i, prose(i, 80), "en", "a") for i in range(40)] + [(91, "few words", "en", "a"), (92, None, None, None)]
    rows = [r for r in clean if r[0] not in (91, 92)] + bad
    kept = {r.doc_id: r.kept for r in judge(make_docs(rows)).collect()}
    assert all(kept[i] for i in range(400) if i not in (91, 92))
    assert not any(kept[i] for i, *_ in bad)


def test_equal_rates_get_the_verdict_of_their_group(make_docs):
    """A forum writes with symbols as a rule, an encyclopedia doesn't: the same text is an outlier in one only."""
    rows = [(i, prose(i, 30 + i % 5), "en", "forum") for i in range(300)] + [(1000 + i, prose(i), "en", "wiki") for i in range(300)]
    rows += [(2000 + i, prose(i, 30), "en", "wiki") for i in range(30)] + [(3000 + i, prose(i, 80), "en", "forum") for i in range(30)]
    rows += [(4000 + i, prose(i), "de", "forum") for i in range(5)]
    kept = {r.doc_id: r.kept for r in judge(make_docs(rows)).collect()}
    assert all(kept[i] for i in [*range(300), *range(1000, 1300), *range(4000, 4005)])
    assert not any(kept[i] for i in [*range(2000, 2030), *range(3000, 3030)])


def test_limits_against_exact_quantiles(spark):
    rng = random.Random(2)
    rows = [(lang, "a", *(abs(rng.gauss(0, s)) + (5 if rng.random() < .08 else 0) for _ in RATES))
            for lang, s in (("en", .1), ("de", .5)) for _ in range(1500)]
    rated = spark.createDataFrame(rows, f"lang string, source string, {', '.join(f'{r} double' for r in RATES)}")
    for limit in group_limits(rated).collect():
        for k, rate in enumerate(RATES):
            values = sorted(r[2 + k] for r in rows if r[0] == limit["_lang"])
            q = [values[int(rank * len(values))] for rank in RANKS]
            gap, start = max((b - a, a) for a, b in zip(q, q[1:]))
            assert abs(limit[f"{rate}_limit"] - start - .8 * gap) < .3


def test_no_documents(make_docs):
    assert judge(make_docs([])).count() == 0
