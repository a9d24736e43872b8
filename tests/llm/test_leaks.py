"""Benchmark passages planted in long texts, as they are and paraphrased, and clean texts without them."""

from __future__ import annotations

import random

import pandas as pd

from innsight.llm.leaks import LONGEST, PASSAGE, find_leaks, passages_of


def test_leaks(spark, make_docs, odd_rows):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(4000)]
    new = lambda n: rng.choices(vocabulary, k=n)
    items = [new(rng.randint(15, 50)) for _ in range(40)]
    rows, planted = list(odd_rows), set()
    for i in range(200):
        words = new(rng.randint(60, 1500))
        if i % 4 == 0:
            passage = list(items[k := i // 4 % 40])
            if i % 8 == 0:
                passage = [w for w in passage if rng.random() > 0.1]
                passage[3:3] = new(2)
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in passage]
            planted.add((1000 + i, k))
        rows.append((1000 + i, " ".join(words)))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (92, "...")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(make_docs(rows), benchmark).collect()}
    assert got <= planted
    assert len(got) >= 0.9 * len(planted)
    assert find_leaks(make_docs([]), benchmark).count() == 0
    assert find_leaks(make_docs(rows[:5]), benchmark.limit(0)).count() == 0


def test_passages_unlike_all_others_are_found(spark, make_docs):
    """Many passages come in two versions, which makes their directions the leading ones; a few stand alone."""
    rng = random.Random(8)
    new = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]
    items = [new(24) for _ in range(30)]
    for _ in range(220):
        words = new(24)
        items += [words, [*words[:-1], *new(1)]]
    docs = make_docs([(i, " ".join(new(100) + items[i] + new(100))) for i in range(30)])
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(30)}


def test_long_items_are_found(spark, make_docs):
    rng = random.Random(9)
    new = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]
    items = [new(n) for n in (30, 400, 900, 1500, 3000)]
    docs = make_docs([(i, " ".join(new(200) + x + new(200))) for i, x in enumerate(items)])
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(5)}


def test_every_run_of_words_is_whole_in_a_passage():
    for n in (0, 1, 24, 64, 65, 104, 105, 300):
        words = [f"é{i}" for i in range(n)]
        got = [p.split(", ") for p in passages_of(pd.Series([", ".join(words) + "!"]))[0]]
        assert all(len(p) <= LONGEST for p in got) and bool(got) == bool(n)
        runs = {tuple(p[k:k + PASSAGE]) for p in got for k in range(max(1, len(p) - PASSAGE + 1))}
        assert {tuple(words[k:k + PASSAGE]) for k in range(max(1, n - PASSAGE + 1)) if n} == runs
