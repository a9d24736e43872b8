"""Rows for the corpus operators: built by the tests, with odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, slot string"
WORDS = "the and of river stone light under walks green paper seven clocks quiet harbour morning".split()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang, source]); extra columns carry names the operators use themselves."""
    def build(rows):
        full = [(*r, *(None,) * (4 - len(r)), None if r[1] is None else len(r[1]), "x", None) for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, white space only, a very long text, ties and a repeated row."""
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None])) for i, t in enumerate(prose)]
    rows += [(100, None, None, None), (101, "", "en", "a"), (102, " \n\t ", "en", "b"), (103, "\n\n", None, "a"),
             (104, " ".join(rng.choices(WORDS, k=60_000)), "en", "a"), (105, prose[0], "en", "a"),
             (106, "Ünïcode \U0001F600 ßtraße " * 30, "de", "c"), (3, *rows[3][1:]), (107, "same same same " * 40, "en", "a")]
    return rows
