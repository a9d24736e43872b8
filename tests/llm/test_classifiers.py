"""Language identification and toxicity on made-up texts that training has not seen."""

from __future__ import annotations

import random

import numpy as np
from innsight.llm.language import identify, learn_languages
from innsight.llm.toxicity import document_toxicity, highest, labelled_sample, learn_insults, score_texts

SYLLABLES = {"en": "the ing and tion her for at".split(), "de": "sch ein und lich für keit".split(), "fr": "eau que les ment è oi".split()}


def text(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages(make_docs, odd_rows):
    rng = random.Random(1)
    learn = [(i, text(rng, lang := "en de fr".split()[i % 3]), lang, "a") for i in range(150)]
    new = [(1000 + i, text(rng, "en de fr".split()[i % 3], rng.choice([6, 60, 9000])), None, None) for i in range(60)]
    trees = learn_languages(make_docs(learn + [(999, "no language known", None, None), (998, None, "en", "a")]))
    odd = [(2000, None), (2001, ""), (2002, " 123 ... \n"), (2003, "\U0001F600 42")]
    got = {r.doc_id: r for r in identify(make_docs(new + odd), trees).collect()}
    assert all(got[1000 + i].lang_pred == "en de fr".split()[i % 3] for i in range(60))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i, _ in odd)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_code_lengths_are_probabilities(make_docs):
    rng = random.Random(2)
    trees = learn_languages(make_docs([(i, text(rng, "en"), "en", "a") for i in range(60)]))
    # After any context all symbols together have a probability of one at most.
    size = int(trees.symbol.max()) + 1
    assert (np.exp2(-trees.bits.reshape(-1, size, 1)).sum(axis=1) <= 1 + 1e-5).all()


def test_no_labelled_documents(make_docs):
    docs = make_docs([(1, "some text", None, None)])
    assert identify(docs, learn_languages(docs)).first().lang_pred == "und"
    weights, bias = learn_insults([], [])
    assert score_texts(docs, weights, bias).first().score < 0.7


def test_toxicity(spark, make_docs):
    # Mild made-up insults stand for the real ones.
    insults = ["nincompoop", "blockhead", "dunderbrain"]
    rng = random.Random(3)

    def insulting(word):
        words = text(rng, "en", 80).split()
        words.insert(40, word)
        return " ".join(words)
    rows = [(i, insulting(insults[i % 3]) if i % 4 == 0 else text(rng, "en", 80)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    sample = labelled_sample(make_docs(rows), labels).collect()
    assert len(sample) == 240
    weights, bias = learn_insults([r.text for r in sample], [r.toxic for r in sample])
    new = [(1, insulting("blockhead")), (2, insulting("Block-head!")), (3, insulting("n.i.n.c.o.m.p.o.o.p")), (4, insulting("dundxerbrain"))]
    clean = [(100 + i, text(rng, "en", 300)) for i in range(40)] + [(200, None), (201, ""), (202, "a"), (203, "x" * 100_000)]
    got = {r.doc_id: r.score for r in score_texts(make_docs(new + clean), weights, bias).collect()}
    assert all(got[i] >= 0.7 for i, _ in new)
    assert all(0 <= got[i] < 0.7 for i, _ in clean)


def test_many_different_insults():
    """150 insults, made up of letters at random, over 1000 toxic texts; some have a character put in."""
    rng = random.Random(6)
    insults = ["".join(rng.choice("bcdfgjklmprvwz") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))) + "k" for _ in range(150)]

    def insulting():
        words, insult = text(rng, "en", 60).split(), rng.choice(insults)
        at = rng.randrange(1, len(insult))
        words.insert(rng.randrange(60), insult if rng.random() < .8 else insult[:at] + rng.choice(".-*") + insult[at:])
        return " ".join(words)
    texts = [insulting() for _ in range(1000)] + [text(rng, "en", 60) for _ in range(2000)]
    weights, bias = learn_insults(texts, [1] * 1000 + [0] * 2000)
    assert (highest([insulting() for _ in range(300)], weights, bias) >= 0).mean() >= 0.9
    assert (highest([text(rng, "en", 60) for _ in range(1000)], weights, bias) >= 0).mean() <= 0.01


def test_toxicity_of_a_folder(spark, tmp_path):
    """Repeated rows, odd texts, and tables without documents."""
    rows = [(i, "a gentle morning by the river" + (" you blockhead" if i % 3 == 0 else "")) for i in range(60)]
    odd = [(100, None), (101, ""), (3, rows[3][1])]
    for name, docs in (("some", rows + odd), ("none", [])):
        spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in docs], "doc_id long, toxic int").dropDuplicates().write.parquet(
            f"{tmp_path}/{name}/labels.parquet")
    got = document_toxicity(spark, f"{tmp_path}/some").collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows + odd)
    assert all(r.predicted == int(r.score >= 0.7) for r in got)
    assert document_toxicity(spark, f"{tmp_path}/none").collect() == []
