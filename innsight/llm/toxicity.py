"""Toxicity by a support vector machine over a gapped subsequence kernel.

Two words are alike by the subsequences of four letters that they share, a gapped one counting
less. Characters that aren't letters are skipped, so an insult with characters put in between stays
alike to the plain one. The machine is trained on Nystroem features over landmark words. As the
kernel has an explicit feature per subsequence, the trained machine folds into one weight for each,
and scoring whole texts takes table lookups only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import _SPACE, bytes_of, learns_from, lowered, pieces, table

#: What a letter more between the ends of a subsequence leaves of its weight.
DECAY = 0.7
#: Distances between the letters of a subsequence, which spans six letters at most.
STEPS = [(a, b, c) for a in range(1, 4) for b in range(1, 4) for c in range(1, 4) if a + b + c <= 5]
LETTER_BITS = 5
FEATURES = 1 << (4 * LETTER_BITS)
#: Texts or words that training works on at once.
CHUNK = 200

#: Stands before each word, so that a beginning counts as a letter of its own.
BEGIN = 31
#: 1 to 26 for a-z; the bytes of other letters share the four numbers above. 0: skipped.
_LETTER = np.zeros(256, np.int32)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 4
_LETTER[_SPACE] = BEGIN


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in a row with ``BEGIN`` before each, where words start, and their texts."""
    letters = _LETTER[np.insert(lowered(data), offsets[:-1], 32)]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    solid = letters > 0
    letters, text = letters[solid], text[solid]
    starts = np.flatnonzero(letters == BEGIN)
    return letters, starts, text[starts]


def _subsequences(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(position, feature, weight) for each way to step through four letters of a word."""
    left = np.repeat(np.append(starts[1:], len(letters)), np.diff(np.append(starts, len(letters)))) - np.arange(len(letters))
    reach = {span: np.flatnonzero(left > span) for span in range(3, 6)}
    for a, b, c in STEPS:
        at = reach[a + b + c]
        code = letters[at]
        for step in (a, a + b, a + b + c):
            code = (code << LETTER_BITS) | letters[at + step]
        yield at, code, DECAY ** (a + b + c - 3)


def word_scores(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's subsequences over the norm of their decay."""
    if not len(starts):
        return np.zeros(0)
    total, norm = np.zeros(len(letters)), np.zeros(len(letters))
    for at, code, decay in _subsequences(letters, starts):
        total[at] += decay * weights[code]
        norm[at] += decay * decay
    return np.add.reduceat(total, starts) / np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, feature and value of each word's subsequences, scaled as in ``word_scores``."""
    letters, starts, owner = _packed(words)
    who = np.repeat(owner, np.diff(np.append(starts, len(letters))))
    found = [(who[at], code, np.full(len(at), decay)) for at, code, decay in _subsequences(letters, starts)]
    row, code, value = (np.concatenate(x) for x in zip(*found))
    norm = np.bincount(row, weights=value * value, minlength=len(words))
    return row, code, value / np.sqrt(np.maximum(norm, 1))[row]


def _kernel(a: tuple, rows: int, b: tuple, columns: int) -> np.ndarray:
    """Products of two sets of words over the features that ``b`` has."""
    known, place = np.unique(b[1], return_inverse=True)
    right = np.zeros((len(known), columns), np.float32)
    np.add.at(right, (place, b[0]), b[2])
    at = np.minimum(np.searchsorted(known, a[1]), len(known) - 1)
    order = np.flatnonzero(known[at] == a[1])
    order = order[np.argsort(a[0][order], kind="stable")]
    out = np.zeros((rows, columns), np.float32)
    for k in range(0, len(order), 20_000):
        part = order[k:k + 20_000]
        row, first = np.unique(a[0][part], return_index=True)
        out[row] += np.add.reduceat(right[at[part]] * a[2][part, None].astype(np.float32), first)
    return out


def train_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 200.0, steps: int = 60) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, both classes weighing alike."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    share = weight * cost / np.where(y > 0, weight[y > 0].sum(), weight[y < 0].sum())
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        xa = x[active]
        new = np.linalg.solve(ridge + xa.T @ (xa * share[active, None]), xa.T @ (share[active] * y[active]))
        if np.abs(new - w).max() < 1e-5:
            break
        w = (w + new) / 2
    return w


def suspicion(texts: list[str], toxic: np.ndarray, doubt: float = 10.0) -> np.ndarray:
    """For each subsequence, how much more often than others toxic texts have it: a log ratio.

    Seldom seen ones stay near zero: ``doubt`` texts with the usual share of toxic ones are added to each.
    """
    seen = np.zeros((2, FEATURES))
    for first in range(0, len(texts), CHUNK):
        letters, starts, text = _packed(texts[first:first + CHUNK])
        owner = np.repeat(text, np.diff(np.append(starts, len(letters)))).astype(np.int64)
        near = [(owner[at] << 4 * LETTER_BITS) | code for at, code, decay in _subsequences(letters, starts) if decay >= DECAY]
        pairs = np.unique(np.concatenate(near))
        for label in (0, 1):
            mine = pairs[toxic[first:first + CHUNK][pairs >> 4 * LETTER_BITS] == label]
            seen[label] += np.bincount(mine & (FEATURES - 1), minlength=FEATURES)
    share = toxic.mean()
    return np.log((seen[1] + doubt * share) / (seen.sum(axis=0) + doubt) / share)


def highest(texts: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """Score of the most toxic word of each text."""
    most = np.full(len(texts), bias)
    for first in range(0, len(texts), CHUNK):
        letters, starts, text = _packed(texts[first:first + CHUNK])
        np.maximum.at(most, first + text, word_scores(letters, starts, weights) + bias)
    return most


def learn_insults(texts: list[str], toxic: list[int], landmarks: int = 800, rounds: int = 3) -> tuple[np.ndarray, float]:
    """Weight of each subsequence, and the bias, from labelled texts.

    A toxic text is toxic by one of its words, but labels don't say which. Words that clean texts lack are
    candidates. At first the one with the most suspicious subsequences stands for its text; then the machine
    is trained on these, and each text's most toxic word by the machine takes the place. Insults win as they are
    alike in several texts, however many different ones there are. Clean words that the machine finds toxic join the
    counter-examples of the next round. At last the border is put where it parts the labelled texts best, a clean
    text above it weighing as much as ten toxic ones below.
    """
    label = np.array(toxic, int)
    clean = Counter(w for t, y in zip(texts, toxic) if not y for w in set(t.lower().split()))
    own = [sorted(set(t.lower().split()) - clean.keys()) for t, y in zip(texts, toxic) if y]
    candidates = [w for words in own for w in words]
    if not candidates or not clean:
        return np.zeros(FEATURES, np.float32), -1.0
    text = np.repeat(np.arange(len(own)), [len(words) for words in own])
    pool = sorted(clean)
    rng = np.random.default_rng(7)
    negative = [w for w, _ in clean.most_common(500)] + [pool[i] for i in rng.choice(len(pool), min(2000, len(pool)), False)]
    weights, bias = suspicion(texts, label), 0.0
    # A word more suspicious than nearly all clean ones may be an insult.
    least = np.quantile(highest(pool, weights, bias), 0.995)
    for _ in range(rounds):
        scores = highest(candidates, weights, bias)
        order = np.lexsort((-scores, text))
        worst = order[np.unique(text[order], return_index=True)[1]]
        insults = Counter(candidates[i] for i in worst if scores[i] > least)
        positive = list(insults)
        if not positive:
            return np.zeros(FEATURES, np.float32), -1.0
        marks = [positive[i] for i in rng.permutation(len(positive))[:landmarks // 2]] + negative[-(landmarks // 2):]
        base = _features(marks)
        values, vectors = np.linalg.eigh(_kernel(base, len(marks), base, len(marks)).astype(np.float64))
        solid = values > 1e-3
        root = vectors[:, solid] / np.sqrt(values[solid])
        examples = positive + negative
        x = _kernel(_features(examples), len(examples), base, len(marks)) @ root
        w = train_machine(x, np.array([1.0] * len(positive) + [-1.0] * len(negative)),
                          np.array([np.sqrt(insults[p]) for p in positive] + [1.0] * len(negative)))
        weights, bias, least = np.zeros(FEATURES), w[-1], -0.5
        np.add.at(weights, base[1], base[2] * (root @ w[:-1])[base[0]])
        scores, known = highest(pool, weights, bias), set(negative)
        negative += [pool[i] for i in np.argsort(-scores)[:1000] if scores[i] > -0.8 and pool[i] not in known]
    most = highest(texts, weights, bias)
    borders = np.linspace(-0.9, 0.9, 37)
    missed = [(most[label > 0] < b).mean() + 10 * (most[label == 0] >= b).mean() for b in borders]
    best = np.flatnonzero(np.isclose(missed, min(missed), atol=1e-3))
    return weights.astype(np.float32), float(bias - borders[best[len(best) // 2]])


def _packed(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return letter_words(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64))


def score_texts(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score) of every whole text: how toxic its most toxic word is, from 0 to 1.

    A word on the machine's border scores 0.7. A text without words scores like a harmless word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytes_of(batch.column(1))
            most = np.full(len(offsets) - 1, bias)
            for a, b in pieces(offsets, 1 << 20):
                letters, starts, text = letter_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                np.maximum.at(most, a + text, word_scores(letters, starts, shared.value) + bias)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-(4 * most + np.log(7 / 3)))))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int = 1000) -> DataFrame:
    """(text, toxic) of at most about ``max_docs`` toxic and twice as many clean documents, drawn by hash."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.where(F.coalesce(*[F.when((F.col("toxic") == k) & (draw < int(
        min(1, max_docs * (1 if k else 2) / n) * 1_000_000)), F.lit(True)) for k, n in totals.items()], F.lit(False)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL").select("text", "toxic")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = table(spark, sf_dir, "documents")
    sample = labelled_sample(docs, table(spark, sf_dir, "labels").where(learns_from())).toPandas()
    sample = sample.sort_values(["toxic", "text"])
    weights, bias = learn_insults(sample["text"].tolist(), sample["toxic"].tolist())
    return score_texts(docs, weights, bias).select(
        "doc_id", (~learns_from()).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
