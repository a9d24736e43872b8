"""Language identification by prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import bytes_of, learns_from, lowered, pieces, table

#: Language of a text that has none.
UNDETERMINED = "und"
#: Occurrences from which a context of three bytes gets a node of its own in the tree.
NODE_FROM = 24
#: Bits a byte from which a text counts as no language at all: it can't be compressed.
NOISE_BITS = 8.0


@dataclass
class ContextTrees:
    """Frozen statistics of all languages over one byte alphabet.

    ``node`` leads from the last three symbols to the deepest context kept, ``bits`` has the code
    length of each following symbol there, per language.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray


def _symbols(data: np.ndarray, offsets: np.ndarray, symbol: np.ndarray) -> list[np.ndarray]:
    """Every symbol with the three before it; a text starts after spaces."""
    now = symbol[lowered(data)].astype(np.int32)
    space, out = symbol[32], [now]
    starts, ends = offsets[:-1], offsets[1:]
    for back in (1, 2, 3):
        past = np.full(len(now), space, np.int32)
        past[back:] = now[:-back] if back < len(now) else now[:0]
        for k in range(back):
            at = starts + k
            past[at[at < ends]] = space
        out.append(past)
    return out


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, four bytes as a number, count) of each batch of (lang, text)."""
    identity = np.arange(256)
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        data, offsets = bytes_of(batch.column(1))
        for a, b in pieces(offsets):
            part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            now, one, two, three = (x.astype(np.int64) for x in _symbols(part, own, identity))
            codes = three << 24 | two << 16 | one << 8 | now
            owner = np.repeat(langs[a:b], np.diff(own))
            for lang in set(langs[a:b]):
                found, n = np.unique(codes[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)],
                                                 ["lang", "code", "n"])


def grow_trees(languages: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Code lengths of every context from the counts of four-byte sequences.

    A symbol seen after a context has its count over all counts plus the number of different
    symbols; what is left is the probability to escape to the next shorter context.
    """
    kinds = len(languages)
    used = np.zeros(256)
    np.add.at(used, code & 255, n)
    kept = np.flatnonzero((used >= 2) | (np.arange(256) == 32))
    size = len(kept) + 1
    symbol = np.zeros(256, np.int32)
    symbol[kept] = np.arange(1, size)
    symbol[65:91] = symbol[97:123]
    at = [symbol[(code >> s) & 255].astype(np.int64) for s in (0, 8, 16, 24)]

    def counted(rows: np.ndarray, count: int) -> np.ndarray:
        flat = np.bincount((rows * size + at[0]) * kinds + lang, weights=n, minlength=count * size * kinds)
        return flat.reshape(count, size, kinds)

    def coded(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total, different = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        known = np.maximum(total + different, 1)
        return np.where(total == 0, shorter, np.where(counts > 0, counts / known, different / known * shorter))

    none = np.full((1, size, kinds), 1 / 256)
    zero = coded(counted(np.zeros(len(code), np.int64), 1), none)
    one = coded(counted(at[1], size), zero)
    pair = at[2] * size + at[1]
    two = coded(counted(pair, size * size), np.tile(one, (size, 1, 1)))
    triple = at[3] * size * size + pair
    deep = np.flatnonzero(np.bincount(triple, weights=n, minlength=size ** 3) >= NODE_FROM)
    node = np.tile(np.arange(size * size, dtype=np.int32), size)
    node[deep] = size * size + np.arange(len(deep))
    inside = node[triple] >= size * size
    rows = np.where(inside, node[triple] - size * size, len(deep))
    three = coded(counted(rows, len(deep) + 1)[:-1], two[deep % (size * size)])
    bits = -np.log2(np.concatenate([two, three])).reshape(-1, kinds).astype(np.float32)
    return ContextTrees(languages, symbol, node, bits)


def learn_languages(docs: DataFrame, max_docs: int = 2000) -> ContextTrees:
    """Trees from at most about ``max_docs`` documents of every non-null ``lang``, drawn by hash."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return ContextTrees([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, int(min(1, max_docs / n) * 1_000_000))])
    counts = (known.where(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")]).select("lang", "text")
              .mapInArrow(count_contexts, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    index = {x: i for i, x in enumerate(languages)}
    return grow_trees(languages, counts["lang"].map(index).to_numpy(np.int64), counts["code"].to_numpy(np.int64),
                      counts["n"].to_numpy(np.int64))


def code_lengths(data: np.ndarray, offsets: np.ndarray, trees: ContextTrees) -> np.ndarray:
    """Bits that each language needs for each text."""
    size = int(trees.symbol.max()) + 1
    now, one, two, three = _symbols(data, offsets, trees.symbol)
    rows = trees.node[(three * size + two) * size + one]
    costs = trees.bits[rows * size + now]
    out = np.zeros((len(offsets) - 1, len(trees.languages)))
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(costs, offsets[:-1][full], axis=0, dtype=np.float64)
    return out


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score, bits_per_byte.

    The language with the shortest code wins; ``score`` is its probability with all languages
    equally likely before. A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, UNDETERMINED], object)
        for batch in batches:
            data, offsets = bytes_of(batch.column(1))
            lettered = np.array(batch.column(2).to_pylist(), bool)
            best, score, rate = np.full(len(lettered), len(names) - 1), np.zeros(len(lettered)), np.zeros(len(lettered))
            if trees.languages:
                bits = np.concatenate([code_lengths(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], trees)
                                       for a, b in pieces(offsets)])
                least = bits.min(axis=1)
                best = np.where(lettered, bits.argmin(axis=1), len(names) - 1)
                score = np.where(lettered, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1), 0)
                rate = least / np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(rate)],
                ["doc_id", "lang_pred", "score", "bits_per_byte"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, bits_per_byte double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = table(spark, sf_dir, "documents")
    found = identify(docs, learn_languages(docs.where(learns_from())))
    return found.select("doc_id", (~learns_from()).alias("held_out"), "lang_pred", "score", "bits_per_byte")
