"""Find passages of a benchmark in a corpus by latent semantic retrieval.

Passages become TF-IDF vectors. A randomised singular value decomposition, whose products are
computed by Spark tasks, gives the directions in which the benchmark's passages differ. Document
passages near a benchmark passage there are candidates. They are confirmed word by word: by the
longest common subsequence, which survives changed, added and left-out words, and by whether the
telling words of the passage, the answer among them, are there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import bytes_of, lowered, pieces, settled, span_hashes, table, word_spans

#: Cells in which words are counted over the corpus.
CELLS = 1 << 16
#: Words of a document passage, and from one passage to the next.
PASSAGE, STEP = 24, 8
#: Words of a benchmark passage; longer items are cut into passages that overlap by a document passage.
LONGEST = 64
#: Extra latent directions that the random start works with.
EXTRA = 16
#: Share of all words from which a word is a stop word.
COMMON = 1e-3
#: Benchmark passages searched for in one pass over the corpus, about. Each adds a latent direction.
BLOCK = 256
#: Punctuation parts words as white space does.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


@dataclass
class Index:
    """Benchmark items, their passages in latent space, and what maps words there.

    The passages of an item lie together, from its place in ``first``.
    """

    items: list
    words: list[np.ndarray]
    first: np.ndarray
    idf: np.ndarray
    vocabulary: np.ndarray
    latent: np.ndarray
    vectors: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation, and the bounds of each text among them."""
    data = _PLAIN[lowered(data)]
    starts, ends, text = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(text, np.arange(len(offsets)))


def passages_of(texts: pd.Series) -> pd.Series:
    """Each text cut into passages of at most ``LONGEST`` words; ``PASSAGE`` words in a row are whole in one."""
    out = []
    for text in texts:
        data, offsets = bytes_of(pa.array([text], pa.string()))
        data = data[offsets[0]:offsets[1]]
        starts, ends, _ = word_spans(_PLAIN[data], offsets - offsets[0])
        begin = range(0, max(len(starts) - PASSAGE, min(len(starts), 1)), LONGEST - PASSAGE)
        out.append([data[starts[i]:ends[min(i + LONGEST, len(ends)) - 1]].tobytes().decode() for i in begin])
    return pd.Series(out, dtype=object)


def _cells(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(CELLS - 1)).astype(np.int64)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, occurrences) summed over a partition."""
    found = np.zeros(CELLS, np.int64)
    for batch in batches:
        data, offsets = bytes_of(batch.column(0))
        for a, b in pieces(offsets):
            words, _ = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            found += np.bincount(_cells(words), minlength=CELLS)
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["cell", "n"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse frequency of each cell over all documents.

    A telling word hardly repeats within a passage, so its occurrences count its passages. Words
    that make up more than a ``COMMON`` share of the corpus tell nothing and weigh nothing.
    """
    counts = (docs.select("text").mapInArrow(word_counts, "cell long, n long").groupBy("cell")
              .agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros(CELLS)
    seen[counts["cell"].to_numpy(np.int64)] = counts["n"].to_numpy()
    total = max(seen.sum(), 1)
    return np.where(seen > max(COMMON * total, 50), 0.0, np.log((1 + total) / (1 + seen)))


def _tfidf(texts: pd.Series, idf: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the vocabulary and value of passages as unit vectors."""
    data, offsets = bytes_of(pa.array(texts, pa.string()))
    words, bounds = words_of(data, offsets)
    size = max(1, len(vocabulary))
    key, n = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * size + np.searchsorted(vocabulary, words),
                       return_counts=True)
    row, place = key // size, key % size
    value = n * idf[_cells(vocabulary[place])]
    norm = np.sqrt(np.bincount(row, weights=value * value, minlength=len(texts)))
    return row, place, value / np.maximum(norm, 1e-9)[row]


def latent_directions(passages: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int,
                      rounds: int = 3) -> np.ndarray:
    """The ``rank`` leading right singular vectors of the passages' TF-IDF matrix, by subspace iteration.

    Each round multiplies the current directions with the matrix and its transpose. Tasks do that
    for their passages and send the sums of the words that occur.
    """
    spark = passages.sparkSession
    basis = np.random.default_rng(11).standard_normal((max(rank + EXTRA, len(vocabulary)), rank + EXTRA)).astype(np.float32)
    values = np.ones(rank)
    for turn in range(1, rounds + 1):
        basis = np.linalg.qr(basis)[0].astype(np.float32)
        shared = spark.sparkContext.broadcast((idf, vocabulary, basis))

        def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            idf, vocabulary, basis = shared.value
            for pdf in batches:
                row, place, value = _tfidf(pdf["text"], idf, vocabulary)
                image = np.zeros((len(pdf), basis.shape[1]), np.float32)
                np.add.at(image, row, basis[place] * value[:, None].astype(np.float32))
                at, nth = np.unique(place, return_inverse=True)
                out = np.zeros((len(at), basis.shape[1]), np.float32)
                np.add.at(out, nth, image[row] * value[:, None].astype(np.float32))
                yield pd.DataFrame({"word": at, "v": [x.tobytes() for x in out]})

        # At most one row per word of the benchmark from each task.
        sums = passages.select("text").mapInPandas(product, "word long, v binary").toPandas()
        shared.destroy()
        moved = np.zeros_like(basis)
        if len(sums):
            np.add.at(moved, sums["word"].to_numpy(), np.frombuffer(b"".join(sums["v"]), np.float32).reshape(len(sums), -1))
        values, axes = np.linalg.eigh((basis.T @ moved).astype(np.float64))
        basis = (moved if turn < rounds else basis) @ axes[:, ::-1].astype(np.float32)
    return basis[:len(vocabulary), :rank] * (values[::-1][:rank] > 1e-6)


def _longest_common(item: list[int], words: list[int]) -> tuple[int, set[int]]:
    """Length of the longest common subsequence, computed on the bits of one number, and the words in both."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for w in words:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count(), places.keys() & set(words)


def search(batches: Iterator[pa.RecordBatch], index: Index, least_cosine: float, least_common: float,
           least_answer: float) -> Iterator[pd.DataFrame]:
    """Confirmed (doc_id, item_id, cosine, common, answer) of each batch of (doc_id, text)."""
    weight = (index.idf.astype(np.float32)) ** 2
    latent = index.latent * index.idf[_cells(index.vocabulary), None].astype(np.float32)
    vocabulary = index.vocabulary[index.idf[_cells(index.vocabulary)] > 0]
    latent = latent[np.searchsorted(index.vocabulary, vocabulary)]
    mask = np.uint64((1 << 20) - 1)
    maybe = np.zeros(1 << 20, bool)
    maybe[vocabulary & mask] = True
    telling = [set(w[index.idf[_cells(w)] >= np.median(index.idf[_cells(w)])].tolist()) for w in index.words]
    items = [w.tolist() for w in index.words]
    for batch in batches:
        ids = batch.column(0).to_pylist()
        data, offsets = bytes_of(batch.column(1))
        out = {}
        for a, b in pieces(offsets, 1 << 20):
            words, bounds = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            if not len(words):
                continue
            # A passage starts every STEP words and is the sum of the steps that it covers.
            steps = -(-np.diff(bounds) // STEP)
            owner = np.repeat(np.arange(b - a), steps)
            begin = bounds[owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps))
            end = np.minimum(begin + PASSAGE, bounds[owner + 1])
            cells = _cells(words)
            size = np.concatenate([[0], np.cumsum(weight[cells], dtype=np.float64)])
            norm = np.sqrt(np.maximum(size[end] - size[begin], 1e-9)).astype(np.float32)
            known = np.flatnonzero(maybe[words & mask])
            place = np.minimum(np.searchsorted(vocabulary, words[known]), len(vocabulary) - 1)
            right = vocabulary[place] == words[known] if len(vocabulary) else np.zeros(0, bool)
            known, place = known[right], place[right]
            first, last = np.searchsorted(known, begin), np.searchsorted(known, end)
            # No cosine exceeds the share of a passage's length that lies on words of the benchmark.
            held = np.concatenate([[0], np.cumsum(weight[cells[known]], dtype=np.float64)])
            maybe_near = (last - first >= 2) & (held[last] - held[first] >= (least_cosine * norm) ** 2)
            needed = maybe_near.copy()
            for k in range(1, PASSAGE // STEP):
                needed[k:] |= maybe_near[:-k]
            counts = np.diff(np.append(first, len(known)))
            sums = np.zeros((len(owner) + PASSAGE // STEP, latent.shape[1]), np.float32)
            for k in range(STEP):
                at = np.flatnonzero(needed & (counts > k))
                sums[at] += latent[place[first[at] + k]]
            near = np.flatnonzero(maybe_near)
            image = sums[near]
            for k in range(1, PASSAGE // STEP):
                inside = owner[np.minimum(near + k, len(owner) - 1)] == owner[near]
                image += sums[near + k] * inside[:, None]
            # Directions keep lengths: a passage whose image is short is near no benchmark passage.
            long = np.sqrt(np.einsum("ij,ij->i", image, image)) >= least_cosine * norm[near]
            near, image = near[long], image[long]
            # An item is as near as the nearest of its passages.
            likeness = np.maximum.reduceat(image @ index.vectors.T, index.first, axis=1) / norm[near, None]
            for p, k in zip(*np.nonzero(likeness >= least_cosine)):
                w, text = near[p], int(owner[near[p]])
                key = (a + text, int(k))
                if key in out and out[key][1] >= 1:
                    continue
                reach = len(items[k])
                area = words[max(bounds[text], begin[w] - reach):min(bounds[text + 1], end[w] + reach)].tolist()
                length, both = _longest_common(items[k], area)
                answer = len(both & telling[k]) / max(1, len(telling[k]))
                common = length / reach
                if common >= least_common and answer >= least_answer and (key not in out or common > out[key][1]):
                    out[key] = (float(likeness[p, k]), common, answer)
        yield pd.DataFrame([(ids[d], index.items[k], *v) for (d, k), v in out.items()],
                           columns=["doc_id", "item_id", "cosine", "common", "answer"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.28, least_common: float = 0.6,
               least_answer: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, cosine, common, answer.

    ``common`` is the share of the passage's words in the longest common subsequence, ``answer``
    that of its more telling half of words found there. Long items are searched for by their parts and
    confirmed as a whole. Word frequencies come from all documents.
    Null and empty texts hold nothing; a benchmark passage without words is in no document.
    The benchmark is a stated query set: it is searched for in blocks of about ``BLOCK`` passages.
    """
    idf = word_weights(docs)
    cut = F.pandas_udf(passages_of, "array<string>")
    wanted = settled(benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
                     .withColumn("passages", cut("text")).where(F.size("passages") > 0))
    number = max(1, -(-(wanted.agg(F.sum(F.size("passages"))).first()[0] or 0) // BLOCK))
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(number)))
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    result = None
    for block in range(number):
        part = wanted.where(F.col("block") == block)
        rows = part.toPandas()
        data, offsets = bytes_of(pa.array(rows["text"], pa.string()))
        words, bounds = words_of(data, offsets)
        vocabulary = np.unique(words)
        texts = rows["passages"].explode()
        # With a direction for each different passage, none is too far from all of them to be found.
        latent = latent_directions(part.select(F.explode("passages").alias("text")), idf, vocabulary, texts.nunique())
        row, place, value = _tfidf(texts, idf, vocabulary)
        vectors = np.zeros((len(texts), latent.shape[1]), np.float32)
        np.add.at(vectors, row, latent[place] * value[:, None].astype(np.float32))
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
        sizes = rows["passages"].map(len).to_numpy(np.int64)
        shared = docs.sparkSession.sparkContext.broadcast(Index(
            rows["item_id"].tolist(), [words[a:b] for a, b in zip(bounds, bounds[1:])], np.cumsum(sizes) - sizes,
            idf, vocabulary, latent, vectors))

        def found(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for pdf in search(batches, shared.value, least_cosine, least_common, least_answer):
                yield pa.RecordBatch.from_pandas(pdf, preserve_index=False) if len(pdf) else pa.RecordBatch.from_arrays(
                    [pa.array([], batch_type) for batch_type in (pa.int64(), pa.int64(), *[pa.float64()] * 3)], list(pdf))

        part = docs.select("doc_id", "text").mapInArrow(
            found, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, common double, answer double")
        result = part if result is None else result.unionByName(part)
    return result


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with a passage of the benchmark, and which."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
