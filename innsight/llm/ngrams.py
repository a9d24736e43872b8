"""Near-equal documents by exact Jaccard similarity of their word n-grams.

The join is partitioned vertically. The global order of n-grams (their hashes) is cut into
fragments, each fragment sees its part of every document, and what the fragments find is summed:
first the number of n-grams that a document shares with any other, later the overlap of each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import (
    bytes_of, free_finished_steps, lowered, mixed, pieces, settled, span_hashes, table, word_spans,
)
from innsight.operators.graphs import connected_components

#: Bytes kept of an n-gram's hash inside a fragment; the fragment's number adds the highest bits again.
TOKEN_BYTES = 5
#: 64-bit words of the parity vector that bounds how far two sets differ.
PARITY_WORDS = 4
#: Fragments in which the overlaps of pairs are counted.
OVERLAP_FRAGMENTS = 8
#: An n-gram that this many sets share goes to the end of the order.
COMMON_FROM = 32
#: Pairs up to which the sets asked for are broadcast (16 bytes each); beyond it they are joined.
BROADCAST_PAIRS = 100_000


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's word n-grams; fewer words than ``n`` make one."""
    starts, ends, text = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams = mixed(grams + words[k:k + len(grams)] + np.uint64(k + 1))
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for w in words[a:b]:
                whole = mixed(whole ^ w) + np.uint64(1)
            yield mixed(whole + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _set_key(grams: np.ndarray) -> int:
    """Identity of a set: equal sets have equal keys."""
    return int((mixed(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(grams))).view(np.int64))


def set_keys(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, set size, set key) per document."""
    for batch in batches:
        data, offsets = bytes_of(batch.column(1))
        sizes, keys = [], []
        for a, b in pieces(offsets):
            for grams in gram_sets(lowered(data[offsets[a]:offsets[b]]), offsets[a:b + 1] - offsets[a], n):
                sizes.append(len(grams))
                keys.append(_set_key(grams) if len(grams) else 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                                         ["doc_id", "n_shingles", "set_key"])


def fragments(batches: Iterator[pa.RecordBatch], n: int, count: int) -> Iterator[pa.RecordBatch]:
    """Each piece of the corpus cut along the global order: one packed row per fragment.

    A row holds the keys of its sets, how many n-grams each has in the fragment, and these.
    """
    for batch in batches:
        data, offsets = bytes_of(batch.column(0))
        for a, b in pieces(offsets, 1 << 22):
            sets = {}
            for grams in gram_sets(lowered(data[offsets[a]:offsets[b]]), offsets[a:b + 1] - offsets[a], n):
                if len(grams):
                    sets[_set_key(grams)] = grams
            if not sets:
                continue
            keys = np.fromiter(sets, np.int64, len(sets))
            grams = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(keys)), [len(g) for g in sets.values()])
            part = ((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(count + 1))
            rows = []
            for f in range(count):
                at = order[cuts[f]:cuts[f + 1]]
                who, held = np.unique(owner[at], return_counts=True)
                packed = grams[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES]
                rows.append((f, keys[who].tobytes(), held.astype("<u4").tobytes(), packed.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["fragment", "keys", "held", "grams"])


def shared_grams(pdf: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Per set, its n-grams of one fragment that another set has as well."""
    keys = np.concatenate([np.frombuffer(x, np.int64) for x in pdf["keys"]])
    held = np.concatenate([np.frombuffer(x, "<u4") for x in pdf["held"]])
    raw = np.frombuffer(b"".join(pdf["grams"]), np.uint8).reshape(-1, TOKEN_BYTES)
    # Equal sets from different pieces count once.
    _, first = np.unique(keys, return_index=True)
    once = np.zeros(len(keys), bool)
    once[first] = True
    raw, owner = raw[np.repeat(once, held)], np.repeat(np.arange(len(keys))[once], held[once])
    grams = np.zeros((len(raw), 8), np.uint8)
    grams[:, :TOKEN_BYTES] = raw
    grams = grams.view("<i8").ravel() | (int(pdf["fragment"].iloc[0]) << (8 * TOKEN_BYTES))
    order = np.argsort(grams)
    ranked = grams[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(grams), bool)
    shared[order] = np.append(same, False) | np.append(False, same)
    owner, grams = owner[shared], grams[shared]
    # Sent on in one packed row per bucket of sets, in the order of the sets.
    bucket = np.mod(keys[owner], buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return pd.DataFrame([(k, keys[owner[at]].tobytes(), grams[at].tobytes()) for k in range(buckets)
                         if len(at := order[cuts[k]:cuts[k + 1]])], columns=["bucket", "keys", "grams"])


def gathered(pdf: pd.DataFrame) -> pd.DataFrame:
    """Each set of a bucket with all n-grams that it shares."""
    keys = np.frombuffer(b"".join(pdf["keys"]), np.int64)
    grams = np.frombuffer(b"".join(pdf["grams"]), np.int64)
    order = np.argsort(keys, kind="stable")
    keys, grams = keys[order], grams[order]
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return pd.DataFrame({"set_key": keys[cuts], "grams": np.split(grams, cuts[1:])})


def _at_least(percent: int, overlap: Column, a: Column, b: Column) -> Column:
    """Whether intersection over union reaches the threshold."""
    return 100 * overlap >= percent * (a + b - overlap)


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: overlaps are counted per fragment and summed per pair."""
    pairs = settled(pairs)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        asked = F.broadcast(asked)
    parts = sets.join(asked, "set_key").select("set_key", "n_shingles", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(OVERLAP_FRAGMENTS - 1)),
        lambda f: F.struct(f.alias("f"), F.filter("grams", lambda g: F.pmod(g, F.lit(OVERLAP_FRAGMENTS)) == f)
                           .alias("grams")))).alias("part")).select("set_key", "n_shingles", "part.*")
    side = lambda s: parts.select(F.col("set_key").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                                  "f", F.col("grams").alias(f"grams_{s}"))
    counted = pairs.join(side("a"), "a").join(side("b"), ["b", "f"])
    return (counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("o"))
            .where(_at_least(percent, F.col("o"), F.col("n_a"), F.col("n_b"))).select("a", "b"))


def prefixes(batches: Iterator[pd.DataFrame], percent: int, common: np.ndarray) -> Iterator[pd.DataFrame]:
    """The first n-grams of each set, of which similar sets share one.

    The order is by hash with common n-grams last. An n-gram that no other set has can't be shared
    and comes before all, so it uses up places.
    """
    for pdf in batches:
        gram, key, size, alone = [], [], [], []
        for k, n, grams in zip(pdf["set_key"], pdf["n_shingles"], pdf["grams"]):
            grams = np.asarray(grams, np.int64)
            cell = grams & (len(common) * 8 - 1)
            late = (common[cell >> 3] >> (cell & 7)) & 1
            places = int(n) - -(-percent * int(n) // 100) + 1 - (int(n) - len(grams))
            chosen = grams[np.lexsort((grams, late))[:max(0, places)]]
            gram.append(chosen)
            key.append(np.full(len(chosen), k))
            size.append(np.full(len(chosen), n))
            alone.append(np.full(len(chosen), int(n) - len(grams)))
        if gram and sum(map(len, gram)):
            yield pd.DataFrame({"gram": np.concatenate(gram), "set_key": np.concatenate(key),
                                "n_shingles": np.concatenate(size), "alone": np.concatenate(alone)})


def parities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per set, its number of n-grams that no other has, and whether that of the others is odd in each of many cells."""
    size = 64 * PARITY_WORDS
    for pdf in batches:
        if len(pdf):
            bits = np.array([np.bincount(mixed(np.asarray(g, np.int64).view(np.uint64)) % np.uint64(size), minlength=size) & 1
                             for g in pdf["grams"]], bool)
            words = np.packbits(bits, axis=1).view(np.int64)
            yield pd.DataFrame({"set_key": pdf["set_key"], "alone": pdf["n_shingles"] - pdf["grams"].map(len),
                                "n_shingles": pdf["n_shingles"]} | {f"p{i}": words[:, i] for i in range(PARITY_WORDS)})


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Component of every set in ``sets`` (set_key, n_shingles, grams) that is linked to another.

    Of the sets under one prefix n-gram, each is first compared with one only, the most typical. That
    joins the copies of a text without pairing them all. Then every pair that shares a prefix n-gram
    and still lies in two components is compared, unless sizes or parity vectors rule it out. So no
    link between components is missed.
    """
    spark = sets.sparkSession
    cells = 1 << 24
    frequent = (sets.select(F.explode("grams").alias("gram")).groupBy("gram").count().where(F.col("count") >= COMMON_FROM)
                .select(F.expr(f"gram & {cells - 1}").alias("cell")))
    # A fixed 2 MB, however many n-grams are common: a cell set in vain only changes the order.
    common = np.zeros(cells // 8, np.uint8)
    for r in (frequent.groupBy(F.bitmap_bucket_number("cell").alias("b"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()):
        # Bucket b covers the cells from (b - 1) * 32768 + 1 on, cell 0 apart.
        bits = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
        at = (np.flatnonzero(bits) + (r["b"] - 1) * 32768 + 1) % cells
        np.bitwise_or.at(common, at >> 3, (1 << (at & 7)).astype(np.uint8))
    shared = spark.sparkContext.broadcast(common)
    parity = [f"p{i}" for i in range(PARITY_WORDS)]
    firsts = settled(sets.select("set_key", "n_shingles", "grams")
                     .mapInPandas(lambda it: prefixes(it, percent, shared.value),
                                  "gram long, set_key long, n_shingles long, alone long"))

    # The more a copy was edited, the more n-grams it has alone; the one with the fewest is near to most others.
    heads = (firsts.groupBy("gram").agg(F.min_by("set_key", F.struct("alone", "set_key")).alias("a"), F.count("*").alias("n"))
             .where("n > 1"))
    firsts = firsts.drop("alone")
    stars = (firsts.select("gram", F.col("set_key").alias("b")).join(heads, "gram").where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    vectors = settled(sets.mapInPandas(
        parities, "set_key long, alone long, n_shingles long, " + ", ".join(f"{p} long" for p in parity)))
    side = vectors.toDF("a", "alone_a", "n_a", *[f"{p}_a" for p in parity])
    stars = (stars.join(side, "a").join(vectors.withColumnRenamed("set_key", "b"), "b")
             .where(_may_be_similar(parity, percent)).select("a", "b"))
    part = settled(connected_components(_overlaps(stars, sets, percent)))
    free_finished_steps(spark)
    rest = _across(firsts, vectors.drop("n_shingles"), part, parity, percent)
    joined = settled(connected_components(part.toDF("a", "b").unionByName(_overlaps(rest, sets, percent))))
    free_finished_steps(spark)
    return joined


def _apart(parity: list[str]) -> Column:
    """N-grams that only one of two sets has at all, and the differing parities of the others.

    The two sets differ in at least as many n-grams.
    """
    return sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(p))) for p in parity), F.col("alone_a") + F.col("alone"))


def _may_be_similar(parity: list[str], percent: int) -> Column:
    """False where sizes or parities show that two sets can't reach the threshold."""
    return ((100 * F.least("n_a", "n_shingles") >= percent * F.greatest("n_a", "n_shingles"))
            & (_apart(parity) * (100 + percent) <= (100 - percent) * (F.col("n_a") + F.col("n_shingles"))))


def _across(firsts: DataFrame, vectors: DataFrame, part: DataFrame, parity: list[str], percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a prefix n-gram, lie in two components and may be similar.

    Outside the largest component of an n-gram there are few sets; only they look for partners.
    """
    placed = firsts.join(part.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    per_part = placed.groupBy("gram", "component").agg(F.count("*").alias("n"))
    several = (per_part.groupBy("gram").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                            F.count("*").alias("parts")).where("parts > 1"))
    placed = placed.join(several, "gram").join(vectors, "set_key")
    few = placed.where("component != main").select(
        "gram", F.col("set_key").alias("a"), F.col("n_shingles").alias("n_a"), F.col("component").alias("c_a"),
        F.col("alone").alias("alone_a"), *[F.col(p).alias(f"{p}_a") for p in parity])
    return (few.join(placed.withColumnRenamed("set_key", "b"), "gram")
            .where((F.col("c_a") != F.col("component")) & _may_be_similar(parity, percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_equal_documents(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Documents joined by similar n-gram sets: doc_id, n_shingles, component_id.

    Two documents link when their sets' intersection is at least ``percent`` of their union.
    ``component_id`` is the smallest doc_id that links lead to. A document without words has no
    n-grams and is linked with nothing; equal sets are one set to the join.
    """
    texts = docs.select("doc_id", "text")
    sized = settled(texts.mapInArrow(lambda it: set_keys(it, n), "doc_id long, n_shingles long, set_key long"))
    # All of a fragment is read by one task, so their number grows with the corpus as shuffle partitions do.
    count = max(32, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = (texts.select("text").mapInArrow(lambda it: fragments(it, n, count),
                                             "fragment int, keys binary, held binary, grams binary")
             .groupBy("fragment").applyInPandas(lambda pdf: shared_grams(pdf, count), "bucket int, keys binary, grams binary")
             .groupBy("bucket").applyInPandas(gathered, "set_key long, grams array<long>"))
    sizes = sized.where("n_shingles > 0").groupBy("set_key").agg(F.max("n_shingles").alias("n_shingles"))
    # A set that shares too little with all others together is similar to none.
    close = settled(found.join(sizes, "set_key").where(100 * F.size("grams") >= percent * F.col("n_shingles")))
    free_finished_steps(docs.sparkSession)
    part = similar_sets(close, percent).withColumnRenamed("node", "set_key")
    grouped = sized.join(part, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    first = (grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first")))
    return (grouped.join(first, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-equal groups of all documents by 5-word shingles at a similarity of 0.75."""
    return near_equal_documents(table(spark, sf_dir, "documents"))
