"""Deal a corpus out to shards by packing vectors of bytes, words and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.corpus import WORD_PATTERN, settled, table

#: Small groups are packed in this many bundles; the packing works on at most three times as many items.
BUNDLES = 4096
#: Parts of a shard in which rows are numbered side by side.
UNITS = 1024


def pack(weights: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item of ``weights`` (items x dimensions).

    Items go largest first to the shard whose residual capacity has the highest dot product
    with them. Capacity is an equal share of each dimension.
    """
    total = weights.sum(axis=0)
    share = weights / np.where(total > 0, total, 1)
    left = np.full((shards, weights.shape[1]), 1 / shards)
    out = np.zeros(len(weights), int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        # Bytes have to come out near equal, so they weigh more than words and rows.
        out[i] = best = int(np.argmax(left @ (share[i] * (4, 1, 1)[:weights.shape[1]])))
        left[best] -= share[i]
    return out


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row: doc_id, row_key, size, text_crc32, shard, slot.

    Rows with equal texts form a group and stay together, unless the group is larger than a
    shard; then it is cut into parts. Size is the text's UTF-8 bytes plus one; a null text has
    none. Groups under a 4096th of the corpus travel in bundles by hash, so that the packing
    sees a bounded number of items at any corpus size. Slots count up from 0 in each shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settled(docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words")))
    total = rows.agg(F.sum("size").alias("size"), F.count("*").alias("n")).first()
    most_size, most_rows = (total["size"] or 0) / BUNDLES, total["n"] / BUNDLES
    groups = rows.groupBy("group").agg(F.sum("size").alias("g_size"), F.count("*").alias("g_rows"))
    # At most 2 * BUNDLES groups are larger than a 4096th of all bytes or of all rows.
    heavy = (groups.where((F.col("g_size") > most_size) | (F.col("g_rows") > most_rows))
             .withColumn("parts", F.when(F.greatest(F.col("g_size") / F.lit(max(total["size"] or 1, 1)),
                                                    F.col("g_rows") / F.lit(max(total["n"], 1)))
                                         > 1 / shards, F.lit(BUNDLES // 8)).otherwise(F.lit(1))))
    placed = (rows.join(F.broadcast(heavy.select("group", "parts")), "group", "left")
              .withColumn("bundle", F.when(F.col("parts").isNull(), F.pmod("group", F.lit(BUNDLES))).otherwise(
                  F.col("group")))
              .withColumn("part", F.when(F.col("parts").isNull(), F.lit(-1)).otherwise(
                  F.pmod("row_key", F.col("parts"))).cast("int")))
    items = placed.groupBy("bundle", "part").agg(
        F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("n")).toPandas()
    items = items.sort_values(["bundle", "part"], ignore_index=True)
    items["shard"] = pack(items[["size", "words", "n"]].to_numpy(float), shards) if len(items) else 0
    where = docs.sparkSession.createDataFrame(
        [(int(b), int(p), int(s)) for b, p, s in zip(items["bundle"], items["part"], items["shard"])],
        "bundle long, part int, shard int")
    dealt = (placed.join(F.broadcast(where), ["bundle", "part"])
             .withColumn("unit", F.pmod(F.xxhash64("row_key"), F.lit(UNITS))))
    counts = dealt.groupBy("shard", "unit").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "unit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "unit").orderBy("row_key", "doc_id"))
    return (dealt.join(F.broadcast(starts), ["shard", "unit"])
            .select("doc_id", "row_key", "size", "text_crc32", "shard", (F.col("start") + nth - 1).alias("slot")))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shard: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    return assign_shards(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
