"""Mix the sources of a corpus in given proportions by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.corpus import WORD_PATTERN, settled, table

#: Slices of the shuffled order, per source and of virtual time, over which running sums are built.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target size per source from ``sizes`` (source, source_size).

    Weights go round the sources by code point, null last. Targets share the total of all
    sizes; one stops at ``most`` times its source's size and the rest goes to the others by
    weight. That settles at one water level: with sources in the order in which they reach
    their cap, the level is what remains after the capped ones over the weight of the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                           ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = (sizes.withColumn("weight", in_turn)
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (capped.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _running(df: DataFrame, group: list[str], piece: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Sum of ``amount`` before each row of its group, by way of sums per piece of the order."""
    sums = df.groupBy(*group, piece).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(c).alias(f"_{c}") for c in [*group, piece]],
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, piece]]
    inside = Window.partitionBy(*group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(sums, match)
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_before", *[f"_{c}" for c in [*group, piece]]))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, row_key, size, source_size, target, copies.

    The documents of a source queue in a shuffled order, over again up to ``most`` times. A copy's
    virtual time is the number of the source's words up to its middle over the source's target. All
    copies are put in order of that time and the mix ends where their words reach the total budget,
    the size of the corpus. So a source misses its target by less than one document, and reruns
    agree. A document without words is taken once, a repeated row counts as a document. A source's
    running sums are built per slice of its shuffled order, so no task holds a whole source.
    """
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    sized = settled(docs.select(
        "doc_id", "source", key.alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
        .withColumn("slice", F.pmod("row_key", F.lit(SLICES))))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    queued = (_running(sized, ["source"], "slice", ["row_key", "doc_id"], "size", "before")
              .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source", "slice"))
    served = (queued.where("size > 0 AND target > 0")
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("time", (F.col("turn") * F.col("source_size") + F.col("before") + F.col("size") / 2)
                          / F.col("target"))
              .where("time < 2")
              .withColumn("tick", F.floor(F.col("time") * SLICES)))
    ticks = served.groupBy("tick").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.orderBy("tick"))
    # At most 2 * SLICES rows, whatever the size of the corpus.
    ends = ticks.withColumn("upto", so_far)
    total = sized.agg(F.sum("size")).first()[0] or 0
    cut = ends.where(F.col("upto") <= total).agg(F.max("tick").alias("tick"), F.max("upto").alias("words")).first()
    last, used = (cut["tick"], cut["words"]) if cut["tick"] is not None else (-1, 0)
    following = ends.where(F.col("tick") > last).agg(F.min("tick")).first()[0]
    edge = (served.where(F.col("tick") == F.lit(following))
            .withColumn("upto", F.sum("size").over(Window.orderBy("time", "row_key", "doc_id")
                                                   .rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("upto") <= total - used).drop("upto"))
    taken = (served.where(F.col("tick") <= last).unionByName(edge)
             .groupBy("row_key", "doc_id").agg(F.count("*").alias("n")))
    # Equal rows share a key; each gets its part of the copies taken, the remainder goes to the first ones.
    same = Window.partitionBy("row_key", "doc_id")
    taken = taken.select(F.col("row_key").alias("_key"), F.col("doc_id").alias("_id"), "n")
    return (queued.withColumn("rows", F.count("*").over(same))
            .withColumn("nth", F.row_number().over(same.orderBy("before")))
            .join(taken, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .select("doc_id", "row_key", "nth", "size", "source_size", "target",
                    F.when(F.col("size") == 0, F.lit(1)).otherwise(
                        F.floor(F.col("n") / F.col("rows"))
                        + (F.col("nth") <= F.col("n") % F.col("rows")).cast("int")).cast("long").alias("copies")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3,
                    seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    copies = mix_sources(docs, weights, most, seed).groupBy("row_key").agg(
        F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    same = Window.partitionBy("_key").orderBy("_key")
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text", F.lit(seed)))
            .withColumn("_nth", F.row_number().over(same))
            .join(copies.withColumnRenamed("row_key", "_key"), "_key")
            .withColumn("_n", F.floor(F.col("_copies") / F.col("_rows"))
                        + (F.col("_nth") <= F.col("_copies") % F.col("_rows")).cast("int"))
            .where("_n > 0")
            .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, size, source_size, target, taken, copies."""
    return mix_sources(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
