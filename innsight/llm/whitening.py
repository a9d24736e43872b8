"""Whiten embedding vectors: project them on their principal components and scale to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import table
from innsight.session import run_dir

#: A vector shared by more than this part of all rows is joined back in several tasks.
LARGE = 1024
#: Components whose variance is below this part of the largest count as constant.
CONSTANT = 1e-12


def integer_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` with finite entries only, and x: floor(1024 * entry) + 100000 for each entry."""
    entry = F.col(vector).cast("array<double>")
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col(vector).isNotNull() & finite)
            .withColumn("x", F.transform(entry, lambda c: F.floor(c * 1024) + 100000))
            .withColumn("key1", F.xxhash64("x")).withColumn("key2", F.xxhash64(F.lit(1), "x")))


def _matrix(x: pd.Series, dims: int) -> np.ndarray:
    """Rows of ``x``; a shorter vector counts as if zeros followed."""
    out = np.full((len(x), dims), 100000, np.int64)
    for row, values in zip(out, x):
        row[:len(values)] = values
    return out


def _whole(x: np.ndarray, bound: float) -> np.ndarray:
    """``x`` in a type that holds numbers up to ``bound`` exactly."""
    return x if bound < 2 ** 62 else x.astype(object)


def _sums(distinct: DataFrame, weight: str, dims: int) -> tuple[int, list[int]]:
    """Total weight, and exact weighted sum of x in each dimension."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, w = _matrix(rows["x"], dims), rows["w"].to_numpy()
            bound = float(np.abs(x).max(initial=0)) * float(w.sum())
            total = (_whole(x, bound) * _whole(w, bound)[:, None]).sum(axis=0)
            yield pd.DataFrame({"i": range(-1, dims), "s": [Decimal(int(v)) for v in (w.sum(), *total)]})

    parts = distinct.select("x", F.col(weight).alias("w")).mapInPandas(add, "i int, s decimal(38,0)")
    sums = {r["i"]: int(r["s"]) for r in parts.groupBy("i").agg(F.sum("s").alias("s")).collect()}
    return sums.get(-1, 0), [sums.get(i, 0) for i in range(dims)]


def _covariance(distinct: DataFrame, weight: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance of x: each task multiplies its centred vectors, and the products are added."""
    dims = len(mean)
    upper = np.triu_indices(dims)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros((dims, dims))
        for rows in batches:
            centred = _matrix(rows["x"], dims) - mean
            product += (centred * rows["w"].to_numpy(float)[:, None]).T @ centred
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "v": product[upper]})

    parts = distinct.select("x", F.col(weight).alias("w")).mapInPandas(multiply, "i int, j int, v double")
    sums = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((dims, dims))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["v"] / n
    return out


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8,
           weigh_copies: bool = True) -> DataFrame:
    """Leading whitened components of every vector, one row each.

    Returns ``key``, component (from 1, by falling variance), n, deviation, whitened, explained and
    identity_error. Entries become integers first (:func:`integer_vectors`), so equal vectors are found
    exactly. Each distinct vector is fitted and whitened once: it weighs as many as it has rows, or one
    with ``weigh_copies=False``. n is the total weight, S the weighted sums, deviation the exact sum over
    dimensions of (n * x - S) ** 2, explained a component's share of the variance, and identity_error the
    largest difference between the covariance of the whitened vectors and the identity.

    Rows whose vector is null or holds a null, NaN or infinite entry are left out. Vectors shorter than the
    longest count as if zeros followed. A component without variance has a null in whitened and is left out
    of identity_error. Repeated rows stay. Other columns are not read; an empty table stays empty.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors.select(F.col(key).alias("_id"), F.col(vector).alias("_vector")), "_vector")
    folder = run_dir(spark, "whitening")
    (rows.groupBy("key1", "key2", "x").agg(F.count("*").alias("copies"))
     .withColumn("once", F.lit(1).cast("long")).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    weight = "copies" if weigh_copies else "once"
    facts = distinct.agg(F.max(F.size("x")).alias("dims"), F.sum("copies").alias("rows")).first()
    dims = facts["dims"] or 0
    n, sums = _sums(distinct, weight, dims)
    mean = np.array([s / n for s in sums])
    covariance = _covariance(distinct, weight, mean, n) if dims else np.zeros((0, 0))
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > CONSTANT * max(values.max(initial=0), 1e-300)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), np.nan)
    trace = float(np.trace(covariance))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            x = _matrix(part["x"], dims)
            off = _whole(x, float(np.abs(x).max(initial=0)) * n) * n - np.array(sums, object if n > 2 ** 40 else None)
            off = _whole(off, float(np.abs(off).max(initial=0)) ** 2 * dims)
            part["deviation"] = [Decimal(int(v)) for v in (off * off).sum(axis=1)]
            part["z"] = list((x - mean) @ axes * scale)
            yield part.drop(columns="x")

    distinct.select("key1", "key2", "copies", F.col(weight).alias("w"), "x").mapInPandas(
        project, "key1 long, key2 long, copies long, w long, deviation decimal(38,0), z array<double>"
    ).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")

    found = [i for i, v in enumerate(varied) if v]
    error = None
    if found:
        z = [F.col("z")[i] for i in found]
        means = whitened.agg(*[F.sum(c * F.col("w")) / n for c in z]).first()
        pairs = [(a, b) for a in range(len(z)) for b in range(a, len(z))]
        second = whitened.agg(*[F.sum((z[a] - means[a]) * (z[b] - means[b]) * F.col("w")) / n for a, b in pairs]).first()
        error = max(abs(v - (a == b)) for v, (a, b) in zip(second, pairs))

    # At most LARGE vectors have more rows than this; each is matched in parts of about so many rows.
    part_rows = max(1, (facts["rows"] or 0) // LARGE)
    large = whitened.where(F.col("copies") > part_rows).select(
        "key1", "key2", F.ceil(F.col("copies") / part_rows).cast("int").alias("parts"))
    match = ["key1", "key2", "part"]
    placed = (rows.select("_id", "key1", "key2").join(F.broadcast(large), ["key1", "key2"], "left")
              .withColumn("part", F.coalesce(F.pmod(F.xxhash64("_id"), F.col("parts")), F.lit(0)).cast("int")))
    copied = (whitened.join(F.broadcast(large), ["key1", "key2"], "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))))
    share = F.array(*[F.lit(float(v / trace) if trace > 0 else None).cast("double") for v in values])
    return (placed.select("_id", *match).join(copied.select(*match, "deviation", "z"), match)
            .select("_id", "deviation", F.posexplode("z").alias("at", "whitened"))
            .select(F.col("_id").alias(key), (F.col("at") + 1).cast("int").alias("component"),
                    F.lit(n).cast("long").alias("n"), "deviation", F.nanvl("whitened", F.lit(None)).alias("whitened"),
                    F.get(share, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding; deviation is null where it exceeds a long."""
    return whiten(table(spark, sf_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
