"""Positions, running sums and top-k within groups.

``running_within`` computes, for each row, running sums over the rows of its
group in a stated order (a position is the running sum of 1). A plain window
partitioned by the group key sends every row of one group to one task, which
stalls when one key (a corporate guest account, say) holds a large share of
the rows. Here the rows are range-partitioned on the group key *and* the
order columns, so a hot group is cut across many tasks ("slices"); each task
scans its own slice, and each slice is then shifted by the totals of the same
group in earlier slices.

Slices hold contiguous ranges of (group, order), so a group continues from an
earlier slice only as the first group of a slice: the table of shifts has at
most one row per slice, which bounds what is broadcast back to the tasks.

``top_k_within`` keeps the first k rows per group; Spark plans the filter on
``row_number() <= k`` with a partial group limit before the shuffle, so only
k rows per group and task cross the network whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import work_dir


def _partition(by: list[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def running_within(df: DataFrame, by: list[str], order: list[Column], sums: dict[str, Column],
                   inclusive: bool = True, slices: int | None = None, agg: str = "sum") -> DataFrame:
    """Add one column per ``sums`` entry: the running sum (or max) of that value within the ``by`` group.

    The running value covers the rows before the current one in ``order``
    and, when ``inclusive``, the current row too. ``order`` must be total
    within a group (end it with a unique key). ``by`` may be empty for one
    global order. With ``agg="sum"`` an empty frame gives 0; with
    ``agg="max"`` it gives null.
    """
    assert agg in ("sum", "max")
    fold = F.sum if agg == "sum" else F.max
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by]
    vals = {f"__v_{k}": v for k, v in sums.items()}
    sliced = (df.select("*", *[v.alias(k) for k, v in vals.items()])
              .repartitionByRange(n, *keys, *order)
              .withColumn("__slice", F.spark_partition_id()))
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    local_w = Window.partitionBy("__slice", *by).orderBy(*order).rowsBetween(*frame)
    all_w = Window.partitionBy("__slice", *by)
    local = sliced.select(
        "*",
        *[fold(k).over(local_w).alias(f"__l{k}") for k in vals],
        *[fold(k).over(all_w).alias(f"__a{k}") for k in vals])
    # Range bounds come from sampling, so two evaluations of the slicing could
    # cut differently; the scanned slices are written once to the shared
    # checkpoint folder, and the shift table and the output both read them.
    work_dir(spark)
    local = local.checkpoint(eager=True)
    totals = local.groupBy("__slice", *by).agg(*[F.first(f"__a{k}").alias(f"__t{k}") for k in vals])
    before = _partition(by).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.count(F.lit(1)).over(before)
    shifts = (totals.select("__slice", *by, earlier.alias("__e"),
                            *[fold(f"__t{k}").over(before).alias(f"__s{k}") for k in vals])
              .filter(F.col("__e") > 0)
              .select(F.col("__slice").alias("__j_slice"), *[F.col(b).alias(f"__j_{b}") for b in by],
                      *[f"__s{k}" for k in vals]))
    cond = local["__slice"] == shifts["__j_slice"]
    for b in by:
        cond = cond & local[b].eqNullSafe(shifts[f"__j_{b}"])
    out = local.join(F.broadcast(shifts), cond, "left")
    if agg == "sum":
        results = [(F.coalesce(F.col(f"__s{k}"), F.lit(0)) + F.coalesce(F.col(f"__l{k}"), F.lit(0))).alias(name)
                   for name, k in zip(sums, vals)]
    else:
        results = [F.greatest(F.col(f"__s{k}"), F.col(f"__l{k}")).alias(name) for name, k in zip(sums, vals)]
    return out.select(*df.columns, *results)


def position_within(df: DataFrame, by: list[str], order: list[Column], out_col: str = "position",
                    slices: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based place of each row within its ``by`` group in ``order``."""
    out = running_within(df, by, order, {out_col: F.lit(1)}, slices=slices)
    return out.withColumn(out_col, F.col(out_col).cast("int"))


def top_k_within(df: DataFrame, by: list[str], order: list[Column], k: int,
                 out_col: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(w)).filter(F.col(out_col) <= k)


def neighbour_within(df: DataFrame, by: list[str], order: list[str], cols: dict[str, str],
                     step: int = -1, slices: int | None = None) -> DataFrame:
    """Add the values of the previous (``step=-1``) or next (``step=1``) row of the same group.

    ``cols`` maps output names to source columns; ``order`` lists ascending
    column names that order a group totally. Rows are range-sliced like
    ``running_within``; inside a slice the neighbour comes from a window, and
    the first (or last) row of a group in a slice takes it from the nearest
    earlier (or later) slice holding the group. Those edge values form a
    table with at most one row per slice, which is broadcast back.
    """
    assert step in (-1, 1)
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by]
    sliced = (df.repartitionByRange(n, *keys, *[F.col(o) for o in order])
              .withColumn("__slice", F.spark_partition_id()))
    w = Window.partitionBy("__slice", *by).orderBy(*order)
    near = F.lag if step < 0 else F.lead
    edge = F.row_number().over(Window.partitionBy("__slice", *by).orderBy(
        *[F.col(o).asc() if step < 0 else F.col(o).desc() for o in order])) == 1
    local = sliced.select("*", *[near(src).over(w).alias(f"__n_{out}") for out, src in cols.items()],
                          edge.alias("__edge"))
    work_dir(spark)
    local = local.checkpoint(eager=True)
    vals = F.struct(*[F.col(src).alias(out) for out, src in cols.items()])
    ordkey = F.struct(*[F.col(o) for o in order])
    ends = local.groupBy("__slice", *by).agg(
        (F.max_by(vals, ordkey) if step < 0 else F.min_by(vals, ordkey)).alias("__end"))
    across = _partition(by).orderBy("__slice")
    carry = (ends.select("__slice", *by, near("__end").over(across).alias("__carry"))
             .filter(F.col("__carry").isNotNull())
             .select(F.col("__slice").alias("__j_slice"), *[F.col(b).alias(f"__j_{b}") for b in by], "__carry"))
    cond = local["__slice"] == carry["__j_slice"]
    for b in by:
        cond = cond & local[b].eqNullSafe(carry[f"__j_{b}"])
    out = local.join(F.broadcast(carry), cond, "left")
    results = [F.when(F.col("__edge"), F.col(f"__carry.{name}")).otherwise(F.col(f"__n_{name}")).alias(name)
               for name in cols]
    return out.select(*df.columns, *results)
