"""Skew-safe ordering operators compared with plain windows on small built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from innsight.operators.graphs import connected_components
from innsight.operators.ordering import neighbour_within, position_within, running_within, top_k_within
from innsight.operators.periods import month_over_month


@pytest.fixture()
def skewed(spark):
    # one group holds most rows; nulls in the order column and a null group key included
    rows = [(1, i, (i * 7) % 13 if i % 5 else None, Decimal(i % 9) / 4) for i in range(400)]
    rows += [(g, g * 1000 + i, i % 3, Decimal("1.25")) for g in range(2, 40) for i in range(3)]
    rows += [(None, 900_000 + i, i, Decimal("2.00")) for i in range(4)]
    return spark.createDataFrame(rows, "g long, id long, v int, amt decimal(10,2)")


def order():
    return [F.col("v").asc_nulls_first(), F.col("id").asc()]


def test_position_within_matches_row_number(skewed):
    got = position_within(skewed, ["g"], order(), slices=7)
    want = skewed.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy(*order())))
    joined = got.join(want, "id")
    assert got.count() == skewed.count()
    assert joined.filter(F.col("position") != F.col("want")).count() == 0


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_within_matches_window(skewed, inclusive):
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy("g").orderBy(*order()).rowsBetween(*frame)
    got = running_within(skewed, ["g"], order(), {"run": F.col("amt")}, inclusive=inclusive, slices=5)
    want = skewed.withColumn("want", F.coalesce(F.sum("amt").over(w), F.lit(0)))
    assert got.join(want, "id").filter(F.col("run") != F.col("want")).count() == 0


def test_global_position_without_groups(skewed):
    got = position_within(skewed, [], [F.col("id").asc()], slices=6)
    want = skewed.withColumn("want", F.row_number().over(Window.orderBy("id")))
    assert got.join(want, "id").filter(F.col("position") != F.col("want")).count() == 0


def test_top_k_within(skewed):
    got = top_k_within(skewed, ["g"], order(), 2)
    assert got.groupBy("g").count().filter("count > 2").count() == 0
    assert got.filter("g = 1").orderBy("position").select("id").collect()[0][0] == 0  # v is null first for id 0


def test_month_over_month_skips_gaps(spark):
    import datetime as dt
    rows = [("a", dt.date(2024, 1, 1), 10), ("a", dt.date(2024, 2, 1), 15), ("a", dt.date(2024, 4, 1), 1),
            ("b", dt.date(2024, 2, 1), 7)]
    df = spark.createDataFrame(rows, "k string, m date, v int")
    got = {(r.k, r.m.month): r.d for r in month_over_month(df, ["k"], "m", "v", "d").collect()}
    assert got == {("a", 1): None, ("a", 2): 5, ("a", 4): None, ("b", 2): None}


@pytest.mark.parametrize("step", [-1, 1])
def test_neighbour_within_matches_lag_and_lead(skewed, step):
    w = Window.partitionBy("g").orderBy("id")
    near = F.lag if step < 0 else F.lead
    got = neighbour_within(skewed, ["g"], ["id"], {"nv": "v", "namt": "amt"}, step=step, slices=6)
    want = skewed.select("id", near("v").over(w).alias("wv"), near("amt").over(w).alias("wamt"))
    bad = got.join(want, "id").filter(~F.col("nv").eqNullSafe(F.col("wv")) | ~F.col("namt").eqNullSafe(F.col("wamt")))
    assert got.count() == skewed.count() and bad.count() == 0


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_max_matches_window(skewed, inclusive):
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy("g").orderBy(*order()).rowsBetween(*frame)
    got = running_within(skewed, ["g"], order(), {"top": F.col("v")}, inclusive=inclusive, slices=5, agg="max")
    want = skewed.withColumn("want", F.max("v").over(w))
    assert got.join(want, "id").filter(~F.col("top").eqNullSafe(F.col("want"))).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(300, 299), (299, 500), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 299: 299, 300: 299, 500: 299}
