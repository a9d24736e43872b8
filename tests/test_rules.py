"""Rule expressions at their boundaries, and the SQL functions against the Column builders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.functions.sql import register_sql_functions


def _one(spark, col, schema, row):
    return spark.createDataFrame([row], schema).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("spending,tier", [(None, "Bronze"), ("4999.99", "Bronze"), ("5000", "Silver"),
                                           ("20000", "Gold"), ("49999.99", "Gold"), ("50000", "Platinum")])
def test_tier_thresholds(spark, spending, tier):
    val = Decimal(spending) if spending is not None else None
    assert _one(spark, R.tier_from_spending(F.col("s")), "s decimal(15,2)", (val,)) == tier


@pytest.mark.parametrize("days,pct", [(8, "1.00"), (7, "0.75"), (3, "0.75"), (2, "0.50"), (1, "0.50"),
                                      (0, "0.25"), (-1, "0.00")])
def test_refund_schedule(spark, days, pct):
    assert _one(spark, R.refund_pct(F.col("d")), "d int", (days,)) == Decimal(pct)


def test_loyalty_points_example(spark):
    assert _one(spark, R.loyalty_points(F.col("a"), F.col("t")), "a decimal(10,2), t string",
                (Decimal("500.00"), "Gold")) == 125


@pytest.mark.parametrize("prio,status,hours,want", [
    ("High", "Open", 10, "At Risk"), ("High", "Open", 12, "At Risk"), ("High", "Open", 13, "SLA Breached"),
    ("Medium", "Open", 24, "On Track"), ("Low", "Open", 49, "SLA Breached"), ("Critical", "Open", 3, "At Risk"),
    (None, "Open", 500, "On Track"), ("Critical", "Completed", 500, "Completed"),
])
def test_sla_bands(spark, prio, status, hours, want):
    col = R.sla_status(F.col("p"), F.col("s"), F.col("h"))
    assert _one(spark, col, "p string, s string, h long", (prio, status, hours)) == want


def test_hour_boundaries_count_crossings(spark):
    col = TF.hour_boundaries(F.col("a"), F.col("b"))
    row = (dt.datetime(2025, 1, 1, 9, 59), dt.datetime(2025, 1, 1, 10, 1))
    assert _one(spark, col, "a timestamp_ntz, b timestamp_ntz", row) == 1


def test_night_rate_rounds_per_night(spark):
    # Friday night in January: 100.00 x 0.90 x 1.15 = 103.50
    col = R.night_rate(F.col("b"), F.col("d"))
    assert _one(spark, col, "b decimal(10,2), d date", (Decimal("100.00"), dt.date(2025, 1, 17))) == Decimal("103.50")


def test_sql_functions_equal_column_rules(spark):
    register_sql_functions(spark)
    rows = [(Decimal(x), t, p, s, h) for x, t, p, s, h in [
        ("0", "Gold", "High", "Open", 9), ("999.99", "Silver", "Low", "Open", 49), ("1000", "Platinum", None, "Open", 3),
        ("4999.99", None, "Critical", "Completed", 1), ("52000", "Bronze", "Medium", "Open", 25)]]
    df = spark.createDataFrame(rows, "a decimal(10,2), t string, p string, s string, h long")
    df.createOrReplaceTempView("rule_cases")
    got = spark.sql("""SELECT tier_from_spending(a), tier_discount_rate(t, a), loyalty_points(a, t),
                              sla_status(p, s, h) FROM rule_cases ORDER BY a""").collect()
    want = (df.orderBy("a").select(R.tier_from_spending(F.col("a")), R.tier_discount_rate(F.col("t"), F.col("a")),
                                   R.loyalty_points(F.col("a"), F.col("t")),
                                   R.sla_status(F.col("p"), F.col("s"), F.col("h"))).collect())
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
