"""Facts as they stood at the time: tiers held when a payment was made, prices in force when a service was used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.operators.joins import catalogue
from innsight.operators.ordering import running_within
from innsight.sources.tables import tables

c = F.col


def loyalty_statements(spark: SparkSession, source) -> DataFrame:
    """Every guest's loyalty account, rebuilt from the payment ledger: one row per completed payment.

    The tier is the one that the guest's earlier payments had earned. Running sums are built over slices of a
    guest's payments, so a company account with a large share of them is spread over tasks.
    """
    paid = (tables(spark, source).once("payments", (c("status") == "Completed") & (c("amount") > 0))
            .select("payment_id", "customer_id", "payment_date", "amount"))
    order = [c("payment_date").asc_nulls_last(), c("payment_id")]
    spent = running_within(paid, ["customer_id"], order, {"spending_before": c("amount")}, inclusive=False)
    tier = R.tier_from_spending(c("spending_before"))
    earned = (spent.withColumn("spending_before", c("spending_before").cast("decimal(20,2)"))
              .withColumn("tier_held", tier)
              .withColumn("points", R.loyalty_points(c("amount"), c("tier_held"))))
    return (running_within(earned, ["customer_id"], order, {"points_total": c("points")})
            .withColumn("points_total", c("points_total").cast("long")))


LOYALTY_STATEMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, payment_date, amount FROM payments
           WHERE status = 'Completed' AND amount > 0),
     s AS (SELECT *, CAST(coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_date NULLS LAST, payment_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(20,2)) AS spending_before FROM p),
     t AS (SELECT *, CASE WHEN spending_before >= 50000 THEN 'Platinum' WHEN spending_before >= 20000 THEN 'Gold'
                          WHEN spending_before >= 5000 THEN 'Silver' ELSE 'Bronze' END AS tier_held FROM s),
     e AS (SELECT *, CAST(floor(floor(amount / 10) * CASE tier_held WHEN 'Platinum' THEN 2 WHEN 'Gold' THEN 1.5
                                                     WHEN 'Silver' THEN 1.25 ELSE 1 END)
                          + CASE WHEN amount >= 1000 THEN 100 WHEN amount >= 500 THEN 50 ELSE 0 END AS INT) AS points FROM t)
SELECT *, CAST(sum(points) OVER (PARTITION BY customer_id ORDER BY payment_date NULLS LAST, payment_id
                                 ROWS UNBOUNDED PRECEDING) AS BIGINT) AS points_total
FROM e
"""


def price_spells(prices: DataFrame) -> DataFrame:
    """When each list price held: service_id, list_price, valid_from, valid_to (null for the one in force).

    Of several prices entered for one moment the last entry counts.
    """
    entries = prices.groupBy("service_id", "valid_from").agg(F.max_by("price", "price_id").alias("list_price"))
    following = F.lead("valid_from").over(Window.partitionBy("service_id").orderBy("valid_from"))
    return entries.filter(c("valid_from").isNotNull()).withColumn("valid_to", following)


def usages_at_wrong_price(spark: SparkSession, source) -> DataFrame:
    """Services billed at another price than the list showed when they were used, and the difference.

    The price list doesn't grow with the usages and is broadcast, so usages are joined where they lie and a
    service with many of them stays spread.
    """
    t = tables(spark, source)
    spells = price_spells(t.service_prices).withColumnRenamed("service_id", "_service")
    used = t.once("services_used", c("used_date").isNotNull() & c("unit_price").isNotNull())
    held = ((c("service_id") == c("_service")) & (c("used_date") >= c("valid_from"))
            & (c("valid_to").isNull() | (c("used_date") < c("valid_to"))))
    return (used.join(catalogue(spells), held, "left")
            .filter(c("list_price").isNull() | (c("unit_price") != c("list_price")))
            .select("usage_id", "reservation_id", "service_id", "used_date", "unit_price", "list_price",
                    ((c("unit_price") - c("list_price")) * c("quantity")).cast("decimal(22,2)").alias("difference")))


USAGES_AT_WRONG_PRICE_SQL = """
SELECT u.usage_id, u.reservation_id, u.service_id, u.used_date, u.unit_price, p.price AS list_price,
       CAST((u.unit_price - p.price) * u.quantity AS DECIMAL(22,2)) AS difference
FROM (SELECT DISTINCT * FROM services_used WHERE used_date IS NOT NULL AND unit_price IS NOT NULL) u
ASOF LEFT JOIN (SELECT service_id, valid_from, arg_max(price, price_id) AS price FROM service_prices GROUP BY ALL) p
  ON u.service_id = p.service_id AND u.used_date >= p.valid_from
WHERE p.price IS DISTINCT FROM u.unit_price
"""
