"""Figures over spans of time that overlap freely: any number of periods, and guests over any run of months."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import timefns as TF
from innsight.operators.joins import catalogue
from innsight.session import run_dir, work_dir
from innsight.sources.tables import tables

c = F.col
FIGURES = ("maintenance_cost", "takings", "refunds", "service_revenue")


def totals_to_date(source) -> DataFrame:
    """Each figure's total up to and including every day from the first with one to the last: day and the figures."""
    done = c("status") == "Completed"
    parts = {
        "maintenance_cost": source.maintenance_requests.filter(done).select(c("completed_at").alias("at"), c("actual_cost").alias("v")),
        "takings": source.once("payments", done & (c("amount") > 0)).select(c("payment_date").alias("at"), c("amount").alias("v")),
        "refunds": source.once("payments", done & (c("amount") < 0)).select(c("payment_date").alias("at"), (-c("amount")).alias("v")),
        "service_revenue": source.once("services_used", done).select(c("used_date").alias("at"), c("total_price").alias("v")),
    }
    days = None
    for name, rows in parts.items():
        part = (rows.filter(c("at").isNotNull() & c("v").isNotNull()).groupBy(F.to_date("at").alias("day"))
                .agg(F.sum("v").cast("decimal(20,2)").alias(name)))
        days = part if days is None else days.unionByName(part, allowMissingColumns=True)
    days = days.groupBy("day").agg(*[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FIGURES])
    every = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter(c("a").isNotNull()).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    # One row a day, however many facts there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(days, "day", "left").select(
        "day", *[F.coalesce(F.sum(f).over(so_far), F.lit(0)).cast("decimal(20,2)").alias(f) for f in FIGURES])


def period_figures(spark: SparkSession, source, periods: DataFrame) -> DataFrame:
    """Maintenance cost, takings, refunds and service revenue of each of ``periods`` (period_id, date_from, date_to).

    Both days are included; a null one leaves the period open on that side, and a period that ends before it
    begins covers no day. Facts are read once and summed by day. A period is the difference of two running
    totals, found by equal dates, so its length and how many others it overlaps don't matter.
    """
    work_dir(spark)
    totals = totals_to_date(tables(spark, source)).checkpoint()
    last = F.lit(totals.agg(F.max("day")).first()[0]).cast("date")
    covers = ~F.coalesce(c("date_to") < c("date_from"), F.lit(False))
    # Days before the first total have none, and those after the last have the last one.
    placed = periods.select(
        "period_id", "date_from", "date_to", F.when(covers, F.least(F.coalesce("date_to", last), last)).alias("_to"),
        F.when(covers & c("date_from").isNotNull(), F.least(F.date_sub("date_from", 1), last)).alias("_before"))

    def upto(column: str) -> DataFrame:
        return F.broadcast(totals.select(c("day").alias(column), F.struct(*FIGURES).alias(f"{column}_sum")))

    zero = F.lit(0).cast("decimal(20,2)")
    return (placed.join(upto("_to"), "_to", "left").join(upto("_before"), "_before", "left")
            .select("period_id", "date_from", "date_to", *[
                (F.coalesce(f"_to_sum.{f}", zero) - F.coalesce(f"_before_sum.{f}", zero)).cast("decimal(20,2)").alias(f)
                for f in FIGURES]))


#: Size of a guest summary as a power of two; 14 keeps estimates within about 1 % of the exact number.
SUMMARY_BITS = 14


def store_month_summaries(spark: SparkSession, source, folder: str, since=None) -> None:
    """Summarise the guests of each service category and month in ``folder``, one small sketch for each.

    Reads usages from the month of ``since`` on, and from the month after the last stored one if it isn't given.
    A month that is summarised again replaces its old summary.
    """
    t = tables(spark, source)
    if since is None and _has_rows(spark, folder):
        since = spark.read.parquet(folder).agg(F.add_months(F.max("month"), 1)).first()[0]
    counted = (c("status") == "Completed") & c("used_date").isNotNull()
    if since is not None:
        counted = counted & (c("used_date") >= F.trunc(TF.date_lit(since), "month").cast("timestamp_ntz"))
    guests = t.once("reservations").select("reservation_id", "customer_id")
    services = catalogue(t.services.select("service_id", "category_name"))
    (t.once("services_used", counted).join(services, "service_id").join(guests, "reservation_id")
     .groupBy("category_name", TF.month_start(c("used_date")).alias("month"))
     .agg(F.hll_sketch_agg("customer_id", SUMMARY_BITS).alias("guests"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(folder))


def _has_rows(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(path) and any(s.isDirectory() for s in files.listStatus(path))


def guests_over_months(summaries: DataFrame) -> DataFrame:
    """Different guests of each category over every run of months that begins and ends with usages."""
    firsts = summaries.select("category_name", c("month").alias("first_month"))
    runs = summaries.withColumnRenamed("month", "last_month").join(firsts, "category_name").filter(
        c("first_month") <= c("last_month"))
    so_far = (Window.partitionBy("category_name", "first_month").orderBy("last_month")
              .rowsBetween(Window.unboundedPreceding, 0))
    return runs.select("category_name", "first_month", "last_month",
                       F.hll_sketch_estimate(F.hll_union_agg("guests").over(so_far)).cast("double").alias("guests"))


def category_guests(spark: SparkSession, source) -> DataFrame:
    """How many different guests used each service category over any run of months, from monthly summaries."""
    folder = os.path.join(run_dir(spark, "category-guests"), "summaries")
    store_month_summaries(spark, source, folder)
    return guests_over_months(spark.read.parquet(folder))


#: The exact numbers; summaries come within a few percent.
CATEGORY_GUESTS_SQL = """
WITH u AS (SELECT DISTINCT s.category_name, CAST(date_trunc('month', used_date) AS DATE) AS month, r.customer_id
           FROM services_used u JOIN services s USING (service_id) JOIN reservations r USING (reservation_id)
           WHERE u.status = 'Completed' AND used_date IS NOT NULL),
     m AS (SELECT DISTINCT category_name, month FROM u)
SELECT a.category_name, a.month AS first_month, b.month AS last_month, CAST(count(DISTINCT customer_id) AS DOUBLE) AS guests
FROM m a JOIN m b ON a.category_name = b.category_name AND a.month <= b.month
JOIN u ON u.category_name = a.category_name AND u.month BETWEEN a.month AND b.month
GROUP BY ALL
"""
