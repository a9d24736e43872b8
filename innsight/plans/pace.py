"""How months filled up: room nights on the books at the end of each month, from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.sources.tables import tables

c = F.col
ON_THE_BOOKS = ("Pending", "Confirmed", "CheckedIn", "CheckedOut")


def _month(day: Column) -> Column:
    return F.trunc(day.cast("date"), "month")


def booking_pace(spark: SparkSession, source) -> DataFrame:
    """Room nights and reservations on the books per month's end and month of stay.

    A reservation adds its nights in the month from which a state holds and takes them back in the
    month in which another replaces it. Running totals over months then give what was booked, so no
    reservation is repeated for every month that it stays unchanged.
    """
    feed = (tables(spark, source).once("change_feed", (c("entity") == "reservation") & c("changed_at").isNotNull())
            .withColumn("book_month", _month(c("changed_at"))))
    state = F.struct("change_id", "op", "status", "check_in_date", "check_out_date")
    life = Window.partitionBy("entity_id").orderBy("book_month")
    states = (feed.groupBy("entity_id", "book_month").agg(F.max(state).alias("s"))
              .select("entity_id", "book_month", F.max("s").over(life).alias("s"),
                      F.lead("book_month").over(life).alias("until")))
    booked = (states.select("book_month", "until", "s.*")
              .filter((c("op") != "DELETE") & R.status_in(c("status"), *ON_THE_BOOKS)
                      & (c("check_out_date") > c("check_in_date"))))
    nights = F.datediff(F.least("check_out_date", F.add_months("stay_month", 1)), F.greatest("check_in_date", "stay_month"))
    stays = (booked.withColumn("stay_month", F.explode(F.sequence(
                _month(c("check_in_date")), _month(F.date_sub("check_out_date", 1)), F.expr("INTERVAL 1 MONTH"))))
             .select("stay_month", nights.alias("nights"), F.explode(F.array(
                 F.struct(c("book_month").alias("at"), F.lit(1).alias("sign")),
                 F.struct(c("until").alias("at"), F.lit(-1).alias("sign")))).alias("e"))
             .filter(c("e.at") <= c("stay_month"))
             .groupBy("stay_month", c("e.at").alias("book_month"))
             .agg(F.sum(c("nights") * c("e.sign")).alias("nights"), F.sum("e.sign").alias("stays")))
    last = feed.agg(F.max("book_month").alias("last")).first()["last"]
    # Months without a change keep the totals of the month before.
    following = F.lead("book_month").over(Window.partitionBy("stay_month").orderBy("book_month"))
    so_far = Window.partitionBy("stay_month").orderBy("book_month").rowsBetween(Window.unboundedPreceding, 0)
    end = F.coalesce(F.add_months("_next", -1), F.least("stay_month", F.lit(last).cast("date")))
    return (stays.select("stay_month", "book_month", following.alias("_next"), F.sum("nights").over(so_far).alias("room_nights"),
                         F.sum("stays").over(so_far).alias("reservations"))
            .filter(c("room_nights") > 0)
            .select(F.explode(F.sequence("book_month", end, F.expr("INTERVAL 1 MONTH"))).alias("book_month"),
                    "stay_month", "room_nights", "reservations"))


BOOKING_PACE_SQL = """
WITH f AS (SELECT DISTINCT * FROM change_feed WHERE entity = 'reservation' AND changed_at IS NOT NULL),
     m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)),
                                              INTERVAL 1 MONTH)) AS DATE) AS book_month FROM f),
     s AS (SELECT m.book_month, f.entity_id, max_by(f, f.change_id) AS s
           FROM m JOIN f ON f.changed_at < m.book_month + INTERVAL 1 MONTH GROUP BY m.book_month, f.entity_id),
     n AS (SELECT book_month, entity_id,
             unnest(generate_series(CAST(s.check_in_date AS TIMESTAMP), s.check_out_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
           FROM s WHERE s.op <> 'DELETE' AND s.check_out_date > s.check_in_date
             AND lower(trim(s.status)) IN ('pending', 'confirmed', 'checkedin', 'checkedout'))
SELECT book_month, CAST(date_trunc('month', night) AS DATE) AS stay_month, count(*) AS room_nights,
  count(DISTINCT entity_id) AS reservations
FROM n WHERE date_trunc('month', night) >= book_month GROUP BY 1, 2
"""
