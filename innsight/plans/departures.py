"""Check-out of the guests due to leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.plans.defaults import BATCH_RUN_DATE
from innsight.plans.desk import new_ids
from innsight.session import run_dir
from innsight.sources import snapshots
from innsight.sources.tables import tables

c = F.col


def due_departures(spark: SparkSession, source, run_date=BATCH_RUN_DATE) -> DataFrame:
    """Checked-in stays that end on or before ``run_date``, with the last payment and its points.

    Each stay is judged by the guest's stored tier, also where a guest leaves several rooms.
    """
    t = tables(spark, source)
    due = t.once("reservations", R.status_in(c("status"), "CheckedIn") & (c("check_out_date") <= TF.date_lit(run_date)))
    tiers = t.customers.select("customer_id", "membership_tier")
    owed = R.money(F.greatest(F.coalesce("total_amount", R.dec(0)) - F.coalesce("paid_amount", R.dec(0)), R.dec(0)))
    return (due.join(tiers, "customer_id", "left").withColumn("final_payment", owed)
            .select("reservation_id", "customer_id", "room_id",
                    F.datediff(TF.date_lit(run_date), "check_out_date").alias("days_over"), "final_payment",
                    R.loyalty_points(c("final_payment"), c("membership_tier")).alias("points")))


def departure_effects(spark: SparkSession, source, outcome: DataFrame, run_date=BATCH_RUN_DATE,
                      payment_method: str = "Cash") -> dict[str, DataFrame]:
    """New snapshots of reservations, payments, customers and rooms once the guests have left."""
    t = tables(spark, source)
    at = TF.date_lit(run_date).cast("timestamp_ntz")
    stays = t.once("reservations")
    left = c("_paid").isNotNull()
    new_stays = (stays.join(outcome.select("reservation_id", c("final_payment").alias("_paid")), "reservation_id", "left")
                 .withColumns({
                     "status": F.when(left, F.lit("CheckedOut")).otherwise(c("status")),
                     "paid_amount": F.when(left, R.money(F.coalesce("paid_amount", R.dec(0)) + c("_paid")))
                                     .otherwise(c("paid_amount")),
                     "actual_check_out": F.when(left, F.coalesce("actual_check_out", at)).otherwise(c("actual_check_out")),
                     "updated_at": F.when(left, at).otherwise(c("updated_at")),
                 }).select(*stays.columns))
    paid = new_ids(outcome.filter("final_payment > 0").withColumns({"request_ts": at, "request_id": c("reservation_id")}),
                   t.raw("payments"), "payment_id", "payment_id")
    paid = paid.select("payment_id", "reservation_id", "customer_id", c("final_payment").alias("amount"),
                       F.lit(payment_method).alias("payment_method"), at.alias("payment_date"),
                       F.lit("Completed").alias("status"), at.alias("created_at"))
    per_guest = outcome.groupBy("customer_id").agg(F.sum("points").alias("_points"), F.sum("final_payment").alias("_spent"))
    new_customers = (t.customers.join(per_guest, "customer_id", "left")
                     .withColumns({
                         "loyalty_points": F.when(c("_points") > 0, F.coalesce("loyalty_points", F.lit(0)) + c("_points"))
                                            .otherwise(c("loyalty_points")).cast("int"),
                         "total_spending": F.when(c("_spent") > 0, F.coalesce("total_spending", R.dec(0)) + c("_spent"))
                                            .otherwise(c("total_spending")).cast("decimal(15,2)"),
                     }).select(*t.customers.columns))
    emptied = outcome.select("room_id", F.lit(True).alias("_left")).distinct()
    new_rooms = (t.rooms.join(emptied, "room_id", "left")
                 .withColumn("status", F.when(c("_left"), F.lit("Cleaning")).otherwise(c("status"))).select(*t.rooms.columns))
    return {"reservations": new_stays, "payments": t.once("payments").unionByName(paid, allowMissingColumns=True),
            "customers": new_customers, "rooms": new_rooms}


def check_out_guests(spark: SparkSession, source, run_date=BATCH_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Check out the guests due to leave and publish the changed tables; one row per stay.

    The tables go to ``out_dir``, by default a new folder under the session's work folder.
    """
    t = tables(spark, source)
    return snapshots.publish_outcome(due_departures(spark, t, run_date),
                                     lambda outcome: departure_effects(spark, t, outcome, run_date),
                                     out_dir or run_dir(spark, "departures"))


CHECK_OUT_GUESTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reservations WHERE lower(trim(status)) = 'checkedin' AND check_out_date <= DATE '{d}'),
     p AS (SELECT d.*, CAST(greatest(coalesce(total_amount, 0) - coalesce(paid_amount, 0), 0) AS DECIMAL(10,2)) AS due FROM d)
SELECT p.reservation_id, p.customer_id, p.room_id, CAST(date_diff('day', p.check_out_date, DATE '{d}') AS INT) AS days_over,
  due AS final_payment,
  CAST(floor(floor(due / 10) * CASE c.membership_tier WHEN 'Platinum' THEN 2 WHEN 'Gold' THEN 1.5 WHEN 'Silver' THEN 1.25 ELSE 1 END)
       + CASE WHEN due >= 1000 THEN 100 WHEN due >= 500 THEN 50 ELSE 0 END AS INT) AS points
FROM p LEFT JOIN customers c ON c.customer_id = p.customer_id
""".replace("{d}", BATCH_RUN_DATE)
