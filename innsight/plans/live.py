"""Figures that later rows may still correct: overdue cleanings, services outside stays, hourly takings.

Each is a function of DataFrames that the streams in ``innsight.streaming`` apply to the rows they have landed,
and a batch job over whole tables with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.operators.joins import catalogue
from innsight.operators.ordering import neighbour_within
from innsight.sources.tables import tables

c = F.col


# --------------------------------------------------------------------------- cleaning

def long_cleanings_of(changes: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Cleanings that took longer than ``limit_hours`` or have no end yet, from room status updates."""
    updates = (changes.filter((c("entity") == "room") & c("status").isNotNull()).dropDuplicates(["change_id"])
               .select("change_id", c("entity_id").alias("room_id"), "status", "changed_at"))
    before = neighbour_within(updates, ["room_id"], ["change_id"], {"previous": "status"}, step=-1)
    real = before.filter(~c("status").eqNullSafe(c("previous"))).drop("previous")
    spells = neighbour_within(real, ["room_id"], ["change_id"], {"ended_at": "changed_at"}, step=1)
    return (spells.filter(c("status") == "Cleaning")
            .select("change_id", "room_id", c("changed_at").alias("started_at"),
                    F.timestamp_add("HOUR", F.lit(limit_hours), c("changed_at")).alias("due_at"), "ended_at")
            .filter(c("ended_at").isNull() | (c("ended_at") > c("due_at"))))


def overdue_cleanings(spark: SparkSession, source, limit_hours: int = 24) -> DataFrame:
    """One row per cleaning that was not over in time, as far as the change log reaches."""
    changes = tables(spark, source).raw("change_feed")
    latest = changes.agg(F.max("changed_at")).first()[0]
    return long_cleanings_of(changes, limit_hours).filter(c("due_at") <= F.lit(latest).cast("timestamp_ntz"))


OVERDUE_CLEANING_ALERTS_SQL = """
WITH u AS (SELECT DISTINCT change_id, entity_id AS room_id, status, changed_at FROM change_feed
           WHERE entity = 'room' AND status IS NOT NULL),
     p AS (SELECT *, lag(status) OVER (PARTITION BY room_id ORDER BY change_id) AS previous FROM u),
     s AS (SELECT change_id, room_id, changed_at AS started_at, changed_at + INTERVAL 24 HOUR AS due_at,
                  (SELECT arg_min(e.changed_at, e.change_id) FROM u e
                   WHERE e.room_id = p.room_id AND e.change_id > p.change_id AND e.status <> 'Cleaning') AS ended_at
           FROM p WHERE status = 'Cleaning' AND previous IS DISTINCT FROM 'Cleaning')
SELECT * FROM s WHERE (ended_at IS NULL OR ended_at > due_at) AND due_at <= (SELECT max(changed_at) FROM change_feed)
"""


# --------------------------------------------------------------------------- services and stays

def services_outside_stays_of(usages: DataFrame, reservations: DataFrame) -> DataFrame:
    """Usages charged to a guest who wasn't in the house that day, with the first reason that applies."""
    status = R.norm_status(c("status"))
    open_end = (status == "checkedin") & c("actual_check_out").isNull()
    stays = reservations.dropDuplicates(["reservation_id"]).select(
        c("reservation_id").alias("_stay"), F.coalesce(status.isin("checkedin", "checkedout"), F.lit(False)).alias("_arrived"),
        F.coalesce(F.to_date("actual_check_in"), c("check_in_date")).alias("_first"),
        F.when(~F.coalesce(open_end, F.lit(False)), F.coalesce(F.to_date("actual_check_out"), c("check_out_date"))).alias("_last"))
    day = F.to_date("used_date")
    reason = (F.when(c("_stay").isNull(), "unknown_reservation").when(~c("_arrived"), "never_checked_in")
              .when(day < c("_first"), "before_stay").when(day > c("_last"), "after_stay"))
    # Few usages have a reason, so copies are dropped after the join, and in other tasks: its own sort both sides already.
    return (usages.join(stays, c("reservation_id") == c("_stay"), "left")
            .select("usage_id", "reservation_id", "service_id", "used_date", "total_price", reason.alias("reason"))
            .filter(c("reason").isNotNull()).repartition("usage_id").dropDuplicates(["usage_id"]))


def services_outside_stays(spark: SparkSession, source) -> DataFrame:
    """The review list of services outside their stays, over whole tables."""
    t = tables(spark, source)
    return services_outside_stays_of(t.raw("services_used"), t.raw("reservations"))


SERVICES_OUTSIDE_STAYS_SQL = """
WITH r AS (SELECT DISTINCT reservation_id, coalesce(lower(trim(status)), '') AS s, actual_check_out AS gone,
                  coalesce(CAST(actual_check_in AS DATE), check_in_date) AS first_day,
                  coalesce(CAST(actual_check_out AS DATE), check_out_date) AS last_day FROM reservations)
SELECT * FROM (
  SELECT DISTINCT u.usage_id, u.reservation_id, u.service_id, u.used_date, u.total_price,
    CASE WHEN r.reservation_id IS NULL THEN 'unknown_reservation'
         WHEN s NOT IN ('checkedin', 'checkedout') THEN 'never_checked_in'
         WHEN CAST(used_date AS DATE) < first_day THEN 'before_stay'
         WHEN CAST(used_date AS DATE) > last_day AND NOT (s = 'checkedin' AND gone IS NULL) THEN 'after_stay' END AS reason
  FROM services_used u LEFT JOIN r ON r.reservation_id = u.reservation_id)
WHERE reason IS NOT NULL
"""


# --------------------------------------------------------------------------- takings

def with_hour(payments: DataFrame) -> DataFrame:
    """Completed payments with a time, and the clock hour they fall in."""
    hour = F.timestamp_add("HOUR", F.hour("payment_date"), TF.midnight(F.to_date("payment_date")))
    return payments.filter((c("status") == "Completed") & c("payment_date").isNotNull()).withColumn("hour", hour)


def hourly_takings_of(payments: DataFrame, t) -> DataFrame:
    """Takings, refunds and number of payments per hour and room type, from rows of :func:`with_hour`."""
    types = catalogue(t.room_types.select("type_id", "type_name"))
    rooms = t.rooms.select("room_id", "type_id").join(types, "type_id")
    stays = t.once("reservations").select("reservation_id", "room_id").join(rooms, "room_id").drop("room_id")
    amount = c("amount")

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(20,2)")

    return (payments.dropDuplicates(["payment_id"]).join(stays, "reservation_id", "left")
            .groupBy("hour", "type_id", "type_name")
            .agg(total(F.when(amount > 0, amount)).alias("takings"), total(F.when(amount < 0, -amount)).alias("refunds"),
                 F.count("*").alias("transactions")))


def hourly_takings(spark: SparkSession, source) -> DataFrame:
    """Revenue per hour and room type over the whole ledger."""
    t = tables(spark, source)
    return hourly_takings_of(with_hour(t.raw("payments")), t)


HOURLY_TAKINGS_SQL = """
SELECT date_trunc('hour', p.payment_date) AS hour, y.type_id, y.type_name,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS takings, coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS refunds,
  count(*) AS transactions
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN (SELECT DISTINCT reservation_id, room_id FROM reservations) r USING (reservation_id)
LEFT JOIN rooms m ON m.room_id = r.room_id LEFT JOIN room_types y ON y.type_id = m.type_id
WHERE p.status = 'Completed' AND payment_date IS NOT NULL
GROUP BY ALL
"""
