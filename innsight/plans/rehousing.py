"""Moving stays that clash with another booking of their room to a free room of the same type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.operators.grouped import greedy_accept
from innsight.operators.intervals import overlap_join
from innsight.plans.defaults import SNAPSHOT_AS_OF
from innsight.plans.rooms import LIVE_HOLDS
from innsight.session import run_dir, work_dir
from innsight.sources import snapshots
from innsight.sources.tables import tables

c = F.col


def keeping_room(stays: DataFrame) -> DataFrame:
    """(reservation_id) of the stays that get the room they ask for, taken in the order of ``turn``.

    Of stays with the same room and dates only the first can get it, so a room's group has at most
    one row per pair of dates.
    """
    first = (stays.groupBy("room_id", "check_in_date", "check_out_date")
             .agg(F.min(F.struct(c("turn").alias("request_ts"), c("reservation_id").alias("request_id"))).alias("_first"))
             .select("room_id", "check_in_date", "check_out_date", "_first.*"))
    return (first.groupBy("room_id").applyInPandas(greedy_accept, "request_id long, ok boolean")
            .filter("ok").select(c("request_id").alias("reservation_id")))


def rehoused_stays(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Live stays that can't keep their room, each with a free room of the same type or null.

    Guests already in the house keep their room first, then the earliest bookings. The others look
    for a room in rounds: each asks for one of the rooms free for its dates, and where several ask
    for the same room and nights the first gets it. In each round some stay gets a room, so it ends
    when no room is free for those left.
    """
    t = tables(spark, source)
    work_dir(spark)
    turn = F.concat(F.when(R.status_in(c("status"), "CheckedIn"), F.lit("0 ")).otherwise(F.lit("1 ")),
                    F.coalesce(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("~")))
    live = (t.once("reservations", R.status_in(c("status"), *LIVE_HOLDS) & (c("check_out_date") > TF.date_lit(TF.as_date(as_of)))
                   & (c("check_out_date") > c("check_in_date")))
            .select("reservation_id", "room_id", "check_in_date", "check_out_date", turn.alias("turn")).checkpoint())
    stays = live.join(keeping_room(live).withColumn("_kept", F.lit(True)), "reservation_id", "left").checkpoint()
    fit = (t.rooms.filter(c("is_active") & (c("status") != "Maintenance")).select("room_id", "type_id")
           .withColumn("nth", F.row_number().over(Window.partitionBy("type_id").orderBy("room_id"))))
    totals = fit.groupBy("type_id").agg(F.count(F.lit(1)).cast("int").alias("total"))
    taken = stays.filter("_kept").select("room_id", "check_in_date", "check_out_date")
    moved = stays.filter("_kept IS NULL").drop("_kept")
    seeking = moved.join(t.rooms.select("room_id", "type_id"), "room_id").join(totals, "type_id").drop("room_id")
    placed, number = None, 0
    while True:
        held = (taken.join(fit, "room_id").select(c("type_id").alias("h_type"), "nth", c("check_in_date").alias("h_in"),
                                                  c("check_out_date").alias("h_out")))
        busy = (overlap_join(seeking, held, [("type_id", "h_type")], ("check_in_date", "check_out_date"), ("h_in", "h_out"), unit="day")
                .groupBy("reservation_id").agg(F.collect_set("nth").alias("busy")))
        free = F.array_except(F.sequence(F.lit(1), c("total")), F.coalesce("busy", F.array().cast("array<int>")))
        pick = F.pmod(F.xxhash64("reservation_id", F.lit(number)), F.size("free")).cast("int")
        asking = (seeking.join(busy, "reservation_id", "left").withColumn("free", free).filter(F.size("free") > 0)
                  .withColumn("nth", F.get("free", pick)).drop("free", "busy")
                  .join(fit, ["type_id", "nth"]).checkpoint())
        if asking.isEmpty():
            break
        won = asking.join(keeping_room(asking), "reservation_id", "left_semi").checkpoint()
        seeking = asking.join(won, "reservation_id", "left_anti").drop("nth", "room_id").checkpoint()
        taken = taken.unionByName(won.select(*taken.columns))
        rooms = won.select("reservation_id", c("room_id").alias("new_room_id"))
        placed = rooms if placed is None else placed.unionByName(rooms)
        number += 1
    moved = moved.select("reservation_id", "room_id", "check_in_date", "check_out_date")
    if placed is None:
        return moved.withColumn("new_room_id", F.lit(None).cast("long"))
    return moved.join(placed, "reservation_id", "left")


def rehouse_double_bookings(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Move the stays that can't keep their room and publish the new reservations; one row per such stay.

    The table goes to ``out_dir``, by default a new folder under the session's work folder.
    """
    t = tables(spark, source)

    def moved(outcome: DataFrame) -> dict[str, DataFrame]:
        stays = t.once("reservations")
        return {"reservations": stays.join(outcome.select("reservation_id", "new_room_id"), "reservation_id", "left")
                .withColumn("room_id", F.coalesce("new_room_id", "room_id")).select(*stays.columns)}

    return snapshots.publish_outcome(rehoused_stays(spark, t, as_of), moved, out_dir or run_dir(spark, "rehousing"))
