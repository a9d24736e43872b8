"""Plan long stays over several rooms where none is free throughout."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.operators.intervals import overlap_join
from innsight.sources.tables import tables

c = F.col


def free_spells(requests: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Longest runs of free nights of each offered room within each request: request_id, room_id, free_from, free_to.

    ``free_to`` is the day after the last free night.
    """
    offered = (requests.select("request_id", "check_in_date", "check_out_date",
                               F.explode(F.array_distinct("room_ids")).alias("room_id"))
               .join(rooms.filter(c("is_active") & (c("status") != "Maintenance")).select("room_id"), "room_id"))
    held = bookings.filter(R.status_in(c("status"), "Pending", "Confirmed", "CheckedIn") & (
        c("check_out_date") > c("check_in_date"))).select(
        c("room_id").alias("_room"), c("check_in_date").alias("busy_from"), c("check_out_date").alias("busy_to"))
    busy = overlap_join(offered, held, [("room_id", "_room")], ("check_in_date", "check_out_date"),
                        ("busy_from", "busy_to")).select("request_id", "room_id", "busy_from", "busy_to")
    # The end of the stay closes the last spell, as a booking from that day on would.
    bounds = busy.unionByName(offered.select("request_id", "room_id", c("check_out_date").alias("busy_from"),
                                             c("check_out_date").alias("busy_to")))
    earlier = (Window.partitionBy("request_id", "room_id").orderBy("busy_from", "busy_to")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (bounds.withColumn("freed", F.max("busy_to").over(earlier))
            .join(requests.select("request_id", "check_in_date"), "request_id")
            .select("request_id", "room_id", F.greatest("freed", "check_in_date").alias("free_from"),
                    c("busy_from").alias("free_to"))
            .filter(c("free_from") < c("free_to")))


def fewest_legs(start, end, spells: list) -> list[tuple]:
    """Rooms and first nights from ``start`` to ``end`` with the fewest moves; empty if a night has no room.

    Staying as long as possible in the room that is free longest never costs a move.
    """
    legs, waiting = [], sorted(spells)
    at = 0
    best = None
    while start < end:
        while at < len(waiting) and waiting[at][0] <= start:
            best = max(best or waiting[at][1:], waiting[at][1:])
            at += 1
        if best is None or best[0] <= start:
            return []
        legs.append((best[1], start))
        start = best[0]
    return legs


def split_long_stays(spark: SparkSession, source) -> DataFrame:
    """Each long stay as legs in the rooms offered for it, with as few moves as possible."""
    t = tables(spark, source)
    requests = t.long_stay_requests.filter(c("check_out_date") > c("check_in_date"))
    spells = (free_spells(requests, t.rooms, t.once("reservations")).groupBy("request_id")
              .agg(F.collect_list(F.struct("free_from", "free_to", "room_id")).alias("spells")))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            legs = [fewest_legs(a, b, [(s["free_from"], s["free_to"], s["room_id"]) for s in free])
                    for a, b, free in zip(rows["check_in_date"], rows["check_out_date"], rows["spells"])]
            yield pd.DataFrame({
                "request_id": rows["request_id"], "legs": pd.array([len(x) or None for x in legs], "Int32"),
                "plan_rooms": [[room for room, _ in x] or None for x in legs],
                "plan_dates": [[day for _, day in x] or None for x in legs]})

    return (requests.select("request_id", "check_in_date", "check_out_date").join(spells, "request_id", "left")
            .withColumn("spells", F.coalesce("spells", F.array().cast(spells.schema["spells"].dataType)))
            .mapInPandas(plan, "request_id long, legs int, plan_rooms array<long>, plan_dates array<date>"))
