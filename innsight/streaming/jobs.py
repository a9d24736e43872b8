"""Structured Streaming jobs over the change log and the append-only extracts.

Each job has a ``start_*`` function that wires a stream into an output folder
with a checkpoint (safe to stop and start again: it continues where it left
off and never writes a change twice), and a function of ``(spark, source)``
that runs the job over everything available in ``source`` into a new folder
under the session's work folder and returns the resulting table.

The per-row logic is shared with the batch forms in ``innsight.plans.changes``,
so a stream and a batch over the same rows give the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.plans import changes as CH
from innsight.plans import live
from innsight.session import run_dir
from innsight.sources.tables import tables
from innsight.streaming.incremental import (
    KeyedRecompute,
    append_new,
    read_appended,
    run_until_caught_up,
    table_stream,
)

c = F.col


def _paths(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "table"), os.path.join(out_dir, "_checkpoint")


# --------------------------------------------------------------------------- keyed recompute jobs

def reservation_merge(out_dir: str, buckets: int = 64) -> KeyedRecompute:
    """Current reservations from the change log, deletes kept as tombstones until read."""
    def derive(changes: DataFrame) -> DataFrame:
        return CH.current_reservations_of(changes.filter(c("entity") == "reservation"), keep_deleted=True)
    return KeyedRecompute(os.path.join(out_dir, "table"), "entity_id", derive, "reservation_id", buckets)


def start_apply_reservation_changes(spark: SparkSession, source_dir: str, out_dir: str,
                                    max_files_per_trigger: int | None = None) -> KeyedRecompute:
    job = reservation_merge(out_dir)
    stream = table_stream(spark, source_dir, "change_feed", max_files_per_trigger).filter(
        c("entity") == "reservation")
    run_until_caught_up(stream, job, _paths(out_dir)[1])
    return job


def apply_reservation_changes(spark: SparkSession, source) -> DataFrame:
    """Current reservations table kept by merging the change log as a stream (commit order decides)."""
    out = run_dir(spark, "apply_reservation_changes")
    job = start_apply_reservation_changes(spark, tables(spark, source).folder, out)
    return job.read(spark).filter(~c("deleted")).drop("deleted")


def start_reservation_audit_log(spark: SparkSession, source_dir: str, out_dir: str,
                                max_files_per_trigger: int | None = None) -> KeyedRecompute:
    job = KeyedRecompute(os.path.join(out_dir, "table"), "entity_id", CH.reservation_audit_log_of, "record_id")
    stream = table_stream(spark, source_dir, "change_feed", max_files_per_trigger).filter(
        c("entity") == "reservation")
    run_until_caught_up(stream, job, _paths(out_dir)[1])
    return job


def reservation_audit_log(spark: SparkSession, source) -> DataFrame:
    """Audit rows of every reservation change, maintained from the change stream."""
    out = run_dir(spark, "reservation_audit_log")
    return start_reservation_audit_log(spark, tables(spark, source).folder, out).read(spark)


def start_room_status_history(spark: SparkSession, source_dir: str, out_dir: str,
                              max_files_per_trigger: int | None = None) -> KeyedRecompute:
    job = KeyedRecompute(os.path.join(out_dir, "table"), "entity_id", CH.room_status_history_of, "room_id")
    stream = table_stream(spark, source_dir, "change_feed", max_files_per_trigger).filter(c("entity") == "room")
    run_until_caught_up(stream, job, _paths(out_dir)[1])
    return job


def room_status_history(spark: SparkSession, source) -> DataFrame:
    """Room status history maintained from the stream of room updates (late changes placed by change_id)."""
    out = run_dir(spark, "room_status_history")
    return start_room_status_history(spark, tables(spark, source).folder, out).read(spark)


class CleaningAlerts:
    """Alerts for rooms left in cleaning too long, kept up to date by room.

    Time passes for every room with each change of the log, so each batch also notes how far the log reaches. An
    alert shows up once the log has reached its time, and is gone when a late update shows that the room was ready.
    """

    def __init__(self, out_dir: str, limit_hours: int = 24):
        self.clock = os.path.join(out_dir, "clock")
        self.rooms = KeyedRecompute(os.path.join(out_dir, "table"), "entity_id",
                                    lambda changes: live.long_cleanings_of(changes, limit_hours), "room_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.rooms(batch.filter(c("entity") == "room"), batch_id)
        (batch.agg(F.max("changed_at").alias("latest")).write.mode("overwrite")
         .parquet(os.path.join(self.clock, f"batch_id={batch_id}")))

    def read(self, spark: SparkSession) -> DataFrame:
        latest = spark.read.parquet(self.clock).agg(F.max("latest").alias("latest"))
        return (self.rooms.read(spark).join(F.broadcast(latest), c("due_at") <= c("latest")).drop("latest"))


def start_overdue_cleaning_alerts(spark: SparkSession, source_dir: str, out_dir: str,
                                  max_files_per_trigger: int | None = None, limit_hours: int = 24) -> CleaningAlerts:
    job = CleaningAlerts(out_dir, limit_hours)
    run_until_caught_up(table_stream(spark, source_dir, "change_feed", max_files_per_trigger), job, _paths(out_dir)[1])
    return job


def overdue_cleaning_alerts(spark: SparkSession, source) -> DataFrame:
    """One alert per room left in cleaning too long, raised as room updates stream in."""
    out = run_dir(spark, "overdue_cleaning_alerts")
    return start_overdue_cleaning_alerts(spark, tables(spark, source).folder, out).read(spark)


def start_services_outside_stays(spark: SparkSession, source_dir: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> KeyedRecompute:
    """Match two streams, usages and reservations, by reservation; either side may come first."""
    sides = {"usage": "services_used", "stay": "reservations"}
    streams = [table_stream(spark, source_dir, name, max_files_per_trigger) for name in sides.values()]
    kinds = [s.schema.simpleString() for s in streams]

    def derive(rows: DataFrame) -> DataFrame:
        usages, stays = (rows.filter(c(side).isNotNull()).select(f"{side}.*") for side in sides)
        return live.services_outside_stays_of(usages, stays)

    packed = []
    for at, stream in enumerate(streams):
        row = F.struct(*stream.columns)
        packed.append(stream.select("reservation_id", *[
            (row if i == at else F.lit(None).cast(kinds[i])).alias(side) for i, side in enumerate(sides)]))
    job = KeyedRecompute(os.path.join(out_dir, "table"), "reservation_id", derive, "reservation_id")
    run_until_caught_up(packed[0].unionByName(packed[1]), job, _paths(out_dir)[1])
    return job


def services_outside_stays(spark: SparkSession, source) -> DataFrame:
    """Services charged to a guest who wasn't in the house that day, found as both tables stream in."""
    out = run_dir(spark, "services_outside_stays")
    return start_services_outside_stays(spark, tables(spark, source).folder, out).read(spark)


def start_hourly_takings(spark: SparkSession, source_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> KeyedRecompute:
    """Takings by hour; a late payment corrects the hour it belongs to."""
    t = tables(spark, source_dir)
    job = KeyedRecompute(os.path.join(out_dir, "table"), "hour", lambda rows: live.hourly_takings_of(rows, t), "hour")
    stream = live.with_hour(table_stream(spark, source_dir, "payments", max_files_per_trigger))
    run_until_caught_up(stream, job, _paths(out_dir)[1])
    return job


def hourly_takings(spark: SparkSession, source) -> DataFrame:
    """Revenue per hour and room type, kept while payments stream in."""
    out = run_dir(spark, "hourly_takings")
    return start_hourly_takings(spark, tables(spark, source).folder, out).read(spark)


# --------------------------------------------------------------------------- append-only jobs

def start_ingest_change_feed(spark: SparkSession, source_dir: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Land the change log: well-formed changes by change date, malformed ones in a quarantine."""
    table, checkpoint = _paths(out_dir)
    quarantine = os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Two sinks read the checked batch: it is computed once and kept for this call.
        checked = CH.checked_changes(batch).persist()
        try:
            append_new(checked.filter(c("reason").isNull()).drop("reason"), batch_id, table, "change_id",
                       "changed_at")
            append_new(checked.filter(c("reason").isNotNull()), batch_id, quarantine, "change_id", "changed_at",
                       by_month=True)
        finally:
            checked.unpersist()

    run_until_caught_up(table_stream(spark, source_dir, "change_feed", max_files_per_trigger), handle, checkpoint)


def ingest_change_feed(spark: SparkSession, source) -> DataFrame:
    """The landed change log: one row per well-formed change_id with its lateness."""
    out = run_dir(spark, "ingest_change_feed")
    start_ingest_change_feed(spark, tables(spark, source).folder, out)
    return read_appended(spark, _paths(out)[0])


def start_payment_audit_log(spark: SparkSession, source_dir: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> None:
    table, checkpoint = _paths(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(CH.payment_audit_log_of(batch), batch_id, table, "record_id", "changed_at", by_month=True)

    run_until_caught_up(table_stream(spark, source_dir, "payments", max_files_per_trigger), handle, checkpoint)


def payment_audit_log(spark: SparkSession, source) -> DataFrame:
    """Insert audit row per payment, appended as payments stream in."""
    out = run_dir(spark, "payment_audit_log")
    start_payment_audit_log(spark, tables(spark, source).folder, out)
    return read_appended(spark, _paths(out)[0])


def start_service_usage_alerts(spark: SparkSession, source_dir: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    table, checkpoint = _paths(out_dir)
    services = tables(spark, source_dir).services

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(CH.service_usage_alerts_of(batch, services), batch_id, table, "usage_id", "used_date",
                   by_month=True)

    run_until_caught_up(table_stream(spark, source_dir, "services_used", max_files_per_trigger), handle, checkpoint)


def service_usage_alerts(spark: SparkSession, source) -> DataFrame:
    """Alerts for high-value service usages, raised as usages stream in."""
    out = run_dir(spark, "service_usage_alerts")
    start_service_usage_alerts(spark, tables(spark, source).folder, out)
    return read_appended(spark, _paths(out)[0])


def start_urgent_maintenance_alerts(spark: SparkSession, source_dir: str, out_dir: str,
                                    max_files_per_trigger: int | None = None) -> None:
    table, checkpoint = _paths(out_dir)
    rooms = tables(spark, source_dir).rooms

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(CH.urgent_maintenance_alerts_of(batch, rooms), batch_id, table, "request_id", "created_at",
                   by_month=True)

    stream = table_stream(spark, source_dir, "maintenance_requests", max_files_per_trigger)
    run_until_caught_up(stream, handle, checkpoint)


def urgent_maintenance_alerts(spark: SparkSession, source) -> DataFrame:
    """Alerts for Critical and High maintenance requests, raised as requests stream in."""
    out = run_dir(spark, "urgent_maintenance_alerts")
    start_urgent_maintenance_alerts(spark, tables(spark, source).folder, out)
    return read_appended(spark, _paths(out)[0])


# --------------------------------------------------------------------------- tier refresh

def start_tier_refresh_on_payment(spark: SparkSession, source_dir: str, out_dir: str,
                                  max_files_per_trigger: int | None = None) -> KeyedRecompute:
    """Refresh the tier of every customer with a completed positive payment, as payments stream in."""
    customers = tables(spark, source_dir).customers
    computed = R.tier_from_spending(c("total_spending"))

    def derive(payments: DataFrame) -> DataFrame:
        payers = payments.filter((c("status") == "Completed") & (c("amount") > 0)).select("customer_id")
        return (customers.join(payers, "customer_id", "left_semi")
                .select("customer_id", c("membership_tier").alias("stored_tier"), computed.alias("computed_tier"),
                        (~computed.eqNullSafe(c("membership_tier"))).alias("changed")))

    job = KeyedRecompute(os.path.join(out_dir, "table"), "customer_id", derive, "customer_id")
    run_until_caught_up(table_stream(spark, source_dir, "payments", max_files_per_trigger), job, _paths(out_dir)[1])
    return job
