"""Carry out the nightly jobs: write the tables that their decisions change.

``innsight.plans.desk`` and ``billing`` decide who is a no-show, which rooms to reserve or who is upgraded. The jobs
here store each decision and the new snapshots that follow from it as one run, and return the stored decision rows.
``night_audit`` does all of them on one chain of snapshots, so each step sees what the one before it changed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from innsight.functions import timefns as TF
from innsight.plans import billing, changes, daily, desk
from innsight.plans.defaults import BATCH_RUN_DATE, SNAPSHOT_AS_OF
from innsight.session import run_dir, work_dir
from innsight.sources.snapshots import publish_outcome
from innsight.sources.tables import Tables, tables


def after_no_shows(spark: SparkSession, t: Tables, no_shows: DataFrame, run_date) -> dict[str, DataFrame]:
    """Snapshots with the stays marked, refunds booked, points taken and rooms freed."""
    stays, refunds, customers, rooms = desk.no_show_effects(spark, t, run_date, outcome=no_shows)
    return {"reservations": stays, "customers": customers, "rooms": rooms,
            "payments": t.once("payments").unionByName(refunds, allowMissingColumns=True)}


def process_no_shows(spark: SparkSession, source, run_date=BATCH_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Mark past-due bookings as no-shows, refund what exceeds the penalty, and publish the changed tables."""
    t = tables(spark, source)
    return publish_outcome(
        desk.process_no_shows(spark, t, run_date),
        lambda found: after_no_shows(spark, t, found, run_date) | {"summary": desk.no_show_summary(found)},
        out_dir or run_dir(spark, "no-shows"))


def reserve_arrivals(spark: SparkSession, source, run_date=BATCH_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """List the day's arrivals and publish the rooms with theirs reserved."""
    t = tables(spark, source)
    return publish_outcome(desk.todays_check_ins(spark, t, run_date),
                           lambda _: {"rooms": desk.reserve_arrival_rooms(spark, t, run_date)},
                           out_dir or run_dir(spark, "arrivals"))


def upgrade_tiers(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Upgrade customers whose spending earns a higher tier and publish them with their bonus points."""
    t = tables(spark, source)
    return publish_outcome(billing.loyalty_tier_upgrades(spark, t),
                           lambda found: {"customers": billing.apply_tier_upgrades(t.customers, found)},
                           out_dir or run_dir(spark, "upgrades"))


def refresh_tiers(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Set the tier of every paying customer from current spending and publish the customers."""
    t = tables(spark, source)
    return publish_outcome(billing.tier_refresh_on_payment(spark, t),
                           lambda _: {"customers": billing.apply_tier_refresh(spark, t)},
                           out_dir or run_dir(spark, "tiers"))


def assign_open_requests(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Give open maintenance requests an assignee and publish the requests."""
    t = tables(spark, source)
    return publish_outcome(desk.auto_assign_open_requests(spark, t),
                           lambda found: {"maintenance_requests": desk.apply_assignments(t.maintenance_requests, found)},
                           out_dir or run_dir(spark, "assignments")).orderBy("priority_rank", "request_id")


def follow_reservation_changes(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Derive room statuses from reservation changes, and publish the stays with their actual times stamped."""
    t = tables(spark, source)
    return publish_outcome(
        changes.room_status_from_reservation_changes(spark, t),
        lambda _: {"reservations": changes.stamp_actual_times(t.once("reservations"), t.raw("change_feed"))},
        out_dir or run_dir(spark, "stay-times"))


def closing_snapshots(spark: SparkSession, source, run_date) -> dict[str, DataFrame]:
    """All tables that the close of a night changes, ``run_date`` being the day that begins.

    Stays get their actual times first, so a guest who did arrive is no no-show. Arrivals are reserved in the rooms
    that no-shows left. Upgrades with their bonus come before the refresh, which may also lower a tier.
    """
    t = tables(spark, source)
    work_dir(spark)
    stays = changes.stamp_actual_times(t.once("reservations"), t.raw("change_feed")).checkpoint()
    t = t.replacing(reservations=stays)
    no_shows = desk.process_no_shows(spark, t, run_date).checkpoint()
    new = {name: df.checkpoint() for name, df in after_no_shows(spark, t, no_shows, run_date).items()}
    t = t.replacing(**new)
    rooms = desk.reserve_arrival_rooms(spark, t, run_date)
    upgraded = billing.apply_tier_upgrades(t.customers, billing.loyalty_tier_upgrades(spark, t))
    customers = billing.apply_tier_refresh(spark, t, customers=upgraded)
    requests = desk.apply_assignments(t.maintenance_requests, desk.auto_assign_open_requests(spark, t))
    return new | {"rooms": rooms, "customers": customers, "maintenance_requests": requests}


def night_audit(spark: SparkSession, source, business_date=None, out_dir: str | None = None) -> DataFrame:
    """Close the night of ``business_date``: publish the changed tables together and return the figures of the close."""
    t = tables(spark, source)
    next_day = TF.as_date(business_date or SNAPSHOT_AS_OF) + _dt.timedelta(days=1)
    return publish_outcome(daily.night_audit(spark, t, business_date), lambda _: closing_snapshots(spark, t, next_day),
                           out_dir or run_dir(spark, "night-audit"))
