"""Streaming jobs equal their batch forms, however the input is cut, and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from innsight.plans import changes as ch
from innsight.plans import live
from innsight.streaming import jobs
from innsight.streaming.incremental import KeyedRecompute, append_new, read_appended
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

STREAM_VS_BATCH = [
    (jobs.apply_reservation_changes, ch.apply_reservation_changes),
    (jobs.reservation_audit_log, ch.reservation_audit_log),
    (jobs.room_status_history, ch.room_status_history),
    (jobs.ingest_change_feed, ch.ingest_change_feed),
    (jobs.payment_audit_log, ch.payment_audit_log),
    (jobs.service_usage_alerts, ch.service_usage_alerts),
    (jobs.urgent_maintenance_alerts, ch.urgent_maintenance_alerts),
    (jobs.overdue_cleaning_alerts, live.overdue_cleanings),
    (jobs.services_outside_stays, live.services_outside_stays),
    (jobs.hourly_takings, live.hourly_takings),
]


def _same(a, b):
    ra, rb = sorted(spark_rows(a), key=repr), sorted(spark_rows(b), key=repr)
    assert a.columns == b.columns
    assert ra == rb


@pytest.mark.parametrize("stream_fn,batch_fn", STREAM_VS_BATCH, ids=[f.__name__ for f, _ in STREAM_VS_BATCH])
def test_stream_equals_batch(spark, odd_dir, stream_fn, batch_fn):
    _same(stream_fn(spark, odd_dir), batch_fn(spark, odd_dir))


def _split_feed(src_dir: str, dst: str, parts: int, seed: int, name: str = "change_feed") -> list[str]:
    """Cut a table into files in a shuffled order (late and repeated deliveries included)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = random.Random(seed).sample(range(table.num_rows), table.num_rows)
    files = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.take(order[i::parts]), path)
        files.append(path)
    return files


@pytest.mark.parametrize("start,batch_fn,key", [
    (jobs.start_apply_reservation_changes, ch.apply_reservation_changes, "reservation_id"),
    (jobs.start_reservation_audit_log, ch.reservation_audit_log, "change_id"),
    (jobs.start_room_status_history, ch.room_status_history, "change_id"),
    (jobs.start_overdue_cleaning_alerts, live.overdue_cleanings, "change_id"),
])
def test_cut_and_restart_do_not_change_the_result(spark, odd_dir, start, batch_fn, key):
    work = tempfile.mkdtemp(prefix="stream-")
    staging, landing, out = (os.path.join(work, x) for x in ("staging", "landing", "out"))
    for d in (staging, os.path.join(landing, "change_feed")):
        os.makedirs(d)
    files = _split_feed(odd_dir, staging, 6, seed=7)
    # First run sees half of the files, one file per micro-batch; then the rest arrive.
    for f in files[:3]:
        os.rename(f, os.path.join(landing, "change_feed", os.path.basename(f)))
    start(spark, landing, out, max_files_per_trigger=1)
    for f in files[3:]:
        os.rename(f, os.path.join(landing, "change_feed", os.path.basename(f)))
    job = start(spark, landing, out, max_files_per_trigger=2)
    job = start(spark, landing, out)  # a restart with nothing new adds nothing
    got = job.read(spark)
    if "deleted" in got.columns:
        got = got.filter("NOT deleted").drop("deleted")
    want = batch_fn(spark, odd_dir)
    assert got.count() == got.select(key).distinct().count()
    _same(got, want)


def test_tier_refresh_stream_equals_batch(spark, odd_dir):
    from innsight.plans import billing
    out = tempfile.mkdtemp(prefix="tiers-")
    got = jobs.start_tier_refresh_on_payment(spark, odd_dir, out).read(spark)
    _same(got, billing.tier_refresh_on_payment(spark, odd_dir))


@pytest.mark.parametrize("start,batch_fn,name,key", [
    (jobs.start_ingest_change_feed, ch.ingest_change_feed, "change_feed", "change_id"),
    (jobs.start_payment_audit_log, ch.payment_audit_log, "payments", "record_id"),
])
def test_append_jobs_survive_cuts_and_restarts(spark, odd_dir, start, batch_fn, name, key):
    work = tempfile.mkdtemp(prefix="append-")
    staging, landing, out = (os.path.join(work, x) for x in ("staging", "landing", "out"))
    for d in (staging, os.path.join(landing, name)):
        os.makedirs(d)
    files = _split_feed(odd_dir, staging, 5, seed=11, name=name)
    for f in files[:2]:
        os.rename(f, os.path.join(landing, name, os.path.basename(f)))
    start(spark, landing, out, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(landing, name, os.path.basename(f)))
    start(spark, landing, out, max_files_per_trigger=1)
    start(spark, landing, out)
    got = read_appended(spark, os.path.join(out, "table"))
    assert got.count() == got.select(key).distinct().count()
    _same(got, batch_fn(spark, odd_dir))


def test_append_without_rows_leaves_an_empty_table(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="append-"), "table")
    rows = spark.createDataFrame([(3, "2025-01-02 10:00:00"), (1, "2025-01-02 09:00:00"), (2, "2025-01-02 11:00:00")],
                                 "id long, at string").withColumn("at", F.to_timestamp("at"))
    append_new(rows.limit(0), 0, out, "id", "at")
    assert read_appended(spark, out).columns == ["id", "at"] and read_appended(spark, out).count() == 0
    append_new(rows, 1, out, "id", "at")
    files = [f for folder, _, names in os.walk(out) for f in (os.path.join(folder, n) for n in names if n.endswith(".parquet"))]
    assert [[r.id for r in spark.read.parquet(f).collect()] for f in files if spark.read.parquet(f).count()] == [[1, 2, 3]]
    assert read_appended(spark, out).count() == 3


@pytest.mark.parametrize("fn,sql", [
    (live.overdue_cleanings, live.OVERDUE_CLEANING_ALERTS_SQL),
    (live.services_outside_stays, live.SERVICES_OUTSIDE_STAYS_SQL),
    (live.hourly_takings, live.HOURLY_TAKINGS_SQL),
], ids=["cleanings", "services", "takings"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_live_figures_match_sql(spark, sf_dir, odd_dir, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def test_two_streams_in_any_order(spark, odd_dir):
    """Half of the usages come before any reservation, the other half after all of them."""
    work = tempfile.mkdtemp(prefix="two-streams-")
    landing, out, staging = (os.path.join(work, x) for x in ("landing", "out", "staging"))
    for name in ("services_used", "reservations"):
        os.makedirs(os.path.join(landing, name))
        os.makedirs(os.path.join(staging, name))
    usages = _split_feed(odd_dir, os.path.join(staging, "services_used"), 2, 3, "services_used")
    stays = _split_feed(odd_dir, os.path.join(staging, "reservations"), 2, 4, "reservations")
    for arrived in ([usages[0]], stays, [usages[1]], []):
        for f in arrived:
            os.rename(f, f.replace(staging, landing))
        job = jobs.start_services_outside_stays(spark, landing, out)
    _same(job.read(spark), live.services_outside_stays(spark, odd_dir))


def test_a_batch_reads_and_writes_only_its_keys(spark):
    seen = []

    def totals(rows):
        seen.append(sorted(r.k for r in rows.collect()))
        return rows.groupBy("k").agg(F.sum("v").alias("total")).filter("total > 0")

    job = KeyedRecompute(tempfile.mkdtemp(prefix="keyed-"), "k", totals, "k", buckets=2)
    frame = lambda rows: spark.createDataFrame(rows, "k long, v long")
    job(frame([(k, k) for k in range(1, 9)]), 0)
    job(frame([(3, 10)]), 1)
    job(frame([(4, -4)]), 2)
    job(frame([(4, -4)]), 2)  # a replay
    job(frame([]), 3)
    assert seen == [list(range(1, 9)), [3, 3], [4, 4], [4, 4], []]
    assert spark.read.parquet(f"{job.out_dir}/result/batch_id=1").count() == 1
    assert {r.k: r.total for r in job.read(spark).collect()} == {1: 1, 2: 2, 3: 13, 5: 5, 6: 6, 7: 7, 8: 8}


def test_landed_rows_are_read_back_only_for_later_batches(spark):
    """Rows without a key are left out, repeated ones count each time."""
    read = []

    def totals(rows):
        read.append(any("/landed/" in f for f in rows.inputFiles()))
        return rows.groupBy("k").agg(F.sum("v").alias("total"))

    job = KeyedRecompute(tempfile.mkdtemp(prefix="keyed-"), "k", totals, "k", buckets=2)
    frame = lambda rows: spark.createDataFrame(rows, "k long, v long")
    job(frame([(1, 1), (1, 1), (2, 5), (None, 7)]), 0)
    assert {r.k: r.total for r in job.read(spark).collect()} == {1: 2, 2: 5}
    assert not any("/keys/" in f for f in job.read(spark).inputFiles())
    job(frame([(1, None), (1, 4), (None, 7)]), 1)
    assert {r.k: r.total for r in job.read(spark).collect()} == {1: 6, 2: 5}
    assert read == [False, True]
