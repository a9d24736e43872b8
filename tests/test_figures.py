"""Figures of periods and months, matched cards and planned stays, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from innsight.plans import figures, long_stays, matching
from tests.compare import assert_same_rows, sql_rows
from tests.conftest import duck_for


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def test_guests_within_a_few_percent(spark, folder):
    _, want = sql_rows(duck_for(folder), figures.CATEGORY_GUESTS_SQL)
    got = {(r.category_name, r.first_month, r.last_month): r.guests for r in figures.category_guests(spark, folder).collect()}
    assert len(got) == len(want)
    assert max(abs(got[a, b, e] / n - 1) for a, b, e, n in want) < 0.05


def test_new_months_leave_stored_summaries(spark, odd_dir, tmp_path):
    at = str(tmp_path / "summaries")
    full = figures.tables(spark, odd_dir)
    usages = full.raw("services_used")
    figures.store_month_summaries(spark, full.replacing(services_used=usages.filter("used_date < '2025-01-01'")), at)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "summaries").glob("month=*/*.parquet")}
    # Old usages are gone by now; their summaries are all that is left of them.
    figures.store_month_summaries(spark, full.replacing(services_used=usages.filter("used_date >= '2025-01-01'")), at)
    assert before and all(p.stat().st_mtime_ns == t for p, t in before.items())
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(figures.guests_over_months(spark.read.parquet(at))) == rows(figures.category_guests(spark, odd_dir))


def test_cards_match_sql(spark, folder):
    assert_same_rows(matching.match_registration_cards(spark, folder), duck_for(folder), matching.MATCH_REGISTRATION_CARDS_SQL)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_an_address_has_one_rest_per_pair_of_letters(spark):
    """Made-up addresses: long ones, a short one, and one whose rests partly agree."""
    emails = ["abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnop", "é@b.test", "aabbccddeeffgghh"]
    rests = {}
    for r in matching.address_rests(spark.createDataFrame([(e,) for e in emails], "email string")).collect():
        rests.setdefault(r.email, []).append(r.rest)
    texts = {e: {"".join(x for i, x in enumerate(e[:16].ljust(16, "\0")) if i not in (a, b)) for b in range(16) for a in range(b)}
             for e in emails}
    assert {e: len(found) for e, found in rests.items()} == {e: len(t) for e, t in texts.items()}
    assert len(texts[emails[0]]) == 120 and set(rests[emails[0]]) == set(rests[emails[1]])


def test_addresses_are_not_broadcast(spark, folder):
    """Spark takes their hundreds of keys for a small table."""
    plan = matching.match_registration_cards(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def fewest_moves(nights, usable):
    """Legs of the best plan, night by night; None if a night has no room."""
    legs = {room: 1 for room in usable[nights[0]]}
    for night in nights[1:]:
        least = min(legs.values(), default=None)
        legs = {room: min(legs.get(room, 99), least + 1) for room in usable[night]} if legs else {}
    return min(legs.values(), default=None)


def test_long_stays_against_every_night(spark, folder):
    t = figures.tables(spark, folder)
    rooms = {r.room_id for r in t.rooms.collect() if r.is_active and r.status not in (None, "Maintenance")}
    busy = {}
    for r in t.once("reservations").collect():
        if (r.status or "").strip().lower() in ("pending", "confirmed", "checkedin"):
            busy.setdefault(r.room_id, []).append((r.check_in_date, r.check_out_date))
    got = {r.request_id: r for r in long_stays.split_long_stays(spark, folder).collect()}
    asked = [r for r in t.long_stay_requests.collect() if r.check_out_date and r.check_out_date > r.check_in_date]
    assert len(got) == len(asked) > 0
    for r in asked:
        nights = [r.check_in_date + dt.timedelta(n) for n in range((r.check_out_date - r.check_in_date).days)]
        usable = {n: {m for m in r.room_ids or [] if m in rooms and not any(a <= n < b for a, b in busy.get(m, []))}
                  for n in nights}
        plan = got[r.request_id]
        assert plan.legs == fewest_moves(nights, usable)
        if plan.legs:
            legs = list(zip(plan.plan_dates, plan.plan_rooms))
            assert len(legs) == plan.legs and all(max(x for x in legs if x[0] <= n)[1] in usable[n] for n in nights)
