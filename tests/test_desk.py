"""Desk batch jobs: SQL statements where they exist, step-by-step simulations where the order matters."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from innsight.plans import desk
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

CASES = [
    (desk.register_customers, desk.REGISTER_CUSTOMERS_SQL),
    (desk.cancel_reservations, desk.CANCEL_RESERVATIONS_SQL),
    (desk.post_payments, desk.POST_PAYMENTS_SQL),
    (desk.add_services_to_stays, desk.ADD_SERVICES_TO_STAYS_SQL),
    (desk.complete_maintenance_requests, desk.COMPLETE_MAINTENANCE_REQUESTS_SQL),
    (desk.process_no_shows, desk.PROCESS_NO_SHOWS_SQL),
    (desk.todays_check_ins, desk.TODAYS_CHECK_INS_SQL),
    (desk.weekly_shift_plan, desk.WEEKLY_SHIFT_PLAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_desk_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def _cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def simulate_bookings(con):
    """Book requests one by one against the snapshot and the requests accepted so far."""
    reqs = con.execute("""SELECT DISTINCT request_id, request_ts, customer_id, room_id, check_in_date, check_out_date
                          FROM desk_requests WHERE kind = 'book' ORDER BY request_ts, request_id""").fetchall()
    tiers = dict(con.execute("SELECT customer_id, membership_tier FROM customers").fetchall())
    rooms = {r[0]: r[1:] for r in con.execute(
        "SELECT r.room_id, r.is_active, r.status, t.base_price FROM rooms r LEFT JOIN room_types t USING (type_id)"
    ).fetchall()}
    held = defaultdict(list)
    for _, room, ci, co in con.execute("""SELECT DISTINCT reservation_id, room_id, check_in_date, check_out_date
            FROM reservations WHERE lower(trim(status)) IN ('pending', 'confirmed', 'checkedin')""").fetchall():
        held[room].append((ci, co))
    taken = defaultdict(list)
    out = []
    pct = {"Platinum": 15, "Gold": 10, "Silver": 5}
    for rid, _, cust, room, ci, co in reqs:
        if ci is None or co is None or co <= ci:
            reason = "bad_dates"
        elif cust not in tiers:
            reason = "unknown_customer"
        elif room not in rooms or not rooms[room][0]:
            reason = "unknown_room"
        elif rooms[room][1] == "Maintenance":
            reason = "room_maintenance"
        elif any(h_in < co and h_out > ci for h_in, h_out in held[room] + taken[room]):
            reason = "conflict"
        else:
            reason = None
        if reason is None:
            taken[room].append((ci, co))
            nights = (co - ci).days
            charge = _cents(rooms[room][2] * nights)
            disc = _cents(charge * pct.get(tiers[cust], 0) / 100)
            tax = _cents((charge - disc) * Decimal("0.10"))
            out.append((rid, True, None, cust, room, ci, co, nights, float(charge), float(disc), float(tax),
                        float(charge - disc + tax), "Confirmed"))
        else:
            out.append((rid, False, reason, cust, room, ci, co, None, None, None, None, None, "Rejected"))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_book_rooms_equals_simulation(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    got = sorted(spark_rows(desk.book_rooms(spark, folder)), key=lambda r: r[0])
    want = sorted(simulate_bookings(duck_for(folder)), key=lambda r: r[0])
    assert got == want


def simulate_maintenance(con):
    """Assign requests one at a time to the currently least-loaded candidate."""
    reqs = con.execute("""SELECT DISTINCT q.request_id, q.request_ts, q.room_id, q.priority, r.room_id IS NOT NULL
                          FROM desk_requests q LEFT JOIN rooms r ON r.room_id = q.room_id
                          WHERE kind = 'open_maintenance' ORDER BY q.request_ts, q.request_id""").fetchall()
    staff = con.execute("""SELECT e.employee_id, e.hire_date, e.first_name || ' ' || e.last_name,
            (SELECT count(*) FROM maintenance_requests m WHERE m.assigned_to = e.employee_id
             AND m.status IN ('Open', 'InProgress'))
            FROM employees e WHERE department_name = 'Maintenance' AND is_active AND is_available""").fetchall()
    load = {e[0]: e[3] for e in staff}
    info = {e[0]: (e[1], e[2]) for e in staff}
    out = []
    for rid, _, room, prio, known in reqs:
        if not known:
            out.append((rid, room, False, None, None, None))
            continue
        prio = prio or "Medium"
        if not load:
            out.append((rid, room, True, prio, None, desk.UNASSIGNED_TEXT))
            continue
        emp = min(load, key=lambda e: (load[e], info[e][0], e))
        out.append((rid, room, True, prio, emp, info[emp][1]))
        if prio in ("Critical", "High"):
            del load[emp]
        else:
            load[emp] += 1
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_open_maintenance_equals_simulation(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    got = sorted(spark_rows(desk.open_maintenance_requests(spark, folder)), key=lambda r: r[0])
    assert got == sorted(simulate_maintenance(duck_for(folder)), key=lambda r: r[0])


def test_auto_assign_picks_only_candidates(spark, odd_dir):
    con = duck_for(odd_dir)
    cands = {r[0] for r in con.execute(
        "SELECT employee_id FROM employees WHERE department_name = 'Maintenance' AND is_available").fetchall()}
    open_ids = {r[0] for r in con.execute(
        "SELECT request_id FROM maintenance_requests WHERE status = 'Open' AND assigned_to IS NULL").fetchall()}
    rows = desk.auto_assign_open_requests(spark, odd_dir).collect()
    assert {r.request_id for r in rows} == open_ids and len(rows) == len(open_ids)
    assert all(r.assigned_to in cands for r in rows) if cands else all(r.assigned_to is None for r in rows)
    assert [r.priority_rank for r in rows] == sorted(r.priority_rank for r in rows)


def test_weekly_shift_plan_rotates(spark, sf_dir):
    plan = desk.weekly_shift_plan(spark, sf_dir).collect()
    per_emp = defaultdict(list)
    for r in plan:
        if r.status == "Scheduled":
            per_emp[r.employee_id].append(r)
    assert per_emp and all(len(v) == len({r.shift_date for r in v}) == 5 for v in per_emp.values())
    assert len({r.shift_date for r in plan}) == 7 and min(r.shift_date for r in plan).weekday() == 0


def test_payment_effects_balance(spark, sf_dir):
    from pyspark.sql import functions as F
    outcome = desk.payment_posting_detail(spark, sf_dir)
    pays, res, cust, audit = desk.payment_effects(spark, sf_dir, outcome)
    accepted = outcome.agg(F.sum("accepted_amount")).first()[0]
    assert pays.agg(F.sum("amount")).first()[0] == accepted
    assert audit.count() == pays.count()
    assert res.count() == desk.tables(spark, sf_dir).once("reservations").count()


def test_no_show_effects(spark, sf_dir):
    outcome = desk.process_no_shows(spark, sf_dir)
    res, refunds, cust, rooms = desk.no_show_effects(spark, sf_dir, outcome=outcome)
    ids = {r.reservation_id for r in outcome.select("reservation_id").collect()}
    marked = {r.reservation_id for r in res.filter("status = 'NoShow'").select("reservation_id").collect()}
    assert ids <= marked
    assert refunds.count() == outcome.filter("refund_amount < 0").count()
    assert refunds.filter("amount >= 0").count() == 0
    assert cust.filter("loyalty_points < 0").count() <= desk.tables(spark, sf_dir).customers.filter(
        "loyalty_points < 0").count()


def test_arrival_rooms_reserved(spark, sf_dir):
    arrivals = desk.todays_check_ins(spark, sf_dir)
    rooms = desk.reserve_arrival_rooms(spark, sf_dir)
    want = {r.room_id for r in arrivals.filter("room_status_before = 'Available'").collect()}
    got = {r.room_id for r in rooms.filter("status = 'Reserved'").collect()}
    assert want <= got
