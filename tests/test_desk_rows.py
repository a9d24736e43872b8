"""Order-dependent desk jobs on small built tables with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from innsight.plans import desk
from innsight.sources.schemas import TABLES

D = dt.date
TS = dt.datetime


def frame(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    schema, _ = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def base_tables(spark, requests, reservations):
    return {
        "room_types": frame(spark, "room_types", [{"type_id": 1, "type_name": "Std", "base_price": Decimal("100.00"),
                                                   "capacity": 2, "is_active": True}]),
        "rooms": frame(spark, "rooms", [
            {"room_id": 10, "room_number": "01-010", "type_id": 1, "floor": 1, "status": "Available", "is_active": True},
            {"room_id": 11, "room_number": "01-011", "type_id": 1, "floor": 1, "status": "Maintenance", "is_active": True},
            {"room_id": 12, "room_number": "01-012", "type_id": 1, "floor": 1, "status": "Available", "is_active": False},
            {"room_id": 13, "room_number": "01-013", "type_id": 1, "floor": 1, "status": None, "is_active": True},
        ]),
        "customers": frame(spark, "customers", [
            {"customer_id": 1, "first_name": "A", "last_name": "B", "email": "a@example.test", "membership_tier": "Gold"},
            {"customer_id": 2, "first_name": "C", "last_name": "D", "email": "c@example.test", "membership_tier": None},
        ]),
        "reservations": frame(spark, "reservations", reservations),
        "desk_requests": frame(spark, "desk_requests", requests),
    }


def book(rid, ts, cust, room, ci, co):
    return {"request_id": rid, "request_ts": ts, "kind": "book", "customer_id": cust, "room_id": room,
            "check_in_date": ci, "check_out_date": co}


def test_booking_edge_cases(spark):
    t0 = TS(2025, 7, 1, 9, 0)
    requests = [
        book(1, t0, 1, 10, D(2025, 8, 3), D(2025, 8, 5)),    # touches the held stay at its check-out: fine
        book(2, t0, 1, 10, D(2025, 8, 4), D(2025, 8, 6)),    # same time as 1, later id, overlaps 1: conflict
        book(3, t0, 2, 10, D(2025, 8, 1), D(2025, 8, 2)),    # overlaps the held stay
        book(4, t0, 1, 10, D(2025, 8, 9), D(2025, 8, 9)),    # no night
        book(5, t0, 9, 10, D(2025, 9, 1), D(2025, 9, 2)),    # unknown customer
        book(6, t0, 1, 11, D(2025, 9, 1), D(2025, 9, 2)),    # room in maintenance
        book(7, t0, 1, 12, D(2025, 9, 1), D(2025, 9, 2)),    # inactive room
        book(8, t0, 1, 99, D(2025, 9, 1), D(2025, 9, 2)),    # no such room
        book(9, t0, 1, 13, None, D(2025, 9, 2)),             # missing date
        book(10, t0, 2, 13, D(2025, 9, 1), D(2025, 9, 3)),   # null room status is not maintenance
        book(11, t0, 1, 10, D(2025, 8, 19), D(2025, 8, 22)), # spans an inverted held stay (check-out before check-in)
        book(12, t0, 1, 10, D(2025, 8, 10), D(2025, 8, 12)), # a cancelled stay does not hold the room
    ]
    reservations = [
        {"reservation_id": 100, "customer_id": 1, "room_id": 10, "check_in_date": D(2025, 7, 30),
         "check_out_date": D(2025, 8, 3), "status": " confirmed"},
        {"reservation_id": 101, "customer_id": 1, "room_id": 10, "check_in_date": D(2025, 8, 21),
         "check_out_date": D(2025, 8, 20), "status": "Pending"},
        {"reservation_id": 102, "customer_id": 1, "room_id": 10, "check_in_date": D(2025, 8, 10),
         "check_out_date": D(2025, 8, 12), "status": "Cancelled"},
    ]
    out = {r.request_id: r for r in desk.book_rooms(spark, base_tables(spark, requests, reservations)).collect()}
    assert out[1].accepted and out[1].nights == 2
    assert (out[1].room_charge, out[1].discount_amount, out[1].tax_amount, out[1].total_amount) == (
        Decimal("200.00"), Decimal("20.00"), Decimal("18.00"), Decimal("198.00"))
    assert out[2].reason == "conflict" and out[3].reason == "conflict"
    assert out[4].reason == "bad_dates" and out[9].reason == "bad_dates"
    assert out[5].reason == "unknown_customer"
    assert out[6].reason == "room_maintenance"
    assert out[7].reason == "unknown_room" and out[8].reason == "unknown_room"
    assert out[10].accepted and out[10].discount_amount == Decimal("0.00") and out[10].status == "Confirmed"
    assert out[11].reason == "conflict"
    assert out[12].accepted
    assert all(r.status == "Rejected" and r.total_amount is None for r in out.values() if not r.accepted)


def test_assignment_edge_cases(spark):
    t0 = TS(2025, 7, 1, 8, 0)
    emps = [
        {"employee_id": 1, "department_id": 4, "department_name": "Maintenance", "first_name": "E", "last_name": "One",
         "email": "e1@example.test", "hire_date": D(2020, 1, 1), "is_available": True, "is_active": True},
        {"employee_id": 2, "department_id": 4, "department_name": "Maintenance", "first_name": "E", "last_name": "Two",
         "email": "e2@example.test", "hire_date": D(2019, 1, 1), "is_available": True, "is_active": True},
        {"employee_id": 3, "department_id": 4, "department_name": "Maintenance", "first_name": "E", "last_name": "Off",
         "email": "e3@example.test", "hire_date": D(2018, 1, 1), "is_available": False, "is_active": True},
    ]
    existing = [{"request_id": 500, "room_id": 10, "title": "x", "assigned_to": 2, "status": "Open"}]

    def req(rid, minute, room, prio):
        return {"request_id": rid, "request_ts": t0 + dt.timedelta(minutes=minute), "kind": "open_maintenance",
                "room_id": room, "title": "t", "priority": prio}

    requests = [req(1, 0, 10, None), req(2, 1, 99, "High"), req(3, 2, 10, "Critical"), req(4, 3, 10, "Low"),
                req(5, 4, 10, "Medium")]
    tabs = base_tables(spark, requests, [])
    tabs["employees"] = frame(spark, "employees", emps)
    tabs["maintenance_requests"] = frame(spark, "maintenance_requests", existing)
    out = {r.request_id: r for r in desk.open_maintenance_requests(spark, tabs).collect()}
    # Employee 2 has one open task, so employee 1 (load 0) takes the first request.
    assert (out[1].priority, out[1].assigned_to) == ("Medium", 1)
    assert not out[2].accepted and out[2].assigned_to is None and out[2].priority is None
    # Loads are now 1 and 1; the earlier hire (2) wins the tie and, being Critical, leaves the pool.
    assert out[3].assigned_to == 2
    assert out[4].assigned_to == 1 and out[5].assigned_to == 1
    assert out[4].assigned_name == "E One"


def test_hot_room_matches_plain_greedy(spark):
    # Thousands of requests for one room, many for the same dates, with tied timestamps.
    t0 = TS(2025, 7, 1, 9, 0)
    requests = []
    for i in range(4000):
        start = D(2025, 8, 1) + dt.timedelta(days=(i * 7) % 45)
        nights = 1 + (i * 5) % 4
        requests.append(book(1000 + i, t0 + dt.timedelta(seconds=(i * 13) % 9), 1 + i % 2, 10, start,
                             start + dt.timedelta(days=nights)))
    tabs = base_tables(spark, requests, [])
    out = {r.request_id: r.accepted for r in desk.booking_detail(spark, tabs).collect()}
    taken, want = [], {}
    for r in sorted(requests, key=lambda r: (r["request_ts"], r["request_id"])):
        ok = all(not (r["check_in_date"] < b and a < r["check_out_date"]) for a, b in taken)
        want[r["request_id"]] = ok
        if ok:
            taken.append((r["check_in_date"], r["check_out_date"]))
    assert out == want and 1 < sum(want.values()) < len(want)


def test_shift_plan_covers_departments_without_recent_shifts(spark):
    staff = [(1, "Kitchen", True), (2, "Pool", True), (3, "Spa", True), (4, "Spa", False)]
    shifts = [(1, D(2025, 6, 27)), (2, D(2024, 8, 30)), (4, D(2025, 6, 20))]
    source = {
        "employees": frame(spark, "employees", [{"employee_id": i, "department_name": d, "is_active": a} for i, d, a in staff]),
        "employee_shifts": frame(spark, "employee_shifts", [
            {"shift_id": i, "employee_id": i, "shift_date": d, "start_time": "08:00", "end_time": "16:00"} for i, d in shifts]),
    }
    plan = desk.weekly_shift_plan(spark, source).collect()
    assert sorted(r.employee_id for r in plan if r.status == "Scheduled") == [1] * 5 + [2] * 5 + [3] * 5
    assert sorted(r.department_name for r in plan if r.status == "Uncovered") == ["Kitchen"] * 2 + ["Pool"] * 2 + ["Spa"] * 2
