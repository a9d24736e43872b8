"""Change-log jobs compared with their SQL statements."""

from __future__ import annotations

from decimal import Decimal

import pytest

from innsight.plans import changes as ch
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (ch.room_status_history, ch.ROOM_STATUS_HISTORY_SQL),
    (ch.recent_room_status_changes, ch.RECENT_ROOM_STATUS_CHANGES_SQL),
    (ch.room_turnaround, ch.ROOM_TURNAROUND_SQL),
    (ch.room_status_drift, ch.ROOM_STATUS_DRIFT_SQL),
    (ch.room_status_from_reservation_changes, ch.ROOM_STATUS_FROM_RESERVATION_CHANGES_SQL),
    (ch.reservation_audit_log, ch.RESERVATION_AUDIT_LOG_SQL),
    (ch.recent_audit_preview, ch.RECENT_AUDIT_PREVIEW_SQL),
    (ch.apply_reservation_changes, ch.APPLY_RESERVATION_CHANGES_SQL),
    (ch.ingest_change_feed, ch.INGEST_CHANGE_FEED_SQL),
    (ch.payment_audit_log, ch.PAYMENT_AUDIT_LOG_SQL),
    (ch.service_usage_alerts, ch.SERVICE_USAGE_ALERTS_SQL),
    (ch.urgent_maintenance_alerts, ch.URGENT_MAINTENANCE_ALERTS_SQL),
    (ch.employee_availability_events, ch.EMPLOYEE_AVAILABILITY_EVENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_changes_match_sql(spark, sf_dir, odd_dir, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def test_payment_corrections(spark):
    kind = "payment_id long, customer_id long, amount decimal(10,2)"
    before = spark.createDataFrame([(1, 7, Decimal("5.00")), (1, 7, Decimal("5.00")), (2, 7, Decimal("-1234.50")),
                                    (3, 8, Decimal("9.99"))], kind)
    after = spark.createDataFrame([(1, 7, Decimal("0.00")), (3, 8, Decimal("9.99")), (4, 8, Decimal("1.00"))], kind)
    assert sorted(tuple(r) for r in ch.payment_corrections(before, after).collect()) == [
        (1, "PAYMENTS", "UPDATE", "amount:5.00", "amount:0.00"),
        (2, "PAYMENTS", "DELETE", "amount:-1234.50,cust:7", None)]
