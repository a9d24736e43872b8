"""Reports compared with their SQL statements over the delivered tables."""

from __future__ import annotations

import pytest

from innsight.plans import pace
from innsight.plans import reports as rp
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (rp.room_availability, rp.ROOM_AVAILABILITY_SQL),
    (rp.occupancy_statistics, rp.OCCUPANCY_STATISTICS_SQL),
    (rp.daily_revenue, rp.DAILY_REVENUE_SQL),
    (rp.outstanding_payments, rp.OUTSTANDING_PAYMENTS_SQL),
    (rp.outstanding_ageing, rp.OUTSTANDING_AGEING_SQL),
    (rp.payment_reminders, rp.PAYMENT_REMINDERS_SQL),
    (rp.customer_history, rp.CUSTOMER_HISTORY_SQL),
    (rp.customer_statistics, rp.CUSTOMER_STATISTICS_SQL),
    (rp.popular_services, rp.POPULAR_SERVICES_SQL),
    (rp.maintenance_dashboard, rp.MAINTENANCE_DASHBOARD_SQL),
    (rp.maintenance_cost_periods, rp.MAINTENANCE_COST_PERIODS_SQL),
    (rp.maintenance_cost_by_month, rp.MAINTENANCE_COST_BY_MONTH_SQL),
    (rp.maintenance_workload, rp.MAINTENANCE_WORKLOAD_SQL),
    (rp.available_staff_load, rp.AVAILABLE_STAFF_LOAD_SQL),
    (rp.request_resolution_times, rp.REQUEST_RESOLUTION_TIMES_SQL),
    (rp.maintenance_statistics, rp.MAINTENANCE_STATISTICS_SQL),
    (rp.employee_performance, rp.EMPLOYEE_PERFORMANCE_SQL),
    (rp.employee_attendance, rp.EMPLOYEE_ATTENDANCE_SQL),
    (rp.employee_ratings, rp.EMPLOYEE_RATINGS_SQL),
    (pace.booking_pace, pace.BOOKING_PACE_SQL),
    (rp.shift_hours_balance, rp.SHIFT_HOURS_BALANCE_SQL),
    (rp.upcoming_shift_roster, rp.UPCOMING_SHIFT_ROSTER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)
