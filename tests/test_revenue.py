"""Revenue analytics compared with their SQL statements."""

from __future__ import annotations

import pytest

from innsight.plans import revenue as rv
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (rv.monthly_revenue_summary, rv.MONTHLY_REVENUE_SUMMARY_SQL, False),
    (rv.revenue_by_method_monthly, rv.REVENUE_BY_METHOD_MONTHLY_SQL, False),
    (rv.service_rankings, rv.SERVICE_RANKINGS_SQL, False),
    (rv.top_spenders, rv.TOP_SPENDERS_SQL, False),
    (rv.service_monthly_trend, rv.SERVICE_MONTHLY_TREND_SQL, False),
    (rv.service_usage_report, rv.SERVICE_USAGE_REPORT_SQL, True),
    (rv.revpar_daily, rv.REVPAR_DAILY_SQL, False),
    (rv.adr_by_room_type, rv.ADR_BY_ROOM_TYPE_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[f.__name__ for f, _, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_revenue_matches_sql(spark, sf_dir, odd_dir, fn, sql, ordered, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(spark, folder), duck_for(folder), sql, ordered=ordered)
