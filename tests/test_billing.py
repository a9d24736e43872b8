"""Bills, prices, discounts and loyalty compared with their SQL statements."""

from __future__ import annotations

import pytest

from innsight.plans import billing as bl
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (bl.reservation_bills, bl.RESERVATION_BILLS_SQL),
    (bl.invoices, bl.INVOICES_SQL),
    (bl.customer_bookings_overview, bl.CUSTOMER_BOOKINGS_OVERVIEW_SQL),
    (bl.stay_price_by_night, bl.STAY_PRICE_BY_NIGHT_SQL),
    (bl.nightly_invoice_lines, bl.NIGHTLY_INVOICE_LINES_SQL),
    (bl.tier_discount_rate, bl.TIER_DISCOUNT_RATE_SQL),
    (bl.customer_discount_rate, bl.CUSTOMER_DISCOUNT_RATE_SQL),
    (bl.loyalty_points_for_payments, bl.LOYALTY_POINTS_FOR_PAYMENTS_SQL),
    (bl.customer_tier_from_spending, bl.CUSTOMER_TIER_FROM_SPENDING_SQL),
    (bl.spend_to_next_tier, bl.SPEND_TO_NEXT_TIER_SQL),
    (bl.loyalty_tier_upgrades, bl.LOYALTY_TIER_UPGRADES_SQL),
    (bl.tier_refresh_on_payment, bl.TIER_REFRESH_ON_PAYMENT_SQL),
    (bl.paid_amount_reconciliation, bl.PAID_AMOUNT_RECONCILIATION_SQL),
    (bl.invoice_texts, bl.INVOICE_TEXTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_billing_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def test_stay_price_equals_sum_of_nightly_lines(spark, sf_dir):
    from pyspark.sql import functions as F
    lines = bl.nightly_invoice_lines(spark, sf_dir).groupBy("reservation_id").agg(F.sum("rate").alias("s"))
    stays = bl.stay_price_by_night(spark, sf_dir).filter("nights > 0")
    bad = stays.join(lines, "reservation_id").filter(F.col("s") != F.col("stay_price"))
    assert bad.count() == 0
