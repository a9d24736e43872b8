"""Bills, prices, discounts and loyalty standing, for all reservations and customers at once.

The per-reservation functions of an OLTP system (price of one stay, bill of
one reservation, discount of one guest) become column expressions and
pre-aggregated joins over whole tables; looking up one reservation is then a
filter on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.operators.joins import catalogue
from innsight.operators.ordering import position_within
from innsight.plans.defaults import SNAPSHOT_AS_OF
from innsight.sources.tables import tables

c = F.col


def _service_charge_per_reservation(t) -> DataFrame:
    """Sum of all usages of each reservation, whatever their status."""
    return (t.once("services_used", within="reservation_id").groupBy("reservation_id")
            .agg(F.sum("total_price").alias("service_charge")))


def reservation_bills(spark: SparkSession, source) -> DataFrame:
    """Full bill of every reservation, with services recomputed from the usages."""
    t = tables(spark, source)
    cust = t.customers.select("customer_id", R.full_name(c("first_name"), c("last_name")).alias("guest_name"))
    rooms = t.rooms.select("room_id", "room_number")
    res = (t.once("reservations")
           .drop("service_charge")
           .join(_service_charge_per_reservation(t), "reservation_id", "left")
           .join(cust, "customer_id").join(rooms, "room_id"))
    return res.select(
        "reservation_id", "guest_name", "room_number", "check_in_date", "check_out_date", "room_charge",
        F.coalesce(c("service_charge"), F.lit(0)).cast("decimal(20,2)").alias("service_charge"),
        "tax_amount", "discount_amount", "total_amount", "paid_amount",
        (c("total_amount") - c("paid_amount")).alias("balance_due"),
        R.payment_status(c("paid_amount"), c("total_amount")).alias("payment_status"))


RESERVATION_BILLS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reservations),
     u AS (SELECT reservation_id, sum(total_price) AS sc FROM (SELECT DISTINCT * FROM services_used) GROUP BY 1)
SELECT r.reservation_id, c.first_name || ' ' || c.last_name AS guest_name, m.room_number,
       r.check_in_date, r.check_out_date, r.room_charge, coalesce(u.sc, 0) AS service_charge,
       r.tax_amount, r.discount_amount, r.total_amount, r.paid_amount,
       r.total_amount - r.paid_amount AS balance_due,
       CASE WHEN r.paid_amount >= r.total_amount THEN 'Paid' WHEN r.paid_amount > 0 THEN 'Partial'
            ELSE 'Unpaid' END AS payment_status
FROM r JOIN customers c ON c.customer_id = r.customer_id JOIN rooms m ON m.room_id = r.room_id
LEFT JOIN u ON u.reservation_id = r.reservation_id
"""


def invoice_lines(t) -> DataFrame:
    """Per reservation, its service lines as one text, in usage order, joined by carriage returns."""
    svc = catalogue(t.services.select("service_id", "service_name"))
    line = F.concat(c("service_name"), F.lit(" x"), F.coalesce(c("quantity").cast("string"), F.lit("")),
                    F.lit(" = $"), c("total_price").cast("string"))
    lines = (t.once("services_used", within="reservation_id").join(svc, "service_id")
             .groupBy("reservation_id")
             .agg(F.array_sort(F.collect_list(F.struct(c("usage_id"), line.alias("line")))).alias("ls")))
    return lines.select("reservation_id",
                        F.array_join(F.transform("ls", lambda x: x["line"]), "\r").alias("service_lines"))


def invoices(spark: SparkSession, source) -> DataFrame:
    """Printable invoice per reservation: guest, room, stay, service lines, totals and balance."""
    t = tables(spark, source)
    cust = t.customers.select("customer_id", R.full_name(c("first_name"), c("last_name")).alias("guest_name"))
    rooms = t.rooms.select("room_id", "room_number")
    res = (t.once("reservations").join(cust, "customer_id").join(rooms, "room_id")
           .join(invoice_lines(t), "reservation_id", "left"))
    return res.select(
        "reservation_id", "guest_name", "room_number", "check_in_date", "check_out_date",
        F.coalesce(c("service_lines"), F.lit("")).alias("service_lines"),
        "total_amount", "paid_amount", (c("total_amount") - c("paid_amount")).alias("balance"))


def render_invoice_text(inv: DataFrame) -> DataFrame:
    """One printable text per invoice (header, service lines, totals)."""
    cr = F.lit("\r")
    text = F.concat_ws(
        "\r",
        F.concat(F.lit("INVOICE #"), c("reservation_id").cast("string")),
        F.concat(F.lit("Guest: "), F.coalesce(c("guest_name"), F.lit(""))),
        F.concat(F.lit("Room: "), F.coalesce(c("room_number"), F.lit(""))),
        F.concat(F.lit("Stay: "), c("check_in_date").cast("string"), F.lit(" - "),
                 c("check_out_date").cast("string")),
        F.when(c("service_lines") != "", F.concat(F.lit("Services:"), cr, c("service_lines"))),
        F.concat(F.lit("Total: $"), F.coalesce(c("total_amount").cast("string"), F.lit(""))),
        F.concat(F.lit("Paid: $"), F.coalesce(c("paid_amount").cast("string"), F.lit(""))),
        F.concat(F.lit("Balance: $"), F.coalesce(c("balance").cast("string"), F.lit(""))))
    return inv.select("reservation_id", text.alias("invoice_text"))


INVOICES_SQL = """
WITH r AS (SELECT DISTINCT * FROM reservations),
     l AS (SELECT u.reservation_id,
             string_agg(s.service_name || ' x' || coalesce(CAST(u.quantity AS VARCHAR), '') || ' = $'
                        || CAST(u.total_price AS VARCHAR), chr(13) ORDER BY u.usage_id) AS service_lines
           FROM (SELECT DISTINCT * FROM services_used) u JOIN services s ON s.service_id = u.service_id
           GROUP BY 1)
SELECT r.reservation_id, c.first_name || ' ' || c.last_name AS guest_name, m.room_number,
       r.check_in_date, r.check_out_date, coalesce(l.service_lines, '') AS service_lines,
       r.total_amount, r.paid_amount, r.total_amount - r.paid_amount AS balance
FROM r JOIN customers c ON c.customer_id = r.customer_id JOIN rooms m ON m.room_id = r.room_id
LEFT JOIN l ON l.reservation_id = r.reservation_id
"""


def customer_bookings_overview(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Each customer's bookings, upcoming first, with balance and payment status."""
    t = tables(spark, source)
    res = (t.once("reservations")
           .withColumn("is_upcoming", c("check_in_date") >= TF.date_lit(TF.as_date(as_of))))
    ranked = position_within(
        res.select("customer_id", "reservation_id", "is_upcoming", "check_in_date", "status",
                   "total_amount", "paid_amount"),
        ["customer_id"], [c("is_upcoming").desc(), c("check_in_date").asc(), c("reservation_id").asc()])
    return ranked.select(
        "customer_id", "reservation_id", "position", "is_upcoming", "check_in_date", "status",
        (c("total_amount") - c("paid_amount")).alias("balance_due"),
        R.payment_status(c("paid_amount"), c("total_amount")).alias("payment_status"))


CUSTOMER_BOOKINGS_OVERVIEW_SQL = """
WITH r AS (SELECT DISTINCT * FROM reservations)
SELECT customer_id, reservation_id,
  CAST(row_number() OVER (PARTITION BY customer_id
       ORDER BY (check_in_date >= DATE '{d}') DESC, check_in_date, reservation_id) AS INT) AS position,
  check_in_date >= DATE '{d}' AS is_upcoming, check_in_date, status,
  total_amount - paid_amount AS balance_due,
  CASE WHEN paid_amount >= total_amount THEN 'Paid' WHEN paid_amount > 0 THEN 'Partial' ELSE 'Unpaid' END AS payment_status
FROM r
""".format(d=SNAPSHOT_AS_OF[:10])


# --------------------------------------------------------------------------- stay prices

def _priced_stays(t) -> DataFrame:
    """Reservations with the base price of their room type (null when room or type is unknown)."""
    types = catalogue(t.room_types.select("type_id", "base_price"))
    rooms = t.rooms.select("room_id", "type_id").join(types, "type_id")
    return (t.once("reservations").select("reservation_id", "room_id", "check_in_date", "check_out_date")
            .join(rooms.select("room_id", "base_price"), "room_id", "left"))


def stay_price_by_night(spark: SparkSession, source) -> DataFrame:
    """Seasonal, weekend-aware price of every stay, rounded per night.

    The nights are summed with a higher-order ``aggregate`` over the stay's
    date sequence inside each row, so no rows are exploded or shuffled.
    """
    t = tables(spark, source)
    stays = _priced_stays(t)
    nights = F.greatest(F.datediff("check_out_date", "check_in_date"), F.lit(0))
    dates = F.when(nights > 0, F.sequence(c("check_in_date"), F.date_sub(c("check_out_date"), 1)))
    total = F.aggregate(
        F.coalesce(dates, F.array().cast("array<date>")),
        R.dec(0, 12, 2),
        lambda acc, d: (acc + R.night_rate(c("base_price"), d)).cast("decimal(12,2)"))
    return stays.select(
        "reservation_id", "room_id", nights.cast("int").alias("nights"),
        F.when(c("base_price").isNull(), R.dec(0, 12, 2)).otherwise(total).alias("stay_price"))


_NIGHTS_CTE = """
WITH r AS (SELECT DISTINCT * FROM reservations),
     p AS (SELECT r.reservation_id, r.room_id, r.check_in_date, r.check_out_date, t.base_price
           FROM r LEFT JOIN rooms m ON m.room_id = r.room_id LEFT JOIN room_types t ON t.type_id = m.type_id),
     n AS (SELECT p.*, CAST(d AS DATE) AS night FROM p,
           unnest(range(CAST(p.check_in_date AS TIMESTAMP), CAST(p.check_out_date AS TIMESTAMP), INTERVAL 1 DAY)) AS x(d)),
     f AS (SELECT n.*,
             CAST(CASE WHEN month(night) IN (6, 7, 8, 12) THEN 1.20 WHEN month(night) IN (1, 2, 11) THEN 0.90
                  ELSE 1.00 END AS DECIMAL(3,2)) AS season,
             CAST(CASE WHEN isodow(night) IN (5, 6) THEN 1.15 ELSE 1.00 END AS DECIMAL(3,2)) AS weekend
           FROM n)
"""

STAY_PRICE_BY_NIGHT_SQL = _NIGHTS_CTE + """
SELECT p.reservation_id, p.room_id, CAST(greatest(date_diff('day', p.check_in_date, p.check_out_date), 0) AS INT) AS nights,
       CASE WHEN p.base_price IS NULL THEN 0
            ELSE coalesce((SELECT sum(CAST(f.base_price * f.season * f.weekend AS DECIMAL(10,2)))
                           FROM f WHERE f.reservation_id = p.reservation_id), 0) END AS stay_price
FROM p
"""


def nightly_invoice_lines(spark: SparkSession, source) -> DataFrame:
    """One priced line per night of every reservation with a known room and type."""
    t = tables(spark, source)
    stays = _priced_stays(t).filter(c("base_price").isNotNull()
                                    & (c("check_out_date") > c("check_in_date")))
    nights = stays.select("reservation_id", "base_price",
                          F.explode(F.sequence(c("check_in_date"), F.date_sub(c("check_out_date"), 1)))
                          .alias("night"))
    return nights.select(
        "reservation_id", "night", "base_price",
        R.season_factor(c("night")).alias("season"), R.weekend_factor(c("night")).alias("weekend"),
        R.night_rate(c("base_price"), c("night")).alias("rate"))


NIGHTLY_INVOICE_LINES_SQL = _NIGHTS_CTE + """
SELECT reservation_id, night, base_price, season, weekend,
       CAST(base_price * season * weekend AS DECIMAL(10,2)) AS rate
FROM f WHERE base_price IS NOT NULL
"""


# --------------------------------------------------------------------------- discounts and loyalty

def tier_discount_rate(spark: SparkSession, source) -> DataFrame:
    """Discount percent per reservation from the guest's stored tier and the room charge."""
    t = tables(spark, source)
    cust = t.customers.select("customer_id", c("membership_tier").alias("tier"))
    return (t.once("reservations").join(cust, "customer_id", "left")
            .select("reservation_id", "customer_id", "tier", "room_charge",
                    R.tier_discount_rate(c("tier"), c("room_charge")).alias("discount_rate")))


TIER_DISCOUNT_RATE_SQL = """
SELECT r.reservation_id, r.customer_id, c.membership_tier AS tier, r.room_charge,
  CAST(CASE c.membership_tier WHEN 'Platinum' THEN 15 WHEN 'Gold' THEN 10 WHEN 'Silver' THEN 5 ELSE 0 END
       + CASE WHEN r.room_charge >= 1000 THEN 2 ELSE 0 END AS DECIMAL(5,2)) AS discount_rate
FROM (SELECT DISTINCT * FROM reservations) r LEFT JOIN customers c ON c.customer_id = r.customer_id
"""


def customer_discount_rate(spark: SparkSession, source) -> DataFrame:
    """Personal discount percent per reservation from tier, points and bill size, capped at 25."""
    t = tables(spark, source)
    cust = t.customers.select("customer_id", "membership_tier", "loyalty_points",
                              F.lit(True).alias("_known"))
    rate = R.customer_discount_rate(c("membership_tier"), c("loyalty_points"), c("total_amount"))
    return (t.once("reservations").join(cust, "customer_id", "left")
            .select("reservation_id", "customer_id",
                    F.when(c("_known").isNull(), R.dec(0, 5, 2)).otherwise(rate).alias("discount_rate")))


CUSTOMER_DISCOUNT_RATE_SQL = """
SELECT r.reservation_id, r.customer_id,
  CAST(CASE WHEN c.customer_id IS NULL THEN 0 ELSE least(25,
     CASE c.membership_tier WHEN 'Platinum' THEN 15 WHEN 'Gold' THEN 10 WHEN 'Silver' THEN 5 ELSE 0 END
     + CASE WHEN coalesce(c.loyalty_points, 0) >= 5000 THEN 5 ELSE trunc(coalesce(c.loyalty_points, 0) / 1000) END
     + CASE WHEN r.total_amount >= 1000 THEN 2 ELSE 0 END) END AS DECIMAL(5,2)) AS discount_rate
FROM (SELECT DISTINCT * FROM reservations) r LEFT JOIN customers c ON c.customer_id = r.customer_id
"""


def loyalty_points_for_payments(spark: SparkSession, source) -> DataFrame:
    """Points each completed payment earns: per ten spent, tier multiplier, large-payment bonus."""
    t = tables(spark, source)
    pay = t.once("payments", (c("status") == "Completed") & (c("amount") > 0))
    cust = t.customers.select("customer_id", c("membership_tier").alias("tier"))
    return (pay.join(cust, "customer_id", "left")
            .select("payment_id", "customer_id", "amount", "tier",
                    R.loyalty_points(c("amount"), c("tier")).alias("points")))


LOYALTY_POINTS_FOR_PAYMENTS_SQL = """
SELECT p.payment_id, p.customer_id, p.amount, c.membership_tier AS tier,
  CAST(floor(floor(p.amount / 10) * CASE c.membership_tier WHEN 'Platinum' THEN 2.0 WHEN 'Gold' THEN 1.5
        WHEN 'Silver' THEN 1.25 ELSE 1.0 END)
       + CASE WHEN p.amount >= 1000 THEN 100 WHEN p.amount >= 500 THEN 50 ELSE 0 END AS INT) AS points
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN customers c ON c.customer_id = p.customer_id
WHERE p.status = 'Completed' AND p.amount > 0
"""

_TIER_SQL = """CASE WHEN coalesce({s}, 0) >= 50000 THEN 'Platinum' WHEN coalesce({s}, 0) >= 20000 THEN 'Gold'
  WHEN coalesce({s}, 0) >= 5000 THEN 'Silver' ELSE 'Bronze' END"""
_RANK_SQL = """CASE {t} WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Platinum' THEN 3 ELSE 0 END"""


def customer_tier_from_spending(spark: SparkSession, source) -> DataFrame:
    """Each customer's tier as implied by total spending, against the stored tier."""
    t = tables(spark, source)
    computed = R.tier_from_spending(c("total_spending"))
    return t.customers.select(
        "customer_id", "total_spending", "membership_tier", computed.alias("computed_tier"),
        (~computed.eqNullSafe(c("membership_tier"))).alias("stale"))


CUSTOMER_TIER_FROM_SPENDING_SQL = """
SELECT customer_id, total_spending, membership_tier, {tier} AS computed_tier,
       ({tier}) IS DISTINCT FROM membership_tier AS stale
FROM customers
""".format(tier=_TIER_SQL.format(s="total_spending"))


def spend_to_next_tier(spark: SparkSession, source) -> DataFrame:
    """How much more each customer must spend to reach the next loyalty tier."""
    t = tables(spark, source)
    spend = F.coalesce(c("total_spending"), R.dec(0, 15, 2))
    cur = R.tier_from_spending(spend)
    nxt = R.next_tier(cur)
    return t.customers.select(
        "customer_id", cur.alias("current_tier"), nxt.alias("next_tier"),
        (R.tier_threshold(nxt) - spend).cast("decimal(16,2)").alias("amount_needed"))


SPEND_TO_NEXT_TIER_SQL = """
WITH x AS (SELECT customer_id, coalesce(total_spending, 0) AS s, {tier} AS current_tier FROM customers)
SELECT customer_id, current_tier,
  CASE current_tier WHEN 'Bronze' THEN 'Silver' WHEN 'Silver' THEN 'Gold' WHEN 'Gold' THEN 'Platinum' END AS next_tier,
  CASE current_tier WHEN 'Bronze' THEN 5000 - s WHEN 'Silver' THEN 20000 - s WHEN 'Gold' THEN 50000 - s END AS amount_needed
FROM x
""".format(tier=_TIER_SQL.format(s="total_spending"))


def loyalty_tier_upgrades(spark: SparkSession, source) -> DataFrame:
    """Active customers whose spending earns a higher tier; never a downgrade; one-time bonus."""
    t = tables(spark, source)
    new = R.tier_from_spending(c("total_spending"))
    cust = (t.customers.filter(c("is_active"))
            .withColumn("new_tier", new)
            .filter(R.tier_rank(c("new_tier")) > R.tier_rank(c("membership_tier"))))
    bonus = R.upgrade_bonus(c("new_tier"))
    return cust.select("customer_id", c("membership_tier").alias("old_tier"), "new_tier",
                       bonus.alias("bonus_points"),
                       (F.coalesce(c("loyalty_points"), F.lit(0)) + bonus).alias("new_points"))


def apply_tier_upgrades(customers: DataFrame, upgrades: DataFrame) -> DataFrame:
    """New customers snapshot with the upgraded tiers and points applied."""
    u = upgrades.select("customer_id", c("new_tier").alias("_tier"), c("new_points").alias("_points"))
    return (customers.join(u, "customer_id", "left")
            .withColumn("membership_tier", F.coalesce(c("_tier"), c("membership_tier")))
            .withColumn("loyalty_points", F.coalesce(c("_points"), c("loyalty_points")))
            .select(*customers.columns))


LOYALTY_TIER_UPGRADES_SQL = """
WITH x AS (SELECT *, {tier} AS new_tier FROM customers WHERE is_active)
SELECT customer_id, membership_tier AS old_tier, new_tier,
  CASE new_tier WHEN 'Platinum' THEN 2000 WHEN 'Gold' THEN 1000 WHEN 'Silver' THEN 500 ELSE 0 END AS bonus_points,
  coalesce(loyalty_points, 0)
   + CASE new_tier WHEN 'Platinum' THEN 2000 WHEN 'Gold' THEN 1000 WHEN 'Silver' THEN 500 ELSE 0 END AS new_points
FROM x WHERE {rn} > {ro}
""".format(tier=_TIER_SQL.format(s="total_spending"), rn=_RANK_SQL.format(t="new_tier"),
           ro=_RANK_SQL.format(t="membership_tier"))


def tier_refresh_on_payment(spark: SparkSession, source) -> DataFrame:
    """Tier from current spending for every customer with a completed positive payment (may downgrade)."""
    t = tables(spark, source)
    payers = t.raw("payments").filter((c("status") == "Completed") & (c("amount") > 0)).select("customer_id")
    computed = R.tier_from_spending(c("total_spending"))
    return (t.customers.join(payers, "customer_id", "left_semi")
            .select("customer_id", c("membership_tier").alias("stored_tier"),
                    computed.alias("computed_tier"),
                    (~computed.eqNullSafe(c("membership_tier"))).alias("changed")))


TIER_REFRESH_ON_PAYMENT_SQL = """
SELECT customer_id, membership_tier AS stored_tier, {tier} AS computed_tier,
       ({tier}) IS DISTINCT FROM membership_tier AS changed
FROM customers c
WHERE EXISTS (SELECT 1 FROM payments p WHERE p.customer_id = c.customer_id AND p.status = 'Completed' AND p.amount > 0)
""".format(tier=_TIER_SQL.format(s="total_spending"))


def paid_amount_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Reservations whose stored paid amount disagrees with the payment ledger."""
    t = tables(spark, source)
    ledger = (t.once("payments").groupBy("reservation_id")
              .agg(F.coalesce(F.sum(F.when(c("status").isin("Completed", "Partial"), c("amount"))),
                              F.lit(0)).cast("decimal(20,2)").alias("ledger_paid")))
    res = t.once("reservations").select("reservation_id", c("paid_amount").alias("stored"),
                                        F.lit(True).alias("_known"))
    both = res.join(ledger, "reservation_id", "full_outer")
    stored = F.when(c("_known"), F.coalesce(c("stored"), R.dec(0)))
    ledger_paid = F.coalesce(c("ledger_paid"), R.dec(0, 20, 2))
    out = both.select("reservation_id", stored.alias("stored_paid"), ledger_paid.alias("ledger_paid"))
    return (out.filter(c("stored_paid").isNull() | (c("stored_paid") != c("ledger_paid")))
            .withColumn("difference", c("ledger_paid") - c("stored_paid")))


PAID_AMOUNT_RECONCILIATION_SQL = """
WITH l AS (SELECT reservation_id,
             coalesce(sum(amount) FILTER (WHERE status IN ('Completed', 'Partial')), 0) AS ledger_paid
           FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
     r AS (SELECT DISTINCT reservation_id, coalesce(paid_amount, 0) AS stored_paid FROM reservations)
SELECT coalesce(r.reservation_id, l.reservation_id) AS reservation_id, r.stored_paid,
       coalesce(l.ledger_paid, 0) AS ledger_paid, coalesce(l.ledger_paid, 0) - r.stored_paid AS difference
FROM r FULL OUTER JOIN l ON l.reservation_id = r.reservation_id
WHERE r.reservation_id IS NULL OR coalesce(l.ledger_paid, 0) <> r.stored_paid
"""


def invoice_texts(spark: SparkSession, source) -> DataFrame:
    """Printable invoice text of every reservation (header, service lines, totals)."""
    return render_invoice_text(invoices(spark, source))


def apply_tier_refresh(spark: SparkSession, source, customers: DataFrame | None = None) -> DataFrame:
    """New customers snapshot with the tier computed from spending for every paying customer."""
    t = tables(spark, source)
    cust = customers if customers is not None else t.customers
    refresh = tier_refresh_on_payment(spark, t).select("customer_id", c("computed_tier").alias("_tier"))
    return (cust.join(refresh, "customer_id", "left")
            .withColumn("membership_tier", F.coalesce(c("_tier"), c("membership_tier")))
            .select(*cust.columns))


INVOICE_TEXTS_SQL = """
WITH i AS (""" + INVOICES_SQL + """)
SELECT reservation_id, concat_ws(chr(13),
  'INVOICE #' || CAST(reservation_id AS VARCHAR),
  'Guest: ' || coalesce(guest_name, ''),
  'Room: ' || coalesce(room_number, ''),
  'Stay: ' || CAST(check_in_date AS VARCHAR) || ' - ' || CAST(check_out_date AS VARCHAR),
  CASE WHEN service_lines <> '' THEN 'Services:' || chr(13) || service_lines END,
  'Total: $' || coalesce(CAST(total_amount AS VARCHAR), ''),
  'Paid: $' || coalesce(CAST(paid_amount AS VARCHAR), ''),
  'Balance: $' || coalesce(CAST(balance AS VARCHAR), '')) AS invoice_text
FROM i
"""
