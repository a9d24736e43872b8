"""Batch jobs for a day of front-desk requests and the nightly close.

What an OLTP system does one call at a time (book a room, post a payment,
register a guest) runs here as one set-based job per request kind over the
whole day's batch. Each job returns one outcome row per request (accepted or
rejected with a reason) and, separately, functions that turn the outcomes
into new snapshots of the affected tables.

Order inside a batch is (request_ts, request_id). Where an outcome depends on
earlier requests, the dependency is expressed set-wise where a closed form
exists: first-wins checks become one aggregate per key, balance clamping and
tier progression become running sums (``operators.ordering``). Two
dependencies are genuinely sequential and run as grouped pandas functions:
greedy acceptance of overlapping bookings (grouped per room, one row per pair
of dates) and least-loaded assignment of new maintenance requests (one shared staff pool).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.operators.grouped import assign_least_loaded, greedy_accept
from innsight.operators.intervals import date_bounds
from innsight.operators.joins import catalogue
from innsight.operators.ordering import position_within, running_within
from innsight.plans import changes as CH
from innsight.plans.defaults import BATCH_RUN_DATE, SNAPSHOT_AS_OF
from innsight.plans.rooms import conflicting_requests, holding_reservations
from innsight.sources.tables import tables

c = F.col
ORDER = ("request_ts", "request_id")
#: Assignee text when no maintenance employee can take a request (kept verbatim).
UNASSIGNED_TEXT = "Chưa phân công"


def _order() -> list[Column]:
    return [c("request_ts").asc(), c("request_id").asc()]


def _requests(t, kind: str) -> DataFrame:
    return t.once("desk_requests", c("kind") == kind)


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _first_per_key(df: DataFrame, key: str, eligible: Column, out: str) -> DataFrame:
    """Add ``out``: the request_id that comes first, in batch order, among eligible requests of each key.

    One aggregate per key (partial aggregation before the shuffle), so a key
    with many requests does not land in one task as a window would.
    """
    winners = (df.filter(eligible).groupBy(key)
               .agg(F.min(F.struct(*[c(x) for x in ORDER])).alias("_w"))
               .select(key, c("_w.request_id").alias(out)))
    return df.join(winners, key, "left")


def new_ids(rows: DataFrame, existing: DataFrame, key: str, out: str) -> DataFrame:
    """Give rows new keys after the largest existing one, in batch order."""
    top = existing.agg(F.max(key)).first()[0] or 0
    ranked = position_within(rows, [], _order(), "_pos")
    return ranked.withColumn(out, F.lit(top).cast("long") + c("_pos")).drop("_pos")


# --------------------------------------------------------------------------- registrations

def registration_detail(spark: SparkSession, source) -> DataFrame:
    """Customer registrations with normalised names and e-mails; duplicate addresses refused."""
    t = tables(spark, source)
    req = _requests(t, "register")
    fn, ln, em = F.trim(c("first_name")), F.trim(c("last_name")), F.lower(R.stripped(c("email")))
    missing = fn.isNull() | (fn == "") | ln.isNull() | (ln == "") | em.isNull() | (em == "")
    known = (t.customers.select(F.lower(R.stripped(c("email"))).alias("email")).filter(c("email").isNotNull())
             .distinct().withColumn("_exists", F.lit(True)))
    q = (req.select("request_id", "request_ts", fn.alias("first_name"), ln.alias("last_name"), em.alias("email"),
                    "phone", missing.alias("_missing"))
         .join(known, "email", "left"))
    q = _first_per_key(q, "email", ~c("_missing") & c("_exists").isNull(), "_winner")
    reason = _first_reason([("missing_field", c("_missing")),
                            ("duplicate_email", c("_exists") | (c("request_id") != c("_winner")))])
    ok = reason.isNull()
    return q.select(
        "request_id", ok.alias("accepted"), reason.alias("reason"), "first_name", "last_name", "email", "phone",
        F.when(ok, F.lit(100)).alias("loyalty_points"), F.when(ok, F.lit("Bronze")).alias("membership_tier"),
        F.when(ok, R.dec(0, 15, 2)).alias("total_spending"), "request_ts")


def register_customers(spark: SparkSession, source) -> DataFrame:
    """One outcome row per request (the columns of the report)."""
    return registration_detail(spark, source).drop("request_ts")


REGISTER_CUSTOMERS_SQL = """
WITH q AS (SELECT DISTINCT * FROM desk_requests WHERE kind = 'register'),
     n AS (SELECT request_id, request_ts, trim(first_name) AS fn, trim(last_name) AS ln,
             lower(trim(email, E' \\t\\n\\r')) AS em, phone FROM q),
     m AS (SELECT *, (fn IS NULL OR fn = '' OR ln IS NULL OR ln = '' OR em IS NULL OR em = '') AS missing,
             em IN (SELECT lower(trim(email, E' \\t\\n\\r')) FROM customers WHERE email IS NOT NULL) AS ex FROM n),
     w AS (SELECT request_id, row_number() OVER (PARTITION BY em ORDER BY request_ts, request_id) AS rn
           FROM m WHERE NOT missing AND NOT coalesce(ex, false)),
     r AS (SELECT m.*, CASE WHEN missing THEN 'missing_field' WHEN ex OR w.rn IS NULL OR w.rn > 1 THEN 'duplicate_email' END AS reason
           FROM m LEFT JOIN w ON w.request_id = m.request_id)
SELECT request_id, reason IS NULL AS accepted, reason, fn AS first_name, ln AS last_name, em AS email, phone,
  CASE WHEN reason IS NULL THEN 100 END AS loyalty_points, CASE WHEN reason IS NULL THEN 'Bronze' END AS membership_tier,
  CASE WHEN reason IS NULL THEN CAST(0 AS DECIMAL(15,2)) END AS total_spending
FROM r
"""


def new_customers(spark: SparkSession, source, outcome: DataFrame | None = None) -> DataFrame:
    """Accepted registrations as customer rows under new ids."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else registration_detail(spark, source)
    acc = outcome.filter(c("accepted"))
    rows = new_ids(acc, t.customers, "customer_id", "customer_id")
    filled = {"created_at": c("request_ts"), "updated_at": c("request_ts"), "is_active": F.lit(True)}
    cols = []
    for f in t.customers.schema:
        if f.name in filled:
            value = filled[f.name]
        elif f.name in rows.columns:
            value = c(f.name)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


# --------------------------------------------------------------------------- bookings

def booking_detail(spark: SparkSession, source) -> DataFrame:
    """Accept or reject the day's booking requests and price the accepted stays."""
    t = tables(spark, source)
    req = _requests(t, "book").select("request_id", "request_ts", "customer_id", "room_id", "check_in_date",
                                      "check_out_date", "num_guests")
    good_dates = c("check_in_date").isNotNull() & c("check_out_date").isNotNull() & (
        c("check_out_date") > c("check_in_date"))
    valid = req.filter(good_dates)
    lo, hi = date_bounds(valid, "check_in_date", "check_out_date")
    clash = (conflicting_requests(valid, holding_reservations(t, lo, hi)) if lo is not None
             else valid.select("request_id").filter(F.lit(False))).withColumn("_clash", F.lit(True))
    cust = t.customers.select("customer_id", "membership_tier", F.lit(True).alias("_cust"))
    types = catalogue(t.room_types.select("type_id", "base_price"))
    rooms = (t.rooms.select("room_id", "is_active", c("status").alias("_room_status"), "type_id")
             .join(types, "type_id", "left").withColumn("_room", F.lit(True)))
    q = (req.join(cust, "customer_id", "left").join(rooms, "room_id", "left").join(clash, "request_id", "left"))
    pre = _first_reason([
        ("bad_dates", ~good_dates),
        ("unknown_customer", c("_cust").isNull()),
        ("unknown_room", c("_room").isNull() | ~F.coalesce(c("is_active"), F.lit(False))),
        ("room_maintenance", c("_room_status") == "Maintenance"),
        ("conflict", c("_clash").isNotNull()),
    ])
    q = q.withColumn("_pre", pre)
    # Bookings that passed every check against the snapshot still compete with each other for their
    # room, in batch order. Of requests for the same room and dates only the earliest can win: what
    # stops it stops the others too. So a room's group has at most one row per pair of dates.
    stay = ["room_id", "check_in_date", "check_out_date"]
    earliest = (q.filter(c("_pre").isNull()).groupBy(*stay).agg(F.min(F.struct(*ORDER)).alias("_first"))
                .select(*stay, "_first.*"))
    greedy = earliest.groupBy("room_id").applyInPandas(greedy_accept, "request_id long, ok boolean")
    q = q.join(greedy, "request_id", "left")
    reason = F.coalesce(c("_pre"), F.when(~F.coalesce(c("ok"), F.lit(False)), F.lit("conflict")))
    ok = reason.isNull()
    nights = F.datediff("check_out_date", "check_in_date")
    room_charge = R.money(c("base_price") * nights)
    discount = R.money(room_charge * R.tier_discount_pct(c("membership_tier")) / 100)
    tax = R.tax_on(room_charge - discount)
    total = R.money(room_charge - discount + tax)
    return q.select(
        "request_id", ok.alias("accepted"), reason.alias("reason"), "customer_id", "room_id", "check_in_date",
        "check_out_date", F.when(ok, nights).cast("int").alias("nights"),
        F.when(ok, room_charge).alias("room_charge"), F.when(ok, discount).alias("discount_amount"),
        F.when(ok, tax).alias("tax_amount"), F.when(ok, total).alias("total_amount"),
        F.when(ok, F.lit("Confirmed")).otherwise(F.lit("Rejected")).alias("status"), "request_ts")


def book_rooms(spark: SparkSession, source) -> DataFrame:
    """One outcome row per request (the columns of the report)."""
    return booking_detail(spark, source).drop("request_ts")


def new_bookings(spark: SparkSession, source, outcome: DataFrame | None = None,
                 created_by: int | None = None) -> DataFrame:
    """Accepted bookings as reservation rows (Confirmed) under new ids."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else booking_detail(spark, source)
    acc = new_ids(outcome.filter(c("accepted")), t.raw("reservations"), "reservation_id", "reservation_id")
    values = {"num_guests": None, "service_charge": R.dec(0), "paid_amount": R.dec(0),
              "created_at": c("request_ts"), "updated_at": c("request_ts"),
              "created_by": F.lit(created_by).cast("long")}
    req_guests = t.once("desk_requests", c("kind") == "book").select("request_id", c("num_guests").alias("_g"))
    acc = acc.join(req_guests, "request_id", "left").withColumn("num_guests", c("_g"))
    cols = []
    for f in t.raw("reservations").schema:
        if f.name in acc.columns:
            cols.append(c(f.name).cast(f.dataType).alias(f.name))
        elif f.name in values and values[f.name] is not None:
            cols.append(values[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return acc.select(*cols)


def rooms_reserved_for_today(rooms: DataFrame, arrivals: DataFrame, run_date=BATCH_RUN_DATE) -> DataFrame:
    """New rooms snapshot: Available rooms with an arrival on ``run_date`` become Reserved."""
    hit = (arrivals.filter(c("check_in_date") == TF.date_lit(run_date)).select("room_id").distinct()
           .withColumn("_hit", F.lit(True)))
    return (rooms.join(hit, "room_id", "left")
            .withColumn("status", F.when(c("_hit") & (c("status") == "Available"), F.lit("Reserved"))
                        .otherwise(c("status")))
            .select(*rooms.columns))


# --------------------------------------------------------------------------- cancellations

def cancellation_detail(spark: SparkSession, source, run_date=BATCH_RUN_DATE) -> DataFrame:
    """Cancellation requests with a refund that shrinks as check-in approaches."""
    t = tables(spark, source)
    req = _requests(t, "cancel").select("request_id", "request_ts", "reservation_id", c("reason").alias("cancel_reason"))
    res = t.once("reservations").select("reservation_id", "status", "check_in_date", "paid_amount", "room_id",
                                        F.lit(True).alias("_known"))
    q = req.join(res, "reservation_id", "left")
    blocked = F.coalesce(R.status_in(c("status"), "Cancelled", "CheckedOut", "CheckedIn"), F.lit(False))
    q = _first_per_key(q, "reservation_id", c("_known").isNotNull() & ~blocked, "_winner")
    reason = _first_reason([("unknown_reservation", c("_known").isNull()),
                            ("not_cancellable", blocked | (c("request_id") != c("_winner")))])
    ok = reason.isNull()
    days = F.datediff(c("check_in_date"), TF.date_lit(run_date))
    pct = R.refund_pct(days)
    refund = R.money(F.coalesce(c("paid_amount"), R.dec(0)) * pct)
    return q.select("request_id", "reservation_id", ok.alias("accepted"), reason.alias("reason"),
                    F.when(ok, days).alias("days_before"), F.when(ok, pct).alias("refund_pct"),
                    F.when(ok, refund).alias("refund_amount"), "request_ts", "cancel_reason", "room_id")


def cancel_reservations(spark: SparkSession, source) -> DataFrame:
    """One outcome row per request (the columns of the report)."""
    return cancellation_detail(spark, source).drop("request_ts", "cancel_reason", "room_id")


CANCEL_RESERVATIONS_SQL = """
WITH q AS (SELECT DISTINCT request_id, request_ts, reservation_id FROM desk_requests WHERE kind = 'cancel'),
     r AS (SELECT DISTINCT reservation_id, status, check_in_date, paid_amount FROM reservations),
     j AS (SELECT q.*, r.reservation_id IS NOT NULL AS known, r.check_in_date, r.paid_amount,
             coalesce(lower(trim(r.status)) IN ('cancelled', 'checkedout', 'checkedin'), false) AS blocked
           FROM q LEFT JOIN r ON r.reservation_id = q.reservation_id),
     w AS (SELECT request_id, row_number() OVER (PARTITION BY reservation_id ORDER BY request_ts, request_id) AS rn
           FROM j WHERE known AND NOT blocked),
     o AS (SELECT j.*, CASE WHEN NOT known THEN 'unknown_reservation' WHEN blocked OR w.rn > 1 THEN 'not_cancellable' END AS reason,
             date_diff('day', DATE '{d}', j.check_in_date) AS days FROM j LEFT JOIN w ON w.request_id = j.request_id),
     p AS (SELECT o.*, CAST(CASE WHEN days >= 8 THEN 1.00 WHEN days >= 3 THEN 0.75 WHEN days >= 1 THEN 0.50
             WHEN days >= 0 THEN 0.25 ELSE 0.00 END AS DECIMAL(3,2)) AS pct FROM o)
SELECT request_id, reservation_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN CAST(days AS INT) END AS days_before, CASE WHEN reason IS NULL THEN pct END AS refund_pct,
  CASE WHEN reason IS NULL THEN CAST(coalesce(paid_amount, 0) * pct AS DECIMAL(10,2)) END AS refund_amount
FROM p
""".format(d=BATCH_RUN_DATE)


def cancellation_effects(spark: SparkSession, source, outcome: DataFrame | None = None,
                         reservations: DataFrame | None = None, rooms: DataFrame | None = None):
    """(reservations snapshot, refund payment rows, rooms snapshot) after the accepted cancellations."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else cancellation_detail(spark, source)
    acc = outcome.filter(c("accepted"))
    res = reservations if reservations is not None else t.once("reservations")
    done = acc.select("reservation_id", c("cancel_reason").alias("_why"), c("request_ts").alias("_at"),
                      F.lit(True).alias("_cancel"))
    new_res = (res.join(done, "reservation_id", "left")
               .withColumn("status", F.when(c("_cancel"), F.lit("Cancelled")).otherwise(c("status")))
               .withColumn("cancellation_reason", F.when(c("_cancel"), c("_why")).otherwise(c("cancellation_reason")))
               .withColumn("cancelled_at", F.when(c("_cancel"), c("_at")).otherwise(c("cancelled_at")))
               .withColumn("updated_at", F.when(c("_cancel"), c("_at")).otherwise(c("updated_at")))
               .select(*res.columns))
    cust = res.select("reservation_id", "customer_id")
    refunds = (new_ids(acc.filter(c("refund_amount") > 0), t.raw("payments"), "payment_id", "payment_id")
               .join(cust, "reservation_id", "left")
               .select("payment_id", "reservation_id", "customer_id", (-c("refund_amount")).alias("amount"),
                       F.lit("Refund").alias("payment_method"), c("request_ts").alias("payment_date"),
                       F.lit("Completed").alias("status")))
    freed = acc.select("room_id").distinct().withColumn("_free", F.lit(True))
    rooms = rooms if rooms is not None else t.rooms
    new_rooms = (rooms.join(freed, "room_id", "left")
                 .withColumn("status", F.when(c("_free") & (c("status") == "Reserved"), F.lit("Available"))
                             .otherwise(c("status")))
                 .select(*rooms.columns))
    return new_res, refunds, new_rooms


# --------------------------------------------------------------------------- payments

def payment_posting_detail(spark: SparkSession, source) -> DataFrame:
    """Post a batch of payment requests: clamp to balances, award points, progress tiers."""
    t = tables(spark, source)
    req = _requests(t, "pay").select("request_id", "request_ts", "reservation_id", "amount", "payment_method")
    res = t.once("reservations").select("reservation_id", "customer_id", "total_amount", "paid_amount",
                                        F.lit(True).alias("_known"))
    q = req.join(res, "reservation_id", "left")
    remaining = F.greatest(F.coalesce(c("total_amount"), R.dec(0)) - F.coalesce(c("paid_amount"), R.dec(0)), R.dec(0))
    pos = F.greatest(F.coalesce(c("amount"), R.dec(0)), R.dec(0))
    # Payments of one reservation in one day are few: a window per reservation suffices here.
    w = Window.partitionBy("reservation_id").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, 0)
    q = q.withColumn("_s", F.sum(pos).over(w)).withColumn("_rem", remaining).withColumn("_pos", pos)
    accepted = F.least(c("_s"), c("_rem")) - F.least(c("_s") - c("_pos"), c("_rem"))
    q = q.withColumn("accepted_amount",
                     F.when(c("_known").isNull(), R.dec(0)).otherwise(R.money(accepted)))
    # A customer (a corporate account, say) may pay for many stays: running
    # spend per customer uses the skew-safe running sum.
    q = running_within(q, ["customer_id"], _order(), {"_before": c("accepted_amount")}, inclusive=False)
    cust = t.customers.select("customer_id", "total_spending")
    q = q.join(cust, "customer_id", "left")
    spend_before = F.coalesce(c("total_spending"), R.dec(0, 15, 2)) + c("_before")
    rejected = c("accepted_amount") == 0
    tier = F.when(~rejected, R.tier_from_spending(spend_before))
    return q.select("request_id", "reservation_id", "customer_id", "accepted_amount", rejected.alias("rejected"),
                    tier.alias("tier_used"),
                    F.when(rejected, F.lit(0)).otherwise(R.posting_points(c("accepted_amount"), tier)).alias("points"),
                    "request_ts", "payment_method")


def post_payments(spark: SparkSession, source) -> DataFrame:
    """One outcome row per request (the columns of the report)."""
    return payment_posting_detail(spark, source).drop("request_ts", "payment_method")


POST_PAYMENTS_SQL = """
WITH q AS (SELECT DISTINCT request_id, request_ts, reservation_id, amount FROM desk_requests WHERE kind = 'pay'),
     r AS (SELECT DISTINCT reservation_id, customer_id, total_amount, paid_amount FROM reservations),
     j AS (SELECT q.*, r.customer_id, r.reservation_id IS NOT NULL AS known,
             greatest(coalesce(r.total_amount, 0) - coalesce(r.paid_amount, 0), 0) AS rem,
             greatest(coalesce(q.amount, 0), 0) AS pos
           FROM q LEFT JOIN r ON r.reservation_id = q.reservation_id),
     s AS (SELECT j.*, sum(pos) OVER (PARTITION BY reservation_id ORDER BY request_ts, request_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM j),
     a AS (SELECT s.*, CASE WHEN NOT known THEN 0 ELSE least(s, rem) - least(s - pos, rem) END AS acc FROM s),
     b AS (SELECT a.*, coalesce(c.total_spending, 0) + coalesce(sum(acc) OVER (PARTITION BY a.customer_id
             ORDER BY request_ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM a LEFT JOIN customers c ON c.customer_id = a.customer_id),
     t AS (SELECT b.*, CASE WHEN acc = 0 THEN NULL WHEN before >= 50000 THEN 'Platinum' WHEN before >= 20000 THEN 'Gold'
             WHEN before >= 5000 THEN 'Silver' ELSE 'Bronze' END AS tier FROM b)
SELECT request_id, reservation_id, customer_id, CAST(acc AS DECIMAL(10,2)) AS accepted_amount, acc = 0 AS rejected,
  tier AS tier_used,
  CASE WHEN acc = 0 THEN 0 ELSE CAST(floor(acc / 100) * 10 * CASE tier WHEN 'Platinum' THEN 2 WHEN 'Gold' THEN 1.5
       WHEN 'Silver' THEN 1.2 ELSE 1 END AS INT) END AS points
FROM t
"""


def payment_effects(spark: SparkSession, source, outcome: DataFrame | None = None,
                    reservations: DataFrame | None = None, customers: DataFrame | None = None):
    """(new payment rows, reservations snapshot, customers snapshot, audit rows) after posting."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else payment_posting_detail(spark, source)
    acc = outcome.filter(~c("rejected"))
    pays = (new_ids(acc, t.raw("payments"), "payment_id", "payment_id")
            .select("payment_id", "reservation_id", "customer_id", c("accepted_amount").alias("amount"),
                    "payment_method", c("request_ts").alias("payment_date"), F.lit("Completed").alias("status"),
                    F.lit(None).cast("long").alias("processed_by"), c("request_ts").alias("created_at")))
    per_res = acc.groupBy("reservation_id").agg(F.sum("accepted_amount").alias("_add"))
    res = reservations if reservations is not None else t.once("reservations")
    new_res = (res.join(per_res, "reservation_id", "left")
               .withColumn("paid_amount", F.when(c("_add").isNotNull(),
                                                 R.money(F.coalesce(c("paid_amount"), R.dec(0)) + c("_add")))
                           .otherwise(c("paid_amount")))
               .select(*res.columns))
    per_cust = acc.groupBy("customer_id").agg(F.sum("accepted_amount").alias("_spent"), F.sum("points").alias("_pts"))
    cust = customers if customers is not None else t.customers
    spent = (F.coalesce(c("total_spending"), R.dec(0, 15, 2)) + c("_spent")).cast("decimal(15,2)")
    new_cust = (cust.join(per_cust, "customer_id", "left")
                .withColumn("loyalty_points", F.when(c("_pts").isNotNull(),
                                                     F.coalesce(c("loyalty_points"), F.lit(0)) + c("_pts"))
                            .otherwise(c("loyalty_points")).cast("int"))
                .withColumn("membership_tier", F.when(c("_spent").isNotNull(), R.tier_from_spending(spent))
                            .otherwise(c("membership_tier")))
                .withColumn("total_spending", F.when(c("_spent").isNotNull(), spent).otherwise(c("total_spending")))
                .select(*cust.columns))
    audit = CH.payment_audit_log_of(pays)
    return pays, new_res, new_cust, audit


# --------------------------------------------------------------------------- service orders

def service_order_detail(spark: SparkSession, source) -> DataFrame:
    """Service orders posted to checked-in stays at the current catalogue price."""
    t = tables(spark, source)
    req = _requests(t, "add_service").select("request_id", "request_ts", "reservation_id", "service_id", "quantity")
    res = t.once("reservations").select("reservation_id", c("status").alias("_res_status"), F.lit(True).alias("_known"))
    svc = catalogue(t.services.select("service_id", "price", c("is_active").alias("_svc_active")))
    q = req.join(res, "reservation_id", "left").join(svc, "service_id", "left")
    qty = F.coalesce(c("quantity"), F.lit(1))
    reason = _first_reason([
        ("unknown_reservation", c("_known").isNull()),
        ("not_checked_in", ~F.coalesce(R.status_in(c("_res_status"), "CheckedIn"), F.lit(False))),
        ("unknown_service", c("price").isNull() | ~F.coalesce(c("_svc_active"), F.lit(False))),
        ("bad_quantity", qty <= 0),
    ])
    ok = reason.isNull()
    return q.select("request_id", "reservation_id", "service_id", ok.alias("accepted"), reason.alias("reason"),
                    qty.alias("quantity"), F.when(ok, c("price")).alias("unit_price"),
                    F.when(ok, R.money(c("price") * qty)).alias("total_price"), "request_ts")


def add_services_to_stays(spark: SparkSession, source) -> DataFrame:
    """One outcome row per request (the columns of the report)."""
    return service_order_detail(spark, source).drop("request_ts")


ADD_SERVICES_TO_STAYS_SQL = """
WITH q AS (SELECT DISTINCT request_id, reservation_id, service_id, quantity FROM desk_requests WHERE kind = 'add_service'),
     r AS (SELECT DISTINCT reservation_id, status FROM reservations),
     j AS (SELECT q.*, coalesce(q.quantity, 1) AS qty, r.reservation_id IS NOT NULL AS known, r.status,
             s.price, s.is_active FROM q LEFT JOIN r ON r.reservation_id = q.reservation_id
           LEFT JOIN services s ON s.service_id = q.service_id),
     o AS (SELECT j.*, CASE WHEN NOT known THEN 'unknown_reservation'
             WHEN NOT coalesce(lower(trim(status)) = 'checkedin', false) THEN 'not_checked_in'
             WHEN price IS NULL OR NOT coalesce(is_active, false) THEN 'unknown_service'
             WHEN qty <= 0 THEN 'bad_quantity' END AS reason FROM j)
SELECT request_id, reservation_id, service_id, reason IS NULL AS accepted, reason, qty AS quantity,
  CASE WHEN reason IS NULL THEN price END AS unit_price,
  CASE WHEN reason IS NULL THEN CAST(price * qty AS DECIMAL(10,2)) END AS total_price
FROM o
"""


def service_order_effects(spark: SparkSession, source, outcome: DataFrame | None = None,
                          reservations: DataFrame | None = None):
    """(new usage rows, reservations snapshot with service charge, tax and total recomputed)."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else service_order_detail(spark, source)
    acc = outcome.filter(c("accepted"))
    uses = (new_ids(acc, t.raw("services_used"), "usage_id", "usage_id")
            .select("usage_id", "reservation_id", "service_id", "quantity", "unit_price", "total_price",
                    c("request_ts").alias("used_date"), F.lit("Completed").alias("status"),
                    c("request_ts").alias("created_at")))
    add = acc.groupBy("reservation_id").agg(F.sum("total_price").alias("_add"))
    res = reservations if reservations is not None else t.once("reservations")
    z = R.dec(0)
    svc = R.money(F.coalesce(c("service_charge"), z) + c("_add"))
    net = F.coalesce(c("room_charge"), z) + svc - F.coalesce(c("discount_amount"), z)
    tax = R.tax_on(net)
    hit = c("_add").isNotNull()
    new_res = (res.join(add, "reservation_id", "left")
               .withColumn("tax_amount", F.when(hit, tax).otherwise(c("tax_amount")))
               .withColumn("total_amount", F.when(hit, R.money(net + tax)).otherwise(c("total_amount")))
               .withColumn("service_charge", F.when(hit, svc).otherwise(c("service_charge")))
               .select(*res.columns))
    return uses, new_res


# --------------------------------------------------------------------------- maintenance

def open_maintenance_requests(spark: SparkSession, source) -> DataFrame:
    """Open the day's maintenance requests, each assigned to the least-loaded available maintenance employee.

    Each assignment changes the loads the next request sees, and urgent
    requests take their assignee out of the pool, so the batch is one ordered
    sequence over one shared pool of staff: the day's requests (a few narrow
    columns) and the candidates meet in one grouped pandas function.
    """
    t = tables(spark, source)
    req = (_requests(t, "open_maintenance").select("request_id", "request_ts", "room_id", "priority")
           .join(t.rooms.select("room_id", F.lit(True).alias("known_room")), "room_id", "left")
           .withColumn("known_room", F.coalesce(c("known_room"), F.lit(False)))
           .withColumn("batch", F.lit(1)))
    load = (t.maintenance_requests.filter(c("status").isin("Open", "InProgress") & c("assigned_to").isNotNull())
            .groupBy(c("assigned_to").alias("employee_id")).agg(F.count(F.lit(1)).alias("load")))
    staff = (t.employees.filter((c("department_name") == "Maintenance") & c("is_active") & c("is_available"))
             .join(load, "employee_id", "left")
             .select("employee_id", "hire_date", R.full_name(c("first_name"), c("last_name")).alias("full_name"),
                     F.coalesce(c("load"), F.lit(0)).cast("long").alias("load"), F.lit(1).alias("batch")))
    schema = ("request_id long, room_id long, accepted boolean, priority string, assigned_to long, "
              "assigned_name string")
    text = UNASSIGNED_TEXT

    def assign(key, reqs, candidates):
        # Defined here so it travels to the executors by value, with the text it needs.
        return assign_least_loaded(reqs, candidates, text)

    return req.groupBy("batch").cogroup(staff.groupBy("batch")).applyInPandas(assign, schema)


def maintenance_opening_effects(spark: SparkSession, source, outcome: DataFrame | None = None,
                                rooms: DataFrame | None = None, employees: DataFrame | None = None):
    """(new request rows, rooms snapshot, employees snapshot) after opening the day's requests."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else open_maintenance_requests(spark, source)
    req = _requests(t, "open_maintenance").select("request_id", "request_ts", "title")
    acc = outcome.filter(c("accepted")).join(req, "request_id")
    new = (new_ids(acc, t.maintenance_requests, "request_id", "new_request_id")
           .select(c("new_request_id").alias("request_id"), "room_id", "assigned_to", "title", "priority",
                   F.lit("Open").alias("status"), c("request_ts").alias("created_at")))
    urgent = acc.filter(c("priority").isin("Critical", "High"))
    hit_rooms = urgent.select("room_id").distinct().withColumn("_hit", F.lit(True))
    rooms = rooms if rooms is not None else t.rooms
    new_rooms = (rooms.join(hit_rooms, "room_id", "left")
                 .withColumn("status", F.when(c("_hit") & (c("status") == "Available"), F.lit("Maintenance"))
                             .otherwise(c("status"))).select(*rooms.columns))
    busy = urgent.filter(c("assigned_to").isNotNull()).select(c("assigned_to").alias("employee_id")).distinct()
    emp = employees if employees is not None else t.employees
    new_emp = (emp.join(busy.withColumn("_busy", F.lit(True)), "employee_id", "left")
               .withColumn("is_available", F.when(c("_busy"), F.lit(False)).otherwise(c("is_available")))
               .select(*emp.columns))
    return new, new_rooms, new_emp


def completion_detail(spark: SparkSession, source) -> DataFrame:
    """Close maintenance requests on request, report the hours taken and free the room."""
    t = tables(spark, source)
    req = _requests(t, "complete_maintenance").select("request_id", "request_ts", "maintenance_request_id",
                                                      "actual_cost")
    mr = t.maintenance_requests.select(c("request_id").alias("maintenance_request_id"), c("status").alias("_mr_status"),
                                       "created_at", "room_id", "assigned_to", F.lit(True).alias("_known"))
    q = req.join(mr, "maintenance_request_id", "left")
    closed = F.coalesce(c("_mr_status").isin("Completed", "Cancelled"), F.lit(False))
    q = _first_per_key(q, "maintenance_request_id", c("_known").isNotNull() & ~closed, "_winner")
    reason = _first_reason([("unknown_request", c("_known").isNull()),
                            ("already_closed", closed | (c("request_id") != c("_winner")))])
    q = q.withColumn("reason", reason)
    acc = q.filter(c("reason").isNull())
    lo = acc.agg(F.min(F.to_date("request_ts")).alias("lo"), F.max(F.to_date("request_ts")).alias("hi")).first()
    stays = t.once("reservations", R.status_in(c("status"), "Confirmed", "CheckedIn")
                   & (c("check_out_date") >= F.lit(lo["lo"])) & (c("check_in_date") <= F.lit(lo["hi"])))
    occupied = (acc.select("request_id", "room_id", "request_ts")
                .join(stays.select("room_id", "check_in_date", "check_out_date"), "room_id")
                .filter((TF.midnight(c("check_in_date")) <= c("request_ts"))
                        & (c("request_ts") <= TF.midnight(c("check_out_date"))))
                .select("request_id").distinct().withColumn("_occ", F.lit(True)))
    rooms = t.rooms.select("room_id", c("status").alias("_room_status"))
    q = q.join(rooms, "room_id", "left").join(occupied, "request_id", "left")
    ok = c("reason").isNull()
    minutes = TF.minute_boundaries(c("created_at"), c("request_ts"))
    hours = (minutes.cast("decimal(20,0)") / 60).cast("decimal(10,2)")
    new_status = F.when(c("_room_status") == "Maintenance",
                        F.when(c("_occ"), F.lit("Occupied")).otherwise(F.lit("Available")))
    return q.select("request_id", "maintenance_request_id", ok.alias("accepted"), "reason",
                    F.when(ok, hours).alias("hours"), F.when(ok, c("actual_cost")).alias("actual_cost"),
                    F.when(ok, new_status).alias("new_room_status"), "request_ts", "room_id", "assigned_to")


def complete_maintenance_requests(spark: SparkSession, source) -> DataFrame:
    """One outcome row per request (the columns of the report)."""
    return completion_detail(spark, source).drop("request_ts", "room_id", "assigned_to")


COMPLETE_MAINTENANCE_REQUESTS_SQL = """
WITH q AS (SELECT DISTINCT request_id, request_ts, maintenance_request_id, actual_cost FROM desk_requests
           WHERE kind = 'complete_maintenance'),
     j AS (SELECT q.*, m.request_id IS NOT NULL AS known, coalesce(m.status IN ('Completed', 'Cancelled'), false) AS closed,
             m.created_at, m.room_id FROM q LEFT JOIN maintenance_requests m ON m.request_id = q.maintenance_request_id),
     w AS (SELECT request_id, row_number() OVER (PARTITION BY maintenance_request_id ORDER BY request_ts, request_id) AS rn
           FROM j WHERE known AND NOT closed),
     o AS (SELECT j.*, CASE WHEN NOT known THEN 'unknown_request' WHEN closed OR w.rn > 1 THEN 'already_closed' END AS reason
           FROM j LEFT JOIN w ON w.request_id = j.request_id),
     res AS (SELECT DISTINCT * FROM reservations WHERE lower(trim(status)) IN ('confirmed', 'checkedin'))
SELECT o.request_id, o.maintenance_request_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN CAST(CAST(date_diff('minute', date_trunc('minute', o.created_at), date_trunc('minute', o.request_ts)) AS DECIMAL(20,0)) / 60 AS DECIMAL(10,2)) END AS hours,
  CASE WHEN reason IS NULL THEN o.actual_cost END AS actual_cost,
  CASE WHEN reason IS NULL AND r.status = 'Maintenance' THEN
    CASE WHEN EXISTS (SELECT 1 FROM res x WHERE x.room_id = o.room_id AND CAST(x.check_in_date AS TIMESTAMP) <= o.request_ts
                      AND o.request_ts <= CAST(x.check_out_date AS TIMESTAMP)) THEN 'Occupied' ELSE 'Available' END
  END AS new_room_status
FROM o LEFT JOIN rooms r ON r.room_id = o.room_id
"""


def maintenance_completion_effects(spark: SparkSession, source, outcome: DataFrame | None = None,
                                   requests: DataFrame | None = None, rooms: DataFrame | None = None,
                                   employees: DataFrame | None = None):
    """(requests snapshot, rooms snapshot, employees snapshot) after the accepted completions."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else completion_detail(spark, source)
    acc = outcome.filter(c("accepted"))
    done = acc.select(c("maintenance_request_id").alias("request_id"), c("actual_cost").alias("_cost"),
                      c("request_ts").alias("_at"), F.lit(True).alias("_done"))
    mr = requests if requests is not None else t.maintenance_requests
    new_mr = (mr.join(done, "request_id", "left")
              .withColumn("status", F.when(c("_done"), F.lit("Completed")).otherwise(c("status")))
              .withColumn("actual_cost", F.when(c("_done"), c("_cost")).otherwise(c("actual_cost")))
              .withColumn("completed_at", F.when(c("_done"), c("_at")).otherwise(c("completed_at")))
              .select(*mr.columns))
    freed = (acc.filter(c("new_room_status").isNotNull())
             .groupBy("room_id").agg(F.max_by("new_room_status", F.struct("request_ts", "request_id")).alias("_new")))
    rooms = rooms if rooms is not None else t.rooms
    new_rooms = (rooms.join(freed, "room_id", "left")
                 .withColumn("status", F.coalesce(c("_new"), c("status"))).select(*rooms.columns))
    back = acc.filter(c("assigned_to").isNotNull()).select(c("assigned_to").alias("employee_id")).distinct()
    emp = employees if employees is not None else t.employees
    new_emp = (emp.join(back.withColumn("_back", F.lit(True)), "employee_id", "left")
               .withColumn("is_available", F.when(c("_back"), F.lit(True)).otherwise(c("is_available")))
               .select(*emp.columns))
    return new_mr, new_rooms, new_emp


# --------------------------------------------------------------------------- nightly jobs

def process_no_shows(spark: SparkSession, source, run_date=BATCH_RUN_DATE) -> DataFrame:
    """Past-due unarrived bookings: 25 % penalty, refund of the rest, 50 points off per no-show."""
    t = tables(spark, source)
    res = t.once("reservations", (c("check_in_date") < TF.date_lit(run_date))
                 & R.status_in(c("status"), "Confirmed", "Pending") & c("actual_check_in").isNull())
    per_cust = res.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    cust = t.customers.select("customer_id", "loyalty_points")
    rooms = t.rooms.select("room_id", c("status").alias("_room_status"))
    q = res.join(per_cust, "customer_id").join(cust, "customer_id", "left").join(rooms, "room_id", "left")
    penalty = R.money(c("total_amount") * R.dec("0.25", 3, 2))
    refund = F.when(c("paid_amount") > 0, R.money(-(c("paid_amount") - penalty)))
    points = F.greatest(F.lit(0), F.coalesce(c("loyalty_points"), F.lit(0)) - 50 * c("_n")).cast("int")
    room_after = F.when(c("_room_status").isin("Reserved", "Occupied"), F.lit("Available")).otherwise(c("_room_status"))
    return q.select("reservation_id", "customer_id", "room_id", penalty.alias("penalty"),
                    refund.alias("refund_amount"), points.alias("points_after"), room_after.alias("room_status_after"))


def no_show_summary(no_shows: DataFrame) -> DataFrame:
    """One row: number of no-shows and their total penalty."""
    return no_shows.agg(F.count(F.lit(1)).alias("no_shows"),
                        F.coalesce(F.sum("penalty"), F.lit(0)).cast("decimal(20,2)").alias("total_penalty"))


PROCESS_NO_SHOWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reservations WHERE check_in_date < DATE '{d}'
           AND lower(trim(status)) IN ('confirmed', 'pending') AND actual_check_in IS NULL),
     n AS (SELECT customer_id, count(*) AS n FROM r GROUP BY 1)
SELECT r.reservation_id, r.customer_id, r.room_id, CAST(r.total_amount * 0.25 AS DECIMAL(10,2)) AS penalty,
  CASE WHEN r.paid_amount > 0 THEN CAST(-(r.paid_amount - CAST(r.total_amount * 0.25 AS DECIMAL(10,2))) AS DECIMAL(10,2)) END AS refund_amount,
  CAST(greatest(0, coalesce(c.loyalty_points, 0) - 50 * n.n) AS INT) AS points_after,
  CASE WHEN m.status IN ('Reserved', 'Occupied') THEN 'Available' ELSE m.status END AS room_status_after
FROM r JOIN n ON n.customer_id = r.customer_id LEFT JOIN customers c ON c.customer_id = r.customer_id
LEFT JOIN rooms m ON m.room_id = r.room_id
""".format(d=BATCH_RUN_DATE)


def todays_check_ins(spark: SparkSession, source, run_date=BATCH_RUN_DATE) -> DataFrame:
    """The day's expected arrivals, with their rooms reserved."""
    t = tables(spark, source)
    res = t.once("reservations", R.status_in(c("status"), "Confirmed") & (c("check_in_date") == TF.date_lit(run_date)))
    cust = t.customers.select("customer_id", R.full_name(c("first_name"), c("last_name")).alias("guest_name"))
    rooms = t.rooms.select("room_id", "room_number", c("status").alias("room_status_before"))
    return (res.join(cust, "customer_id").join(rooms, "room_id")
            .select("reservation_id", "customer_id", "guest_name", "room_id", "room_number", "room_status_before",
                    F.when(c("room_status_before") == "Available", F.lit("Reserved"))
                    .otherwise(c("room_status_before")).alias("room_status_after")))


TODAYS_CHECK_INS_SQL = """
SELECT r.reservation_id, r.customer_id, c.first_name || ' ' || c.last_name AS guest_name, r.room_id, m.room_number,
  m.status AS room_status_before, CASE WHEN m.status = 'Available' THEN 'Reserved' ELSE m.status END AS room_status_after
FROM (SELECT DISTINCT * FROM reservations) r JOIN customers c ON c.customer_id = r.customer_id
JOIN rooms m ON m.room_id = r.room_id
WHERE lower(trim(r.status)) = 'confirmed' AND r.check_in_date = DATE '{d}'
""".format(d=BATCH_RUN_DATE)


def auto_assign_open_requests(spark: SparkSession, source, seed: int = 17) -> DataFrame:
    """Give every open, unassigned request a random available maintenance employee, most urgent first.

    The pick is a seeded hash of the request id over the numbered candidates:
    random across requests, repeatable across runs, and never carried over
    from another request.
    """
    t = tables(spark, source)
    rank = (F.when(c("priority") == "Critical", 1).when(c("priority") == "High", 2)
            .when(c("priority") == "Medium", 3).otherwise(4))
    req = (t.maintenance_requests.filter((c("status") == "Open") & c("assigned_to").isNull())
           .select("request_id", "room_id", "priority", rank.alias("priority_rank")))
    cand = t.employees.filter((c("department_name") == "Maintenance") & c("is_available")).select("employee_id")
    n = cand.count()
    if n == 0:
        return (req.withColumn("assigned_to", F.lit(None).cast("long"))
                .orderBy("priority_rank", "request_id"))
    numbered = position_within(cand, [], [c("employee_id").asc()], "_slot").withColumnRenamed(
        "employee_id", "assigned_to")
    pick = (F.pmod(F.xxhash64(c("request_id"), F.lit(seed)), F.lit(n)) + 1).cast("int")
    return (req.withColumn("_slot", pick).join(numbered, "_slot", "left").drop("_slot")
            .select("request_id", "room_id", "priority", "priority_rank", "assigned_to")
            .orderBy("priority_rank", "request_id"))


def apply_assignments(requests: DataFrame, assigned: DataFrame) -> DataFrame:
    """New maintenance requests snapshot with the picked assignees."""
    a = assigned.filter(c("assigned_to").isNotNull()).select("request_id", c("assigned_to").alias("_to"))
    return (requests.join(a, "request_id", "left")
            .withColumn("assigned_to", F.coalesce(c("assigned_to"), c("_to"))).select(*requests.columns))


#: How many of the first p employees (0 to 6) of a group of seven are off on each day of the week: employee p is off
#: on days 2p and 2p + 1, counted round the week.
OFF_BEFORE = [[sum(day in (2 * q % 7, (2 * q + 1) % 7) for q in range(p)) for day in range(7)] for p in range(7)]


def weekly_shift_plan(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Next week's shifts: each department's staff rotate through its shift slots, with two days off for everyone.

    The slots of a department are the distinct (start, end) times of all its shifts, also of staff who have left; the
    week starts on the Monday after ``as_of``. Days off go round the week, so that five of every seven employees work
    on each day. They are dealt out over the slots evenly, and the first slot moves on by one each day. Where fewer
    people work than there are slots, the slots left have a row without an employee and the status Uncovered.
    """
    t = tables(spark, source)
    start = F.next_day(TF.date_lit(TF.as_date(as_of)), "Mon")
    emp = t.employees.filter(c("is_active")).select("employee_id", "department_name")
    slots = (t.once("employee_shifts").join(t.employees.select("employee_id", "department_name"), "employee_id")
             .select("department_name", F.struct(TF.hhmm(c("start_time")).alias("start_time"),
                                                 TF.hhmm(c("end_time")).alias("end_time")).alias("slot"))
             .groupBy("department_name").agg(F.array_sort(F.collect_set("slot")).alias("slots")))
    days = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_day")
    table = F.array(*[F.array(*map(F.lit, row)) for row in OFF_BEFORE])

    def working_before(position: Column) -> Column:
        off = 2 * F.floor(position / 7) + F.get(F.get(table, (position % 7).cast("int")), c("_day"))
        return position - off

    def slot(turn: Column) -> Column:
        return F.get("slots", F.pmod(turn + c("_day"), F.size("slots")).cast("int")).alias("_slot")

    staff = position_within(emp, ["department_name"], [c("employee_id").asc()], "_i").withColumn("_i", c("_i") - 1)
    on = (c("_day") != c("_i") * 2 % 7) & (c("_day") != (c("_i") * 2 + 1) % 7)
    shifts = (staff.join(slots, "department_name").select("*", days).filter(on)
              .select("employee_id", "department_name", "_day", slot(working_before(c("_i"))), F.lit("Scheduled").alias("status")))
    sizes = emp.groupBy("department_name").agg(F.count("*").alias("_n"))
    missing = (slots.join(sizes, "department_name", "left").select("*", days)
               .withColumn("_working", working_before(F.coalesce("_n", F.lit(0))))
               .filter(c("_working") < F.size("slots"))
               .withColumn("_turn", F.explode(F.sequence(c("_working"), (F.size("slots") - 1).cast("long"))))
               .select(F.lit(None).cast("long").alias("employee_id"), "department_name", "_day", slot(c("_turn")),
                       F.lit("Uncovered").alias("status")))
    return shifts.unionByName(missing).select(
        "employee_id", "department_name", F.date_add(start, c("_day")).alias("shift_date"),
        c("_slot.start_time").alias("start_time"), c("_slot.end_time").alias("end_time"), "status")


def no_show_totals(spark: SparkSession, source, run_date=BATCH_RUN_DATE) -> DataFrame:
    """One row: the number of no-shows of the run and their total penalty."""
    return no_show_summary(process_no_shows(spark, source, run_date))


NO_SHOW_TOTALS_SQL = """
SELECT count(*) AS no_shows, coalesce(sum(CAST(total_amount * 0.25 AS DECIMAL(10,2))), 0) AS total_penalty
FROM (SELECT DISTINCT * FROM reservations)
WHERE check_in_date < DATE '{d}' AND lower(trim(status)) IN ('confirmed', 'pending') AND actual_check_in IS NULL
""".format(d=BATCH_RUN_DATE)


def no_show_effects(spark: SparkSession, source, run_date=BATCH_RUN_DATE, outcome: DataFrame | None = None,
                    reservations: DataFrame | None = None, customers: DataFrame | None = None,
                    rooms: DataFrame | None = None):
    """(reservations snapshot, refund payment rows, customers snapshot, rooms snapshot) after no-shows."""
    t = tables(spark, source)
    outcome = outcome if outcome is not None else process_no_shows(spark, t, run_date)
    res = reservations if reservations is not None else t.once("reservations")
    hit = outcome.select("reservation_id", F.lit(True).alias("_ns"))
    new_res = (res.join(hit, "reservation_id", "left")
               .withColumn("status", F.when(c("_ns"), F.lit("NoShow")).otherwise(c("status")))
               .select(*res.columns))
    at = TF.date_lit(run_date).cast("timestamp_ntz")
    # Only money going back to the guest becomes a refund row; a penalty above
    # what was paid leaves a balance instead.
    refunds = (outcome.filter(c("refund_amount") < 0)
               .withColumn("request_ts", at).withColumn("request_id", c("reservation_id")))
    refunds = (new_ids(refunds, t.raw("payments"), "payment_id", "payment_id")
               .select("payment_id", "reservation_id", "customer_id", c("refund_amount").alias("amount"),
                       F.lit("Refund").alias("payment_method"), c("request_ts").alias("payment_date"),
                       F.lit("Completed").alias("status")))
    pts = outcome.groupBy("customer_id").agg(F.first("points_after").alias("_pts"))
    cust = customers if customers is not None else t.customers
    new_cust = (cust.join(pts, "customer_id", "left")
                .withColumn("loyalty_points", F.coalesce(c("_pts"), c("loyalty_points")))
                .select(*cust.columns))
    freed = (outcome.filter(c("room_status_after") == "Available").select("room_id").distinct()
             .withColumn("_free", F.lit(True)))
    rm = rooms if rooms is not None else t.rooms
    new_rooms = (rm.join(freed, "room_id", "left")
                 .withColumn("status", F.when(c("_free") & c("status").isin("Reserved", "Occupied"),
                                              F.lit("Available")).otherwise(c("status")))
                 .select(*rm.columns))
    return new_res, refunds, new_cust, new_rooms


def reserve_arrival_rooms(spark: SparkSession, source, run_date=BATCH_RUN_DATE,
                          rooms: DataFrame | None = None) -> DataFrame:
    """New rooms snapshot: rooms of the day's confirmed arrivals become Reserved when Available."""
    t = tables(spark, source)
    arrivals = todays_check_ins(spark, t, run_date).select("room_id").withColumn(
        "check_in_date", TF.date_lit(run_date))
    return rooms_reserved_for_today(rooms if rooms is not None else t.rooms, arrivals, run_date)


WEEKLY_SHIFT_PLAN_SQL = """
WITH sl AS (SELECT DISTINCT a.department_name, substr(trim(r.start_time), 1, 5) AS st, substr(trim(r.end_time), 1, 5) AS en
            FROM employee_shifts r JOIN employees a ON a.employee_id = r.employee_id),
     sr AS (SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY st, en) - 1 AS k,
              count(*) OVER (PARTITION BY department_name) AS n FROM sl),
     staff AS (SELECT employee_id, department_name, row_number() OVER (PARTITION BY department_name ORDER BY employee_id) - 1 AS i
               FROM employees WHERE is_active),
     w AS (SELECT employee_id, department_name, day, row_number() OVER (PARTITION BY department_name, day ORDER BY i) - 1 AS turn
           FROM staff, range(7) AS d(day) WHERE day NOT IN (i * 2 % 7, (i * 2 + 1) % 7)),
     p AS (SELECT w.employee_id, sr.department_name, d.day, sr.st, sr.en
           FROM sr CROSS JOIN range(7) AS d(day)
           LEFT JOIN w ON w.department_name = sr.department_name AND w.day = d.day AND (w.turn + w.day) % sr.n = sr.k)
SELECT employee_id, department_name, CAST(DATE '{d}' + INTERVAL (8 - isodow(DATE '{d}') + day) DAY AS DATE) AS shift_date,
       st AS start_time, en AS end_time, if(employee_id IS NULL, 'Uncovered', 'Scheduled') AS status
FROM p
""".replace("{d}", SNAPSHOT_AS_OF[:10])
