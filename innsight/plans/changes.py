"""Jobs over the change log: audit trails, status history, derived room status, current state.

Each job is a function of a DataFrame of changes, so the same code runs as a
batch over the whole log and, in ``innsight.streaming``, over the landed
changes of the entities a micro-batch touched. Order is always commit order
(``change_id``), never arrival order, and a redelivered change counts once.

Per-reservation sequences (previous image by change_id) are windows
partitioned by the reservation, whose life is a handful of changes; a room's
status log grows without bound, so its sequence uses the skew-safe
``neighbour_within`` operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.operators.ordering import neighbour_within
from innsight.sources.tables import tables

c = F.col

# Reason text recorded with a room status change, by the new status (kept verbatim).
STATUS_REASONS = {
    "Occupied": "Khách đã nhận phòng",
    "Cleaning": "Cần dọn dẹp",
    "Available": "Phòng sẵn sàng",
    "Maintenance": "Cần bảo trì",
}
DEFAULT_STATUS_REASON = "Thay đổi trạng thái"

# Room status implied by a reservation status change.
ROOM_STATUS_FOR_RESERVATION = {"checkedin": "Occupied", "checkedout": "Cleaning",
                               "cancelled": "Available", "noshow": "Available"}


def _txt(col: Column) -> Column:
    """Text of a value for an audit payload; null renders as empty text."""
    return F.coalesce(col.cast("string"), F.lit(""))


# --------------------------------------------------------------------------- rooms

def room_status_history_of(changes: DataFrame) -> DataFrame:
    """Real status changes of rooms from room updates (one row per change_id, nulls skipped).

    The previous status comes from the skew-safe neighbour operator: a room's
    log grows with time, and one busy room must not hold up a single task.
    """
    upd = (changes.filter((c("entity") == "room") & c("status").isNotNull()).dropDuplicates(["change_id"])
           .select("change_id", "entity_id", "status", "changed_at", "changed_by"))
    prev = neighbour_within(upd, ["entity_id"], ["change_id"], {"old_status": "status"}, step=-1)
    reason = F.lit(DEFAULT_STATUS_REASON)
    for status, text in reversed(list(STATUS_REASONS.items())):
        reason = F.when(c("new_status") == status, F.lit(text)).otherwise(reason)
    return (prev.select("change_id", c("entity_id").alias("room_id"), "old_status", c("status").alias("new_status"),
                        "changed_at", "changed_by")
            .filter(c("old_status").isNotNull() & (c("old_status") != c("new_status")))
            .withColumn("reason", reason))


def room_status_history(spark: SparkSession, source) -> DataFrame:
    """History of real room status changes with reason texts, from the change log."""
    return room_status_history_of(tables(spark, source).raw("change_feed"))


ROOM_STATUS_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT change_id, entity_id, status, changed_at, changed_by FROM change_feed
           WHERE entity = 'room' AND status IS NOT NULL),
     h AS (SELECT change_id, entity_id AS room_id,
             lag(status) OVER (PARTITION BY entity_id ORDER BY change_id) AS old_status,
             status AS new_status, changed_at, changed_by FROM u)
SELECT *, CASE new_status WHEN 'Occupied' THEN 'Khách đã nhận phòng' WHEN 'Cleaning' THEN 'Cần dọn dẹp'
  WHEN 'Available' THEN 'Phòng sẵn sàng' WHEN 'Maintenance' THEN 'Cần bảo trì' ELSE 'Thay đổi trạng thái' END AS reason
FROM h WHERE old_status IS NOT NULL AND old_status <> new_status
"""


def recent_room_status_changes(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` most recent real room status changes, with room numbers."""
    t = tables(spark, source)
    hist = room_status_history_of(t.raw("change_feed"))
    top = hist.orderBy(c("changed_at").desc(), c("change_id").desc()).limit(n)
    return (top.join(t.rooms.select("room_id", "room_number"), "room_id", "left")
            .select("change_id", "room_id", "room_number", "old_status", "new_status", "changed_at"))


RECENT_ROOM_STATUS_CHANGES_SQL = """
WITH h AS (""" + ROOM_STATUS_HISTORY_SQL + """)
SELECT h.change_id, h.room_id, r.room_number, h.old_status, h.new_status, h.changed_at
FROM (SELECT * FROM h ORDER BY changed_at DESC, change_id DESC LIMIT 10) h
LEFT JOIN rooms r ON r.room_id = h.room_id
"""


def room_turnaround(spark: SparkSession, source) -> DataFrame:
    """Mean hours rooms spend in cleaning before becoming available, per floor and overall."""
    t = tables(spark, source)
    hist = room_status_history_of(t.raw("change_feed"))
    nxt = neighbour_within(hist.select("room_id", "change_id", "new_status", "changed_at"), ["room_id"],
                           ["change_id"], {"next_status": "new_status", "next_at": "changed_at"}, step=1)
    turns = (nxt
             .filter((c("new_status") == "Cleaning") & (c("next_status") == "Available"))
             .select("room_id", TF.hours_between(c("changed_at"), c("next_at")).alias("hours")))
    floors = t.rooms.select("room_id", "floor")
    per_floor = (turns.join(floors, "room_id").groupBy("floor")
                 .agg(F.count(F.lit(1)).alias("turnarounds"), F.avg("hours").alias("mean_hours")))
    overall = turns.agg(F.count(F.lit(1)).alias("turnarounds"), F.avg("hours").alias("mean_hours"))
    overall = overall.filter(c("turnarounds") > 0).select(F.lit(None).cast("int").alias("floor"),
                                                          "turnarounds", "mean_hours")
    return per_floor.unionByName(overall)


ROOM_TURNAROUND_SQL = """
WITH h AS (""" + ROOM_STATUS_HISTORY_SQL + """),
     n AS (SELECT room_id, new_status, changed_at,
             lead(new_status) OVER (PARTITION BY room_id ORDER BY change_id) AS next_status,
             lead(changed_at) OVER (PARTITION BY room_id ORDER BY change_id) AS next_at FROM h),
     t AS (SELECT room_id, (epoch_us(next_at) - epoch_us(changed_at)) / 3600e6 AS hours FROM n
           WHERE new_status = 'Cleaning' AND next_status = 'Available')
SELECT r.floor, count(*) AS turnarounds, avg(t.hours) AS mean_hours FROM t JOIN rooms r ON r.room_id = t.room_id
GROUP BY r.floor
UNION ALL
SELECT NULL, count(*), avg(hours) FROM t HAVING count(*) > 0
"""


def room_status_drift(spark: SparkSession, source) -> DataFrame:
    """Rooms whose stored status disagrees with the last status in the change log."""
    t = tables(spark, source)
    last = (t.raw("change_feed").filter((c("entity") == "room") & c("status").isNotNull())
            .groupBy(c("entity_id").alias("room_id"))
            .agg(F.max_by(F.struct("status", "change_id", "changed_at"), "change_id").alias("l")))
    return (t.rooms.join(last, "room_id")
            .filter(~c("status").eqNullSafe(c("l.status")))
            .select("room_id", c("status").alias("stored_status"), c("l.status").alias("last_status"),
                    c("l.change_id").alias("last_change_id"), c("l.changed_at").alias("last_changed_at")))


ROOM_STATUS_DRIFT_SQL = """
WITH l AS (SELECT entity_id AS room_id, arg_max(status, change_id) AS last_status, max(change_id) AS last_change_id,
             arg_max(changed_at, change_id) AS last_changed_at
           FROM change_feed WHERE entity = 'room' AND status IS NOT NULL GROUP BY 1)
SELECT r.room_id, r.status AS stored_status, l.last_status, l.last_change_id, l.last_changed_at
FROM rooms r JOIN l ON l.room_id = r.room_id WHERE r.status IS DISTINCT FROM l.last_status
"""


# --------------------------------------------------------------------------- reservations

def reservation_status_changes(changes: DataFrame) -> DataFrame:
    """Reservation UPDATEs whose status differs from the previous change of the reservation."""
    res = changes.filter(c("entity") == "reservation").dropDuplicates(["change_id"])
    w = Window.partitionBy("entity_id").orderBy("change_id")
    prev = F.lag("status").over(w)
    return (res.withColumn("prev_status", prev)
            .filter((c("op") == "UPDATE") & (R.norm_status(c("status")) != R.norm_status(c("prev_status")))))


def room_status_from_reservation_changes(spark: SparkSession, source) -> DataFrame:
    """Each room's status as implied by the latest check-in, check-out, cancellation or no-show."""
    t = tables(spark, source)
    mapped = F.lit(None).cast("string")
    for status, room_status in ROOM_STATUS_FOR_RESERVATION.items():
        mapped = F.when(R.norm_status(c("status")) == status, F.lit(room_status)).otherwise(mapped)
    moves = (reservation_status_changes(t.raw("change_feed"))
             .withColumn("mapped", mapped).filter(c("mapped").isNotNull() & c("room_id").isNotNull())
             .groupBy("room_id")
             .agg(F.max_by("mapped", "change_id").alias("mapped"), F.max("change_id").alias("last_change_id")))
    return (t.rooms.select("room_id", c("status").alias("stored_status"))
            .join(moves, "room_id", "left")
            .select("room_id", "stored_status", F.coalesce(c("mapped"), c("stored_status")).alias("new_status"),
                    "last_change_id"))


def stamp_actual_times(reservations: DataFrame, changes: DataFrame) -> DataFrame:
    """New reservations snapshot: stamp actual check-in/out from status changes where still null."""
    moves = (reservation_status_changes(changes)
             .withColumn("s", R.norm_status(c("status")))
             .filter(c("s").isin("checkedin", "checkedout"))
             .groupBy(c("entity_id").alias("reservation_id"))
             .agg(F.min(F.when(c("s") == "checkedin", c("changed_at"))).alias("_in"),
                  F.min(F.when(c("s") == "checkedout", c("changed_at"))).alias("_out")))
    return (reservations.join(moves, "reservation_id", "left")
            .withColumn("actual_check_in", F.coalesce(c("actual_check_in"), c("_in")))
            .withColumn("actual_check_out", F.coalesce(c("actual_check_out"), c("_out")))
            .select(*reservations.columns))


ROOM_STATUS_FROM_RESERVATION_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT * FROM change_feed WHERE entity = 'reservation'),
     p AS (SELECT f.*, lag(status) OVER (PARTITION BY entity_id ORDER BY change_id) AS prev_status FROM f),
     m AS (SELECT room_id, change_id, CASE lower(trim(status)) WHEN 'checkedin' THEN 'Occupied'
             WHEN 'checkedout' THEN 'Cleaning' WHEN 'cancelled' THEN 'Available' WHEN 'noshow' THEN 'Available' END AS mapped
           FROM p WHERE op = 'UPDATE' AND lower(trim(status)) <> lower(trim(prev_status))),
     w AS (SELECT room_id, arg_max(mapped, change_id) AS mapped, max(change_id) AS last_change_id
           FROM m WHERE mapped IS NOT NULL AND room_id IS NOT NULL GROUP BY 1)
SELECT r.room_id, r.status AS stored_status, coalesce(w.mapped, r.status) AS new_status, w.last_change_id
FROM rooms r LEFT JOIN w ON w.room_id = r.room_id
"""


def reservation_audit_log_of(changes: DataFrame) -> DataFrame:
    """Audit row per reservation change, with the previous image by change_id."""
    res = changes.filter(c("entity") == "reservation").dropDuplicates(["change_id"])
    w = Window.partitionBy("entity_id").orderBy("change_id")
    prev = {k: F.lag(k).over(w) for k in ("customer_id", "room_id", "status", "total_amount")}
    has_prev = F.lag("change_id").over(w).isNotNull()
    ins_new = F.concat(F.lit("cust:"), _txt(c("customer_id")), F.lit(",room:"), _txt(c("room_id")),
                       F.lit(",status:"), _txt(c("status")))
    upd_new = F.concat(F.lit("status:"), _txt(c("status")), F.lit(",total:"), _txt(c("total_amount")))
    upd_old = F.concat(F.lit("status:"), _txt(prev["status"]), F.lit(",total:"), _txt(prev["total_amount"]))
    del_old = F.concat(F.lit("cust:"), _txt(prev["customer_id"]), F.lit(",room:"), _txt(prev["room_id"]))
    op = c("op")
    old = (F.when((op == "UPDATE") & has_prev, upd_old).when((op == "DELETE") & has_prev, del_old))
    new = F.when(op == "INSERT", ins_new).when(op == "UPDATE", upd_new)
    return res.select("change_id", F.lit("RESERVATIONS").alias("table_name"), c("op").alias("operation"),
                      c("entity_id").alias("record_id"), old.alias("old_values"), new.alias("new_values"),
                      "changed_by", "changed_at")


def reservation_audit_log(spark: SparkSession, source) -> DataFrame:
    """Audit row for every reservation insert, update and delete in the change log."""
    return reservation_audit_log_of(tables(spark, source).raw("change_feed"))


RESERVATION_AUDIT_LOG_SQL = """
WITH f AS (SELECT DISTINCT * FROM change_feed WHERE entity = 'reservation'),
     p AS (SELECT f.*, lag(change_id) OVER w AS p_id, lag(customer_id) OVER w AS p_cust, lag(room_id) OVER w AS p_room,
             lag(status) OVER w AS p_status, lag(total_amount) OVER w AS p_total
           FROM f WINDOW w AS (PARTITION BY entity_id ORDER BY change_id))
SELECT change_id, 'RESERVATIONS' AS table_name, op AS operation, entity_id AS record_id,
  CASE WHEN op = 'UPDATE' AND p_id IS NOT NULL THEN 'status:' || coalesce(p_status, '') || ',total:' || coalesce(CAST(p_total AS VARCHAR), '')
       WHEN op = 'DELETE' AND p_id IS NOT NULL THEN 'cust:' || coalesce(CAST(p_cust AS VARCHAR), '') || ',room:' || coalesce(CAST(p_room AS VARCHAR), '')
  END AS old_values,
  CASE WHEN op = 'INSERT' THEN 'cust:' || coalesce(CAST(customer_id AS VARCHAR), '') || ',room:' || coalesce(CAST(room_id AS VARCHAR), '') || ',status:' || coalesce(status, '')
       WHEN op = 'UPDATE' THEN 'status:' || coalesce(status, '') || ',total:' || coalesce(CAST(total_amount AS VARCHAR), '')
  END AS new_values,
  changed_by, changed_at
FROM p
"""


def recent_audit_preview(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` most recent reservation audit entries with 50-character previews."""
    audit = reservation_audit_log(spark, source)
    top = audit.orderBy(c("changed_at").desc(), c("change_id").desc()).limit(n)
    return top.select("change_id", "operation", "record_id",
                      F.left(c("old_values"), F.lit(50)).alias("old_preview"),
                      F.left(c("new_values"), F.lit(50)).alias("new_preview"), "changed_at")


RECENT_AUDIT_PREVIEW_SQL = """
WITH a AS (""" + RESERVATION_AUDIT_LOG_SQL + """)
SELECT change_id, operation, record_id, left(old_values, 50) AS old_preview, left(new_values, 50) AS new_preview, changed_at
FROM a ORDER BY changed_at DESC, change_id DESC LIMIT 10
"""


def current_reservations_of(changes: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Current image per reservation: the change with the greatest change_id wins; a DELETE removes it."""
    res = changes.filter(c("entity") == "reservation")
    cols = ["op", "status", "customer_id", "room_id", "check_in_date", "check_out_date", "total_amount",
            "paid_amount", "change_id", "changed_at"]
    latest = (res.groupBy("entity_id")
              .agg(F.max_by(F.struct(*cols), "change_id").alias("l")))
    out = latest.select(
        c("entity_id").alias("reservation_id"), c("l.status").alias("status"), c("l.customer_id").alias("customer_id"),
        c("l.room_id").alias("room_id"), c("l.check_in_date").alias("check_in_date"),
        c("l.check_out_date").alias("check_out_date"), c("l.total_amount").alias("total_amount"),
        c("l.paid_amount").alias("paid_amount"), c("l.change_id").alias("last_change_id"),
        c("l.changed_at").alias("updated_at"), (c("l.op") == "DELETE").alias("deleted"))
    return out if keep_deleted else out.filter(~c("deleted")).drop("deleted")


def apply_reservation_changes(spark: SparkSession, source) -> DataFrame:
    """Current reservations from merging the whole change log (batch form of the streaming merge)."""
    return current_reservations_of(tables(spark, source).raw("change_feed"))


APPLY_RESERVATION_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT * FROM change_feed WHERE entity = 'reservation'),
     l AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY change_id DESC) AS rn FROM f)
SELECT entity_id AS reservation_id, status, customer_id, room_id, check_in_date, check_out_date, total_amount,
       paid_amount, change_id AS last_change_id, changed_at AS updated_at
FROM l WHERE rn = 1 AND op <> 'DELETE'
"""


def checked_changes(changes: DataFrame) -> DataFrame:
    """Changes (one per change_id) with a quarantine reason (null = well formed) and lateness."""
    ch = changes.dropDuplicates(["change_id"])
    ent, op = c("entity"), c("op")
    reason = (F.when(~F.coalesce(ent.isin("reservation", "room"), F.lit(False)), F.lit("bad_entity"))
              .when(~F.coalesce(op.isin("INSERT", "UPDATE", "DELETE"), F.lit(False)), F.lit("bad_op"))
              .when((ent == "room") & ((op != "UPDATE") | c("status").isNull()), F.lit("bad_room_change"))
              .when((ent == "reservation") & op.isin("INSERT", "UPDATE") & c("status").isNull(),
                    F.lit("missing_status")))
    return ch.withColumn("reason", reason).withColumn(
        "lateness_seconds", F.timestamp_diff("SECOND", c("changed_at"), c("received_at")))


def ingest_change_feed_of(changes: DataFrame) -> DataFrame:
    return checked_changes(changes).filter(c("reason").isNull()).drop("reason")


def ingest_change_feed(spark: SparkSession, source) -> DataFrame:
    """Well-formed changes, one per change_id, with their lateness in whole seconds (batch form)."""
    return ingest_change_feed_of(tables(spark, source).raw("change_feed"))


INGEST_CHANGE_FEED_SQL = """
SELECT *, CAST(trunc((epoch_us(received_at) - epoch_us(changed_at)) / 1e6) AS BIGINT) AS lateness_seconds
FROM (SELECT DISTINCT * FROM change_feed)
WHERE entity IN ('reservation', 'room') AND op IN ('INSERT', 'UPDATE', 'DELETE')
  AND NOT (entity = 'room' AND (op <> 'UPDATE' OR status IS NULL))
  AND NOT (entity = 'reservation' AND op IN ('INSERT', 'UPDATE') AND status IS NULL)
"""


# --------------------------------------------------------------------------- payments, usages, maintenance

def payment_audit_log_of(payments: DataFrame) -> DataFrame:
    """Insert audit row per payment (one per payment_id)."""
    pay = payments.dropDuplicates(["payment_id"])
    new = F.concat(F.lit("amount:"), _txt(c("amount")), F.lit(",method:"), _txt(c("payment_method")))
    return pay.select(c("payment_id").alias("record_id"), F.lit("PAYMENTS").alias("table_name"),
                      F.lit("INSERT").alias("operation"), F.lit(None).cast("string").alias("old_values"),
                      new.alias("new_values"), c("processed_by").alias("changed_by"),
                      c("created_at").alias("changed_at"))


def payment_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Audit row of every payment that a later snapshot of the ledger lacks or holds with another amount."""
    old = before.dropDuplicates(["payment_id"]).select("payment_id", "customer_id", "amount")
    new = after.dropDuplicates(["payment_id"]).select("payment_id", c("amount").alias("_new"), F.lit(True).alias("_kept"))
    gone = c("_kept").isNull()
    amount = F.concat(F.lit("amount:"), _txt(c("amount")))
    return (old.join(new, "payment_id", "left").filter(gone | ~c("amount").eqNullSafe(c("_new")))
            .select(c("payment_id").alias("record_id"), F.lit("PAYMENTS").alias("table_name"),
                    F.when(gone, F.lit("DELETE")).otherwise(F.lit("UPDATE")).alias("operation"),
                    F.when(gone, F.concat(amount, F.lit(",cust:"), _txt(c("customer_id")))).otherwise(amount).alias("old_values"),
                    F.when(~gone, F.concat(F.lit("amount:"), _txt(c("_new")))).alias("new_values")))


def record_payment_corrections(before: DataFrame, after: DataFrame, audit_table: str) -> DataFrame:
    """Append the audit rows of :func:`payment_corrections` to the table at ``audit_table``; return that table."""
    payment_corrections(before, after).write.mode("append").parquet(audit_table)
    return before.sparkSession.read.parquet(audit_table)


def payment_audit_log(spark: SparkSession, source) -> DataFrame:
    """Insert audit rows for every payment (batch form of the streaming audit)."""
    return payment_audit_log_of(tables(spark, source).raw("payments"))


PAYMENT_AUDIT_LOG_SQL = """
SELECT payment_id AS record_id, 'PAYMENTS' AS table_name, 'INSERT' AS operation, CAST(NULL AS VARCHAR) AS old_values,
  'amount:' || coalesce(CAST(amount AS VARCHAR), '') || ',method:' || coalesce(payment_method, '') AS new_values,
  processed_by AS changed_by, created_at AS changed_at
FROM (SELECT DISTINCT * FROM payments)
"""

#: A service usage above this total raises an alert.
HIGH_VALUE_USAGE = "200.00"


def service_usage_alerts_of(usages: DataFrame, services: DataFrame) -> DataFrame:
    """Alert per usage with a total above the high-value threshold, any status."""
    svc = F.broadcast(services.select("service_id", "service_name"))
    return (usages.filter(c("total_price") > R.dec(HIGH_VALUE_USAGE)).dropDuplicates(["usage_id"])
            .join(svc, "service_id", "left")
            .select("usage_id", "reservation_id", "service_id", "service_name", "total_price", "used_date"))


def service_usage_alerts(spark: SparkSession, source) -> DataFrame:
    """High-value service usage alerts (batch form of the streaming alert)."""
    t = tables(spark, source)
    return service_usage_alerts_of(t.raw("services_used"), t.services)


SERVICE_USAGE_ALERTS_SQL = """
SELECT u.usage_id, u.reservation_id, u.service_id, s.service_name, u.total_price, u.used_date
FROM (SELECT DISTINCT * FROM services_used) u LEFT JOIN services s ON s.service_id = u.service_id
WHERE u.total_price > 200.00
"""


def urgent_maintenance_alerts_of(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Alert per Critical or High maintenance request, whatever its status."""
    return (requests.filter(c("priority").isin("Critical", "High")).dropDuplicates(["request_id"])
            .join(rooms.select("room_id", "room_number"), "room_id", "left")
            .select("request_id", "room_id", "room_number", "priority", "title", "created_at", "assigned_to"))


def urgent_maintenance_alerts(spark: SparkSession, source) -> DataFrame:
    """Urgent maintenance alerts (batch form of the streaming alert)."""
    t = tables(spark, source)
    return urgent_maintenance_alerts_of(t.raw("maintenance_requests"), t.rooms)


URGENT_MAINTENANCE_ALERTS_SQL = """
SELECT m.request_id, m.room_id, r.room_number, m.priority, m.title, m.created_at, m.assigned_to
FROM maintenance_requests m LEFT JOIN rooms r ON r.room_id = m.room_id WHERE m.priority IN ('Critical', 'High')
"""


def employee_availability_events(spark: SparkSession, source) -> DataFrame:
    """Staff availability from maintenance events: urgent assignment blocks, completion frees."""
    t = tables(spark, source)
    req = t.maintenance_requests.filter(c("assigned_to").isNotNull())
    blocks = (req.filter(c("priority").isin("Critical", "High") & c("created_at").isNotNull())
              .select(c("assigned_to").alias("employee_id"), c("created_at").alias("at"), F.lit(False).alias("v")))
    frees = (req.filter((c("status") == "Completed") & c("completed_at").isNotNull())
             .select(c("assigned_to").alias("employee_id"), c("completed_at").alias("at"), F.lit(True).alias("v")))
    last = (blocks.unionByName(frees).groupBy("employee_id")
            .agg(F.max(F.struct("at", "v")).alias("e")))
    return (t.employees.select("employee_id", c("is_available").alias("stored_is_available"))
            .join(last, "employee_id", "left")
            .select("employee_id", "stored_is_available",
                    F.coalesce(c("e.v"), c("stored_is_available")).alias("new_is_available"),
                    c("e.at").alias("last_event_at")))


EMPLOYEE_AVAILABILITY_EVENTS_SQL = """
WITH e AS (SELECT assigned_to AS employee_id, created_at AS ts, false AS v FROM maintenance_requests
           WHERE priority IN ('Critical', 'High') AND assigned_to IS NOT NULL AND created_at IS NOT NULL
           UNION ALL
           SELECT assigned_to, completed_at, true FROM maintenance_requests
           WHERE status = 'Completed' AND completed_at IS NOT NULL AND assigned_to IS NOT NULL),
     m AS (SELECT employee_id, max(ts) AS ts FROM e GROUP BY 1),
     l AS (SELECT m.employee_id, m.ts, bool_or(e.v) AS v FROM m JOIN e ON e.employee_id = m.employee_id AND e.ts = m.ts
           GROUP BY ALL)
SELECT x.employee_id, x.is_available AS stored_is_available, coalesce(l.v, x.is_available) AS new_is_available,
       l.ts AS last_event_at
FROM employees x LEFT JOIN l ON l.employee_id = x.employee_id
"""


def change_feed_quarantine(spark: SparkSession, source) -> DataFrame:
    """Malformed changes of the change log (one per change_id) with the reason they were set aside."""
    checked = checked_changes(tables(spark, source).raw("change_feed"))
    return checked.filter(c("reason").isNotNull()).select("change_id", "entity", "op", "status", "reason")


CHANGE_FEED_QUARANTINE_SQL = """
SELECT change_id, entity, op, status,
  CASE WHEN entity IS NULL OR entity NOT IN ('reservation', 'room') THEN 'bad_entity'
       WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_op'
       WHEN entity = 'room' AND (op <> 'UPDATE' OR status IS NULL) THEN 'bad_room_change'
       ELSE 'missing_status' END AS reason
FROM (SELECT DISTINCT * FROM change_feed)
WHERE NOT (entity IN ('reservation', 'room') AND op IN ('INSERT', 'UPDATE', 'DELETE')
  AND NOT (entity = 'room' AND (op <> 'UPDATE' OR status IS NULL))
  AND NOT (entity = 'reservation' AND op IN ('INSERT', 'UPDATE') AND status IS NULL))
  OR entity IS NULL OR op IS NULL
"""
