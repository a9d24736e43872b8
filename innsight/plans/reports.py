"""Operational reports over the snapshot tables.

Every report is one Spark plan over whole tables, evaluated at an explicit
``as_of`` moment. Correlated counts of the source views are written as one
pre-aggregate per key followed by a join, so each fact table is scanned once
and aggregated map-side before any shuffle.

Each report has a SQL statement beside it (``*_SQL``) stating the same result
independently over the same tables; the test-suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.operators.joins import catalogue
from innsight.plans.defaults import SNAPSHOT_AS_OF
from innsight.sources.tables import tables

c = F.col


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum0(col: Column, scale_type: str = "decimal(20,2)") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(scale_type)


def _zero_if_null(name: str) -> Column:
    return F.coalesce(c(name), F.lit(0)).cast("long")


# --------------------------------------------------------------------------- rooms

def room_availability(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Each active room's availability at ``as_of`` and its count of upcoming bookings."""
    t = tables(spark, source)
    now = TF.ts_lit(as_of)
    res = t.once("reservations", R.status_in(c("status"), "Confirmed", "CheckedIn", "Pending"))
    per_room = res.groupBy("room_id").agg(
        F.max(R.status_in(c("status"), "Confirmed", "CheckedIn")
              & (TF.midnight(c("check_in_date")) <= now)
              & (now <= TF.midnight(c("check_out_date")))).alias("occupied_now"),
        _count_if(R.status_in(c("status"), "Confirmed", "Pending")
                  & (TF.midnight(c("check_in_date")) > now)).alias("upcoming"),
    )
    rooms = t.rooms.filter(c("is_active"))
    types = catalogue(t.room_types.select("type_id", "type_name", "base_price", "capacity"))
    out = (rooms.join(types, "type_id")
           .join(per_room, "room_id", "left")
           .select(
               "room_id", "room_number", "floor", "type_name", "base_price", "capacity", "status",
               F.when(R.status_in(c("status"), "Maintenance", "Cleaning"), F.lit("Not Available"))
               .when(F.coalesce(c("occupied_now"), F.lit(False)), F.lit("Occupied"))
               .otherwise(F.lit("Available")).alias("availability"),
               F.coalesce(c("upcoming"), F.lit(0)).cast("long").alias("upcoming"),
           ))
    return out


ROOM_AVAILABILITY_SQL = """
WITH stays AS (SELECT DISTINCT reservation_id, room_id, lower(trim(status)) AS s, CAST(check_in_date AS TIMESTAMP) AS starts,
                      CAST(check_out_date AS TIMESTAMP) AS ends FROM reservations),
     booked AS (SELECT room_id, count(*) FILTER (WHERE s <> 'pending' AND TIMESTAMP '{as_of}' BETWEEN starts AND ends) AS guests,
                       count(*) FILTER (WHERE s <> 'checkedin' AND starts > TIMESTAMP '{as_of}') AS later
                FROM stays WHERE s IN ('pending', 'confirmed', 'checkedin') GROUP BY room_id),
     listed AS (SELECT m.*, coalesce(guests, 0) AS guests, coalesce(later, 0) AS later
                FROM rooms m LEFT JOIN booked USING (room_id) WHERE is_active)
SELECT room_id, room_number, floor, type_name, base_price, capacity, status,
       CASE WHEN coalesce(lower(trim(status)), '') IN ('cleaning', 'maintenance') THEN 'Not Available'
            ELSE if(guests > 0, 'Occupied', 'Available') END AS availability, later AS upcoming
FROM listed JOIN (SELECT type_id, type_name, base_price, capacity FROM room_types) USING (type_id)
""".format(as_of=SNAPSHOT_AS_OF)


def occupancy_statistics(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """One row: active rooms, checked-in stays, occupancy percent and their revenue.

    Rooms and checked-in stays are stacked and counted in one global aggregate.
    """
    t = tables(spark, source)
    rooms = t.rooms.select(c("is_active").alias("_room_active"))
    stays = (t.once("reservations", R.status_in(c("status"), "CheckedIn"))
             .select(F.lit(True).alias("_stay"), "total_amount"))
    both = rooms.unionByName(stays, allowMissingColumns=True).agg(
        _count_if(c("_room_active")).alias("total_rooms"),
        _count_if(c("_stay")).alias("occupied"),
        F.sum("total_amount").alias("total_revenue"))
    pct = (c("occupied").cast("decimal(20,0)") * 100
           / F.nullif(c("total_rooms"), F.lit(0)).cast("decimal(20,0)"))
    return both.select(
        TF.date_lit(TF.as_date(as_of)).alias("report_date"),
        "total_rooms", "occupied",
        pct.try_cast("decimal(5,2)").alias("occupancy_pct"),
        "total_revenue",
    )


OCCUPANCY_STATISTICS_SQL = """
WITH res AS (SELECT DISTINCT * FROM reservations WHERE lower(trim(status)) = 'checkedin'),
     rm AS (SELECT count(*) FILTER (WHERE is_active) AS total_rooms FROM rooms)
SELECT DATE '{d}' AS report_date, rm.total_rooms,
       (SELECT count(*) FROM res) AS occupied,
       round(CAST((SELECT count(*) FROM res) AS DECIMAL(20,0)) * 100 / nullif(rm.total_rooms, 0), 2) AS occupancy_pct,
       (SELECT sum(total_amount) FROM res) AS total_revenue
FROM rm
""".format(d=SNAPSHOT_AS_OF[:10])


# --------------------------------------------------------------------------- money

def daily_revenue(spark: SparkSession, source) -> DataFrame:
    """Completed payments per calendar day: takings, refunds, cash, card, count."""
    t = tables(spark, source)
    pay = t.once("payments", c("status") == "Completed")
    amt = c("amount")
    return (pay.groupBy(F.to_date("payment_date").alias("report_date"))
            .agg(_sum0(F.when(amt > 0, amt)).alias("total_payments"),
                 _sum0(F.when(amt < 0, -amt)).alias("refunds"),
                 _sum0(F.when(c("payment_method") == "Cash", amt)).alias("cash"),
                 _sum0(F.when(c("payment_method") == "Credit Card", amt)).alias("credit_card"),
                 F.count(F.lit(1)).alias("transactions")))


DAILY_REVENUE_SQL = """
SELECT CAST(payment_date AS DATE) AS report_date,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS total_payments,
  coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS refunds,
  coalesce(sum(amount) FILTER (WHERE payment_method = 'Cash'), 0) AS cash,
  coalesce(sum(amount) FILTER (WHERE payment_method = 'Credit Card'), 0) AS credit_card,
  count(*) AS transactions
FROM (SELECT DISTINCT * FROM payments) p
WHERE status = 'Completed'
GROUP BY 1
"""


def outstanding(t, as_of) -> DataFrame:
    """Reservations that still owe money, with their guest and room (shared row set)."""
    res = t.once("reservations",
                 (c("total_amount") > c("paid_amount"))
                 & ~R.status_in(c("status"), "Cancelled", "NoShow"))
    cust = t.customers.select("customer_id", "first_name", "last_name", "email")
    rooms = t.rooms.select("room_id", "room_number")
    return (res.join(cust, "customer_id").join(rooms, "room_id")
            .withColumn("balance", c("total_amount") - c("paid_amount"))
            .withColumn("days_overdue",
                        F.datediff(TF.date_lit(TF.as_date(as_of)), c("check_out_date"))))


def outstanding_payments(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Reservations that still owe money, with days overdue and a collection priority."""
    o = outstanding(tables(spark, source), as_of)
    return o.select(
        "reservation_id",
        R.full_name(c("first_name"), c("last_name")).alias("customer_name"),
        "email", "room_number", "total_amount", "paid_amount", "balance", "days_overdue",
        R.collection_priority(c("balance")).alias("priority"),
    )


_OUTSTANDING_CTE = """
WITH o AS (
  SELECT r.reservation_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
         m.room_number, r.total_amount, r.paid_amount, r.total_amount - r.paid_amount AS balance,
         date_diff('day', r.check_out_date, DATE '{d}') AS days_overdue
  FROM (SELECT DISTINCT * FROM reservations) r
  JOIN customers c ON c.customer_id = r.customer_id
  JOIN rooms m ON m.room_id = r.room_id
  WHERE r.total_amount > r.paid_amount
    AND lower(trim(r.status)) NOT IN ('cancelled', 'noshow'))
""".format(d=SNAPSHOT_AS_OF[:10])

OUTSTANDING_PAYMENTS_SQL = _OUTSTANDING_CTE + """
SELECT *, CASE WHEN balance >= 1000 THEN 'High' WHEN balance >= 500 THEN 'Medium' ELSE 'Low' END AS priority
FROM o
"""


def outstanding_ageing(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Outstanding balances grouped into ageing buckets by days past check-out."""
    o = outstanding(tables(spark, source), as_of)
    d = c("days_overdue")
    bucket = (F.when(d <= 30, "0-30").when(d <= 60, "31-60").when(d <= 90, "61-90")
              .otherwise("90+"))
    return (o.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.sum("balance").cast("decimal(20,2)").alias("total_balance")))


OUTSTANDING_AGEING_SQL = _OUTSTANDING_CTE + """
SELECT CASE WHEN days_overdue <= 30 THEN '0-30' WHEN days_overdue <= 60 THEN '31-60'
            WHEN days_overdue <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS reservations, sum(balance) AS total_balance
FROM o GROUP BY 1
"""


def payment_reminders(spark: SparkSession, source) -> DataFrame:
    """Reservations with an unpaid balance, excluding cancelled and pending bookings."""
    t = tables(spark, source)
    res = t.once("reservations",
                 (c("total_amount") > c("paid_amount"))
                 & ~R.status_in(c("status"), "Cancelled", "Pending"))
    cust = t.customers.select("customer_id", "email")
    return (res.join(cust, "customer_id", "left")
            .select("reservation_id", "customer_id", "email", "status",
                    (c("total_amount") - c("paid_amount")).alias("balance")))


def payment_reminder_summary(reminders: DataFrame) -> DataFrame:
    """One row: number of reminders and the total outstanding."""
    return reminders.agg(F.count(F.lit(1)).alias("reminders"),
                         _sum0(c("balance"), "decimal(21,2)").alias("total_outstanding"))


PAYMENT_REMINDERS_SQL = """
SELECT r.reservation_id, r.customer_id, c.email, r.status, r.total_amount - r.paid_amount AS balance
FROM (SELECT DISTINCT * FROM reservations) r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.total_amount > r.paid_amount AND lower(trim(r.status)) NOT IN ('cancelled', 'pending')
"""


# --------------------------------------------------------------------------- customers

def _customer_stats(t) -> DataFrame:
    """Per customer: distinct reservations, completed stays and spend on services."""
    spend = (t.once("services_used", within="reservation_id").groupBy("reservation_id")
             .agg(F.sum("total_price").alias("spend")))
    res = t.once("reservations").select("reservation_id", "customer_id", "status")
    return (res.join(spend, "reservation_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_reservations"),
                 _count_if(R.status_in(c("status"), "CheckedOut")).alias("completed_stays"),
                 F.sum("spend").alias("service_spend")))


def _with_stats(customers: DataFrame, stats: DataFrame) -> DataFrame:
    return (customers.join(stats, "customer_id", "left")
            .withColumn("total_reservations", F.coalesce(c("total_reservations"), F.lit(0)).cast("long"))
            .withColumn("completed_stays", F.coalesce(c("completed_stays"), F.lit(0)).cast("long"))
            .withColumn("service_spend", F.coalesce(c("service_spend"), F.lit(0)).cast("decimal(20,2)"))
            .withColumn("full_name", R.full_name(c("first_name"), c("last_name"))))


def customer_history(spark: SparkSession, source) -> DataFrame:
    """Per active customer: bookings, completed stays and service spending with loyalty standing."""
    t = tables(spark, source)
    cust = t.customers.filter(c("is_active"))
    return _with_stats(cust, _customer_stats(t)).select(
        "customer_id", "full_name", "email", "membership_tier", "loyalty_points", "total_spending",
        "total_reservations", "completed_stays", "service_spend")


def customer_statistics(spark: SparkSession, source) -> DataFrame:
    """Booking, stay and service statistics for every customer, active or not."""
    t = tables(spark, source)
    return _with_stats(t.customers, _customer_stats(t)).select(
        "customer_id", "full_name", "membership_tier", "loyalty_points", "total_spending",
        "total_reservations", "completed_stays", "service_spend")


_CUSTOMER_STATS_CTE = """
WITH res AS (SELECT DISTINCT * FROM reservations),
     su AS (SELECT DISTINCT * FROM services_used),
     st AS (SELECT c.customer_id,
              (SELECT count(*) FROM res r WHERE r.customer_id = c.customer_id) AS total_reservations,
              (SELECT count(*) FROM res r WHERE r.customer_id = c.customer_id
                 AND lower(trim(r.status)) = 'checkedout') AS completed_stays,
              coalesce((SELECT sum(u.total_price) FROM su u JOIN res r ON r.reservation_id = u.reservation_id
                        WHERE r.customer_id = c.customer_id), 0) AS service_spend
            FROM customers c)
"""

CUSTOMER_HISTORY_SQL = _CUSTOMER_STATS_CTE + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, c.membership_tier,
       c.loyalty_points, c.total_spending, st.total_reservations, st.completed_stays, st.service_spend
FROM customers c JOIN st ON st.customer_id = c.customer_id WHERE c.is_active
"""

CUSTOMER_STATISTICS_SQL = _CUSTOMER_STATS_CTE + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.membership_tier,
       c.loyalty_points, c.total_spending, st.total_reservations, st.completed_stays, st.service_spend
FROM customers c JOIN st ON st.customer_id = c.customer_id
"""


# --------------------------------------------------------------------------- services

def popular_services(spark: SparkSession, source) -> DataFrame:
    """Usage count and revenue of completed usages per service."""
    t = tables(spark, source)
    use = (t.once("services_used", c("status") == "Completed")
           .groupBy("service_id")
           .agg(F.count(F.lit(1)).alias("usage_count"), F.sum("total_price").alias("revenue")))
    svc = catalogue(t.services.select("service_id", "service_name", "category_name", "price"))
    return use.join(svc, "service_id").select(
        "service_id", "service_name", "category_name", "price", "usage_count", "revenue")


POPULAR_SERVICES_SQL = """
SELECT s.service_id, s.service_name, s.category_name, s.price, count(*) AS usage_count,
       sum(u.total_price) AS revenue
FROM (SELECT DISTINCT * FROM services_used) u JOIN services s ON s.service_id = u.service_id
WHERE u.status = 'Completed'
GROUP BY ALL
"""


# --------------------------------------------------------------------------- maintenance

def maintenance_dashboard(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Every request with its room, assignee, hours elapsed and SLA status at ``as_of``."""
    t = tables(spark, source)
    now = TF.ts_lit(as_of)
    emp = t.employees.select(c("employee_id").alias("assigned_to"),
                             R.full_name(c("first_name"), c("last_name")).alias("assigned_name"))
    req = (t.maintenance_requests
           .join(t.rooms.select("room_id", "room_number"), "room_id")
           .join(emp, "assigned_to", "left")
           .withColumn("hours_elapsed",
                       TF.hour_boundaries(c("created_at"), F.coalesce(c("completed_at"), now))))
    return req.select(
        "request_id", "room_number", "title", "priority", "status", "assigned_name", "created_at",
        "hours_elapsed",
        R.sla_status(c("priority"), c("status"), c("hours_elapsed")).alias("sla_status"))


MAINTENANCE_DASHBOARD_SQL = """
WITH m AS (
  SELECT q.*, r.room_number, e.first_name || ' ' || e.last_name AS assigned_name,
         date_diff('hour', date_trunc('hour', q.created_at),
                   date_trunc('hour', coalesce(q.completed_at, TIMESTAMP '{as_of}'))) AS hours_elapsed
  FROM maintenance_requests q JOIN rooms r ON r.room_id = q.room_id
  LEFT JOIN employees e ON e.employee_id = q.assigned_to)
SELECT request_id, room_number, title, priority, status, assigned_name, created_at, hours_elapsed,
  CASE WHEN status = 'Completed' THEN 'Completed'
       WHEN (priority = 'Critical' AND hours_elapsed > 4) OR (priority = 'High' AND hours_elapsed > 12)
         OR (priority = 'Medium' AND hours_elapsed > 24) OR (priority = 'Low' AND hours_elapsed > 48)
         THEN 'SLA Breached'
       WHEN (priority = 'Critical' AND hours_elapsed > 2) OR (priority = 'High' AND hours_elapsed > 8)
         THEN 'At Risk'
       ELSE 'On Track' END AS sla_status
FROM m
""".format(as_of=SNAPSHOT_AS_OF)


def maintenance_cost_periods(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Completed maintenance cost for today, the last 8 days, month, quarter and year to date."""
    t = tables(spark, source)
    d = TF.as_date(as_of)
    end = TF.date_lit(d).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    starts = {
        "today_cost": TF.date_lit(d),
        "week_cost": F.date_sub(TF.date_lit(d), 7),
        "month_cost": F.trunc(TF.date_lit(d), "month"),
        "quarter_cost": F.trunc(TF.date_lit(d), "quarter"),
        "year_cost": F.trunc(TF.date_lit(d), "year"),
    }
    year_start = starts["year_cost"].cast("timestamp_ntz")
    week_start = starts["week_cost"].cast("timestamp_ntz")
    lo = F.least(year_start, week_start)
    done = t.maintenance_requests.filter(
        (c("status") == "Completed") & (c("completed_at") >= lo) & (c("completed_at") < end))
    aggs = [_sum0(F.when(c("completed_at") >= s.cast("timestamp_ntz"), c("actual_cost"))).alias(n)
            for n, s in starts.items()]
    return done.agg(*aggs).select(
        *starts.keys(),
        TF.date_lit(d).alias("report_date"),
        F.lit(d.month).alias("current_month"),
        F.lit((d.month - 1) // 3 + 1).alias("current_quarter"),
        F.lit(d.year).alias("current_year"))


MAINTENANCE_COST_PERIODS_SQL = """
WITH p AS (SELECT DATE '{d}' AS d),
     m AS (SELECT * FROM maintenance_requests, p WHERE status = 'Completed'
           AND completed_at < CAST(d + INTERVAL 1 DAY AS TIMESTAMP))
SELECT
  coalesce(sum(actual_cost) FILTER (WHERE completed_at >= CAST(d AS TIMESTAMP)), 0) AS today_cost,
  coalesce(sum(actual_cost) FILTER (WHERE completed_at >= CAST(d - INTERVAL 7 DAY AS TIMESTAMP)), 0) AS week_cost,
  coalesce(sum(actual_cost) FILTER (WHERE completed_at >= CAST(date_trunc('month', d) AS TIMESTAMP)), 0) AS month_cost,
  coalesce(sum(actual_cost) FILTER (WHERE completed_at >= CAST(date_trunc('quarter', d) AS TIMESTAMP)), 0) AS quarter_cost,
  coalesce(sum(actual_cost) FILTER (WHERE completed_at >= CAST(date_trunc('year', d) AS TIMESTAMP)), 0) AS year_cost,
  DATE '{d}' AS report_date, month(DATE '{d}') AS current_month, quarter(DATE '{d}') AS current_quarter,
  year(DATE '{d}') AS current_year
FROM m
""".format(d=SNAPSHOT_AS_OF[:10])


def maintenance_cost_by_month(spark: SparkSession, source) -> DataFrame:
    """Completed maintenance cost for every calendar month."""
    t = tables(spark, source)
    done = t.maintenance_requests.filter((c("status") == "Completed") & c("completed_at").isNotNull())
    return (done.groupBy(TF.month_start(c("completed_at")).alias("month_start"))
            .agg(_sum0(c("actual_cost")).alias("total_cost"), F.count(F.lit(1)).alias("requests")))


MAINTENANCE_COST_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', completed_at) AS DATE) AS month_start,
       coalesce(sum(actual_cost), 0) AS total_cost, count(*) AS requests
FROM maintenance_requests WHERE status = 'Completed' AND completed_at IS NOT NULL GROUP BY 1
"""


def _assigned_counts(t, cond: Column | None, name: str) -> DataFrame:
    req = t.maintenance_requests.filter(c("assigned_to").isNotNull())
    if cond is not None:
        req = req.filter(cond)
    return req.groupBy(c("assigned_to").alias("employee_id")).agg(F.count(F.lit(1)).alias(name))


def maintenance_workload(spark: SparkSession, source) -> DataFrame:
    """Requests assigned to each maintenance employee, busiest first."""
    t = tables(spark, source)
    staff = t.employees.filter(c("department_name") == "Maintenance")
    return (staff.join(_assigned_counts(t, None, "task_count"), "employee_id", "left")
            .select("employee_id", R.full_name(c("first_name"), c("last_name")).alias("full_name"),
                    "is_available", F.coalesce(c("task_count"), F.lit(0)).cast("long").alias("task_count"))
            .orderBy(c("task_count").desc(), "employee_id"))


MAINTENANCE_WORKLOAD_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, e.is_available,
       count(m.request_id) AS task_count
FROM employees e LEFT JOIN maintenance_requests m ON m.assigned_to = e.employee_id
WHERE e.department_name = 'Maintenance'
GROUP BY ALL ORDER BY task_count DESC
"""


def available_staff_load(spark: SparkSession, source) -> DataFrame:
    """Pending maintenance tasks of each maintenance employee who can take work now."""
    t = tables(spark, source)
    staff = t.employees.filter((c("department_name") == "Maintenance") & c("is_active") & c("is_available"))
    pending = _assigned_counts(t, c("status").isin("Open", "InProgress"), "pending_tasks")
    return (staff.join(pending, "employee_id", "left")
            .select("employee_id", R.full_name(c("first_name"), c("last_name")).alias("full_name"),
                    "hire_date", F.coalesce(c("pending_tasks"), F.lit(0)).cast("long").alias("pending_tasks")))


AVAILABLE_STAFF_LOAD_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, e.hire_date,
       count(m.request_id) AS pending_tasks
FROM employees e LEFT JOIN maintenance_requests m
  ON m.assigned_to = e.employee_id AND m.status IN ('Open', 'InProgress')
WHERE e.department_name = 'Maintenance' AND e.is_active AND e.is_available
GROUP BY ALL
"""


def request_resolution_times(spark: SparkSession, source) -> DataFrame:
    """Response and resolution time of every maintenance request, in hours."""
    t = tables(spark, source)
    return t.maintenance_requests.select(
        "request_id", "priority", "status",
        TF.hours_between(c("created_at"), c("started_at")).alias("response_hours"),
        F.when(c("status") == "Completed", TF.hours_between(c("created_at"), c("completed_at")))
        .alias("resolution_hours"))


REQUEST_RESOLUTION_TIMES_SQL = """
SELECT request_id, priority, status,
  (epoch_us(started_at) - epoch_us(created_at)) / 3600e6 AS response_hours,
  CASE WHEN status = 'Completed' THEN (epoch_us(completed_at) - epoch_us(created_at)) / 3600e6 END AS resolution_hours
FROM maintenance_requests
"""


def maintenance_statistics(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF, n_days: int = 30) -> DataFrame:
    """Counts, mean resolution hours and cost of requests created in the last ``n_days`` days."""
    t = tables(spark, source)
    now = TF.ts_lit(as_of)
    recent = t.maintenance_requests.filter(
        (c("created_at") >= now - F.make_dt_interval(F.lit(n_days))) & (c("created_at") <= now))
    done = (c("status") == "Completed") & c("completed_at").isNotNull()
    return (recent.groupBy("priority", "status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.avg(F.when(done, TF.hours_between(c("created_at"), c("completed_at"))))
                 .alias("mean_resolution_hours"),
                 _sum0(c("actual_cost")).alias("total_cost")))


MAINTENANCE_STATISTICS_SQL = """
SELECT priority, status, count(*) AS requests,
  avg((epoch_us(completed_at) - epoch_us(created_at)) / 3600e6)
    FILTER (WHERE status = 'Completed' AND completed_at IS NOT NULL) AS mean_resolution_hours,
  coalesce(sum(actual_cost), 0) AS total_cost
FROM maintenance_requests
WHERE created_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY AND created_at <= TIMESTAMP '{as_of}'
GROUP BY ALL
""".format(as_of=SNAPSHOT_AS_OF)


# --------------------------------------------------------------------------- staff

def _shift_counts(t, shifts: DataFrame) -> DataFrame:
    return shifts.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("total_shifts"),
        _count_if(c("status") == "Completed").alias("completed"),
        _count_if(c("status") == "Absent").alias("absent"))


def employee_performance(spark: SparkSession, source) -> DataFrame:
    """Per active employee: shifts scheduled, shifts completed, maintenance tasks completed."""
    t = tables(spark, source)
    emp = t.employees.filter(c("is_active"))
    tasks = _assigned_counts(t, c("status") == "Completed", "tasks_done")
    out = (emp.join(_shift_counts(t, t.once("employee_shifts")), "employee_id", "left")
           .join(tasks, "employee_id", "left"))
    z = _zero_if_null
    return out.select("employee_id", R.full_name(c("first_name"), c("last_name")).alias("full_name"),
                      "department_name", z("total_shifts").alias("total_shifts"),
                      z("completed").alias("completed_shifts"), z("tasks_done").alias("tasks_done"))


EMPLOYEE_PERFORMANCE_SQL = """
WITH work AS (SELECT DISTINCT employee_id, 'shift' AS kind, shift_id AS id, status FROM employee_shifts
              UNION ALL SELECT assigned_to, 'task', request_id, status FROM maintenance_requests),
     done AS (SELECT employee_id, sum(CASE kind WHEN 'shift' THEN 1 ELSE 0 END) AS shifts,
                     count(*) FILTER (WHERE kind = 'shift' AND status = 'Completed') AS worked,
                     count(*) FILTER (WHERE kind = 'task' AND status = 'Completed') AS tasks
              FROM work GROUP BY employee_id)
SELECT employee_id, concat(first_name, ' ', last_name) AS full_name, department_name, coalesce(shifts, 0) AS total_shifts,
       coalesce(worked, 0) AS completed_shifts, coalesce(tasks, 0) AS tasks_done
FROM (FROM employees WHERE is_active) LEFT JOIN done USING (employee_id)
"""


def employee_attendance(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF, min_rate: float = 0.8) -> DataFrame:
    """Attendance rate over past shifts and completed tasks per active employee."""
    t = tables(spark, source)
    past = t.once("employee_shifts", c("shift_date") < TF.date_lit(TF.as_date(as_of)))
    tasks = _assigned_counts(t, c("status") == "Completed", "tasks_done")
    out = (t.employees.filter(c("is_active"))
           .join(_shift_counts(t, past), "employee_id", "left")
           .join(tasks, "employee_id", "left"))
    z = _zero_if_null
    rate = z("completed") / F.nullif(z("completed") + z("absent"), F.lit(0))
    return out.select(
        "employee_id", "department_name", z("completed").alias("completed"), z("absent").alias("absent"),
        rate.cast("double").alias("attendance_rate"), z("tasks_done").alias("tasks_done"),
        F.coalesce(rate < F.lit(min_rate), F.lit(False)).alias("underperforming"))


EMPLOYEE_ATTENDANCE_SQL = """
WITH sh AS (SELECT DISTINCT * FROM employee_shifts WHERE shift_date < DATE '{d}'),
     a AS (SELECT e.employee_id, e.department_name,
             (SELECT count(*) FROM sh WHERE sh.employee_id = e.employee_id AND sh.status = 'Completed') AS completed,
             (SELECT count(*) FROM sh WHERE sh.employee_id = e.employee_id AND sh.status = 'Absent') AS absent,
             (SELECT count(*) FROM maintenance_requests m WHERE m.assigned_to = e.employee_id AND m.status = 'Completed') AS tasks_done
           FROM employees e WHERE e.is_active)
SELECT employee_id, department_name, completed, absent,
       completed / nullif(completed + absent, 0) AS attendance_rate, tasks_done,
       coalesce(completed / nullif(completed + absent, 0) < 0.8, false) AS underperforming
FROM a
""".format(d=SNAPSHOT_AS_OF[:10])


def shift_hours_balance(spark: SparkSession, source) -> DataFrame:
    """Scheduled versus worked minutes per employee and month."""
    t = tables(spark, source)
    sh = t.once("employee_shifts")
    live = ~F.coalesce(c("status") == "Cancelled", F.lit(False))
    worked = F.when(c("actual_start").isNotNull() & c("actual_end").isNotNull(),
                    TF.span_minutes(c("actual_start"), c("actual_end")))
    return (sh.groupBy("employee_id", TF.month_start(c("shift_date")).alias("month_start"))
            .agg(_count_if(live).alias("shifts"),
                 F.coalesce(F.sum(F.when(live, TF.span_minutes(c("start_time"), c("end_time")))), F.lit(0))
                 .cast("long").alias("scheduled_minutes"),
                 F.coalesce(F.sum(worked), F.lit(0)).cast("long").alias("worked_minutes"))
            .withColumn("balance_minutes", c("worked_minutes") - c("scheduled_minutes"))
            .select("employee_id", "month_start", "shifts", "scheduled_minutes", "worked_minutes",
                    "balance_minutes"))


SHIFT_HOURS_BALANCE_SQL = """
WITH sh AS (SELECT DISTINCT * FROM employee_shifts),
     m AS (SELECT employee_id, CAST(date_trunc('month', shift_date) AS DATE) AS month_start,
             status IS DISTINCT FROM 'Cancelled' AS live,
             (CAST(split_part(trim(end_time), ':', 1) AS INT) * 60 + CAST(split_part(trim(end_time), ':', 2) AS INT)
              - CAST(split_part(trim(start_time), ':', 1) AS INT) * 60 - CAST(split_part(trim(start_time), ':', 2) AS INT)
              + 1440) % 1440 AS sched,
             CASE WHEN actual_start IS NOT NULL AND actual_end IS NOT NULL THEN
             (CAST(split_part(trim(actual_end), ':', 1) AS INT) * 60 + CAST(split_part(trim(actual_end), ':', 2) AS INT)
              - CAST(split_part(trim(actual_start), ':', 1) AS INT) * 60 - CAST(split_part(trim(actual_start), ':', 2) AS INT)
              + 1440) % 1440 END AS worked
           FROM sh)
SELECT employee_id, month_start, count(*) FILTER (WHERE live) AS shifts,
       coalesce(sum(sched) FILTER (WHERE live), 0) AS scheduled_minutes,
       coalesce(sum(worked), 0) AS worked_minutes,
       coalesce(sum(worked), 0) - coalesce(sum(sched) FILTER (WHERE live), 0) AS balance_minutes
FROM m GROUP BY ALL
"""


def upcoming_shift_roster(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Scheduled shifts from ``as_of``'s date through seven days later, with employee and department."""
    t = tables(spark, source)
    d = TF.date_lit(TF.as_date(as_of))
    sh = t.once("employee_shifts", (c("status") == "Scheduled") & (c("shift_date") >= d)
                & (c("shift_date") <= F.date_add(d, 7)))
    emp = t.employees.select("employee_id", R.full_name(c("first_name"), c("last_name")).alias("employee_name"),
                             "department_name")
    return sh.join(emp, "employee_id").select(
        "shift_id", "shift_date", TF.hhmm(c("start_time")).alias("start_time"),
        TF.hhmm(c("end_time")).alias("end_time"), "employee_id", "employee_name", "department_name")


UPCOMING_SHIFT_ROSTER_SQL = """
SELECT s.shift_id, s.shift_date, substr(trim(s.start_time), 1, 5) AS start_time,
       substr(trim(s.end_time), 1, 5) AS end_time, s.employee_id,
       e.first_name || ' ' || e.last_name AS employee_name, e.department_name
FROM (SELECT DISTINCT * FROM employee_shifts) s JOIN employees e ON e.employee_id = s.employee_id
WHERE s.status = 'Scheduled' AND s.shift_date BETWEEN DATE '{d}' AND DATE '{d}' + INTERVAL 7 DAY
""".format(d=SNAPSHOT_AS_OF[:10])


def payment_reminder_totals(spark: SparkSession, source) -> DataFrame:
    """One row: how many payment reminders go out and the total they ask for."""
    return payment_reminder_summary(payment_reminders(spark, source))


PAYMENT_REMINDER_TOTALS_SQL = """
SELECT count(*) AS reminders, coalesce(sum(total_amount - paid_amount), 0) AS total_outstanding
FROM (SELECT DISTINCT * FROM reservations)
WHERE total_amount > paid_amount AND lower(trim(status)) NOT IN ('cancelled', 'pending')
"""


def employee_ratings(spark: SparkSession, source, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Each active employee's standing in the department, by attendance and then by completed tasks.

    ``rating`` is the share of the department's other rated staff who did worse. It is null for
    someone without past shifts or a department, and for a department's only rated employee.
    Equal results are counted first, so a large department is a few rows to the window.
    """
    t = tables(spark, source)
    shifts = (t.once("employee_shifts", c("shift_date") < F.lit(str(as_of)[:10]).cast("date"))
              .groupBy("employee_id").agg(F.count_if(c("status") == "Completed").alias("_came"),
                                          F.count_if(c("status").isin("Completed", "Absent")).alias("_due")))
    tasks = (t.maintenance_requests.filter(c("status") == "Completed").groupBy(c("assigned_to").alias("employee_id"))
             .agg(F.count(F.lit(1)).alias("tasks_done")))
    staff = (t.employees.filter("is_active").select("employee_id", "department_id")
             .join(shifts, "employee_id", "left").join(tasks, "employee_id", "left")
             .select("employee_id", "department_id",
                     F.when(c("_due") > 0, c("_came") / c("_due")).alias("attendance_rate"),
                     F.coalesce("tasks_done", F.lit(0)).alias("tasks_done")))
    result = ["department_id", "attendance_rate", "tasks_done"]
    department = Window.partitionBy("department_id")
    worse = department.orderBy("attendance_rate", "tasks_done").rowsBetween(Window.unboundedPreceding, -1)
    standing = (staff.filter(c("attendance_rate").isNotNull()).groupBy(*result).agg(F.count(F.lit(1)).alias("_n"))
                .select(*result, F.coalesce(F.sum("_n").over(worse), F.lit(0)).alias("_worse"),
                        (F.sum("_n").over(department) - 1).alias("_others"))
                .select(*result, F.when(c("_others") > 0, c("_worse") / c("_others")).alias("rating")))
    return staff.join(standing, result, "left").select("employee_id", *result, "rating")


EMPLOYEE_RATINGS_SQL = """
WITH s AS (SELECT employee_id, count(*) FILTER (status = 'Completed') AS came,
             count(*) FILTER (status IN ('Completed', 'Absent')) AS due
           FROM (SELECT DISTINCT * FROM employee_shifts) WHERE shift_date < DATE '{d}' GROUP BY employee_id),
     e AS (SELECT e.employee_id, e.department_id, CASE WHEN s.due > 0 THEN s.came / s.due END AS rate,
             (SELECT count(*) FROM maintenance_requests m WHERE m.assigned_to = e.employee_id AND m.status = 'Completed') AS tasks
           FROM employees e LEFT JOIN s ON s.employee_id = e.employee_id WHERE e.is_active),
     r AS (SELECT a.employee_id, avg(CASE WHEN b.rate < a.rate OR (b.rate = a.rate AND b.tasks < a.tasks) THEN 1.0 ELSE 0.0 END) AS rating
           FROM e a JOIN e b ON b.department_id = a.department_id AND b.employee_id <> a.employee_id
           WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL GROUP BY a.employee_id)
SELECT e.employee_id, e.department_id, e.rate AS attendance_rate, e.tasks AS tasks_done, r.rating
FROM e LEFT JOIN r ON r.employee_id = e.employee_id
""".format(d=str(SNAPSHOT_AS_OF)[:10])
