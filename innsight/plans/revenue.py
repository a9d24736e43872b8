"""Revenue analytics: monthly summaries, trends, rankings, RevPAR and ADR.

Month-over-month changes use a self-join shifted by one month (see
``operators.periods``); rankings over the fixed service catalogue use small
windows; per-scope top lists rely on Spark's partial group limit so only the
top rows of each task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.functions import timefns as TF
from innsight.operators.joins import catalogue
from innsight.operators.ordering import top_k_within
from innsight.operators.periods import month_over_month
from innsight.sources.tables import tables

c = F.col

#: Default reporting window of the date-range reports: the month before the snapshot.
DEFAULT_FROM = "2025-06-01"
DEFAULT_TO = "2025-06-30"


def _completed_usages(t, where=None, within: str | None = None) -> DataFrame:
    """Completed usages (optionally further filtered) of known services, with their category."""
    svc = catalogue(t.services.select("service_id", "service_name", "category_name"))
    cond = c("status") == "Completed"
    if where is not None:
        cond = cond & where
    return t.once("services_used", cond, within=within).join(svc, "service_id")


def monthly_revenue_summary(spark: SparkSession, source) -> DataFrame:
    """Room revenue by type and service revenue by category per month, with section and grand totals."""
    t = tables(spark, source)
    types = catalogue(t.room_types.select("type_id", "type_name"))
    rooms = t.rooms.select("room_id", "type_id").join(types, "type_id")
    room_part = (t.once("reservations", R.status_in(c("status"), "CheckedOut", "CheckedIn"))
                 .join(rooms, "room_id")
                 .select(TF.month_start(c("check_in_date")).alias("month_start"),
                         F.lit("rooms").alias("section"), c("type_name").alias("label"),
                         c("room_charge").alias("amount")))
    svc_part = (_completed_usages(t).filter(c("used_date").isNotNull())
                .select(TF.month_start(c("used_date")).alias("month_start"),
                        F.lit("services").alias("section"), c("category_name").alias("label"),
                        c("total_price").alias("amount")))
    rolled = (room_part.unionByName(svc_part)
              .rollup("month_start", "section", "label")
              .agg(F.sum("amount").cast("decimal(20,2)").alias("amount"),
                   F.grouping_id().alias("_level")))
    # Levels: 0 detail, 1 section total, 3 month total; 7 (all months) is not reported.
    return rolled.filter(c("_level") < 7).drop("_level")


MONTHLY_REVENUE_SUMMARY_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', r.check_in_date) AS DATE) AS month_start, 'rooms' AS section,
         t.type_name AS label, r.room_charge AS amount
  FROM (SELECT DISTINCT * FROM reservations) r JOIN rooms m ON m.room_id = r.room_id
  JOIN room_types t ON t.type_id = m.type_id
  WHERE lower(trim(r.status)) IN ('checkedout', 'checkedin')
  UNION ALL
  SELECT CAST(date_trunc('month', u.used_date) AS DATE), 'services', s.category_name, u.total_price
  FROM (SELECT DISTINCT * FROM services_used) u JOIN services s ON s.service_id = u.service_id
  WHERE u.status = 'Completed' AND u.used_date IS NOT NULL)
SELECT month_start, section, label, sum(amount) AS amount FROM d GROUP BY ALL
UNION ALL SELECT month_start, section, NULL, sum(amount) FROM d GROUP BY ALL
UNION ALL SELECT month_start, NULL, NULL, sum(amount) FROM d GROUP BY ALL
"""


def revenue_by_method_monthly(spark: SparkSession, source) -> DataFrame:
    """Completed payment revenue per payment method and month, with change from the previous month."""
    t = tables(spark, source)
    pay = t.once("payments", (c("status") == "Completed") & c("payment_date").isNotNull())
    monthly = (pay.groupBy("payment_method", TF.month_start(c("payment_date")).alias("month_start"))
               .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transactions")))
    return month_over_month(monthly, ["payment_method"], "month_start", "amount", "change")


_MOM_SQL = """
SELECT a.*, a.{v} - b.{v} AS {out}
FROM m a LEFT JOIN m b ON b.{k} IS NOT DISTINCT FROM a.{k} AND b.month_start = a.month_start - INTERVAL 1 MONTH
"""

REVENUE_BY_METHOD_MONTHLY_SQL = """
WITH m AS (SELECT payment_method, CAST(date_trunc('month', payment_date) AS DATE) AS month_start,
             sum(amount) AS amount, count(*) AS transactions
           FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Completed' AND payment_date IS NOT NULL
           GROUP BY ALL)
""" + _MOM_SQL.format(v="amount", out="change", k="payment_method")


def service_rankings(spark: SparkSession, source) -> DataFrame:
    """Services ranked by completed usage count and by revenue (ties share a rank).

    One row per service of the fixed catalogue, so the ranking windows see at
    most a few hundred rows.
    """
    t = tables(spark, source)
    per = (_completed_usages(t).groupBy("service_id", "service_name", "category_name")
           .agg(F.count(F.lit(1)).alias("usage_count"), F.sum("total_price").alias("revenue")))
    return (per.withColumn("usage_rank", F.rank().over(Window.orderBy(c("usage_count").desc())))
            .withColumn("revenue_rank", F.rank().over(Window.orderBy(c("revenue").desc()))))


SERVICE_RANKINGS_SQL = """
WITH p AS (SELECT s.service_id, s.service_name, s.category_name, count(*) AS usage_count,
             sum(u.total_price) AS revenue
           FROM (SELECT DISTINCT * FROM services_used) u JOIN services s ON s.service_id = u.service_id
           WHERE u.status = 'Completed' GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY usage_count DESC) AS INT) AS usage_rank,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank
FROM p
"""


def top_spenders(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Top ``k`` customers by completed service spending, overall and within each category."""
    t = tables(spark, source)
    res = t.once("reservations").select("reservation_id", "customer_id")
    per_res = (_completed_usages(t, within="reservation_id").groupBy("reservation_id", "category_name")
               .agg(F.sum("total_price").alias("spend")))
    # One rollup gives both scopes: (customer, category) and (customer) over all categories.
    scores = (per_res.join(res, "reservation_id")
              .rollup("customer_id", "category_name")
              .agg(F.sum("spend").cast("decimal(20,2)").alias("spend"), F.grouping_id().alias("_level"))
              .filter(c("_level") < 3)
              .select(F.when(c("_level") == 1, F.lit("ALL")).otherwise(c("category_name")).alias("scope"),
                      "customer_id", "spend"))
    top = top_k_within(scores, ["scope"], [c("spend").desc(), c("customer_id").asc()], k)
    return top.select("scope", c("position").cast("int").alias("position"), "customer_id", "spend")


TOP_SPENDERS_SQL = """
WITH u AS (SELECT r.customer_id, s.category_name, x.total_price
           FROM (SELECT DISTINCT * FROM services_used) x JOIN services s ON s.service_id = x.service_id
           JOIN (SELECT DISTINCT reservation_id, customer_id FROM reservations) r ON r.reservation_id = x.reservation_id
           WHERE x.status = 'Completed'),
     sc AS (SELECT category_name AS scope, customer_id, sum(total_price) AS spend FROM u GROUP BY ALL
            UNION ALL SELECT 'ALL', customer_id, sum(total_price) FROM u GROUP BY ALL),
     rk AS (SELECT scope, CAST(row_number() OVER (PARTITION BY scope ORDER BY spend DESC, customer_id) AS INT) AS position,
              customer_id, spend FROM sc)
SELECT * FROM rk WHERE position <= 10
"""


def service_monthly_trend(spark: SparkSession, source) -> DataFrame:
    """Monthly completed usage and revenue per category with month-over-month change."""
    t = tables(spark, source)
    monthly = (_completed_usages(t).filter(c("used_date").isNotNull())
               .groupBy("category_name", TF.month_start(c("used_date")).alias("month_start"))
               .agg(F.count(F.lit(1)).alias("usages"),
                    F.sum("quantity").cast("long").alias("quantity"),
                    F.sum("total_price").alias("revenue")))
    return month_over_month(monthly, ["category_name"], "month_start", "revenue", "revenue_change")


SERVICE_MONTHLY_TREND_SQL = """
WITH m AS (SELECT s.category_name, CAST(date_trunc('month', u.used_date) AS DATE) AS month_start,
             count(*) AS usages, sum(u.quantity) AS quantity, sum(u.total_price) AS revenue
           FROM (SELECT DISTINCT * FROM services_used) u JOIN services s ON s.service_id = u.service_id
           WHERE u.status = 'Completed' AND u.used_date IS NOT NULL GROUP BY ALL)
""" + _MOM_SQL.format(v="revenue", out="revenue_change", k="category_name")


def service_usage_report(spark: SparkSession, source, start_date=DEFAULT_FROM, end_date=DEFAULT_TO) -> DataFrame:
    """Completed usage in a date range per (service name, category), ranked by revenue with a running total.

    The grouping is by catalogue names, so the ranked table has at most as
    many rows as the fixed service catalogue and one ordered window is cheap.
    """
    t = tables(spark, source)
    lo = TF.date_lit(start_date).cast("timestamp_ntz")
    hi = F.date_add(TF.date_lit(end_date), 1).cast("timestamp_ntz")
    # A half-open timestamp range on the raw column, applied before de-duplication,
    # reaches the Parquet scan as pushed filters.
    use = _completed_usages(t, (c("used_date") >= lo) & (c("used_date") < hi))
    per = (use.groupBy("service_name", "category_name")
           .agg(F.sum("quantity").cast("long").alias("quantity"), F.sum("total_price").alias("revenue")))
    order = [c("revenue").desc(), c("service_name").asc(), c("category_name").asc()]
    w = Window.orderBy(*order)
    return (per.withColumn("position", F.row_number().over(w))
            .withColumn("running_total",
                        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
                        .cast("decimal(20,2)"))
            .select("position", "service_name", "category_name", "quantity", "revenue", "running_total")
            .orderBy("position"))


SERVICE_USAGE_REPORT_SQL = """
WITH p AS (SELECT s.service_name, s.category_name, sum(u.quantity) AS quantity, sum(u.total_price) AS revenue
           FROM (SELECT DISTINCT * FROM services_used) u JOIN services s ON s.service_id = u.service_id
           WHERE u.status = 'Completed' AND CAST(u.used_date AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
           GROUP BY ALL)
SELECT CAST(row_number() OVER w AS INT) AS position, service_name, category_name, quantity, revenue,
       sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM p WINDOW w AS (ORDER BY revenue DESC, service_name, category_name)
ORDER BY position
""".format(lo=DEFAULT_FROM, hi=DEFAULT_TO)


def revpar_daily(spark: SparkSession, source, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Daily occupancy, average daily rate and revenue per available room over a date range."""
    t = tables(spark, source)
    lo, hi = TF.date_lit(from_date), TF.date_lit(to_date)
    stays = t.once("reservations",
                   R.status_in(c("status"), "CheckedIn", "CheckedOut")
                   & (c("check_out_date") > lo) & (c("check_in_date") <= hi)
                   & (c("check_out_date") > c("check_in_date")))
    nights = F.datediff("check_out_date", "check_in_date")
    sold = stays.select(
        "room_id", (c("room_charge").cast("double") / nights).alias("rate"),
        F.explode(F.sequence(F.greatest(c("check_in_date"), lo),
                             F.least(F.date_sub(c("check_out_date"), 1), hi))).alias("night"))
    per_night = sold.groupBy("night").agg(F.count_distinct("room_id").alias("rooms_sold"),
                                          F.sum("rate").alias("room_revenue"))
    calendar = (t.rooms.agg(F.count(F.when(c("is_active"), 1)).alias("rooms_available"))
                .select("rooms_available", F.explode(F.sequence(lo, hi)).alias("night")))
    out = calendar.join(per_night, "night", "left").select(
        "night", "rooms_available",
        F.coalesce(c("rooms_sold"), F.lit(0)).cast("long").alias("rooms_sold"),
        F.coalesce(c("room_revenue"), F.lit(0.0)).alias("room_revenue"))
    return out.select(
        "night", "rooms_available", "rooms_sold", "room_revenue",
        (c("rooms_sold") / F.nullif(c("rooms_available"), F.lit(0))).alias("occupancy"),
        (c("room_revenue") / F.nullif(c("rooms_sold"), F.lit(0))).alias("adr"),
        (c("room_revenue") / F.nullif(c("rooms_available"), F.lit(0))).alias("revpar"))


REVPAR_DAILY_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '{lo}', DATE '{hi}' + INTERVAL 1 DAY, INTERVAL 1 DAY) x(d)),
     ra AS (SELECT count(*) FILTER (WHERE is_active) AS rooms_available FROM rooms),
     st AS (SELECT * FROM (SELECT DISTINCT * FROM reservations)
            WHERE lower(trim(status)) IN ('checkedin', 'checkedout') AND check_out_date > check_in_date),
     pn AS (SELECT cal.night, count(DISTINCT st.room_id) AS rooms_sold,
              sum(CAST(st.room_charge AS DOUBLE) / date_diff('day', st.check_in_date, st.check_out_date)) AS room_revenue
            FROM cal JOIN st ON st.check_in_date <= cal.night AND cal.night < st.check_out_date GROUP BY 1)
SELECT cal.night, ra.rooms_available, coalesce(pn.rooms_sold, 0) AS rooms_sold,
       coalesce(pn.room_revenue, 0) AS room_revenue,
       coalesce(pn.rooms_sold, 0) / nullif(ra.rooms_available, 0) AS occupancy,
       coalesce(pn.room_revenue, 0) / nullif(coalesce(pn.rooms_sold, 0), 0) AS adr,
       coalesce(pn.room_revenue, 0) / nullif(ra.rooms_available, 0) AS revpar
FROM cal CROSS JOIN ra LEFT JOIN pn ON pn.night = cal.night
""".format(lo=DEFAULT_FROM, hi=DEFAULT_TO)


def adr_by_room_type(spark: SparkSession, source) -> DataFrame:
    """Average daily rate, nights and room revenue per room type and month, with change."""
    t = tables(spark, source)
    types = catalogue(t.room_types.select("type_id", "type_name"))
    rooms = t.rooms.select("room_id", "type_id").join(types, "type_id")
    stays = (t.once("reservations", R.status_in(c("status"), "CheckedOut")
                    & (c("check_out_date") > c("check_in_date")))
             .join(rooms, "room_id"))
    monthly = (stays.groupBy("type_name", TF.month_start(c("check_in_date")).alias("month_start"))
               .agg(F.count(F.lit(1)).alias("stays"),
                    F.sum(F.datediff("check_out_date", "check_in_date")).cast("long").alias("nights"),
                    F.sum("room_charge").alias("revenue")))
    monthly = monthly.withColumn("adr", c("revenue").cast("double") / c("nights"))
    return month_over_month(monthly, ["type_name"], "month_start", "revenue", "revenue_change")


ADR_BY_ROOM_TYPE_SQL = """
WITH m AS (SELECT t.type_name, CAST(date_trunc('month', r.check_in_date) AS DATE) AS month_start,
             count(*) AS stays, sum(date_diff('day', r.check_in_date, r.check_out_date)) AS nights,
             sum(r.room_charge) AS revenue,
             CAST(sum(r.room_charge) AS DOUBLE) / sum(date_diff('day', r.check_in_date, r.check_out_date)) AS adr
           FROM (SELECT DISTINCT * FROM reservations) r JOIN rooms x ON x.room_id = r.room_id
           JOIN room_types t ON t.type_id = x.type_id
           WHERE lower(trim(r.status)) = 'checkedout' AND r.check_out_date > r.check_in_date GROUP BY ALL)
""" + _MOM_SQL.format(v="revenue", out="revenue_change", k="type_name")
