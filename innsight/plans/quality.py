"""Data-quality checks from the declared constraints, and the cleaning loads.

Parquet enforces none of the source's keys, references, value rules or
defaults, so they are checked as jobs: duplicate keys (group and count),
orphan references (anti-joins), value rules (one array of failed rule names
per row) and required columns (one pass per table). The ingest loads apply
the same rules to split an extract into a clean table and a quarantine.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.session import run_dir
from innsight.sources.schemas import TABLES
from innsight.sources.tables import tables

c = F.col

CHECKED_TABLES = ("room_types", "services", "rooms", "employees", "customers", "reservations",
                  "payments", "services_used", "maintenance_requests", "employee_shifts")


def _in_ci(col: str, values: tuple[str, ...]) -> Column:
    """Case-insensitive list membership (spaces are significant)."""
    return F.lower(c(col)).isin([v.lower() for v in values])


# Declared value rules: table -> [(rule name, predicate)]. A rule fails only when
# its predicate is false; a null predicate passes, as a CHECK constraint does.
# Predicates are built on use, since Columns need a running session.
VALUE_RULES: dict[str, list[tuple[str, Callable[[], Column]]]] = {
    "room_types": [("type_price", lambda: c("base_price") > 0), ("type_capacity", lambda: c("capacity") > 0)],
    "customers": [
        ("cust_id_type", lambda: _in_ci("id_type", ("Passport", "ID Card", "Driver License"))),
        ("cust_points", lambda: c("loyalty_points") >= 0),
        ("cust_tier", lambda: _in_ci("membership_tier", ("Bronze", "Silver", "Gold", "Platinum"))),
    ],
    "employees": [("emp_salary", lambda: c("salary") >= 0)],
    "rooms": [("room_status", lambda: _in_ci("status", ("Available", "Occupied", "Maintenance", "Cleaning", "Reserved")))],
    "services": [("svc_price", lambda: c("price") >= 0)],
    "reservations": [
        ("res_guests", lambda: c("num_guests") > 0),
        ("res_status", lambda: _in_ci("status", R.RESERVATION_STATUSES)),
        ("res_dates", lambda: c("check_out_date") > c("check_in_date")),
    ],
    "payments": [
        ("pay_amount", lambda: c("amount") > 0),
        ("pay_method", lambda: _in_ci("payment_method", ("Cash", "Credit Card", "Debit Card", "Bank Transfer",
                                                 "Mobile Payment"))),
        ("pay_status", lambda: _in_ci("status", ("Pending", "Completed", "Failed", "Refunded", "Partial"))),
    ],
    "services_used": [
        ("use_quantity", lambda: c("quantity") > 0),
        ("use_status", lambda: _in_ci("status", ("Pending", "InProgress", "Completed", "Cancelled"))),
    ],
    "maintenance_requests": [
        ("req_priority", lambda: _in_ci("priority", ("Low", "Medium", "High", "Critical"))),
        ("req_status", lambda: _in_ci("status", ("Open", "InProgress", "Completed", "Cancelled"))),
    ],
    "employee_shifts": [("shift_status", lambda: _in_ci("status", ("Scheduled", "InProgress", "Completed", "Absent",
                                                            "Cancelled")))],
}

# Declared references: (child table, child column, parent table, parent key).
REFERENCES = (
    ("rooms", "type_id", "room_types", "type_id"),
    ("reservations", "customer_id", "customers", "customer_id"),
    ("reservations", "room_id", "rooms", "room_id"),
    ("reservations", "created_by", "employees", "employee_id"),
    ("payments", "reservation_id", "reservations", "reservation_id"),
    ("payments", "customer_id", "customers", "customer_id"),
    ("payments", "processed_by", "employees", "employee_id"),
    ("services_used", "reservation_id", "reservations", "reservation_id"),
    ("services_used", "service_id", "services", "service_id"),
    ("services_used", "served_by", "employees", "employee_id"),
    ("maintenance_requests", "room_id", "rooms", "room_id"),
    ("maintenance_requests", "assigned_to", "employees", "employee_id"),
    ("maintenance_requests", "created_by", "employees", "employee_id"),
    ("employee_shifts", "employee_id", "employees", "employee_id"),
)

# Columns the source declares NOT NULL (keys excluded).
REQUIRED_COLUMNS = {
    "room_types": ("type_name", "base_price", "capacity"),
    "services": ("category_id", "service_name", "price"),
    "rooms": ("room_number", "type_id", "floor"),
    "employees": ("department_id", "first_name", "last_name", "email", "hire_date"),
    "customers": ("first_name", "last_name", "email"),
    "reservations": ("customer_id", "room_id", "check_in_date", "check_out_date"),
    "payments": ("reservation_id", "customer_id", "amount", "payment_method"),
    "services_used": ("reservation_id", "service_id", "unit_price", "total_price"),
    "maintenance_requests": ("room_id", "title"),
    "employee_shifts": ("employee_id", "shift_date", "start_time", "end_time"),
}

# Unique keys besides the primary keys; e-mails compare trimmed and lower-cased.
UNIQUE_KEYS = (
    ("rooms", "room_number", False),
    ("room_types", "type_name", False),
    ("employees", "email", True),
    ("customers", "email", True),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(spark: SparkSession, source) -> DataFrame:
    """Values of primary and unique keys that occur in more than one delivered row."""
    t = tables(spark, source)
    parts = []
    for name in CHECKED_TABLES:
        key = TABLES[name][1]
        parts.append(t.raw(name).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_name"),
                                        c(key).cast("string").alias("key_value")))
    for name, col, is_email in UNIQUE_KEYS:
        v = F.lower(F.trim(c(col))) if is_email else c(col)
        parts.append(t.raw(name).select(F.lit(name).alias("table_name"), F.lit(col).alias("key_name"),
                                        v.cast("string").alias("key_value")))
    return (_union(parts).filter(c("key_value").isNotNull())
            .groupBy("table_name", "key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(c("occurrences") > 1))


def _key_violations_sql() -> str:
    parts = [f"SELECT '{n}' AS table_name, '{TABLES[n][1]}' AS key_name, CAST({TABLES[n][1]} AS VARCHAR) AS key_value FROM {n}"
             for n in CHECKED_TABLES]
    parts += [f"SELECT '{n}', '{col}', CAST({'lower(trim(' + col + '))' if e else col} AS VARCHAR) FROM {n}"
              for n, col, e in UNIQUE_KEYS]
    return ("WITH k AS (" + "\nUNION ALL ".join(parts) + ")\nSELECT table_name, key_name, key_value, count(*) AS occurrences "
            "FROM k WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1")


KEY_VIOLATIONS_SQL = _key_violations_sql()


def orphan_references(spark: SparkSession, source) -> DataFrame:
    """Foreign-key values that point to no parent row, with the number of child rows holding each."""
    t = tables(spark, source)
    parts = []
    for child, col, parent, key in REFERENCES:
        keys = t.raw(parent).select(c(key).alias(col)).distinct()
        orphans = (t.once(child, c(col).isNotNull()).select(col)
                   .join(keys, col, "left_anti")
                   .groupBy(c(col).alias("missing_value")).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                    "missing_value", "rows"))
    return _union(parts)


ORPHAN_REFERENCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{ch}' AS child_table, '{col}' AS child_column, {col} AS missing_value, count(*) AS rows "
    f"FROM (SELECT DISTINCT * FROM {ch}) x WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {key} FROM {pa} WHERE {key} IS NOT NULL) GROUP BY {col}"
    for ch, col, pa, key in REFERENCES)


def check_rule_violations(spark: SparkSession, source) -> DataFrame:
    """Rows that break declared value rules, with every rule each row breaks."""
    t = tables(spark, source)
    parts = []
    for name, rules in VALUE_RULES.items():
        key = TABLES[name][1]
        failed = F.array_compact(F.array(*[F.when(~pred(), F.lit(rule)) for rule, pred in rules]))
        parts.append(t.once(name).select(F.lit(name).alias("table_name"), c(key).alias("row_id"),
                                         F.array_sort(failed).alias("failed_rules")))
    return _union(parts).filter(F.size("failed_rules") > 0)


def _rule_sql(name: str) -> str:
    preds = {
        "type_price": "base_price > 0", "type_capacity": "capacity > 0",
        "cust_id_type": "lower(id_type) IN ('passport', 'id card', 'driver license')",
        "cust_points": "loyalty_points >= 0",
        "cust_tier": "lower(membership_tier) IN ('bronze', 'silver', 'gold', 'platinum')",
        "emp_salary": "salary >= 0",
        "room_status": "lower(status) IN ('available', 'occupied', 'maintenance', 'cleaning', 'reserved')",
        "svc_price": "price >= 0", "res_guests": "num_guests > 0",
        "res_status": "lower(status) IN ('pending', 'confirmed', 'checkedin', 'checkedout', 'cancelled', 'noshow')",
        "res_dates": "check_out_date > check_in_date", "pay_amount": "amount > 0",
        "pay_method": "lower(payment_method) IN ('cash', 'credit card', 'debit card', 'bank transfer', 'mobile payment')",
        "pay_status": "lower(status) IN ('pending', 'completed', 'failed', 'refunded', 'partial')",
        "use_quantity": "quantity > 0",
        "use_status": "lower(status) IN ('pending', 'inprogress', 'completed', 'cancelled')",
        "req_priority": "lower(priority) IN ('low', 'medium', 'high', 'critical')",
        "req_status": "lower(status) IN ('open', 'inprogress', 'completed', 'cancelled')",
        "shift_status": "lower(status) IN ('scheduled', 'inprogress', 'completed', 'absent', 'cancelled')",
    }
    return preds[name]


CHECK_RULE_VIOLATIONS_SQL = "WITH v AS (" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, {TABLES[n][1]} AS row_id, list_sort(list_filter([" +
    ", ".join(f"CASE WHEN NOT ({_rule_sql(r)}) THEN '{r}' END" for r, _ in rules) +
    f"], lambda x: x IS NOT NULL)) AS failed_rules FROM (SELECT DISTINCT * FROM {n})"
    for n, rules in VALUE_RULES.items()) + ")\nSELECT * FROM v WHERE len(failed_rules) > 0"


def missing_required_values(spark: SparkSession, source) -> DataFrame:
    """Null counts of every required column (one scan per table; zero counts included)."""
    t = tables(spark, source)
    parts = []
    for name, cols in REQUIRED_COLUMNS.items():
        counts = t.once(name).agg(*[F.count(F.when(c(x).isNull(), 1)).alias(x) for x in cols])
        stack = ", ".join(f"'{x}', `{x}`" for x in cols)
        parts.append(counts.selectExpr(f"'{name}' AS table_name",
                                       f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    return _union(parts)


MISSING_REQUIRED_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows "
    f"FROM (SELECT DISTINCT * FROM {n})"
    for n, cols in REQUIRED_COLUMNS.items() for col in cols)


# Declared column defaults of reservations.
RESERVATION_DEFAULTS = {"num_guests": 1, "status": "Pending", "room_charge": "0.00", "service_charge": "0.00",
                        "tax_amount": "0.00", "discount_amount": "0.00", "total_amount": "0.00",
                        "paid_amount": "0.00"}


def reservation_defaults(spark: SparkSession, source) -> DataFrame:
    """Reservations with the declared defaults filled in where values are missing."""
    t = tables(spark, source)
    res = t.once("reservations")
    out = []
    for col in ("reservation_id", "customer_id", "room_id", "check_in_date", "check_out_date", "num_guests",
                "status", "room_charge", "service_charge", "tax_amount", "discount_amount", "total_amount",
                "paid_amount"):
        if col in RESERVATION_DEFAULTS:
            d = RESERVATION_DEFAULTS[col]
            lit = R.dec(d) if isinstance(d, str) and "." in d else F.lit(d)
            out.append(F.coalesce(c(col), lit).cast(res.schema[col].dataType).alias(col))
        else:
            out.append(c(col))
    return res.select(*out)


RESERVATION_DEFAULTS_SQL = """
SELECT reservation_id, customer_id, room_id, check_in_date, check_out_date, coalesce(num_guests, 1) AS num_guests,
  coalesce(status, 'Pending') AS status, coalesce(room_charge, 0) AS room_charge,
  coalesce(service_charge, 0) AS service_charge, coalesce(tax_amount, 0) AS tax_amount,
  coalesce(discount_amount, 0) AS discount_amount, coalesce(total_amount, 0) AS total_amount,
  coalesce(paid_amount, 0) AS paid_amount
FROM (SELECT DISTINCT * FROM reservations)
"""


# --------------------------------------------------------------------------- cleaning loads

def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _exists(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select(col).distinct().withColumn(flag, F.lit(True))


def classify_reservations(spark: SparkSession, source) -> DataFrame:
    """Reservation extract (repeats once) with the canonical status and a quarantine reason (null = clean)."""
    t = tables(spark, source)
    res = (t.once("reservations")
           .join(_exists(t.customers, "customer_id", "_cust"), "customer_id", "left")
           .join(_exists(t.rooms, "room_id", "_room"), "room_id", "left")
           .withColumn("_status", R.canonical_status(c("status"))))
    reason = _first_reason([
        ("bad_status", c("_status").isNull()),
        ("bad_dates", ~(c("check_out_date") > c("check_in_date"))),
        ("bad_guests", c("num_guests") <= 0),
        ("unknown_customer", c("_cust").isNull()),
        ("unknown_room", c("_room").isNull()),
    ])
    cols = [c("_status").alias("status") if f.name == "status" else c(f.name) for f in TABLES["reservations"][0]]
    return res.select(*cols, reason.alias("reason"))


def ingest_reservations(spark: SparkSession, source) -> DataFrame:
    """Clean reservations: declared schema, repeats removed, status normalised, bad rows left out."""
    return load_reservations(spark, source, run_dir(spark, "clean-reservations"))


INGEST_RESERVATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reservations),
     s AS (SELECT r.*, CASE lower(trim(r.status)) WHEN 'pending' THEN 'Pending' WHEN 'confirmed' THEN 'Confirmed'
             WHEN 'checkedin' THEN 'CheckedIn' WHEN 'checkedout' THEN 'CheckedOut' WHEN 'cancelled' THEN 'Cancelled'
             WHEN 'noshow' THEN 'NoShow' END AS st FROM r)
SELECT reservation_id, customer_id, room_id, check_in_date, check_out_date, actual_check_in, actual_check_out,
       num_guests, st AS status, room_charge, service_charge, tax_amount, discount_amount, total_amount, paid_amount,
       special_requests, cancellation_reason, cancelled_at, created_at, updated_at, created_by
FROM s
WHERE st IS NOT NULL AND check_out_date > check_in_date AND coalesce(num_guests > 0, true)
  AND customer_id IN (SELECT customer_id FROM customers) AND room_id IN (SELECT room_id FROM rooms)
"""

USAGE_STATUSES = ("Pending", "InProgress", "Completed", "Cancelled")
PAYMENT_METHODS = ("Cash", "Credit Card", "Debit Card", "Bank Transfer", "Mobile Payment", "Refund")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed", "Refunded", "Partial")


def classify_service_usage(spark: SparkSession, source) -> DataFrame:
    """Usage extract (repeats once) with a quarantine reason (null = clean)."""
    t = tables(spark, source)
    use = (t.once("services_used")
           .join(_exists(t.raw("reservations"), "reservation_id", "_res"), "reservation_id", "left")
           .join(_exists(t.services, "service_id", "_svc"), "service_id", "left"))
    reason = _first_reason([
        ("bad_quantity", c("quantity").isNull() | (c("quantity") <= 0)),
        ("bad_status", c("status").isNull() | ~c("status").isin(*USAGE_STATUSES)),
        ("bad_total", c("total_price") != c("unit_price") * c("quantity")),
        ("unknown_reservation", c("_res").isNull()),
        ("unknown_service", c("_svc").isNull()),
    ])
    return use.select(*[f.name for f in TABLES["services_used"][0]], reason.alias("reason"))


def ingest_service_usage(spark: SparkSession, source) -> DataFrame:
    """Clean service usages: repeats removed, bad rows left out."""
    return load_service_usage(spark, source, run_dir(spark, "clean-service-usage"))


INGEST_SERVICE_USAGE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM services_used) u
WHERE quantity IS NOT NULL AND quantity > 0 AND status IN ('Pending', 'InProgress', 'Completed', 'Cancelled')
  AND total_price = unit_price * quantity
  AND reservation_id IN (SELECT reservation_id FROM reservations) AND service_id IN (SELECT service_id FROM services)
"""


def classify_payments(spark: SparkSession, source) -> DataFrame:
    """Payment extract (repeats once) with a quarantine reason (null = clean)."""
    t = tables(spark, source)
    pay = (t.once("payments")
           .join(_exists(t.raw("reservations"), "reservation_id", "_res"), "reservation_id", "left"))
    refund = c("payment_method") == "Refund"
    reason = _first_reason([
        ("zero_amount", c("amount") == 0),
        ("bad_method", c("payment_method").isNull() | ~c("payment_method").isin(*PAYMENT_METHODS)),
        ("bad_sign", (refund & (c("amount") > 0)) | (~refund & (c("amount") < 0))),
        ("bad_status", c("status").isNull() | ~c("status").isin(*PAYMENT_STATUSES)),
        ("unknown_reservation", c("_res").isNull()),
    ])
    return pay.select(*[f.name for f in TABLES["payments"][0]], reason.alias("reason"))


def ingest_payments(spark: SparkSession, source) -> DataFrame:
    """Clean payment ledger: repeats removed, invalid rows left out (refunds are negative by intent)."""
    return load_payments(spark, source, run_dir(spark, "clean-payments"))


INGEST_PAYMENTS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM payments)
WHERE amount <> 0
  AND payment_method IN ('Cash', 'Credit Card', 'Debit Card', 'Bank Transfer', 'Mobile Payment', 'Refund')
  AND NOT (payment_method = 'Refund' AND amount > 0) AND NOT (payment_method <> 'Refund' AND amount < 0)
  AND status IN ('Pending', 'Completed', 'Failed', 'Refunded', 'Partial')
  AND reservation_id IN (SELECT reservation_id FROM reservations)
"""


def write_split(classified: DataFrame, out_dir: str, month_of: Column) -> DataFrame:
    """Write the clean rows partitioned by month and the quarantined rows with their reason; return the clean ones.

    Overwrites both tables, so rerunning on the same input leaves the same tables.
    """
    # Both writes take their rows from one pass, kept for the length of this call: on disk, as extracts may exceed memory.
    rows = classified.persist(StorageLevel.DISK_ONLY)
    try:
        clean = rows.filter(c("reason").isNull()).drop("reason")
        (clean.withColumn("month", F.date_format(month_of, "yyyy-MM")).hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/clean"))
        rows.filter(c("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        rows.unpersist()
    return classified.sparkSession.read.schema(clean.schema).parquet(f"{out_dir}/clean").select(*clean.columns)


def load_reservations(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Cleaning load of reservations, clean table partitioned by check-in month."""
    return write_split(classify_reservations(spark, source), out_dir, c("check_in_date"))


def load_service_usage(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Cleaning load of service usages, clean table partitioned by usage month."""
    return write_split(classify_service_usage(spark, source), out_dir, c("used_date"))


def load_payments(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Cleaning load of payments, clean ledger partitioned by payment month."""
    return write_split(classify_payments(spark, source), out_dir, c("payment_date"))


# --------------------------------------------------------------------------- duplicates and access

def duplicate_customer_emails(spark: SparkSession, source) -> DataFrame:
    """Customers sharing an e-mail address once case and surrounding spaces are ignored."""
    t = tables(spark, source)
    groups = (t.customers.select(F.lower(F.trim(c("email"))).alias("email_key"), "customer_id")
              .filter(c("email_key").isNotNull())
              .groupBy("email_key")
              .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids")))
    return (groups.withColumn("customers", F.size("customer_ids").cast("long"))
            .filter(c("customers") >= 2)
            .select("email_key", "customers", "customer_ids", F.array_min("customer_ids").alias("keep_id")))


DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_key, count(DISTINCT customer_id) AS customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids, min(customer_id) AS keep_id
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""


def duplicate_phone_registrations(spark: SparkSession, source) -> DataFrame:
    """Registration requests whose phone number already belongs to a customer."""
    t = tables(spark, source)
    phones = (t.customers.select(F.trim(c("phone")).alias("_phone"), "customer_id")
              .filter(c("_phone").isNotNull())
              .groupBy("_phone").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids")))
    req = t.once("desk_requests", (c("kind") == "register") & c("phone").isNotNull())
    return (req.withColumn("_phone", F.trim(c("phone"))).join(phones, "_phone")
            .select("request_id", "phone", "customer_ids"))


DUPLICATE_PHONE_REGISTRATIONS_SQL = """
SELECT q.request_id, q.phone, list_sort(list(DISTINCT c.customer_id)) AS customer_ids
FROM (SELECT DISTINCT request_id, phone FROM desk_requests WHERE kind = 'register' AND phone IS NOT NULL) q
JOIN customers c ON trim(c.phone) = trim(q.phone)
GROUP BY ALL
"""

# Role level an action requires.
ACTION_LEVELS = {"payments": ("processed_by", "payment_id", 50), "services_used": ("served_by", "usage_id", 30)}


def access_policy_violations(spark: SparkSession, source) -> DataFrame:
    """Actions recorded against employees whose role level is below what the action requires."""
    t = tables(spark, source)
    emp = t.employees.select("employee_id", "role_level", F.lit(True).alias("_known"))
    parts = []
    for table, (actor, row_id, level) in ACTION_LEVELS.items():
        acts = t.once(table, c(actor).isNotNull()).select(c(row_id).alias("row_id"), c(actor).alias("employee_id"))
        v = (acts.join(emp, "employee_id", "left")
             .filter(c("_known").isNull() | c("role_level").isNull() | (c("role_level") < level)))
        parts.append(v.select(F.lit(table).alias("source"), "row_id", "employee_id", "role_level",
                              F.lit(level).alias("required_level")))
    return _union(parts)


ACCESS_POLICY_VIOLATIONS_SQL = """
SELECT 'payments' AS source, p.payment_id AS row_id, p.processed_by AS employee_id, e.role_level, 50 AS required_level
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN employees e ON e.employee_id = p.processed_by
WHERE p.processed_by IS NOT NULL AND (e.employee_id IS NULL OR e.role_level IS NULL OR e.role_level < 50)
UNION ALL
SELECT 'services_used', u.usage_id, u.served_by, e.role_level, 30
FROM (SELECT DISTINCT * FROM services_used) u LEFT JOIN employees e ON e.employee_id = u.served_by
WHERE u.served_by IS NOT NULL AND (e.employee_id IS NULL OR e.role_level IS NULL OR e.role_level < 30)
"""


def ingest_quarantine(spark: SparkSession, source) -> DataFrame:
    """Rows the cleaning loads of reservations, service usages and payments set aside, with the reason."""
    parts = [
        classify_reservations(spark, source).select(F.lit("reservations").alias("table_name"),
                                                    c("reservation_id").alias("row_id"), "reason"),
        classify_service_usage(spark, source).select(F.lit("services_used").alias("table_name"),
                                                     c("usage_id").alias("row_id"), "reason"),
        classify_payments(spark, source).select(F.lit("payments").alias("table_name"),
                                                c("payment_id").alias("row_id"), "reason"),
    ]
    return _union(parts).filter(c("reason").isNotNull())


def write_rule_quarantine(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Write the rows that break value rules, with their rule names, as a quarantine table by source table."""
    broken = check_rule_violations(spark, source)
    broken.hint("rebalance", "table_name").write.mode("overwrite").partitionBy("table_name").parquet(out_dir)
    return spark.read.schema(broken.schema).parquet(out_dir).select(*broken.columns)


def quarantine_rule_violations(spark: SparkSession, source) -> DataFrame:
    """The quarantine table of a check of all value rules."""
    return write_rule_quarantine(spark, source, run_dir(spark, "quarantine"))
