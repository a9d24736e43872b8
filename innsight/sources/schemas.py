"""Declared schemas of the hotel operations extract.

Every table is read with its schema stated up front (never inferred), so a
malformed or drifting file fails at the scan instead of silently changing a
column's type downstream. Ids are 64-bit, money is DECIMAL(10,2) (customer
spending DECIMAL(15,2)) and timestamps are zone-less (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_M = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROOM_TYPES = _schema(
    ("type_id", _L), ("type_name", _S), ("description", _S), ("base_price", _M),
    ("capacity", _I), ("amenities", _S), ("created_at", _TS), ("is_active", _B),
)

SERVICES = _schema(
    ("service_id", _L), ("category_id", _I), ("category_name", _S), ("service_name", _S),
    ("description", _S), ("price", _M), ("duration_minutes", _I), ("updated_at", _TS),
    ("is_active", _B),
)

ROOMS = _schema(
    ("room_id", _L), ("room_number", _S), ("type_id", _L), ("floor", _I), ("status", _S),
    ("notes", _S), ("created_at", _TS), ("updated_at", _TS), ("is_active", _B),
)

EMPLOYEES = _schema(
    ("employee_id", _L), ("department_id", _I), ("department_name", _S), ("role_id", _I),
    ("role_level", _I), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S),
    ("salary", _M), ("hire_date", _D), ("birth_date", _D), ("is_available", _B),
    ("is_active", _B), ("created_at", _TS), ("updated_at", _TS),
)

CUSTOMERS = _schema(
    ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("password_hash", _S), ("phone", _S), ("address", _S), ("id_number", _S), ("id_type", _S),
    ("date_of_birth", _D), ("nationality", _S), ("loyalty_points", _I),
    ("membership_tier", _S), ("total_spending", T.DecimalType(15, 2)), ("created_at", _TS),
    ("updated_at", _TS), ("is_active", _B),
)

RESERVATIONS = _schema(
    ("reservation_id", _L), ("customer_id", _L), ("room_id", _L), ("check_in_date", _D),
    ("check_out_date", _D), ("actual_check_in", _TS), ("actual_check_out", _TS),
    ("num_guests", _I), ("status", _S), ("room_charge", _M), ("service_charge", _M),
    ("tax_amount", _M), ("discount_amount", _M), ("total_amount", _M), ("paid_amount", _M),
    ("special_requests", _S), ("cancellation_reason", _S), ("cancelled_at", _TS),
    ("created_at", _TS), ("updated_at", _TS), ("created_by", _L),
)

PAYMENTS = _schema(
    ("payment_id", _L), ("reservation_id", _L), ("customer_id", _L), ("amount", _M),
    ("payment_method", _S), ("payment_date", _TS), ("status", _S), ("transaction_ref", _S),
    ("notes", _S), ("processed_by", _L), ("created_at", _TS),
)

SERVICES_USED = _schema(
    ("usage_id", _L), ("reservation_id", _L), ("service_id", _L), ("quantity", _I),
    ("unit_price", _M), ("total_price", _M), ("used_date", _TS), ("notes", _S),
    ("served_by", _L), ("status", _S), ("created_at", _TS),
)

MAINTENANCE_REQUESTS = _schema(
    ("request_id", _L), ("room_id", _L), ("assigned_to", _L), ("title", _S),
    ("description", _S), ("priority", _S), ("status", _S), ("estimated_cost", _M),
    ("actual_cost", _M), ("created_at", _TS), ("started_at", _TS), ("completed_at", _TS),
    ("created_by", _L),
)

EMPLOYEE_SHIFTS = _schema(
    ("shift_id", _L), ("employee_id", _L), ("shift_date", _D), ("start_time", _S),
    ("end_time", _S), ("actual_start", _S), ("actual_end", _S), ("status", _S), ("notes", _S),
    ("created_at", _TS),
)

CHANGE_FEED = _schema(
    ("change_id", _L), ("entity", _S), ("entity_id", _L), ("op", _S), ("changed_at", _TS),
    ("received_at", _TS), ("changed_by", _L), ("status", _S), ("customer_id", _L),
    ("room_id", _L), ("check_in_date", _D), ("check_out_date", _D), ("total_amount", _M),
    ("paid_amount", _M),
)

DESK_REQUESTS = _schema(
    ("request_id", _L), ("request_ts", _TS), ("kind", _S), ("customer_id", _L), ("room_id", _L),
    ("check_in_date", _D), ("check_out_date", _D), ("num_guests", _I), ("reservation_id", _L),
    ("amount", _M), ("payment_method", _S), ("service_id", _L), ("quantity", _I),
    ("maintenance_request_id", _L), ("actual_cost", _M), ("title", _S), ("priority", _S),
    ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S), ("reason", _S),
)

CUSTOMER_CHANGES = _schema(
    ("change_id", _L), ("customer_id", _L), ("changed_at", _TS),
    ("total_spending_before", T.DecimalType(15, 2)), ("total_spending_after", T.DecimalType(15, 2)),
)

SERVICE_PRICES = _schema(("price_id", _L), ("service_id", _L), ("valid_from", _TS), ("price", _M))

REGISTRATION_CARDS = _schema(
    ("card_id", _L), ("signed_at", _TS), ("first_name", _S), ("last_name", _S), ("email", _S),
)

LONG_STAY_REQUESTS = _schema(
    ("request_id", _L), ("customer_id", _L), ("check_in_date", _D), ("check_out_date", _D), ("room_ids", T.ArrayType(_L)),
)

#: table name -> (declared schema, key column). Keys identify a row: in tables
#: that may be delivered with repeats, rows sharing a key are exact copies.
TABLES: dict[str, tuple[T.StructType, str]] = {
    "room_types": (ROOM_TYPES, "type_id"),
    "services": (SERVICES, "service_id"),
    "rooms": (ROOMS, "room_id"),
    "employees": (EMPLOYEES, "employee_id"),
    "customers": (CUSTOMERS, "customer_id"),
    "reservations": (RESERVATIONS, "reservation_id"),
    "payments": (PAYMENTS, "payment_id"),
    "services_used": (SERVICES_USED, "usage_id"),
    "maintenance_requests": (MAINTENANCE_REQUESTS, "request_id"),
    "employee_shifts": (EMPLOYEE_SHIFTS, "shift_id"),
    "change_feed": (CHANGE_FEED, "change_id"),
    "desk_requests": (DESK_REQUESTS, "request_id"),
    "customer_changes": (CUSTOMER_CHANGES, "change_id"),
    "service_prices": (SERVICE_PRICES, "price_id"),
    "registration_cards": (REGISTRATION_CARDS, "card_id"),
    "long_stay_requests": (LONG_STAY_REQUESTS, "request_id"),
}
