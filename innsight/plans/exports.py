"""Exports of guest data for analysis without personal details.

The source keeps password hashes, phone numbers and identity document
numbers; analysts need none of them. The export replaces the e-mail by a
keyed digest (of the trimmed, lower-cased address, so duplicates still
match, but nobody without the key can test an address), keeps only the last
four characters of phone and document numbers, and drops names, password
hash and address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.tables import tables

c = F.col


def _last4(col: Column) -> Column:
    t = F.trim(col)
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("****"), F.substring(t, -4, 4)))


def customer_export(spark: SparkSession, source, key: str) -> DataFrame:
    """Customers for analysis: e-mail hashed with the secret ``key``, phone and document number masked, no names."""
    t = tables(spark, source)
    inner = F.sha2(F.concat(F.lit(key), F.lower(F.trim(c("email")))), 256)
    return t.customers.select(
        "customer_id", F.sha2(F.concat(F.lit(key), inner), 256).alias("email_hash"),
        _last4(c("phone")).alias("phone_masked"), "id_type", _last4(c("id_number")).alias("id_number_masked"),
        "nationality", "membership_tier", "loyalty_points", "total_spending", "created_at", "is_active")


#: The key goes in place of {key}.
CUSTOMER_EXPORT_SQL = """
SELECT customer_id, sha256('{key}' || sha256('{key}' || lower(trim(email)))) AS email_hash,
  CASE WHEN phone IS NULL THEN NULL ELSE '****' || right(trim(phone), 4) END AS phone_masked, id_type,
  CASE WHEN id_number IS NULL THEN NULL ELSE '****' || right(trim(id_number), 4) END AS id_number_masked,
  nationality, membership_tier, loyalty_points, total_spending, created_at, is_active
FROM customers
"""
