"""Data-quality checks and cleaning loads compared with their SQL statements."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from innsight.plans import quality as qa
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (qa.key_violations, qa.KEY_VIOLATIONS_SQL),
    (qa.orphan_references, qa.ORPHAN_REFERENCES_SQL),
    (qa.check_rule_violations, qa.CHECK_RULE_VIOLATIONS_SQL),
    (qa.missing_required_values, qa.MISSING_REQUIRED_VALUES_SQL),
    (qa.reservation_defaults, qa.RESERVATION_DEFAULTS_SQL),
    (qa.ingest_reservations, qa.INGEST_RESERVATIONS_SQL),
    (qa.ingest_service_usage, qa.INGEST_SERVICE_USAGE_SQL),
    (qa.ingest_payments, qa.INGEST_PAYMENTS_SQL),
    (qa.duplicate_customer_emails, qa.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (qa.duplicate_phone_registrations, qa.DUPLICATE_PHONE_REGISTRATIONS_SQL),
    (qa.access_policy_violations, qa.ACCESS_POLICY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quality_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def test_cleaning_load_is_repeatable(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="load-"), "payments")
    qa.load_payments(spark, odd_dir, out)
    first = sorted(spark.read.parquet(f"{out}/clean").collect())
    assert spark.read.parquet(f"{out}/quarantine").filter("reason IS NULL").count() == 0
    qa.load_payments(spark, odd_dir, out)
    assert sorted(spark.read.parquet(f"{out}/clean").collect()) == first
    total = qa.classify_payments(spark, odd_dir).count()
    assert len(first) + spark.read.parquet(f"{out}/quarantine").count() == total


def test_clean_and_quarantined_rows_come_from_one_pass(spark):
    """A check with another answer each time still puts each row into exactly one of the tables."""
    toss = F.udf(lambda: random.choice([None, "tails"]), "string").asNondeterministic()
    out = tempfile.mkdtemp(prefix="split-")
    clean = qa.write_split(spark.range(500).withColumn("reason", toss()), out, F.lit(dt.date(2025, 1, 1)))
    assert sorted(r.id for r in clean.union(spark.read.parquet(f"{out}/quarantine").select("id")).collect()) == list(range(500))
