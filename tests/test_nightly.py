"""Nightly jobs write the tables that their decisions change. All guests and payments are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from innsight.plans import  quality

TODAY, AT = dt.date(2025, 7, 1), dt.datetime(2025, 6, 30, 15)


def test_cleaning_loads_write_both_tables(spark, odd_dir, tmp_path):
    for name in ("reservations", "service_usage", "payments"):
        load, classify = getattr(quality, f"load_{name}"), getattr(quality, f"classify_{name}")
        out = str(tmp_path / name)
        sizes = [(load(spark, odd_dir, out).count(), spark.read.parquet(f"{out}/quarantine").count()) for _ in range(2)]
        whole = classify(spark, odd_dir)
        bad = whole.filter("reason IS NOT NULL").count()
        assert sizes == [(whole.count() - bad, bad)] * 2
    out = str(tmp_path / "rules")
    assert quality.write_rule_quarantine(spark, odd_dir, out).count() == quality.check_rule_violations(spark, odd_dir).count()
