"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from innsight.session import DEFAULT_CONF

HOTEL_TABLES = (
    "room_types", "services", "rooms", "employees", "customers", "reservations", "payments",
    "services_used", "maintenance_requests", "employee_shifts", "change_feed", "desk_requests",
    "customer_changes", "service_prices", "registration_cards", "long_stay_requests",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="innsight-tests-")
    builder = SparkSession.builder.master("local[4]").appName("innsight-tests")
    conf = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g"}
    for k, v in conf.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    """The small scale factor used for oracle comparisons."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Tables with nulls, repeated rows and repeated keys."""
    root = data_root()
    return os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(root, "odd")) else os.path.join(root, "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in HOTEL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
