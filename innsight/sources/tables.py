"""Loading the extract tables.

``Tables`` is the single way queries get their input. It is built either from
a folder holding one Parquet file (or folder) per table, or from DataFrames
the caller already has (a test, an upstream job, a streaming micro-batch).

Two views of each table are offered:

* ``t.raw(name)``: the rows as delivered, for checks that must see repeats.
* ``t.once(name)`` / attribute access ``t.name``: one row per key. Extracts
  are sometimes delivered twice; rows sharing a key are exact copies, so
  keeping one row per key equals removing repeated rows, while hashing only
  the key column. The shuffle it costs is on the key that the following join
  or aggregation usually needs anyway, so Spark reuses that partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from innsight.sources.schemas import TABLES

#: Tables whose key never repeats: reading them needs no de-duplication.
UNIQUE_TABLES = frozenset(
    {"room_types", "services", "rooms", "employees", "customers", "maintenance_requests",
     "service_prices", "long_stay_requests"}
)


class Tables:
    """Lazy access to the extract tables of one folder or one set of frames."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables | Mapping[str, DataFrame]") -> "Tables":
        """Accept a folder path, an existing ``Tables`` or a mapping of frames."""
        if isinstance(source, Tables):
            return source
        if isinstance(source, Mapping):
            return cls(spark, frames=source)
        return cls(spark, folder=str(source))

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name!r} was not supplied")
        base = os.path.join(self.folder, name)
        return base + ".parquet" if os.path.exists(base + ".parquet") else base

    def raw(self, name: str) -> DataFrame:
        """The table as delivered, read with its declared schema."""
        if name not in self._frames:
            schema, _ = TABLES[name]
            self._frames[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._frames[name]

    def once(self, name: str, where=None, within: str | None = None) -> DataFrame:
        """One row per key; repeated deliveries of a row collapse to one.

        ``where`` filters before the de-duplication: copies are identical, so
        the result is the same, and the filter reaches the Parquet scan.

        ``within`` names a column the caller will group or join on next (say
        ``reservation_id`` for usages). Copies agree on it, so the rows are
        hash-partitioned on it once and de-duplicated inside those partitions;
        the following aggregation or join on that column then needs no second
        shuffle. Use it only for keys that are not hot.
        """
        df = self.raw(name)
        if where is not None:
            df = df.filter(where)
        if name in UNIQUE_TABLES:
            return df
        _, key = TABLES[name]
        if within:
            return df.repartition(within).dropDuplicates([within, key])
        return df.dropDuplicates([key])

    def replacing(self, **frames: DataFrame) -> "Tables":
        """The same tables, but for those given."""
        return Tables(self.spark, self.folder, {**self._frames, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.once(name)
        raise AttributeError(name)


def tables(spark: SparkSession, source) -> Tables:
    """Shorthand for :meth:`Tables.of`."""
    return Tables.of(spark, source)
