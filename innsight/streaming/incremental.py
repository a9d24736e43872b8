"""Exactly-once building blocks for Structured Streaming jobs with ``foreachBatch``.

Two patterns, both safe to replay: when a query restarts, Spark re-runs the
last uncommitted micro-batch with the same id and the same input, and every
write below is keyed by that id, so a replay overwrites what it wrote before
instead of adding to it.

* ``append_new`` - append-only outputs (audit rows, alerts, a landed feed):
  rows whose key was already written by an *earlier* batch are dropped, then
  the batch overwrites its own ``batch_id`` partition. The earlier keys are
  read only from the date partitions the batch touches (a redelivery has the
  same dates as the original).

* ``KeyedRecompute`` - outputs where a late row changes earlier results (the
  current image of an entity, an audit row's previous image, a status
  history): each batch is landed by key, and the batch function is re-run over
  it and everything landed before for the keys that it holds. The result therefore
  equals the batch function over all rows received so far, however the
  stream was cut into batches or restarted.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.schemas import TABLES

DYNAMIC = {"partitionOverwriteMode": "dynamic"}
#: Up to so many keys of a batch are named in the filter that reads their landed rows.
PUSHED_KEYS = 1000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_stream(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one extract table with its declared schema.

    A folder ``source_dir/name`` (or ``name.parquet``) is streamed as a
    landing folder; a single ``name.parquet`` file beside other tables is
    picked out of ``source_dir`` by name.
    """
    schema, _ = TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for candidate in (os.path.join(source_dir, name), os.path.join(source_dir, name + ".parquet")):
        if "://" in candidate or os.path.isdir(candidate):
            return reader.parquet(candidate)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_partitions(spark: SparkSession, base: str, column: str, values: list) -> DataFrame | None:
    """Read the given partitions of a partitioned Parquet table (only those that exist).

    The table folder is listed once; only the wanted partition folders are read.
    """
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return None
    present = {st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()}
    wanted = {f"{column}={NULL_PARTITION if v is None else v}" for v in values}
    paths = [os.path.join(base, name) for name in sorted(present & wanted)]
    if not paths:
        return None
    return spark.read.option("basePath", base).parquet(*paths)


def append_new(batch: DataFrame, batch_id: int, out_dir: str, key: str, date_col: str,
               by_month: bool = False) -> None:
    """Append the batch's rows whose ``key`` no earlier batch wrote; idempotent per batch id.

    The output is partitioned by the day (or month) of ``date_col``; each
    partition of a batch is written by one task, or by several where it is
    large, so a backfill spanning years writes few files. Each file is in the
    order of ``key``.
    """
    spark = batch.sparkSession
    day = F.to_date(F.col(date_col))
    # The rows feed a collect and a write: kept for the length of this call only.
    rows = (batch.dropDuplicates([key])
            .withColumn("part_date", F.trunc(day, "month") if by_month else day)).persist()
    try:
        dates = [r[0] for r in rows.select("part_date").distinct().collect()]
        if not dates:
            # A file without rows carries the columns, so that readers find an empty table.
            (rows.drop("part_date").write.mode("overwrite")
             .parquet(os.path.join(out_dir, f"part_date={NULL_PARTITION}", f"batch_id={batch_id}")))
            return
        earlier = _read_partitions(spark, out_dir, "part_date", dates)
        new = rows
        if earlier is not None:
            seen = earlier.filter(F.col("batch_id") < batch_id).select(key)
            new = rows.join(seen, key, "left_anti")
        (new.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "part_date")
         .sortWithinPartitions("part_date", "batch_id", key)
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("part_date", "batch_id").parquet(out_dir))
    finally:
        rows.unpersist()


def read_appended(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written by ``append_new`` (without its bookkeeping columns)."""
    return spark.read.parquet(out_dir).drop("part_date", "batch_id")


class KeyedRecompute:
    """``foreachBatch`` handler that lands rows and recomputes the result of the keys that a batch holds.

    ``derive`` maps all landed rows of some keys to result rows for exactly those keys; ``result_key`` names the
    key column in the result. Each batch writes the keys it holds and their new result rows under its own id, so a
    batch with one key reads and writes that key's rows only, and a replay overwrites what it wrote before. A
    key's result is that of the last batch that held it, so rows that a late one disproves are gone. Rows are
    landed by bucket in the order of the key, which lets Parquet skip other keys. Rows without a key are left out.
    """

    def __init__(self, out_dir: str, key: str, derive: Callable[[DataFrame], DataFrame], result_key: str,
                 buckets: int = 64):
        self.out_dir = out_dir
        self.key = key
        self.derive = derive
        self.result_key = result_key
        self.buckets = buckets

    @property
    def landed(self) -> str:
        return os.path.join(self.out_dir, "landed")

    def _of_batch(self, name: str, batch_id: int) -> str:
        return os.path.join(self.out_dir, name, f"batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        # Two writes and the result read the rows: kept for the length of this call only.
        rows = batch.filter(F.col(self.key).isNotNull()).withColumn("bucket", bucket).persist()
        try:
            (rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "bucket")
             .sortWithinPartitions("bucket", "batch_id", self.key)
             .write.mode("overwrite").options(**DYNAMIC).partitionBy("bucket", "batch_id").parquet(self.landed))
            rows.select(self.key).distinct().write.mode("overwrite").parquet(self._of_batch("keys", batch_id))
            history = rows.drop("bucket")
            earlier = self._landed_by_others(rows, batch_id)
            if earlier is not None:
                history = history.unionByName(earlier.select(*history.columns))
            self.derive(history).write.mode("overwrite").parquet(self._of_batch("result", batch_id))
        finally:
            rows.unpersist()

    def _batches(self, spark: SparkSession) -> list[int]:
        """The ids of the batches that wrote their keys, in order."""
        fs, root = _fs(spark, os.path.join(self.out_dir, "keys"))
        return sorted(int(st.getPath().getName().removeprefix("batch_id=")) for st in fs.listStatus(root) if st.isDirectory())

    def _landed_by_others(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """What other batches landed for the keys of this one; None if there can't be any."""
        spark = rows.sparkSession
        if self._batches(spark) == [batch_id]:
            return None
        touched = [r[0] for r in rows.select("bucket").distinct().collect()]
        landed = _read_partitions(spark, self.landed, "bucket", touched)
        if landed is None:
            return None
        landed = landed.filter(F.col("batch_id") != batch_id)
        keys = spark.read.parquet(self._of_batch("keys", batch_id))
        few = [r[0] for r in keys.limit(PUSHED_KEYS + 1).collect()]
        if len(few) <= PUSHED_KEYS:
            landed = landed.filter(F.col(self.key).isin(few))
        return landed.join(keys, self.key, "left_semi")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current result. The keys of the first batch replace nothing, so they aren't read."""
        result = spark.read.parquet(os.path.join(self.out_dir, "result"))
        later = _read_partitions(spark, os.path.join(self.out_dir, "keys"), "batch_id", self._batches(spark)[1:])
        if later is not None:
            last = later.groupBy(F.col(self.key).alias("_key")).agg(F.max("batch_id").alias("_batch"))
            result = result.join(last, (F.col(self.result_key) == F.col("_key")) & (F.col("batch_id") < F.col("_batch")), "left_anti")
        return result.drop("batch_id")


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now with ``handler`` (a foreachBatch function), then stop.

    The checkpoint records which input files were committed, so the next run
    continues where this one stopped.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
