"""Prepare a text corpus for training: one table of documents through five stages.

Each stage works on all that the one before it kept, written as Parquet and read again. All but the
last return the columns of ``documents``; the last returns where each document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.corpus import table
from innsight.llm.language import NOISE_BITS, UNDETERMINED, identify, learn_languages
from innsight.llm.leaks import find_leaks
from innsight.llm.mixing import mixed_documents
from innsight.llm.ngrams import near_equal_documents
from innsight.llm.shards import assign_shards
from innsight.session import run_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``ids``."""
    gone = ids.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti")


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language: those without a letter, and noise that no language explains, go."""
    found = identify(docs, learn_languages(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("bits_per_byte") >= NOISE_BITS)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-equal ones."""
    first = (near_equal_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("_first")).distinct())
    same = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
            .withColumn("_nth", F.row_number().over(same)).where("_nth = 1").drop("_nth"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _without(docs, find_leaks(docs, table(spark, sf_dir, "benchmark")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources; a document that the mix repeats is there as often."""
    return mixed_documents(docs)


def dealt_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return assign_shards(docs).select("doc_id", "size", "text_crc32", "shard", "slot")


STAGES = [
    ("language", in_a_language),
    ("near-equal documents", one_of_each_group),
    ("benchmark", without_benchmark),
    ("source mix", mixed_by_source),
    ("shards", dealt_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
