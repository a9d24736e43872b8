"""Find customers by e-mail addresses typed with mistakes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import rules as R
from innsight.sources.tables import tables

c = F.col
#: Letters of an address from which the keys are made.
PREFIX = 16


def email_key(email: Column) -> Column:
    """An address in lower case without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(R.stripped(email)), F.lit(""))


def address_rests(addresses: DataFrame, most: int = 2) -> DataFrame:
    """(email, rest) for each text left when ``most`` of the address's first letters are deleted, as a hash.

    A hash of 40 bits takes less room in a shuffle than one of 64, and the few rests that share one by chance
    only mean another pair to compare.
    """
    weights = np.random.default_rng(0).integers(1, 2**63, PREFIX - most, np.uint64)

    @F.pandas_udf("array<long>")
    def rests(emails: pd.Series) -> pd.Series:
        letters = np.array([email[:PREFIX] for email in emails], f"U{PREFIX}").view(np.uint32).reshape(-1, PREFIX).astype(np.uint64)
        hashes = [np.delete(letters, gone, axis=1) @ weights for gone in combinations(range(PREFIX), most)]
        return pd.Series(list((np.stack(hashes, axis=1) >> 24).view(np.int64)))

    return addresses.select("email", F.explode(F.array_distinct(rests("email"))).alias("rest"))


def near_addresses(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """(left_email, right_email) for all pairs of addresses within ``most`` edits, and perhaps some others.

    Two texts within k edits become equal when up to k characters of each are deleted. Their beginnings do when
    exactly k are, as letters at the end can go where fewer edits fall. Pairs that share such a rest are found by
    one equal join; no address meets all others.
    An address has over a hundred rests, which Spark's size estimate doesn't know of, so the join is told
    to sort both sides: it would otherwise send the rests through the driver to every executor.
    """
    sides = [address_rests(df, most).withColumnRenamed("email", name)
             for df, name in ((left, "left_email"), (right, "right_email"))]
    return sides[0].hint("merge").join(sides[1], "rest").select("left_email", "right_email").distinct()


def match_registration_cards(spark: SparkSession, source, most: int = 2) -> DataFrame:
    """The customer behind each hand-typed card: the one whose e-mail is nearest, within ``most`` typing errors.

    Each address is matched once, however many cards or customers have it. Cards are as many as guests,
    so no join sends them whole to every executor.
    """
    t = tables(spark, source)
    cards = t.once("registration_cards").select("card_id", email_key(c("email")).alias("email")).filter("email IS NOT NULL")
    known = (t.customers.select(email_key(c("email")).alias("email"), "customer_id").filter("email IS NOT NULL")
             .groupBy("email").agg(F.min("customer_id").alias("customer_id")))
    typed = cards.select("email").distinct().hint("merge")
    same = typed.join(known, "email").select("email", "customer_id", F.lit(0).alias("distance"))
    near = near_addresses(typed.join(known, "email", "left_anti"), known, most)
    distance = F.levenshtein("left_email", "right_email", most)
    nearest = (near.withColumn("distance", distance).filter(c("distance") >= 0).hint("merge")
               .join(known.withColumnRenamed("email", "right_email"), "right_email")
               .groupBy(c("left_email").alias("email")).agg(F.min(F.struct("distance", "customer_id")).alias("best"))
               .select("email", "best.customer_id", "best.distance"))
    return cards.hint("merge").join(same.unionByName(nearest), "email").select("card_id", "customer_id", "distance")


#: For tables small enough to compare all pairs. The distance there counts bytes, so accented letters become capitals first.
MATCH_REGISTRATION_CARDS_SQL = """
WITH k AS (SELECT DISTINCT card_id, lower(trim(email, E' \\t\\n\\r')) AS typed FROM registration_cards),
     u AS (SELECT customer_id, lower(trim(email, E' \\t\\n\\r')) AS known FROM customers),
     t AS (SELECT 'áàâäãåéèêëíìîïóòôöõúùûüçñưề' AS accented, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ!' AS plain),
     d AS (SELECT card_id, customer_id, CAST(levenshtein(translate(typed, accented, plain), translate(known, accented, plain)) AS INT)
             AS distance
           FROM k JOIN u ON typed <> '' AND known <> '' AND abs(length(typed) - length(known)) <= 2 CROSS JOIN t)
SELECT card_id, arg_min(customer_id, distance * 1000000000 + customer_id) AS customer_id, min(distance) AS distance
FROM d WHERE distance <= 2 GROUP BY card_id
"""
