"""Quality rules whose thresholds adapt to each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import WORD_PATTERN, settled, table

#: Rates a document is judged by; high ones speak against it.
RATES = ("symbol_rate", "repeat_rate", "dup_line_rate")
#: Ranks at which the distribution of a rate is looked at.
RANKS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.98]
#: Bits of a packed element that hold a word's position.
POSITION_BITS = 24


def _with(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in ``words``.

    Each window becomes one number, its hash above its position. In sorted order equal windows
    are neighbours; a match of hashes is confirmed on the words. The positions found are then
    added up without counting a word twice.
    """
    low = (1 << POSITION_BITS) - 1

    def same(ws: Column, a: Column, b: Column) -> Column:
        at = [x.bitwiseAND(F.lit(low)).cast("int") for x in (a, b)]
        near = F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
        return near & (F.slice(ws, at[0] + 1, 3) == F.slice(ws, at[1] + 1, 3))

    def windows(ws: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(ws) - 3),
            lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
            .bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))

    def positions(ws: Column, packed: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(packed, lambda x, i: F.coalesce(same(ws, x, F.get(packed, i + 1)), F.lit(False))
                     | F.coalesce(same(ws, x, F.get(packed, i - 1)), F.lit(False))),
            lambda x: x.bitwiseAND(F.lit(low))))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
            lambda acc, p: F.struct(p.alias("last"), (acc["n"] + F.least(F.lit(3).cast("long"), p - acc["last"]))
                                    .alias("n")),
            lambda acc: acc["n"])

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        _with(words, lambda ws: _with(windows(ws), lambda packed: covered(positions(ws, packed)))))


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    solid = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    words = F.filter(F.split(solid, " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN))
    return (docs.select("doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
                        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                        F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"))
            .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars",
                    "n_symbols", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words")))


def gap_limit(sketch: Column, clear: float = 0.6, place: float = 0.8) -> Column:
    """Where the bulk of a rate ends and its outliers begin; null if no gap parts them.

    The gap is the widest one between neighbouring quantiles of the upper half. It has to be ``clear`` of the whole
    distance there, and the limit lies at ``place`` of the way across it, nearer to the outliers.
    """
    ranks = F.array(*[F.lit(r) for r in RANKS])

    def across(q: Column) -> Column:
        steps = F.transform(F.sequence(F.lit(1), F.lit(len(RANKS) - 1)),
                            lambda i: F.struct((F.get(q, i) - F.get(q, i - 1)).alias("gap"), F.get(q, i - 1).alias("start")))
        whole = F.get(q, F.lit(len(RANKS) - 1)) - F.get(q, F.lit(0))
        return _with(F.array_max(steps), lambda s: F.when((s["gap"] > 0) & (s["gap"] >= clear * whole), s["start"] + place * s["gap"]))

    return _with(F.kll_sketch_get_quantile_double(sketch, ranks), across)


def group_limits(rated: DataFrame, least: int = 200) -> DataFrame:
    """Limit of each rate per language and source, from KLL sketches, which merge: _lang, _source, <rate>_limit.

    A group with fewer than ``least`` documents, or without a gap of its own, has the limit of all groups together;
    without a gap there either, the limit is null.
    """
    groups = settled(rated.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]))
    together = groups.groupBy(F.lit(1)).agg(*[F.kll_merge_agg_double(r).alias(r) for r in RATES])
    whole = together.select(*[gap_limit(F.col(r)).alias(r) for r in RATES]).first() or dict.fromkeys(RATES)
    return groups.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[F.coalesce(F.when(F.col("n") >= least, gap_limit(F.col(r))), F.lit(whole[r]).cast("double"))
          .alias(f"{r}_limit") for r in RATES])


def judge(docs: DataFrame, least: int = 200) -> DataFrame:
    """Measures of every document with base_failed and kept.

    A document fails the base rule with under 50 words or with more than half of them in repeated windows. The others
    are kept unless a rate is above its limit, which adapts to their language and source (:func:`group_limits`).
    Null languages and sources form groups; a null text has no words. An empty table stays empty.
    """
    most = F.greatest("n_words", F.lit(1))
    rated = settled(measures(docs).select(
        "*", (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_rate"),
        (F.col("n_repeat_words") / most).alias("repeat_rate"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_rate")))
    within = F.lit(True)
    for r in RATES:
        within = within & F.coalesce(F.col(r) <= F.col(f"{r}_limit"), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    limits = group_limits(rated, least)
    return (rated.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & within).alias("kept")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return judge(table(spark, sf_dir, "documents"))
