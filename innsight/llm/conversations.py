"""Repair the structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, or no turn
at all. Its roles are parsed with a grammar in Chomsky normal form. Nonterminal [p q] derives the turns that
lead from state p to state q, where states are START, SYSTEM, USER and ASSISTANT, named for the turn just read:

    [p q] -> [p r] [r q]        two spans side by side
    [p q] -> turn               kept, with another role, or deleted (then p = q)
    [p q] -> inserted turns     the closure of inserting user and assistant turns

A span's cell holds the least (cost, audit) of each nonterminal. As a nonterminal names the states at both of
its ends, each way to split a span gives the same cell, and one split is enough: spans of 1, 2, 4, 8 … turns are
combined bottom-up. Spans with equal turns have equal cells, so a task computes short ones once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from innsight.llm.corpus import SPACE_CLASS, settled
from innsight.operators.ordering import neighbour_within, running_within

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn whose role starts with this letter.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COSTS = {"keep": 0, "rerole": 3, "delete": 4, "insert": 3, "truncated": 3}
#: Initial behind the code of a turn that has to go.
INITIALS = str.maketrans("1234", "suax")
#: Turns that lie in one block while the codes of a conversation are gathered.
BLOCK = 4096

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(ways: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for states, way in ways:
        if states not in cell or way < cell[states]:
            cell[states] = way
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """Cell of two spans side by side."""
    return _least(((p, q), (a[0] + b[0], a[1] + b[1])) for (p, r), a in left.items() for (s, q), b in right.items()
                  if r == s)


#: Cell of the empty span: nothing, or inserted turns (a longer run of them never costs less).
_ONE = {(p, q): (COSTS["insert"], "I") for (p, role), q in NEXT.items() if role != "s"}
INSERTED = _least([*(((p, p), (0, "")) for p in range(4)), *_ONE.items(), *joined(_ONE, _ONE).items()])


def turn_cell(code: str) -> Cell:
    """Cell of one turn. Its code is the role's initial (s, u, a, or x for others): a capital if the text is
    truncated, and 1 to 4 for the same initials if the turn has to go."""
    ways = [((p, p), (COSTS["delete"], "D")) for p in range(4)]
    if not code.isdigit():
        extra = COSTS["truncated"] if code.isupper() else 0
        for (p, role), q in NEXT.items():
            if role == code.lower():
                ways.append(((p, q), (COSTS["keep"] + extra, "K")))
            if role != "s":
                ways.append(((p, q), (COSTS["rerole"] + extra, "R")))
    return joined(INSERTED, _least(ways))


@lru_cache(1 << 16)
def _short(codes: str) -> Cell:
    return _span(codes)


def _span(codes: str) -> Cell:
    if len(codes) == 1:
        return turn_cell(codes)
    half = 1 << (len(codes) - 1).bit_length() - 1
    parts = codes[:half], codes[half:]
    return joined(*[_short(p) if len(p) <= 16 else _span(p) for p in parts])


def least_repair(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; the audit has K, R, D or I for each edit in order."""
    whole = joined(_short(codes) if len(codes) <= 16 else _span(codes), INSERTED) if codes else INSERTED
    return min(whole[START, q] for q in (START, ASSISTANT) if (START, q) in whole)


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds cost, audit and illegal to conversations with their codes."""
    for rows in batches:
        found = [least_repair(c) for c in rows["codes"]]
        rows["cost"], rows["audit"] = [c for c, _ in found], [a for _, a in found]
        initials = rows["codes"].str.lower().str.translate(INITIALS)
        rows["illegal"] = [sum(c[i:i + 2] not in ("su", "ua", "au") for i in range(len(c) - 1)) for c in initials]
        yield rows


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every turn of the repaired conversations: its place, its new role if that changes, and where it was."""
    def table_of(out: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(out, columns=["conversation", "place", "new_role", "position"]).astype({"position": "Int64"})

    out = []
    for rows in batches:
        for conversation, codes, audit in zip(rows["conversation"], rows["codes"], rows["audit"]):
            state, position, place = START, 0, 0
            for edit in audit:
                role = ("assistant" if state == USER else "user") if edit in "IR" else None
                if edit != "D":
                    state = NEXT[state, role[0] if role else codes[position].lower()]
                    out.append((conversation, place, role, None if edit == "I" else position))
                    place += 1
                position += edit != "I"
            if len(out) >= 50_000:
                yield table_of(out)
                out = []
    yield table_of(out)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns (conv_id, place, role, text), and a report with one row for each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read. A null role or text counts as one
    space, and rows without conv_id are one conversation. Turns go by their number, nulls first; those with one
    number go by role, then by the start of the text. A turn is blank without a visible character, a duplicate
    if its conversation had the same role and text before, and truncated unless its last visible character
    ends a sentence; the first fault found counts. Keeping a turn costs 0, another role 3, deleting it 4, which
    blank and duplicate ones need, an empty inserted turn 3, and a truncated turn that stays 3 more. Of equally
    cheap repairs the least audit counts.

    The report has conv_id, gaps (numbers missing between the first and the last), the faults, illegal
    (neighbours whose roles can't follow each other), cost and audit. An empty table gives two empty ones.

    Copies are counted before anything is shuffled, and turns are numbered over slices of a conversation, so a
    long conversation is spread over tasks. Only its codes, one character a turn, meet in one task.
    """
    named = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"), "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    named = (named.withColumn("key1", F.xxhash64("role", "text")).withColumn("key2", F.xxhash64("text", "role")))
    last = F.substring(F.regexp_replace("text", f"{SPACE_CLASS}+\\z", ""), -1, 1)
    narrow = (named.select("conversation", "turn", "role", F.substring("text", 1, 64).alias("start"), "key1", "key2",
                           (last == "").alias("blank"), (~last.isin(*".!?")).alias("truncated"))
              .groupBy("conversation", "turn", "role", "start", "key1", "key2", "blank", "truncated")
              .agg(F.count("*").alias("copies")))
    seen = neighbour_within(narrow, ["conversation", "key1", "key2"], ["turn"], {"earlier": "copies"})
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = (F.when(F.col("blank"), "blank").when(F.col("earlier").isNotNull(), "duplicate")
             .when(F.col("truncated"), "truncated").otherwise(""))
    gone = F.translate(initial, "suax", "1234")
    first = (F.when(F.col("fault").isin("blank", "duplicate"), gone).when(F.col("fault") == "truncated", F.upper(initial))
             .otherwise(initial))
    coded = (seen.withColumn("fault", fault)
             .withColumn("codes", F.concat(first, F.repeat(gone, (F.col("copies") - 1).cast("int")))))
    order = [F.col(c) for c in ("turn", "role", "start", "key1", "key2")]
    numbered = running_within(coded, ["conversation"], order, {"position": F.col("copies")}, inclusive=False)

    def in_order(column: str, by: str) -> Column:
        pairs = F.array_sort(F.collect_list(F.struct(by, column)))
        return F.array_join(F.transform(pairs, lambda p: p[column]), "").alias("codes")

    codes = (numbered.withColumn("block", F.floor(F.col("position") / BLOCK))
             .groupBy("conversation", "block").agg(in_order("codes", "position"))
             .groupBy("conversation").agg(in_order("codes", "block")))
    extra = F.col("copies") - 1
    facts = numbered.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == "duplicate", F.col("copies")).when(F.col("fault") != "blank", extra)
              .otherwise(0)).alias("duplicate"),
        F.sum((F.col("fault") == "truncated").cast("long")).alias("truncated"))
    together = facts.join(codes, "conversation")
    report = settled(together.mapInPandas(_repairs, StructType([
        *together.schema, StructField("cost", LongType()), StructField("audit", StringType()),
        StructField("illegal", LongType())])))

    places = settled(report.select("conversation", "codes", "audit").mapInPandas(
        _places, "conversation string, place long, new_role string, position long"))
    texts = named.groupBy("conversation", "key1", "key2").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = (places.where("position IS NOT NULL")
            .join(numbered.select("conversation", "position", "key1", "key2"), ["conversation", "position"])
            .join(texts, ["conversation", "key1", "key2"])
            .select("conversation", "place", F.coalesce("new_role", "role").alias("role"), "text"))
    inserted = places.where("position IS NULL").select("conversation", "place", F.col("new_role").alias("role"),
                                                       F.lit("").alias("text"))
    conv_id = F.when(F.col("conversation") != "", F.expr("substring(conversation, 2)")).cast(
        turns.schema["conv_id"].dataType).alias("conv_id")
    return (kept.unionByName(inserted).select(conv_id, "place", "role", "text"),
            report.select(conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with repaired_sha256, of the repaired conversation as
    lines of ``role:text``. A digest needs the whole conversation in one value."""
    repaired, report = repair_conversations(turns)
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    digests = repaired.groupBy(F.col("conv_id").alias("_id")).agg(
        F.sha2(F.array_join(F.transform(lines, lambda p: p["line"]), "\n"), 256).alias("digest"))
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .withColumn("repaired_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("_id", "digest"))
