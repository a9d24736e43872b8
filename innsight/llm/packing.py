"""Pack tokenised documents into as few training sequences of fixed length as possible."""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from innsight.llm.corpus import settled, table

#: How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Id that ends every document.
END = 0
#: One task packs about this many sequences, of no more than about so many pieces.
SEQUENCES, PIECES = 2048, 1 << 17
#: Sequences with room that a task hands on to the next round at most, the emptiest ones.
SPARE = 64


def load_vocabulary(path: str) -> dict[bytes, int]:
    """Ranks of a byte-level vocabulary file: a token in base 64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_into_pieces(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = 2048,
                    with_ids: bool = False) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is the ids of its text and an end id; a null or empty text is the end id alone. One
    longer than ``capacity`` is cut so that all pieces but the first are full. Repeated rows are
    documents of their own, and other columns of ``docs`` are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        for batch in batches:
            rows, spans, ids_of = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), END], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end]
                    rows.append(row)
                    spans.append((piece, start, end - start, zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids_of.append(part)
            numbers = np.array(spans, np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers[:, 0].astype(np.int32)),
                       *[pa.array(numbers[:, i]) for i in (1, 2, 3)]]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array([p.astype(np.int32) for p in ids_of], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    numbers = [StructField("piece", IntegerType()), *[StructField(c, LongType()) for c in ("start", "length", "ids_crc32")]]
    ids = [StructField("ids", ArrayType(IntegerType()))] if with_ids else []
    return docs.select("doc_id", "text").mapInArrow(cut, StructType([docs.schema["doc_id"], *numbers, *ids]))


class Search:
    """Local search over sequences, each a list of piece lengths.

    The fullest sequence that still has room takes part in exchanges with emptier ones: a piece moves
    in, or one is exchanged for one, two for one, or one for two. Each exchange carries tokens from an
    emptier to a fuller sequence, so the sum of squared fills grows, and emptier sequences run out of
    pieces. ``holders`` knows for each length, and for each sum of two lengths, which sequences offer
    it; entries that no longer hold are thrown away when they come up.
    """

    def __init__(self, sequences: list[list[int]], capacity: int):
        self.sequences, self.capacity = sequences, capacity
        self.open = [True] * len(sequences)
        self.offers = {1: 0, 2: 0}  # bit n: somebody may offer n tokens as so many pieces
        self.holders: dict[tuple[int, int], list[tuple[int, tuple[int, ...]]]] = {}
        for i in range(len(sequences)):
            self.offer(i, sequences[i])

    def offer(self, i: int, new: list[int]) -> None:
        """Offer the ``new`` pieces of sequence ``i``, alone and with each of its others."""
        lengths = set(self.sequences[i])
        groups = {(n,) for n in new} | {(min(n, m), max(n, m)) for n in set(new) for m in lengths
                                        if n != m or self.sequences[i].count(n) > 1}
        for group in groups:
            total = sum(group)
            self.holders.setdefault((len(group), total), []).append((i, group))
            self.offers[len(group)] |= 1 << total

    def best(self, count: int, most: int) -> tuple[int, int, tuple[int, ...]] | None:
        """The largest offer of ``count`` pieces with at most ``most`` tokens: tokens, sequence, pieces."""
        while total := max(0, (self.offers[count] & ((2 << most) - 1)).bit_length() - 1):
            held = self.holders[count, total]
            while held:
                i, group = held[-1]
                mine = self.sequences[i]
                if self.open[i] and all(mine.count(n) >= group.count(n) for n in group):
                    return total, i, group
                held.pop()
            self.offers[count] &= ~(1 << total)
        return None

    def fill(self, i: int) -> bool:
        """Make the exchange that fills sequence ``i`` most; false if none does."""
        mine = self.sequences[i]
        room = self.capacity - sum(mine)
        lengths = sorted(set(mine))
        ways = [((), 1), *[((n,), 1) for n in lengths]]
        more = [*[(pair, 1) for pair in combinations(lengths, 2)], *[((n,), 2) for n in lengths]]
        gain, found = 0, None
        for out, count in (*ways, *more):
            offer = self.best(count, sum(out) + room)
            if offer and offer[0] - sum(out) > gain:
                gain, found = offer[0] - sum(out), (out, *offer[1:])
                if gain == room:
                    break
        if found is None:
            return False
        out, other, come = found
        for n in out:
            mine.remove(n)
        for n in come:
            self.sequences[other].remove(n)
        mine.extend(come)
        self.sequences[other].extend(out)
        self.offer(other, list(out))
        return True

    def run(self) -> None:
        queue = [(-sum(s), i) for i, s in enumerate(self.sequences)]
        heapq.heapify(queue)
        while queue:
            fill, i = heapq.heappop(queue)
            now = sum(self.sequences[i])
            if now != -fill:  # it gave pieces away since
                heapq.heappush(queue, (-now, i))
                continue
            self.open[i] = False
            while sum(self.sequences[i]) not in (0, self.capacity) and self.fill(i):
                pass


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences of at most ``capacity`` tokens, as lists of lengths, that hold all ``lengths``.

    The search starts with every piece in a sequence of its own and ends when no exchange is left.
    """
    sequences = [[n] for n in lengths.tolist()]
    full, grown = [], True
    while grown and sequences:
        before = sum(sum(s) ** 2 for s in sequences)
        Search(sequences, capacity).run()
        grown = sum(sum(s) ** 2 for s in sequences) > before
        full += [s for s in sequences if sum(s) == capacity]
        sequences = [s for s in sequences if 0 < sum(s) < capacity]
    return full + sorted(sequences, key=sum, reverse=True)


def _packer(names: list[str], capacity: int, level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Function that packs the pieces of one task; unless ``last``, it marks its emptiest sequences as spare."""
    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequences = pack(rows.sort_values("_row")["length"].to_numpy(), capacity)
        slots = pd.DataFrame({"length": np.concatenate(sequences), "sequence_id": np.repeat(
            np.arange(len(sequences)), [len(s) for s in sequences])})
        slots["offset"] = slots.groupby("sequence_id")["length"].cumsum() - slots["length"]
        with_room = np.array([sum(s) < capacity for s in sequences])[slots["sequence_id"]]
        slots["_spare"] = (with_room & (slots["sequence_id"] >= len(sequences) - SPARE) & (not last)).astype("int64")
        slots["sequence_id"] += (level << 58) + (int(key[0]) << 22)
        # Pieces of equal length can stand for each other.
        rows = rows.sort_values(["length", "_row"], ignore_index=True)
        slots = slots.sort_values(["length", "sequence_id", "offset"], ignore_index=True)
        return pd.concat([rows[names], slots[["sequence_id", "offset", "_spare"]]], axis=1)

    return packed


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (with a column length, from 1 to ``capacity``) with sequence_id and offset.

    Full pieces are sequences of their own. The others are dealt to tasks at random, each of which packs
    a bounded number of sequences by local search. The emptiest sequences of all tasks are taken apart and
    packed again together, in ever fewer tasks, so that what the tasks can't fill doesn't add up. Offsets
    have no gaps. An empty table stays empty.
    """
    rows = settled(pieces.withColumn("_row", F.monotonically_increasing_id()))
    names = rows.columns
    schema = StructType([*rows.schema, *[StructField(c, LongType()) for c in ("sequence_id", "offset", "_spare")]])
    done = [rows.where(F.col("length") == capacity).select(
        "*", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left, level, most = rows.where(F.col("length") < capacity), 0, None
    while True:
        total = left.agg(F.sum("length").alias("tokens"), F.count("*").alias("n")).first()
        groups = max(1, -(-(total["tokens"] or 0) // (capacity * SEQUENCES)), -(-total["n"] // PIECES))
        groups = groups if most is None else min(groups, most)

        placed = settled(left.groupBy(F.pmod(F.xxhash64("_row", F.lit(level)), F.lit(groups)).alias("_group"))
                         .applyInPandas(_packer(names, capacity, level, groups == 1), schema))
        done.append(placed.where("_spare = 0").drop("_spare"))
        if groups == 1:
            break
        left, level, most = placed.where("_spare = 1").select(*names), level + 1, groups // 2
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("_row")


def token_sequences(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = 2048) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids."""
    placed = pack_pieces(cut_into_pieces(docs, vocabulary, capacity, with_ids=True), capacity)
    return placed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_pieces(cut_into_pieces(table(spark, sf_dir, "documents"), vocabulary))
