"""Drop lines that many documents share.

Line hashes are range-partitioned and sorted by hash, document and position. One pass over each
partition streams the runs of equal hashes and decides which lines go. What travels back is a
compressed bitmap per document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import _SPACE, bytes_of, lowered, pieces, settled, span_hashes, table


def _line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stripped start and end, text number and position of every line; an empty text has one line."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    text = np.sort(np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1]), kind="stable")
    first = np.searchsorted(text, np.arange(n))
    position = np.arange(len(text)) - first[text]
    ends = np.where(np.append(text[1:] == text[:-1], False), np.append(starts[1:], 0) - 1, offsets[text + 1])
    solid = np.flatnonzero(~_SPACE[data])
    after = np.searchsorted(solid, starts)
    before = np.searchsorted(solid, ends) - 1
    filled = after <= before
    starts[filled], ends = solid[after[filled]], ends.copy()
    ends[filled] = solid[before[filled]] + 1
    ends[~filled] = starts[~filled]
    return starts, ends, text, position


def line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """(line hash, document key, position) of every line of at least ``min_chars`` code points.

    The hash is that of the line stripped of white space, A-Z in lower case.
    """
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = bytes_of(batch.column(1))
        for a, b in pieces(offsets):
            part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            starts, ends, text, position = _line_spans(part, own)
            points = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
            long = points[ends] - points[starts] >= max(min_chars, 1)
            hashes = span_hashes(lowered(part), starts[long], ends[long]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(keys[a + text[long]]), pa.array(position[long].astype(np.int32))],
                ["line", "doc", "pos"])


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches as arrays, each with whether a row opens a new document within its line."""
    before = (None, None)
    for pdf in batches:
        if len(pdf):
            line, doc = pdf["line"].to_numpy(), pdf["doc"].to_numpy()
            new = np.ones(len(line), bool)
            new[1:] = (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])
            new[0] = (line[0], doc[0]) != before
            before = (line[-1], doc[-1])
            yield line, doc, pdf["pos"].to_numpy(), new


def edge_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of the first and the last line of a sorted partition: all that can go on in another one."""
    first = last = None
    counts: dict[int, int] = {}
    for line, _, _, new in _runs(batches):
        first = line[0] if first is None else first
        if line[-1] != last:
            counts = {k: n for k, n in counts.items() if k == first}
            last = line[-1]
        for edge in {first, last}:
            counts[edge] = counts.get(edge, 0) + int(new[line == edge].sum())
    if counts:
        yield pd.DataFrame({"line": list(counts), "docs": list(counts.values())})


def shared_lines(batches: Iterator[pd.DataFrame], min_docs: int, edges: dict[int, int]) -> Iterator[pd.DataFrame]:
    """(document, position) of the lines found in ``min_docs`` documents or more, in one sorted pass.

    Only a run that has not reached ``min_docs`` documents yet is held back, so a line of any
    frequency streams through.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    last, seen = None, 0
    for line, doc, pos, new in _runs(batches):
        starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        counts = np.add.reduceat(new.astype(np.int64), starts)
        if line[0] == last:
            counts[0] += seen
        else:
            held = []
        totals = np.array([max(int(n), edges.get(int(h), 0)) for n, h in zip(counts, line[starts])])
        drop = np.repeat(totals >= min_docs, np.diff(np.append(starts, len(line))))
        out = [(doc[drop], pos[drop])]
        if held and drop[0]:
            out, held = held + out, []
        last, seen = line[-1], int(counts[-1])
        if not drop[-1]:
            held = (held if len(starts) == 1 else []) + [(doc[starts[-1]:], pos[starts[-1]:])]
        elif len(starts) > 1:
            held = []
        yield pd.DataFrame({"doc": np.concatenate([d for d, _ in out]), "pos": np.concatenate([p for _, p in out])})


def _bitmap(positions: np.ndarray) -> bytes:
    bits = np.zeros(int(positions.max()) + 1, bool)
    bits[positions] = True
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Lose every line that at least ``min_docs`` documents hold: doc_id, n_lines, n_dropped, kept.

    Lines are compared stripped of white space and without the case of A-Z; those under
    ``min_chars`` code points stay. A null or empty text is one empty line and a repeated row
    counts once. ``kept`` is what is left of the text, lines joined by a line feed.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    lines = keyed.select("doc", "text").mapInArrow(lambda it: line_keys(it, min_chars), "line long, doc long, pos int")
    ranged = settled(lines.repartitionByRange("line", "doc").sortWithinPartitions("line", "doc", "pos"))
    # Two rows per partition at most.
    edges = {r["line"]: r["docs"] for r in ranged.mapInPandas(edge_counts, "line long, docs long")
             .groupBy("line").agg(F.sum("docs").alias("docs")).collect()}

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        return positions.map(_bitmap)

    marks = (ranged.mapInPandas(lambda it: shared_lines(it, min_docs, edges), "doc long, pos int")
             .groupBy("doc").agg(F.collect_set("pos").alias("at")).select("doc", bitmap("at").alias("dropped")))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, packed in zip(pdf["text"], pdf["dropped"]):
                text = text if isinstance(text, str) else ""
                gone = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))) if packed else ()
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(len(gone))
                if len(gone):
                    gone = set(gone.tolist())
                    text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
                kept.append(text)
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_lines": n_lines, "n_dropped": n_dropped, "kept": kept})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (keyed.join(marks, "doc", "left").select("doc_id", "text", "dropped")
            .mapInPandas(keep, f"doc_id {kind}, n_lines long, n_dropped long, kept string"))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the SHA-256 of what stays of every document: doc_id, n_lines, n_dropped, kept_sha256."""
    return drop_shared_lines(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
