"""Shared lines against a plain count over all lines."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from innsight.llm.lines import drop_shared_lines, edge_counts, shared_lines

STRIP = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_docs):
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(STRIP).translate(LOWER)].add((i, text))
    out = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if not (k := x.strip(STRIP).translate(LOWER)) or len(holders[k]) < min_docs]
        out.append((i, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return sorted(out)


def test_equals_plain_count(make_docs, odd_rows):
    rows = odd_rows + [(200 + i, f"Own line {i}\n  Subscribe NOW \r\n\nÄrger\nsubscribe now\nlast {i}") for i in range(12)]
    rows += [(300 + i, f"rare\nbody {i}\n") for i in range(3)]
    got = drop_shared_lines(make_docs(rows), min_docs=10).collect()
    assert sorted(map(tuple, got)) == plain(rows, 10)


def test_no_documents(make_docs):
    assert drop_shared_lines(make_docs([])).count() == 0


def test_runs_across_batches_and_partitions():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"line": rng.integers(0, 12, 900), "doc": rng.integers(0, 40, 900), "pos": rng.integers(0, 9, 900)})
    rows = rows.drop_duplicates().sort_values(["line", "doc", "pos"], ignore_index=True)
    docs = rows.groupby("line")["doc"].nunique()
    whole = rows[rows["line"].map(docs) >= 30][["doc", "pos"]]
    for size in (1, 7, 50, 1000):
        for cut in (0, 211, 400):
            # Equal (line, doc) rows share a partition.
            while 0 < cut < len(rows) and (rows.loc[cut, ["line", "doc"]] == rows.loc[cut - 1, ["line", "doc"]]).all():
                cut += 1
            parts = [[p.iloc[i:i + size] for i in range(0, len(p), size)] for p in (rows[:cut], rows[cut:])]
            edges = pd.concat([e for p in parts for e in edge_counts(iter(p))]).groupby("line")["docs"].sum().to_dict()
            got = pd.concat([x for p in parts for x in shared_lines(iter(p), 30, edges)])
            assert sorted(map(tuple, got.astype(int).to_numpy())) == sorted(map(tuple, whole.to_numpy()))
