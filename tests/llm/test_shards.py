"""Shards: near equal bytes, gapless slots, equal texts together."""

from __future__ import annotations

import zlib
from collections import defaultdict

from innsight.llm.shards import assign_shards


def check(rows, got, slack):
    sizes, slots, texts = defaultdict(int), defaultdict(list), defaultdict(set)
    text = {r[0]: r[1] or "" for r in rows}
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        raw = text[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        texts[text[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= slack and len(sizes) == 8
    return texts


def test_equal_texts_stay_together(make_docs):
    rows = [(i, f"text number {i % 400} " * (i % 400 % 9 + 1)) for i in range(1200)]
    texts = check(rows, assign_shards(make_docs(rows)).collect(), 800)
    assert all(len(s) == 1 for s in texts.values())


def test_a_group_larger_than_a_shard_is_cut(make_docs, odd_rows):
    rows = [(i, "one text that a third of all rows share") for i in range(900)]
    rows += [(i, f"own text {i} " * 3) for i in range(1000, 2500)]
    texts = check(rows, assign_shards(make_docs(rows)).collect(), 800)
    assert sum(len(s) > 1 for s in texts.values()) == 1
    got = assign_shards(make_docs(odd_rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in odd_rows)


def test_no_documents(make_docs):
    assert assign_shards(make_docs([])).count() == 0
