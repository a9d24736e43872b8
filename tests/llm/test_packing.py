import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from innsight.llm import packing

TEXTS = ["", None, "a", "Plain words, and it's 12 o'clock.", "  three   spaces \n\n and\ttabs  ", "naïve señor — 日本語 🙂🙂",
         "word " * 5000, " " * 3000, "x" * 3000, "  odd\u0085spaces ", "same text", "same text"]


@pytest.fixture(scope="module")
def vocabulary():
    return packing.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 9, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int, sequence_id string")


def test_pieces_hold_the_ids_of_whole_texts(spark, vocabulary, expected_ids):
    rows = packing.cut_into_pieces(docs_of(spark, TEXTS), vocabulary, 2048, with_ids=True).collect()
    for i, ids in enumerate(expected_ids):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in mine] == list(range(len(mine)))
        assert [n for r in mine for n in r["ids"]] == ids
        assert all(r["length"] == 2048 for r in mine[1:]) and len(mine) == -(-len(ids) // 2048)
        for r in mine:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())


def test_sequences_hold_every_document_once(spark, vocabulary, expected_ids):
    sequences = [r["ids"] for r in packing.token_sequences(docs_of(spark, TEXTS), vocabulary, 64).collect()]
    assert max(map(len, sequences)) <= 64
    assert sum(map(len, sequences)) == sum(map(len, expected_ids))
    assert sorted(n for s in sequences for n in s) == sorted(n for ids in expected_ids for n in ids)
    assert len(sequences) <= -(-sum(map(len, expected_ids)) // 64) + 1


def test_offsets_have_no_gaps_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES", 512)
    lengths = np.random.default_rng(5).integers(1, 101, 20_000).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    placed = packing.pack_pieces(pieces, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(placed["doc_id"]) == list(range(20_000))
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 100
    assert placed["sequence_id"].nunique() <= 1.015 * sum(lengths) / 100


def test_no_documents(spark, vocabulary):
    assert packing.pack_pieces(packing.cut_into_pieces(docs_of(spark, []), vocabulary)).collect() == []


def fewest(lengths, capacity):
    """Fewest sequences, by trying every place of every piece."""
    best = len(lengths)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for j, fill in enumerate(fills):
            if fill + lengths[i] <= capacity:
                place(i + 1, fills[:j] + [fill + lengths[i]] + fills[j + 1:])
        place(i + 1, fills + [lengths[i]])

    place(0, [])
    return best


def test_local_search_is_near_the_fewest_sequences():
    random = np.random.default_rng(3)
    extra = 0
    for _ in range(60):
        lengths = random.integers(1, 21, 9)
        sequences = packing.pack(lengths, 20)
        assert sorted(n for s in sequences for n in s) == sorted(lengths.tolist())
        assert max(map(sum, sequences)) <= 20
        extra += len(sequences) - fewest(lengths.tolist(), 20)
    assert extra <= 6
    assert packing.pack(np.array([], int), 20) == []
