"""The stages one after the other: what they drop, what they keep and which columns they return."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_stages(spark, make_docs, odd_rows, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]
    new = lambda n: " ".join(rng.choices(words, k=n))
    passage = new(40)
    rows = odd_rows + [(1000 + i, new(120), "en", "a") for i in range(60)]
    rows += [(2000 + i, rows[-1][1] + f" {i}", "en", "b") for i in range(5)] + [(3000, f"{new(80)} {passage} {new(80)}", "en", "c")]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = make_docs(rows), []
    for name, stage in pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    assert not {100, 101, 102, 103} & set(kept[0]) and {*range(1000, 1060)} <= set(kept[0])
    assert not {*range(2000, 2005), 105} & set(kept[1]) and {*range(1000, 1060)} <= set(kept[1])
    assert len(kept[1]) == len(set(kept[1]))
    assert set(kept[1]) - set(kept[2]) == {3000}
    last = pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in last) == sorted(kept[3])
