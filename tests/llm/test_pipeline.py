"""The corpus pipeline over small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_classifiers import INSULTS, prose


def test_stages_take_effect_and_keep_columns(spark, scratch):
    rng = random.Random(9)
    docs = []
    for i in range(500):
        words = [w + str(rng.randint(0, 30)) for w in prose(rng, 60)]
        text = " ".join(words + [rng.choice(INSULTS)] * (i % 5 == 0))
        docs.append((i, " ".join(f"{w}%%%" for w in words) if i % 7 == 3 else text, "en", "s", len(text)))
    docs += [(1000 + i, docs[1][1], "en", "s", 1) for i in range(30)] + [(2000, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 7 != 3), int(i % 5 == 0 and i % 7 != 3)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    now = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, scratch)
        assert now.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        kept.append({r.doc_id for r in now.select("doc_id").collect()})
    assert not [i for i in kept[0] if i < 500 and i % 5 == 0 and i % 7 != 3]
    assert not [i for i in kept[1] if i < 500 and i % 7 == 3]
    assert {i for i in range(500) if i % 5 and i % 7 != 3} <= kept[2]
    assert not [i for i in kept[2] if 1000 <= i < 2000]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[2]


def test_rows_that_share_an_id_stay_once_and_rows_without_one_all_stay(spark, scratch):
    rng = random.Random(3)
    rows = [(i, " ".join(w + str(rng.randint(0, 30)) for w in prose(rng, 60))) for i in range(20)]
    docs = spark.createDataFrame([*rows, *rows[:5], (None, rows[7][1]), (None, rows[7][1])], "doc_id long, text string")
    kept = [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()]
    assert sorted(i for i in kept if i is not None) == list(range(20)) and kept.count(None) == 2
