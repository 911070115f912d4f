"""The stages one after the other on invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(2000)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage = prose(60)
    good = {i: prose(rng.randint(40, 200)) for i in range(300)}
    good[7] = good[5] + " end"  # a near copy
    good[20], good[30] = f"{prose(90)} {passage} {prose(90)}", f"{prose(90)} {passage} {prose(90)}"
    good[40] += " write to someone@mail.example.com soon"  # a made-up address
    bad = {1000 + i: " ".join([rng.choice(words)] * 60) for i in range(100)}
    rows = [(i, t, "en", f"src{i % 9}", len(t)) for i, t in {**good, **bad}.items()] + [(2000, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in good), 0) for i in {**good, **bad}]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        docs[r.doc_id] = docs.get(r.doc_id, "") + r.text
    assert not docs.keys() & bad.keys() and good.keys() - docs.keys() == {7}
    assert passage in docs[20] and passage not in docs[30]
    assert docs[40].endswith(" write to <EMAIL> soon")
    assert all(docs[i] == good[i] for i in range(50, 300))
