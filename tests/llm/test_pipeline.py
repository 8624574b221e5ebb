"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

from helpers_llm import documents

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(120)]
    junk = [" ".join("BUY!!" for _ in range(rng.randint(50, 200))) for _ in range(60)]
    item = " ".join(rng.choices(vocabulary, k=30))
    texts = prose + junk + [prose[0] + " more", f"{prose[1]} {item} {prose[2]}", prose[3] + " mail ann@example.com"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, str(tmp_path))
        assert after.dtypes == docs.dtypes
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id for r in docs.collect()}
    assert left["quality"] == {*range(120), 180, 181, 182}
    assert left["near_duplicates"] == {*range(120), 181}
    assert left["benchmark"] == left["personal_data"] == set(range(120))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(120))
