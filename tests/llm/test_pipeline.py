"""The pipeline removes what each stage is for and leaves clean documents alone. All documents are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_through_all_stages(spark, run_dir):
    rng = random.Random(21)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    passage = words(80)
    texts = {i: words(120) for i in range(1, 9)}
    texts |= {10: texts[1], 11: "x " * 50, 12: words(60) + " " + passage, 13: passage + " " + words(60), 14: words(50) + " a@b.cd " + words(50), 15: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{run_dir}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id bigint, quality int").write.parquet(f"{run_dir}/labels.parquet")

    docs = spark.read.parquet(f"{run_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, run_dir)
        assert after.schema.simpleString() == docs.schema.simpleString()
        docs = corpus_pipeline.stage_table(after, "stage")
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == set(texts) - {10, 11, 15}
    assert all(left[i].text == texts[i] for i in [*range(1, 9), 12])
    assert passage not in left[13].text and len(left[13].text.split()) == 60 and left[13].n_chars == len(left[13].text)
    assert left[14].text == texts[14].replace("a@b.cd", "[email]")
    packed = corpus_pipeline.run(spark, run_dir).collect()
    assert {r.doc_id for r in packed} == set(left)


def test_empty_table(spark, run_dir):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{run_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{run_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, run_dir).count() == 0
