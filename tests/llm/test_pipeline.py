"""The stages of the corpus pipeline one after another, on small odd documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from hitflow.llm.tables import saved


def test_stages_keep_clean_documents(spark, docs, workdir):
    found = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = saved(stage(spark, found, workdir), "stage")
        assert found.columns == docs.columns, name
        if name == "repeated passages":
            texts = {row.doc_id: row.text for row in found.collect()}
            assert set(texts) == {1, 4, 8, 10, 11, 12, 13, 15}
            assert texts[13] == docs.where("doc_id = 13").first().text
            assert 0 < len(texts[10]) < 600
    tokens = corpus_pipeline.token_ids(spark, found, workdir)
    assert tokens.count() == found.count() > 0


def test_repeated_rows_keep_one_text(spark, docs, workdir):
    found = docs.unionByName(docs.where("doc_id in (4, 13)"))
    unnamed = docs.where("doc_id = 15").withColumn("doc_id", F.lit(None).cast("long"))
    unnamed = unnamed.withColumn("text", F.lit(" ".join(map(str, range(500)))))
    found = found.unionByName(unnamed).unionByName(unnamed)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        found = saved(stage(spark, found, workdir), "stage")
    texts = [(row.doc_id, row.text) for row in found.where("doc_id is null or doc_id in (4, 13)").collect()]
    given = [(row.doc_id, row.text) for row in docs.where("doc_id in (4, 13)").collect()]
    assert sorted(texts, key=str) == sorted([*given, (None, unnamed.first().text)], key=str)


def test_one_id_with_different_texts(spark, docs, workdir):
    other = " ".join(map(str, range(3000, 3600)))
    found = docs.unionByName(docs.where("doc_id = 13").withColumn("text", F.lit(other)))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        found = saved(stage(spark, found, workdir), "stage")
    texts = {row.text for row in found.where("doc_id = 13").collect()}
    assert texts <= {other, docs.where("doc_id = 13").first().text} and texts


def test_passages_of_fifty_words_are_cut(spark):
    passage = " ".join(f"w{k % 10}x{k}" for k in range(55))
    assert len(passage) < 400
    rows = [(k, " ".join(f"n{n}d{k}" for n in range(80)) + f"\n{passage}\n{k}end", 1) for k in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    texts = [row.text for row in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()]
    assert len(texts) == 2 and not any("w5x25" in text for text in texts)
    assert all("n79d" in text and text.endswith("end") for text in texts)


def test_run_writes_every_stage(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "n_tokens", "ids"] and tokens.count() > 0
