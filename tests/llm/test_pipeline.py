"""The corpus pipeline on stored documents and on odd rows."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_shrink(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        n = kept.count()
        assert before // 2 < n <= before
        assert kept.select("doc_id").distinct().count() == n


def test_odd_rows_pass_all_stages(spark, sf0001, make_docs):
    docs = make_docs([(None, "a b"), (None, "c d"), (1, None), (2, ""), (3, "e f"), (3, "e f")], extra=["score", "matches"])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert {(r["score"], r["matches"]) for r in docs.collect()} == {(7, 7)}
    tokens = corpus_pipeline.tokenize(spark, docs, sf0001)
    assert sorted(r.text for r in tokens.collect()) == ["", "a b", "c d", "e f"]
