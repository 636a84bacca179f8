"""The pipeline's stages, run one after the other."""

from __future__ import annotations

import corpus_pipeline


def test_stages_narrow_down_the_documents(spark, corpora):
    folder = corpora[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[1] < counts[0] and counts[-1] > counts[0] / 2
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert mixed.count() > 0


def test_empty_documents_pass_all_stages(spark, corpora, tmp_path):
    docs = spark.read.parquet(f"{corpora[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpora[0])
    assert docs.count() == 0
