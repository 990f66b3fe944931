from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    tables = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == documents.columns
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(left) < documents.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()} == left
