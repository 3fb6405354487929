import os

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, data_root):
    source = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, source).checkpoint()
        assert after.columns == docs.columns, name
        ids = {r.doc_id for r in after.select("doc_id").collect()}
        assert ids <= {r.doc_id for r in docs.select("doc_id").collect()} and len(ids) > 0.6 * docs.count(), name
        docs = after
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert tokens.count() == docs.count() and tokens.where("size(ids) = 0").count() == 0


def test_no_documents(spark, data_root):
    source = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, source)
        assert docs.count() == 0, name
