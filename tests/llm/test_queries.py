import hashlib
import os

from parcelflow.llm import queries


def test_decoded_digests_are_those_of_the_texts(spark, data_root):
    source = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    for r in queries.piece_tokens(spark, source).collect():
        text = texts[r.doc_id]
        assert r.decoded_sha256 == (None if text is None else hashlib.sha256(text.encode()).hexdigest())


def test_held_out_documents_are_judged_well(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = queries.language_predictions(spark, source).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    assert found.selectExpr("avg(CAST(lang = lang_pred AS int)) a").first().a > 0.99
    toxic = queries.toxicity_scores(spark, source).where("held_out").join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id")
    r = toxic.selectExpr("avg(CASE WHEN toxic = 1 THEN predicted END) recall", "avg(CASE WHEN predicted = 1 THEN toxic END) precision").first()
    assert r.recall > 0.85 and r.precision > 0.9
