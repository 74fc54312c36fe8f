"""The corpus pipeline's first stage on documents without labels, and the order of its stages."""

import corpus_pipeline


def test_documents_pass_when_no_language_can_be_learnt(spark):
    docs = spark.createDataFrame([(1, "some words here", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 2


def test_documents_without_letters_go(spark):
    docs = spark.createDataFrame([(i, f"plain words of text number {i}", "en") for i in range(20)] + [(99, "12345 --", "en")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == set(range(20))
