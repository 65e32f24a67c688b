"""Stages of the training corpus on small made-up rows."""

import corpus_pipeline
from jobmart.llm import conversations, sharding

DOCS = "doc_id long, text string, lang string, source string"


def test_documents_stay_when_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a"), (2, "12 !?", None, "a"), (3, None, None, "a"), (4, "слово", None, "b")], DOCS)
    found = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(1, "und"), (4, "und")]


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "one text that comes three times", "en", "a")] * 3 + [(2, "another text that comes only once", "en", "a")]
    found = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, found)) == [rows[0], rows[3]]


def test_rows_without_a_key_stay(spark):
    # Made-up documents and an invented chat turn whose ids are missing.
    docs = spark.createDataFrame([(1, "some words", "en", "a"), (None, "other words", "en", "a")], DOCS)
    ids = sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect())
    assert ids[0] == 1 and ids[1] >= 2**62
    assert {r["doc_id"] for r in sharding.shard_documents(docs, 2).collect()} == {1, None}
    turns = spark.createDataFrame([(None, 0, "ann", "Hi"), (1, 0, "bob", "Yo")], "conv_id long, turn int, role string, text string")
    assert {(r["conv_id"], r["speaker"]) for r in conversations.rotate_perspectives(turns).collect()} == {(None, "ann"), (1, "bob")}


def test_mixing_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), None if i % 5 else "en", "ab"[i % 2], "x") for i in range(200)], DOCS + ", copies string")
    found = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert found.columns == docs.columns
    rows, taken = {tuple(r) for r in docs.collect()}, [tuple(r) for r in found.collect()]
    assert set(taken) <= rows and max(map(taken.count, taken)) == 2
