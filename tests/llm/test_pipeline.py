"""The stages from documents to sequences keep clean documents and drop the rest."""

from pyspark.sql import functions as F

import corpus_pipeline
from loupe.llm.tables import read_corpus


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_corpus(spark, sf001)
    kept = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == read_corpus(spark, sf001).columns
        now = {r.doc_id for r in docs.collect()}
        assert now <= kept and len(now) > 0.85 * len(kept), name
        kept = now
    packed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in packed.collect()} == kept


def test_stages_take_odd_and_empty_tables(spark, sf001):
    rows = [(1, None, None, None, None), (None, "a text", "en", "s", 6), (3, "", "de", None, 0), (3, "", "de", None, 0)]
    docs = spark.createDataFrame(rows, read_corpus(spark, sf001).schema)
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, sf001).count() <= 4


def test_language_stage_keeps_texts_without_any_labels(spark, sf001):
    rows = [(1, "a text", None, "s", 6), (2, "Größe", None, "s", 5), (3, "12 + 3", None, "s", 6), (4, None, None, "s", None)]
    docs = spark.createDataFrame(rows, read_corpus(spark, sf001).schema)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf001).collect()} == {1, 2}


def test_stages_keep_columns_whose_names_they_use_themselves(spark, sf001):
    clashing = ["_found", "_gone", "_contaminated", "_key", "_id", "_text", "_FOUND_", "_row", "print"]
    docs = read_corpus(spark, sf001).limit(60).select("*", *[F.lit(c).alias(c) for c in clashing])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == read_corpus(spark, sf001).columns + clashing
        assert all(r[c] == c for r in docs.collect() for c in clashing)
    assert corpus_pipeline.pack(spark, docs, sf001).count() >= docs.count() > 0


def test_an_unrelated_text_under_the_same_id_stays(spark, sf001):
    story = " ".join(f"word{i}" for i in range(200))
    rows = [(1, story), (2, story + " more"), (2, "nothing like the other text with this id"), (3, "again something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_similar(spark, docs, sf001).collect()}
    assert kept == {rows[0], rows[2], rows[3]}
