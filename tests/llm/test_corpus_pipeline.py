"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridmargin.llm.staging import BATCH_BYTES_CONF, BATCH_ROWS_CONF, stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_documents_stay_when_no_language_is_known(spark):
    docs = documents(spark, [(1, "wind and solar", None), (2, "12 !", None), (3, None, None), (4, "ein Netz", None)])
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in found.collect()) == [(1, None), (4, None)]


@pytest.mark.parametrize("drop", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop):
    twice, no_id, copied, own = (f"{x} stands in this text of a few words" for x in ("wind", "solar", "grid", "price"))
    docs = documents(spark, [(1, twice, "en"), (1, twice, "en"), (None, no_id, "en"), (None, no_id, "en"),
                             (2, copied, "en"), (3, copied, "en"), (2, own, "en"), (3, copied, "en")])
    found = drop(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.text for r in found.collect()) == sorted([twice, no_id, copied, own])


def test_few_texts_are_sent_to_python_at_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "s", 6) for i in range(3000)],
                                 "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)
    before = spark.conf.get(BATCH_ROWS_CONF)

    @F.arrow_udf("int")
    def together(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    try:
        for step in (corpus_pipeline.identify_language, corpus_pipeline.drop_copies, corpus_pipeline.redact_personal_data):
            spark.conf.set(BATCH_ROWS_CONF, "10000")
            step(spark, docs, "")
            # Results are computed after the step returned.
            assert docs.select(together("text").alias("n")).agg(F.max("n")).first()[0] <= 1000
    finally:
        spark.conf.set(BATCH_ROWS_CONF, before)


def test_long_texts_are_sent_to_python_in_small_batches(spark):
    docs = spark.range(200).coalesce(1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("wind "), 20_000).alias("text"), F.lit("en").alias("lang"),
        F.lit("made up").alias("source"), F.lit(100_000).cast("long").alias("n_chars"))

    @F.arrow_udf("int")
    def together(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    sizes = docs.select(together("text").alias("n"))
    try:
        spark.conf.unset(BATCH_BYTES_CONF)
        assert stage(sizes, "batch-sizes").agg(F.max("n"), F.count("n")).first()[:] == (11, 200)
        assert spark.conf.get(BATCH_BYTES_CONF, None) is None
        for step in (corpus_pipeline.identify_language, corpus_pipeline.redact_personal_data):
            spark.conf.unset(BATCH_BYTES_CONF)
            step(spark, docs, "")
            # Results are computed after the step returned.
            assert docs.select(together("text").alias("n")).agg(F.max("n")).first()[0] <= 11
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)
