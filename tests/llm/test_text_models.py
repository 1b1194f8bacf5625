"""Language identification and text quality, measured on labels that they did not learn from."""

import numpy as np
from pyspark.sql import functions as F

from ergflow.llm.language_id import LanguageFilters, document_languages, identify
from ergflow.llm.quality import document_quality, labeller_model, rate_quality
from ergflow.sources.tables import read_table


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_or_filters(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 !?"), (3, ""), (4, "word")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score) for r in identify(docs, LanguageFilters({})).collect()} == {("und", 0.0)}
    filters = LanguageFilters({"en": np.frombuffer(b" worword", np.uint32)})
    docs = docs.union(spark.createDataFrame([(5, "\u00bd \u00b2 \u2167"), (6, "\u00bd a")], docs.schema))  # number signs are no letters
    assert {r.doc_id for r in identify(docs, filters).collect() if r.lang_pred == "en"} == {4, 6}


def test_quality_agrees_with_labels(spark, sf001):
    rated = document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id")
    share = {(r.quality, r.toxic): r.kept for r in rated.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1, 0] > 0.98 and share[0, 0] < 0.05


def test_quality_of_odd_rows(spark):
    good = "The river rose over night and the people of the town went up to the hill to wait for the morning, "
    rows = [(k, f"{good} {k} times.", 1.0) for k in range(30)] + [(90, "BUY!! NOW!! " * 20, 1.0), (91, None, 1.0), (92, " ", 1.0), (None, good, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, unfit double")
    kept = {r.doc_id for r in rate_quality(docs, keep=True).collect()}
    assert kept == {*range(30), None}
    assert rate_quality(docs.limit(0)).count() == 0


def test_labeller_model_recovers_accuracies():
    import random

    rng, patterns = random.Random(1), {}
    for _ in range(20_000):
        unfit = rng.random() < 0.3
        vote = "".join("2" if (rng.random() < accuracy) == unfit else "1" for accuracy in (0.9, 0.8, 0.7, 0.85))
        patterns[vote] = patterns.get(vote, 0) + 1
    _, rates = labeller_model(patterns)
    assert all(abs(rates[1, 2, k] - accuracy) < 0.05 for k, accuracy in enumerate((0.9, 0.8, 0.7, 0.85)))
