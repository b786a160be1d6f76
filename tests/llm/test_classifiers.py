"""Held-out accuracy of the text classifiers, and defined results for empty and odd rows."""

import time

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pushyield.llm import languages, quality, queries, toxicity

ODD = (None, "", "   \n", "123 !!", "x" * 300_000, "word " * 50_000)


def _right(result, labels, label):
    """The part of held-out rows predicted right: of all, of label 0 and of label 1."""
    rows = result.where("held_out").join(labels.where(f"{label} is not null"), "doc_id").toPandas()
    right = rows["predicted"] == rows[label]
    return [right.mean(), right[rows[label] == 0].mean(), right[rows[label] == 1].mean()]


def test_quality_and_toxicity_on_held_out_rows(spark, folder):
    labels = queries.table(spark, folder, "labels")
    every, poor, good = _right(queries.document_quality(spark, folder), labels, "quality")
    assert every > 0.95 and poor > 0.75 and good > 0.97
    every, clean, toxic = _right(queries.document_toxicity(spark, folder), labels, "toxic")
    assert every > 0.9 and clean > 0.97 and toxic >= 0.5


def test_foreign_texts_are_rejected(spark):
    """A model of two languages gives texts in neither a label, but marks them."""
    words = {"a": "stone river wind forest light".split(), "b": "kaivo puu joki metsä valo".split()}
    rows = [(i, " ".join(words["ab"[i % 2]][(i * k) % 5] for k in range(1, 30)), "ab"[i % 2]) for i in range(400)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, rows[2][1]), (2, rows[3][1]), (3, "Щ ъ ю я ы ж " * 30)], "doc_id long, text string")
    assert [(r["lang_pred"], r["rejected"]) for r in languages.identify_languages(asked, model).orderBy("doc_id").collect()][:2] == [("a", False), ("b", False)]
    assert languages.identify_languages(asked, model).where("doc_id = 3").first()["rejected"]


def test_languages_on_held_out_rows(spark, folder):
    truth = queries.table(spark, folder, "documents").select("doc_id", "lang", "text").where("lang is not null and text rlike '[a-z]'")
    rows = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.93


def test_odd_texts_and_missing_labels(spark, texts):
    docs, labels = texts(*ODD), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for rows in (docs, docs.limit(0)):
        scored = quality.score_quality(rows, quality.fit_quality(rows, labels), keep=rows.columns)
        toxic = toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, labels), keep=rows.columns)
        named = languages.identify_languages(rows, languages.fit_languages(rows), keep=rows.columns)
        assert scored.count() == toxic.count() == named.count() == rows.count()
        assert all(0 <= r["score"] <= 1 for r in scored.collect() + toxic.collect())
        assert {r["lang_pred"] for r in named.collect()} <= {"und"}


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_maximal_segments_match_their_recursive_definition(scores):
    """The best segment is maximal, and so are those found the same way left and right of it."""
    def best(a, b):
        sums = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        total, _, _, i, j = max(sums, default=(0, 0, 0, 0, 0))
        return best(a, i) + [total] + best(j, b) if total > 0 else []

    found = toxicity.maximal_segments(scores)
    assert sum(total for *_, total in found) == sum(best(0, len(scores)))
    assert all(sum(scores[a:b]) == total > 0 for a, b, total in found)


def test_a_text_with_very_many_hits_takes_linear_time():
    started = time.perf_counter()
    assert len(toxicity.maximal_segments([1.0, -2.0] * 200_000)) == 200_000
    assert len(toxicity.maximal_segments([2.0, -1.0] * 200_000)) == 1
    assert time.perf_counter() - started < 10


def test_support_vectors_separate_two_features():
    rows = [np.array([1, 2]), np.array([1, 3])] * 20
    model = quality.fit_support_vectors(rows, np.array([0, 1] * 20))
    low, high = model.probability(np.array([model.margin(r) for r in rows[:2]]))
    assert low < 0.3 < 0.7 < high
