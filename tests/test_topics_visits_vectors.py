"""Sentence topics, visit sequences and labelled vectors against hand-made rows and plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np

from sparkwright.plans import complaint_topics, visits
from sparkwright.sources import read_table

# Complaints made up for the tests.
COMPLAINTS = [
    (1, "Credit card", "My card was charged twice!!  I did not want a loan.\nThe bank and/or lender wrote..."),
    (2, "Student loan", "I have no mortgage. My student debt grew? Yes,, it did"),
    (3, "Mortgage", " \r\n\t"),
    (4, "Mortgage", "They didn't fix the mortgage."),
    (5, "Debt collection", None),
]


def _complaints(spark):
    return spark.createDataFrame(COMPLAINTS, "complaint_id long, product string, narrative string")


def test_sentences_topics_and_negation(spark):
    rows = _complaints(spark)
    words = complaint_topics.product_keywords(rows)
    assert words["Student loan"] == ["loan", "student"] and words["Debt collection"] == ["collection", "debt"]
    got = {r["complaint_id"]: [tuple(s) for s in r["sentences"]] for r in complaint_topics.topic_sentences(rows.where("narrative is not null"), words).collect()}
    assert got[1] == [
        ("My card was charged twice!", False, ["Credit card"]),
        ("I did not want a loan.", True, ["Student loan"]),
        ("The bank or lender wrote.", False, []),
    ]
    assert got[2] == [
        ("I have no mortgage.", True, ["Mortgage"]),
        ("My student debt grew?", False, ["Debt collection", "Student loan"]),
        ("Yes, it did", False, []),
    ]
    assert got[3] == [] and got[4] == [("They didn't fix the mortgage.", True, ["Mortgage"])]


def test_labelers_are_scored_per_product(spark, small_dir):
    compared = {r["product"]: r for r in complaint_topics.complaint_labeler_comparison(spark, small_dir).collect()}
    sentences = complaint_topics.complaint_sentence_topics(spark, small_dir).collect()
    own = {r["complaint_id"]: r["product"] for r in read_table(spark, small_dir, "complaints").where("narrative is not null").collect()}
    for name, used in (("f1_keyword", lambda s: True), ("f1_negation_aware", lambda s: not s["negated"])):
        labels = {c: set() for c in own}
        for s in sentences:
            if used(s):
                labels[s["complaint_id"]] |= set(s["topics"])
        for product, row in compared.items():
            right = sum(product in labels[c] for c in own if own[c] == product)
            all_ = sum(product in found for found in labels.values()) + sum(p == product for p in own.values())
            assert np.isclose(row[name], 2 * right / all_ if all_ else 0.0)
            assert row["complaints"] == sum(p == product for p in own.values())


def test_visits_are_padded_and_reversed(spark):
    day = lambda d, h: dt.datetime(2024, 1, d, h)
    events = [(7, day(1, 9), "view"), (7, day(1, 8), "buy"), (7, day(1, 8), "buy"), (7, day(3, 1), "view"), (8, day(2, 5), "click"), (8, None, "view"), (None, day(1, 1), "buy")]
    rows = spark.createDataFrame([(u, t, k) for u, t, k in events], "user_id long, ts timestamp_ntz, event_type string")
    got = {r["user_id"]: r for r in visits.visit_sequences(rows).collect()}
    assert set(got) == {7, 8}
    assert (got[7]["visits"], got[7]["codes"], got[7]["mask"]) == (2, [[0, 2], [2, 0]], [[1, 1], [1, 0]])
    assert (got[7]["rev_codes"], got[7]["rev_mask"]) == ([[2, 0], [0, 2]], [[1, 0], [1, 1]])
    assert (got[8]["codes"], got[8]["mask"], got[8]["rev_codes"]) == ([[1, 0], [0, 0]], [[1, 0], [0, 0]], [[1, 0], [0, 0]])
    assert visits.visit_sequences(rows.limit(0)).collect() == []


def _usable(spark, folder):
    rows = [r for r in read_table(spark, folder, "embeddings").collect() if r["embedding"] is not None and len(r["embedding"]) == 64]
    return [r for r in rows if all(v is not None and np.isfinite(v) for v in r["embedding"])]
