"""Choice of neighbours, looked-up word vectors and attention against NumPy and plain Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sparkwright.operators import  pooling
from sparkwright.plans import complaint_vectors, visit_attention
from sparkwright.sources import read_table


def test_mean_word_vectors(spark):
    words, vectors = ["a", "b"], np.array([[1.0, 0.1], [0.2, 3.0]])
    rows = spark.createDataFrame([(1, ["a", "b", "a", "?"]), (2, ["?", "a", "a", "b"]), (3, []), (4, None), (5, ["?"])], "id long, words array<string>")
    got = {r.id: r for r in pooling.mean_word_vectors(rows, "words", words, vectors).collect()}
    assert (got[1].tokens, got[1].known) == (4, 3) and np.allclose(got[1].vector, (2 * vectors[0] + vectors[1]) / 4) and got[1].vector == got[2].vector
    assert all(got[i].vector == [0, 0] and got[i].known == 0 for i in (3, 4, 5))


def test_complaints_of_a_product_are_closer(spark, mid_dir):
    got = complaint_vectors.complaint_text_vectors(spark, mid_dir).toPandas()
    products = read_table(spark, mid_dir, "complaints").where("narrative is not null").select("complaint_id", "product").toPandas()
    assert sorted(got.complaint_id) == sorted(products.complaint_id) and (got.known <= got.tokens).all() and got.vector.map(len).eq(100).all()
    test = got[got.split == "test"].merge(products, on="complaint_id")
    x = np.stack(test.vector)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = test["product"].to_numpy()[:, None] == test["product"].to_numpy()
    others = ~np.eye(len(x), dtype=bool)
    assert (x @ x.T)[same & others].mean() > (x @ x.T)[~same].mean()


def test_attention_sums_match_a_loop_and_do_not_overflow(spark, mid_dir):
    rows = read_table(spark, mid_dir, "embeddings").where("label is not null").toPandas().sort_values("label", ignore_index=True)
    x = np.stack(rows.embedding).astype(float)
    scores = x[:, 0] * 5_000
    starts = np.flatnonzero(rows.label.diff() != 0)
    pooled, weights = pooling.attention_pool(x, scores, starts)
    for i, (_, part) in enumerate(rows.groupby("label")):
        s = scores[part.index].astype(np.longdouble)
        w = np.exp(s - s.max())
        assert np.allclose(weights[part.index], w / w.sum()) and np.allclose(pooled[i], (w / w.sum()) @ x[part.index])


def test_slopes_match_differences():
    rng = np.random.default_rng(7)
    batch = pd.DataFrame({"types": [[["a"], ["b", "c"]], [["c"]], [["a", "b"], ["a"], ["c"]]], "label": [1, 0, 1]})
    model = visit_attention.AttentionModel(["a", "b", "c"], rng.normal(size=7))
    slopes = model.slopes(batch)[1:8]
    for i, step in enumerate(np.eye(7) * 1e-6):
        loss = [visit_attention.AttentionModel(model.types, model.values + s).slopes(batch)[0] for s in (step, -step)]
        assert slopes[i] == pytest.approx((loss[0] - loss[1]) / 2e-6, abs=1e-6)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_attention_of_visits(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = visit_attention.user_visit_attention_model(spark, data_dir).toPandas()
    events = read_table(spark, data_dir, "events").select("ts", "user_id", "event_type").toPandas().dropna()
    events["visit_date"] = pd.to_datetime(events.ts).dt.date
    last = events.groupby("user_id").visit_date.transform("max")
    earlier = events[events.visit_date < last][["user_id", "visit_date"]].drop_duplicates()
    assert sorted(zip(got.user_id, got.visit_date)) == sorted(zip(earlier.user_id.astype(int), earlier.visit_date))
    bought = set(events.user_id[(events.visit_date == last) & (events.event_type == "purchase")])
    assert (got.label == got.user_id.isin(bought)).all() and (got.attention >= 0).all() and np.allclose(got.groupby("user_id").attention.sum(), 1)
    train = got[got.split == "train"].drop_duplicates("user_id")
    y, share = train.label, train.label.mean()
    loss = lambda p: -np.mean(np.log(np.where(y == 1, p, 1 - p)))
    assert loss(train.probability) <= loss(share) + 1e-3
