"""End-to-end jobs: forecasts, the streaming totals, the relief model and cohort forests."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd

from oracle import frames_match
from sparkwright.plans import cohort, complaint_model
from sparkwright.operators.evaluation import c_index
from sparkwright.sources import read_table
from sparkwright.streaming.keyed_table import complete_versions
from sparkwright.streaming.monthly_totals import MONTHLY_TOTALS_SQL, current_totals, run_monthly_totals


def test_stream_restart_counts_every_row_once(spark, small_dir):
    receipts = read_table(spark, small_dir, "shop_item_daily").toPandas()
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, ckpt = (os.path.join(root, n) for n in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    cuts = np.linspace(0, len(receipts), 5).astype(int)
    parts = [receipts.iloc[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    for i, part in enumerate(parts[:2]):
        part.to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False)
    run_monthly_totals(spark, landing, table, ckpt)
    # More files arrive, including an old month again (late rows), after the stop.
    for i, part in enumerate(parts[2:], start=2):
        part.to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False)
    late = receipts[receipts.date_block_num == receipts.date_block_num.min()].head(50)
    late.to_parquet(os.path.join(landing, "part-late.parquet"), index=False)
    run_monthly_totals(spark, landing, table, ckpt)
    run_monthly_totals(spark, landing, table, ckpt)
    got = current_totals(spark, table).toPandas()
    con = duckdb.connect()
    con.register("shop_item_daily", pd.concat([receipts, late]))
    want = con.execute(MONTHLY_TOTALS_SQL).df()
    assert frames_match(got, want) is None
    assert not got.duplicated(["date_block_num", "shop_id"]).any()


def test_stream_keeps_few_versions(spark, small_dir):
    receipts = read_table(spark, small_dir, "shop_item_daily").toPandas()
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    os.makedirs(landing)
    for i in range(5):
        receipts.iloc[i::5].to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False)
    run_monthly_totals(spark, landing, table, os.path.join(root, "checkpoint"), files_per_batch=1)
    assert complete_versions(spark, table) == [3, 4]
    assert current_totals(spark, table).count() == len(receipts[["date_block_num", "shop_id"]].drop_duplicates())


def test_relief_model_beats_chance(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = complaint_model.complaint_relief_model(spark, data_dir)
    assert c_index(scores, "relief", "score") > 0.6
    pdf = scores.toPandas()
    assert pdf.score.between(0, 1).all() and pdf.complaint_id.is_unique


def test_permutation_importance_rows(spark, small_dir):
    out = complaint_model.complaint_relief_permutation_importance(spark, small_dir).toPandas()
    assert list(out.feature) == complaint_model.INPUTS
    assert np.allclose(out.importance, out.baseline_auc - out.permuted_auc)


def test_field_parts_sum_to_the_score(spark, small_dir):
    rows = complaint_model.narrated(spark, small_dir)
    model = complaint_model.fit_relief_model(rows)
    parts = complaint_model.field_parts(model, rows).toPandas().set_index("complaint_id").sort_index()
    score = complaint_model.score(model, rows).toPandas().set_index("complaint_id").sort_index().score
    odds = parts[complaint_model.INPUTS].sum(axis=1) + model.stages[-1].intercept
    assert np.allclose(1 / (1 + np.exp(-odds)), score)


def test_permuting_what_decides_costs_all_and_what_does_not_costs_nothing(spark):
    # Made-up parts: "a" alone decides the label, "b" is the same in every row.
    rows = [(i, i % 2, float(i % 2), 0.25) for i in range(200)]
    out = complaint_model.permutation_importance(
        spark.createDataFrame(rows, "id long, y int, a double, b double"), "id", "y", ["a", "b"]).toPandas().set_index("feature")
    assert out.baseline_auc.eq(1).all() and abs(out.permuted_auc["a"] - 0.5) < 0.03 and out.importance["b"] == 0


def test_gmm_memberships(spark, small_dir):
    out = cohort.cohort_gmm(spark, small_dir).toPandas()
    probs = np.stack(out.probabilities.to_numpy())
    assert np.allclose(probs.sum(1), 1.0) and (probs.argmax(1) == out.component).all()
