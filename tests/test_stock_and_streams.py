"""Stock risk, forecast backtest and the streams: laws, orders of arrival, and restarts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from oracle import duckdb_result, frames_match
from pyspark.sql import functions as F

from sparkwright.plans import stock_risk
from sparkwright.plans.complaint_model import fit_relief_model, is_train, narrated, score
from sparkwright.operators.evaluation import c_index
from sparkwright.sources import read_table
from sparkwright.streaming import relief_scores, stock_position
from sparkwright.streaming.keyed_table import all_rows, current_rows


def in_other_files(df, folder: str, by: str) -> None:
    """Three overlapping files per hash of ``by``, so some rows arrive twice."""
    for i in (2, 0, 1):
        df.where(F.pmod(F.xxhash64(by), F.lit(3)).isin(i, (i + 1) % 3)).coalesce(1).write.mode("append").parquet(folder)


def test_positions_do_not_depend_on_arrival(spark, small_dir, tmp_path):
    want = duckdb_result(stock_position.POSITION_SQL, small_dir)
    assert frames_match(stock_position.stock_position_stream(spark, small_dir).toPandas(), want) is None
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    reports = read_table(spark, small_dir, "stock_reports")
    late = F.col("year") < 2018
    in_other_files(reports.where(~late), landing, "month")
    stock_position.run_stock_positions(spark, landing, table, checkpoint, files_per_batch=1)
    in_other_files(reports.where(late), landing, "month")  # older months arrive after a stop
    stock_position.run_stock_positions(spark, landing, table, checkpoint, files_per_batch=2)
    assert frames_match(current_rows(spark, table, stock_position.SCHEMA).toPandas(), want) is None


def test_relief_scores_do_not_depend_on_arrival(spark, small_dir, tmp_path):
    model, landing, table, checkpoint = (str(tmp_path / n) for n in ("model", "landing", "table", "checkpoint"))
    rows = narrated(spark, small_dir)
    fitted = fit_relief_model(rows.where(is_train()))
    fitted.save(model)
    complaints = read_table(spark, small_dir, "complaints")
    half = F.pmod("complaint_id", F.lit(2)) == 0
    for part in (half, ~half):
        in_other_files(complaints.where(part), landing, "product")
        relief_scores.run_relief_scores(spark, landing, model, table, checkpoint, files_per_batch=1)
    got = all_rows(spark, table, relief_scores.SCHEMA).toPandas().sort_values("complaint_id", ignore_index=True)
    want = score(fitted, rows).toPandas().sort_values("complaint_id", ignore_index=True)
    assert got.complaint_id.equals(want.complaint_id) and got.relief.equals(want.relief) and np.allclose(got.score, want.score)


def test_risk_ranks_stockouts_first(spark, mid_dir):
    assert c_index(stock_risk.stock_stockout_risk(spark, mid_dir).where("month = 6"), "stockout", "probability") > 0.65
