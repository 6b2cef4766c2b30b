"""Forecast of monthly stock distributed per site and product, July to September 2019.

The cleaned panel is cut at the forecast origin (June 2019): every value from
July on is masked before any lag or rolling statistic is read. Each series is
made dense from its first report to the origin, so rolling means and lags see
missing months as missing, not as neighbours.

A training sample is (series, cutoff c, horizon h): features known at c (the
value at c, means over the last 3 and 12 months, the number of reports in the
last 12, the value 12 months before the target) and the value at c + h as
target. One random forest over horizons 1-3 is fitted on every cutoff whose
target is known at the origin, and applied at the origin.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.columns import safe_div
from sparkwright.functions.text import composite_id
from sparkwright.operators.panel import dense_periods
from sparkwright.plans.stock import ORIGIN_YEAR, PANEL_KEYS, _reports, clean_stock_panel
from sparkwright.session import work_dir
from sparkwright.sources import read_table

FORECAST_YEAR = 2019
FORECAST_MONTHS = (7, 8, 9)
HORIZONS = (1, 2, 3)
FEATURES = ["h", "y_c", "mean_3", "mean_12", "reports_12", "y_target_12", "target_month", "site_type_code"]


def origin_period() -> int:
    return 12 * (FORECAST_YEAR - ORIGIN_YEAR) + FORECAST_MONTHS[0] - 1


def cutoff_features(panel: DataFrame, origin: int) -> DataFrame:
    """Per series and period up to ``origin``: features known at that period."""
    known = panel.where(F.col("period") <= origin)
    firsts = known.groupBy(*PANEL_KEYS).agg(F.min("period").alias("_first"))
    dense = dense_periods(firsts.select(*PANEL_KEYS), "period", 1, origin).join(
        firsts, PANEL_KEYS).where(F.col("period") >= F.col("_first")).drop("_first")
    series = dense.join(known.select(*PANEL_KEYS, "period", F.col("stock_distributed").alias("y")),
                        PANEL_KEYS + ["period"], "left")
    w = Window.partitionBy(*PANEL_KEYS).orderBy("period")
    return series.select(
        *PANEL_KEYS, "period", F.col("y").alias("y_c"),
        F.avg("y").over(w.rangeBetween(-2, 0)).alias("mean_3"),
        F.avg("y").over(w.rangeBetween(-11, 0)).alias("mean_12"),
        F.count("y").over(w.rangeBetween(-11, 0)).cast("double").alias("reports_12"),
    )


def samples(feats: DataFrame, values: DataFrame) -> DataFrame:
    """Cross each (series, cutoff) with the horizons and attach the value 12 months before the target."""
    hs = F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("h")
    base = feats.select("*", hs).withColumn("target", F.col("period") + F.col("h"))
    lagged = values.select(*PANEL_KEYS, (F.col("period") + 12).alias("target"), F.col("y").alias("y_target_12"))
    return base.join(lagged, PANEL_KEYS + ["target"], "left").withColumn(
        "target_month", (F.pmod(F.col("target") - 1, F.lit(12)) + 1).cast("double"))


def forecast_pairs(panel: DataFrame, sites: DataFrame, origin: int, pairs: DataFrame) -> DataFrame:
    """site_code, product_code, h and prediction for each of ``pairs`` and each horizon after ``origin``.

    Only rows of ``panel`` up to the period ``origin`` are read. Pairs without a report by then get a
    prediction too, from features that stay missing.
    """
    panel = panel.where(F.col("period") <= origin)
    values = panel.select(*PANEL_KEYS, "period", F.col("stock_distributed").alias("y"))
    types = sites.select("site_code", "site_type")
    # One row per site type, so this unpartitioned ranking is bounded by the type list.
    type_codes = types.select("site_type").distinct().withColumn(
        "site_type_code", F.dense_rank().over(Window.orderBy("site_type")).cast("double"))
    feats = cutoff_features(panel, origin).join(types, "site_code", "left").join(
        F.broadcast(type_codes), "site_type", "left")
    train = samples(feats.where(F.col("period") < origin), values).where(F.col("target") <= origin).join(
        values.select(*PANEL_KEYS, F.col("period").alias("target"), F.col("y").alias("label")),
        PANEL_KEYS + ["target"], "inner")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURES]
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=30, maxDepth=8, seed=29).fit(
        asm.transform(train.select(*filled, "label")))
    future = pairs.join(samples(feats.where(F.col("period") == origin), values), PANEL_KEYS, "left")
    future = pairs.crossJoin(panel.sparkSession.createDataFrame([(h,) for h in HORIZONS], "h int")).join(
        future.drop("period"), PANEL_KEYS + ["h"], "left")
    scored = model.transform(asm.transform(future.select(*PANEL_KEYS, *filled)))
    return scored.select(*PANEL_KEYS, F.col("h").cast("int").alias("h"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))


def distribution_forecast(reports: DataFrame, sites: DataFrame) -> DataFrame:
    """(ID, prediction) for every pair that reported in 2019 and each forecast month."""
    cleaned, _ = clean_stock_panel(reports)
    requested = cleaned.where(F.col("year") == FORECAST_YEAR).select(*PANEL_KEYS).distinct()
    month = (F.lit(FORECAST_MONTHS[0] - 1) + F.col("h")).cast("string")
    return forecast_pairs(cleaned, sites, origin_period(), requested).select(
        composite_id(F.lit(str(FORECAST_YEAR)), month, F.col("site_code"), F.col("product_code")).alias("ID"), "prediction")


def stock_distribution_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """July-September 2019 distribution forecasts, written as the submission table keyed by ID."""
    out = distribution_forecast(_reports(spark, data_dir), read_table(spark, data_dir, "stock_sites"))
    path = work_dir(spark, "stock_distribution_forecast")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_backtest(reports: DataFrame, sites: DataFrame, first_month: int = 4) -> DataFrame:
    """month, n, rmse and r2 of forecasts for three months of 2019 made from what was known before them.

    Every panel row of these months is predicted. A month without rows has n 0 and no errors; r2 is null
    where all true values are equal.
    """
    cleaned = clean_stock_panel(reports)[0].checkpoint()
    origin = origin_period() - (FORECAST_MONTHS[0] - first_month)
    known = cleaned.where((F.col("period") > origin) & (F.col("period") <= origin + len(HORIZONS)))
    truth = known.select(*PANEL_KEYS, (F.col("period") - origin).alias("h"), F.col("stock_distributed").alias("y"))
    predicted = forecast_pairs(cleaned, sites, origin, truth.select(*PANEL_KEYS).distinct())
    errors = truth.join(predicted, PANEL_KEYS + ["h"]).groupBy("h").agg(
        F.count("y").alias("n"), F.avg((F.col("prediction") - F.col("y")) ** 2).alias("mse"), F.var_pop("y").alias("variance"))
    months = reports.sparkSession.createDataFrame([(h, first_month + h - 1) for h in HORIZONS], "h int, month int")
    return months.join(errors, "h", "left").select(
        "month", F.coalesce("n", F.lit(0)).alias("n"), F.sqrt("mse").alias("rmse"), (1 - safe_div(F.col("mse"), F.col("variance"))).alias("r2"))


def stock_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the distribution forecast in April, May and June 2019."""
    return forecast_backtest(_reports(spark, data_dir), read_table(spark, data_dir, "stock_sites"))
