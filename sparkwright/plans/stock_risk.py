"""Which sites will run out of which products next month.

Features of a report come from earlier reports of its site and product and from
the stock-out rates of its site and product up to the month before, so a forecast
for any month reads only months that are over.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.columns import safe_div
from sparkwright.operators.evaluation import c_index
from sparkwright.operators.ordering import total_rank
from sparkwright.plans.stock import PANEL_KEYS, _reports, clean_stock_panel
from sparkwright.plans.stock_forecast import FORECAST_YEAR, origin_period
from sparkwright.session import work_dir

log = logging.getLogger(__name__)

FEATURES = ["last_out", "rate_3", "rate_12", "supply", "gap", "reports", "site_rate", "product_rate", "calendar_month"]


def risk_features(panel: DataFrame) -> DataFrame:
    """``panel`` (keys, period, out, supply) with features from earlier periods; -1 where there are none."""
    rows = panel.withColumn("known", F.when(F.col("out").isNotNull(), F.struct("period", "out", "supply")))
    w = Window.partitionBy(*PANEL_KEYS).orderBy("period")
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    last = F.last("known", ignorenulls=True).over(before)
    found = rows.select(
        *PANEL_KEYS, "period", "out", last.alias("last"), F.avg("out").over(w.rangeBetween(-3, -1)).alias("rate_3"),
        F.avg("out").over(w.rangeBetween(-12, -1)).alias("rate_12"), F.count("out").over(before).alias("reports"))
    found = found.withColumn("last_out", F.col("last.out")).withColumn("last_supply", F.col("last.supply")).withColumn("gap", F.col("period") - F.col("last.period"))
    for key, name in zip(PANEL_KEYS, ("site_rate", "product_rate")):
        months = panel.groupBy(key, "period").agg(F.sum("out").alias("s"), F.count("out").alias("n"))
        earlier = Window.partitionBy(key).orderBy("period").rangeBetween(Window.unboundedPreceding, -1)  # one row per month
        found = found.join(months.select(key, "period", safe_div(F.sum("s").over(earlier), F.sum("n").over(earlier)).alias(name)), [key, "period"], "left")
    found = found.withColumn("supply", F.col("last_supply")).withColumn("calendar_month", F.pmod(F.col("period") - 1, F.lit(12)) + 1)
    return found.select(*PANEL_KEYS, "period", "out", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURES])


def stockout_chances(rows: DataFrame, period: int) -> DataFrame:
    """site_code, product_code, out and probability for the rows of ``period``, by a forest fitted on earlier periods.

    Where earlier rows all share one outcome, that outcome's share is every row's probability.
    """
    earlier, asked = rows.where(F.col("period") < period), rows.where(F.col("period") == period)
    share, n = earlier.agg(F.avg("out"), F.count("out")).first()
    if not n or share in (0.0, 1.0):
        return asked.select(*PANEL_KEYS, "out", F.lit(float(share or 0.0)).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = RandomForestClassifier(labelCol="out", numTrees=40, maxDepth=7, seed=71).fit(vectors.transform(earlier))
    return model.transform(vectors.transform(asked)).select(*PANEL_KEYS, "out", vector_to_array("probability")[1].alias("probability"))


def stockout_risk(reports: DataFrame) -> DataFrame:
    """month, site_code, product_code, stockout, probability and risk_rank for the last known month and the next one.

    The last known month, June 2019, shows how good the forecast is; July's rows are the pairs that reported
    in 2019. Ranks count from 1 by falling probability, then site and product.
    """
    last = origin_period()
    cleaned, _ = clean_stock_panel(reports)
    known = cleaned.where(F.col("period") <= last).select(
        *PANEL_KEYS, "period", (F.col("stock_stockout_days") > 0).cast("int").alias("out"), safe_div(F.col("stock_end"), F.col("average_monthly_consumption")).alias("supply"))
    pairs = cleaned.where(F.col("year") == FORECAST_YEAR).select(*PANEL_KEYS).distinct()
    panel = known.unionByName(pairs.withColumn("period", F.lit(last + 1)), allowMissingColumns=True)
    rows = risk_features(panel.checkpoint()).checkpoint()
    ranked = []
    for month, period in ((6, last), (7, last + 1)):
        order = [F.desc("probability"), F.asc("site_code"), F.asc("product_code")]
        ranked.append(total_rank(stockout_chances(rows, period), order).withColumn("month", F.lit(month)))
    return ranked[0].unionByName(ranked[1]).select(
        "month", *PANEL_KEYS, F.col("out").alias("stockout"), "probability", (F.col("rank") + 1).cast("long").alias("risk_rank"))


def stock_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites and products ranked by the risk of a stock-out next month; the ROC area for June 2019 is logged."""
    path = work_dir(spark, "stock_stockout_risk")
    stockout_risk(_reports(spark, data_dir)).write.parquet(path)
    found = spark.read.parquet(path)
    log.info("stock-out risk: ROC area for June 2019 %s", c_index(found.where("month = 6"), "stockout", "probability"))
    return found
