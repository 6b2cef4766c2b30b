"""Current stock and months of supply per site and product over a stream of monthly reports.

The state is the latest report of each site and product, so it is bounded by
their number. There is no watermark: however late a report comes, it counts if
it is the newest of its site and product, and changes nothing if it is not.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.columns import safe_div
from sparkwright.session import work_dir
from sparkwright.sources.tables import SCHEMAS
from sparkwright.streaming.keyed_table import current_rows, stream_path, upsert

KEY = ["site_code", "product_code"]
SCHEMA = (
    "site_code string, product_code string, year int, month int, stock_end double, "
    "average_monthly_consumption double, months_of_supply double")


def latest_positions(reports: DataFrame) -> DataFrame:
    """The latest report of each site and product, and how long its stock lasts (null without consumption)."""
    newest = F.max(F.struct("year", "month", "stock_end", "average_monthly_consumption")).alias("r")
    return reports.groupBy(*KEY).agg(newest).select(
        *KEY, "r.*", safe_div(F.col("r.stock_end"), F.col("r.average_monthly_consumption")).alias("months_of_supply"))


def run_stock_positions(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every report file that has arrived and stop; the same checkpoint continues from there."""
    reader = spark.readStream.schema(SCHEMAS["stock_reports"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    positions = latest_positions(reader.parquet(stream_path(spark, source)))
    query = (positions.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(upsert(table, KEY, SCHEMA)).trigger(availableNow=True).start())
    query.awaitTermination()


def stock_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current position of every site and product, maintained by the stream over the report files."""
    base = work_dir(spark, "stock_positions")
    run_stock_positions(spark, os.path.join(data_dir, "stock_reports.parquet"), f"{base}/table", f"{base}/checkpoint")
    return current_rows(spark, f"{base}/table", SCHEMA)


#: The same positions for the ``stock_reports`` table, in DuckDB's SQL.
POSITION_SQL = """
SELECT site_code, product_code, year, month, stock_end, average_monthly_consumption,
       CASE WHEN average_monthly_consumption <> 0 THEN stock_end / average_monthly_consumption END AS months_of_supply
FROM (SELECT DISTINCT site_code, product_code, year, month, stock_end, average_monthly_consumption FROM stock_reports)
QUALIFY row_number() OVER (PARTITION BY site_code, product_code ORDER BY year DESC, month DESC) = 1
"""
