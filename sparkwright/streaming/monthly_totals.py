"""Running monthly units and revenue per shop over a stream of receipt files.

The stream reads Parquet receipt files with an explicit schema as they land,
keeps running sums per (month, shop) in Spark's state store, and in every
micro-batch upserts the changed totals into a table keyed by month and shop.

Late rows: there is no watermark, because a receipt for any month may still
arrive and must be counted; the state is one row per (month, shop), so it is
bounded by the calendar and the shop list, not by the receipts.

Exactly once: the checkpoint records which files each batch read and the
state after it; a restarted query resumes from it. The upsert writes the
table anew, one row per key, into a folder named by the batch (overwritten if
the batch is replayed), so no receipt is ever counted twice. Readers take the
latest complete version; a run removes its own older versions but one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import work_dir
from sparkwright.sources.tables import SCHEMAS
from sparkwright.streaming.keyed_table import current_rows, stream_path, upsert

KEY = ["date_block_num", "shop_id"]


SCHEMA = "date_block_num int, shop_id bigint, units double, revenue double"


def receipt_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Receipts as a stream of Parquet files below ``source`` (a folder, a glob or one file)."""
    reader = spark.readStream.schema(SCHEMAS["shop_item_daily"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source))


def running_totals_per_shop(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*KEY).agg(
        F.sum("item_cnt_day").alias("units"), F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"))


def run_monthly_totals(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every receipt file that has arrived, at most ``files_per_batch`` at a time if given, then stop.

    Calling it again with the same checkpoint continues with the files that
    arrived since, on top of the saved state.
    """
    totals = running_totals_per_shop(receipt_stream(spark, source, files_per_batch))
    query = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(upsert(table, KEY, SCHEMA)).trigger(availableNow=True).start())
    query.awaitTermination()


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: one row per month and shop."""
    return current_rows(spark, table, SCHEMA)


def sales_monthly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and revenue per shop, maintained by the stream over the receipt files."""
    base = work_dir(spark, "sales_monthly_totals")
    run_monthly_totals(spark, os.path.join(data_dir, "shop_item_daily.parquet"), f"{base}/table", f"{base}/checkpoint")
    return current_totals(spark, f"{base}/table")


MONTHLY_TOTALS_SQL = """
SELECT date_block_num, shop_id, sum(item_cnt_day) AS units, sum(item_price * item_cnt_day) AS revenue
FROM shop_item_daily GROUP BY date_block_num, shop_id
"""
