"""Retail demand: receipts to a shop x item x month panel with lag, encoding and name features.

Every job takes ``(spark, data_dir)`` and reads the receipt table
``shop_item_daily`` and its dimensions. Shared steps (cleaning, the monthly
grid, the horizon append) are plain functions of DataFrames so jobs compose
them without re-reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.columns import clip, safe_div
from sparkwright.functions.text import after_first, normalise_name, squeeze_lower
from sparkwright.operators.cleaning import remap_values, repair_with_median
from sparkwright.operators.ordering import global_row_number
from sparkwright.operators.panel import dense_periods, panel_grid, period_lag
from sparkwright.sources import read_table

KEYS = ["date_block_num", "shop_id", "item_id"]
HORIZON = 34
# Duplicate shop listings merged into the id that carries on trading.
SHOP_MERGES = {0: 57, 1: 58, 10: 11, 40: 39}
PRICE_MAX = 100000.0
COUNT_MAX = 1001.0
TARGET_CLIP = (0.0, 20.0)
LAGS = (1, 2, 3, 6, 12)


# ---------------------------------------------------------------- cleaning


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Drop outliers, repair negative prices with the group median, merge duplicate shops."""
    kept = receipts.where((F.col("item_price") < PRICE_MAX) & (F.col("item_cnt_day") < COUNT_MAX))
    repaired = repair_with_median(
        kept, "item_price", KEYS, invalid=F.col("item_price") < 0, valid=F.col("item_price") > 0
    )
    return repaired.select(
        "date",
        "date_block_num",
        remap_values(F.col("shop_id"), SHOP_MERGES).alias("shop_id"),
        "item_id",
        "item_price",
        "item_cnt_day",
    )


def monthly_grid(clean: DataFrame) -> DataFrame:
    """Per month, active shops x active items with the clipped monthly unit count."""
    grid = panel_grid(clean, "date_block_num", "shop_id", "item_id")
    sums = clean.groupBy(*KEYS).agg(F.sum("item_cnt_day").alias("_units"))
    out = grid.join(sums, KEYS, "left")
    units = F.coalesce(F.col("_units"), F.lit(0.0))
    return out.select(*KEYS, clip(units, *TARGET_CLIP).cast("double").alias("item_cnt_month"))


def horizon_append(grid: DataFrame, requests: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Bag union of the grid (ID null) and the forecast requests at the horizon month."""
    future = requests.select(
        F.lit(horizon).cast("int").alias("date_block_num"),
        remap_values(F.col("shop_id"), SHOP_MERGES).alias("shop_id"),
        "item_id",
        F.lit(0.0).alias("item_cnt_month"),
        F.col("ID").cast("long").alias("ID"),
    )
    return grid.withColumn("ID", F.lit(None).cast("long")).unionByName(future)


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_receipts(read_table(spark, data_dir, "shop_item_daily"))


def _horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = monthly_grid(_receipts(spark, data_dir))
    return horizon_append(grid, read_table(spark, data_dir, "forecast_requests"))


# ---------------------------------------------------------------- panel features


def lag_features(panel: DataFrame, lags=LAGS) -> DataFrame:
    """Monthly units exactly k months earlier for the same shop and item (null across gaps)."""
    return period_lag(panel, ["shop_id", "item_id"], "date_block_num", ["item_cnt_month"], lags)


def lagged_group_means(panel: DataFrame) -> DataFrame:
    """Mean units per (month, shop) and (month, item), read one month later per cell."""
    shop_means = panel.groupBy("date_block_num", "shop_id").agg(F.avg("item_cnt_month").alias("shop_mean"))
    item_means = panel.groupBy("date_block_num", "item_id").agg(F.avg("item_cnt_month").alias("item_mean"))
    out = panel.join(shop_means, ["date_block_num", "shop_id"], "left").join(
        item_means, ["date_block_num", "item_id"], "left"
    )
    out = period_lag(out, ["shop_id", "item_id"], "date_block_num", ["shop_mean", "item_mean"], [1])
    return out.drop("shop_mean", "item_mean")


def entity_ages(panel: DataFrame) -> DataFrame:
    """Months since the item, and the shop-item pair, first appear in the panel."""
    first_item = panel.groupBy("item_id").agg(F.min("date_block_num").alias("_fi"))
    first_pair = panel.groupBy("shop_id", "item_id").agg(F.min("date_block_num").alias("_fp"))
    out = panel.join(first_item, "item_id", "left").join(first_pair, ["shop_id", "item_id"], "left")
    return out.withColumn("item_age", (F.col("date_block_num") - F.col("_fi")).cast("int")).withColumn(
        "shop_item_age", (F.col("date_block_num") - F.col("_fp")).cast("int")
    ).drop("_fi", "_fp")


def price_trend(clean: DataFrame, cutoff: int = HORIZON, horizon: int = HORIZON, lags=(1, 2, 3)) -> DataFrame:
    """Relative deviation of an item's monthly mean price from its mean before ``cutoff``,
    from the most recent of lags 1..3 that exists, else 0."""
    item_avg = clean.where(F.col("date_block_num") < cutoff).groupBy("item_id").agg(
        F.avg("item_price").alias("item_avg")
    )
    month_avg = clean.groupBy("item_id", "date_block_num").agg(F.avg("item_price").alias("month_avg"))
    dense = dense_periods(item_avg, "date_block_num", 0, horizon).join(
        month_avg, ["item_id", "date_block_num"], "left"
    )
    w = Window.partitionBy("item_id").orderBy("date_block_num")
    deltas = [
        safe_div(F.lag("month_avg", k).over(w) - F.col("item_avg"), F.col("item_avg")) for k in lags
    ]
    out = dense.select(
        "item_id",
        F.col("date_block_num").cast("int").alias("date_block_num"),
        F.coalesce(*deltas, F.lit(0.0)).alias("price_trend"),
    )
    return out.where(F.col("date_block_num") >= 1)


def shop_revenue_deviation(clean: DataFrame, cutoff: int = HORIZON, horizon: int = HORIZON) -> DataFrame:
    """(last month's shop revenue - the shop's mean monthly revenue) / that mean."""
    revenue = clean.groupBy("shop_id", "date_block_num").agg(
        F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue")
    )
    shop_avg = revenue.where(F.col("date_block_num") < cutoff).groupBy("shop_id").agg(
        F.avg("revenue").alias("shop_avg")
    )
    shops = clean.select("shop_id").distinct().join(shop_avg, "shop_id", "left")
    dense = dense_periods(shops, "date_block_num", 0, horizon).join(
        revenue, ["shop_id", "date_block_num"], "left"
    )
    w = Window.partitionBy("shop_id").orderBy("date_block_num")
    delta = safe_div(F.lag("revenue", 1).over(w) - F.col("shop_avg"), F.col("shop_avg"))
    out = dense.select(
        "shop_id", F.col("date_block_num").cast("int").alias("date_block_num"), delta.alias("delta_revenue_lag_1")
    )
    return out.where(F.col("date_block_num") >= 1)


def contiguous_folds(df: DataFrame, order_cols: list[str], bucket_cols: list[str], k: int) -> DataFrame:
    """Cut rows ordered by ``order_cols`` into ``k`` contiguous folds, earlier folds larger by one.

    Row numbers come from :func:`global_row_number` with ``bucket_cols`` (a
    leading prefix of the order) as range buckets.
    """
    bucket = F.concat_ws("|", *[F.lpad(F.col(c).cast("string"), 20, "0") for c in bucket_cols])
    ranked = global_row_number(df, order_cols, bucket, name="_rn")
    n = df.count()
    q, r = divmod(n, k)
    big = r * (q + 1)
    fold = F.when(F.col("_rn") < big, F.floor(F.col("_rn") / (q + 1))).otherwise(
        F.lit(r) + F.floor((F.col("_rn") - big) / F.lit(max(q, 1)))
    )
    return ranked.withColumn("fold", fold.cast("int")).drop("_rn")


def item_target_encoding(panel: DataFrame, horizon: int = HORIZON, k: int = 5) -> DataFrame:
    """Out-of-fold mean units per item for training rows; fold-average for horizon rows.

    All fold statistics come from one (item, fold) aggregate: the mean outside
    fold f is (item total - fold total) / (item count - fold count).
    """
    panel = panel.select(*KEYS, "item_cnt_month").checkpoint()  # read by the folds, their sums and the result
    train = panel.where(F.col("date_block_num") < horizon)
    test = panel.where(F.col("date_block_num") >= horizon)
    # Non-negative ids keep the zero-padded text buckets in numeric order.
    train = contiguous_folds(train, KEYS, ["date_block_num", "shop_id"], k)
    prior = train.agg(F.avg("item_cnt_month")).first()[0]
    per_fold = train.groupBy("item_id", "fold").agg(
        F.sum("item_cnt_month").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    totals = per_fold.groupBy("item_id").agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
    folds = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    oof = (
        totals.select("item_id", "_ts", "_tn", folds)
        .join(per_fold, ["item_id", "fold"], "left")
        .select(
            "item_id",
            "fold",
            safe_div(
                F.col("_ts") - F.coalesce(F.col("_s"), F.lit(0.0)),
                (F.col("_tn") - F.coalesce(F.col("_n"), F.lit(0))).cast("double"),
            ).alias("_oof"),
        )
    )
    train_enc = train.join(oof, ["item_id", "fold"], "left").select(
        *KEYS, F.coalesce(F.col("_oof"), F.lit(prior)).alias("item_enc")
    )
    test_means = oof.groupBy("item_id").agg(
        F.when(F.count("_oof") == k, F.avg("_oof")).alias("_avg")
    )
    test_enc = test.join(test_means, "item_id", "left").select(
        *KEYS, F.coalesce(F.col("_avg"), F.lit(prior)).alias("item_enc")
    )
    return train_enc.unionByName(test_enc)


# ---------------------------------------------------------------- dimensions


def shop_city_and_type(shops: DataFrame, min_shops: int = 5) -> DataFrame:
    """City (first word, leading '!' removed) and type (second word); rare types become 'etc'."""
    words = F.split(F.col("shop_name"), " ")
    base = shops.select(
        "shop_id",
        F.regexp_replace(words.getItem(0), "^!", "").alias("city"),
        F.when(F.size(words) >= 2, words.getItem(1)).alias("shop_type"),
    )
    counts = base.groupBy(F.col("shop_type").alias("_type")).agg(F.count(F.lit(1)).alias("_n"))
    out = base.join(counts, base["shop_type"].eqNullSafe(counts["_type"]), "left")
    return out.select(
        "shop_id",
        "city",
        F.when(F.col("_n") < min_shops, F.lit("etc")).otherwise(F.col("shop_type")).alias("shop_type"),
    )


def unique_items(catalog: DataFrame) -> DataFrame:
    """One catalog row per item id (repeated rows of an id are copies)."""
    return catalog.dropDuplicates(["item_id"])


def item_name_normalise(catalog: DataFrame) -> DataFrame:
    return unique_items(catalog).select("item_id", normalise_name(F.col("item_name")).alias("norm_name"))


# Spellings of one platform that differ only in form or script.
XBOX_360_SPELLINGS = ("x360", "xbox360", "xbox 360")
PC_SPELLINGS = ("pc", "pс", "рс")  # Latin, Latin p + Cyrillic с, Cyrillic р + с
PS3_SPELLINGS = ("рs3",)  # Cyrillic р + Latin s3


def item_platform_tags(catalog: DataFrame, min_items: int = 40) -> DataFrame:
    """Bracketed tags of item names and a platform read from the first tag."""
    raw1 = after_first(F.col("item_name"), "[")
    raw2 = after_first(F.col("item_name"), "(")
    staged = unique_items(catalog).select(
        "item_id",
        raw1.isNull().alias("_no_tag1"),
        squeeze_lower(raw1).alias("_t1"),
        F.when(raw2.isNull(), F.lit("0")).otherwise(squeeze_lower(raw2)).alias("tag2"),
    )
    # The first tag drops its last character (the closing bracket's space).
    tag1 = F.when(F.col("_no_tag1"), F.lit("0")).otherwise(
        F.expr("substring(_t1, 1, length(_t1) - 1)")
    )
    staged = staged.select("item_id", tag1.alias("tag1"), "tag2")
    first_word = F.split(F.col("tag1"), " ").getItem(0)
    p = F.when(first_word == "xbox", F.substring(F.col("tag1"), 1, 8)).otherwise(first_word)
    p = F.when(p.isin(*XBOX_360_SPELLINGS), F.lit("xbox 360")).when(p == "", F.lit("mac")).otherwise(p)
    p = F.regexp_replace(p, " ", "")
    p = F.when(p.isin(*PC_SPELLINGS), F.lit("pc")).when(p.isin(*PS3_SPELLINGS), F.lit("ps3")).otherwise(p)
    tagged = staged.withColumn("_platform", p)
    counts = tagged.groupBy("_platform").agg(F.count(F.lit(1)).alias("_n"))
    out = tagged.join(counts, "_platform", "left")
    return out.select(
        "item_id", "tag1", "tag2",
        F.when(F.col("_n") < min_items, F.lit("etc")).otherwise(F.col("_platform")).alias("platform"),
    )


def category_type_subtype(categories: DataFrame) -> DataFrame:
    """Type and subtype from 'type - subtype' names, each coded in code-point order."""
    pieces = F.split(F.col("item_category_name"), "-")
    base = categories.select(
        "item_category_id",
        F.trim(pieces.getItem(0)).alias("type"),
        F.when(F.size(pieces) >= 2, F.trim(pieces.getItem(1))).otherwise(F.trim(pieces.getItem(0))).alias(
            "subtype"
        ),
    )
    # The category dimension is small and fixed, so ranking its distinct values in one window is cheap.
    types = base.select("type").distinct().withColumn(
        "type_code", (F.dense_rank().over(Window.orderBy("type")) - 1).cast("int")
    )
    subtypes = base.select("subtype").distinct().withColumn(
        "subtype_code", (F.dense_rank().over(Window.orderBy("subtype")) - 1).cast("int")
    )
    return base.join(F.broadcast(types), "type").join(F.broadcast(subtypes), "subtype").select(
        "item_category_id", "type", "subtype", "type_code", "subtype_code"
    )


def dimension_join(grid: DataFrame, cities: DataFrame, items: DataFrame, codes: DataFrame) -> DataFrame:
    """Left-join shop city, item category and category codes onto grid rows."""
    return (
        grid.join(cities.select("shop_id", "city"), "shop_id", "left")
        .join(unique_items(items).select("item_id", "item_category_id"), "item_id", "left")
        .join(codes.select("item_category_id", "type_code", "subtype_code"), "item_category_id", "left")
        .select(*KEYS, "item_cnt_month", "city", "item_category_id", "type_code", "subtype_code")
    )


# ---------------------------------------------------------------- jobs


def sales_clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _receipts(spark, data_dir)


def sales_monthly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_grid(_receipts(spark, data_dir))


def sales_horizon_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return _horizon(spark, data_dir)


def sales_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lag_features(_horizon(spark, data_dir))
    return out.select(*KEYS, "ID", *[f"item_cnt_month_lag_{k}" for k in LAGS])


def sales_lagged_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged_group_means(_horizon(spark, data_dir)).select(
        *KEYS, F.col("shop_mean_lag_1"), F.col("item_mean_lag_1")
    )


def sales_entity_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_ages(_horizon(spark, data_dir)).select(*KEYS, "item_age", "shop_item_age")


def sales_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_trend(_receipts(spark, data_dir))


def sales_shop_revenue_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_revenue_deviation(_receipts(spark, data_dir))


def sales_item_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_target_encoding(_horizon(spark, data_dir))


def shop_city_and_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_city_and_type(read_table(spark, data_dir, "shops"))


def item_name_normalise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_name_normalise(read_table(spark, data_dir, "item_catalog"))


def item_platform_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_platform_tags(read_table(spark, data_dir, "item_catalog"))


def category_type_subtype_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_type_subtype(read_table(spark, data_dir, "item_categories"))


def sales_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = monthly_grid(_receipts(spark, data_dir))
    return dimension_join(
        grid,
        shop_city_and_type(read_table(spark, data_dir, "shops")),
        read_table(spark, data_dir, "item_catalog"),
        category_type_subtype(read_table(spark, data_dir, "item_categories")),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_CLEAN_CTES = """
kept AS (
  SELECT * FROM shop_item_daily WHERE item_price < 100000 AND item_cnt_day < 1001
),
med AS (
  SELECT date_block_num, shop_id, item_id, median(item_price) AS med
  FROM kept WHERE item_price > 0 GROUP BY date_block_num, shop_id, item_id
),
clean AS (
  SELECT k.date, k.date_block_num,
    CASE k.shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 40 THEN 39 ELSE k.shop_id END AS shop_id,
    k.item_id,
    CASE WHEN k.item_price < 0 THEN m.med ELSE k.item_price END AS item_price,
    k.item_cnt_day
  FROM kept k LEFT JOIN med m
    ON m.date_block_num = k.date_block_num AND m.shop_id = k.shop_id AND m.item_id = k.item_id
)"""

_GRID_CTES = _CLEAN_CTES + """,
shops_m AS (SELECT DISTINCT date_block_num, shop_id FROM clean),
items_m AS (SELECT DISTINCT date_block_num, item_id FROM clean),
sums AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS s FROM clean
  GROUP BY date_block_num, shop_id, item_id
),
grid AS (
  SELECT a.date_block_num, a.shop_id, b.item_id,
    CAST(least(greatest(coalesce(s.s, 0.0), 0.0), 20.0) AS DOUBLE) AS item_cnt_month
  FROM shops_m a JOIN items_m b ON a.date_block_num = b.date_block_num
  LEFT JOIN sums s ON s.date_block_num = a.date_block_num AND s.shop_id = a.shop_id AND s.item_id = b.item_id
)"""

_HORIZON_CTES = _GRID_CTES + """,
horizon AS (
  SELECT date_block_num, shop_id, item_id, item_cnt_month, CAST(NULL AS BIGINT) AS ID FROM grid
  UNION ALL
  SELECT 34, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 40 THEN 39 ELSE shop_id END,
    item_id, 0.0, ID FROM forecast_requests
)"""

CLEAN_RECEIPTS_SQL = "WITH " + _CLEAN_CTES + "\nSELECT * FROM clean"

MONTHLY_GRID_SQL = "WITH " + _GRID_CTES + "\nSELECT * FROM grid"

HORIZON_APPEND_SQL = "WITH " + _HORIZON_CTES + "\nSELECT * FROM horizon"

LAG_FEATURES_SQL = "WITH " + _HORIZON_CTES + """
SELECT h.date_block_num, h.shop_id, h.item_id, h.ID,
  l1.item_cnt_month AS item_cnt_month_lag_1, l2.item_cnt_month AS item_cnt_month_lag_2,
  l3.item_cnt_month AS item_cnt_month_lag_3, l6.item_cnt_month AS item_cnt_month_lag_6,
  l12.item_cnt_month AS item_cnt_month_lag_12
FROM horizon h
LEFT JOIN grid l1 ON l1.shop_id = h.shop_id AND l1.item_id = h.item_id AND l1.date_block_num = h.date_block_num - 1
LEFT JOIN grid l2 ON l2.shop_id = h.shop_id AND l2.item_id = h.item_id AND l2.date_block_num = h.date_block_num - 2
LEFT JOIN grid l3 ON l3.shop_id = h.shop_id AND l3.item_id = h.item_id AND l3.date_block_num = h.date_block_num - 3
LEFT JOIN grid l6 ON l6.shop_id = h.shop_id AND l6.item_id = h.item_id AND l6.date_block_num = h.date_block_num - 6
LEFT JOIN grid l12 ON l12.shop_id = h.shop_id AND l12.item_id = h.item_id AND l12.date_block_num = h.date_block_num - 12"""

LAGGED_GROUP_MEANS_SQL = "WITH " + _HORIZON_CTES + """,
sm AS (SELECT date_block_num, shop_id, avg(item_cnt_month) AS m FROM horizon GROUP BY ALL),
im AS (SELECT date_block_num, item_id, avg(item_cnt_month) AS m FROM horizon GROUP BY ALL),
cells AS (SELECT DISTINCT date_block_num, shop_id, item_id FROM horizon)
SELECT h.date_block_num, h.shop_id, h.item_id,
  CASE WHEN c.shop_id IS NOT NULL THEN sm.m END AS shop_mean_lag_1,
  CASE WHEN c.shop_id IS NOT NULL THEN im.m END AS item_mean_lag_1
FROM horizon h
LEFT JOIN cells c ON c.shop_id = h.shop_id AND c.item_id = h.item_id AND c.date_block_num = h.date_block_num - 1
LEFT JOIN sm ON sm.shop_id = h.shop_id AND sm.date_block_num = h.date_block_num - 1
LEFT JOIN im ON im.item_id = h.item_id AND im.date_block_num = h.date_block_num - 1"""

ENTITY_AGE_SQL = "WITH " + _HORIZON_CTES + """
SELECT date_block_num, shop_id, item_id,
  CAST(date_block_num - min(date_block_num) OVER (PARTITION BY item_id) AS INTEGER) AS item_age,
  CAST(date_block_num - min(date_block_num) OVER (PARTITION BY shop_id, item_id) AS INTEGER) AS shop_item_age
FROM horizon"""

PRICE_TREND_SQL = "WITH " + _CLEAN_CTES + """,
ia AS (SELECT item_id, avg(item_price) AS a FROM clean WHERE date_block_num < 34 GROUP BY item_id),
ma AS (SELECT item_id, date_block_num, avg(item_price) AS a FROM clean GROUP BY ALL),
cells AS (SELECT ia.item_id, ia.a, m.m FROM ia, range(1, 35) m(m))
SELECT c.item_id, CAST(c.m AS INTEGER) AS date_block_num,
  coalesce((m1.a - c.a) / nullif(c.a, 0), (m2.a - c.a) / nullif(c.a, 0), (m3.a - c.a) / nullif(c.a, 0), 0.0)
    AS price_trend
FROM cells c
LEFT JOIN ma m1 ON m1.item_id = c.item_id AND m1.date_block_num = c.m - 1
LEFT JOIN ma m2 ON m2.item_id = c.item_id AND m2.date_block_num = c.m - 2
LEFT JOIN ma m3 ON m3.item_id = c.item_id AND m3.date_block_num = c.m - 3"""

SHOP_REVENUE_DEVIATION_SQL = "WITH " + _CLEAN_CTES + """,
rev AS (SELECT shop_id, date_block_num, sum(item_price * item_cnt_day) AS r FROM clean GROUP BY ALL),
sa AS (SELECT shop_id, avg(r) AS a FROM rev WHERE date_block_num < 34 GROUP BY shop_id),
shops AS (SELECT DISTINCT c.shop_id, sa.a FROM clean c LEFT JOIN sa ON sa.shop_id = c.shop_id),
cells AS (SELECT s.shop_id, s.a, m.m FROM shops s, range(1, 35) m(m))
SELECT c.shop_id, CAST(c.m AS INTEGER) AS date_block_num,
  (r.r - c.a) / nullif(c.a, 0) AS delta_revenue_lag_1
FROM cells c LEFT JOIN rev r ON r.shop_id = c.shop_id AND r.date_block_num = c.m - 1"""

ITEM_TARGET_ENCODING_SQL = "WITH " + _HORIZON_CTES + """,
tr AS (
  SELECT *, row_number() OVER (ORDER BY date_block_num, shop_id, item_id) - 1 AS rn, count(*) OVER () AS n
  FROM horizon WHERE date_block_num < 34
),
trf AS (
  SELECT *,
    CASE WHEN rn < (n % 5) * (n // 5 + 1) THEN rn // (n // 5 + 1)
         ELSE (n % 5) + (rn - (n % 5) * (n // 5 + 1)) // (n // 5) END AS fold
  FROM tr
),
prior AS (SELECT avg(item_cnt_month) AS p FROM trf),
pf AS (SELECT item_id, fold, sum(item_cnt_month) AS s, count(*) AS c FROM trf GROUP BY ALL),
tot AS (SELECT item_id, sum(s) AS s, sum(c) AS c FROM pf GROUP BY item_id),
oof AS (
  SELECT t.item_id, f.f AS fold, (t.s - coalesce(pf.s, 0)) / nullif(t.c - coalesce(pf.c, 0), 0) AS e
  FROM tot t CROSS JOIN range(0, 5) f(f) LEFT JOIN pf ON pf.item_id = t.item_id AND pf.fold = f.f
),
te AS (SELECT item_id, CASE WHEN count(e) = 5 THEN avg(e) END AS e FROM oof GROUP BY item_id)
SELECT trf.date_block_num, trf.shop_id, trf.item_id, coalesce(oof.e, prior.p) AS item_enc
FROM trf CROSS JOIN prior LEFT JOIN oof ON oof.item_id = trf.item_id AND oof.fold = trf.fold
UNION ALL
SELECT h.date_block_num, h.shop_id, h.item_id, coalesce(te.e, prior.p)
FROM horizon h CROSS JOIN prior LEFT JOIN te ON te.item_id = h.item_id
WHERE h.date_block_num >= 34"""

SHOP_CITY_AND_TYPE_SQL = """
WITH base AS (
  SELECT shop_id, regexp_replace(string_split(shop_name, ' ')[1], '^!', '') AS city,
    CASE WHEN len(string_split(shop_name, ' ')) >= 2 THEN string_split(shop_name, ' ')[2] END AS shop_type
  FROM shops
),
cnt AS (SELECT shop_type, count(*) AS n FROM base GROUP BY shop_type)
SELECT b.shop_id, b.city, CASE WHEN c.n < 5 THEN 'etc' ELSE b.shop_type END AS shop_type
FROM base b JOIN cnt c ON c.shop_type IS NOT DISTINCT FROM b.shop_type"""

ITEM_NAME_NORMALISE_SQL = """
SELECT item_id,
  trim(regexp_replace(split_part(split_part(lower(item_name), '[', 1), '(', 1), '[^A-Za-z0-9А-Яа-я]+', ' ', 'g'))
    AS norm_name
FROM (SELECT DISTINCT ON (item_id) * FROM item_catalog)"""

ITEM_PLATFORM_TAGS_SQL = """
WITH items AS (SELECT DISTINCT ON (item_id) * FROM item_catalog),
t AS (
  SELECT item_id,
    CASE WHEN strpos(item_name, '[') > 0 THEN
      lower(regexp_replace(substr(item_name, strpos(item_name, '[') + 1), '[^A-Za-z0-9А-Яа-я]+', ' ', 'g'))
    END AS t1,
    CASE WHEN strpos(item_name, '(') > 0 THEN
      lower(regexp_replace(substr(item_name, strpos(item_name, '(') + 1), '[^A-Za-z0-9А-Яа-я]+', ' ', 'g'))
    ELSE '0' END AS tag2
  FROM items
),
t2 AS (
  SELECT item_id, CASE WHEN t1 IS NULL THEN '0' ELSE substr(t1, 1, length(t1) - 1) END AS tag1, tag2 FROM t
),
p1 AS (
  SELECT *, CASE WHEN string_split(tag1, ' ')[1] = 'xbox' THEN substr(tag1, 1, 8)
                 ELSE string_split(tag1, ' ')[1] END AS p FROM t2
),
p2 AS (
  SELECT *, replace(CASE WHEN p IN ('x360', 'xbox360', 'xbox 360') THEN 'xbox 360' WHEN p = '' THEN 'mac'
                         ELSE p END, ' ', '') AS q FROM p1
),
p3 AS (
  SELECT item_id, tag1, tag2,
    CASE WHEN q IN ('pc', 'pс', 'рс') THEN 'pc' WHEN q = 'рs3' THEN 'ps3' ELSE q END AS platform FROM p2
),
cnt AS (SELECT platform, count(*) AS n FROM p3 GROUP BY platform)
SELECT p3.item_id, p3.tag1, p3.tag2, CASE WHEN cnt.n < 40 THEN 'etc' ELSE p3.platform END AS platform
FROM p3 JOIN cnt ON cnt.platform = p3.platform"""

CATEGORY_TYPE_SUBTYPE_SQL = """
WITH base AS (
  SELECT item_category_id, trim(string_split(item_category_name, '-')[1]) AS type,
    CASE WHEN len(string_split(item_category_name, '-')) >= 2 THEN trim(string_split(item_category_name, '-')[2])
         ELSE trim(string_split(item_category_name, '-')[1]) END AS subtype
  FROM item_categories
)
SELECT item_category_id, type, subtype,
  CAST(dense_rank() OVER (ORDER BY type) - 1 AS INTEGER) AS type_code,
  CAST(dense_rank() OVER (ORDER BY subtype) - 1 AS INTEGER) AS subtype_code
FROM base"""

DIMENSION_JOIN_SQL = "WITH " + _GRID_CTES + """,
cities AS (SELECT shop_id, regexp_replace(string_split(shop_name, ' ')[1], '^!', '') AS city FROM shops),
items AS (SELECT DISTINCT ON (item_id) item_id, item_category_id FROM item_catalog),
cats AS (
  SELECT item_category_id, trim(string_split(item_category_name, '-')[1]) AS type,
    CASE WHEN len(string_split(item_category_name, '-')) >= 2 THEN trim(string_split(item_category_name, '-')[2])
         ELSE trim(string_split(item_category_name, '-')[1]) END AS subtype
  FROM item_categories
),
codes AS (
  SELECT item_category_id, CAST(dense_rank() OVER (ORDER BY type) - 1 AS INTEGER) AS type_code,
    CAST(dense_rank() OVER (ORDER BY subtype) - 1 AS INTEGER) AS subtype_code FROM cats
)
SELECT g.date_block_num, g.shop_id, g.item_id, g.item_cnt_month, c.city, i.item_category_id,
  codes.type_code, codes.subtype_code
FROM grid g LEFT JOIN cities c ON c.shop_id = g.shop_id
LEFT JOIN items i ON i.item_id = g.item_id
LEFT JOIN codes ON codes.item_category_id = i.item_category_id"""
