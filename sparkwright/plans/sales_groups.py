"""Retail demand by wider groups: cities, subtypes and product groups, and units against their usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.columns import safe_div
from sparkwright.operators.panel import dense_periods
from sparkwright.plans.sales import (
    _CLEAN_CTES, _HORIZON_CTES, HORIZON, KEYS, _horizon, _receipts, category_type_subtype, shop_city_and_type, unique_items,
)
from sparkwright.sources import read_table

# First and last category id of each broad product group.
CATEGORY_GROUPS = (
    (1, 7, "Access"), (10, 17, "Consoles"), (18, 24, "Consoles Games"), (26, 27, "phone games"), (28, 31, "CD games"),
    (32, 36, "Card"), (37, 42, "Movie"), (43, 54, "Books"), (55, 60, "Music"), (61, 72, "Gifts"), (73, 78, "Soft"),
)
# Groups whose mean units of the month before are attached to each panel row.
MEAN_GROUPS = {
    "month_mean_lag_1": [],
    "city_mean_lag_1": ["city"],
    "item_city_mean_lag_1": ["item_id", "city"],
    "shop_subtype_mean_lag_1": ["shop_id", "subtype"],
}


def group_means(panel: DataFrame, cities: DataFrame, subtypes: DataFrame) -> DataFrame:
    """Last month's mean units of each row's groups; null if its shop and item had no row in that month."""
    rows = panel.join(cities.select("shop_id", "city"), "shop_id", "left").join(subtypes.select("item_id", "subtype"), "item_id", "left")
    last = Window.partitionBy("shop_id", "item_id").orderBy("date_block_num").rangeBetween(-1, -1)
    out = rows.withColumn("_before", F.count(F.lit(1)).over(last) > 0)
    for name, keys in MEAN_GROUPS.items():
        means = rows.groupBy("date_block_num", *keys).agg(F.avg("item_cnt_month").alias(name))
        out = out.join(means.withColumn("date_block_num", F.col("date_block_num") + 1), ["date_block_num", *keys], "left")
    return out.select(*KEYS, "ID", *[F.when(F.col("_before"), F.col(name)).alias(name) for name in MEAN_GROUPS])


def sales_city_subtype_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units of the month before overall, per city, item and city, and shop and subtype, on every panel row."""
    kinds = category_type_subtype(read_table(spark, data_dir, "item_categories"))
    subtypes = unique_items(read_table(spark, data_dir, "item_catalog")).join(kinds, "item_category_id")
    # the panel feeds every mean
    return group_means(_horizon(spark, data_dir).checkpoint(), shop_city_and_type(read_table(spark, data_dir, "shops")), subtypes)


def unit_deviation(clean: DataFrame, cutoff: int = HORIZON) -> DataFrame:
    """(last month's units - mean monthly units) / that mean, for every shop, every item and months 1 to ``cutoff``."""
    pairs = clean.groupBy(*KEYS).agg(F.sum("item_cnt_day").alias("_units"))
    entities = F.array(*[F.struct(F.lit(n).alias("entity"), F.col(f"{n}_id").alias("entity_id")) for n in ("shop", "item")])
    units = pairs.select("date_block_num", "_units", F.inline(entities)).groupBy("entity", "entity_id", "date_block_num").agg(F.sum("_units").alias("_units"))
    usual = units.where(F.col("date_block_num") < cutoff).groupBy("entity", "entity_id").agg(F.avg("_units").alias("_usual"))
    before = units.withColumn("date_block_num", F.col("date_block_num") + 1)
    return dense_periods(usual, "date_block_num", 1, cutoff).join(before, ["entity", "entity_id", "date_block_num"], "left").select(
        "entity", "entity_id", "date_block_num", safe_div(F.col("_units") - F.col("_usual"), F.col("_usual")).alias("delta_units_lag_1"))


def sales_unit_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far last month's units of each shop and item lay from their usual level."""
    return unit_deviation(_receipts(spark, data_dir))


def category_group(category_id: Column, name: Column) -> Column:
    """The broad group of a category id; ids outside all groups keep their category's name."""
    group = name
    for low, high, own in CATEGORY_GROUPS:
        group = F.when(category_id.between(low, high), own).otherwise(group)
    return group


def sales_category_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per month and broad product group."""
    sold = _receipts(spark, data_dir).groupBy("date_block_num", "item_id").agg(
        F.sum("item_cnt_day").alias("units"), F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"))
    named = unique_items(read_table(spark, data_dir, "item_catalog")).join(read_table(spark, data_dir, "item_categories"), "item_category_id", "left")
    groups = named.select("item_id", category_group(F.col("item_category_id"), F.col("item_category_name")).alias("category_group"))
    return sold.join(groups, "item_id", "left").groupBy("date_block_num", "category_group").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CITY_SUBTYPE_MEANS_SQL = "WITH " + _HORIZON_CTES + """,
city AS (SELECT shop_id, regexp_replace(string_split(shop_name, ' ')[1], '^!', '') AS city FROM shops),
kind AS (
  SELECT i.item_id, trim(coalesce(string_split(c.item_category_name, '-')[2], c.item_category_name)) AS subtype
  FROM (SELECT DISTINCT item_id, item_category_id FROM item_catalog) i JOIN item_categories c USING (item_category_id)
),
r AS (SELECT h.*, city, subtype FROM horizon h LEFT JOIN city USING (shop_id) LEFT JOIN kind USING (item_id)),
cells AS (SELECT DISTINCT date_block_num, shop_id, item_id FROM r),
a AS (SELECT date_block_num AS m, avg(item_cnt_month) AS v FROM r GROUP BY ALL),
b AS (SELECT date_block_num AS m, city, avg(item_cnt_month) AS v FROM r GROUP BY ALL),
c AS (SELECT date_block_num AS m, item_id, city, avg(item_cnt_month) AS v FROM r GROUP BY ALL),
d AS (SELECT date_block_num AS m, shop_id, subtype, avg(item_cnt_month) AS v FROM r GROUP BY ALL)
SELECT r.date_block_num, r.shop_id, r.item_id, r.ID,
  CASE WHEN e.shop_id IS NOT NULL THEN a.v END AS month_mean_lag_1,
  CASE WHEN e.shop_id IS NOT NULL THEN b.v END AS city_mean_lag_1,
  CASE WHEN e.shop_id IS NOT NULL THEN c.v END AS item_city_mean_lag_1,
  CASE WHEN e.shop_id IS NOT NULL THEN d.v END AS shop_subtype_mean_lag_1
FROM r
LEFT JOIN cells e ON e.date_block_num = r.date_block_num - 1 AND e.shop_id = r.shop_id AND e.item_id = r.item_id
LEFT JOIN a ON a.m = r.date_block_num - 1
LEFT JOIN b ON b.m = r.date_block_num - 1 AND b.city = r.city
LEFT JOIN c ON c.m = r.date_block_num - 1 AND c.item_id = r.item_id AND c.city = r.city
LEFT JOIN d ON d.m = r.date_block_num - 1 AND d.shop_id = r.shop_id AND d.subtype = r.subtype"""

UNIT_DEVIATION_SQL = "WITH " + _CLEAN_CTES + """,
e AS (
  SELECT 'shop' AS entity, shop_id AS entity_id, date_block_num AS m, sum(item_cnt_day) AS u FROM clean GROUP BY ALL
  UNION ALL
  SELECT 'item', item_id, date_block_num, sum(item_cnt_day) FROM clean GROUP BY ALL
),
usual AS (SELECT entity, entity_id, avg(u) AS a FROM e WHERE m < 34 GROUP BY ALL)
SELECT s.entity, s.entity_id, CAST(t.m AS INTEGER) AS date_block_num, (e.u - s.a) / nullif(s.a, 0) AS delta_units_lag_1
FROM usual s CROSS JOIN range(1, 35) t(m)
LEFT JOIN e ON e.entity = s.entity AND e.entity_id = s.entity_id AND e.m = t.m - 1"""

CATEGORY_GROUP_REPORT_SQL = "WITH " + _CLEAN_CTES + """,
named AS (
  SELECT i.item_id, CASE
    WHEN i.item_category_id BETWEEN 1 AND 7 THEN 'Access' WHEN i.item_category_id BETWEEN 10 AND 17 THEN 'Consoles'
    WHEN i.item_category_id BETWEEN 18 AND 24 THEN 'Consoles Games' WHEN i.item_category_id BETWEEN 26 AND 27 THEN 'phone games'
    WHEN i.item_category_id BETWEEN 28 AND 31 THEN 'CD games' WHEN i.item_category_id BETWEEN 32 AND 36 THEN 'Card'
    WHEN i.item_category_id BETWEEN 37 AND 42 THEN 'Movie' WHEN i.item_category_id BETWEEN 43 AND 54 THEN 'Books'
    WHEN i.item_category_id BETWEEN 55 AND 60 THEN 'Music' WHEN i.item_category_id BETWEEN 61 AND 72 THEN 'Gifts'
    WHEN i.item_category_id BETWEEN 73 AND 78 THEN 'Soft' ELSE c.item_category_name END AS category_group
  FROM (SELECT DISTINCT item_id, item_category_id FROM item_catalog) i LEFT JOIN item_categories c USING (item_category_id)
)
SELECT date_block_num, category_group, sum(item_cnt_day) AS units, sum(item_price * item_cnt_day) AS revenue
FROM clean LEFT JOIN named USING (item_id) GROUP BY ALL"""
