"""Mix sources to target weights along a training curriculum.

Each source has a schedule of weights over training time (0 to 1, linear
between its points). The area under a schedule is the source's share of the
whole mix; no source is repeated more than ``max_repeats`` times, and what it
cannot supply is shared out among the others by weight. A document's training
position is the time at which the source's cumulative demand reaches the
document, so sorting by position plays the curriculum.

Everything is a DataFrame expression. A source may hold any share of the rows:
its running word counts are made in hashed buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.rows import WORD, documents, fresh, null_safe, saved

MAX_REPEATS = 3
ROWS_PER_BUCKET = 8_000


def ranked_schedule(docs: DataFrame) -> DataFrame:
    """Schedules for sources weighing 1, 2, 3 and again 1, 2, 3 in code-point order, null last.

    Weight-1 sources fade out over training, weight-3 sources fade in; the mean stays the weight.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weighed = docs.select("source").distinct().withColumn("w", (F.row_number().over(order) - 1) % 3 + 1)
    slope = (F.col("w") - 2) * 0.5 * F.col("w")
    points = F.array(
        F.struct(F.lit(0.0).alias("at"), (F.col("w") - slope).alias("weight")),
        F.struct(F.lit(1.0).alias("at"), (F.col("w") + slope).alias("weight")),
    )
    return weighed.select("source", F.inline(points))


def _curves(schedule: DataFrame) -> DataFrame:
    """Per source its linear pieces with the area before and after each, and the whole area."""
    w = Window.partitionBy("source").orderBy("at")
    piece = schedule.select(
        "source", F.col("at").alias("t0"), F.lead("at").over(w).alias("t1"),
        F.col("weight").alias("w0"), F.lead("weight").over(w).alias("w1"),
    ).where("t1 > t0")
    piece = piece.withColumn("area", (F.col("w0") + F.col("w1")) / 2 * (F.col("t1") - F.col("t0")))
    upto = Window.partitionBy("source").orderBy("t0").rowsBetween(Window.unboundedPreceding, 0)
    piece = piece.withColumn("a1", F.sum("area").over(upto))
    fields = F.struct("t0", "t1", "w0", "w1", (F.col("a1") - F.col("area")).alias("a0"), "a1")
    return piece.groupBy("source").agg(F.sort_array(F.collect_list(fields)).alias("curve"), F.sum("area").alias("weight"))


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: float) -> DataFrame:
    """One row per source: its words, its target and its curve. A source without a schedule gets 0.

    The level L with sum(min(cap, L * weight)) = all words is the largest of the levels that follow
    when the sources with the smallest cap / weight are taken as full, one more each time.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    curves = _curves(schedule.withColumn("source", null_safe("source")))
    s = totals.join(curves, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    s = s.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy((F.col("weight") <= 0), F.try_divide("cap", "weight"), "source")
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    s = s.withColumn("level", F.try_divide(F.sum("source_size").over(everything) - full, open_weight))
    s = s.withColumn("level", F.max("level").over(everything))
    target = F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.lit(0.0))
    return s.select("source", "source_size", target.alias("target"), "weight", "curve")


def _position(words_before, target, weight, curve):
    """Training time at which the cumulative demand ``curve`` reaches ``words_before``."""
    area = words_before / target * weight
    piece = F.element_at(F.filter(curve, lambda p: p["a1"] >= area * (1 - 1e-12)), 1)
    need = F.greatest(area - piece["a0"], F.lit(0.0))
    slope = (piece["w1"] - piece["w0"]) / (piece["t1"] - piece["t0"])
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * slope * need, F.lit(0.0)))
    return piece["t0"] + F.coalesce(F.try_divide(2 * need, piece["w0"] + root), F.lit(0.0))


def plan_mix(docs: DataFrame, schedule: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How much of each document the mix takes, and when.

    ``docs`` has doc_id, text and source; ``schedule`` has source, at (0 to 1) and weight. Returns a
    row per document row: doc_id, source, size (words), source_size, target (words of its source),
    taken (words, repeats counted) and positions (training time of each copy; the last copy may be cut
    so that the source meets its target exactly). Null or empty texts have size 0 and are taken 0 times;
    an empty table gives an empty plan. Documents are taken in hashed order, so reruns agree.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(docs.select("doc_id", null_safe("source").alias("source"), F.col("source").alias("name"), words.alias("size")))
    buckets = max(1, math.ceil(sizes.count() / ROWS_PER_BUCKET))
    sizes = sizes.withColumn("draw", F.xxhash64("doc_id")).withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("n")).select(
        "source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("bucket_start"))
    placed = sizes.join(starts.join(source_targets(sizes, schedule, max_repeats), "source"), ["source", "bucket"])
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("start", F.col("bucket_start") + F.sum("size").over(inside) - F.col("size"))
    whole = F.round("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(whole, F.col("source_size"))), F.lit(0)).cast("long")
    rest = F.greatest(F.lit(0), F.least("size", whole - passes * F.col("source_size") - F.col("start")))
    placed = placed.withColumn("taken", passes * F.col("size") + rest)
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    times = F.transform(F.sequence(F.lit(0), copies - 1), lambda k: _position(
        F.col("start") + k * F.col("source_size"), F.col("target"), F.col("weight"), F.col("curve")))
    positions = F.when(copies > 0, times).otherwise(F.array().cast("array<double>"))
    return placed.select(
        "doc_id", F.col("name").alias("source"), "size", "source_size", "target", "taken", positions.alias("positions"))


def mix(docs: DataFrame, schedule: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each copy taken, range-sorted by training position.

    A source's last copy is cut after the word that meets the target.
    """
    plan = plan_mix(docs, schedule, max_repeats).where("taken > 0")
    key, turn, part, at, left = (fresh(docs, n) for n in ("mix_key", "mix_turn", "mix_part", "mix_at", "mix_left"))
    row = F.concat_ws("/", null_safe("doc_id"), null_safe("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)))
    plan = plan.select(
        F.concat_ws("/", null_safe("doc_id"), null_safe("source"), "size").alias(key),
        F.transform("positions", lambda p, i: F.struct(
            p.alias(at), F.least(F.col("size"), F.col("taken") - i * F.col("size")).alias(left), F.col("size").alias("size"))).alias(part))
    nth = lambda df: df.withColumn(turn, F.row_number().over(Window.partitionBy(key).orderBy(key)))  # repeated rows pair up one to one
    taken = nth(docs.withColumn(key, row)).join(nth(plan), [key, turn]).withColumn(part, F.explode(part))
    word_ends = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(word_ends, 1, F.col(part)[left].cast("int")), "")
    text = F.when(F.col(part)[left] < F.col(part)["size"], cut).otherwise(F.col("text"))
    return taken.withColumn("text", text).orderBy(F.col(part)[at], key).select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sorted by first training position."""
    docs = documents(spark, data_dir)
    plan = plan_mix(docs, ranked_schedule(docs))
    return plan.withColumn("position", F.try_element_at("positions", F.lit(1))).orderBy("position", "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position")
