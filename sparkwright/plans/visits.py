"""Daily visit sequences of users for models that read events in time order and in reverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.features import label_encode
from sparkwright.sources import read_table


def _padded(lists: Column, length: int, fill: Column) -> Column:
    return F.concat(lists, F.array_repeat(fill, F.lit(length) - F.size(lists)))


def visit_sequences(events: DataFrame) -> DataFrame:
    """One row per user of ``events`` (ts, user_id, event_type) with the event codes of each day.

    A visit is a user's calendar day and lists its distinct codes in ascending order; codes rank the event
    types from 0. All users get as many visits and codes as the largest has: ``codes`` is padded with 0,
    ``mask`` tells real codes from padding, and rev_codes and rev_mask run from the last visit to the first.
    Rows with a null are left out; repeated rows change nothing.
    """
    known = events.select("user_id", F.to_date("ts").alias("day"), "event_type").dropna().distinct()
    coded = label_encode(known, "event_type", "code")
    # a visit holds at most one entry per event type, a user at most one visit per day
    days = coded.groupBy("user_id", "day").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    users = days.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "codes"))).alias("days")).checkpoint()
    size = users.agg(F.max(F.size("days")).alias("v"), F.max(F.array_max(F.transform("days", lambda d: F.size(d["codes"])))).alias("c")).first()
    v, c = size["v"] or 0, size["c"] or 0
    blank = F.array_repeat(F.lit(0), c)
    codes = F.transform("days", lambda d: _padded(d["codes"], c, F.lit(0)))
    mask = F.transform("days", lambda d: _padded(F.transform(d["codes"], lambda _: F.lit(1)), c, F.lit(0)))
    return users.select(
        "user_id", F.size("days").alias("visits"), _padded(codes, v, blank).alias("codes"), _padded(mask, v, blank).alias("mask"),
        _padded(F.reverse(codes), v, blank).alias("rev_codes"), _padded(F.reverse(mask), v, blank).alias("rev_mask"))


def user_visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded daily visit sequences of every user."""
    return visit_sequences(read_table(spark, data_dir, "events"))
