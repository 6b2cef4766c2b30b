"""Order-dependent primitives that stay distributed.

An unpartitioned window runs in one task. For prefix sums, ranks and order
statistics over a whole table (or over a few huge groups) we cut the order
key into range buckets, total each bucket (a small table), turn the totals
into offsets, and run the window inside each bucket only. Rows with equal
order values always share a bucket, so RANGE semantics (ties together) hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One task sorts about so many rows; larger tables are cut into more buckets.
ROWS_PER_BUCKET = 100_000
MOST_BUCKETS = 10_000


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return min(MOST_BUCKETS, max(1, math.ceil(rows / rows_per_bucket)))


def range_bucket(d: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """A bucket number that never falls as ``key`` rises, with about ``rows_per_bucket`` rows of ``d`` in each.

    The cuts are quantiles over all rows, so no group within the table has more rows in a bucket either.
    """
    buckets = bucket_count(d.count(), rows_per_bucket)
    if buckets == 1:
        return F.lit(0)
    cuts = d.agg(F.percentile_approx(key, [i / buckets for i in range(1, buckets)], max(10_000, 10 * buckets))).first()[0]
    cuts = sorted(set(cuts or []))
    if not cuts:
        return F.lit(0)
    # the list is one folded literal, searched in two steps: every step-th cut first, then those after it
    literal = lambda values: F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")
    below = lambda values: F.size(F.filter(values, lambda cut: cut < F.col(key)))
    step = math.isqrt(len(cuts))
    passed = below(literal(cuts[step - 1::step])) * step
    return passed + below(F.slice(literal(cuts), passed + 1, F.lit(step)))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    cols: Sequence[str],
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    prefix: str = "cum_",
    bucket: str | None = None,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same ``by`` group whose ``order``
    value is at or before this row's (ties included), ascending or descending.

    Rows with a null ``order`` get null totals and are not counted. ``bucket`` names a
    precomputed bucket column (non-decreasing along the order, ties in one bucket) for
    callers that total the same keys repeatedly; it is then kept in the output.
    """
    by = list(by)
    key = "_rt_key"
    d = df.withColumn(key, (-F.col(order) if descending else F.col(order)).cast("double"))
    # Group keys go through one null-safe text key, so a null group is a group too.
    grp = ["_rt_grp"] if by else []
    if by:
        d = d.withColumn("_rt_grp", F.to_json(F.struct(*[F.col(b) for b in by])))
    d = d.withColumn("_rt_bk", range_bucket(d, key, rows_per_bucket) if bucket is None else F.col(bucket))
    valid = d.where(F.col(key).isNotNull())
    tot = valid.groupBy(*grp, "_rt_bk").agg(*[F.sum(c).alias(c) for c in cols])
    w_off = Window.partitionBy(*grp).orderBy("_rt_bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(
        *grp, "_rt_bk", *[F.coalesce(F.sum(c).over(w_off), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )
    d = d.join(offs if by else F.broadcast(offs), grp + ["_rt_bk"], "left")  # without groups, one row per bucket
    w = Window.partitionBy(*grp, "_rt_bk").orderBy(key).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = d
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col(key).isNotNull(), F.sum(c).over(w) + F.col(f"_off_{c}")),
        )
    return out.drop(key, "_rt_bk", *grp, *[f"_off_{c}" for c in cols])


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    bucket: Column,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """0-based row number within ``by`` under a total order ``order_cols``.

    ``bucket`` must be monotone in that order (for example the leading key, or
    ``floor(u * B)`` when ordering by a uniform hash ``u``); each bucket is
    numbered by its own window task and shifted by the sizes of earlier buckets.
    """
    by = list(by)
    d = df.withColumn("_grn_bk", bucket)
    counts = d.groupBy(*by, "_grn_bk").count()
    w_off = Window.partitionBy(*by).orderBy("_grn_bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select(*by, "_grn_bk", F.coalesce(F.sum("count").over(w_off), F.lit(0)).alias("_grn_off"))
    d = d.join(offs, by + ["_grn_bk"], "inner")
    w = Window.partitionBy(*by, "_grn_bk").orderBy(*order_cols)
    d = d.withColumn(name, (F.row_number().over(w) - 1 + F.col("_grn_off")).cast("long"))
    return d.drop("_grn_bk", "_grn_off")


def total_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """0-based rank of every row of ``df`` under a total order, however its leading keys repeat.

    A distributed sort places the rows; each partition numbers its own and is shifted by the rows before it.
    """
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    shifts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_at") - F.shiftleft("_part", 33)
    return placed.withColumn("_part", part).join(F.broadcast(shifts), "_part").withColumn(name, inside + F.col("_before")).drop("_at", "_part", "_before")


def drawn_row_number(
    df: DataFrame, draw: Column, ties: str, by: Sequence[str] = (), name: str = "rank", rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """0-based row number within ``by`` in the order of ``draw``, which is uniform in [0, 1), then ``ties``."""
    buckets = bucket_count(df.count(), rows_per_bucket)
    drawn = df.withColumn("_draw", draw)
    return global_row_number(drawn, ["_draw", ties], F.floor(F.col("_draw") * buckets), by, name).drop("_draw")


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Values are first compressed to (group, value, count), then located by
    running totals, so no group's values are ever held by one task.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    vc = running_totals(vc, by, value, ["_n"])
    sizes = vc.groupBy(*by).agg(F.sum("_n").alias("_size"))
    if by:
        vc = vc.join(sizes, by, "inner")
    else:
        vc = vc.withColumn("_size", F.lit(sizes.first()["_size"]))
    aggs = []
    for p, nm in zip(probs, names):
        pos = F.lit(p) * (F.col("_size") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        start = F.col("cum__n") - F.col("_n")
        aggs.append(F.min(F.when((start <= lo) & (lo < F.col("cum__n")), F.col(value))).alias(f"_{nm}_lo"))
        aggs.append(F.min(F.when((start <= hi) & (hi < F.col("cum__n")), F.col(value))).alias(f"_{nm}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{nm}_frac"))
    out = vc.groupBy(*by).agg(*aggs)
    sel = [F.col(b) for b in by]
    for nm in names:
        lo, hi, fr = F.col(f"_{nm}_lo"), F.col(f"_{nm}_hi"), F.col(f"_{nm}_frac")
        sel.append((lo + fr * (hi - lo)).alias(nm))
    return out.select(*sel)
