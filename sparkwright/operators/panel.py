"""Panel operators: period grids and exact-period lags.

A panel has entity key columns and an integer period. ``period_lag`` reads the
value exactly k periods earlier (null across a gap) with a RANGE frame, so all
lags of one key set share a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_lag(
    panel: DataFrame,
    keys: Sequence[str],
    period: str,
    cols: Sequence[str],
    lags: Sequence[int],
    name: str = "{col}_lag_{k}",
) -> DataFrame:
    """Attach the value of each column exactly ``k`` periods earlier for the same keys."""
    w = Window.partitionBy(*keys).orderBy(F.col(period))
    exprs = []
    for c in cols:
        for k in lags:
            frame = w.rangeBetween(-k, -k)
            exprs.append(F.max(F.col(c)).over(frame).alias(name.format(col=c, k=k)))
    return panel.select("*", *exprs)


def panel_grid(
    fact: DataFrame, period: str, a: str, b: str, broadcast_rows: int = 200_000, salt: int = 64
) -> DataFrame:
    """Per period, every ``a`` active in that period crossed with every active ``b``.

    This is not a global cross product: the join key is the period, which has
    few values. When the (period, a) set is small (shops per month) it is
    broadcast, so the (period, b) side keeps its own partitioning. Otherwise
    the a-side is replicated over ``salt`` buckets and each b lands in one of
    them, so one busy period is spread over many tasks.
    """
    left = fact.select(period, a).distinct().cache()
    right = fact.select(period, b).distinct()
    if left.count() <= broadcast_rows:
        return right.join(F.broadcast(left), period, "inner").select(period, a, b)
    salted_left = left.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    salted_right = right.withColumn("_salt", F.pmod(F.xxhash64(F.col(b)), F.lit(salt)).cast("int"))
    return salted_right.join(salted_left, [period, "_salt"], "inner").select(period, a, b)


def dense_periods(entities: DataFrame, period: str, lo: int, hi: int) -> DataFrame:
    """Every entity row repeated for each period lo..hi (an explode, not a join)."""
    return entities.withColumn(period, F.explode(F.sequence(F.lit(lo), F.lit(hi))))
