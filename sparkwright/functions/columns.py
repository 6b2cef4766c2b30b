"""Numeric and hashing column expressions.

Randomness is derived from ``md5(seed:key)`` so that draws depend only on the
row's key, not on partitioning or task order; the same value can be computed
by any SQL engine with an md5 function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_unit(seed: int | str, *keys: str | Column) -> Column:
    """A uniform value in [0, 1) from the first 8 hex digits of md5('seed:key1:key2...')."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(col_(k).cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_bucket(seed: int | str, n: int, *keys: str | Column) -> Column:
    """An integer bucket in [0, n) from :func:`hash_unit`."""
    return F.floor(hash_unit(seed, *keys) * n).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null for a zero or null denominator (ANSI-safe)."""
    return F.try_divide(num, den)


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip keeping nulls null (``least``/``greatest`` alone would skip nulls)."""
    out = c
    if lo is not None:
        out = F.when(out < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)
