"""Row cleaning: outlier filters, group-median repair, id remapping, null masks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordering import grouped_quantiles


def remap_values(c: Column, mapping: Mapping[int, int]) -> Column:
    """Replace listed values (e.g. duplicate entity ids) and keep all others."""
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst)))
    return c if out is None else out.otherwise(c)


def repair_with_median(
    df: DataFrame, value: str, keys: Sequence[str], invalid: Column, valid: Column
) -> DataFrame:
    """Replace ``value`` on ``invalid`` rows by the median of ``valid`` rows with the same keys.

    Medians are computed only for groups that contain an invalid row (a semi
    join on a small key set), and exactly, without holding a group in one task.
    """
    keys = list(keys)
    bad_groups = df.where(invalid).select(*keys).distinct()
    donors = df.where(valid).join(bad_groups, keys, "left_semi")
    med = grouped_quantiles(donors, keys, value, [0.5], ["_median"])
    out = df.withColumn("_invalid", invalid).join(med, keys, "left")
    return out.withColumn(value, F.when(F.col("_invalid"), F.col("_median")).otherwise(F.col(value))).drop(
        "_invalid", "_median"
    )


def null_count(c: str, dtype: str) -> Column:
    """1 when the value is null (or NaN for floating columns), else 0."""
    cond = F.col(c).isNull()
    if dtype in ("double", "float"):
        cond = cond | F.isnan(F.col(c))
    return F.when(cond, 1).otherwise(0)


def any_null(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when any listed column is null (NaN counts as null for floating columns)."""
    types = dict(df.dtypes)
    cols = list(cols) if cols is not None else df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | (null_count(c, types[c]) == 1)
    return cond
