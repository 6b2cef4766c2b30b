"""Profiling: null profiles, equal-width histograms, descriptive statistics.

Each profile is one aggregate pass (or an unpivot followed by one grouped
aggregate); quantiles are exact and computed without gathering a column in
one task (see :func:`sparkwright.operators.ordering.grouped_quantiles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.cleaning import any_null, null_count
from sparkwright.operators.ordering import grouped_quantiles


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column (NaN counts as null) and the share of rows with any null."""
    types = dict(df.dtypes)
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.sum(null_count(c, types[c])).alias(c) for c in cols]
    aggs.append(F.avg(any_null(df, cols).cast("double")).alias("_incomplete"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in cols])
    ).alias("s")
    return wide.select(stacked, "_incomplete").select(
        "s.column_name", F.coalesce(F.col("s.nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.col("_incomplete").alias("incomplete_share"),
    )


def unpivot_values(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Long (ids..., name, value) rows from wide columns, with values cast to double."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*ids, F.explode(arr).alias("_u")).select(*ids, f"_u.{name}", f"_u.{value}")


def equal_width_bins(
    df: DataFrame, value: str, bins: int, by: Sequence[str] = (), all_bins: bool = True
) -> DataFrame:
    """Equal-width bins over [min, max] of ``value`` per group; the last bin is closed.

    Returns (by..., bin, lo, hi, count); with ``all_bins`` empty bins appear with 0.
    """
    by = list(by)
    v = df.where(F.col(value).isNotNull())
    ranges = v.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    idx = F.when(width == 0, F.lit(0)).otherwise(F.floor((F.col(value) - F.col("_lo")) / width))
    idx = F.least(idx, F.lit(bins - 1)).cast("int")
    if by:
        joined = v.join(ranges, by, "inner")
        grid = ranges.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    else:
        r = ranges.first()
        joined = v.withColumn("_lo", F.lit(r["_lo"])).withColumn("_hi", F.lit(r["_hi"]))
        spark = df.sparkSession
        grid = spark.range(bins).select(
            F.lit(r["_lo"]).alias("_lo"), F.lit(r["_hi"]).alias("_hi"), F.col("id").cast("int").alias("bin")
        )
        if r["_lo"] is None:
            grid = grid.limit(0)
    counts = joined.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    how = "left" if all_bins else "inner"
    out = grid.join(counts, by + ["bin"], how)
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return out.select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * w).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max and population skew per column."""
    long = unpivot_values(df, [], cols, "column_name", "v").where(
        F.col("v").isNotNull() & ~F.isnan(F.col("v"))
    )
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.stddev_pop("v").alias("_sp"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    third = long.join(moments.select("column_name", "mean"), "column_name").groupBy("column_name").agg(
        F.avg(F.pow(F.col("v") - F.col("mean"), 3)).alias("_m3")
    )
    quart = grouped_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(moments, "column_name", "left").join(third, "column_name", "left").join(
        quart, "column_name", "left"
    )
    skew = F.when(F.col("_sp") > 0, F.col("_m3") / F.pow(F.col("_sp"), 3))
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max",
        skew.alias("skew"),
    )


def value_counts(df: DataFrame, col: str, extra=None) -> DataFrame:
    """Frequency and share of each non-null value (share of all rows)."""
    total = df.count()
    aggs = [F.count(F.lit(1)).alias("count")] + (list(extra) if extra else [])
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(*aggs).withColumn(
        "share", F.col("count") / F.lit(float(total))
    )
