"""Small helpers that the corpus operators share: free column names, row keys, exact numbering."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import ensure_checkpoint_dir, work_dir
from sparkwright.sources.tables import read_table

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps neither recompute nor lose it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet in the shared work folder, for large tables of numbers, which a checkpoint would hold uncompressed."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def null_safe(c: str | Column) -> Column:
    """A text key that is never null and equal exactly where the values are equal or both null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))


def own_id() -> Column:
    """``doc_id``, or for a row without one a number from 2**62 on that its ``text`` gives."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**62) + F.pmod(F.xxhash64(F.col("text").cast("string")), F.lit(2**62)))


def numbered(df: DataFrame, by: str, order: list[str], rows: int, name: str, per_task: int = 20_000) -> DataFrame:
    """Number the rows of each ``by`` value from 0 in column ``name``, in an order that hashes ``order``.

    A value may hold any share of the rows: rows are dealt into hashed buckets of about
    ``per_task`` rows, numbered there, and shifted by the sizes of the value's earlier buckets.
    """
    buckets = max(1, math.ceil(rows / per_task))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(by, "_bucket").orderBy(*order)
    return (
        dealt.join(shifts, [by, "_bucket"])
        .withColumn(name, F.row_number().over(inside) - 1 + F.col("_shift"))
        .drop("_bucket", "_shift")
    )


def keep_documents(docs: DataFrame, key: Column, kept_keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the one column of ``kept_keys``, one row for each key."""
    name = fresh(docs, "row_key")
    keys = kept_keys.toDF(name)
    return docs.withColumn(name, key).join(keys, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
