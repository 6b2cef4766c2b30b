"""Tables with one row per key that a stream keeps up to date, and the paths it reads.

Each batch writes a folder named by the batch, which a replay overwrites, so a
restart never counts a row twice. Where rows change, a batch writes the table
anew and readers take the latest complete version. Where they never do, it
writes only rows with new keys and readers take all folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _place(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders or globs; a single file is named by a one-entry glob."""
    place, files = _place(spark, path)
    if not any(c in path for c in "*?{[") and files.exists(place) and files.getFileStatus(place).isFile():
        folder, name = os.path.split(path)
        return os.path.join(folder, "{" + name + "}")
    return path


def _version(table: str, batch_id: int) -> str:
    return os.path.join(table, f"version={batch_id}")


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    """The batches whose version of the table is completely written, oldest first."""
    place, files = _place(spark, os.path.join(table, "version=*", "_SUCCESS"))
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(place) or [])


def upsert(table: str, key: list[str], schema: str):
    """A batch writer that puts each batch's rows in the place of those with the same ``key``."""
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in complete_versions(spark, table) if v < batch_id]
        rows = batch
        if earlier:
            old = spark.read.schema(schema).parquet(_version(table, earlier[-1]))
            rows = old.join(batch.select(*key), [old[k].eqNullSafe(batch[k]) for k in key], "left_anti").unionByName(batch)
        rows.write.mode("overwrite").parquet(_version(table, batch_id))
        made.append(_version(table, batch_id))
        while len(made) > 2:  # the last but one may still be being read
            place, files = _place(spark, made.pop(0))
            files.delete(place, True)
    return write


def current_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest complete version of the table; no rows before the first batch."""
    versions = complete_versions(spark, table)
    return spark.read.schema(schema).parquet(_version(table, versions[-1])) if versions else spark.createDataFrame([], schema)


def add_missing(table: str, key: str, schema: str):
    """A batch writer that adds one row for each ``key`` that no earlier batch holds."""
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = [_version(table, v) for v in complete_versions(batch.sparkSession, table) if v < batch_id]
        rows = batch.dropDuplicates([key])
        if earlier:
            rows = rows.join(batch.sparkSession.read.schema(schema).parquet(*earlier).select(key), key, "left_anti")
        rows.write.mode("overwrite").parquet(_version(table, batch_id))
    return write


def all_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows that all complete batches have added."""
    versions = [_version(table, v) for v in complete_versions(spark, table)]
    return spark.read.schema(schema).parquet(*versions) if versions else spark.createDataFrame([], schema)
