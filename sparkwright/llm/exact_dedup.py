"""Exact deduplication of incoming documents against immutable snapshots.

A snapshot of texts seen before is kept as digests in hashed buckets, each with
a static binary-fuse filter. New documents are first grouped among themselves;
one row per new text is screened by its bucket's filter, and only the positives
join the snapshot for the exact check (SHA-256 and length of the normalised
bytes). Most new texts are new, so most never meet the snapshot.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.rows import WHITESPACE, documents, keep_documents, null_safe, saved

KEYS_PER_FILTER = 16_384


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Avalanche 64-bit keys (multiply and xor-shift) under a seed."""
    h = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


class BinaryFuseFilter:
    """A static set of 64-bit keys in about 9 bits each; one in 256 other keys passes, no member fails.

    A key has one slot in each of three neighbouring segments; the XOR of its three slots is its
    8-bit fingerprint. Slots are solved by peeling: keys that are alone in a slot are set aside,
    round by round, then filled in backwards.
    """

    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        h = _mixed(keys, seed)
        first = ((h >> np.uint64(40)) % np.uint64(size // segment - 2)).astype(np.int64)
        inside = [(h >> np.uint64(s)) % np.uint64(segment) for s in (0, 13, 26)]
        return np.stack([(first + i) * segment + x.astype(np.int64) for i, x in enumerate(inside)], 1), _mixed(h, 1).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> "BinaryFuseFilter":
        keys = np.unique(keys.astype(np.uint64))
        segment = 1 << max(2, int(math.log(max(len(keys), 2)) / math.log(3.33) + 2.25))
        size = segment * max(3, math.ceil(len(keys) * (1.2 if len(keys) > 5000 else 1.5) / segment) + 2)
        for seed in range(1000):
            places, prints = cls._places(keys, seed, segment, size)
            order, left = [], np.ones(len(keys), bool)
            while left.any():
                alive = np.flatnonzero(left)
                degree = np.bincount(places[alive].ravel(), minlength=size)
                alone = degree[places[alive]] == 1
                peeled = alone.any(1)
                if not peeled.any():
                    break
                order.append((alive[peeled], alone[peeled].argmax(1)))
                left[alive[peeled]] = False
            if left.any():
                continue
            slots = np.zeros(size, np.uint8)
            for rows, which in reversed(order):
                at = places[rows]
                slots[at[np.arange(len(rows)), which]] = prints[rows] ^ np.bitwise_xor.reduce(slots[at], 1)
            return cls(seed, segment, slots)
        raise ValueError("no seed gives a solvable filter")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], 1) == prints


def normalised(text: str | Column) -> Column:
    """The text without ASCII whitespace; null counts as empty."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(c, F.lit("")), WHITESPACE, "")


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_points (code points of the original text), n_bytes and text_sha256 of the normalised text."""
    plain = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_points"), normalised("text").alias("plain"))
    return plain.select("doc_id", "n_points", F.octet_length("plain").alias("n_bytes"), F.sha2("plain", 256).alias("text_sha256"))


def _groups(rows: DataFrame) -> DataFrame:
    """One row per text: how many rows have it and the best of them (longest original, then smallest id, null last)."""
    best = F.max(F.struct("n_points", F.col("doc_id").isNotNull().alias("has_id"), (-F.col("doc_id")).alias("minus_id")))
    return rows.groupBy("text_sha256", "n_bytes").agg(F.count(F.lit(1)).alias("n"), best.alias("best"))


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """A binary-fuse filter for each hashed bucket of a snapshot's texts: bucket, seed, segment, slots."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        f = BinaryFuseFilter.build(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "seed": [f.seed], "segment": [f.segment], "slots": [f.slots.tobytes()]})

    return _keyed(groups, buckets).select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket int, seed int, segment int, slots binary")


def _keyed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)).cast("int"))


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Digests of the new texts that a snapshot's filters let through: all members, and about one other in 256."""
    def probe(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if found.empty or rows.empty:
            return rows[["text_sha256"]].iloc[:0]
        f = BinaryFuseFilter(int(found["seed"][0]), int(found["segment"][0]), np.frombuffer(found["slots"][0], np.uint8))
        return rows.loc[f.contains(rows["key"].to_numpy().view(np.uint64)), ["text_sha256"]]

    new = _keyed(groups, buckets).select("bucket", "key", "text_sha256")
    return new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(probe, "text_sha256 string")


def dedup(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Decide for every row of both tables which row of its text stays.

    Both have doc_id and text. Texts are equal when they are the same without ASCII whitespace (null is
    empty). The row with the most code points stays, then the smallest doc_id. Returns doc_id, keep_id,
    group_size, kept and text_sha256 for each row; rows that repeat a doc_id are one document and share
    its decision. Groups of any size are fine: they are only ever counted, never gathered.
    """
    both = saved(digests(incoming).withColumn("old", F.lit(False)).unionByName(digests(snapshot).withColumn("old", F.lit(True))))
    new, old = saved(_groups(both.where("not old"))), saved(_groups(both.where("old")))
    buckets = max(1, math.ceil(max(old.count(), new.count()) / KEYS_PER_FILTER))
    maybe = screen(new, snapshot_filters(old, buckets), buckets)
    key = ["text_sha256", "n_bytes"]
    again = saved(new.join(maybe, "text_sha256", "left_semi").join(old.toDF(*key, "old_n", "old_best"), key).select(
        *key, (F.col("n") + F.col("old_n")).alias("n"), F.greatest("best", "old_best").alias("best")))
    alone = new.unionByName(old).where("n > 1").join(again.select(*key), key, "left_anti")
    groups = again.unionByName(alone).select("text_sha256", F.col("n").alias("group_size"), (-F.col("best.minus_id")).alias("best_id"))
    rows = both.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return rows.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def _halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table as a new batch and the snapshot before it."""
    old = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, F.lit(False))
    return docs.where(~old), docs.where(old)


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text."""
    decided = dedup(*_halves(docs)).where("kept").select(F.concat_ws("/", null_safe("doc_id"), "text_sha256"))
    return keep_documents(docs, F.concat_ws("/", null_safe("doc_id"), F.sha2(normalised("text"), 256)), decided)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each text stays, over all documents: half as the snapshot, half as the batch that arrives."""
    return dedup(*_halves(documents(spark, data_dir)))
