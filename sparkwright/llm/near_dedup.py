"""Near-duplicate documents by MinHash banding with odd sketches.

1. One pass over the texts gives each document its number of shingles, a digest
   of its shingle set, MinHash bands, and an odd sketch: the MinHash samples
   folded into a parity bitmap. Two sketches' XOR population count estimates a
   high similarity closely, far more so than the share of equal samples in as
   many bits. Documents with equal sets are one vertex from here on.
2. Documents that share a band are candidates. Each is paired with one centre of
   its bucket, so a bucket gives as many pairs as members, however large it is.
   Pairs whose sketches are too far apart go; the rest are confirmed on the full
   shingle sets, and links are joined to components.
3. A bucket whose members are still in different components may hide links that
   no centre showed. Its members are compared block by block on their sketches,
   and what passes on the full sets, inside one task per pair of blocks, which
   returns only as many links as join its members. No link is lost to a large bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.components import components
from sparkwright.llm.rows import documents, keep_documents, own_id, saved
from sparkwright.llm.word_hashes import shingle_sets, text_slices

#: At 80 % similarity one pair in 150,000 shares no band.
BANDS, BAND_ROWS = 30, 5
SKETCH_BITS = 512
#: Sketch distances are accepted up to so many standard deviations beyond the expected one.
SKETCH_MARGIN = 5.0
#: Documents, and shingles of documents, that a task holds from one side of a pair of blocks.
BLOCK, BLOCK_SHINGLES = 1_000, 1_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest of ``hashes`` under each of the permutations."""
    h = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(h), 4096):
        best = np.minimum(best, ((h[at:at + 4096, None] ^ _MASKS) * _FACTORS).min(0))
    return best


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of how many samples (with their position) fall on each bit."""
    spot = (samples.astype(np.uint64) + np.arange(len(samples), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    counts = np.bincount((spot >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits(counts & 1).view(np.int64)


def sketch_limit(similarity: float, samples: int = BANDS * BAND_ROWS, bits: int = SKETCH_BITS) -> int:
    """The most differing bits that a pair of at least ``similarity`` shows, but for ``SKETCH_MARGIN`` deviations."""
    differing = samples * (1 - similarity)
    differing += SKETCH_MARGIN * math.sqrt(differing * similarity)
    return math.ceil(bits / 2 * (1 - math.exp(-4 * differing / bits)) + SKETCH_MARGIN)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_digest, sketch and bands of each row (no bands without words)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        weights = _FACTORS.astype(np.uint64).reshape(BANDS, BAND_ROWS) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, digests, sketches, bands = [], [], [], []
                for s in shingle_sets(part.column("text"), words):
                    sizes.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    samples = min_hashes(s)
                    sketches.append(odd_sketch(samples))
                    mixed = (samples.reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)) * weights
                    mixed = (mixed ^ (mixed >> np.uint64(31))).sum(1) * np.uint64(0xFF51AFD7ED558CCD) + np.arange(BANDS, dtype=np.uint64)
                    bands.append(mixed.view(np.int64) if len(s) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_digest", "sketch", "bands"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(sign, "doc_id long, n_shingles long, set_digest binary, sketch array<long>, bands array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """vertex and shingles (sorted hashes) of the documents in ``wanted`` (vertex)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays([part.column("vertex"), pa.array(sets, pa.list_(pa.int64()))], ["vertex", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("vertex"), F.col("text").cast("string").alias("text"))
    return texts.join(wanted, "vertex", "left_semi").mapInArrow(read, "vertex long, shingles array<long>").dropDuplicates(["vertex"])


def _similar(common, a, b, percent: int):
    return 100 * common >= percent * (a + b - common)


def hidden_links(members: DataFrame, percent: int) -> DataFrame:
    """Components that a link between members of a bucket joins.

    ``members`` has bucket, vertex, component, shingles and, where sets are large, sketch. Returns pairs of components a and b,
    as many as join what belongs together, not one for every link.
    """
    limit = sketch_limit(percent / 100)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        root = {c: c for c in rows["component"]}

        def find(c: int) -> int:
            while root[c] != c:
                root[c] = c = root[root[c]]
            return c

        bits = np.stack(rows["sketch"]).view(np.uint64) if "sketch" in rows else None
        component, sizes = rows["component"].to_numpy(), rows["shingles"].map(len).to_numpy()
        ends = np.cumsum(sizes)
        codes = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)[1]
        own_shingle = np.zeros(codes.max() + 1, bool)
        links = []
        # the largest component leads, and each row after it is held against the rows before it
        members = rows["component"].map(rows["component"].value_counts()).to_numpy()
        order = np.lexsort((component, -members))
        for k in range(members.max(), len(order)):
            i, others = order[k], order[:k]
            others = others[component[others] != component[i]]
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            if bits is not None:
                others = others[np.bitwise_count(bits[others] ^ bits[i]).sum(1) <= limit]
            if not len(others):
                continue
            own = codes[ends[i] - sizes[i]:ends[i]]
            own_shingle[own] = True
            common = np.add.reduceat(own_shingle[codes], ends - sizes)[others]
            own_shingle[own] = False
            for c in np.unique(component[others[_similar(common, sizes[others], sizes[i], percent)]]):
                if find(component[i]) != find(c):
                    links.append((component[i], c))
                    root[find(c)] = find(component[i])
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    blocks = members.groupBy("bucket").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK, F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("x"), F.greatest(k, own).alias("y")))
    dealt = members.join(blocks, "bucket").withColumn("pair", F.explode(pairs))
    # dealt anew, or Spark would keep all pairs of a bucket in the task that joined them
    return dealt.repartition("bucket", "pair").groupBy("bucket", "pair").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (whether
    it is that one) for every row. Documents without words, null texts included, are alone; so is a row
    without doc_id, which has no component and is kept. Rows that repeat a doc_id are one document.
    """
    limit = sketch_limit(percent / 100)
    signed = saved(signatures(docs, words))
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    classes = saved(worded.groupBy("set_digest").agg(F.min("doc_id").alias("vertex")))
    unique = worded.join(classes, (worded["set_digest"] == classes["set_digest"]) & (worded["doc_id"] == classes["vertex"]), "left_semi")
    unique = saved(unique.select(F.col("doc_id").alias("vertex"), "n_shingles", "sketch", "bands").dropDuplicates(["vertex"]))
    banded = unique.select("vertex", F.explode("bands").alias("bucket"))
    centres = banded.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("bucket", "vertex"), "vertex")).alias("c"), F.count(F.lit(1)).alias("n"))
    shared = saved(banded.join(centres.where("n > 1").select("bucket", F.col("c.vertex").alias("centre")), "bucket"))
    pairs = shared.where("vertex != centre").select(F.greatest("vertex", "centre").alias("a"), F.least("vertex", "centre").alias("b")).distinct()
    side = lambda k: unique.select(F.col("vertex").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(f"s_{k}"))
    apart = sum((F.bit_count(F.col("s_a")[i].bitwiseXOR(F.col("s_b")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    close = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (apart <= limit)).select("a", "b", "n_a", "n_b")
    close = saved(close)
    wanted = close.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    sets = saved(_full_sets(docs, wanted, words))
    held = close.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    links = saved(held.where(_similar(F.size(F.array_intersect("set_a", "set_b")), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))
    found = components(links)

    placed = shared.join(found, "vertex", "left").select("bucket", "vertex", F.coalesce("component", "vertex").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("bucket")
    open_ = saved(placed.join(mixed, "bucket", "left_semi"))
    more = _full_sets(docs, open_.select("vertex").distinct().join(sets.select("vertex"), "vertex", "left_anti"), words)
    members = open_.join(unique.select("vertex", "sketch"), "vertex").join(saved(sets.unionByName(more)), "vertex")
    hidden = saved(hidden_links(members, percent))
    if not hidden.isEmpty():
        found = found.join(components(hidden).toDF("component", "larger"), "component", "full").select(
            F.coalesce("vertex", "component").alias("vertex"), F.coalesce("larger", "component").alias("component"))

    labels = classes.join(found, "vertex", "left").select("set_digest", F.coalesce("component", "vertex").alias("component"))
    labelled = signed.join(labels, "set_digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest doc_id stays.

    Rows without doc_id are told apart by their texts and grouped like the others.
    """
    kept = near_duplicates(docs.select(own_id().alias("doc_id"), "text"), words, percent).where("kept").select("doc_id").distinct()
    return keep_documents(docs, own_id(), kept)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(documents(spark, data_dir), words=2)
