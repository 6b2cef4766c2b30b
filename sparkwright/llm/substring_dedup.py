"""Find passages that repeat across documents.

Sentences and lines of at least ten words are compared as near copies, and every
word is compared exactly as well, together with the words before it.

Near copies: a passage inserted anywhere in another text thus comes back as the same
sentences. Passages with equal words are one vertex; the others meet when one of
their MinHash values over five-word shingles agrees. Bands of a single value
miss one pair in 125 at 80 % similarity and cost little here, since unrelated
sentences share no five words. Each bucket's members are paired with its first
one, confirmed by exact Jaccard similarity and joined to components. Where the
others of a bucket are still in different components, as under a phrase that many
sentences hold, they are compared with each other block by block.

Exact copies: texts are cut into pieces of at most ten words at line breaks,
sentence ends and wherever a pair of words says so, hence at the same words in
each copy. A piece repeats if the ten words that end with it do. This finds lists,
verse and dialogue, whose lines are short, and sentences copied into others. Of a
repeat that starts inside a text, up to nine words at its beginning may be left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.components import components
from sparkwright.llm.near_dedup import hidden_links
from sparkwright.llm.rows import documents, saved, written
from sparkwright.llm.word_hashes import TEXT_BYTES, mixed, text_slices, word_hashes

MIN_WORDS = 10
SHINGLE = 5
BANDS = 3
PERCENT = 80

_U = np.uint64
_BREAK = "\x01"
_BREAK_HASH = word_hashes(pa.array([_BREAK]))[0][0]
_SEEDS = np.random.default_rng(3).integers(0, 2**63, BANDS, dtype=_U)


def _sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of each word, hash of each word, first word of each sentence or line) of a batch of texts."""
    marked = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([.!?])[ \t\r\n]+|[\r\n]+", rf"\1 {_BREAK} ")
    h, ends = word_hashes(marked)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.append(0, ends)))
    stop = h == _BREAK_HASH
    part = np.cumsum(stop)[~stop]
    rows, h = rows[~stop], h[~stop]
    return rows, h, np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (rows[1:] != rows[:-1]))[:len(h)])


def _runs(h: np.ndarray, words: int) -> np.ndarray:
    """Hashes of the runs of ``words`` words from each word on."""
    runs = h.copy()
    for k in range(1, words):
        runs[:len(h) - k] = mixed(runs[:len(h) - k] * _U(0x9E3779B97F4A7C15) + h[k:])
    return runs


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, words, shingle hashes, first shingle of each) of the long sentences and lines of a batch of texts."""
    rows, h, starts = _sentences(texts)
    empty = np.empty(0, np.int64)
    if not len(h):
        return empty, empty, empty, np.empty(0, _U), empty
    sizes = np.diff(np.append(starts, len(h)))
    first = starts - np.searchsorted(rows, rows[starts])
    runs = _runs(h, SHINGLE)
    long = sizes >= MIN_WORDS
    starts, sizes, first = starts[long], sizes[long], first[long]
    counts = sizes - SHINGLE + 1
    begins = np.cumsum(counts) - counts
    at = np.repeat(starts - begins, counts) + np.arange(counts.sum())
    return rows[starts], first, sizes, runs[at], begins


def _passage_hashes(shingles: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each passage's words in their order."""
    place = np.arange(len(shingles)) - np.repeat(begins, sizes - SHINGLE + 1)
    return np.add.reduceat(mixed(shingles + place.astype(_U) * _U(0xC4CEB9FE1A85EC53)), begins)


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, words, first word of its sentence, hash of the ten words that end with it) of all pieces.

    A piece at the beginning of a text has the text's first ten words; texts of fewer words have no pieces.
    """
    rows, h, starts = _sentences(texts)
    if not len(h):
        return (*[np.empty(0, np.int64)] * 4, np.empty(0, _U))
    cut = np.append(True, mixed(h[:-1] * _U(0x9E3779B97F4A7C15) + h[1:]) % _U(8) == 0)
    cut[starts] = True
    begins = np.flatnonzero(cut)
    cut |= (np.arange(len(h)) - begins[np.cumsum(cut) - 1]) % MIN_WORDS == 0
    begins = np.flatnonzero(cut)
    sizes = np.diff(np.append(begins, len(h)))
    row = rows[begins]
    low, high = np.searchsorted(rows, row), np.searchsorted(rows, row, "right")
    window = np.maximum(begins + sizes - MIN_WORDS, low)
    sentence = starts[np.searchsorted(starts, begins, "right") - 1]
    full = high - low >= MIN_WORDS
    found = row, begins - low, sizes, sentence - low, _runs(h, MIN_WORDS)[window]
    return tuple(x[full] for x in found)


def _pieces(docs: DataFrame) -> DataFrame:
    """doc_id, first_word, words, sentence and group_id of every piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, *places, windows = pieces(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), *(pa.array(x.astype(np.int32)) for x in places), pa.array(windows.view(np.int64))],
                    ["doc_id", "first_word", "words", "sentence", "group_id"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, first_word int, words int, sentence int, group_id long")


def _in_several(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` whose group lies in more than one document, with its places and the first of them."""
    place = F.struct("doc_id", "first_word")
    groups = placed.groupBy("group_id").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("places"), F.min(place).alias("keep")).where("low != high")
    return placed.join(groups.drop("low", "high"), "group_id").withColumn("kept", place == F.col("keep")).drop("keep")


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, first_word, words, passage (a hash of its words) and bands of every passage."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, first, sizes, shingles, begins = passages(part.column("text"))
                if not len(rows):
                    continue
                whole = _passage_hashes(shingles, begins, sizes)
                bands = np.stack([np.minimum.reduceat(mixed(shingles ^ s), begins) for s in _SEEDS], 1)
                bands = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(first.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(whole.view(np.int64)), bands],
                    ["doc_id", "first_word", "words", "passage", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(sign, "doc_id long, first_word int, words int, passage long, bands array<long>")


def _shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """passage and its distinct shingles, for ``wanted`` (doc_id, passage).

    Texts meet their places in a shuffle, so they travel compressed.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [zlib.compress(t.encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(small, pa.binary())], ["doc_id", "packed"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "packed", TEXT_BYTES // 4):
                rows, _, sizes, shingles, begins = passages(pa.array([zlib.decompress(t).decode() for t in part.column("packed").to_pylist()], pa.string()))
                names, sets = [], []
                if len(rows):
                    own = _passage_hashes(shingles, begins, sizes).view(np.int64).tolist()
                    at = {(r, p): (b, b + n - SHINGLE + 1) for r, p, b, n in zip(rows.tolist(), own, begins.tolist(), sizes.tolist())}
                    for row, listed in enumerate(part.column("passages").to_pylist()):
                        for p in listed:
                            if (row, p) in at:  # rows that repeat a doc_id share the list, not the text
                                a, b = at[row, p]
                                names.append(p)
                                sets.append(np.unique(shingles[a:b]).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["passage", "shingles"])

    # a document lists each of its own passages at most once
    places = wanted.groupBy("doc_id").agg(F.collect_list("passage").alias("passages"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    packed = texts.mapInArrow(pack, "doc_id long, packed binary").join(places, "doc_id")
    return packed.select("packed", "passages").mapInArrow(read, "passage long, shingles array<long>").dropDuplicates(["passage"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that occur in more than one document.

    Returns doc_id, first_word and words (where the passage lies, in words split at white space), group_id,
    places (how many the group has) and kept: the first place, by doc_id and word,
    stays, the others are removable. Documents without repeats, null and empty texts have no row; rows
    without doc_id are left out. Groups of short pieces are listed where a place of theirs lies outside the
    repeated sentences and lines, which hold the same words.
    """
    found = written(_signed(docs.where("doc_id is not null")), "passages")
    place = F.struct("doc_id", "first_word")
    unique = written(found.groupBy("passage").agg(F.min(place).alias("place"), F.first("bands").alias("bands")), "distinct_passages")
    banded = unique.select("passage", F.posexplode("bands").alias("band", "value")).select("passage", F.xxhash64("band", "value").alias("bucket"))
    centres = banded.groupBy("bucket").agg(F.min("passage").alias("a"), F.max("passage").alias("most")).where("a != most").select("bucket", "a")
    shared = written(banded.join(centres, "bucket").where("a != passage").select("bucket", "a", F.col("passage").alias("b")), "shared_buckets")
    pairs = shared.select("a", "b").distinct()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("passage")).distinct()
    sets = written(_shingles(docs, unique.join(wanted, "passage", "left_semi").select("place.doc_id", "passage")), "shingle_sets")
    held = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = held.where(100 * common >= PERCENT * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")
    near = components(links)

    # the first passage of a bucket has met all others, so only these can hide a link
    others = shared.select("bucket", F.col("b").alias("vertex")).join(near, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    apart = others.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("bucket")
    members = others.join(apart, "bucket", "left_semi").join(sets.withColumnRenamed("passage", "vertex"), "vertex")
    hidden = saved(hidden_links(members, PERCENT))
    if not hidden.isEmpty():
        near = near.join(components(hidden).toDF("component", "larger"), "component", "full").select(
            F.coalesce("vertex", "component").alias("vertex"), F.coalesce("larger", "component").alias("component"))
    near = near.toDF("passage", "group_id")
    placed = found.select("doc_id", "first_word", "words", "passage").join(near, "passage", "left").withColumn("group_id", F.coalesce("group_id", "passage"))
    whole = _in_several(placed.drop("passage"))

    parts = written(_in_several(_pieces(docs.where("doc_id is not null"))), "pieces")
    covered = whole.select("doc_id", F.col("first_word").alias("sentence"))
    outside = parts.join(covered, ["doc_id", "sentence"], "left_anti").select("group_id").distinct()
    out = ["doc_id", "first_word", "words", "group_id", "places", "kept"]
    return whole.select(*out).unionByName(parts.join(outside, "group_id", "left_semi").select(*out))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the documents whose words also stand in another document."""
    return repeated_passages(documents(spark, data_dir))
