"""Pack documents into fixed-length token sequences with as little padding as possible.

Bin packing needs only how many pieces have each length, and a length is at most
the sequence length. So the corpus is reduced to that histogram, a small plan is
made from it, and the plan is applied to the pieces by their rank within their
length, all in Spark.

The plan uses linear grouping. Large lengths are split into groups of equal
cardinality and rounded up to their group's maximum, which leaves few sizes; the
fullest configurations of those sizes are found by subset sums and used as often
as they fit; the real lengths then take their places, and the small pieces go
where they fit best.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.rows import documents, numbered, saved
from sparkwright.llm.token_ids import PieceTokenizer
from sparkwright.llm.word_hashes import text_slices

SEQUENCE_LENGTH = 2048
END_ID = 0
GROUPS = 1024
#: Pieces of at most this share of a sequence are packed last, into what the others leave.
SMALL_SHARE = 4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Bytes of text that are encoded at once; what that needs is many times as much.
BATCH_BYTES = 1_000_000
#: Ids of consecutive documents that are packed together when sequences follow the documents' order.
STRETCH = 2_000_000
#: A document's place is its file's number times this, plus its row there; a sequence's is a place times the most pieces, plus a piece.
ROWS_PER_FILE, PIECES_PER_DOCUMENT = 2**26, 2**20


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, with_ids: bool = False) -> Iterator[pa.RecordBatch]:
    """The pieces of the texts in ``batches``: piece, start, length, ids_crc32, the ids if asked for, and the other columns first."""
    tokenizer = PieceTokenizer(vocabulary)
    for batch in batches:
        for part in text_slices(batch, "text", BATCH_BYTES):
            ids, ends = tokenizer.encode(part.column("text"))
            ids, ends = np.insert(ids, ends, END_ID).astype("<u4"), ends + np.arange(1, len(ends) + 1)
            rows, begin = [], 0
            for doc, end in enumerate(ends.tolist()):
                for k, at in enumerate(range(begin, end, length)):
                    size = min(length, end - at)
                    rows.append((doc, k, at - begin, size, zlib.crc32(ids[at:at + size])))
                begin = end
            doc, k, start, size, crc = zip(*rows)
            others = part.drop_columns(["text"]).take(pa.array(doc))
            columns = [*others.columns, pa.array(k, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            names = [*others.schema.names, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                begins = pa.array(np.append(0, np.cumsum(size)), pa.int32())
                columns, names = [*columns, pa.ListArray.from_arrays(begins, pa.array(ids.view(np.int32)))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)


def _texts(docs: DataFrame, *others: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *others, F.col("text").cast("string").alias("text"))


def tokenised_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of each document: its ids and then END_ID, cut every ``length`` ids."""
    return _texts(docs).mapInArrow(lambda batches: _cut(batches, vocabulary, length), PIECES)


def _fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many of each size (ascending, ``left`` of each) fill ``room`` best; large sizes are preferred."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], room // size)):
            more = (reach | reach << size) & mask
            if more == reach:
                break
            steps.append((i, reach))
            reach = more
    total, used = reach.bit_length() - 1, {}
    for i, before in reversed(steps):
        if total >= sizes[i] and before >> (total - sizes[i]) & 1:
            used[i] = used.get(i, 0) + 1
            total -= sizes[i]
    return used


def plan_bins(histogram: dict[int, int], length: int = SEQUENCE_LENGTH, groups: int = GROUPS) -> list[tuple[int, dict[int, int]]]:
    """Bins for ``histogram`` (pieces of each length): (how many bins, pieces of each length in one)."""
    small = length // SMALL_SHARE
    large = sorted((n for n in histogram if n > small and histogram[n]), reverse=True)
    per_group = max(1, -(-sum(histogram[n] for n in large) // groups))
    members: list[list[list[int]]] = []  # of each group, [length, count] with the longest first
    room_left = 0
    for n in large:
        count = histogram[n]
        while count:
            if not room_left:
                members.append([])
                room_left = per_group
            take = min(count, room_left)
            members[-1].append([n, take])
            count, room_left = count - take, room_left - take
    members.reverse()
    sizes, left = [g[0][0] for g in members], [sum(c for _, c in g) for g in members]
    bins: list[tuple[int, dict[int, int]]] = []
    while left:
        if not left[-1]:
            for x in (sizes, left, members):
                x.pop()
            continue
        left[-1] -= 1
        used = _fullest(sizes, left, length - sizes[-1])
        left[-1] += 1
        used[len(sizes) - 1] = used.get(len(sizes) - 1, 0) + 1
        times = min(left[i] // c for i, c in used.items())
        for i, c in used.items():
            left[i] -= times * c
        while times:  # the real lengths of each group take the places, so one configuration may become several
            bin_, same = {}, times
            for i, c in used.items():
                head = members[i][-1]
                if head[1] >= c:
                    same = min(same, head[1] // c)
                else:
                    same = 1
            for i, c in used.items():
                need = c * same
                while need:
                    head = members[i][-1]
                    take = min(need, head[1])
                    bin_[head[0]] = bin_.get(head[0], 0) + (take // same if take == c * same else take)
                    head[1] -= take
                    need -= take
                    if not head[1]:
                        members[i].pop()
            bins.append((same, bin_))
            times -= same
    return _fill(bins, {n: c for n, c in histogram.items() if n <= small and c}, length)


def _fill(bins: list[tuple[int, dict[int, int]]], small: dict[int, int], length: int) -> list[tuple[int, dict[int, int]]]:
    """Best fit, longest first: each piece goes to the bin with the least room that still takes it."""
    rooms = [(length - sum(n * c for n, c in b.items()), i, times, b) for i, (times, b) in enumerate(bins)]
    rooms.sort(key=lambda r: r[:2])
    serial = len(rooms)
    for n in sorted(small, reverse=True):
        count = small[n]
        while count:
            at = bisect_left(rooms, (n,), key=lambda r: r[:1])
            if at < len(rooms):
                room, _, times, b = rooms.pop(at)
            else:
                room, times, b = length, -(-count // (length // n)), {}
            each = min(room // n, max(1, count // times))
            same = min(times, count // each)
            for t, own in ((same, b | {n: b.get(n, 0) + each}), (times - same, b)):
                if t and own:
                    serial += 1
                    insort(rooms, (room - n * each * (own is not b), serial, t, own), key=lambda r: r[:2])
            count -= same * each
    return [(times, b) for _, _, times, b in rooms]


def _places(bins: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of ranks: (length, first rank, end rank, first sequence, pieces in a sequence, offset of the first)."""
    runs, used, sequence = [], {}, 0
    for times, b in bins:
        offset = 0
        for n, c in b.items():
            first = used.get(n, 0)
            runs.append((n, first, first + times * c, sequence, c, offset))
            used[n] = first + times * c
            offset += n * c
        sequence += times
    return runs


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, ids_crc32 and others).

    Every piece gets one place; the places of a sequence follow each other without gaps from 0 and hold
    at most ``length`` tokens. An empty table stays empty.
    """
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per length
    runs = _places(plan_bins(sizes, length))
    # a plan has at most a few thousand runs whatever the corpus: its size follows from the lengths that exist
    places = F.broadcast(pieces.sparkSession.createDataFrame(runs, "length long, first long, until long, sequence long, each long, begin long"))
    ranked = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], sum(sizes.values()), "place")
    inside = F.col("place") - F.col("first")
    return ranked.join(places, (ranked["length"] == places["length"]) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("until"))).select(
        *[ranked[c] for c in pieces.columns], (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
        (F.col("begin") + inside % F.col("each") * ranked["length"]).alias("offset"))


def _row_place(docs: DataFrame) -> Column:
    """Where a row stands in the files it was written to in order, or among the partitions if it was not read from files."""
    try:
        docs.select("_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        row = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
        return F.spark_partition_id().cast("long") * ROWS_PER_FILE + row
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    return F.coalesce(file.try_cast("long"), F.lit(0)) * ROWS_PER_FILE + F.col("_metadata.row_index")


def _arranged(pieces: pa.Table, length: int) -> pa.RecordBatch:
    """``pieces`` of one stretch with sequence_id and offset, sequence by sequence."""
    sizes = pieces.column("length").to_numpy()
    by_length = np.argsort(sizes, kind="stable")
    found, counts = np.unique(sizes, return_counts=True)
    begins = dict(zip(found.tolist(), (np.cumsum(counts) - counts).tolist()))
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for n, first, until, start, each, begin in _places(plan_bins(dict(zip(found.tolist(), counts.tolist())), length)):
        rows, inside = by_length[begins[n] + first:begins[n] + until], np.arange(until - first)
        sequence[rows], offset[rows] = start + inside // each, begin + inside % each * n
    key = pieces.column("place").to_numpy() * PIECES_PER_DOCUMENT + pieces.column("piece").to_numpy()
    earliest = np.full(sequence.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, sequence, key)
    placed = pieces.append_column("sequence_id", pa.array(earliest[sequence])).append_column("offset", pa.array(offset))
    return placed.take(pa.array(np.lexsort((offset, earliest[sequence])))).combine_chunks().to_batches()[0]


def sequences_in_order(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_LENGTH, stretch: int = STRETCH) -> DataFrame:
    """Training sequences, with their ids, that follow the order in which ``docs`` (doc_id, text) was written.

    Each stretch of about ``stretch`` ids is packed on its own while it is read, so nothing is shuffled and a
    document moves at most one stretch from its place. Returns a row for each piece: doc_id, place (of the
    document in the order; it tells repeated documents apart), piece, start, length, ids_crc32, ids,
    sequence_id (ascending along the order) and offset. Null and empty texts are the end id alone.
    """
    vocabulary = vocabulary or _default_vocabulary()

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, file = [], 0, None
        for batch in _cut(batches, vocabulary, length, with_ids=True):
            files = batch.column("place").to_numpy() // ROWS_PER_FILE
            edges = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]
            for a, b in pairwise(edges):
                if held and (size >= stretch or files[a] != file):
                    yield _arranged(pa.Table.from_batches(held), length)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size, file = size + pc.sum(held[-1].column("length")).as_py(), files[a]
        if held:
            yield _arranged(pa.Table.from_batches(held), length)

    schema = "doc_id long, place long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long"
    return _texts(docs, _row_place(docs).alias("place")).mapInArrow(arrange, schema)


def _default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece of each document (doc_id, text) goes.

    Only documents of more than ``length`` ids are cut. Null and empty texts are the end id alone.
    ``vocabulary`` is the path of a tokenizer file that every executor can read, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return pack(saved(tokenised_pieces(docs, vocabulary or _default_vocabulary(), length)), length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packed_sequences(documents(spark, data_dir))
