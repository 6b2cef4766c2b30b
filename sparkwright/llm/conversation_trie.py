"""A prefix trie of conversations: which openings they share, and what sharing them saves.

Turns are taken in blocks of fixed length. Conversations are grouped by the
digests of their successive blocks first; single turns are compared only in
blocks whose siblings diverge. A node is known by a digest of all turns up to
it, so neither step needs the texts, a level-by-level loop or a walk to ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.rows import saved
from sparkwright.operators.ordering import range_bucket

BLOCK_TURNS = 8
#: A node may lead to any share of all blocks or nodes; joins from these to it deal them into so many slices.
SLICES = 16


def _paths(turns: DataFrame, also: DataFrame | None, block_turns: int) -> DataFrame:
    """conv_id, total (bytes of its texts) and, for each of its blocks, start, end and turns.

    Every conversation begins with the textless root, turn 0. ``node`` holds the depth of a turn and two
    64-bit digests of all turns up to it, made by xor from digests of each turn with its depth; ``sofar``
    is the bytes up to and with it.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    real = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("real"), "turn", text("role"), text("text"))
    ids = turns.select(F.col("conv_id").cast("long"))
    ids = (ids if also is None else ids.unionByName(also.select(F.col("conv_id").cast("long")))).where("conv_id is not null").distinct()
    roots = ids.select("conv_id", F.lit(0).alias("real"), F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    order = Window.partitionBy("conv_id").orderBy("real", F.asc_nulls_first("turn"), "role", "text")
    sofar = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digest = lambda seed: F.when(F.col("real") == 1, F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(0)
    numbered = roots.unionByName(real.where("conv_id is not null")).withColumn("depth", F.row_number().over(order) - 1)
    placed = numbered.select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), F.sum(F.octet_length("text")).over(sofar).alias("sofar"),
        F.struct("depth", F.bit_xor(digest(1)).over(sofar).alias("a"), F.bit_xor(digest(2)).over(sofar).alias("b")).alias("node"))
    chained = placed.withColumn("before", F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth")))
    blocks = chained.groupBy("conv_id", F.floor(F.col("depth") / block_turns).alias("block")).agg(
        F.min_by("before", "depth").alias("start"), F.max("node").alias("end"), F.max("sofar").alias("reached"),
        F.collect_list(F.struct("node", "before", "bytes", "sofar")).alias("turns"))
    return blocks.withColumn("total", F.max("reached").over(Window.partitionBy("conv_id"))).drop("reached")


def _sliced_join(many: DataFrame, few: DataFrame, on: str, by: str) -> DataFrame:
    """Left join of ``many`` to the unique ``on`` of ``few``, with the matches of each dealt into slices by ``by``."""
    repeated = few.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return many.withColumn("slice", F.pmod(F.xxhash64(by), F.lit(SLICES)).cast("int")).join(repeated, [on, "slice"], "left").drop("slice")


def _by_node(paths: DataFrame) -> DataFrame:
    """For each node, the sums of ``x`` and ``y`` over its members, and conv_id and y of the smallest member."""
    totals = [F.sum("x").alias("x"), F.sum("y").alias("y"), F.min("first").alias("first")]
    blocks = saved(paths.withColumn("first", F.struct("conv_id", "y")).groupBy("start", "end").agg(F.first("turns").alias("turns"), *totals))
    forks = blocks.where("start is not null").groupBy("start").agg(F.count("end").alias("ways")).where("ways > 1")
    turns = _sliced_join(blocks, forks, "start", "end").select(F.explode("turns").alias("at"), "x", "y", "first", (F.col("start").isNull() | F.col("ways").isNotNull()).alias("diverges"))
    turns = turns.select("at.*", "x", "y", "first", "diverges")
    columns = ["node", "before", "bytes", "sofar", "x", "y", "first"]
    refined = turns.where("diverges").groupBy("node", "before", "bytes", "sofar").agg(*totals)
    return turns.where("not diverges").select(columns).unionByName(refined.select(columns))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts joined by commas; parts arrive in order, so only one is in memory."""
    node, digest = None, None
    done: list[tuple[dict, str]] = []

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([n[k] for n, _ in done], t) for k, t in (("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()))]
            + [pa.array([h for _, h in done], pa.string())], ["depth", "a", "b", "ends_sha256"])

    for batch in batches:
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield finished()
            done = []
    if node is not None:
        done = [(node, digest.hexdigest())]
        yield finished()


def _ends(paths: DataFrame) -> DataFrame:
    """node and ends_sha256 of the conversations that end there; long lists are sorted and joined in parts."""
    ends = paths.groupBy("conv_id").agg(F.max("end").alias("node"))
    part = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = ends.groupBy("node", range_bucket(ends, "conv_id").alias("part")).agg(F.array_join(part, ",").alias("ids"))
    hashed = parts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(_hash_lists, "depth int, a long, b long, ends_sha256 string")
    return hashed.select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, also: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Build the trie of ``turns`` (conv_id, turn, role, text); ``also`` holds conv_ids that may have no turns.

    A node of depth d stands for a distinct sequence of first d turns (role and text); the conversations that
    begin with it are its members. Returns for each node:

    - conv_id, its smallest member, with depth the node's key; parent_conv_id, that of its parent (root: null);
    - n_convs, members; n_children; n_leaves, childless nodes in its subtree, itself included;
    - saved_tokens: over its subtree, (members - 1) times the UTF-8 bytes of the node's last text;
    - ends_sha256: digest of the ids of members with exactly d turns, ascending, joined by commas.

    Turns are ordered by ``turn``, null first, then role and text; null role and text are empty. Repeated
    rows are turns of their own. Rows without conv_id are left out, other columns ignored. Without any
    conversation there is no node. One conversation is numbered in one task, which spills if it is long.
    """
    paths = saved(_paths(turns, also, block_turns))
    nodes = saved(_by_node(paths.withColumn("x", F.lit(1)).withColumn("y", F.col("total"))))
    below = nodes.where("before is not null").groupBy(F.col("before").alias("node")).agg(F.count("x").alias("n_children"), F.max("x").alias("most"))
    nodes = saved(nodes.join(below, "node", "left").na.fill(0, ["n_children", "most"]))
    # each node's bytes count for its smallest member, and so does a leaf: sums over members then cover a subtree once
    shares = nodes.groupBy("first.conv_id").agg(F.max((F.col("n_children") == 0).cast("int")).alias("x"), F.sum("bytes").alias("y"))
    subtree = _by_node(paths.join(shares, "conv_id")).select("node", F.col("x").alias("n_leaves"), (F.col("y") - F.col("first.y")).alias("other_bytes"))
    # members of a parent with one way on, where nobody ends, are those of its child, so its smallest one is too
    parents = nodes.where("n_children > 0 and x > most").select(F.col("node").alias("before"), F.col("first.conv_id").alias("parent"))
    earlier = F.col("sofar") - F.col("bytes")
    all_bytes = F.col("y") - F.col("x") * earlier
    distinct_bytes = F.col("first.y") - earlier + F.col("other_bytes")
    found = _sliced_join(nodes, parents, "before", "node").join(subtree, "node").join(_ends(paths), "node", "left")
    return found.select(
        F.col("first.conv_id").alias("conv_id"), F.col("node.depth").cast("long").alias("depth"),
        F.when(F.col("before").isNotNull(), F.coalesce("parent", "first.conv_id")).alias("parent_conv_id"),
        F.col("x").cast("long").alias("n_convs"), F.col("n_children").cast("long").alias("n_children"), F.col("n_leaves").cast("long").alias("n_leaves"),
        (all_bytes - distinct_bytes).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
