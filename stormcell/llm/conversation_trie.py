"""The prefix tree of conversations: what equal beginnings cost, and what sharing them would save.

Conversations that begin with the same turns share the nodes of these turns.
A prefix is known by two 64-bit hashes of its turns and their places, which
running sums give for every turn at once.  Subtree totals come from parallel
tree contraction.  No step gathers a conversation, the children of a node or
the conversations that end at one in a single task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.llm.tree_totals import subtree_totals
from stormcell.session import ship_package
from stormcell.sources.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
# A node with more children is sent to all workers; there is at most one such node for so many others.
MANY_CHILDREN = 10_000


def _in_ranges(df: DataFrame, *order) -> DataFrame:
    """``df`` stored in evenly filled ranges of the order, numbered by ``range``."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *order).withColumn("range", F.spark_partition_id()), "ranges")


def _before(df: DataFrame, total) -> DataFrame:
    """Per conversation and range the ``total`` over the ranges before it."""
    sums = df.groupBy("conv_id", "range").agg(total("n").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("conv_id", "range", F.coalesce(total("n").over(earlier), F.lit(0)).alias("before"))


def numbered(turns: DataFrame, order: list[str]) -> DataFrame:
    """``turns`` with ``place``: the position within their ``conv_id`` by ``order``, from 0; and a ``range`` of places."""
    ranged = _in_ranges(turns, "conv_id", *order)
    here = Window.partitionBy("conv_id", "range").orderBy(*order)
    return ranged.join(_before(ranged.withColumn("n", F.lit(1)), F.sum), ["conv_id", "range"]) \
        .withColumn("place", F.col("before") + F.row_number().over(here) - 1).drop("before")


def _running(turns: DataFrame, hashed: str, name: str) -> DataFrame:
    """``name``: all of a conversation's ``hashed`` values up to each turn, as one value."""
    so_far = Window.partitionBy("conv_id", "range").orderBy("place")
    before = _before(turns.withColumn("n", F.col(hashed)), F.bit_xor).withColumnRenamed("before", "_before")
    return turns.join(before, ["conv_id", "range"]) \
        .withColumn(name, F.col("_before").bitwiseXOR(F.bit_xor(hashed).over(so_far))).drop("_before")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix ``(depth, a, b)``, the empty one included, with the prefix one turn shorter."""
    # Only hashes of the turns are sorted and shuffled, not their texts.
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
                         *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "x"), (2, "y"))])
    turns = numbered(turns, ["turn", "x", "y"]).withColumns({name: F.xxhash64("place", name) for name in "xy"})
    turns = _running(_running(stored(turns, "turns"), "x", "a"), "y", "b")
    first = F.lit(0).cast("long")
    return turns.select("conv_id", (F.col("place") + 1).cast("long").alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                        F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "words") \
        .unionByName(conversations.select("conv_id", first.alias("depth"), first.alias("a"), first.alias("b"),
                                          F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"), first.alias("words")))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their parent's ``parent`` number and ``parent_conv_id``, and their number of children."""
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")) \
        .agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["depth", "a", "b"], "left").fillna(0, "n_children"), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    on = ["depth", "parent_a", "parent_b"]
    large = F.broadcast(parents.filter(F.col("n_children") > MANY_CHILDREN).drop("n_children"))
    others = nodes.filter("depth > 0").join(large.select(*on), on, "left_anti")
    # The root has no parent; each other node finds its own in one of the two joins.
    return nodes.filter("depth = 0").withColumns({"parent": F.lit(None).cast("long"), "parent_conv_id": F.lit(None).cast("long")}) \
        .unionByName(nodes.join(large, on)) \
        .unionByName(others.join(parents.filter(F.col("n_children") <= MANY_CHILDREN).drop("n_children"), on))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` of each ``(depth, a, b)``, read as a stream of parts."""

    def digests(batches):
        key, state = None, None

        def row():
            return pa.RecordBatch.from_pydict({"depth": [key[0]], "a": [key[1]], "b": [key[2]], "ends_sha256": [state.hexdigest()]})

        for batch in batches:
            for *this, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if this == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    yield row()
                key, state = this, hashlib.sha256(ids.encode())
        if key:
            yield row()

    key = ["depth", "a", "b"]
    parts = _in_ranges(ends, *key, "conv_id").groupBy(*key, "range") \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return parts.repartition(*key).sortWithinPartitions(*key, "range").select(*key, "ids") \
        .mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` holds ``conv_id`` (an integer), ``turn``, ``role`` and ``text``,
    ordered by turn with a null one first; turns of equal number have an
    order that depends on their content alone.  Null roles and texts are
    empty, other columns are ignored, and rows without a ``conv_id`` are left out.  ``conversations (conv_id)`` may name
    further ones without any turn.  Repeated rows are turns of their own.  No
    conversation at all gives no node.

    A node is named by ``depth`` and ``conv_id``, its smallest conversation.
    Columns: ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``,
    ``n_leaves`` in its subtree, ``saved_tokens`` (the words of last turns
    below and at the node that need not be read again when each is kept once)
    and ``ends_sha256``, a digest of the ids of conversations that end here.
    """
    ship_package(turns.sparkSession)
    turns = turns.filter("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    found = stored(prefixes(turns, ids.distinct()), "prefixes")
    nodes = found.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "words")])
    nodes = stored(_with_parents(stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")), "linked-nodes")
    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    lengths = found.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = _id_digests(found.join(lengths, ["conv_id", "depth"]).select("depth", "a", "b", "conv_id"))
    return nodes.join(totals, "node").join(ends, ["depth", "a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
