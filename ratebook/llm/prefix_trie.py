"""Which beginnings conversations share, and what encoding each shared beginning only once would save.

Conversations that begin with the same messages share the nodes of a trie; its root stands for the empty beginning.
Figures of whole subtrees come from cutting the trie into lines: a hash deals every conversation a rank, and a node is on
the line of its lowest-ranked conversation. A line then leads down without a gap to where its conversation ends, and a
conversation meets few other lines on its way, on average no more than the logarithm of their number. So each line adds
its sums to the lines it meets, at the node where it leaves them, and sums along the lines do the rest. However deep or
wide a trie is, this takes the same few steps, and none of them gathers a node's conversations or a line in one task.

Null roles and texts count as empty. Messages are in order of ``turn``, null first; equal turns are in a fixed order of
their contents. Messages without a conversation are left out. Beginnings are told apart by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Long conversations are read in blocks of 2 to this power turn numbers.
TURN_BITS = 10
#: Conversations of a node that are handled together, at most about.
STRETCH = 1 << 16
#: A node's conversations are dealt to this many shelves at least.
SHELVES = 32
#: Conversation ids that are joined before they are hashed.
IDS = 500

_BEFORE = (Window.unboundedPreceding, -1)


def numbered(messages: DataFrame, *ties: str) -> DataFrame:
    """Add ``place``, from 1, of each message in its conversation, and ``places``, their number.

    Messages of equal turns are in order of the columns ``ties``.
    """
    block = F.coalesce(F.shiftright("turn", TURN_BITS), F.lit(-(1 << 62)))
    rows = messages.where("conv_id is not null").withColumn("block", block)
    rows = rows.withColumn("within", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", *ties)))
    whole = Window.partitionBy("conv_id")
    sizes = rows.groupBy("conv_id", "block").agg(F.count("*").alias("size")).select(
        "conv_id", "block", F.coalesce(F.sum("size").over(whole.orderBy("block").rowsBetween(*_BEFORE)), F.lit(0)).alias("before"), F.sum("size").over(whole).alias("places")
    )
    return rows.join(sizes, ["conv_id", "block"]).withColumn("place", F.col("before") + F.col("within")).drop("block", "within", "before")


def beginnings(messages: DataFrame) -> DataFrame:
    """A row per message with the key of the conversation up to it, and the message's length in characters."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    contents = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"), F.length(text).alias("n_chars"))
    rows = numbered(contents, "a", "b").withColumn("block", F.shiftright("place", TURN_BITS))
    rows = rows.withColumn("a", F.xxhash64("place", "a", "b")).withColumn("b", F.xxhash64("b", "a", "place"))
    within = Window.partitionBy("conv_id", "block").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_BEFORE)
    blocks = rows.groupBy("conv_id", "block").agg(*(F.bit_xor(x).alias(x) for x in "ab"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"{x}_earlier") for x in "ab"))
    rows = rows.select("*", *(F.bit_xor(x).over(within).alias(f"{x}_within") for x in "ab")).join(blocks, ["conv_id", "block"])
    keys = (F.col(f"{x}_within").bitwiseXOR(F.col(f"{x}_earlier")).alias(f"key_{x}") for x in "ab")
    return rows.select("conv_id", F.col("place").alias("depth"), "places", "n_chars", *keys)


def with_roots(rows: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Add the empty beginning, of depth 0, of each conversation in ``rows`` or ``conversations``."""
    every = rows.where("depth = 1").select("conv_id", "places")
    if conversations is not None:
        every = every.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).alias("places")))
    every = every.groupBy("conv_id").agg(F.max("places").alias("places"))
    zero = F.lit(0).cast("long")
    return rows.unionByName(every.select("conv_id", zero.alias("depth"), "places", F.lit(0).alias("n_chars"), zero.alias("key_a"), zero.alias("key_b")))


def on_lines(rows: DataFrame) -> DataFrame:
    """Add to each beginning of a conversation the ``line`` of its node, and the node's ``smallest`` id and ``n_convs``.

    A line is named by the ``rank`` of its conversation; ranks differ, as the hash maps no two numbers to the same one.
    """
    keys = ["depth", "key_a", "key_b"]
    shelves = rows.count() // STRETCH + SHELVES
    rows = rows.withColumn("rank", F.xxhash64("conv_id")).withColumn("shelf", F.pmod("rank", F.lit(shelves)))
    shelved = rows.groupBy(*keys, "shelf").agg(F.min("rank").alias("line"), F.min("conv_id").alias("smallest"), F.count("*").alias("n_convs"))
    nodes = shelved.groupBy(*keys).agg(F.min("line").alias("line"), F.min("smallest").alias("smallest"), F.sum("n_convs").alias("n_convs"))
    return rows.join(shelved.select(*keys, "shelf").join(nodes, keys), [*keys, "shelf"]).drop("key_a", "key_b", "shelf")


def sums_below(nodes: DataFrame, *values: str) -> DataFrame:
    """``line``, ``depth`` and the sums of the columns ``values`` over this and all deeper nodes of the line."""
    rows = nodes.withColumn("block", F.shiftright("depth", TURN_BITS))
    deeper = Window.partitionBy("line").orderBy(F.desc("block")).rowsBetween(*_BEFORE)
    blocks = rows.groupBy("line", "block").agg(*(F.sum(x).alias(x) for x in values))
    blocks = blocks.select("line", "block", *(F.coalesce(F.sum(x).over(deeper), F.lit(0)).alias(f"{x}_deeper") for x in values))
    within = Window.partitionBy("line", "block").orderBy(F.desc("depth"))
    running = rows.select("line", "depth", "block", *(F.sum(x).over(within).alias(x) for x in values))
    return running.join(blocks, ["line", "block"]).select("line", "depth", *((F.col(x) + F.col(f"{x}_deeper")).alias(x) for x in values))


def subtree_sums(worth: DataFrame, rows: DataFrame, *values: str) -> DataFrame:
    """``line``, ``depth`` and the sums of the columns ``values`` over the node's subtree, its own included.

    ``worth`` has the values of each node, and ``rows`` the lines that conversations meet on their way.
    """
    lines = worth.groupBy(F.col("line").alias("rank")).agg(*(F.sum(x).alias(x) for x in values))
    met = rows.where("rank != line").groupBy("rank", "line").agg(F.max("depth").alias("depth"))
    joining = met.join(lines, "rank").select("line", "depth", *values)
    both = worth.select("line", "depth", *values).unionByName(joining).groupBy("line", "depth").agg(*(F.sum(x).alias(x) for x in values))
    return sums_below(both, *values)


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the conversation ids of each node (``line``, ``depth``), ascending and joined by commas.

    Ids are joined where they lie, in ranges; a digest then reads these pieces one by one, however many there are.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line, depth, first = (batch.column(k).to_numpy() for k in range(3))
            ids = batch.column(2).cast(pa.string()).to_pylist()
            new = (np.arange(len(ids)) % IDS == 0) | (np.diff(line, prepend=0) != 0) | (np.diff(depth, prepend=0) != 0)
            starts = np.flatnonzero(new)
            joined = [",".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)], strict=False)]
            yield pa.RecordBatch.from_arrays([*(pa.array(x[starts]) for x in (line, depth, first)), pa.array(joined, pa.string())], ["line", "depth", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for *node, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True):
                if node == current:
                    digest.update(b",")
                else:
                    out.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield written(out)
        yield written([(current, digest.hexdigest())])

    def written(rows: list[tuple[list[int] | None, str]]) -> pa.RecordBatch:
        rows = [(*node, digest) for node, digest in rows if node is not None]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["line", "depth", "digest"])

    order = ["line", "depth", "conv_id"]
    ranged = members.select("line", "depth", F.col("conv_id").cast("long")).repartitionByRange(*order).sortWithinPartitions(*order)
    joined = ranged.mapInArrow(pieces, "line long, depth long, first long, ids string")
    return joined.repartition("line", "depth").sortWithinPartitions("line", "depth", "first").mapInArrow(digests, "line long, depth long, digest string")


def shared_beginnings(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``messages``, with what its subtree would save.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of messages. ``saved_tokens`` adds
    up, over the subtree, the characters of each node's last text, once for every conversation but the first.
    ``ends_sha256`` identifies the conversations that end there. ``conversations`` may name conversations (``conv_id``)
    without messages, which belong to the root alone. Without any conversation the result is empty.
    """
    rows = stored(on_lines(stored(with_roots(beginnings(messages), conversations))))
    node = ["line", "depth"]
    nodes = rows.where("rank = line").select(*node, F.col("smallest").alias("conv_id"), "n_convs", "n_chars")  # a row for each
    above = rows.select(F.col("rank").alias("line"), (F.col("depth") + 1).alias("depth"), F.col("line").alias("parent"), F.col("smallest").alias("parent_conv_id"))
    tree = nodes.join(above, node, "left")
    n_children = tree.where("depth > 0").groupBy(F.col("parent").alias("line"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    tree = stored(tree.join(n_children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    worth = tree.select(*node, (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"))
    return (
        tree.join(subtree_sums(worth, rows, "n_leaves", "saved_tokens"), node)
        .join(id_digests(rows.where("depth = places")), node, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
