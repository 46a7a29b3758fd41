"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in three bits or fewer.

A bit of a fingerprint is set if more than half of the hashes of the text's word 3-grams have it. Equal fingerprints are
compared once. Fingerprints that differ in three bits agree in one of any four parts, so they meet in the shard of a part
and its value; shards that are still large are split by the remaining bits in the same way. Each shard becomes a
BK-tree, whose children are keyed by their distance to the parent. A search for everything within the radius follows
only the edges that can lead there. All trees of a task are built and searched together.

Null texts and texts without words have fingerprint zero and are linked like any other. Rows that share an id are one
document each; rows without an id take part, and a class of such rows alone has no id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .lookups import look_up
from .storage import saved

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Fingerprints in a shard, at most.
SHARD = 1 << 14
#: Pairs of a search and a node that are looked at together.
PAIRS = 1 << 19
#: Shingles whose bits are counted together.
COUNTED = 1 << 14


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)), strict=False)) if len(words) >= SHINGLE else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(x, SEED) for x in grams), dtype="<u8")
    parts = (hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8) for at in range(0, len(hashes), COUNTED))
    ones = sum(np.unpackbits(x, axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for x in parts)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed number, of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(x.as_py() or b"") for x in texts), dtype=np.int64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(read, f"doc_id {docs.schema[0].dataType.simpleString()}, fingerprint long")


class Trees:
    """BK-trees over the values of several shards; equal shards lie side by side and hold no value twice."""

    def __init__(self, shard: np.ndarray, values: np.ndarray):
        self.values = values
        first = np.concatenate(([True], (shard[1:] != shard[:-1]).any(axis=1)))
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        left = np.flatnonzero(~first)
        at = self.root[left]
        while len(left):  # all values go one level down; the first on an edge becomes the child there
            edge, chosen, which = np.unique(65 * at + self.distance(left, at), return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(left[chosen])
            stay = np.ones(len(left), dtype=bool)
            stay[chosen] = False
            at, left = left[chosen][which][stay], left[stay]
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.values[a] ^ self.values[b]).astype(np.int64)

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of values within the radius, some at a time."""
        open_ = [(np.arange(len(self.values)), self.root)]
        while open_:
            search, node = open_.pop()
            if len(search) > PAIRS:
                half = len(search) // 2
                open_ += [(search[:half], node[:half]), (search[half:], node[half:])]
                continue
            distance = self.distance(search, node)
            found = (distance <= radius) & (search < node)
            yield search[found], node[found]
            low = np.searchsorted(self.edges, 65 * node + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, 65 * node + np.minimum(distance + radius, 64), side="right") - low
            if count.any():
                place = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                open_.append((np.repeat(search, count), self.children[place]))


def joined(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest place that each place is linked with."""
    label = np.arange(size)
    for a, b in links:
        while (differ := label[a] != label[b]).any():
            a, b = a[differ], b[differ]
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label[label] != label).any():
                label = label[label]
    return label


def parts_of(mask: int) -> list[int]:
    """The bits outside ``mask`` in as many parts as make sure that one has no difference."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    bounds = [len(free) * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return [sum(1 << bit for bit in free[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def sharded(prints: DataFrame) -> DataFrame:
    """Each fingerprint with all its shards, named by the bits that are equal in it (``mask``) and their values."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = ["mask", "shard"]
    done, level, masks = [], prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), {0}
    while True:
        narrower = {(mask, mask | part) for mask in masks for part in parts_of(mask)}
        masks = {mask for _, mask in narrower}
        table = prints.sparkSession.createDataFrame([(signed(a), signed(b)) for a, b in narrower], "mask long, narrower long")
        level = level.join(F.broadcast(table), "mask").select("fingerprint", F.col("narrower").alias("mask"))  # RADIUS + 1 rows for each mask
        if len(masks) < len(narrower):  # several ways lead to the same bits
            level = level.distinct()
        level = saved(level.withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        large = saved(level.groupBy(*keys).count().where(F.col("count") > SHARD))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*done, level])
        done.append(level.join(large, keys, "left_anti"))
        level = level.join(large, keys, "left_semi").select("fingerprint", "mask")


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that together join all of the distinct fingerprints that are linked."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 3), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate((rest, np.column_stack([column.to_numpy() for column in batch.columns])))
            last = len(rows) and int(np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(axis=1))[0])  # may go on in the next batch
            rows, rest = rows[:last], rows[last:]
            yield linked(rows)
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        values, out = rows[:, 2], np.zeros((0, 2), dtype=np.int64)
        if len(rows) > 1:
            label = joined(len(rows), Trees(rows[:, :2], values.view(np.uint64)).near(RADIUS))
            own = label != np.arange(len(label))
            out = np.column_stack((values[own], values[label[own]]))
        return pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

    shards = sharded(prints).select("mask", "shard", "fingerprint").repartition("mask", "shard").sortWithinPartitions("mask", "shard")
    return shards.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hexadecimal, and ``component_id``, the smallest id that links lead to."""
    rows = saved(fingerprints(docs))
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    found = connected_components(links(prints)).withColumnRenamed("node", "fingerprint")
    named = prints.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    classes = saved(named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n")))
    named = saved(look_up(named.select("fingerprint", F.col("n").alias("rows"), "component"), classes, "component", prints.count()).withColumnRenamed("rows", "n"))
    written = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return look_up(rows, named, "fingerprint", rows.count()).select("doc_id", written, "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
