"""Documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

1. Every text becomes its set of shingle hashes. Documents with equal sets form a class, of which one member goes on.
2. A sketch, the 64 smallest hashes, stands for each set. Shingles that no other class has cannot link anything; of the
   others, only the rarest are kept, as many as two similar sets need to be sure of sharing one.
3. Classes with the same smallest shared shingle form a group, so that similar documents meet; large groups are split.
   The token-group matrix has a row for each kept shingle of a group, and two groups are opened only if it holds a
   shingle of both.
4. Opening two groups first bounds how much of a document the other group's shingles cover together, and drops those
   below the threshold. The rest are compared set by set. Links that join what is already joined are left out.
5. Connected components over the links give each document its class id.

Sets of up to 48 shingles are searched exactly. For larger ones the sketch holds 21 common shingles of any two similar
sets but for a chance below 1e-11. Similarity itself is always taken from the whole sets. Null texts and texts without
words have an empty set and are linked with nothing. Ids name documents: rows that share one are one document, which stays
or goes as a whole, and rows without one always stay. ``keep_one_row_of_similar`` decides row by row instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .lookups import leave_out, split
from .storage import saved
from .words import blocks, mix, shingles, split_words

SHINGLE = 5
PERCENT = 75
SKETCH = 64
#: Sets up to this size are, like all that are similar to them, held whole by the sketch.
WHOLE = SKETCH * PERCENT // 100
#: Common shingles that the sketches of two larger similar sets hold.
COMMON = 21
#: Shingles in a group, about.
GROUP_SHINGLES = 1 << 15
#: Documents whose sets a Python worker holds at a time.
HELD = 1000


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut into pieces of at most ``HELD`` rows."""
    for batch in batches:
        for at in range(0, len(batch), HELD):
            yield batch.slice(at, HELD)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in blocks(texts):
        found, bounds = shingles(split_words(data, offsets, fold_case=True), SHINGLE)
        for first, last in zip(bounds, bounds[1:], strict=False):
            own = np.sort(found[first:last])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def sketches(docs: DataFrame) -> DataFrame:
    """Size, two sums that identify the set, and the sketch of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sizes, sums, firsts = [], [], []
            for own in shingle_sets(batch.column(1)):
                sizes.append(len(own))
                sums.append((own.sum(), mix(own).sum()))
                firsts.append(own[:SKETCH].copy())  # a view would hold the whole set
            sums = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.concatenate(([0], np.cumsum([len(x) for x in firsts]))).astype(np.int32)
            values = np.concatenate(firsts or [np.zeros(0, np.uint64)]).view(np.int64)
            sketch = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), sketch], ["doc_id", "n_shingles", "sum", "mixed", "sketch"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(read, "doc_id long, n_shingles long, sum long, mixed long, sketch array<long>")


def grouped(classes: DataFrame) -> DataFrame:
    """The group and the kept shingles of each class that shares any; ``classes`` has doc_id, n_shingles and sketch."""
    tokens = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("classes")).where("classes > 1")
    needed = F.when(F.col("n_shingles") <= WHOLE, F.ceil(F.col("n_shingles") * PERCENT / 100)).otherwise(COMMON)
    rare = F.sort_array(F.collect_list(F.struct("classes", "token")))  # at most SKETCH
    kept = (
        tokens.join(shared, "token")
        .groupBy("doc_id", "n_shingles")
        .agg(rare.alias("shared"), F.min("token").alias("home"))
        .withColumn("keep", (F.size("shared") - needed + 1).cast("int"))
        .where("keep > 0")
        .select("doc_id", "n_shingles", "home", F.slice("shared", F.lit(1), F.col("keep"))["token"].alias("tokens"))
    )
    kept = saved(kept)
    homes = kept.groupBy("home").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    return kept.join(homes, "home").withColumn("group", F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "parts"))).drop("home", "parts")


def group_pairs(groups: DataFrame) -> DataFrame:
    """Pairs of different groups that share a kept shingle, each once."""
    matrix = groups.select("group", F.explode("tokens").alias("token")).groupBy("token").agg(F.sort_array(F.collect_set("group")).alias("groups"))
    columns = matrix.where(F.size("groups") > 1).select("groups").distinct()
    ahead = F.expr("slice(groups, place + 2, size(groups))")
    return columns.select("groups", F.posexplode("groups").alias("place", "left")).select("left", F.explode(ahead).alias("right")).distinct()


def linked(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]] | None) -> list[tuple[int, int]]:
    """Links between the sets of two groups, or within one, that together join all that is similar."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (above := parent.get(x, x)) != x:
            parent[x] = x = parent.get(above, above)
        return x

    def covered(own: list, other: list) -> list:
        union = np.unique(np.concatenate([x for _, x in other]))
        return [(doc, x) for doc, x in own if 100 * np.isin(x, union, assume_unique=True).sum() >= PERCENT * len(x)]

    if right is not None:
        left = covered(left, right)
        right = covered(right, left) if left else []
        if not right:
            return []
    others = right if right is not None else left
    values, column = np.unique(np.concatenate([x for _, x in others]), return_inverse=True)
    sizes = np.array([len(x) for _, x in others])
    order = np.argsort(column, kind="stable")
    holder = np.repeat(np.arange(len(others)), sizes)[order]
    bounds = np.searchsorted(column[order], np.arange(len(values) + 1))
    out = []
    for i, (doc, own) in enumerate(left):
        at = np.searchsorted(values, own)
        at = at[(at < len(values)) & (values[np.minimum(at, len(values) - 1)] == own)]
        count = bounds[at + 1] - bounds[at]
        place = np.arange(count.sum()) + np.repeat(bounds[at] - np.cumsum(count) + count, count)
        common = np.bincount(holder[place], minlength=len(others))
        for j in np.flatnonzero(100 * common >= PERCENT * (len(own) + sizes - common)):
            if right is None and j <= i:
                continue
            a, b = root(doc), root(others[j][0])
            if a != b:
                parent[a] = b
                out.append((doc, others[j][0]))
    return out


def links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the grouped documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = pa.array([x.tobytes() for x in shingle_sets(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], ["group", "doc_id", "set"])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(len(batch)):
                sides = [batch.column(k)[row].as_py() for k in range(2)]
                sides = [side and [(x["doc_id"], np.frombuffer(x["set"], dtype=np.uint64)) for x in side] for side in sides]
                found += linked(*sides)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], ["a", "b"])

    texts, _ = split(docs.select("doc_id", F.col("text").cast("string")), groups, "doc_id")
    texts = texts.join(groups.select("doc_id", "group"), "doc_id").select("group", "doc_id", "text")
    members = saved(texts.mapInArrow(read, "group long, doc_id long, set binary").groupBy("group").agg(F.collect_list(F.struct("doc_id", "set")).alias("members")))
    side = lambda name: members.select(F.col("group").alias(name), F.col("members").alias(f"{name}_members"))
    across = group_pairs(groups).join(side("left"), "left").join(side("right"), "right").select("left_members", "right_members")
    within = members.where(F.size("members") > 1).select(F.col("members").alias("left_members"), F.lit(None).cast(members.schema["members"].dataType).alias("right_members"))
    return across.unionByName(within).mapInArrow(opened, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    read = saved(sketches(docs))
    keys = ["sum", "mixed", "n_shingles"]
    classes = read.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("class_id"))
    named = read.where("doc_id is not null")
    copies = saved(named.select("doc_id").join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_anti"))
    first = leave_out(named, copies, "doc_id")
    groups = saved(grouped(first.select("doc_id", "n_shingles", "sketch")))
    found = connected_components(links(docs, groups))
    joined = classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(*keys, F.coalesce("component", "class_id").alias("component_id"))
    return read.select("doc_id", *keys).join(joined, keys, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first_of_similar(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id, with all its columns."""
    return leave_out(docs, saved(similar_documents(docs).where("doc_id != component_id").select("doc_id")), "doc_id")


def keep_one_row_of_similar(docs: DataFrame, row: str) -> DataFrame:
    """Exactly one row of each group of similar ones, the first by id, also where ids are repeated or missing.

    ``row`` is a column with a stored number of each row's own; it is left out of the result.
    """
    found = similar_documents(docs.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    first = docs.select(row, "doc_id").join(found, row).groupBy("component_id").agg(F.min(order)["row"].alias(row))
    return leave_out(docs, saved(found.select(row).join(first, row, "left_anti")), row).drop(row)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Class id of every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
