"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

Only the number of pieces of each length matters for the packing, and there are at most ``capacity`` lengths. The
plan is therefore made from those counts: pieces are taken from longest to shortest, and a segment tree over the
remaining capacities finds the tightest open sequences. Sequences with the same contents are handled together, as a
range of numbers, so that the plan stays small however many documents there are. Every piece then looks up its own
place by its rank among the pieces of its length.

A null text counts as empty. Repeated documents are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .merging import byte_letters
from .storage import kept, saved

#: Words, and parts of words, whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Separators that ``str.split`` takes for white space, but the tokenizer does not, and what the words of such texts are.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")
#: Ranks among pieces of one length are dealt out in this many parts.
PARTS = 256


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins text across it, so a document's ids are those of its words. Nor does
    it join letters with punctuation: the letters before closing punctuation are looked up by themselves.
    """

    CLOSING = ".,!?%&*#$|"

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        """Ids of a string without white space."""
        if part not in self.parts:
            if len(self.parts) > REMEMBERED:
                self.parts.clear()
            if part.isalpha() and max(part) < "\u0130":  # one word for the model: letters that have a single form
                ids = [x.id for x in self.model.tokenize(part.lower().encode().decode("latin-1").translate(self.letters))]
            else:
                ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            self.parts[part] = b"".join(i.to_bytes(4, "little") for i in ids)
        return self.parts[part]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(self.CLOSING)
        if letters.isalpha() and max(letters) < "\u0130":
            closing = word[len(letters) :]
            ids = self.part(letters.lower() if letters.isascii() else letters) + (self.part(closing) if closing else b"")
        else:
            ids = self.part(word)
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of each document: its number, start, length and the CRC-32 of its ids.

    A document's ids end with ``end_id``. Only documents with more than ``capacity`` ids are cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = kept(WordIds, tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = defaultdict(list)
                for doc, text in enumerate(part.column(1).to_pylist()):
                    encoded = ids.encode(text or "") + end_id.to_bytes(4, "little")
                    for k, start in enumerate(range(0, len(encoded), 4 * capacity)):
                        own = encoded[start : start + 4 * capacity]
                        for column, value in (("doc", doc), ("piece", k), ("start", start // 4), ("length", len(own) // 4), ("crc", zlib.crc32(own))):
                            rows[column].append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows["doc"], pa.int64())), pa.array(rows["piece"], pa.int32()), *(pa.array(rows[x], pa.int64()) for x in ("start", "length", "crc"))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(cut, f"doc_id {docs.schema[0].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


class OpenCapacities:
    """Segment tree over remaining capacities that tells the smallest one, of at least a given size, that is open."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        at = capacity + self.leaves
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, least: int) -> int | None:
        at = least + self.leaves
        if self.open[at]:
            return least
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing on counts of pieces per length.

    Each row places the pieces of ``length`` with ranks ``first`` to ``last`` (exclusive): ``each`` at a time in the
    sequences from ``sequence`` on, the first of each at ``offset``.
    """
    rows, made = [], 0
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # remaining capacity: ranges of sequences
    tree = OpenCapacities(capacity)

    def leave(remaining: int, first: int, last: int) -> None:
        if remaining and last > first:
            ranges[remaining].append((first, last))
            tree.set(remaining, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = tree.tightest(length)
            if remaining is None:
                each = capacity // length
                first, last = made, made + -(-left // each)
                made, remaining = last, capacity
            else:
                first, last = ranges[remaining].pop()
                tree.set(remaining, bool(ranges[remaining]))
            each = remaining // length  # the tightest sequence stays the tightest until it is full
            full = min(last - first, left // each)
            offset = capacity - remaining
            if full:
                rows.append((length, rank, rank + full * each, first, offset, each))
                leave(remaining - each * length, first, first + full)
                rank, left, first = rank + full * each, left - full * each, first + full
            if left and first < last:
                rows.append((length, rank, rank + left, first, offset, left))
                leave(remaining - left * length, first, first + 1)
                left, first = 0, first + 1
            leave(remaining, first, last)
    return rows


def pack(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces; ``cut`` is read twice and must give the same rows."""
    spark = cut.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    counts = cut.groupBy("length", part.alias("part")).count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))))
    by_length = {row["length"]: row["n"] for row in starts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(plan(by_length, capacity), "length long, first long, last long, sequence long, base long, each long")
    per_length = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "last", "sequence", "base", "each"))).alias("places"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    place = F.element_at(F.filter("places", lambda x: (x["first"] <= F.col("rank")) & (F.col("rank") < x["last"])), 1)
    return (
        cut.withColumn("part", part)
        .withColumn("within", within)
        .join(starts.drop("count"), ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .join(F.broadcast(per_length), "length")  # at most one row per length
        .withColumn("place", place)
        .withColumn("nth", F.col("rank") - F.col("place.first"))
        .select(
            *cut.columns,
            (F.col("place.sequence") + F.expr("nth div place.each")).alias("sequence_id"),
            (F.col("place.base") + F.expr("nth % place.each") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Cut the documents and pack the pieces."""
    return pack(saved(pieces(docs, tokenizer_path, capacity)), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
