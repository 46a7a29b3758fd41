"""Fingerprints of documents that add up over their paragraphs and sentences.

Each paragraph hashes to a vector of numbers, and a document's fingerprint begins with the sum of its paragraphs' vectors,
each component modulo a power of two. Sums do not depend on order, and a paragraph is inserted or deleted by adding or
subtracting its vector. Equal multisets of paragraphs have equal fingerprints, and others differ.

An edit inside a paragraph changes all of its vector, so likeness is taken from a second part: the sum over the sentences,
each a wide vector of zeros and ones. It is the cosine of two such sums around their expected values: near 1 for texts
that share nearly all sentences, near 0 for texts that share none. Two components lie in each 62-bit number, so that one
sum serves both.

Null and empty texts have no paragraphs: their fingerprint is all zeros, and alike only to itself. Everything runs as SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of each component, and components: two per sum, for two hashes.
BITS = 31
_PAIR = 1 | 1 << BITS
_LOW = (1 << BITS) - 1
SENTENCE_END = "[.!?\n]"
PARAGRAPH_END = "\n"
#: Documents are followed by their neighbours within ranges of ids of about this many rows; at most 2 ** 16 ranges.
RANGE_ROWS = 1024


def _hashes(text: Column, present: Column) -> list[Column]:
    """Two hashes of a text, zero where it does not count."""
    return [F.when(present, h).otherwise(F.lit(0).cast("long")) for h in (F.xxhash64(text), F.xxhash64(text, F.lit("second")))]


def vector_sums(passage: Column, whole: Column) -> list[Column]:
    """Aggregates that add up the vectors of a group's passages, which are paragraphs where ``whole`` is set, else sentences.

    First comes the number of sentences, then their sums, then the number of paragraphs and theirs.
    """
    sentence, paragraph = ~whole & (F.length(F.trim(passage)) > 0), whole & (F.length(passage) > 0)
    shared = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_PAIR))) for h in _hashes(F.trim(passage), sentence) for k in range(BITS)]
    own = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LOW))) for h in _hashes(passage, paragraph) for k in (0, 64 - BITS)]
    return [F.sum(sentence.cast("long")), *shared, F.sum(paragraph.cast("long")), *own]


def likeness(left: Column, right: Column) -> Column:
    """Likeness (0 to 1) of two fingerprints as arrays of sums, by their sentences."""

    def dot(a: Column, b: Column) -> Column:
        apart = lambda x, n: (2 * x.bitwiseAND(F.lit(_LOW)) - n, 2 * F.shiftright(x, BITS) - n)

        def product(x: Column, y: Column) -> Column:
            (low, high), (other_low, other_high) = apart(x, a[0]), apart(y, b[0])
            return (low * other_low + high * other_high).cast("double")

        rest = lambda v: F.slice(v, 2, 2 * BITS)
        return F.aggregate(F.zip_with(rest(a), rest(b), product), F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(dot(left, left) * dot(right, right))
    return F.when(left == right, 1.0).when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(left, right) / size))).otherwise(0.0)


def written(vector: Column) -> Column:
    """A fingerprint as text."""
    return F.array_join(F.transform(vector, F.hex), ".")


def fingerprint(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per combination of ``keys``, with the sums over the passages of its texts as array ``vector``."""

    def parts(end: str, whole: bool) -> Column:
        return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), end), lambda x: F.struct(x.alias("_passage"), F.lit(whole).alias("_whole")))

    passages = rows.select(*keys, F.inline(F.concat(parts(SENTENCE_END, False), parts(PARAGRAPH_END, True))))
    sums = [x.alias(f"_{i}") for i, x in enumerate(vector_sums(F.col("_passage"), F.col("_whole")))]
    return passages.groupBy(*keys).agg(*sums).select(*keys, F.array(*(f"_{i}" for i in range(len(sums)))).alias("vector"))


def range_of(doc_id: Column, bounds: list[int], depth: int) -> Column:
    """Number of the sorted ``bounds`` (2 ** depth - 1 of them) up to an id, found by halving; 0 without an id."""
    known = F.array(*(F.lit(x).cast("long") for x in bounds))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(depth))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= doc_id, at + step).otherwise(at))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add the next document in id order (after the last: the first), as ``next_text``.

    Documents are dealt out by ranges of ids with about the same number of rows, however the ids lie. The first one of the
    following range is added to each range as a last row with ``borrowed`` set, for the caller to drop. ``place`` numbers
    the rows of a range.
    """
    depth = min(16, (docs.count() // RANGE_ROWS).bit_length())
    levels = [k / (1 << depth) for k in range(1, 1 << depth)]
    bounds = docs.agg(F.percentile_approx("doc_id", levels, 10 << depth)).first()[0] if levels else []
    number = range_of(F.col("doc_id"), bounds, depth) if bounds else F.lit(0)
    ranged = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), number.alias("range"))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id"))  # a row per range
    order = Window.orderBy("range")
    last = firsts.agg(F.max("range")).first()[0]
    lenders = firsts.select("doc_id", F.lag("range", 1, last).over(order).alias("range"), (F.lag("range").over(order).isNull()).alias("wrapped"))
    borrowed = ranged.drop("range").join(F.broadcast(lenders), "doc_id").select("doc_id", "text", "range", F.lit(True).alias("borrowed"), "wrapped")
    together = ranged.select("*", F.lit(False).alias("borrowed"), F.lit(False).alias("wrapped")).unionByName(borrowed)
    within = Window.partitionBy("range").orderBy("borrowed", "doc_id")
    return together.select("range", F.row_number().over(within).alias("place"), "doc_id", "text", "borrowed", F.coalesce(F.lead("text").over(within), F.lit("")).alias("next_text"))


def compared_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare both and the next document.

    The edit replaces the last quarter of a text by the beginning of the next document.
    """
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    texts = with_next_text(docs).withColumn("edited", edited)
    keys = ["range", "place", "doc_id", "borrowed", "n_chars", "edited_sha256"]
    both = texts.select(*keys[:4], length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("version", "version_text"))
    vectors = fingerprint(both, [*keys, "version"], "version_text")
    rows = vectors.groupBy(*keys).agg(*(F.max(F.when(F.col("version") == i, F.col("vector"))).alias(name) for i, name in enumerate(("own", "changed"))))
    rows = rows.withColumn("following", F.lead("own").over(Window.partitionBy("range").orderBy("place")))
    return rows.where(~F.col("borrowed")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compared_with_edit(spark.read.parquet(f"{folder}/documents.parquet"))
