"""Quality rules with a ledger of failures.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed rule, so that a
policy (a named, versioned set of rules) is a bit mask, and the effect of adding or removing a rule is read from the
ledger without touching the texts again.

Null and empty texts have no words and fail ``few_words``. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SPACE, blocks, hash_runs, mix, shingles, split_words

WINDOW = 5
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Rule names in bit order, each with its condition for failing. New rules go to the end, so old ledgers stay readable.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "many_symbols": lambda m: 100 * m["n_symbols"] > 10 * m["word_chars"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"],
    "mostly_capitals": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}
#: Rules that each version of the policy applies.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    """Bits of the rules in a policy."""
    return sum(1 << bit for bit, name in enumerate(RULES) if name in POLICIES[policy])


def _repeated(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries (doc, value): whether each is found again in its document, and whether it is found earlier."""
    with np.errstate(over="ignore"):
        key = mix(value + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def measure_block(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Measurements of each text of a block."""
    n = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    words = split_words(data, offsets)
    first = words.first
    in_word = ~SPACE[data]
    bounds = np.union1d(offsets, np.flatnonzero(data == 0x0A) + 1)
    line_start, line_end = bounds[:-1], bounds[1:] - (data[bounds[1:] - 1] == 0x0A)
    has_word = np.diff(np.searchsorted(words.start, bounds)) > 0
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_doc = np.searchsorted(offsets, line_start, side="right") - 1
    _, earlier = _repeated(line_doc, hash_runs(data, line_start, line_end))

    windows, window_bounds = shingles(words, WINDOW)
    of = np.repeat(np.arange(n), np.diff(window_bounds))
    again, _ = _repeated(of, windows)
    at = (np.arange(len(windows)) + (first[:-1] - window_bounds[:-1])[of])[again]
    cover = np.zeros(len(words.start) + WINDOW + 1, dtype=np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover)[: len(words.start)] > 0)))
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_doc[earlier], minlength=n),
        "n_repeat_words": np.diff(covered[first]),
        "n_lines": np.bincount(line_doc, minlength=n),
        "n_capitals": per_text((data >= 0x41) & (data <= 0x5A)),
    }


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Measurements and the ``failed`` bits of each text."""
    found = [measure_block(data, offsets) for _, data, offsets in blocks(texts)]
    out = {name: np.concatenate([x[name] for x in found] or [np.zeros(0, np.int64)]).astype(np.int64) for name in MEASURES}
    out["failed"] = sum((rule(out).astype(np.int64) << bit for bit, rule in enumerate(RULES.values())), np.zeros(len(texts), np.int64))
    return out


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and the ``failed`` bits."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out.values())], [key, *out])

    docs = docs.select(F.col(key), F.col(text).cast("string"))
    schema = f"`{key}` {docs.schema[0].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in (*MEASURES, "failed"))
    return docs.mapInArrow(judge, schema)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that it alone rejects.

    Ledger rows are first counted per bit pattern, of which there are at most ``2 ** len(RULES)``.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, name in enumerate(RULES) if name in POLICIES[policy]))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (
        patterns.select("*", F.inline(rules))
        .groupBy("rule")
        .agg(total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failing"), total(F.col("bits") == F.col("bit")).alias("rejected_alone"))
    )


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    at, bits = docs.columns.index(text), mask(policy)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(measure(batch.column(at))["failed"] & bits == 0))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document."""
    rows = ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed"
    )
