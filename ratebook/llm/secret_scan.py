"""Secrets in texts: credential assignments, access keys, long hexadecimal strings and strings of high entropy.

The first three kinds are patterns. The fourth slides a window over long unbroken strings and keeps those whose window
reaches the Shannon entropy that random strings of the same character class have; the entropy is carried from window
to window by the counts of the character that enters and of the one that leaves. Known harmless strings are passed
over. What a pattern has found is left out of the strings; what stands beside it is scored by itself.

Spans are in code points, the end exclusive. Null and empty texts have none. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in reporting order, with their pattern; a match of ``assign`` counts if its value has 8 characters.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Unbroken strings that the entropy scan looks at.
UNBROKEN = "[A-Za-z0-9+/_=-]{20,}+"

WINDOW = 20
#: Least entropy in bits of a 20-character window, by character class; each class needs the characters that it names.
CLASSES = (
    ("^[a-z]+$|^[A-Z]+$", "", 3.8),
    ("^[A-Za-z]+$", "[a-z][A-Z](?![a-z])", 3.9),
    ("^[0-9a-fA-F]+$", "[a-fA-F].*[0-9]|[0-9].*[a-fA-F]", 3.1),
    ("^[0-9a-z]+$|^[0-9A-Z]+$", "[A-Za-z].*[0-9]|[0-9].*[A-Za-z]", 3.6),
    ("^[A-Za-z0-9+/_=-]+$", "(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", 3.7),
)
#: Matches that are gone through together, so that time grows in proportion to their number.
TOGETHER = 200
#: Whole strings that look random but are known: identifiers with dashes, counting alphabets, a documentation example.
ALLOWED = (
    "^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$"
    "|^(?i:0123456789|abcdef(?:ghij(?:klmnopqrstuvwxyz)?)?|[+/_=-])++$"
    "|^wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY$"
)
#: Characters that join the parts of a string; a key may have them before, between or after its own characters.
JOINTS = "[+/_=-]+"
#: Strings with this many slashes are paths, unless a part is no name.
PATH = "/[^/]*+/[^/]*+/"
#: What names of words and numbers (``v2``, ``2nd``, ``LongName``) do not have, but random strings do.
NO_NAME = "[0-9][A-Za-z]+[0-9]|[0-9][A-Za-z]{3}|[a-z][A-Z](?![a-z])"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(items: Column) -> Column:
    """The places in an array at which its parts of ``TOGETHER`` items begin."""
    return F.filter(F.sequence(F.lit(0), F.size(items), F.lit(TOGETHER)), lambda at: at < F.size(items))


def _in_turn(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` with a place in the text that each hands on; an array of what ``step`` gives for them.

    ``step`` takes the place and an item, and returns the next place and an array of type ``kind``.
    """

    def one(state: Column, item: Column) -> Column:
        at, found = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["found"], found).alias("found"))

    def all_of(items: Column) -> Column:
        nothing = F.array().cast(kind)
        first = F.array(F.struct(F.lit(0).alias("at"), nothing.alias("found")))

        def part(states: Column, at: Column) -> Column:
            start = F.struct(F.element_at(states, -1)["at"].alias("at"), nothing.alias("found"))
            return F.concat(states, F.array(F.aggregate(F.slice(items, at + 1, F.lit(TOGETHER)), start, one)))

        return F.flatten(F.transform(F.aggregate(_parts(items), first, part), lambda state: state["found"]))

    return _bound(items, all_of)


SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column]) -> Column:
    """Spans of the matches that ``wanted`` accepts; match and gap lengths in turn give the places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("found"))
    nothing = F.array().cast(SPANS)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        first = at + F.length(pair["gap"])
        last = first + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.array(F.struct(first.alias("start"), F.lit(kind).alias("kind"), last.alias("end")))
        return last, F.when(pair["found"].isNotNull() & wanted(pair["found"]), span).otherwise(nothing)

    return F.when(text.rlike(pattern), _in_turn(pairs, SPANS, step)).otherwise(nothing)


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(F.lit(0.0))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of the ``window``-character windows of a string at least that long."""
    count = lambda where, character: F.length(where) - F.length(F.replace(where, character, F.lit("")))

    def step(state: Column, at: Column) -> Column:
        leaving = F.substring(text, at - window, F.lit(1))
        entering = F.substring(text, at, F.lit(1))
        old = F.when(at > window, F.substring(text, at - window, F.lit(window))).otherwise(F.substring(text, F.lit(1), at - 1))
        kept = F.when(at > window, F.substring(text, at - window + 1, F.lit(window - 1))).otherwise(old)
        gone = F.when(at > window, _weight(count(old, leaving)) - _weight(count(old, leaving) - 1)).otherwise(F.lit(0.0))
        total = state["total"] - gone + _weight(count(kept, entering) + 1) - _weight(count(kept, entering))
        return F.struct(total.alias("total"), F.when(at >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    first = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), first, step, lambda x: F.log2(F.lit(window)) - x["least"] / window)


def reaches(text: Column, least: float, block: int = 200) -> Column:
    """Whether a window of the string has ``least`` bits; long strings are read in blocks, up to the first that has."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(block))
    return F.exists(F.transform(starts, lambda at: F.substring(text, at, F.lit(block + WINDOW - 1))), lambda part: highest_entropy(part) >= least)


def looks_random(text: Column) -> Column:
    """Whether an unbroken string reaches the entropy of its character class and is not on the allow list.

    Unless it consists of names, a string with joints also counts if it does so without them, or if one of its parts does.
    """

    def verdict(string: Column) -> Column:
        out = F.lit(False)
        for alphabet, needs, least in reversed(CLASSES):
            out = F.when(string.rlike(alphabet), F.when(string.rlike(needs), reaches(string, least)).otherwise(False)).otherwise(out)
        return out

    named = ~text.rlike(NO_NAME)
    parts = F.concat(F.array(F.regexp_replace(text, JOINTS, "")), F.split(text, JOINTS))
    inside = F.when(named | ~text.rlike(JOINTS), False).otherwise(F.exists(parts, verdict))
    known = text.rlike(ALLOWED) | (text.rlike(PATH) & named)
    return F.when(text.rlike("[0-9]|^[A-Za-z]+$"), F.when(known, False).otherwise(verdict(text) | inside)).otherwise(False)


def _replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with ``by(span)`` in place of the spans, which are in order of their starts and may overlap.

    What a span shares with an earlier one is cut off it; ``first`` tells whether it begins with characters of its own.
    """

    def cut(at: Column, span: Column) -> tuple[Column, Column]:
        start, end = F.greatest(at, span["start"]), F.greatest(at, span["end"])
        return end, F.array(F.struct(at.alias("since"), start.alias("start"), end.alias("end"), (span["start"] >= at).alias("first")))

    def joined(apart: Column) -> Column:
        def part(at: Column) -> Column:
            own = F.slice(apart, at + 1, F.lit(TOGETHER))
            begin = F.get(apart, at)["since"]
            piece = F.substring(text, begin + 1, F.element_at(own, -1)["end"] - begin)
            write = lambda piece: F.array_join(F.transform(own, lambda x: F.concat(F.substring(piece, x["since"] - begin + 1, x["start"] - x["since"]), by(x))), "")
            return _bound(piece, write)

        return F.concat(F.array_join(F.transform(_parts(apart), part), ""), F.substring(text, F.element_at(apart, -1)["end"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, _bound(_in_turn(spans, "array<struct<since:int,start:int,end:int,first:boolean>>", cut), joined)).otherwise(text)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add an array of spans (start, kind as a place in ``KINDS``, end), ordered by start and kind."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    base = F.concat(
        _spans(whole, ASSIGN, 0, lambda found: F.length(F.regexp_extract(found, ASSIGN, 1)) >= 8),
        _spans(whole, ACCESS, 1, lambda found: F.lit(True)),
        _spans(whole, HEX, 2, lambda found: F.lit(True)),
    )
    found = docs.withColumn(into, F.array_sort(base))
    found = found.withColumn(into, F.struct(F.col(into).alias("base"), _replaced(whole, F.col(into), lambda x: F.repeat(F.lit(" "), x["end"] - x["start"])).alias("rest")))
    return found.withColumn(into, F.array_sort(F.concat(F.col(into)["base"], _spans(F.col(into)["rest"], UNBROKEN, 3, looks_random))))


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; documents without any stay as they are."""
    spans = "_spans_" + "_".join(docs.columns)
    clean = _replaced(F.col(text), F.col(spans), lambda x: F.when(x["first"], mark).otherwise(""))
    return find_secrets(docs, text, spans).withColumn(text, clean).drop(spans)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers by kind, a digest of the pattern matches, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *map(number, KINDS[:3]),
        F.sha2(written(F.filter("secrets", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
