"""Conversations put in reply order, without the quotations in their messages.

Lines that begin with ``>`` quote; the number of marks is the level. The lines of all levels are normalised and hashed
and joined to the first message of the conversation that has the line as its own. The message that most lines of the
shallowest level with any such message come from is the one replied to (of equals, the latest). If several messages have
the line, the first that quotes what the deeper levels quote is taken. Replies form threads; a message's thread and depth
give the reading order.

Only lines that an earlier message has as its own are quotations. Others that begin with ``>`` (examples, say) stay in the
text. Messages without quotations begin threads of their own. Null texts count as empty, repeated messages are kept, and rows
without a conversation or turn are linked with nothing. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

_MARKS = r"^((?:>[\x20\t]?)+)"


def level(line: Column) -> Column:
    """Number of quotation marks that a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def line_key(line: Column) -> Column:
    """Hash of a line without its marks, capitals and spacing."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " ")))


def own_text(text: Column, linked: Column) -> Column:
    """A message without its quotations: lines with marks and a key in ``linked``, and empty ones beside such lines."""

    def stays(line: Column) -> Column:
        quoted = F.array_contains(linked, line_key(line)) | (line_key(line) == F.xxhash64(F.lit("")))
        return ~F.startswith(line, F.lit(">")) | ~quoted

    return F.trim(F.when(F.size(linked) > 0, F.array_join(F.filter(F.split(text, "\n"), stays), "\n")).otherwise(text))


def message_lines(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``level`` and ``key`` of all lines that are not empty, and how often they occur there."""
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line")).select("conv_id", "turn", level(F.col("line")).alias("level"), line_key(F.col("line")).alias("key"))
    return saved(lines.where(F.col("key") != F.xxhash64(F.lit(""))).groupBy("conv_id", "turn", "level", "key").agg(F.count("*").alias("times")))


def quoted_lines(lines: DataFrame) -> DataFrame:
    """The lines with marks that some message has as its own, with the first such message as ``origin``."""
    first = lines.where("level = 0").groupBy("conv_id", "key").agg(F.min("turn").alias("origin"))
    return lines.where("level > 0").join(first, ["conv_id", "key"])


def _most_quoted(lines: DataFrame, *by: str) -> DataFrame:
    """``origin``, the earlier message that most of the quoted lines come from (of equals, the latest)."""
    votes = lines.where("origin < turn").groupBy("conv_id", "turn", *by, "origin").agg(F.sum("times").alias("votes"))
    return votes.groupBy("conv_id", "turn", *by).agg(F.max(F.struct("votes", "origin"))["origin"].alias("origin"))


def replies(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``reply_to`` of the messages that quote an earlier one."""
    return quoted_messages(message_lines(messages))


def quoted_messages(lines: DataFrame) -> DataFrame:
    """As :func:`replies`, from the messages' lines."""
    own, quoted = lines.where("level = 0"), quoted_lines(lines)
    levels = F.sort_array(F.collect_list(F.struct("level", "origin")))
    sources = _most_quoted(quoted, "level").groupBy("conv_id", "turn").agg(levels.alias("levels"))
    sources = saved(sources.select("conv_id", "turn", F.col("levels")[0]["level"].alias("level"), F.col("levels")["origin"].alias("origins")))

    # A message's quotations are one level deeper where it is quoted, and the deepest may be missing there.
    beginnings = F.transform(F.sequence(F.lit(1), F.size("origins")), lambda n: F.slice("origins", F.lit(1), n))
    quoting = own.join(sources.select("conv_id", "turn", F.explode(beginnings).alias("deeper")), ["conv_id", "turn"])
    quoting = quoting.groupBy("conv_id", "key", "deeper").agg(F.min("turn").alias("fitting"))
    nearest = quoted.join(sources.withColumn("deeper", F.expr("slice(origins, 2, size(origins))")), ["conv_id", "turn", "level"])
    fitted = nearest.join(quoting, ["conv_id", "key", "deeper"], "left")
    origin = F.when(F.col("fitting") < F.col("turn"), F.col("fitting")).otherwise(F.col("origin"))
    return _most_quoted(fitted.withColumn("origin", origin)).withColumnRenamed("origin", "reply_to")


def threads(parents: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of every reply; each round doubles the distance that is followed, where there is more."""
    ways = saved(parents.select("conv_id", "turn", F.col("reply_to").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("open")))
    while not ways.where("open").isEmpty():
        above = ways.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        further = ways.where("open").join(above, ["conv_id", "root"], "left")
        further = further.select(
            "conv_id", "turn", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("open")
        )
        ways = saved(ways.where("not open").unionByName(further))
    return ways.drop("open")


def ordered_conversations(messages: DataFrame) -> DataFrame:
    """Every message with its own text, the turn it replies to, the turn its thread begins with, and its depth.

    Read a conversation in the order of ``thread``, ``depth`` and ``turn``.
    """
    lines = message_lines(messages)
    parents = saved(quoted_messages(lines))
    placed = parents.join(threads(parents), ["conv_id", "turn"])
    linked = quoted_lines(lines).where("origin < turn").groupBy("conv_id", "turn").agg(F.collect_set("key").alias("linked"))  # lines of one message
    rows = messages.select("conv_id", "turn", "role", "text").join(placed.join(linked, ["conv_id", "turn"]), ["conv_id", "turn"], "left")
    text = own_text(F.coalesce("text", F.lit("")), F.coalesce("linked", F.array().cast("array<long>")))
    return rows.select(
        "conv_id", "turn", "role", text.alias("text"), "reply_to", F.coalesce("root", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth")
    )
