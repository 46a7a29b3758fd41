"""Region names for misspelt spellings.

Two texts within two edits of each other become equal when up to two characters are
left out of each. So every form and every known name is listed with all that is left
of it after such deletions, and Spark joins the equal ones; only these candidates are
measured, and no form is compared with all names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.text import strip_blanks

MAX_EDITS = 2


def shortened(text: Column, deletions: int = MAX_EDITS) -> Column:
    """All texts that are left after up to ``deletions`` characters are taken out, each once."""

    def without_one(x: Column) -> Column:
        drop = lambda at: F.concat(F.substring(x, F.lit(1), at - 1), F.substring(x, at + 1, F.length(x)))
        return F.when(F.length(x) > 0, F.transform(F.sequence(F.lit(1), F.length(x)), drop)).otherwise(F.array().cast("array<string>"))

    every = level = F.array(text)
    for _ in range(deletions):
        level = F.array_distinct(F.flatten(F.transform(level, without_one)))
        every = F.concat(every, level)
    return F.array_distinct(every)


def misspelt_regions(policies: DataFrame, regions: DataFrame) -> DataFrame:
    """Every region form that the lookup does not know, with the name it most likely means.

    ``edits`` is the fewest insertions, deletions and replacements of characters that lead to a known name, NULL above
    two, and ``candidates`` the number of names that near; only a single one is suggested.
    """
    known = regions.select("region_key", "region_canonical")
    forms = (
        policies.where("Region is not null")
        .groupBy(F.lower(strip_blanks("Region")).alias("region_form"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .join(known.select(F.col("region_key").alias("region_form")), "region_form", "left_anti")
    )
    longest = known.agg(F.max(F.length("region_key"))).scalar()
    near = (
        forms.where(F.length("region_form") <= longest + MAX_EDITS)
        .select("region_form", F.explode(shortened(F.col("region_form"))).alias("left"))
        .join(known.select("region_key", "region_canonical", F.explode(shortened(F.col("region_key"))).alias("left")), "left")
        .select("region_form", "region_key", "region_canonical")
        .distinct()
        .withColumn("edits", F.levenshtein("region_form", "region_key"))
        .where(F.col("edits") <= MAX_EDITS)
        .groupBy("region_form", "edits")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("region_canonical").alias("_name"))
        .groupBy("region_form")
        .agg(F.min(F.struct("edits", "candidates", "_name")).alias("nearest"))
    )
    return forms.join(near, "region_form", "left").select(
        "region_form",
        "row_count",
        F.col("nearest.edits").alias("edits"),
        F.coalesce(F.col("nearest.candidates"), F.lit(0)).cast("int").alias("candidates"),
        F.when(F.col("nearest.candidates") == 1, F.col("nearest._name")).alias("suggested_region"),
    )
