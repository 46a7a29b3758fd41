"""Losses: cap each claim, total them per policy, attach them to policies.

Claims are aggregated per policy *before* the join, so the join is one row
per policy on each side and cannot fan out. The per-policy aggregation is a
hash aggregate with a map-side partial step, so a policy id that carries a
large share of all claims costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.shared_keys import note_keys, split_by_noted

# Large-loss cap: the 99th percentile of the raw claims of the original book, in euros.
DEFAULT_CLAIM_CAP = 16793.70


def _cap_value(cap: float | Column) -> Column:
    return cap if isinstance(cap, Column) else F.lit(float(cap))


def cap_claims(claims: DataFrame, cap: float | Column = DEFAULT_CLAIM_CAP) -> DataFrame:
    """``(idpol, claim_amount_raw, claim_amount_capped)``: each claim capped on its own.

    A NULL amount stays NULL rather than becoming the cap.
    """
    amount = F.col("claim_amount")
    capped = F.when(amount.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(amount, _cap_value(cap))
    )
    return claims.select(
        F.col("idpol"),
        amount.alias("claim_amount_raw"),
        capped.cast("double").alias("claim_amount_capped"),
    )


def claim_quantile_cap(staged_claims: DataFrame, level: float = 0.99) -> float | None:
    """The exact continuous ``level`` quantile of the staged claim amounts (repeats included)."""
    from ratebook.operators.quantiles import exact_quantiles

    return exact_quantiles(staged_claims, "claim_amount", [level])[0]


def cap_claims_at_quantile(staged_claims: DataFrame, level: float = 0.99) -> DataFrame:
    """Cap claims at a cap derived from the data, shown on every row.

    The quantile is one distributed aggregate; the resulting number is then
    applied to every claim as a literal.
    """
    cap = claim_quantile_cap(staged_claims, level)
    cap_col = F.lit(cap).cast("double")
    amount = F.col("claim_amount")
    return staged_claims.select(
        F.col("idpol"),
        amount.alias("claim_amount_raw"),
        F.when(amount.isNull() | cap_col.isNull(), F.lit(None).cast("double"))
        .otherwise(F.least(amount, cap_col))
        .cast("double")
        .alias("claim_amount_capped"),
        cap_col.alias("cap"),
    )


def policy_losses(capped: DataFrame) -> DataFrame:
    """Per policy id: ``claim_count``, ``policy_loss_raw``, ``policy_loss_capped``."""
    return capped.groupBy("idpol").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("claim_amount_raw").cast("double").alias("policy_loss_raw"),
        F.sum("claim_amount_capped").cast("double").alias("policy_loss_capped"),
    )


def policy_base(staged_policies: DataFrame, losses: DataFrame) -> DataFrame:
    """Every staged policy once, with its loss totals (0 when none) and ``has_claim``.

    ``has_claim`` comes from the presence of staged claims, not the declared
    claim count. Claims whose id is not a staged policy (orphans, or policies
    removed by staging) drop out here.
    """
    l = losses.select(
        F.col("idpol").alias("_lid"),
        F.col("claim_count").alias("_cc"),
        F.col("policy_loss_raw").alias("_lr"),
        F.col("policy_loss_capped").alias("_lc"),
    )
    # Few policies have claims: only those that may have some are shuffled for the join.
    claiming, free = split_by_noted(staged_policies, "idpol", note_keys(l, "_lid"))
    joined = claiming.join(l, F.col("idpol") == F.col("_lid"), "left").unionByName(free, allowMissingColumns=True)
    return joined.select(
        *[F.col(c) for c in staged_policies.columns],
        F.coalesce(F.col("_cc"), F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce(F.col("_lr"), F.lit(0.0)).cast("double").alias("policy_loss_raw"),
        F.coalesce(F.col("_lc"), F.lit(0.0)).cast("double").alias("policy_loss_capped"),
        F.when(F.col("_lid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("has_claim"),
    )
