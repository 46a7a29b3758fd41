"""Declared schemas of the raw, staged and published tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POLICY_SCHEMA = T.StructType(
    [
        T.StructField("IDpol", T.LongType(), True),
        T.StructField("ClaimNb", T.LongType(), True),
        T.StructField("Exposure", T.DoubleType(), True),
        T.StructField("VehPower", T.LongType(), True),
        T.StructField("VehAge", T.LongType(), True),
        T.StructField("DrivAge", T.LongType(), True),
        T.StructField("BonusMalus", T.LongType(), True),
        T.StructField("VehBrand", T.StringType(), True),
        T.StructField("VehGas", T.StringType(), True),
        T.StructField("Area", T.StringType(), True),
        T.StructField("Density", T.LongType(), True),
        T.StructField("Region", T.StringType(), True),
    ]
)

RAW_CLAIM_SCHEMA = T.StructType(
    [
        T.StructField("IDpol", T.LongType(), True),
        T.StructField("ClaimAmount", T.DoubleType(), True),
    ]
)

REGION_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("region_key", T.StringType(), True),
        T.StructField("region_canonical", T.StringType(), True),
    ]
)

RAW_POLICY_COLUMNS = [f.name for f in RAW_POLICY_SCHEMA.fields]
RAW_CLAIM_COLUMNS = [f.name for f in RAW_CLAIM_SCHEMA.fields]

STAGED_POLICY_SCHEMA = T.StructType(
    [
        T.StructField("idpol", T.LongType(), True),
        T.StructField("claim_nb", T.LongType(), True),
        T.StructField("exposure", T.DoubleType(), True),
        T.StructField("veh_power", T.IntegerType(), True),
        T.StructField("veh_age", T.IntegerType(), True),
        T.StructField("driv_age", T.IntegerType(), True),
        T.StructField("bonus_malus", T.IntegerType(), True),
        T.StructField("veh_brand", T.StringType(), True),
        T.StructField("veh_gas", T.StringType(), True),
        T.StructField("area", T.StringType(), True),
        T.StructField("density", T.IntegerType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("accident_year", T.IntegerType(), True),
    ]
)
STAGED_POLICY_COLUMNS = [f.name for f in STAGED_POLICY_SCHEMA.fields]

STAGED_CLAIM_SCHEMA = T.StructType(
    [
        T.StructField("idpol", T.LongType(), True),
        T.StructField("claim_amount", T.DoubleType(), True),
    ]
)

LOSS_COLUMNS = ["claim_count", "policy_loss_raw", "policy_loss_capped"]
POLICY_BASE_COLUMNS = STAGED_POLICY_COLUMNS + LOSS_COLUMNS + ["has_claim"]

MART_MEASURES = [
    "policy_count",
    "earned_exposure",
    "total_capped_losses",
    "burning_cost_capped",
    "relativity",
]

# Published marts: storage name, key columns.
MART_KEYS = {
    "mart_burning_cost_by_age": ["accident_year", "age_band"],
    "mart_burning_cost_by_bonus_malus": ["accident_year", "bm_band"],
    "mart_age_x_vehage_heatmap": ["accident_year", "age_band", "veh_age_band"],
}
