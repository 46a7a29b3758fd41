"""Readers for the raw book: policies, claims and the region lookup.

A *book folder* holds one table per name (``policy_records``, ``claim_records``,
``region_lookup``), stored as Parquet (a file or a folder of part files) or as
headed CSV. Every reader applies the declared schema; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.schemas import (
    RAW_CLAIM_SCHEMA,
    RAW_POLICY_SCHEMA,
    REGION_LOOKUP_SCHEMA,
)

POLICY_TABLE = "policy_records"
CLAIM_TABLE = "claim_records"
REGION_TABLE = "region_lookup"


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema.

    CSV is read in FAILFAST mode with white space kept, so a value that does
    not fit its declared type fails the load instead of becoming NULL.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False)
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def read_policies(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(folder, POLICY_TABLE, fmt), RAW_POLICY_SCHEMA, fmt)


def read_claims(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(folder, CLAIM_TABLE, fmt), RAW_CLAIM_SCHEMA, fmt)


def read_regions(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(folder, REGION_TABLE, fmt), REGION_LOOKUP_SCHEMA, fmt)


@dataclass(frozen=True)
class RawBook:
    """The three raw inputs of every job."""

    policies: DataFrame
    claims: DataFrame
    regions: DataFrame


def load_book(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawBook:
    return RawBook(
        read_policies(spark, folder, fmt),
        read_claims(spark, folder, fmt),
        read_regions(spark, folder, fmt),
    )
