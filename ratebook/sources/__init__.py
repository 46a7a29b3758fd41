"""Schemas, raw-table readers, text exports and the warehouse."""

from ratebook.sources.files import plain_number_text, write_sorted_csv
from ratebook.sources.schemas import (
    RAW_CLAIM_SCHEMA,
    RAW_POLICY_SCHEMA,
    REGION_LOOKUP_SCHEMA,
    STAGED_POLICY_SCHEMA,
)
from ratebook.sources.tables import RawBook, load_book, read_claims, read_policies, read_regions, read_table
from ratebook.sources.warehouse import Warehouse

__all__ = [
    "RAW_CLAIM_SCHEMA",
    "RAW_POLICY_SCHEMA",
    "REGION_LOOKUP_SCHEMA",
    "STAGED_POLICY_SCHEMA",
    "RawBook",
    "Warehouse",
    "load_book",
    "plain_number_text",
    "read_claims",
    "read_policies",
    "read_regions",
    "read_table",
    "write_sorted_csv",
]
