"""A pricing book: the raw tables of one folder and everything derived from them.

Derived tables are lazy DataFrames built on first use and reused, so a job
that needs the marts, the base and the staged tables builds one plan over the
same staged inputs. Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import cleaning, experience, losses
from ratebook.sources.schemas import MART_KEYS
from ratebook.sources.tables import RawBook, load_book


class PricingBook:
    """Raw policies, claims and region lookup, with their staged and aggregated forms."""

    def __init__(
        self,
        raw: RawBook,
        claim_cap: float = losses.DEFAULT_CLAIM_CAP,
        year_weights: dict[int, int] | None = None,
    ):
        self.raw = raw
        self.claim_cap = claim_cap
        self.year_weights = year_weights

    @classmethod
    def open(cls, spark: SparkSession, folder: str, fmt: str = "parquet", **kwargs) -> "PricingBook":
        return cls(load_book(spark, folder, fmt), **kwargs)

    def with_tables(self, **tables: DataFrame) -> "PricingBook":
        """A copy of this book whose named derived tables (e.g. a stored ``base``) are given.

        Later derivations (the marts) then build on the given tables instead of
        recomputing them from the raw inputs.
        """
        other = PricingBook(self.raw, self.claim_cap, self.year_weights)
        for name, df in tables.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown derived table {name!r}")
            other.__dict__[name] = df
        return other

    def hold(self) -> tuple["PricingBook", list[DataFrame]]:
        """A copy whose staged policies and rating cells are persisted (memory, then disk).

        For jobs that read them several times without writing them: one
        staging pass feeds every consumer, and lost blocks are recomputed from
        lineage. Returns the copy and the frames to unpersist when done.
        """
        staged = self.staged_policies.persist(StorageLevel.MEMORY_AND_DISK)
        cells = self.with_tables(staged_policies=staged).rating_cells.persist(StorageLevel.MEMORY_AND_DISK)
        return self.with_tables(staged_policies=staged, rating_cells=cells), [cells, staged]

    @staticmethod
    def release(frames: list[DataFrame]) -> None:
        for df in frames:
            df.unpersist()

    @property
    def spark(self) -> SparkSession:
        return self.raw.policies.sparkSession

    @cached_property
    def staged_policies(self) -> DataFrame:
        return cleaning.stage_policies(self.raw.policies, self.raw.regions, self.year_weights)

    @cached_property
    def staged_claims(self) -> DataFrame:
        return cleaning.stage_claims(self.raw.claims)

    @cached_property
    def capped_claims(self) -> DataFrame:
        return losses.cap_claims(self.staged_claims, self.claim_cap)

    @cached_property
    def policy_losses(self) -> DataFrame:
        return losses.policy_losses(self.capped_claims)

    @cached_property
    def base(self) -> DataFrame:
        return losses.policy_base(self.staged_policies, self.policy_losses)

    @cached_property
    def rating_cells(self) -> DataFrame:
        """The base aggregated once to the finest rating grid; the three marts roll up from it."""
        return experience.rating_cells(self.base)

    @cached_property
    def mart_by_age(self) -> DataFrame:
        return experience.mart_from_cells(self.rating_cells, experience.AGE_MART_KEYS)

    @cached_property
    def mart_by_bonus_malus(self) -> DataFrame:
        return experience.mart_from_cells(self.rating_cells, experience.BONUS_MALUS_MART_KEYS)

    @cached_property
    def mart_age_by_vehicle_age(self) -> DataFrame:
        return experience.mart_from_cells(self.rating_cells, experience.HEATMAP_MART_KEYS)

    def marts(self) -> dict[str, DataFrame]:
        """The three published marts under their storage names."""
        return {
            "mart_burning_cost_by_age": self.mart_by_age,
            "mart_burning_cost_by_bonus_malus": self.mart_by_bonus_malus,
            "mart_age_x_vehage_heatmap": self.mart_age_by_vehicle_age,
        }

    def marts_with_keys(self) -> dict[str, tuple[DataFrame, list[str]]]:
        """The marts under their result names, each with its key columns (age mart first)."""
        return {
            "mart_by_age": (self.mart_by_age, MART_KEYS["mart_burning_cost_by_age"]),
            "mart_by_bonus_malus": (self.mart_by_bonus_malus, MART_KEYS["mart_burning_cost_by_bonus_malus"]),
            "mart_age_by_vehicle_age": (
                self.mart_age_by_vehicle_age,
                MART_KEYS["mart_age_x_vehage_heatmap"],
            ),
        }
