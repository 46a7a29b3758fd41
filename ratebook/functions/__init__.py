"""Column expressions shared by the operators (all JVM-side built-ins)."""

from ratebook.functions.bands import (
    BONUS_MALUS_BANDS,
    BONUS_MALUS_SUBBANDS,
    DRIVER_AGE_BANDS,
    DRIVER_AGE_BANDS_PLAIN,
    VEHICLE_AGE_BANDS,
    Band,
    band_column,
    band_labels,
)
from ratebook.functions.numeric import ratio, round_half_away
from ratebook.functions.periods import DEFAULT_YEAR_WEIGHTS, accident_year, id_bucket
from ratebook.functions.text import BLANK_CHARS, strip_blanks

__all__ = [
    "BLANK_CHARS",
    "BONUS_MALUS_BANDS",
    "BONUS_MALUS_SUBBANDS",
    "Band",
    "DEFAULT_YEAR_WEIGHTS",
    "DRIVER_AGE_BANDS",
    "DRIVER_AGE_BANDS_PLAIN",
    "VEHICLE_AGE_BANDS",
    "accident_year",
    "band_column",
    "band_labels",
    "id_bucket",
    "ratio",
    "round_half_away",
    "strip_blanks",
]
