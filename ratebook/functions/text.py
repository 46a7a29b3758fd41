"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of raw labels: space, tab and no-break space (U+00A0).
BLANK_CHARS = " \t\u00a0"


def strip_blanks(value: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces; NULL stays NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return F.trim(col, F.lit(BLANK_CHARS))
