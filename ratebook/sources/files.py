"""Text exports: one sorted, headed CSV file per result table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_number_text(df: DataFrame, scales: dict[str, int] | None = None) -> DataFrame:
    """Turn floating-point columns into plain decimal text (never exponent form).

    A column listed in ``scales`` is written with exactly that many decimals,
    which is exact for values already rounded to that scale. Other doubles are
    written with up to 12 decimals and trailing zeros removed.
    """
    scales = scales or {}
    out = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            if field.name in scales:
                text = col.cast(T.DecimalType(38, scales[field.name])).cast("string")
            else:
                text = F.regexp_replace(
                    F.regexp_replace(col.cast(T.DecimalType(38, 12)).cast("string"), "0+$", ""),
                    r"\.$",
                    "",
                )
            out.append(text.alias(field.name))
        else:
            out.append(col)
    return df.select(*out)


def write_sorted_csv(
    df: DataFrame, path: str, order_by: list[str], scales: dict[str, int] | None = None
) -> None:
    """Write ``df`` as one headed CSV part file under ``path``, rows sorted by ``order_by``.

    Meant for aggregates (marts), which are small: the rows are gathered into
    one partition so that the folder holds a single ordered file. Leading and
    trailing spaces of strings are kept. An earlier export at ``path`` is replaced.
    """
    (
        plain_number_text(df, scales)
        .repartition(1)
        .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order_by])
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
