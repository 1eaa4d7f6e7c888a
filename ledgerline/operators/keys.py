"""Key-based operators: first row per key, exact duplicates, distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (a ``QUALIFY row_number() = 1``).

    Catalyst turns the rank filter into a group limit on both sides of the
    shuffle, so each key sends at most one row per input partition.  Give the
    order NULL placement explicitly (``asc_nulls_last``) where it matters.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def count_copies(df: DataFrame, columns: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct row over ``columns`` with the number of its copies.

    Grouping treats NULL as equal to NULL and compares decimals by value.
    The count is partially aggregated before the shuffle, so a row repeated
    a great many times costs one row per input partition.
    """
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, column: str) -> list:
    """The distinct non-NULL values of ``column``, ascending, as a Python list.

    Used where a value set shapes a schema, one fact column per status.
    """
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)
