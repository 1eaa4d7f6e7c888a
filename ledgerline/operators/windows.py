"""Running totals over an ordered partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY


def running_sum(value: Column | str, keys: Sequence[str], order: Sequence[str],
                previous: bool = False) -> Column:
    """Sum of ``value`` from the first row of the partition through this row.

    With ``previous`` the frame stops at the prior row, so the first row of a
    partition gets NULL.  All such columns over the same keys and order share
    one shuffle, one sort and one Window operator when built in one select.
    """
    value = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*keys).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if previous else Window.currentRow)
    return F.round(F.sum(value).over(frame), 2).cast(MONEY)
