"""Checks of tables with a row per key and day."""

import datetime as dt

from ledgerline.operators import checks as C


def test_repeated_days_are_those_of_the_plain_grouping(spark):
    day = dt.date(1969, 12, 20)
    rows = [(key, day + dt.timedelta(days=n)) for key in (1, 2, None) for n in range(70)]
    rows += [(1, day), (1, day), (None, day + dt.timedelta(days=40)), (2, None), (2, None), (3, None)]
    table = spark.createDataFrame(rows, "k long, d date")
    found = C.unique_per_day(table, "k", "d")
    assert found.columns == ["k", "d", "n_records"]
    assert sorted(map(str, found.collect())) == sorted(map(str, C.unique_combination(table, ["k", "d"]).collect()))
    assert found.count() == 3
