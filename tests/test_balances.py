"""Balances from days with invoices equal the rows of the dense fact, NULL totals included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import balances
from ledgerline.plans.daily_fact import organization_daily
from ledgerline.schemas import PREVIOUS_BALANCE, RATIO, TOTAL_BALANCE

START, END = dt.date(2020, 1, 10), dt.date(2020, 4, 20)
# Days after the first of January 2020, status, amount; made up for the test.
HISTORY = {
    1: [(14, "paid", None), (15, "paid", None), (20, "paid", 10), (21, "refunded", 4), (70, "paid", 5)],
    2: [(20, "paid", None), (80, "refunded", None)],
    3: [(3, "paid", 7), (9, "paid", 1), (110, "paid", 2), (200, "paid", 3)],
    4: [],
}
CREATED = {1: "2020-01-15", 2: "2020-01-15", 3: "2019-12-01", 4: "2020-04-20", 5: "2020-06-01"}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(org * 1000 + i, org, status, None if amount is None else Decimal(amount), Decimal(1),
             dt.date(2020, 1, 1) + dt.timedelta(days=day))
            for org, days in HISTORY.items() for i, (day, status, amount) in enumerate(days)]
    dated = spark.createDataFrame(rows, "parent_invoice_id long, organization_id long, status string, "
                                        "amount decimal(18,2), fx_rate decimal(18,8), random_date date")
    orgs = spark.createDataFrame([(o, f"{day}T00:00:00Z") for o, day in CREATED.items()], "organization_id long, created_date string")
    invoices, date_map = dated.drop("random_date"), dated.select("parent_invoice_id", "random_date")
    fact = organization_daily(invoices, orgs, date_map, START, END).where("organization_id IS NOT NULL").cache()
    assert fact.select("organization_id").distinct().count() == 4
    return fact, balances.invoice_days(invoices, orgs, date_map, START, END), orgs


def test_invoice_days_hold_the_facts_balances(tables):
    fact, days, _ = tables
    columns = ["organization_id", "dt", TOTAL_BALANCE, PREVIOUS_BALANCE, RATIO]
    found = balances.invoice_day_balances(days).select(columns)
    expected = fact.join(days.select("organization_id", "dt"), ["organization_id", "dt"], "left_semi").select(columns)
    assert found.count() == 9
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_quiet_months_carry_the_balance(tables):
    fact, days, orgs = tables
    found = balances.month_end_balances(days, orgs, START, END)
    last = (F.col("dt") == F.last_day("dt")) | (F.col("dt") == F.lit(END))
    expected = fact.where(last).select("organization_id", F.trunc("dt", "month").alias("month"), TOTAL_BALANCE)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
