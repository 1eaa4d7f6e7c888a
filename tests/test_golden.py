"""Hand-worked edge cases for the dimension, the date mapping, the fact and the checks."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators import checks as C
from ledgerline.plans.daily_fact import organization_daily
from ledgerline.plans.dimension import organization_dimension
from ledgerline.plans.invoice_dates import invoice_dates
from ledgerline.plans.quality import first_payment_before_creation
from ledgerline.plans.reports import balance_jumps
from ledgerline.schemas import DATE_MAP, INVOICES, ORGANIZATIONS

d = dt.date


def _inv(i, parent, org, status, amount, rate):
    return (i, parent, None, org, None, status, None, None, None,
            None if amount is None else D(amount), None, D(rate), None)


@pytest.fixture(scope="module")
def golden(spark):
    orgs = spark.createDataFrame([
        (1, d(2019, 1, 15), None, None, None, "2019-01-15T08:30:00.250Z"),
        (2, d(2019, 1, 16), None, None, None, "2019-01-17T23:59:59Z"),
        (3, d(2019, 1, 16), None, None, None, "15/01/2019")], ORGANIZATIONS)
    invoices = spark.createDataFrame([
        _inv(1, 10, 1, "paid", "100.00", "1"), _inv(2, 11, 1, "paid", "40.00", "1.25"),
        _inv(3, 12, 1, "refunded", "120.00", "1"), _inv(4, 13, 1, "refunded", "90.00", "1"),
        _inv(5, 14, 1, "paid", None, "1"), _inv(6, 20, 2, "paid", "999.00", "1"),
        _inv(7, 21, 2, "paid", "10.01", "0.5"), _inv(8, 21, 2, "pending", "7.00", "1"),
        _inv(9, 22, 2, "paid", "2.53", "1"), _inv(10, 30, 3, "paid", "5.00", "1"),
        _inv(11, 99, 3, "failed", "1.00", "1"), _inv(12, 99, 2, "failed", "1.00", "1"),
        _inv(13, 99, 1, "failed", "1.00", "1")], INVOICES)
    frozen = spark.createDataFrame([
        (10, d(2019, 1, 15)), (11, d(2019, 1, 16)), (12, d(2019, 1, 17)), (13, d(2019, 1, 18)),
        (14, d(2019, 1, 19)), (20, d(2019, 1, 16)), (21, d(2019, 1, 18)), (22, d(2019, 1, 19)),
        (30, d(2019, 1, 16))], DATE_MAP)
    fact = organization_daily(invoices, orgs, frozen, "2019-01-14", "2019-01-19")
    return orgs, invoices, frozen, fact


EXPECTED = [
    # dt, org, daily paid, daily refunded, daily balance, total, previous, ratio
    (d(2019, 1, 14), None, "0.00", "0.00", "0.00", "0.00", None, "0.00"),
    (d(2019, 1, 15), 1, "100.00", "0.00", "100.00", "100.00", None, "0.00"),
    (d(2019, 1, 16), 1, "50.00", "0.00", "50.00", "150.00", "100.00", "1.50"),
    (d(2019, 1, 17), 1, "0.00", "120.00", "-120.00", "30.00", "150.00", "0.20"),
    (d(2019, 1, 18), 1, "0.00", "90.00", "-90.00", "-60.00", "30.00", "2.00"),
    (d(2019, 1, 19), 1, None, "0.00", None, "-60.00", "-60.00", "1.00"),
    (d(2019, 1, 17), 2, "0.00", "0.00", "0.00", "0.00", None, "0.00"),
    (d(2019, 1, 18), 2, "5.01", "0.00", "5.01", "5.01", "0.00", "0.00"),
    (d(2019, 1, 19), 2, "2.53", "0.00", "2.53", "7.54", "5.01", "1.50"),
]


def _dec(v):
    return None if v is None else D(v)


def test_fact_rows(golden):
    fact = golden[3]
    assert len(fact.columns) == 18
    assert [c for c in fact.columns if c.startswith("daily_")][:4] == [
        "daily_failed_amount_usd", "daily_paid_amount_usd", "daily_pending_amount_usd",
        "daily_refunded_amount_usd"]
    rows = fact.select("dt", "organization_id", "daily_paid_amount_usd", "daily_refunded_amount_usd",
                       "daily_simplified_balance_usd", "total_simplified_balance_usd",
                       "total_previous_simplified_balance_usd",
                       "total_simplified_balance_day_on_day_ratio").collect()
    got = sorted((tuple(r) for r in rows), key=lambda r: (r[1] or 0, r[0]))
    want = sorted(((e[0], e[1], *[_dec(v) for v in e[2:]]) for e in EXPECTED), key=lambda r: (r[1] or 0, r[0]))
    assert got == want


def test_pending_and_failed_cells(golden):
    fact = golden[3]
    pending = {(r.organization_id, r.dt): r.daily_pending_amount_usd for r in fact.collect()}
    assert pending[(2, d(2019, 1, 18))] == D("7.00")
    assert sum(v for k, v in pending.items() if k != (2, d(2019, 1, 18))) == 0
    assert {r.daily_failed_amount_usd for r in fact.collect()} == {D("0.00")}


def test_balance_jump_check(golden):
    rows = balance_jumps(golden[3]).collect()
    assert [tuple(r) for r in rows] == [(1, d(2019, 1, 18), D("2.00"))]


def test_first_payment_check(golden):
    dim = organization_dimension(golden[0], dt.datetime(2019, 6, 1))
    assert [r.organization_id for r in first_payment_before_creation(dim).collect()] == [2]
    for df in (C.not_null(dim, "organization_id"), C.unique(dim, "organization_id"),
               C.unique_combination(golden[3], ["organization_id", "dt"])):
        assert df.count() == 0


def test_dimension_parses_accepted_forms(golden):
    rows = {r.organization_id: r.created_date_ts for r in organization_dimension(golden[0]).collect()}
    assert rows == {1: dt.datetime(2019, 1, 15, 8, 30, 0, 250000), 2: dt.datetime(2019, 1, 17, 23, 59, 59),
                    3: None}


def test_mapping_anchors_on_earliest_organization(golden):
    rows = {r.parent_invoice_id: r.random_date for r in invoice_dates(golden[1], golden[0], 42).collect()}
    created_1 = d(2019, 1, 15)
    assert 2 <= (rows[99] - created_1).days <= 101
    assert rows[30] is None
