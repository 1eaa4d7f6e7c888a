"""The balance monitor works from the days with invoices."""

import datetime as dt

from ledgerline import jobs
from ledgerline.streaming import balance_monitor


def test_a_batch_builds_no_row_per_day(spark, small, tmp_path, monkeypatch):
    def dense(*args, **kwargs):
        raise AssertionError("built the dense fact")

    monkeypatch.setattr(balance_monitor, "organization_daily", dense)
    invoices, orgs, date_map = jobs._tables(spark, small, "invoices", "organizations", "map_invoice_dates")
    end = dt.date(2021, 6, 30)
    balance_monitor._monitor_batch(invoices, 0, orgs, date_map, str(tmp_path), end, 1.5)
    found, expected = balance_monitor.current_alerts(spark, str(tmp_path)), jobs.balance_jump_check(spark, small, end)
    assert found.count() > 0 and sorted(map(str, found.select(expected.columns).collect())) == sorted(map(str, expected.collect()))
