"""Refreshes in one place: repeated, stopped midway, and with deliveries of invoice files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import broken_rules, quality, refresh
from ledgerline.plans.daily_fact import organization_daily
from ledgerline.sources.csv_folder import write_line_files
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import read_source

FIRST, LAST = dt.date(2020, 3, 31), dt.date(2020, 6, 30)
TABLES = [broken_rules.DIMENSION, broken_rules.MAPPING, broken_rules.FACT, refresh.DATE_MAP, refresh.RECORDS]


def _rows(tables, names=(*TABLES, refresh.HISTORY)):
    return {name: sorted(map(repr, tables.read(name).collect())) for name in names}


@pytest.fixture(scope="module")
def refreshed(spark, small, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("refreshed"))
    jobs.billing_repeated_refresh(spark, small, [FIRST, LAST], location=location)
    return location


def test_last_refresh_decides(spark, small, refreshed, tmp_path):
    """The tables are those of a single refresh; the history keeps all end days, each once."""
    jobs.billing_repeated_refresh(spark, small, [LAST], location=str(tmp_path))
    repeated, single = _rows(TableSet(spark, refreshed)), _rows(TableSet(spark, str(tmp_path)))
    assert {t: repeated[t] for t in TABLES} == {t: single[t] for t in TABLES}
    assert len(repeated[refresh.HISTORY]) == 14 and set(single[refresh.HISTORY]) < set(repeated[refresh.HISTORY])
    jobs.billing_repeated_refresh(spark, small, [LAST], location=refreshed)
    assert _rows(TableSet(spark, refreshed)) == repeated


def test_stopped_refresh_changes_nothing(spark, small, refreshed, monkeypatch):
    before = _rows(TableSet(spark, refreshed))
    monkeypatch.setattr(broken_rules, "rule_alerts", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.billing_repeated_refresh(spark, small, [FIRST], location=refreshed)
    assert _rows(TableSet(spark, refreshed)) == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_agree_with_the_summary(spark, data_dir, folder, tmp_path):
    """Every check of the summary, also with a fact and a mapping that break their rules."""
    base = os.path.join(data_dir, folder)
    jobs.failed_check_records(spark, base, LAST, location=str(tmp_path))
    tables = TableSet(spark, str(tmp_path))
    dimension, mapping, fact = (tables.read(t) for t in (broken_rules.DIMENSION, broken_rules.MAPPING, broken_rules.FACT))
    mapping, fact = mapping.unionByName(mapping.where("parent_invoice_id % 7 = 0")), fact.unionByName(fact.where("dt = '2020-02-02'"))
    records = broken_rules.broken_records(dimension, mapping, fact)
    expected = quality.run_checks(spark, dimension, mapping, fact)
    assert sorted(map(tuple, broken_rules.summarize_records(records).collect())) == sorted(map(tuple, expected.collect()))
    assert records.select("check_name").distinct().count() >= 6
    once = records.groupBy("check_name", "organization_id", "dt", "parent_invoice_id").count()
    assert once.where("count > 1").count() == 0
    (alert,) = tables.read(refresh.ALERTS).collect()
    assert all(part in alert.message for part in (alert.check_name, str(alert.failures), alert.run_id, "1.5"))


def test_same_delivery_twice_changes_nothing(spark, small, tmp_path):
    invoices, orgs, date_map, lines = (read_source(spark, small, t) for t in (
        "invoices", "organizations", "map_invoice_dates", "invoice_export_lines"))
    folder = write_line_files(lines, str(tmp_path / "files"))
    found = []
    for _ in range(2):
        tables = TableSet(spark, str(tmp_path / "tables"))
        outcomes = refresh.take_delivery(tables, folder, invoices, orgs, date_map, LAST, jobs.LOAD_TS, 42, "run")
        found.append((_rows(tables, (*TABLES, refresh.HISTORY, refresh.CURRENT)), sorted(map(repr, outcomes.collect()))))
    assert found[0] == found[1]
    delivered = outcomes.select("invoice_id")
    merged = tables.read(refresh.CURRENT)
    assert merged.join(delivered, "invoice_id").count() == delivered.count() > 0
    assert merged.join(delivered, "invoice_id", "left_anti").count() == invoices.join(delivered, "invoice_id", "left_anti").count()
    # The fact without the delivered invoices differs by exactly the counted ones.
    totals = [F.sum(F.col(f"daily_{s}_amount_usd")) for s in ("paid", "open")]
    without = organization_daily(merged.join(delivered, "invoice_id", "left_anti"), orgs, tables.read(refresh.DATE_MAP), as_of=LAST)
    gained = [a - b for a, b in zip(tables.read(broken_rules.FACT).agg(*totals).first(), without.agg(*totals).first())]
    counted = outcomes.where("outcome = 'counted'").agg(*[F.sum(F.when(F.col("status") == s, F.col("amount_usd"))) for s in ("paid", "open")])
    assert all(abs(a - (b or 0)) < 1 for a, b in zip(gained, counted.first()))
