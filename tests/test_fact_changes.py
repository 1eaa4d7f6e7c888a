"""Changes to a stored daily fact: repairs after late invoices, and refreshes that meet new statuses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.daily_fact import organization_daily, refresh_tail, stored_statuses
from ledgerline.plans.fact_repair import CHANGES, FACT, changed_organizations, read_fact, refresh_fact, repair_fact, store_fact
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import read_source

START, END = dt.date(2021, 1, 1), dt.date(2021, 6, 30)


@pytest.fixture(scope="module")
def source(spark, small):
    return [read_source(spark, small, name).cache() for name in ("invoices", "organizations", "map_invoice_dates")]


def _same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def stored(spark, source, tmp_path):
    """A function that stores the fact of some invoices in eight parts."""
    def store(invoices):
        tables = TableSet(spark, str(tmp_path / "billing"))
        store_fact(tables, organization_daily(invoices, *source[1:], START, END), parts=8)
        tables.commit()
        return str(tmp_path / "billing")
    return store


def test_repaired_fact_equals_a_full_build(spark, source, stored):
    """A late status in other letter case gets its own columns; files of untouched parts stay."""
    invoices, orgs, date_map = source
    counted = (organization_daily(invoices, orgs, date_map, START, END).where("organization_id IS NOT NULL AND daily_paid_amount_usd > 0")
               .select("organization_id").distinct().orderBy("organization_id").limit(2))
    late = invoices.join(F.broadcast(counted), "organization_id", "left_semi").where("status = 'paid'").withColumn("status", F.lit("PAID"))
    late = spark.createDataFrame(late.select(invoices.columns).collect(), invoices.schema)
    everything = invoices.unionByName(late)
    location = stored(invoices)
    before, old = TableSet(spark, location).files(FACT), read_fact(TableSet(spark, location))
    changes = repair_fact(TableSet(spark, location), late, everything, orgs, date_map, START, END, parts=8)
    tables, full = TableSet(spark, location), organization_daily(everything, orgs, date_map, START, END)
    assert _same(read_fact(tables), full)
    assert stored_statuses(read_fact(tables))["PAID"] != stored_statuses(read_fact(tables))["paid"] == "paid"
    after = tables.files(FACT)
    assert after.keys() == before.keys() and 1 <= sum(after[p] != before[p] for p in after) <= 2
    assert {r.organization_id for r in changes.collect()} == {r[0] for r in counted.collect()}
    assert all(r.old_balance_usd == r.new_balance_usd for r in changes.collect())
    assert _same(changes, tables.read(CHANGES)) and old.count() == full.count()
    nothing = repair_fact(tables, late.limit(0), everything, orgs, date_map, START, END, parts=8)
    assert nothing.count() == 0 and TableSet(spark, location).files(FACT) == after


def test_changes_are_those_between_two_builds(spark, source, stored):
    invoices, orgs, date_map = source
    early, late = invoices.where("invoice_id % 10 != 0"), invoices.where("invoice_id % 10 = 0")
    changes = repair_fact(TableSet(spark, stored(early)), late, invoices, orgs, date_map, START, END, parts=8)
    expected = changed_organizations(*[organization_daily(i, orgs, date_map, START, END).where("organization_id IS NOT NULL")
                                       for i in (early, invoices)], END)
    assert changes.count() > 0 and _same(changes, expected)


def test_changes_equal_a_comparison_of_every_day(source):
    """Also if organizations begin on another day and the later fact goes on for longer."""
    invoices, orgs, date_map = source
    moved = orgs.withColumn("created_date", F.when(F.col("organization_id") % 3 == 0, "2021-02-03T00:00:00Z").otherwise(F.col("created_date")))
    before = organization_daily(invoices.where("invoice_id % 10 != 0"), orgs, date_map, START, END).where("organization_id IS NOT NULL").cache()
    for end in (END, END + dt.timedelta(days=3)):
        after = organization_daily(invoices, moved, date_map, START, end).where("organization_id IS NOT NULL").cache()
        differing = before.exceptAll(after).unionByName(after.exceptAll(before)).groupBy("organization_id").agg(F.min("dt").alias("first_changed_dt"))
        changes = changed_organizations(before, after, end)
        assert changes.count() > 0 and _same(changes.select(differing.columns), differing)


def test_storing_the_fact_leaves_its_days_where_they_are(spark):
    staged = []

    class Tables:
        def replace_parts(self, table, rows, part):
            staged.append(rows)

    store_fact(Tables(), spark.range(9).withColumnRenamed("id", "organization_id"), parts=4)
    assert "Repartition" not in staged[0]._jdf.queryExecution().optimizedPlan().toString()


def test_unfinished_change_leaves_the_former_tables(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace("a", spark.range(3))
    tables.replace("b", spark.range(4))
    tables.commit()
    stopped = TableSet(spark, str(tmp_path))
    stopped.replace("a", spark.range(9))
    stopped.append("b", spark.range(1))
    assert [TableSet(spark, str(tmp_path)).read(t).count() for t in "ab"] == [3, 4]
    stopped.commit()
    assert [TableSet(spark, str(tmp_path)).read(t).count() for t in "ab"] == [9, 5]


def test_refresh_keeps_amounts_of_stored_statuses(spark, source):
    """New statuses, one of them a stored one in capitals, leave the kept days as stored."""
    invoices, orgs, date_map = source
    before = invoices.withColumn("status", F.when(F.col("status") == "open", "in review").otherwise(F.col("status")))
    new = before.limit(2).withColumn("status", F.when(F.monotonically_increasing_id() == 0, "IN REVIEW").otherwise("brand new"))
    previous, cut = dt.date(2021, 6, 1), dt.date(2021, 5, 29)
    fact = organization_daily(before, orgs, date_map, START, previous)
    refreshed = refresh_tail(fact, before.unionByName(new), orgs, date_map, previous, END, 4, START)
    kept = refreshed.where(F.col("dt") < F.lit(cut))
    assert _same(kept.select(fact.columns), fact.where(F.col("dt") < F.lit(cut)))
    names = stored_statuses(refreshed)
    assert names["in review"] == "in_review" and names["IN REVIEW"].lower() != "in_review"
    first = F.col("total_previous_paid_amount_usd").isNull() & F.col("total_previous_refunded_amount_usd").isNull()
    for status in ("IN REVIEW", "brand new"):
        assert kept.where(first != F.col(f"total_previous_{names[status]}_amount_usd").isNull()).count() == 0
        assert kept.where(F.col(f"total_{names[status]}_amount_usd") != 0).count() == 0


def test_refresh_writes_only_the_last_days(spark, source, stored):
    """Stored files stay; a second refresh starts from the first, and the result equals a full build."""
    tables = TableSet(spark, stored(source[0]))
    before, end = tables.files(FACT), END
    for later in (dt.date(2021, 7, 10), dt.date(2021, 7, 31)):
        refresh_fact(tables, *source, end, later, start=START)
        tables, end = TableSet(spark, tables.location), later
    found, full = read_fact(tables), organization_daily(*source, START, end)
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64(*full.columns).cast("decimal(38,0)"))]
    assert found.columns == full.columns and found.agg(*digest).first() == full.agg(*digest).first()
    after = tables.files(FACT)
    assert before.items() <= after.items() and len(after) == len(before) + 2
    added = [spark.read.parquet(after[p]).agg(F.min("dt")).first()[0] for p in after.keys() - before.keys()]
    assert min(added) == dt.date(2021, 6, 27)
