"""Properties of the fact, the date mapping, freezing, refreshes and the CSV export."""

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions import day_offset
from ledgerline.functions.columns import parse_created_ts
from ledgerline.operators.graph import clusters, connected_components
from ledgerline.plans import risk_model
from ledgerline.plans.daily_fact import column_names, organization_daily, organization_days
from ledgerline.plans.anomalies import balance_anomaly_scores
from ledgerline.plans.invoice_reports import exact_medians
from ledgerline.sources import csv_export as csv
from ledgerline.streaming.sinks import latest_per_key, write_epoch
from ledgerline.sources.tables import freeze, is_complete, materialize, read_model, read_source


def test_fact_grain_gaps_and_previous_totals(spark, small):
    fact = jobs._fact(spark, small)
    assert fact.groupBy("organization_id", "dt").count().where("count > 1").count() == 0
    spans = fact.where("organization_id IS NOT NULL").groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    assert spans.where(F.datediff("hi", "lo") + 1 != F.col("n")).count() == 0
    w = Window.partitionBy("organization_id").orderBy("dt")
    lagged = fact.select("organization_id", "total_paid_amount_usd", "total_previous_paid_amount_usd",
                         F.lag("total_paid_amount_usd").over(w).alias("prior"))
    assert lagged.where(~F.col("total_previous_paid_amount_usd").eqNullSafe(F.col("prior"))).count() == 0


def test_fact_survives_repartition(spark, small):
    invoices, orgs, date_map = (read_source(spark, small, n) for n in
                                ("invoices", "organizations", "map_invoice_dates"))
    a = organization_daily(invoices, orgs, date_map, jobs.START, jobs.AS_OF)
    b = organization_daily(invoices.repartition(7), orgs.repartition(3), date_map.repartition(5),
                           jobs.START, jobs.AS_OF, partitions=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_offsets_in_range_and_spread(spark):
    ids = spark.range(-5000, 5000).select(F.col("id").alias("parent_invoice_id"))
    offsets = ids.select(day_offset("parent_invoice_id", 42).alias("o"))
    stats = offsets.agg(F.min("o"), F.max("o"), F.countDistinct("o")).collect()[0]
    assert (stats[0], stats[1], stats[2]) == (2, 101, 100)
    again = ids.repartition(11).select(day_offset("parent_invoice_id", 42).alias("o"))
    assert sorted(r.o for r in offsets.collect()) == sorted(r.o for r in again.collect())


def test_freeze_keeps_first_copy(spark):
    where = tempfile.mkdtemp(prefix="freeze-") + "/frozen"
    first = spark.createDataFrame([(1, dt.date(2020, 1, 1))], "parent_invoice_id bigint, random_date date")
    second = spark.createDataFrame([(2, dt.date(2021, 1, 1))], "parent_invoice_id bigint, random_date date")
    assert [tuple(r) for r in freeze(first, where).collect()] == [(1, dt.date(2020, 1, 1))]
    assert [tuple(r) for r in freeze(second, where).collect()] == [(1, dt.date(2020, 1, 1))]


def test_csv_export_round_trip_and_bound(spark, small):
    invoices = read_source(spark, small, "invoices")
    folder = tempfile.mkdtemp(prefix="export-") + "/files"
    max_bytes = 20_000
    stats = csv.export_csv_chunks(invoices, folder, max_bytes).collect()
    assert sum(r.rows for r in stats) == invoices.count()
    assert all(r.bytes <= max_bytes for r in stats) and len(stats) > 1
    lines = csv.read_export_files(spark, folder)
    firsts = lines.where("line_number = 1").select("line").distinct().collect()
    assert [r.line for r in firsts] == [csv.HEADER]
    good, bad = csv.load_invoice_lines(lines)
    assert bad.count() == 0
    assert Counter(map(tuple, good.collect())) == Counter(map(tuple, invoices.collect()))


def test_quarantine_reasons(spark):
    # Made-up export lines, one per rule.
    header = csv.HEADER
    good = "1,1,,5,invoice,paid,USD,,wire,10.50,,1.00000000,"
    rows = [("f.csv", 1, header), ("f.csv", 2, good + "\r"), ("f.csv", 3, header),
            ("f.csv", 4, "1,2,3"), ("f.csv", 5, "x,1,,5,invoice,paid,USD,,wire,10.50,,1,"),
            ("f.csv", 6, '1,1,,5,invoice,"PAID",USD,,wire,10.50,,1,'), ("f.csv", 7, ""),
            ("f.csv", 8, "1,1,,5,invoice,paid,USD,,wire,N/A,,1,"),
            ("f.csv", 9, "1,1,,5,invoice,paid,USD,,wire,10.505,,1,")]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line string")
    good_rows, bad = csv.load_invoice_lines(lines)
    assert {r.line_number: r.reason for r in bad.collect()} == {
        3: "header", 4: "field_count", 5: "bad_number", 6: "bad_text", 8: "bad_number", 9: "bad_number"}
    (row,) = good_rows.collect()
    assert row.invoice_id == 1 and row.transaction_id is None and str(row.amount) == "10.50"


def test_upsert_is_idempotent_and_order_free(spark, small):
    positioned = csv.good_invoices(csv.classify_lines(read_source(spark, small, "invoice_export_lines")),
                                   with_position=True)
    once = csv.upsert(None, positioned)
    twice = csv.upsert(once, positioned)
    files = sorted(r[0] for r in positioned.select("file_name").distinct().collect())
    stepwise = None
    for f in files:
        stepwise = csv.upsert(stepwise, positioned.where(F.col("file_name") == f))
    for other in (twice, stepwise):
        assert once.exceptAll(other).count() == 0 and other.exceptAll(once).count() == 0
    assert once.groupBy("invoice_id").count().where("count > 1").count() == 0


def test_components_match_brute_force(spark):
    pairs = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, 30), (5, None), (None, 40), (6, 12)],
        "g bigint, i bigint")
    got = {tuple(r) for r in clusters(connected_components(pairs, "g", "i"), "i").collect()}
    assert got == {(10, 10, 3), (11, 10, 3), (12, 10, 3), (20, 20, 2), (21, 20, 2)}


def test_end_to_end_resumes(spark, small):
    where = tempfile.mkdtemp(prefix="refresh-")
    def rows():
        return {(r.check_name, r.table_name, tuple(r.tags), r.failures, r.status)
                for r in jobs.billing_refresh_end_to_end(spark, small, location=where).collect()}

    first = rows()
    assert is_complete(spark, glob.glob(f"{where}/end=*/f_organizations_daily")[0])
    # A stop before the checks: drop the commit marker of the summary, as a crash would leave it.
    os.remove(glob.glob(f"{where}/end=*/check_summary/*/_SUCCESS")[0])
    again = rows()
    assert first == again and len(first) == 7
    later = jobs.billing_refresh_end_to_end(spark, small, as_of=dt.date(2021, 7, 31), location=where)
    fact = read_model(spark, glob.glob(f"{where}/end=2021-07-31*/f_organizations_daily")[0])
    assert later.count() == 7 and fact.agg(F.max("dt")).first()[0] == dt.date(2021, 7, 31)


def test_risk_model_beats_base_rate_on_held_out(spark, data_dir):
    scored = jobs.invoice_failure_risk_model(spark, os.path.join(data_dir, "sf0.01"))
    result = risk_model.log_loss(scored).collect()[0]
    assert result.held_out > 0
    assert result.model_log_loss < result.base_rate_log_loss


def test_risk_model_scores_every_invoice(spark, small):
    invoices = spark.read.parquet(f"{small}/invoices.parquet")
    invoices = invoices.withColumn("status", F.when(F.col("invoice_id") % 7 > 0, F.col("status")))  # some made unlabelled
    scored = risk_model.failure_risk(invoices).cache()
    assert scored.where("failure_probability between 0 and 1").count() == invoices.count()
    assert scored.where("failed is null").count() == invoices.where("status is null").count() > 0
    judged = scored.where("held_out and failed is not null").count()
    assert risk_model.log_loss(scored).first().held_out == judged < scored.count()


def test_anomaly_scores_use_only_earlier_days(spark, small):
    scores = jobs.balance_anomaly_scores(spark, small)
    first_days = scores.where("history_days = 0")
    assert first_days.where("history_mean IS NOT NULL OR is_anomaly").count() == 0
    assert scores.where("organization_id IS NULL").count() == 0


def test_status_names_never_clash():
    statuses = ["Paid", "paid", "in review", "in_review"] + [f"s{k}" for k in range(250)]
    names = column_names(statuses)
    assert len({n.lower() for n in names}) == len(statuses) and names[1] == "paid"


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(g, g + k) for g in range(300) for k in (0, 1)], "g long, i long")
    assert {r.component for r in connected_components(chain, "g", "i").collect()} == {0}


def test_refresh_in_place_reads_its_own_table(spark, tmp_path):
    path = str(tmp_path / "table")
    materialize(spark.range(3), path)
    materialize(read_model(spark, path).unionByName(spark.range(3, 5)), path)
    assert read_model(spark, path).count() == 5


def test_creation_time_rejects_second_60_and_line_breaks(spark):
    texts = ["2020-01-01T10:00:59Z", "2020-01-01T10:00:60Z", "2020-01-01T10:00:00Z\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_created_ts("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False]


def test_no_day_after_the_end(spark):
    organizations = spark.createDataFrame([(1, "2020-02-01T00:00:00Z")], "organization_id long, created_date string")
    days = organization_days(organizations, "2020-01-01", "2020-01-16")
    assert days.agg(F.max("dt")).first()[0] == dt.date(2020, 1, 16)


def test_jump_after_flat_history_is_flagged(spark):
    changes = [0] * 50 + [999_900]
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(k), 100 + c, 100, 1) for k, c in enumerate(changes)]
    fact = spark.createDataFrame(rows, "organization_id long, dt date, total_simplified_balance_usd long, "
                                 "total_previous_simplified_balance_usd long, total_simplified_balance_day_on_day_ratio long")
    assert [r.dt for r in balance_anomaly_scores(fact).where("is_anomaly").collect()] == [rows[-1][1]]


def test_medians_match_sorted_lists(spark):
    values = {"a": [1, 2, 3, 4], "b": [5], "c": [7] * 10 + [1, 99], "d": list(range(5001))}
    rows = spark.createDataFrame([(k, v) for k, some in values.items() for v in some], "k string, v long")
    assert dict(map(tuple, exact_medians(rows, "k", "v").collect())) == {
        k: sorted(some)[(len(some) - 1) // 2] for k, some in values.items()}


def test_deliveries_merge_into_the_stored_table(spark, small, tmp_path):
    lines = read_source(spark, small, "invoice_export_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    where = str(tmp_path / "current")
    for k, later in enumerate([False, True]):
        part = lines.where((F.col("file_name") > files[len(files) // 2]) == F.lit(later))
        part.write.parquet(str(tmp_path / str(k) / "invoice_export_lines.parquet"))
        stepwise = jobs.invoice_export_upsert(spark, str(tmp_path / str(k)), where)
    at_once = jobs.invoice_export_upsert(spark, small)
    assert stepwise.exceptAll(at_once).count() == 0 and at_once.exceptAll(stepwise).count() == 0


def test_extended_map_keeps_every_frozen_date(spark, small, tmp_path):
    frozen = read_source(spark, small, "map_invoice_dates")
    first = jobs.invoice_dates_map_extend(spark, small, str(tmp_path / "map"))
    again = jobs.invoice_dates_map_extend(spark, small, str(tmp_path / "map"), seed=7)
    assert first.where("not added").drop("added").exceptAll(frozen).count() == 0
    assert first.where("not added").count() == frozen.count() and first.where("added").count() > 0
    assert first.exceptAll(again).count() == 0 and again.count() == first.count()
    parents = read_source(spark, small, "invoices").select("parent_invoice_id").distinct()
    assert parents.exceptAll(first.select("parent_invoice_id")).count() == 0


def test_receivables_add_up_to_the_fact(spark, small):
    owed = {r[0]: r[1] for r in jobs.receivables_aging_by_organization(spark, small)
            .groupBy("organization_id").agg(F.sum("amount_usd")).collect()}
    total = sum(F.coalesce(f"total_{s}_amount_usd", F.lit(0)) for s in ("open", "pending", "processing"))
    fact = jobs.organizations_daily_fact_build(spark, small).where("dt = '2021-06-30' and organization_id is not null")
    for key, amount in fact.select("organization_id", total).collect():
        assert abs(owed.get(key, 0) - amount) <= 5


def test_latest_epoch_wins(spark, tmp_path):
    table, schema = str(tmp_path / "epochs"), "k long, v long"
    assert latest_per_key(spark, table, schema, ["k"]).count() == 0
    for epoch, rows in enumerate([[(1, 1), (2, 1)], [(1, 2)]]):
        write_epoch(spark.createDataFrame(rows, schema), table, epoch + 9)
    assert sorted(map(tuple, latest_per_key(spark, table, schema, ["k"]).collect())) == [(1, 2), (2, 1)]
