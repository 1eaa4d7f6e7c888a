"""The fact's physical plan: no Python, no nested loops, one window, no grid shuffle."""

import re

import pytest

from ledgerline import jobs
from ledgerline.sources import csv_export


def _operators(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"^[\s:+\-*()0-9]*", "", line).split(" ")[0] for line in plan.splitlines()]


def test_fact_plan_shape(spark, small):
    ops = _operators(jobs._fact(spark, small))
    assert not {"BatchEvalPython", "ArrowEvalPython"} & set(ops)
    assert not any("NestedLoopJoin" in o or "CartesianProduct" in o for o in ops)
    assert ops.count("Window") == 1
    assert "Generate" in ops
    # Read from the top, the plan passes the window, the join and the explosion before any exchange.
    assert "Exchange" not in ops[:ops.index("Generate")]


def test_csv_lines_are_split_once(spark, small):
    good, _ = csv_export.load_invoice_lines(jobs._export_lines(spark, small))
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


@pytest.mark.parametrize("name", ["organization_lifetime_totals", "organization_balance_as_of"])
def test_totals_need_no_row_per_day(spark, small, name):
    assert "Generate" not in _operators(getattr(jobs, name)(spark, small))


@pytest.mark.parametrize("name", ["balance_jump_check", "balance_drop_alerts", "monthly_usd_by_status", "daily_platform_totals",
                                  "distinct_paying_organizations_by_month_approx", "monthly_balance_by_country",
                                  "cohort_balance_by_creation_month"])
def test_reports_build_no_row_per_organization_and_day(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(first_day" not in plan
    assert "sequence(first_day" in jobs._fact(spark, small)._jdf.queryExecution().optimizedPlan().toString()


def test_dense_days_are_neither_joined_nor_sorted(spark, small):
    ops = _operators(jobs._fact(spark, small))
    assert not [o for o in ops[:ops.index("Generate")] if "Join" in o or o in ("Window", "Sort")]


def test_invoices_are_summed_once_not_once_per_status(spark, small):
    plan = jobs._fact(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"amount#\d+ \* fx_rate#\d+", plan)) == 1


def test_medians_gather_no_currency_in_one_task(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _operators(jobs.fx_rate_outliers(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
