"""The organization dimension and reports on raw organization records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import created_date_outcome, parse_created_ts
from ledgerline.operators.checks import expression_is_true
from ledgerline.operators.keys import earliest_per_key

SOURCE_COLUMNS = ["organization_id", "first_payment_date", "last_payment_date",
                  "legal_entity_country_code", "count_total_contracts_active", "created_date"]


def _load_stamp(load_ts):
    if load_ts is None:
        return F.current_timestamp()
    if isinstance(load_ts, str):
        load_ts = dt.datetime.fromisoformat(load_ts)
    return F.lit(load_ts).cast("timestamp")


def organization_dimension(organizations: DataFrame, load_ts=None) -> DataFrame:
    """Every raw organization row and column, plus ``created_date_ts`` and ``load_date``.

    Rows are not deduplicated: repeated ids and NULL ids stay, so the checks
    on the dimension can see them.  ``load_ts`` defaults to now.
    """
    return organizations.select(
        *organizations.columns,
        parse_created_ts("created_date").alias("created_date_ts"),
        _load_stamp(load_ts).alias("load_date"))


def parsed_created_dates(organizations: DataFrame) -> DataFrame:
    """Per organization row: the creation text, its parsed timestamp and day."""
    ts = parse_created_ts("created_date")
    return organizations.select(
        "organization_id", "created_date", ts.alias("created_date_ts"),
        F.to_date(ts).alias("created_day"))


def created_date_format_audit(organizations: DataFrame) -> DataFrame:
    """Rows per parse outcome: millis, seconds, unparseable or missing."""
    return (organizations.groupBy(created_date_outcome("created_date").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


def organization_dedup(organizations: DataFrame) -> DataFrame:
    """One row per non-NULL organization id: the earliest parseable creation.

    Ties on the timestamp go to the creation text that sorts first; an id
    whose texts never parse keeps one of its rows with a NULL timestamp.
    """
    with_ts = organizations.where(F.col("organization_id").isNotNull()).select(
        *SOURCE_COLUMNS, parse_created_ts("created_date").alias("created_date_ts"))
    return earliest_per_key(
        with_ts, ["organization_id"],
        [F.col("created_date_ts").asc_nulls_last(), F.col("created_date").asc_nulls_last(),
         F.col("first_payment_date").asc_nulls_last(), F.col("last_payment_date").asc_nulls_last(),
         F.col("legal_entity_country_code").asc_nulls_last(),
         F.col("count_total_contracts_active").asc_nulls_last()])


def organization_creation(organizations: DataFrame) -> DataFrame:
    """One row per organization with a parseable creation time: its earliest one.

    ``organization_id, created_date_ts, created_day``.  This is the set of
    organizations the daily fact covers; a repeated id counts once.
    """
    ts = parse_created_ts("created_date")
    return (organizations
            .where(F.col("organization_id").isNotNull())
            .select("organization_id", ts.alias("created_date_ts"))
            .where(F.col("created_date_ts").isNotNull())
            .groupBy("organization_id").agg(F.min("created_date_ts").alias("created_date_ts"))
            .withColumn("created_day", F.to_date("created_date_ts")))


def duplicate_ids_report(organizations: DataFrame) -> DataFrame:
    """Ids delivered more than once and whether their creation texts disagree."""
    ts = parse_created_ts("created_date")
    text_key = F.coalesce(F.concat(F.lit("v"), F.col("created_date")), F.lit("n"))
    return (organizations.where(F.col("organization_id").isNotNull())
            .groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct(text_key).alias("distinct_created_dates"),
                 F.min(ts).alias("earliest_created_ts"))
            .where(F.col("n_records") >= 2)
            .withColumn("conflicting", F.col("distinct_created_dates") > 1))


def payment_lag_distribution(organizations: DataFrame) -> DataFrame:
    """Histogram of days from creation to first payment over deduplicated organizations."""
    orgs = organization_dedup(organizations).where(
        F.col("created_date_ts").isNotNull() & F.col("first_payment_date").isNotNull())
    lag = F.datediff("first_payment_date", F.to_date("created_date_ts")).cast("int")
    return orgs.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("organizations"))


def first_payment_before_creation(dimension: DataFrame) -> DataFrame:
    """Dimension rows whose first payment precedes the creation day."""
    return expression_is_true(
        dimension, F.col("first_payment_date") >= F.to_date("created_date_ts"))
