"""Reports over raw invoices: conversions, exposures, orphans, drops, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import normalized_currency, round_cents, to_usd
from ledgerline.operators.keys import count_copies
from ledgerline.plans.daily_fact import organization_ranges
from ledgerline.plans.dimension import organization_creation
from ledgerline.plans.invoice_dates import attach_dates
from ledgerline.schemas import INVOICE_COLUMNS


def invoice_usd_amounts(invoices: DataFrame) -> DataFrame:
    """Each invoice's amount in USD, rounded half away from zero to cents."""
    return invoices.select("invoice_id", "organization_id", "status",
                           round_cents(to_usd()).alias("amount_usd"))


def distinct_invoice_statuses(invoices: DataFrame) -> DataFrame:
    """Distinct non-NULL statuses with their rank in code-point order and row count.

    The rank is a dense rank over the (few) aggregated statuses, computed
    after the count has collapsed the invoices to one row per status.
    """
    counts = invoices.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("invoices"))
    return counts.select("status", F.row_number().over(Window.orderBy("status")).cast("int").alias("position"),
                         "invoices")


def currency_exposure_by_status(invoices: DataFrame) -> DataFrame:
    """Per normalized currency and status: rows, original amount and USD amount."""
    return (invoices.groupBy(normalized_currency().alias("currency"), "status")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("amount").cast("decimal(38,2)").alias("amount"),
                 F.sum(round_cents(to_usd())).cast("decimal(38,2)").alias("amount_usd")))


def payment_method_mix(invoices: DataFrame) -> DataFrame:
    """Per payment method: rows, distinct organizations and paid USD."""
    paid = F.when(F.col("status") == "paid", to_usd())
    return (invoices.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_distinct("organization_id").alias("organizations"),
                 F.coalesce(F.round(F.sum(paid), 2), F.lit(0)).cast("decimal(38,2)").alias("paid_usd")))


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: the lower middle ``value`` of each key, neither being NULL.

    A quantile sketch gives bounds close around the median.  Rows below them
    are only counted, so the ordered running count sees a fraction of a
    percent of a key's rows, and each distinct value once.  Keys are taken to be
    few: their bounds are broadcast, so no task receives all rows of a key.
    """
    number = F.col(value).cast("double")
    bounds = rows.groupBy(key).agg(F.percentile_approx(number, [0.499, 0.501], 10_000).alias("__bounds"),
                                   F.count(F.lit(1)).alias("__n"))
    counts = (rows.join(F.broadcast(bounds), key).where(number <= F.col("__bounds")[1])
              .groupBy(key, "__n", F.when(number >= F.col("__bounds")[0], F.col(value)).alias("median"))
              .agg(F.count(F.lit(1)).alias("__count")))
    so_far = F.sum("__count").over(Window.partitionBy(key).orderBy(F.col("median").asc_nulls_first()))
    return (counts.withColumn("__so_far", so_far).where(F.col("median").isNotNull() & (2 * F.col("__so_far") >= F.col("__n")))
            .groupBy(key).agg(F.min("median").alias("median")))


def receivables_aging(invoices: DataFrame, organizations: DataFrame, date_map: DataFrame, start, as_of) -> DataFrame:
    """Unpaid USD per organization by the age of its invoices on ``as_of``.

    Counts the open, pending and processing invoices that the daily fact
    counts: dated from the organization's first fact day through ``as_of``.
    """
    unpaid = invoices.where(F.col("status").isin("open", "pending", "processing"))
    dated = attach_dates(unpaid.select("parent_invoice_id", "organization_id", "amount", "fx_rate"), date_map)
    age = F.datediff("last_day", "random_date")
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("over_90")
    return (dated.join(organization_ranges(organizations, start, as_of), "organization_id")
            .where(F.col("random_date").between(F.col("first_day"), F.col("last_day")))
            .groupBy("organization_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.round(F.coalesce(F.sum(to_usd()), F.lit(0)), 2).cast("decimal(38,2)").alias("amount_usd")))


def fx_rate_outliers(invoices: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Invoices whose rate is more than ``tolerance`` away from their currency's median.

    The median is the exact lower middle value (see :func:`exact_medians`); the
    medians, one row per currency, are then joined back to the invoices.
    """
    rated = invoices.where(F.col("currency").isNotNull() & F.col("fx_rate").isNotNull()).select(
        "invoice_id", normalized_currency().alias("currency"), "fx_rate")
    medians = exact_medians(rated, "currency", "fx_rate").withColumnRenamed("median", "median_rate")
    deviation = F.col("fx_rate").cast("double") / F.col("median_rate").cast("double") - F.lit(1.0)
    # |rate / median - 1| > tolerance, compared exactly on the decimals.
    far = F.abs(F.col("fx_rate") - F.col("median_rate")) > (
        F.lit(tolerance).cast("decimal(10,4)") * F.abs(F.col("median_rate")))
    return (rated.join(F.broadcast(medians.where(F.col("median_rate") != 0)), "currency", "inner")
            .where(far)
            .select("invoice_id", "currency", "fx_rate", "median_rate", deviation.alias("deviation")))


def orphan_invoices(invoices: DataFrame, organizations: DataFrame) -> DataFrame:
    """Invoices whose organization is NULL or unknown (anti-join on the distinct ids)."""
    known = organizations.where(F.col("organization_id").isNotNull()).select("organization_id").distinct()
    nulls = invoices.where(F.col("organization_id").isNull()).select(
        "invoice_id", "organization_id", F.lit("null_organization").alias("reason"))
    unknown = (invoices.where(F.col("organization_id").isNotNull())
               .join(known, "organization_id", "left_anti")
               .select("invoice_id", "organization_id", F.lit("unknown_organization").alias("reason")))
    return nulls.unionByName(unknown)


def unmapped_invoices(invoices: DataFrame, date_map: DataFrame) -> DataFrame:
    """Invoices the fact drops for want of a frozen date, with the reason."""
    mapping = (date_map.where(F.col("parent_invoice_id").isNotNull())
               .groupBy("parent_invoice_id")
               .agg(F.max(F.col("random_date").isNotNull().cast("int")).alias("__dated")))
    joined = invoices.join(mapping, "parent_invoice_id", "left")
    reason = (F.when(F.col("parent_invoice_id").isNull(), F.lit("null_parent"))
               .when(F.col("__dated").isNull(), F.lit("unmapped_parent"))
               .when(F.col("__dated") == 0, F.lit("null_date")))
    return (joined.select("invoice_id", "parent_invoice_id", "organization_id", reason.alias("reason"),
                          round_cents(to_usd()).alias("amount_usd"))
            .where(F.col("reason").isNotNull()))


def invoices_outside_range(invoices: DataFrame, date_map: DataFrame, organizations: DataFrame,
                           start, as_of) -> DataFrame:
    """Mapped invoices dated before their organization's first fact day or after the end."""
    created = organization_creation(organizations).select("organization_id", "created_day")
    dated = (attach_dates(invoices.select("invoice_id", "parent_invoice_id", "organization_id"), date_map)
             .where(F.col("random_date").isNotNull())
             .join(created, "organization_id", "inner"))
    first = F.greatest(F.col("created_day"), F.lit(start).cast("date"))
    reason = (F.when(F.col("random_date") < first, F.lit("before_start"))
               .when(F.col("random_date") > F.lit(as_of).cast("date"), F.lit("after_end")))
    return (dated.select("invoice_id", "organization_id", "random_date", "created_day", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def parents_shared_across_organizations(invoices: DataFrame) -> DataFrame:
    """Parents whose invoices carry two or more distinct organizations.

    The organization list per parent is bounded by the parent's invoices (a
    handful), so collecting it per group is safe.
    """
    return (invoices.where(F.col("parent_invoice_id").isNotNull())
            .groupBy("parent_invoice_id")
            .agg(F.count_distinct("organization_id").alias("organizations"),
                 F.array_sort(F.collect_set("organization_id")).alias("organization_ids"),
                 F.count(F.lit(1)).alias("invoices"))
            .where(F.col("organizations") >= 2))


def invoices_exact_dedup(invoices: DataFrame) -> DataFrame:
    """Distinct invoice rows over all 13 columns with their number of copies."""
    return count_copies(invoices.select(*INVOICE_COLUMNS), INVOICE_COLUMNS, "copies")


def invoice_status_conflicts(invoices: DataFrame) -> DataFrame:
    """Invoice ids seen with two or more statuses (NULL counts as one)."""
    status_key = F.coalesce(F.concat(F.lit("v"), F.col("status")), F.lit("n"))
    return (invoices.groupBy("invoice_id")
            .agg(F.count_distinct(status_key).alias("__n"),
                 F.array_sort(F.collect_set("status")).alias("statuses"),
                 F.max(F.col("status").isNull()).alias("has_null_status"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("__n") >= 2).drop("__n"))


def daily_status_amounts(dated: DataFrame) -> DataFrame:
    """Sparse USD sums per (organization, day, status) for dated invoices."""
    return (dated.where(F.col("organization_id").isNotNull() & F.col("random_date").isNotNull())
            .groupBy("organization_id", F.col("random_date").alias("dt"), "status")
            .agg(round_cents(F.sum(to_usd())).alias("amount_usd"),
                 F.count(F.lit(1)).alias("invoices")))


def with_outcomes(invoices: DataFrame, date_map: DataFrame, organizations: DataFrame, start, as_of) -> DataFrame:
    """``invoices`` with the ``random_date`` of their parent and their ``outcome`` in the daily fact.

    The first that applies of null_parent, unmapped_parent, null_date,
    no_organization, before_start and after_end, else counted.  The map and the
    organizations are each reduced to one row per key before the left joins, so
    no invoice is multiplied.
    """
    mapping = (date_map.where(F.col("parent_invoice_id").isNotNull())
               .groupBy("parent_invoice_id")
               .agg(F.count(F.lit(1)).alias("__copies"), F.min("random_date").alias("random_date")))
    created = organization_creation(organizations).select("organization_id", "created_day")
    first = F.greatest(F.col("created_day"), F.lit(start).cast("date"))
    outcome = (F.when(F.col("parent_invoice_id").isNull(), F.lit("null_parent"))
                .when(F.col("__copies").isNull(), F.lit("unmapped_parent"))
                .when(F.col("random_date").isNull(), F.lit("null_date"))
                .when(F.col("created_day").isNull(), F.lit("no_organization"))
                .when(F.col("random_date") < first, F.lit("before_start"))
                .when(F.col("random_date") > F.lit(as_of).cast("date"), F.lit("after_end"))
                .otherwise(F.lit("counted")))
    return (invoices.join(mapping, "parent_invoice_id", "left").join(created, "organization_id", "left")
            .select(*invoices.columns, "random_date", outcome.alias("outcome")))


def fact_reconciliation(invoices: DataFrame, date_map: DataFrame, organizations: DataFrame,
                        start, as_of) -> DataFrame:
    """Per status and outcome: how raw invoice USD reaches (or misses) the fact."""
    rows = (invoices.where(F.col("status").isNotNull())
            .select("parent_invoice_id", "organization_id", "status", "amount", "fx_rate"))
    usd = round_cents(to_usd())
    return (with_outcomes(rows, date_map, organizations, start, as_of).groupBy("status", "outcome")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(38,2)").alias("amount_usd")))


def amount_quantiles_by_status(invoices: DataFrame, quantiles=(0.01, 0.25, 0.5, 0.75, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate USD quantiles per status (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    usd = to_usd().cast("double")
    qs = list(quantiles)
    per_status = (invoices.where(F.col("status").isNotNull() & F.col("amount").isNotNull()
                                 & F.col("fx_rate").isNotNull())
                  .groupBy("status")
                  .agg(F.percentile_approx(usd, qs, accuracy).alias("__values"),
                       F.count(F.lit(1)).alias("n")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__values").alias("v"))
    return (per_status.select("status", "n", F.explode(pairs).alias("__p"))
            .select("status", F.col("__p.q").alias("q"), F.col("__p.v").alias("amount_usd"), "n"))


def heavy_organizations(invoices: DataFrame, share: float = 0.01) -> DataFrame:
    """Organizations holding at least ``share`` of the invoice rows with an organization.

    Counts are exact: a grouped count is partially aggregated in every task,
    so even an organization with a third of all rows costs one row per task
    in the shuffle.  The threshold needs the total row count, a single
    number fetched first.
    """
    rows = invoices.where(F.col("organization_id").isNotNull())
    total = rows.count()
    counts = rows.groupBy("organization_id").agg(F.count(F.lit(1)).alias("invoices"))
    return counts.where(F.col("invoices") >= F.lit(share * total)).select("organization_id", "invoices")
