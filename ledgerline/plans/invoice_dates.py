"""Stand-in invoice dates: one per parent invoice, generated once and frozen.

Invoices carry no date.  Each parent invoice gets a day 2 to 101 days after
the creation day of the earliest-created organization among its invoices;
the offset is a hash of a seed and the parent id, so it is the same on every
run, partitioning and scale.  The mapping is stored once (frozen) and every
later build of the daily fact dates invoices from that stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import day_offset, parse_created_ts
from ledgerline.sources.tables import freeze


def earliest_creation_per_id(organizations: DataFrame) -> DataFrame:
    """``organization_id, created_date_ts``: the least parsed time per id.

    NULL when none of the id's rows parses.  One row per non-NULL id, so it is
    the small side of the joins below.
    """
    return (organizations.where(F.col("organization_id").isNotNull())
            .groupBy("organization_id")
            .agg(F.min(parse_created_ts("created_date")).alias("created_date_ts")))


def invoice_organizations(invoices: DataFrame, organizations: DataFrame) -> DataFrame:
    """Each invoice with the creation time of every organization row of its id.

    A left join: unknown and NULL organizations keep the invoice with a NULL
    time, and a repeated organization id gives one row per copy.
    """
    orgs = organizations.where(F.col("organization_id").isNotNull()).select(
        "organization_id", parse_created_ts("created_date").alias("created_date_ts"))
    return (invoices.select("invoice_id", "parent_invoice_id", "organization_id")
            .join(orgs, "organization_id", "left")
            .select("invoice_id", "parent_invoice_id", "organization_id", "created_date_ts"))


def invoice_dates(invoices: DataFrame, organizations: DataFrame, seed: int = 42) -> DataFrame:
    """``parent_invoice_id, random_date``: one row per parent (NULL parents form one).

    The anchor is the earliest creation time over the organizations of the
    parent's invoices.  The invoices are first reduced to distinct
    (parent, organization) pairs, which a partial aggregation does before any
    shuffle, then joined to one row per organization, so a hot organization
    contributes at most one row per parent.
    """
    pairs = invoices.select("parent_invoice_id", "organization_id").distinct()
    anchored = (pairs.join(earliest_creation_per_id(organizations), "organization_id", "left")
                .groupBy("parent_invoice_id")
                .agg(F.min("created_date_ts").alias("anchor_ts")))
    return anchored.select(
        "parent_invoice_id",
        F.date_add(F.to_date("anchor_ts"), day_offset("parent_invoice_id", seed)).alias("random_date"))


def attach_dates(invoices: DataFrame, date_map: DataFrame) -> DataFrame:
    """Inner join of invoices to the frozen map by parent; NULL parents never match."""
    mapping = date_map.where(F.col("parent_invoice_id").isNotNull())
    return invoices.where(F.col("parent_invoice_id").isNotNull()).join(
        mapping, "parent_invoice_id", "inner")


def freeze_invoice_dates(invoices: DataFrame, organizations: DataFrame, location: str,
                         seed: int = 42) -> DataFrame:
    """Store the generated mapping at ``location`` unless a copy exists; return the copy."""
    return freeze(invoice_dates(invoices, organizations, seed), location)


def extend_date_map(date_map: DataFrame, invoices: DataFrame, organizations: DataFrame, seed: int = 42) -> DataFrame:
    """The frozen map as it is, plus a date for every parent invoice that it lacks.

    ``parent_invoice_id, random_date, added``; a NULL parent counts as a value.
    """
    frozen = date_map.select("parent_invoice_id", "random_date",
                             F.col("added") if "added" in date_map.columns else F.lit(False).alias("added"))
    known = frozen.select(F.col("parent_invoice_id").alias("__known"))
    missing = invoice_dates(invoices, organizations, seed).join(
        known, F.col("parent_invoice_id").eqNullSafe(F.col("__known")), "left_anti")
    return frozen.unionByName(missing.select("parent_invoice_id", "random_date", F.lit(True).alias("added")))
