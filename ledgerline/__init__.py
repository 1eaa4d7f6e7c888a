"""ledgerline: billing analytics on Spark.

Turns raw organization and invoice tables into an organization dimension, a
stand-in invoice date per parent invoice, and a gap-free daily fact per
organization with USD amounts by invoice status, running totals, balances and
day-on-day ratios; runs data-quality checks on those tables and turns failing
tagged checks into alert rows.  Everything is expressed with the DataFrame API
so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
