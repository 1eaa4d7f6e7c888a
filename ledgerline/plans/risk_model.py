"""A model of the chance that an invoice ends failed.

Features: invoice type, normalized currency and payment method (one-hot),
the size of the USD amount, and the organization's history.  The history is
the organization's invoice count and its smoothed failure share over the
training invoices, leaving the invoice itself out so that no row sees its
own label.  Invoices are split by a hash of the invoice id (a fifth held
out), and a logistic regression is fitted with Spark ML on those of the rest
that have a status.  Every invoice is returned with its predicted probability
and whether it was held out, so the model can be judged on data it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalized_currency, to_usd

CATEGORIES = ["type", "currency", "payment_method"]
PRIOR_WEIGHT = 20.0


def failure_examples(invoices: DataFrame, held_out_share: int = 5) -> DataFrame:
    """Invoices with raw features, a label if they have a status, and a deterministic train/test flag."""
    return (invoices
            .select("invoice_id", "organization_id",
                    F.coalesce(F.lower(F.trim("type")), F.lit("none")).alias("type"),
                    F.coalesce(normalized_currency(), F.lit("NONE")).alias("currency"),
                    F.coalesce(F.col("payment_method"), F.lit("none")).alias("payment_method"),
                    F.log1p(F.abs(F.coalesce(to_usd().cast("double"), F.lit(0.0)))).alias("log_amount"),
                    to_usd().isNull().cast("double").alias("amount_missing"),
                    (F.col("status") == "failed").cast("double").alias("failed"),
                    (F.pmod(F.xxhash64("invoice_id"), F.lit(held_out_share)) == 0).alias("held_out")))


def is_training() -> Column:
    """Whether the model learns from an example."""
    return ~F.col("held_out") & F.col("failed").isNotNull()


def with_history(examples: DataFrame) -> DataFrame:
    """Add the organization's training invoice count and smoothed failure share."""
    train = examples.where(is_training())
    base_rate = F.lit(train.agg(F.avg("failed")).collect()[0][0] or 0.0)
    per_org = train.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("org_n"), F.sum("failed").alias("org_failed"))
    joined = examples.join(per_org, examples["organization_id"].eqNullSafe(per_org["organization_id"]),
                           "left").drop(per_org["organization_id"])
    own = F.when(is_training(), F.col("failed")).otherwise(F.lit(0.0))
    own_n = F.when(is_training(), F.lit(1)).otherwise(F.lit(0))
    n = F.coalesce(F.col("org_n"), F.lit(0)) - own_n
    failed = F.coalesce(F.col("org_failed"), F.lit(0.0)) - own
    return joined.select(
        *examples.columns,
        F.log1p(n.cast("double")).alias("org_log_invoices"),
        ((failed + F.lit(PRIOR_WEIGHT) * base_rate) / (n + F.lit(PRIOR_WEIGHT))).alias("org_failure_share"))


def failure_risk(invoices: DataFrame) -> DataFrame:
    """Every invoice with its label, predicted failure probability and whether it was held out."""
    data = with_history(failure_examples(invoices))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES],
                            outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORIES]
        + ["log_amount", "amount_missing", "org_log_invoices", "org_failure_share"],
        outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(labelCol="failed", maxIter=50, regParam=0.01)]).fit(
        data.where(is_training()))
    return model.transform(data).select("invoice_id", "organization_id", F.col("failed").cast("int").alias("failed"),
                                        vector_to_array("probability").getItem(1).alias("failure_probability"), "held_out")


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean log loss on the held-out invoices, of the predictions and of always predicting the base rate."""
    scored = scored.where(F.col("held_out") & F.col("failed").isNotNull())
    p = F.greatest(F.least(F.col("failure_probability"), F.lit(1 - 1e-12)), F.lit(1e-12))
    y = F.col("failed")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    rate = scored.agg(F.avg("failed")).collect()[0][0]
    base = -(y * F.log(F.lit(rate)) + (1 - y) * F.log(F.lit(1 - rate)))
    return scored.agg(F.avg(loss).alias("model_log_loss"), F.avg(base).alias("base_rate_log_loss"),
                      F.count(F.lit(1)).alias("held_out"))
