"""Who will buy in the next days: a logistic regression on how often and how lately customers bought."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.warehouse import Warehouse
from tillroll.sources.tables import store_once

FEATURES = ("log_invoices", "log_days_since", "log_days_known")
_LEAST = 1e-6  # probabilities stay this far from 0 and 1


def customer_features(visits: DataFrame, start: dt.date) -> DataFrame:
    """Features of every customer with a purchase before ``start``, from nothing later.

    ``visits`` holds customer_id, full_date and invoice_no.
    """
    eve = F.date_sub(F.lit(start), 1)
    seen = visits.where(F.col("full_date") < F.lit(start)).groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("invoices"), F.max("full_date").alias("last"), F.min("full_date").alias("first")
    )
    return seen.select(
        "customer_id",
        F.log1p("invoices").alias("log_invoices"),
        F.log1p(F.datediff(eve, "last")).alias("log_days_since"),
        F.log1p(F.datediff(eve, "first")).alias("log_days_known"),
    )


def with_outcome(features: DataFrame, visits: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Add ``bought``: whether the customer has a purchase in the ``days`` from ``start``."""
    end = start + dt.timedelta(days=days)
    buyers = visits.where((F.col("full_date") >= F.lit(start)) & (F.col("full_date") < F.lit(end))).select("customer_id").distinct()
    return features.join(buyers.withColumn("bought", F.lit(True)), "customer_id", "left").withColumn(
        "bought", F.coalesce("bought", F.lit(False))
    )


def predict_purchases(visits: DataFrame, start: dt.date, days: int) -> DataFrame:
    """customer_id and probability of a purchase in the ``days`` from ``start``.

    The model learns from the ``days`` before ``start``, seen from their eve.  Without
    buyers and others to learn from, everybody gets the smoothed share of buyers.
    """
    earlier = start - dt.timedelta(days=days)
    training = store_once(with_outcome(customer_features(visits, earlier), visits, earlier, days), "propensity-training")
    seen = training.agg(F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("buyers")).first()
    scored = customer_features(visits, start)
    if seen["buyers"] in (0, seen["n"]):
        return scored.select("customer_id", F.lit((seen["buyers"] + 1) / (seen["n"] + 2)).alias("probability"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = vectors.transform(training).withColumn("label", F.col("bought").cast("double"))
    model = LogisticRegression(maxIter=100, tol=1e-8).fit(labelled)
    chance = vector_to_array("probability")[1]
    return model.transform(vectors.transform(scored)).select(
        "customer_id", F.least(F.greatest(chance, F.lit(_LEAST)), F.lit(1 - _LEAST)).alias("probability")
    )


def purchase_propensity(wh: Warehouse, days: int = 30) -> DataFrame:
    """Predictions for the last ``days`` of sales ('test', with what happened) and for those after them ('next')."""
    last = wh.dim_date.agg(F.max("full_date")).first()[0]
    visits = (
        wh.fact_sales_line.select("customer_key", "date_key", "invoice_no")
        .distinct()
        .join(wh.dim_date.select("date_key", "full_date"), "date_key")
        .join(wh.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .select("customer_id", "full_date", "invoice_no")
    )
    visits = store_once(visits, "visits")
    last = last or dt.date(1970, 1, 1)
    test, ahead = last - dt.timedelta(days=days - 1), last + dt.timedelta(days=1)
    tested = with_outcome(predict_purchases(visits, test, days), visits, test, days)
    coming = predict_purchases(visits, ahead, days).withColumn("bought", F.lit(None).cast("boolean"))
    return tested.withColumn("period", F.lit("test")).unionByName(coming.withColumn("period", F.lit("next"))).select(
        "period", "customer_id", "probability", "bought"
    )
