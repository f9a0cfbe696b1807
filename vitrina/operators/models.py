"""Learned and statistical estimates: category prediction, cancellation risk, demand forecast.

All three train and score with Spark ML or plain aggregations, so data never leaves
the cluster: Naive Bayes and logistic regression fit with distributed aggregations,
and the forecast is a weighted sum per variant.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import status_key
from ..session import cut_lineage
from .catalog import chosen_inventory
from .stock import detect_cancellations


def holdout(key_col: str, percent: int = 20, seed: int = 7):
    """True for the rows held out for evaluation: a hash of the key, stable across runs."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key_col)), F.lit(100)) < F.lit(percent)


# ---- product category from text -----------------------------------------------------------

def classify_product_category(products: DataFrame, categories: DataFrame, features: int = 1 << 14) -> DataFrame:
    """Predict each product's category from its name and description.

    Words are hashed into term counts, weighted by inverse document frequency and fed
    to a multinomial logistic regression.  Trained on products whose stored category
    exists, excluding a hashed 20% held out; every product is scored.  Output:
    product_id, category_id, predicted_category_id, confidence, held_out.
    """
    known = categories.select(F.col("id").alias("category_id")).distinct()
    text = F.concat_ws(" ", F.col("name"), F.coalesce(F.col("description"), F.lit("")))
    docs = products.select(F.col("id").alias("product_id"), "category_id", text.alias("text"),
                           holdout("id").alias("held_out"))
    labelled = docs.join(known, "category_id", "left_semi").withColumn("label", F.col("category_id").cast("double"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=40,
                           regParam=0.05, elasticNetParam=0.0),
    ])
    model = pipeline.fit(labelled.where(~F.col("held_out")))
    scored = model.transform(docs)
    return scored.select("product_id", "category_id", F.col("prediction").cast("int").alias("predicted_category_id"),
                         F.array_max(vector_to_array("probability")).alias("confidence"), "held_out")


# ---- cancellation risk --------------------------------------------------------------------

PAYMENT_METHODS_COL = "payment_method"


def order_features(current: DataFrame, changes: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Facts known when an order is placed, one row per current order, with its label.

    label: 1 if the feed ever cancels the order, 0 if it reached completed without a
    cancellation, NULL while unknown.
    """
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                          F.sum("quantity").cast("double").alias("units"),
                                          F.countDistinct("variant_id").alias("variants"))
    first = (changes.groupBy("order_id")
             .agg(F.min_by(F.struct("status", "payment_method", "discount_code", "shipping_address_json",
                                    "created_at"), "change_id").alias("_f"),
                  F.max(F.when(status_key("status") == "completed", 1)).alias("_completed")))
    cancelled = (detect_cancellations(changes).select("order_id").distinct().withColumn("_cancel", F.lit(1)))
    inserted_cancelled = first.where(status_key("_f.status") == "cancelled").select("order_id")
    u = users.select(F.lower("id").alias("_u"), F.col("email_verified").cast("double").alias("verified"),
                     F.col("created_at").alias("_user_created"))
    base = (current.select("order_id", "user_id", "status", "total")
            .join(first, "order_id", "left").join(lines, "order_id", "left")
            .join(cancelled.unionByName(inserted_cancelled.withColumn("_cancel", F.lit(1))).distinct(),
                  "order_id", "left")
            .join(u, F.lower(F.col("user_id")) == F.col("_u"), "left"))
    created = F.col("_f.created_at")
    return base.select(
        "order_id", "user_id", "status", "total",
        F.coalesce(F.col("_f.payment_method"), F.lit("unknown")).alias(PAYMENT_METHODS_COL),
        F.col("total").cast("double").alias("f_total"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("f_lines"),
        F.coalesce("units", F.lit(0.0)).alias("f_units"),
        F.coalesce("variants", F.lit(0)).cast("double").alias("f_variants"),
        F.col("_f.discount_code").isNotNull().cast("double").alias("f_coupon"),
        F.col("_f.shipping_address_json").isNull().cast("double").alias("f_no_address"),
        F.hour(created).cast("double").alias("f_hour"),
        F.dayofweek(created).cast("double").alias("f_weekday"),
        F.coalesce("verified", F.lit(0.0)).alias("f_verified"),
        F.col("_u").isNull().cast("double").alias("f_unknown_user"),
        F.when(F.col("_cancel") == 1, 1.0).when(F.col("_completed") == 1, 0.0).alias("label"))


FEATURES = ["f_total", "f_lines", "f_units", "f_variants", "f_coupon", "f_no_address", "f_hour", "f_weekday",
            "f_verified", "f_unknown_user"]


def risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=PAYMENT_METHODS_COL, outputCol="pm_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pm_index"], outputCols=["pm_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["pm_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def cancellation_risk_scores(features: DataFrame) -> tuple[DataFrame, float]:
    """(scores of pending orders, held-out area under ROC) from a logistic regression.

    Trained on orders with a known outcome, minus a hashed 20% used to measure the model.
    """
    # Every pass of the fit, the measurement and the scoring would join the tables again.
    features = cut_lineage(features)
    known = features.where(F.col("label").isNotNull())
    model = risk_pipeline().fit(known.where(~holdout("order_id")))
    test = model.transform(known.where(holdout("order_id")))
    auc = float("nan")
    if not test.isEmpty():
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    pending = features.where(status_key("status") == "pending")
    scored = model.transform(pending).select(
        "order_id", "user_id", "total", F.element_at(vector_to_array("probability"), 2).alias("risk"))
    return scored, auc


# ---- demand forecast ----------------------------------------------------------------------

def forecast_variant_demand(items: DataFrame, changes: DataFrame, inventory: DataFrame, alpha: float = 0.3,
                            window_weeks: int = 12, lead_weeks: float = 1.0, z: float = 1.65) -> DataFrame:
    """Next-week units per variant by exponentially weighted weekly demand, and a reorder point.

    Weekly units are aggregated per (variant, week of order creation).  With T the last
    week in the data, week T-k weighs alpha (1-alpha)^k over the last ``window_weeks``
    weeks, weeks without sales counting as zero; weights are normalised to sum to one.
    The suggested reorder point covers the lead time plus ``z`` standard deviations.
    """
    created = changes.groupBy("order_id").agg(F.min_by("created_at", "change_id").alias("created_at"))
    week = F.date_trunc("week", F.col("created_at"))
    weekly = (items.select("order_id", "variant_id", "quantity").join(created, "order_id")
              .groupBy("variant_id", week.alias("week")).agg(F.sum("quantity").cast("double").alias("units")))
    # The last week is one scalar, read once from the weekly aggregate.
    last_week = weekly.agg(F.max("week")).first()[0]
    if last_week is None:
        last_week = "1970-01-01"
    t = F.lit(last_week).cast("timestamp")
    age = F.floor((F.unix_seconds(t) - F.unix_seconds("week")) / F.lit(7 * 86400)).cast("int")
    # Variants without recent sales stay, with a demand of zero.
    in_window = F.col("age") < window_weeks
    aged = weekly.withColumn("age", age).withColumn("_t", t).withColumn(
        "units", F.when(in_window, F.col("units")).otherwise(0.0))
    norm = sum(alpha * (1 - alpha) ** k for k in range(window_weeks))
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("age")) / F.lit(norm)
    stats = (aged.groupBy("variant_id")
             .agg(F.sum(weight * F.col("units")).alias("forecast_units"),
                  F.sum("units").alias("_s"), F.sum(F.col("units") * F.col("units")).alias("_ss"),
                  F.count_if(in_window).alias("weeks_with_sales"), F.first("_t").alias("last_week")))
    mean = F.col("_s") / F.lit(window_weeks)
    std = F.sqrt(F.greatest(F.col("_ss") / F.lit(window_weeks) - mean * mean, F.lit(0.0)))
    inv = chosen_inventory(inventory).select("variant_id", F.col("stock").alias("current_stock"), "reorder_point")
    return (stats.join(inv, "variant_id", "left")
            .select("variant_id", F.to_date("last_week").alias("last_week"), "weeks_with_sales",
                    F.round("forecast_units", 3).alias("forecast_units"), F.round(std, 3).alias("weekly_std"),
                    "current_stock", "reorder_point",
                    F.ceil(F.col("forecast_units") * F.lit(lead_weeks) + F.lit(z) * std * F.lit(math.sqrt(lead_weeks)))
                    .cast("bigint").alias("suggested_reorder_point")))
