"""Models measured on held-out rows of data built here with a known signal, and on the stored tables."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.operators import models
from vitrina.plans import jobs
from vitrina.sources.schemas import SCHEMAS


def test_classifier_learns_planted_words(spark):
    # Made-up products: each category has its own garment word plus shared filler words.
    rnd = random.Random(3)
    words = {1: "vestido", 2: "bota", 3: "gorra", 4: "chaqueta"}
    filler = ["suave", "algodon", "urbano", "ligero", "color", "fibra"]
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(1, 2001):
        cat = rnd.choice(list(words))
        desc = " ".join(rnd.choice(filler) for _ in range(8))
        rows.append((i, f"{words[cat].title()} {i}", None, desc, cat, None, Decimal(10), "active", t, t))
    products = spark.createDataFrame(rows, SCHEMAS["products"])
    cats = spark.createDataFrame([(c, f"c{c}", None, None) for c in words], SCHEMAS["categories"])
    out = models.classify_product_category(products, cats)
    acc = out.where("held_out").select(F.avg((F.col("category_id") == F.col("predicted_category_id"))
                                             .cast("double"))).first()[0]
    assert acc > 0.95


def test_risk_model_ranks_planted_risk(spark):
    # Made-up order features: cash orders without an address are cancelled far more often.
    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        cash = rnd.random() < 0.5
        cancelled = rnd.random() < (0.8 if cash else 0.1)
        rows.append((i, "u", "pending" if i % 10 == 0 else "x", 100.0, "cash" if cash else "card", 100.0, 2.0, 2.0,
                     2.0, 0.0, float(cash), 12.0, 3.0, 1.0, 0.0, None if i % 10 == 0 else float(cancelled)))
    cols = ("order_id long, user_id string, status string, total double, payment_method string, "
            + ", ".join(f"{c} double" for c in models.FEATURES) + ", label double")
    feats = spark.createDataFrame(rows, cols)
    scores, auc = models.cancellation_risk_scores(feats)
    assert auc > 0.8
    assert scores.count() == 400
    assert scores.where((F.col("risk") < 0) | (F.col("risk") > 1)).isEmpty()


def test_forecast_of_steady_demand(spark):
    # Made-up history: one variant sells 5 units every week for 20 weeks.
    start = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    changes, items = [], []
    for w in range(20):
        t = start + dt.timedelta(weeks=w, hours=1)
        changes.append((w, w, "u", None, None, None, None, Decimal(10), "paid", None, t, t))
        items.append((w, w, 9, 5, Decimal(2)))
    inv = spark.createDataFrame([(9, 100, 10, start)], SCHEMAS["inventory"])
    out = models.forecast_variant_demand(spark.createDataFrame(items, SCHEMAS["order_items"]),
                                         spark.createDataFrame(changes, SCHEMAS["shop_orders"]), inv).first()
    assert abs(out.forecast_units - 5.0) < 1e-6 and out.weekly_std == 0.0 and out.suggested_reorder_point == 5


def test_models_run_on_stored_tables(spark, sf0001):
    assert jobs.classify_product_category(spark, sf0001).count() > 0
    risk = jobs.cancellation_risk_scores(spark, sf0001)
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).isEmpty()
    assert jobs.forecast_variant_demand(spark, sf0001).where(F.col("forecast_units") < 0).isEmpty()


def test_order_features_are_computed_once(spark):
    # Made-up order features; each computed row is counted.
    seen = spark.sparkContext.accumulator(0)

    def count(total):
        seen.add(1)
        return total

    cols = ["order_id", "user_id", "status", "total", "payment_method", *models.FEATURES, "label"]
    rows = spark.range(400).select(
        F.col("id").alias("order_id"), F.lit("u").alias("user_id"), F.when(F.col("id") % 4 == 0, "pending").otherwise("x").alias("status"),
        F.lit(1.0).alias("total"), F.lit("card").alias("payment_method"),
        *[F.udf(count, "double")((F.col("id") % 7).cast("double")).alias(c) if c == "f_total" else (F.col("id") % 5).cast("double").alias(c)
          for c in models.FEATURES],
        F.when(F.col("id") % 4 > 0, (F.col("id") % 4 - 1) % 2).cast("double").alias("label"))
    scores, _ = models.cancellation_risk_scores(rows.select(*cols))
    assert scores.count() == 100 and seen.value == 400
