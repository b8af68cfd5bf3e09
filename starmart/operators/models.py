"""Models learned on the star schema with Spark ML.

Both train on Spark DataFrames with the distributed ML estimators; training
data is aggregated first (coordinates per customer location, one row per
order), and scoring is a ``transform`` over the whole table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def location_clusters(points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 300) -> DataFrame:
    """Lloyd's k-means of (lat, lng) points with plain Euclidean distance.

    Identical coordinates are collapsed into one weighted point first, which
    keeps training small whatever the number of customers. Iterates until no
    center moves by more than 1e-9 degrees, so every point is nearest its own
    center and each center is the mean of its points; raises if no start gets there. Output: ``cluster_id``, ``center_lat``,
    ``center_lng`` and ``customers`` (points per cluster).
    """
    weighted = points.groupBy("lat", "lng").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    features = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(weighted)
    distinct_points = weighted.count()
    k_eff = max(1, min(k, distinct_points))
    attempts = 5
    for attempt in range(attempts):
        model = KMeans(
            k=k_eff, seed=seed + attempt, maxIter=max_iter, tol=1e-9, weightCol="weight", featuresCol="features"
        ).fit(features)
        assigned = model.transform(features)
        sizes = assigned.groupBy("prediction").agg(F.sum("weight").alias("w"))
        if model.summary.numIter < max_iter and sizes.count() == k_eff:
            break
    else:
        raise RuntimeError(f"No stable clustering into {k_eff} groups after {attempts} starts of {max_iter} steps")
    # Centers are recomputed as exact weighted means of their final points.
    clusters = assigned.groupBy(F.col("prediction").alias("cluster")).agg(
        (F.sum(F.col("lat") * F.col("weight")) / F.sum("weight")).alias("center_lat"),
        (F.sum(F.col("lng") * F.col("weight")) / F.sum("weight")).alias("center_lng"),
        F.sum("weight").cast("long").alias("customers"),
    )
    return clusters.select(F.col("cluster").cast("int").alias("cluster_id"), "center_lat", "center_lng", "customers")


# Features known at purchase time.
NUMERIC_FEATURES = [
    "promised_days",
    "purchase_month",
    "purchase_weekday",
    "item_count",
    "item_value",
    "freight_value",
    "weight_g",
    "volume_cm3",
]
CATEGORICAL_FEATURES = ["customer_state", "seller_state"]


def order_features(
    orders: DataFrame, live_items: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """One row per current order with the features known when it was placed.

    Items are aggregated per order before joining, so the largest seller's
    rows are combined map-side.
    """
    items = live_items.join(
        products.select(
            "product_id",
            "product_weight_g",
            (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("_volume"),
        ),
        "product_id",
        "left",
    ).join(sellers.select("seller_id", F.col("seller_state")), "seller_id", "left")
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("double").alias("item_value"),
        F.sum("freight_value").cast("double").alias("freight_value"),
        F.sum("product_weight_g").alias("weight_g"),
        F.sum("_volume").alias("volume_cm3"),
        F.min("seller_state").alias("seller_state"),
    )
    purchase = F.col("order_purchase_timestamp")
    base = orders.select(
        "order_id",
        "customer_id",
        "delivery_delay_flag",
        F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date(purchase)).alias("promised_days"),
        F.month(purchase).alias("purchase_month"),
        F.dayofweek(purchase).alias("purchase_weekday"),
    )
    return (
        base.join(per_order, "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .fillna(0.0, subset=["item_value", "freight_value", "weight_g", "volume_cm3"])
        .fillna(0, subset=["item_count"])
        .fillna(-1, subset=["promised_days"])
        .fillna("unknown", subset=CATEGORICAL_FEATURES)
    )


def late_delivery_risk(features: DataFrame, seed: int = 11) -> DataFrame:
    """Probability that each order arrives after its estimate.

    Trained with gradient-boosted trees on orders already delivered (label 1
    when delayed), then applied to every order. Scores depend only on the
    features, so identical orders score identically.
    """
    training = features.where(F.col("delivery_delay_flag").isin("on_time", "delayed")).withColumn(
        "label", (F.col("delivery_delay_flag") == "delayed").cast("double")
    )
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=5, seed=seed)
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(training)
    scored = model.transform(features)
    return scored.select(
        "order_id", vector_to_array(F.col("probability"))[1].alias("late_probability")
    )
