"""Customer clustering by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallystar.analytics.customers import summarize_customer_activity
from tallystar.sources.scratch import stage
from tallystar.star import Star

NUM_CLUSTERS = 6
SEED = 7


def cluster_customers(star: Star, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Run k-means on RFM features, log-transformed and standardised so a few very large accounts do not dominate."""
    customers = stage(summarize_customer_activity(star))
    log_features = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "transactions", "revenue")
    ]
    stat_exprs = [
        struct(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in log_features
    ]
    num_customers, *feature_stats = customers.agg(count("*"), *stat_exprs).first()
    if not num_customers:
        return customers.withColumn("cluster_id", lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=SEED, tol=0.01, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
