"""Queries that train and apply each model on the warehouse in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.models import clusters, forecast, recommendations, returns, segments
from tallystar.sources.dataset import warehouse


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast and actual revenue per category for the last six complete months, training on earlier months."""
    return forecast.forecast_revenue(warehouse(spark, folder))


def revenue_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast revenue per category for the six months after the calendar's last complete month."""
    return forecast.forecast_revenue(warehouse(spark, folder), held_out=0).drop(
        "actual_revenue"
    )


def return_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each transaction in the last 180 days is a return, training on earlier ones."""
    return returns.score_return_risk(warehouse(spark, folder))


def missing_segment_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's segment from their purchase patterns, without using their own label."""
    return segments.predict_segments(warehouse(spark, folder))


def customer_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers to six clusters by recency, frequency and revenue."""
    return clusters.cluster_customers(warehouse(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products that each customer has not yet bought, holding out the last 180 days from training."""
    return recommendations.recommend_products(warehouse(spark, folder))
