"""Customer identity, value and retention analytics. Returns count as activity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    count,
    datediff,
    desc,
    expr,
    first,
    greatest,
    lag,
    lit,
    lower,
    to_json,
    trunc,
    when,
    year,
    zeroifnull,
)

from tallystar.functions.dates import month_index, period_label
from tallystar.functions.ratios import money_sum, ratio
from tallystar.operators.components import connected_components
from tallystar.operators.joins import join_lookup_tables
from tallystar.operators.ranking import running_totals
from tallystar.operators.reshape import fill_gaps, stack_rows
from tallystar.schema import CUSTOMER, FACT, TOTAL_MONEY_TYPE
from tallystar.sources.scratch import stage
from tallystar.star import Star

CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")
RFM_SCORE_LEVELS = 5
ROLLING_WINDOW_DAYS = 30


def summarize_customer_activity(star: Star) -> DataFrame:
    """Return each customer's recency in days as of the last calendar date, transaction count and revenue."""
    return (
        star.facts("date")
        .groupBy("customer_id")
        .agg(
            datediff(star.last_day, F.max("date")).alias("recency_days"),
            count("*").alias("transactions"),
            money_sum("net_revenue").alias("revenue"),
        )
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly active customers, retention and revenue per cohort (month of first transaction).

    Facts are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    customer_months = (
        star.facts("date")
        .groupBy("customer_id", trunc("date", "month").alias("month"))
        .agg(F.sum("net_revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_months = customer_months.groupBy("cohort", "month").agg(
        count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_months.select(
        period_label(F.col("cohort"), "month").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def revenue_pareto(star: Star) -> DataFrame:
    """Rank customers with positive revenue and assign ABC classes by the revenue share of those ranked above them."""
    customers = (
        star[FACT]
        .groupBy("customer_id")
        .agg(money_sum("net_revenue").alias("revenue"))
        .where("revenue > 0")
    )
    amounts = {"position": lit(1), "cumulative_revenue": F.col("revenue")}
    ranked = running_totals(customers, [desc("revenue"), "customer_id"], amounts)
    cumulative = F.col("cumulative_revenue").cast(TOTAL_MONEY_TYPE)
    total = F.col("final_cumulative_revenue").cast(TOTAL_MONEY_TYPE)
    prior_sum = cumulative - F.col("revenue")
    abc_class = (
        when(prior_sum < total * CLASS_A_SHARE, "A")
        .when(prior_sum < total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "revenue",
        "position",
        cumulative.alias("cumulative_revenue"),
        ratio(cumulative, total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def rfm_scores(star: Star) -> DataFrame:
    """Assign recency, frequency and monetary quintile scores (1 to 5) by the share of customers ranked strictly lower.

    The four exact cut points of each score are computed from a distributed cumulative histogram. Only those twelve
    values are collected to the driver, and customers are then scored without a shuffle, regardless of ties.
    """
    customers = stage(summarize_customer_activity(star))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("transactions"),
        "monetary_score": zeroifnull("revenue"),
    }
    values = stack_rows(
        {name: [col.cast(TOTAL_MONEY_TYPE)] for name, col in metrics.items()},
        ["score", "merit"],
    )
    histogram = customers.select(values).groupBy("score", "merit").count()
    cumulative = running_totals(
        histogram, ["merit"], {"up_to": F.col("count")}, within=["score"]
    )
    quintiles_reached = expr(f"up_to * {RFM_SCORE_LEVELS} DIV final_up_to")
    cut_exprs = [
        F.min(when(quintiles_reached >= q, F.col("merit")))
        for q in range(1, RFM_SCORE_LEVELS)
    ]
    cut_points = dict(cumulative.groupBy("score").agg(array(*cut_exprs)).collect())

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > cut_point).cast("int")
                for cut_point in cut_points.get(name, [])
            ),
            lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def rolling_active_customers(star: Star) -> DataFrame:
    """Compute exact daily, trailing 30-day and year-to-date distinct customer counts per segment and day.

    Each active customer-day emits +1 and -1 deltas on the dates the customer enters and leaves each count. Running
    sums of the deltas give the counts without exploding a purchase into every day it covers. Each window partition
    has at most one row per day.
    """
    day, prev_day = F.col("date"), F.col("previous")
    customer_days = (
        star.facts("date")
        .select("customer_id", "date")
        .distinct()
        .withColumn(
            "previous",
            lag("date").over(Window.partitionBy("customer_id").orderBy("date")),
        )
        .join(star[CUSTOMER].select("customer_id", "segment"), "customer_id")
    )
    next_year = add_months(trunc(day, "year"), 12)
    # Intervals are half-open, [start, end), and start no earlier than the end of the customer's previous interval.
    intervals = {
        "active_day": [day, day + 1],
        "active_30d": [
            greatest(day, prev_day + ROLLING_WINDOW_DAYS),
            day + ROLLING_WINDOW_DAYS,
        ],
        "active_ytd": [
            when(year(prev_day) == year(day), next_year).otherwise(day),
            next_year,
        ],
    }
    deltas = (
        customer_days.select(
            "segment", stack_rows(intervals, ["count", "enters", "leaves"])
        )
        .where("enters < leaves")
        .selectExpr(
            "segment", "count", "stack(2, enters, 1, leaves, -1) AS (date, change)"
        )
        .where(day <= star.last_day)
        .groupBy("segment", "date")
        .agg(
            *[
                F.sum(when(F.col("count") == name, F.col("change"))).alias(name)
                for name in intervals
            ]
        )
    )
    daily_deltas = fill_gaps(deltas, ["segment"], "date", star.first_day, star.last_day)
    running_window = Window.partitionBy("segment").orderBy("date")
    return daily_deltas.withColumns(
        {name: zeroifnull(F.sum(name).over(running_window)) for name in intervals}
    )


def find_duplicate_customers(sales: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by a case-insensitive match on name, city and state.

    Each id is linked only to the lowest id with the same signature, so a very common signature adds one edge per id
    rather than one per pair.
    """
    match_columns = ("customer_name", "city", "state")
    is_complete = expr(" AND ".join(f"{name} != ''" for name in match_columns))
    signature = when(is_complete, to_json(array(*map(lower, match_columns))))
    signatures = stage(
        sales.select("customer_id", signature.alias("signature")).distinct()
    )

    matchable = signatures.where("signature IS NOT NULL")
    groups = matchable.groupBy("signature").agg(
        F.min("customer_id").alias("lowest_id"), count("*").alias("ids")
    )
    edges = join_lookup_tables(
        matchable, {"signature": groups.where("ids > 1")}, spread_by="customer_id"
    )
    roots = connected_components(edges.select("customer_id", "lowest_id")).toDF(
        "customer_id", "group_id"
    )

    group_sizes = stage(
        roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    )
    group_members = join_lookup_tables(
        roots, {"group_id": group_sizes}, spread_by="customer_id"
    ).unionByName(group_sizes.withColumn("customer_id", F.col("group_id")))
    return (
        signatures.select("customer_id")
        .distinct()
        .join(group_members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            "group_size",
        )
        .fillna(1, "group_size")
    )
