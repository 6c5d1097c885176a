"""The tables behind the three report pages: overview, sales analysis, and customers and products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallystar.functions.ratios import money_sum, ratio
from tallystar.operators.reshape import stack_rows, union_all
from tallystar.reporting.measures import FACT_COUNT, summarize
from tallystar.reporting.slices import evaluate
from tallystar.schema import CUSTOMER, FACT, PRODUCT
from tallystar.star import ATTRIBUTES, Star

HEADLINE_MEASURES = ("revenue", "gross_profit", "margin", "transactions")
YOY_MEASURES = ("revenue_yoy", "profit_yoy", "margin_yoy", "transactions_yoy")
CAPTION_MEASURES = (
    "revenue_label",
    "profit_label",
    "margin_label",
    "transactions_label",
)
CARD_GRAINS = ("month", "quarter", "year")

DETAIL_COLUMNS = (
    "sale_id",
    "date",
    "year_month",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "customer_state",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "seller_id",
    "seller_name",
    "seller_team",
    "region",
    "state",
    "channel",
    "order_status",
    "net_quantity",
    "discount_pct",
    "net_revenue",
    "gross_profit",
)


def cards(
    star: Star,
    by: Sequence[str] = (),
    measures: Sequence[str] = HEADLINE_MEASURES + YOY_MEASURES + CAPTION_MEASURES,
) -> DataFrame:
    """Compute the KPI card values for every month, quarter and year."""
    return evaluate(star, measures, by, CARD_GRAINS)


def _aggregate_facts(facts: DataFrame, *by: str) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("net_revenue", "gross_profit")]
    return facts.groupBy(*by).agg(*sum_exprs, count("*").alias(FACT_COUNT))


def compute_breakdowns(
    star: Star, attributes: Mapping[str, str], measures: Sequence[str]
) -> DataFrame:
    """Compute revenue, profit and transaction measures by each attribute, for facts matching all dimensions used.

    Facts are pre-aggregated map-side by each key in a single pass. Only the aggregates are shuffled and joined to
    the dimension attributes.
    """
    dimensions = {
        label: ATTRIBUTES[name]
        for label, name in attributes.items()
        if ATTRIBUTES[name] != FACT
    }
    axes = {
        table.key: [col(table.key), lit(None).cast("string")]
        for table in dimensions.values()
    }
    axes |= {
        label: [lit(0).cast("bigint"), col(name)]
        for label, name in attributes.items()
        if label not in dimensions
    }
    facts = star.facts(matching=list(dimensions.values()))
    totals = _aggregate_facts(
        facts.select("*", stack_rows(axes, ["axis", "id", "value"])),
        "axis",
        "id",
        "value",
    )
    name_lookup = union_all(
        star[table]
        .select(lit(table.key), table.key, lit(label), attributes[label])
        .toDF("axis", "id", "of", "name")
        for label, table in dimensions.items()
    )
    labeled_totals = totals.join(name_lookup, ["axis", "id"], "left").withColumns(
        {"dimension": coalesce("of", "axis"), "member": coalesce("name", "value")}
    )
    return summarize(labeled_totals, ["dimension", "member"], measures)


def overview_breakdowns(star: Star) -> DataFrame:
    attributes = {
        "month": "year_month",
        "product": "product_name",
        "category": "category",
        "region": "region",
        "seller": "seller_name",
    }
    return compute_breakdowns(star, attributes, HEADLINE_MEASURES)


def sales_breakdowns(star: Star) -> DataFrame:
    attributes = {
        "region": "region",
        "state": "state",
        "category": "category",
        "channel": "channel",
        "month": "year_month",
    }
    return compute_breakdowns(star, attributes, ["revenue", "gross_profit", "margin"])


def discount_vs_revenue(star: Star) -> DataFrame:
    return evaluate(
        star, ["revenue", "gross_revenue", "transactions"], ["discount_pct"]
    )


def customer_product_breakdowns(star: Star) -> DataFrame:
    """Compute measures by customer, segment, segment per month and product.

    Facts are pre-aggregated by customer and month before the customer join. Product totals need no further join.
    """
    facts = star.facts("year_month", matching=[CUSTOMER, PRODUCT])
    group_keys = ["dimension", "member"]
    monthly_totals = _aggregate_facts(facts, "customer_id", "year_month").join(
        star[CUSTOMER], "customer_id"
    )
    member_exprs = {
        "customer": [expr("string(customer_id)")],
        "segment": [col("segment")],
        "segment_month": [expr("concat(segment, '|', year_month)")],
    }
    measures = ["revenue", "gross_profit", "transactions", "active_customers"]
    product_totals = summarize(facts, ["product_id"], measures).selectExpr(
        "'product'", "string(product_id)", *measures
    )
    return summarize(
        monthly_totals.select("*", stack_rows(member_exprs, group_keys)),
        group_keys,
        measures,
    ).union(product_totals)


def price_vs_profit(star: Star) -> DataFrame:
    product_metrics = (
        star[FACT]
        .groupBy("product_id")
        .agg(
            ratio(F.sum("unit_price"), count("unit_price")).alias("avg_unit_price"),
            money_sum("gross_profit").alias("gross_profit"),
            F.sum("net_quantity").alias("units"),
        )
    )
    return (
        star[PRODUCT]
        .select("product_id", "product_name")
        .join(product_metrics, "product_id")
    )


def drill_through(star: Star, filters: Mapping | None = None) -> DataFrame:
    """Return one denormalized row per sale matching ``filters``, as the detail for a report figure."""
    return star.facts(*DETAIL_COLUMNS, where=filters).select(*DETAIL_COLUMNS)


PAGE_TABLES = {
    "overview_cards": cards,
    "overview_breakdowns": overview_breakdowns,
    "sales_breakdowns": sales_breakdowns,
    "discount_vs_revenue": discount_vs_revenue,
    "customer_product_breakdowns": customer_product_breakdowns,
    "price_vs_profit": price_vs_profit,
}
