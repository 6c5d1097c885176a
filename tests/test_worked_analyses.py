"""Test the analytical queries on six synthetic fact rows against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallystar.catalog import QUERIES
from tests.builders import (
    make_fact,
    add_row_numbers,
    make_raw_sale,
    make_small_warehouse,
    write_dataset,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

RETURNED_ORDER_FIELDS = {"order_status": "Devolvido", "net_quantity": -1}
FACTS = [
    make_fact("A", date(2023, 12, 10), "100", "40"),
    make_fact("B", date(2024, 1, 5), "360", "60", net_quantity=3, seller_id=2),
    make_fact("C", date(2024, 1, 8), "-120", "-20", **RETURNED_ORDER_FIELDS),
    make_fact(
        "D", date(2023, 12, 20), "50", "10", customer_id=2, product_id=2, channel="Site"
    ),
    make_fact(
        "E", date(2024, 2, 1), "10", "10", customer_id=3, product_id=3, channel="Site"
    ),
    make_fact(
        "F",
        date(2024, 2, 2),
        "0",
        "0",
        customer_id=3,
        product_id=2,
        **RETURNED_ORDER_FIELDS,
    ),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = make_small_warehouse(
        FACTS,
        date(2023, 12, 1),
        date(2024, 2, 10),
        wh_customer=[
            (customer_id, "Ana", segment, "Recife", "PE")
            for customer_id, segment in enumerate("XXY", 1)
        ],
        wh_product=[
            (1, "Mouse", "Tech", "Wired"),
            (2, "Mouse", "Tech", "Wireless"),
            (3, "Desk", "Office", "Tables"),
        ],
        wh_seller=[(1, "Rui", "A"), (2, "Eva", "A")],
    )
    dataset_dir = write_dataset(tmp_path_factory.mktemp("analyses"), **tables)
    return lambda name: QUERIES[name](spark, dataset_dir)


EXPECTED = {
    "overview_breakdowns": [
        ("month", "2023-12", 150, 50, 1 / 3, 2),
        ("month", "2024-01", 240, 40, 1 / 6, 2),
        ("month", "2024-02", 10, 10, 1.0, 2),
        ("product", "Mouse", 390, 90, 9 / 39, 5),
        ("product", "Desk", 10, 10, 1.0, 1),
        ("category", "Tech", 390, 90, 9 / 39, 5),
        ("category", "Office", 10, 10, 1.0, 1),
        ("region", "Nordeste", 400, 100, 0.25, 6),
        ("seller", "Rui", 40, 40, 1.0, 5),
        ("seller", "Eva", 360, 60, 1 / 6, 1),
    ],
    "sales_breakdowns": [
        ("region", "Nordeste", 400, 100, 0.25),
        ("state", "PE", 400, 100, 0.25),
        ("category", "Tech", 390, 90, 9 / 39),
        ("category", "Office", 10, 10, 1.0),
        ("channel", "Loja", 340, 80, 8 / 34),
        ("channel", "Site", 60, 20, 1 / 3),
        ("month", "2023-12", 150, 50, 1 / 3),
        ("month", "2024-01", 240, 40, 1 / 6),
        ("month", "2024-02", 10, 10, 1.0),
    ],
    "customer_product_breakdowns": [
        ("customer", "1", 340, 80, 3, 1),
        ("customer", "2", 50, 10, 1, 1),
        ("customer", "3", 10, 10, 2, 1),
        ("segment", "X", 390, 90, 4, 2),
        ("segment", "Y", 10, 10, 2, 1),
        ("product", "1", 340, 80, 3, 1),
        ("product", "2", 50, 10, 2, 2),
        ("product", "3", 10, 10, 1, 1),
        ("segment_month", "X|2023-12", 150, 50, 2, 2),
        ("segment_month", "X|2024-01", 240, 40, 2, 1),
        ("segment_month", "Y|2024-02", 10, 10, 2, 1),
    ],
    "customer_cohort_retention": [
        ("2023-12", 0, 2, 2, 1.0, 150),
        ("2023-12", 1, 2, 1, 0.5, 240),
        ("2024-02", 0, 1, 1, 1.0, 10),
    ],
    "customer_rfm_scores": [
        (1, 33, 3, 340, 2, 4, 4),
        (2, 52, 1, 50, 1, 1, 2),
        (3, 8, 2, 10, 4, 2, 1),
    ],
    "customer_revenue_pareto": [
        (1, 340, 1, 340, 0.85, "A"),
        (2, 50, 2, 390, 0.975, "B"),
        (3, 10, 3, 400, 1.0, "C"),
    ],
    "price_volume_bridge": [
        ("Tech", 2024, 90, 100.0, 40.0, -50),
        ("Office", 2024, 10, 0.0, 0.0, 10),
    ],
    "return_sale_matching": [
        ("C", 1, 1, date(2024, 1, 8), 120, "B", date(2024, 1, 5), 2, 3),
        ("F", 3, 2, date(2024, 2, 2), 0, None, None, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name).collect(), EXPECTED[name])


def test_cube_subtotals_count_distinct_customers(run):
    subtotals_df = run("measures_cube").where(
        "region IS NULL AND category IS NULL AND (year IS NULL OR channel IS NULL)"
    )
    assert collect_sorted_rows(
        subtotals_df,
        "year",
        "channel",
        "revenue",
        "units",
        "transactions",
        "active_customers",
    ) == [
        (2023, None, 150, 2, 2, 2),
        (2024, None, 250, 2, 4, 2),
        (None, "Loja", 340, 2, 4, 2),
        (None, None, 400, 4, 6, 3),
        (None, "Site", 60, 2, 2, 2),
    ]


def test_30_day_active_customer_window_spans_year_boundary(run):
    counts_by_date = {
        row[1]: row[2:]
        for row in run("running_active_customers").where("segment = 'X'").collect()
    }
    assert [counts_by_date[date(2023, 12, day)] for day in (9, 10, 20, 31)] == [
        (0, 0, 0),
        (1, 1, 1),
        (1, 2, 2),
        (0, 2, 2),
    ]
    assert [counts_by_date[date(2024, 1, day)] for day in (1, 5, 18, 19)] == [
        (0, 2, 0),
        (1, 2, 1),
        (0, 2, 1),
        (0, 1, 1),
    ]


def test_flags_revenue_more_than_five_mads_from_weekday_median(spark, tmp_path):
    monday = date(2024, 1, 1)
    revenues_by_weekday = {
        0: [10, 20, 30, 40, 50, 60, 70, 80, 145],
        1: [10, 20, 30, 40, 50, 60, 70, 80, 146],
    }
    facts = [
        make_fact(f"{weekday}-{week}", monday + timedelta(7 * week + weekday), revenue)
        for weekday, revenues in revenues_by_weekday.items()
        for week, revenue in enumerate(revenues)
    ]
    dataset_dir = write_dataset(
        tmp_path, **make_small_warehouse(facts, monday, monday + timedelta(58))
    )
    result_df = QUERIES["daily_revenue_anomalies"](spark, dataset_dir).drop(
        "region", "date"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, 0, False),
        (145, 45, 20, False),
        (146, 45, 20, True),
    ]


def test_seller_discount_effects_control_for_customer_effects(spark, tmp_path):
    sales = [(1, 1, "0.3"), (1, 1, "0.3"), (1, 2, "0.3"), (2, 2, "0.1")]
    facts = [
        make_fact(
            sale_id,
            date(2024, 1, 1),
            customer_id=customer_id,
            seller_id=seller_id,
            discount_pct=Decimal(discount),
        )
        for sale_id, (customer_id, seller_id, discount) in enumerate(sales)
    ]
    effects_df = QUERIES["seller_discount_effects"](
        spark, write_dataset(tmp_path, **make_small_warehouse(facts))
    )
    assert_same_rows(effects_df.collect(), [(1, 2, 0.3, 0.25), (2, 2, 0.2, 0.25)])


def test_customer_history_adds_version_when_most_frequent_value_changes(
    spark, tmp_path
):
    city_by_day = {1: None, 2: "Recife", 3: "Natal", 5: "Recife", 6: "Recife"}
    sales = add_row_numbers(
        make_raw_sale(str(day), sale_date=f"2024-01-0{day}", city=city)
        for day, city in city_by_day.items()
    )
    history_df = QUERIES["customer_dimension_history"](
        spark, write_dataset(tmp_path, raw_extract=sales)
    )
    assert collect_sorted_rows(
        history_df.selectExpr(
            "version", "day(valid_from)", "day(valid_to)", "city", "revenue"
        )
    ) == [
        (1, 1, 1, "Unknown", 180),
        (2, 2, 2, "Recife", 180),
        (3, 3, 4, "Natal", 180),
        (4, 5, None, "Recife", 360),
    ]
