"""Tests for measure evaluation against a day-by-day brute-force reference, published views and query plans."""

import re
from calendar import monthrange
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallystar.catalog import QUERIES
from tallystar.etl import dimensions
from tallystar.functions.dates import key_to_date
from tallystar.reporting.measures import BASE_MEASURES, MEASURES
from tallystar.reporting.periods import CURRENT, Periods
from tallystar.reporting.slices import evaluate
from tallystar.schema import CALENDAR, FACT
from tallystar.sources import dataset
from tallystar.sources.scratch import stage
from tests.awkward import generate_edge_case_tables
from tests.builders import make_fact, make_small_warehouse, write_dataset
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
)

TIME_MEASURES = ["revenue", "revenue_prior_month", "revenue_prior_year", "revenue_ytd"]


def _shift_dates_back(days: set[date], months: int) -> set[date]:
    shifted_dates = set()
    for day in days:
        year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
        days_in_month = monthrange(year, month + 1)[1]
        end_day = (
            days_in_month
            if day.day == monthrange(day.year, day.month)[1]
            else min(day.day, days_in_month)
        )
        shifted_dates |= {
            date(year, month + 1, day_of_month)
            for day_of_month in range(min(day.day, days_in_month), end_day + 1)
        }
    return shifted_dates


def _compute_expected_time_measures(attributes, where):
    tables = generate_edge_case_tables()
    dates_by_id = {
        row[0]: dict(zip(CALENDAR.columns, row)) for row in tables["wh_date"]
    }
    dates_by_group = defaultdict(set)
    sales_by_channel = defaultdict(list)
    for day in dates_by_id.values():
        if all(day[column] in values for column, values in where.items()):
            dates_by_group[tuple(day[column] for column in attributes)].add(day["date"])
    for row in tables["wh_fact"]:
        if row["date_id"] in dates_by_id:
            sales_by_channel[row["channel"]].append(
                (dates_by_id[row["date_id"]]["date"], row["net_revenue"])
            )
    for group_key, days in dates_by_group.items():
        ytd_dates = {
            d["date"]
            for d in dates_by_id.values()
            if date(max(days).year, 1, 1) <= d["date"] <= max(days)
        }
        periods = (
            days,
            _shift_dates_back(days, 1),
            _shift_dates_back(days, 12),
            ytd_dates,
        )
        for channel, channel_sales in sales_by_channel.items():
            amounts_by_period = [
                [amount for day, amount in channel_sales if day in period]
                for period in periods
            ]
            if any(amounts_by_period):
                yield (
                    channel,
                    *group_key,
                    *(
                        sum(amounts) if amounts else None
                        for amounts in amounts_by_period
                    ),
                )


@pytest.mark.parametrize(
    "attributes, where",
    [
        ([], {}),
        (["year", "quarter"], {"is_weekend": [False]}),
        (["year_month"], {"year": [2025], "month_number": [2, 3]}),
        (["weekday_name"], {"year": [2024]}),
        (["month_name"], {}),
        (["year"], {"year": [1999]}),
    ],
)
def test_time_measures_match_brute_force_across_calendar_slices(
    spark, awkward_dataset, attributes, where
):
    star = dataset.warehouse(spark, awkward_dataset)
    result_df = evaluate(star, TIME_MEASURES, ["channel", *attributes], where=where)
    assert_same_rows(
        result_df.collect(), _compute_expected_time_measures(attributes, where)
    )


@pytest.mark.parametrize(
    "asked",
    [
        {"by": ["date"]},
        {"grains": ["day"]},
        {"by": ["year_month", "day"]},
        {"where": {"date": date(2025, 2, 28)}},
        {"by": ["year_month"], "where": {"day": 28}},
    ],
)
def test_month_end_prior_period_values_match_across_equivalent_day_selections(
    spark, tmp_path, asked
):
    revenue_by_date = {
        "2025-02-28": 1,
        "2025-01-28": 2,
        "2025-01-31": 4,
        "2024-02-28": 8,
        "2024-02-29": 16,
    }
    facts = [
        make_fact(day, date.fromisoformat(day), revenue)
        for day, revenue in revenue_by_date.items()
    ]
    star = dataset.warehouse(
        spark,
        write_dataset(tmp_path, **make_small_warehouse(facts, last=date(2025, 3, 31))),
    )
    result_df = evaluate(star, TIME_MEASURES[:3], **asked).where("revenue = 1")
    assert collect_sorted_rows(result_df, *TIME_MEASURES[:3]) == [(1, 2, 8)]


def test_fact_column_can_be_both_measure_and_grouping_key(spark, tmp_path):
    facts = [
        make_fact(sale_id, date(2024, 1, 1), profit=profit)
        for sale_id, profit in enumerate(["40", "40", "5"])
    ]
    star = dataset.warehouse(
        spark, write_dataset(tmp_path, **make_small_warehouse(facts))
    )
    units_df = evaluate(star, ["units"], ["net_quantity"], ["month", "year"])
    assert collect_sorted_rows(units_df, "net_quantity", "period", "units") == [
        (1, "2024", 3),
        (1, "2024-01", 3),
    ]
    profits_df = evaluate(star, ["gross_profit"], ["gross_profit"])
    assert collect_sorted_rows(profits_df, "by_gross_profit", "gross_profit") == [
        (40, 80),
        (5, 5),
    ]
    assert collect_sorted_rows(
        evaluate(star, ["margin"], ["gross_profit"]), "gross_profit", "margin"
    ) == [(40, 0.4), (5, 0.05)]


def test_period_bridge_for_thousand_year_calendar_is_not_broadcast(spark, tmp_path):
    star = dataset.warehouse(
        spark,
        write_dataset(
            tmp_path, **make_small_warehouse([make_fact("A", date(2024, 1, 1))])
        ),
    )
    mistyped_dates_df = spark.sql(
        "SELECT explode(array(DATE '1024-01-01', DATE '2024-01-01')) AS sale_date"
    )
    periods = Periods(
        stage(dimensions.build_date_dimension(mistyped_dates_df).select("date")),
        [],
        ["month", "year"],
        {},
    )
    facts_df = star[FACT].withColumn("sale_day", key_to_date(col("date_id")))
    assert "Broadcast" not in get_query_plan(
        facts_df.join(periods.bridge([CURRENT]), "sale_day")
    )
    assert Periods(star[CALENDAR], [], ["month", "year"], {}).is_small


@pytest.mark.parametrize(
    "name", ["overview_breakdowns", "sales_breakdowns", "customer_product_breakdowns"]
)
def test_breakdowns_aggregate_facts_before_joining_large_dimensions(
    spark, tmp_path, configure, name
):
    large_dimensions = {
        "wh_customer": [
            (key, "Ana", "Varejo", "Recife", "PE") for key in range(100_000)
        ],
        "wh_product": [(key, "Mouse", "Tech", "Wired") for key in range(100_000)],
        "wh_seller": [(key, "Rui", "A") for key in range(100_000)],
    }
    dataset_dir = write_dataset(
        tmp_path,
        **make_small_warehouse([make_fact("A", date(2024, 1, 1))], **large_dimensions),
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(QUERIES[name](spark, dataset_dir))
    scanned_columns = re.findall(r"Scan parquet \nOutput .*(net_revenue#\d+)", plan)
    shuffled_columns = re.findall(r"\) Exchange\nInput .*(net_revenue#\d+)", plan)
    assert (
        "SortMergeJoin" in plan
        and scanned_columns
        and not set(scanned_columns) & set(shuffled_columns)
    )


def test_model_defines_expected_number_of_measures():
    assert (len(MEASURES), len(BASE_MEASURES)) == (26, 11)


@pytest.mark.parametrize(
    "mistake", [{"measures": ["revenu"]}, {"by": ["revenu"]}, {"grains": ["revenu"]}]
)
def test_evaluate_rejects_unknown_names(spark, awkward_dataset, mistake):
    with pytest.raises(ValueError, match="'revenu'"):
        evaluate(
            dataset.warehouse(spark, awkward_dataset),
            **{"measures": ["revenue"], **mistake},
        )


def test_published_views_reflect_table_updates(spark, tmp_path):
    QUERIES["publish_views"](spark, write_dataset(tmp_path, **make_small_warehouse([])))
    write_dataset(tmp_path, **make_small_warehouse([make_fact("A", date(2024, 1, 1))]))
    assert collect_sorted_rows(
        spark.sql("SELECT state, revenue FROM vw_sales_by_region")
    ) == [("PE", 100)]


def test_zero_revenue_margin_is_zero_in_monthly_view_and_null_elsewhere(
    spark, tmp_path
):
    dataset_dir = write_dataset(
        tmp_path,
        **make_small_warehouse(
            [make_fact("A", date(2024, 1, 1), revenue="0", profit="-10")]
        ),
    )
    query_names = ["vw_sales_monthly", "executive_kpis", "channel_margin"]
    assert [
        QUERIES[name](spark, dataset_dir).first().margin_pct for name in query_names
    ] == [0, None, None]


@pytest.mark.parametrize(
    "name",
    [
        "kpi_cards",
        "daily_revenue_comparison",
        "overview_breakdowns",
        "revenue_yoy",
        "measures_cube",
    ],
)
def test_fact_table_is_scanned_once_with_sale_id_pruned(spark, awkward_dataset, name):
    scans = re.findall(
        r"ReadSchema: (.*net_revenue.*)",
        get_query_plan(QUERIES[name](spark, awkward_dataset)),
    )
    assert len(scans) == 1 and "sale_id" not in scans[0]


def test_date_filter_pushdown_includes_prior_year(spark, awkward_dataset):
    assert "GreaterThanOrEqual(date_id,20240101)" in get_query_plan(
        QUERIES["transactions_yoy"](spark, awkward_dataset)
    )


@pytest.mark.parametrize(("count", "tasks"), [(100, 4), (300, 12)])
def test_cube_partitions_scale_with_fact_count_without_reshuffling_expanded_rows(
    spark, tmp_path, monkeypatch, count, tasks
):
    monkeypatch.setattr("tallystar.operators.sizing.ROWS_PER_TASK", 400)
    facts = [
        make_fact(
            key,
            date(2023 + key % 2, 1, 1),
            customer_id=key % 41 * 25 - 500,
            channel="ABC"[key % 3],
        )
        for key in range(count)
    ]
    dataset_dir = write_dataset(tmp_path, **make_small_warehouse(facts))
    result_df = QUERIES["measures_cube"](spark, dataset_dir)
    shuffles = re.findall(
        r"hashpartitioning\((.*word.*?)\)",
        re.sub(r"#\d+L?", "", get_query_plan(result_df)),
    )
    assert shuffles == [f"word, {tasks}"]
    assert_matches_sql(result_df, "measures_cube", dataset_dir)
