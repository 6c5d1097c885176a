"""Tests for partitioning and skew handling in the customer dimension history. All sales data is synthetic."""

import re
from datetime import date

import pytest

from tallystar.catalog import QUERIES
from tallystar.etl import cleaning, history
from tallystar.schema import CUSTOMER
from tallystar.sources.scratch import stage
from tests.builders import (
    extract,
    make_df,
    add_row_numbers,
    make_raw_sale,
    write_dataset,
)
from tests.comparing import (
    assert_matches_sql,
    get_broadcast_columns,
    get_query_plan,
    collect_sorted_rows,
)

CUSTOMER_ATTRIBUTES_SCHEMA = "customer_id bigint, sale_date date, customer_name string, customer_segment string, city string, state string"


def test_history_query_does_not_broadcast(spark, awkward_dataset):
    query_name = "customer_dimension_history"

    def run_query():
        assert_matches_sql(
            QUERIES[query_name](spark, awkward_dataset), query_name, awkward_dataset
        )

    assert get_broadcast_columns(spark, run_query) == set()


@pytest.mark.parametrize(("count", "tasks"), [(10, 4), (30, 12)])
def test_shuffle_partitions_scale_with_sales_count(spark, monkeypatch, count, tasks):
    monkeypatch.setattr("tallystar.operators.sizing.ROWS_PER_TASK", 10)
    sales_df = stage(
        cleaning.clean(
            extract(
                spark,
                *(
                    make_raw_sale(str(key), customer_id=str(key))
                    for key in range(count)
                ),
            )
        )
    )
    versions_df = history.build_daily_versions(sales_df, CUSTOMER)
    _, *downstream_partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", get_query_plan(versions_df)
    )
    assert set(downstream_partition_counts) == {str(tasks)}
    assert versions_df.where("version = 1 AND city = 'Recife'").count() == count


def _get_shuffle_keys(df) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", get_query_plan(df))
    ]


def test_unskewed_customers_are_shuffled_by_customer_id_into_enough_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("tallystar.operators.sizing.ROWS_PER_TASK", 10)
    sales_df = stage(
        make_df(
            spark,
            [
                (key, date(2024, 1, 1), "Ana", "Varejo", "Recife", "PE")
                for key in range(30)
            ],
            CUSTOMER_ATTRIBUTES_SCHEMA,
        )
    )
    versions_df = history.build_daily_versions(sales_df, CUSTOMER)
    assert _get_shuffle_keys(versions_df) == ["customer_id", "customer_id"]
    assert re.findall(
        r"hashpartitioning\(.*, (\d+)\)", get_query_plan(versions_df)
    ) == ["24", "12"]


def test_skew_handling_applies_only_to_hot_keys(spark, as_if_large, monkeypatch):
    original_daily_votes = history._daily_votes
    captured_dfs = []
    monkeypatch.setattr(
        history,
        "_daily_votes",
        lambda df, *args: captured_dfs.append(df) or original_daily_votes(df, *args),
    )
    rows = [
        (
            key if key % 5 else 0,
            date(2024, 1, 1),
            f"Ana {key}",
            "Varejo",
            "Recife",
            "PE",
        )
        for key in range(100)
    ]
    versions_df = history.build_daily_versions(
        stage(make_df(spark, rows, CUSTOMER_ATTRIBUTES_SCHEMA)), CUSTOMER
    )
    assert "customer_id, place, value" in _get_shuffle_keys(versions_df)
    assert [collect_sorted_rows(df, "customer_id") for df in captured_dfs] == [
        [(0,)] * 20
    ]
    assert versions_df.count() == 81


@pytest.mark.parametrize("hot", [[], [1], [None], [None, 1, 2]])
def test_versions_handle_nulls_blanks_ties_and_duplicates_regardless_of_hot_keys(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(history, "hot_keys", lambda df, key: hot)
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    rows = [
        (1, day1, "Bia", "Varejo", "", None),
        (1, day2, "Ana", None, "Natal", None),
        *[(1, day3, "Bia", None, "", None)] * 2,
        (2, None, None, None, None, None),
        (2, day1, "", "", "", ""),
        *[(None, day1, "Rui", None, None, "PE")] * 2,
        (None, day2, "Eva", None, None, "BA"),
    ]
    assert collect_sorted_rows(
        history.build_daily_versions(
            make_df(spark, rows, CUSTOMER_ATTRIBUTES_SCHEMA), CUSTOMER
        )
    ) == [
        (1, day1, "Bia", "Varejo", "Unknown", "Unknown", 1),
        (1, day2, "Ana", "Varejo", "Natal", "Unknown", 2),
        (1, day3, "Bia", "Varejo", "Natal", "Unknown", 3),
        (2, day1, "Unknown", "Unknown", "Unknown", "Unknown", 1),
        (2, None, "Unknown", "Unknown", "Unknown", "Unknown", 1),
        (None, day1, "Rui", "Unknown", "Unknown", "PE", 1),
        (None, day2, "Rui", "Unknown", "Unknown", "PE", 1),
    ]


@pytest.mark.parametrize(
    "rows", [[], [make_raw_sale(None), make_raw_sale("A", customer_id=None)]]
)
def test_history_is_empty_without_valid_sales(spark, tmp_path, as_if_large, rows):
    dataset_dir = write_dataset(tmp_path, raw_extract=add_row_numbers(rows))
    assert QUERIES["customer_dimension_history"](spark, dataset_dir).collect() == []
