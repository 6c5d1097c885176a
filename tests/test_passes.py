"""Tests for scan counts and edge-case row handling in the rebuild and load jobs. All sales data is synthetic."""

import pytest

from tallystar.catalog import QUERIES
from tallystar.etl import dimensions, loading
from tallystar.operators.counting import observe_row_count
from tallystar.plans import rebuild
from tallystar.schema import CALENDAR, SELLER
from tallystar.sources import dataset
from tests.builders import (
    to_csv_lines,
    extract,
    make_df,
    add_row_numbers,
    make_raw_sale,
    write_dataset,
)
from tests.comparing import (
    assert_matches_sql,
    get_query_plan,
    collect_sorted_rows,
    measure_rows_read,
)

NUM_SALES = 200


@pytest.fixture
def one_customers_sales(tmp_path):
    """Write many sales with tiny dimensions, so the number of rows read reflects the number of scans.

    One sale is rejected during cleaning and another fails validation on load.
    """
    sales = [make_raw_sale(str(key)) for key in range(NUM_SALES)]
    invalid_sales = [
        make_raw_sale("A", quantity="dois"),
        make_raw_sale("B", unit_price=None),
    ]
    return write_dataset(tmp_path, raw_extract=add_row_numbers(sales + invalid_sales))


def _validate_sellers(spark, rows):
    staged_df = make_df(spark, rows, dataset.staged_schema(SELLER))
    return loading.enforce_primary_key(
        loading.materialize_validated(loading.validate_columns(staged_df, SELLER)),
        SELLER,
    )


def test_full_pipeline_scans_sales_at_most_nine_times(spark, one_customers_sales):
    query_name = "extract_to_monthly_trend"

    def run_query():
        assert_matches_sql(
            QUERIES[query_name](spark, one_customers_sales),
            query_name,
            one_customers_sales,
        )

    assert NUM_SALES < measure_rows_read(spark, run_query) < 10 * NUM_SALES


def test_dimension_reads_only_its_own_attribute_value_counts(spark, monkeypatch):
    original_elect = dimensions.elect
    dimension_dfs = {}
    monkeypatch.setattr(
        dimensions,
        "elect",
        lambda counts_df, table: dimension_dfs.setdefault(
            table, original_elect(counts_df, table)
        ),
    )
    rebuild.build_star(extract(spark, make_raw_sale("A")))
    assert measure_rows_read(spark, dimension_dfs[SELLER].collect) == len(
        SELLER.attributes
    )


def test_date_dimension_spans_only_valid_sales(spark):
    dropped_sales = [
        make_raw_sale("C", sale_date="2020-01-01", order_status="Cancelado"),
        make_raw_sale("C", sale_date="2021-01-01"),
        make_raw_sale("D", sale_date="2022-01-01", order_status=None),
        make_raw_sale("E", sale_date="2023-01-01", order_status=None, quantity="dois"),
        make_raw_sale(None, sale_date="0001-01-01"),
    ]
    valid_sales = [
        make_raw_sale("A", sale_date="0999-12-30"),
        make_raw_sale("B", sale_date="1000-01-01"),
    ]
    for sales, expected_date_ids in (
        (valid_sales, [(10000101,), (9991230,), (9991231,)]),
        ([], []),
    ):
        star, rejected_df = rebuild.build_star(extract(spark, *dropped_sales, *sales))
        assert collect_sorted_rows(star[CALENDAR], "date_id") == expected_date_ids
        assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
            (4, "bad_integer"),
            (5, "null_key"),
        ]


def test_empty_extract_returns_empty_trend(spark, tmp_path):
    assert (
        QUERIES["extract_to_monthly_trend"](spark, write_dataset(tmp_path)).collect()
        == []
    )


def test_primary_key_check_skips_join_when_valid_rows_have_unique_keys(spark):
    accepted_df, rejected_df = _validate_sellers(
        spark, [(1, 7, None, "A"), (2, 7, "Rui", "")]
    )
    assert "Join" not in get_query_plan(accepted_df) + get_query_plan(rejected_df)
    assert collect_sorted_rows(accepted_df) == [(7, "Rui", "")]
    assert collect_sorted_rows(rejected_df) == [
        (1, "bad_column", "seller_name", "7", None, "A")
    ]


def test_validation_classifies_every_row_with_null_keys_and_duplicates(
    spark, as_if_large
):
    duplicated_rows = [
        (1, None, "Bia", "A"),
        (2, 7, "Rui", "A"),
        (3, 7, "Eva", "B"),
    ] * 2
    accepted_df, rejected_df = _validate_sellers(
        spark, [*duplicated_rows, (None, 7, "Ana", "C"), (None, None, None, None)]
    )
    assert collect_sorted_rows(accepted_df) == [
        (7, "Ana", "C"),
        (7, "Rui", "A"),
        (7, "Rui", "A"),
    ]
    assert rejected_df.columns == ["line_no", "reason", "column_name", *SELLER.columns]
    assert collect_sorted_rows(rejected_df) == [
        *[(1, "bad_column", "seller_id", None, "Bia", "A")] * 2,
        *[(3, "duplicate", "seller_id", "7", "Eva", "B")] * 2,
        (None, "bad_column", "seller_id", None, None, None),
    ]


def test_validation_of_empty_table_returns_empty_results(spark):
    accepted_df, rejected_df = _validate_sellers(spark, [])
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(rejected_df) == []
    assert rejected_df.columns == ["line_no", "reason", "column_name", *SELLER.columns]


def _get_stage_row_counts(raw_df, output_dir):
    row_counts = dict(
        collect_sorted_rows(
            rebuild.rebuild_star(raw_df, f"{output_dir}/export"),
            "table_name",
            "row_count",
        )
    )
    return [row_counts[name] for name in ("raw", "rejected", "clean", "fact_sales")]


def test_rebuild_scans_sales_at_most_six_times(spark, one_customers_sales):
    query_name = "star_rebuild"

    def run_query():
        assert_matches_sql(
            QUERIES[query_name](spark, one_customers_sales),
            query_name,
            one_customers_sales,
        )

    assert NUM_SALES < measure_rows_read(spark, run_query) < 7 * NUM_SALES


def test_raw_count_includes_null_keys_duplicates_and_dropped_rows(spark, tmp_path):
    sales = [
        make_raw_sale("A", customer_name=None, unit_price=None),
        make_raw_sale("A", quantity="dois"),
        make_raw_sale("B", order_status="Cancelado"),
        make_raw_sale("C", order_status=None),
        make_raw_sale("D", order_status=None, sale_date=None),
        make_raw_sale("E", customer_id=None),
        make_raw_sale(None),
    ]
    assert _get_stage_row_counts(
        make_df(spark, add_row_numbers(sales) * 2, dataset.EXTRACT_SCHEMA), tmp_path
    ) == [14, 3, 1, 1]


@pytest.mark.parametrize(("keys", "sizes"), [("", [0, 0, 0, 0]), ("AAB", [3, 0, 2, 2])])
def test_rebuild_counts_csv_extract_records(spark, tmp_path, keys, sizes):
    (tmp_path / "sales.csv").write_text(
        "\n".join(to_csv_lines([make_raw_sale(key, city="Rio\nNovo") for key in keys]))
    )
    assert (
        _get_stage_row_counts(
            rebuild.read_extract(spark, f"{tmp_path}/sales.csv", "csv"), tmp_path
        )
        == sizes
    )


def test_extract_without_partitions_has_zero_row_counts(spark, tmp_path):
    assert _get_stage_row_counts(
        extract(spark, make_raw_sale("A")).limit(0), tmp_path
    ) == [0, 0, 0, 0]


@pytest.mark.parametrize(
    ("shuffle", "read_again"), [("repartition", 0), ("repartitionByRange", 50)]
)
def test_observe_row_count_recounts_only_when_tasks_rerun(spark, shuffle, read_again):
    # Spark runs the upstream tasks an extra time to sample range boundaries, just as it reruns them after executor loss.
    observed_df, get_row_count = observe_row_count(spark.range(50, numPartitions=4))
    assert (
        len(getattr(observed_df, shuffle)(3, "id").collect()) == get_row_count() == 50
    )
    assert measure_rows_read(spark, get_row_count) == read_again
