"""Cross-check every query that has an exact result against its DuckDB reference SQL."""

import re
from pathlib import Path

import pytest

from tallystar import crosscheck
from tallystar.catalog import QUERIES
from tests.builders import add_row_numbers, make_raw_sale, write_dataset
from tests.comparing import (
    assert_matches_sql,
    get_query_plan,
    collect_sorted_rows,
    get_scanned_columns,
)

CROSSCHECKED_QUERIES = [name for name in QUERIES if name in crosscheck.names()]

RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


@pytest.mark.parametrize(
    "name",
    [
        "star_rebuild",
        "cleaning_funnel",
        "executive_kpis",
        "measures_cube",
        "customer_rfm_scores",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name):
    dataset_dir = write_dataset(tmp_path)
    assert_matches_sql(QUERIES[name](spark, dataset_dir), name, dataset_dir)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


@pytest.mark.parametrize("name", ["clean_sales", "build_fact_sales"])
def test_cleaning_uses_one_scan_and_one_shuffle_and_fits_jit_method_size_limit(
    spark, awkward_dataset, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = QUERIES[name](spark, awkward_dataset)
    plan = get_query_plan(result_df, "simple")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(result_df, "codegen")
                ),
            )
        )
        <= 8000
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("parse_typed_fields", 10),
        ("build_dim_date", 12),
        ("build_fact_sales", 13),
        ("build_dim_region", 14),
        ("build_dim_seller", 14),
        ("build_dim_product", 15),
        ("build_dim_customer", 16),
    ],
)
def test_cleaning_prunes_unused_raw_columns(spark, awkward_dataset, name, columns):
    assert list(
        map(len, get_scanned_columns(QUERIES[name](spark, awkward_dataset)))
    ) == [columns]


def test_duplicates_with_values_shifted_between_columns_are_distinct_versions(
    spark, tmp_path
):
    locations = [("ab", None), (None, "ab"), ("a", "b"), ("ab", ""), ("ab", None)]
    dataset_dir = write_dataset(
        tmp_path,
        raw_extract=add_row_numbers(
            make_raw_sale("A", city=city, state=state) for city, state in locations
        ),
    )
    assert collect_sorted_rows(
        QUERIES["duplicate_sale_conflicts"](spark, dataset_dir), "copies", "versions"
    ) == [(5, 4)]
