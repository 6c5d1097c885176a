"""Compare sketches with exact results on edge-case data and on data large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest

from tallystar import crosscheck
from tallystar.catalog import QUERIES
from tests.comparing import assert_same_rows, connect_duckdb


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dataset, data_dir):
    return (
        awkward_dataset if request.param == "awkward" else f"{data_dir}/{request.param}"
    )


def run_exact_query(folder, statement):
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).fetchall()


def test_approx_active_customers_within_relative_error(spark, folder):
    statement = crosscheck.statement("exact_active_customers")
    expected = {
        row[:4]: pytest.approx(row[4], rel=0.05)
        for row in run_exact_query(folder, statement)
    }
    assert {
        row[:4]: row[4]
        for row in QUERIES["approx_active_customers"](spark, folder).collect()
    } == expected


def test_approx_ticket_quantiles_within_rank_error(spark, folder):
    tickets = {
        row[:2]: row[2]
        for row in run_exact_query(folder, crosscheck.statement("sorted_tickets"))
    }
    estimates = QUERIES["approx_ticket_quantiles"](spark, folder).collect()
    assert {row[:2]: row.transactions for row in estimates} == {
        group: len(values) for group, values in tickets.items()
    }
    for row in estimates:
        values = tickets[row[:2]]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def test_approx_heavy_hitters_match_exact_results(spark, folder):
    expected = run_exact_query(folder, crosscheck.statement("exact_heavy_hitters"))
    assert_same_rows(QUERIES["approx_heavy_hitters"](spark, folder).collect(), expected)
