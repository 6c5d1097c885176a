"""Helpers for comparing results, cross-checking against DuckDB, and inspecting query plans and metrics."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

import duckdb
import pytest

from tallystar import crosscheck
from tests.builders import SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a dataset folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted by the string form of their non-float values."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats only."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df, query_name: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named cross-check query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(crosscheck.statement(query_name))
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def get_query_plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_scanned_columns(df) -> list[set[str]]:
    """Return the columns read by each file scan in the query plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", get_query_plan(df))
    ]


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the number of shuffle bytes it writes."""

    def get_total_shuffle_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark, action) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session the status store evicts stages, starting with skipped ones, which read no rows.
    evicted_ids = {
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id) is None
    }
    assert len(evicted_ids) <= sum(
        store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids - evicted_ids
    )


def get_broadcast_columns(spark, action) -> set[str]:
    """Run an action and return the names of all columns broadcast by its queries."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    action()
    executions = [
        store.execution(exec_id)
        for exec_id in range(previous_id + 1, get_latest_execution_id() + 1)
    ]
    plans = "\n".join(
        execution.get().physicalPlanDescription() for execution in executions
    )
    assert "Input [" in plans
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) BroadcastExchange\nInput (.*)", plans))
        )
    )
