"""Tests for batch job outputs, overwrite protection, idempotency and failure recovery."""

import re
from datetime import date
from pathlib import Path

import duckdb
import pytest
from tallystar.catalog import QUERIES
from tallystar.etl import loading
from tallystar.plans import load, rebuild, reports, upsert
from tallystar.reporting.pages import PAGE_TABLES
from tallystar.reporting.slices import evaluate
from tallystar.schema import CALENDAR, CUSTOMER, FACT, RAW_COLUMNS, SELLER
from tallystar.sources import dataset, star_csv
from tallystar.sources import warehouse as warehouse_module
from tallystar.sources.outputs import claim_output_path
from tallystar.sources.warehouse import Warehouse
from tests.builders import (
    to_csv_lines,
    extract,
    make_fact,
    add_row_numbers,
    make_raw_sale,
    make_small_warehouse,
    staged,
    write_dataset,
)
from tests.comparing import get_query_plan, collect_sorted_rows

JANUARY = date(2024, 1, 10)
FEBRUARY = date(2024, 2, 10)
MARCH = date(2024, 3, 10)


def test_rebuild_overwrites_export_and_quarantines_full_rows(spark, tmp_path):
    for stale_dir in (tmp_path / "fact_sales", tmp_path / "quarantine" / "raw"):
        claim_output_path(spark, str(stale_dir))
        stale_dir.mkdir()
        (stale_dir / "part-left-by-a-stopped-run.csv").write_text("sale_id\nOLD\n")
    malformed_sale = make_raw_sale("B", quantity="dois", city=" Natal ")

    rebuild.rebuild_star(
        extract(spark, make_raw_sale("A"), malformed_sale, make_raw_sale("B")),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        star_csv.read_star(spark, str(tmp_path))[FACT], "sale_id"
    ) == [("A",)]
    expected = (
        2,
        "bad_integer",
        "quantity",
        "dois",
        *(malformed_sale[column] for column in RAW_COLUMNS),
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine/raw")) == [
        expected
    ]


@pytest.mark.parametrize("extract_format", ["csv", "multiline-csv"])
def test_read_extract_supports_newlines_in_quoted_fields(
    spark, tmp_path, extract_format
):
    sales = [make_raw_sale("A", city="Rio\nNovo"), make_raw_sale("B", city="NA")]
    (tmp_path / "sales.csv").write_text("\n".join(to_csv_lines(sales)))
    raw_df = rebuild.read_extract(spark, str(tmp_path), extract_format)
    assert collect_sorted_rows(raw_df, "line_no", "sale_id", "city") == [
        (2, "A", "Rio\nNovo"),
        (4, "B", None),
    ]


def test_read_extract_supports_custom_date_format(spark, tmp_path):
    raw_dates = [" 03/02/2024", "2024-02-04", "30/02/2024"]
    write_dataset(
        tmp_path,
        raw_extract=add_row_numbers(
            make_raw_sale("A", sale_date=raw_date) for raw_date in raw_dates
        ),
    )
    raw_df = rebuild.read_extract(
        spark, f"{tmp_path}/raw_extract.parquet", date_format="dd/MM/yyyy"
    )
    assert collect_sorted_rows(raw_df, "line_no", "sale_date") == [
        (1, "2024-02-03"),
        (2, "2024-02-04"),
        (3, "30/02/2024"),
    ]


def test_csv_export_is_mapped_by_column_position_and_deduplicated_in_file_order(
    spark, tmp_path
):
    lines = [
        "id,nome,equipe",
        "1.5,Rui,A",
        "2,Eva,B",
        '3,"",A',
        "4,,A",
        "5,Ana,A,surplus",
        "6,Bia",
    ]
    (tmp_path / "dim_seller.csv").write_text("\r\n".join(lines))
    validated_df = loading.validate_columns(
        star_csv.read_unvalidated_star(spark, str(tmp_path))[SELLER], SELLER
    )
    accepted_df, rejected_df = loading.enforce_primary_key(
        loading.materialize_validated(validated_df), SELLER
    )
    assert collect_sorted_rows(accepted_df) == [(2, "Rui", "A"), (3, "", "A")]
    expected_reasons = {
        "2": "duplicate",
        "4": "bad_column",
        "5": "bad_line",
        "6": "bad_line",
    }
    assert (
        dict(collect_sorted_rows(rejected_df, "seller_id", "reason"))
        == expected_reasons
    )


def test_register_does_not_drop_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE theirs")
    spark.range(1).write.saveAsTable("theirs.fact_sales")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), "theirs").register()
    assert spark.table("theirs.fact_sales").count() == 1


def _make_export(spark, dataset_dir, *facts):
    return dataset.export(
        spark,
        write_dataset(
            dataset_dir,
            **make_small_warehouse([], staged_fact=add_row_numbers(map(staged, facts))),
        ),
    )


@pytest.fixture
def loaded(spark, tmp_path):
    """Return a warehouse with one sale in each of three months."""
    facts = [make_fact("A", JANUARY), make_fact("B", FEBRUARY), make_fact("C", MARCH)]
    star = dataset.warehouse(
        spark, write_dataset(tmp_path / "stored", **make_small_warehouse(facts))
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for table in (FACT, CALENDAR, CUSTOMER):
        warehouse.replace(table, star[table])
    return warehouse


def test_merge_rewrites_only_old_and_new_partitions_of_updated_sale(
    spark, loaded, tmp_path
):
    def get_january_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(loaded.folder).glob("*/sale_month=202401/*.parquet")
        }

    summary = upsert.MonthlySummary(loaded)
    summary.refresh()
    original_mtimes = get_january_mtimes()
    batch = _make_export(spark, tmp_path / "batch", make_fact("B", MARCH, revenue="50"))
    for action in ("updated", "unchanged"):
        merged_df = upsert.merge_facts(loaded, batch)
        summary.refresh()
        assert collect_sorted_rows(merged_df, "sale_id", "action") == [
            ("A", "untouched"),
            ("B", action),
            ("C", "untouched"),
        ]
        assert collect_sorted_rows(loaded.read(FACT), "sale_id", "sale_month") == [
            ("A", 202401),
            ("B", 202403),
            ("C", 202403),
        ]
        assert collect_sorted_rows(summary.read(), "year_month", "revenue") == [
            ("2024-01", 100),
            ("2024-03", 150),
        ]
    assert len(original_mtimes) == 2 and get_january_mtimes() == original_mtimes


def test_merging_same_batch_again_rewrites_no_files(spark, loaded, tmp_path):
    def merge_and_get_mtimes():
        upsert.merge_facts(
            loaded,
            _make_export(
                spark,
                tmp_path / "batch",
                make_fact("A", JANUARY),
                make_fact("D", MARCH),
            ),
        )
        upsert.MonthlySummary(loaded).refresh()
        return {
            file: file.stat().st_mtime_ns
            for file in Path(loaded.folder).glob("*/sale_month=*/*.parquet")
        }

    assert merge_and_get_mtimes() == merge_and_get_mtimes()


def test_measure_queries_views_and_lookups_prune_month_partitions(
    spark, tmp_path, as_if_large
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", "pruned")
    load.load_warehouse(
        _make_export(
            spark, tmp_path / "in", make_fact("A", JANUARY), make_fact("B", FEBRUARY)
        ),
        warehouse,
    )
    upsert.merge_facts(
        warehouse, _make_export(spark, tmp_path / "batch", make_fact("C", FEBRUARY))
    )
    for file in Path(warehouse.path(FACT)).glob("sale_month=202401/*.parquet"):
        file.write_text("deliberately corrupted, so that opening it fails")

    result_dfs = [
        evaluate(warehouse.star(), ["transactions"], where={"year_month": "2024-02"}),
        spark.sql(
            "SELECT transactions FROM pruned.vw_sales_monthly WHERE year_month = '2024-02'"
        ),
        spark.sql(
            "SELECT transactions FROM pruned.vw_sales_monthly WHERE year = 2024 AND month_number > 1"
        ),
        warehouse.star().facts(where={"date_id": 20240210}).groupBy().count(),
    ]
    for result_df in result_dfs:
        assert re.search(r"PartitionFilters: \[.*sale_month", get_query_plan(result_df))
        assert collect_sorted_rows(result_df) == [(2,)]
    merged_files_glob = f"{warehouse.path(FACT)}/sale_month=202402/*.parquet"
    bloom_filter_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata('{merged_files_glob}') WHERE bloom_filter_length > 0"
    )
    assert ("sale_id",) in bloom_filter_columns.fetchall()


def test_warehouse_load_query_leaves_no_database_behind(spark, tmp_path):
    databases_before = spark.catalog.listDatabases()
    assert QUERIES["warehouse_load"](spark, write_dataset(tmp_path)).collect() == []
    assert spark.catalog.listDatabases() == databases_before


def test_merge_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, loaded, tmp_path, monkeypatch
):
    original_write_months = warehouse_module.write_months

    def truncate_partitions_and_fail(df, path, months):
        original_write_months(df.limit(0), path, months)
        raise ConnectionError

    batch = _make_export(spark, tmp_path / "batch", make_fact("D", MARCH))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse_module, "write_months", truncate_partitions_and_fail)
        upsert.merge_facts(loaded, batch)
    assert collect_sorted_rows(loaded.read(FACT), "sale_id") == [("A",), ("B",)]

    upsert.merge_facts(Warehouse(spark, loaded.folder), batch)
    assert collect_sorted_rows(loaded.read(FACT), "sale_id") == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]


def test_report_refresh_writes_all_pages_and_includes_years_without_sales(
    spark, tmp_path
):
    raw_df = extract(
        spark,
        make_raw_sale("A", sale_date="2021-06-01"),
        make_raw_sale("B", unit_price=None),
    )
    kpi_cards_df = reports.refresh_report(raw_df, str(tmp_path))
    assert collect_sorted_rows(
        kpi_cards_df, "year", "revenue", "transactions", "revenue_yoy"
    ) == [
        (2021, 180, 1, None),
        (2022, None, None, -1.0),
        (2023, None, None, None),
        (2024, None, 1, None),
    ]
    assert {path.name for path in tmp_path.iterdir() if path.is_dir()} == {
        *PAGE_TABLES,
        "quarantine",
    }
