"""Incremental jobs must produce the same results regardless of batch boundaries, batch order or restarts."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar.plans.rebuild import build_star
from tallystar.schema import TABLES, TEXT_COLUMNS
from tallystar.sources import dataset
from tallystar.sources.batches import BatchTable
from tallystar.streaming.quality import DeliveryQuality
from tallystar.streaming.star import CustomerDimension, FactIngest, StarMerge
from tallystar.streaming.totals import CustomerMetrics, DailyClose, MonthlyKpis
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    make_delivery_row,
    extract,
    make_df,
    make_raw_sale,
)
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    get_scanned_columns,
    measure_shuffle_bytes,
)

DELIVERIES = sorted(
    generate_edge_case_tables()["raw_deliveries"], key=lambda row: row["arrival_no"]
)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new Parquet file in the landing directory and returns the directory."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_file(rows):
        pq.write_table(
            make_arrow_table(rows, dataset.DELIVERY_SCHEMA),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return str(landing_dir)

    return write_file


@pytest.mark.parametrize(
    "job_type, name",
    [
        (FactIngest, "stream_fact_ingest"),
        (MonthlyKpis, "stream_monthly_kpis"),
        (CustomerDimension, "stream_dim_customer"),
        (CustomerMetrics, "stream_customer_metrics"),
        (DailyClose, "stream_daily_close"),
        (DeliveryQuality, "stream_delivery_quality"),
    ],
)
def test_overlapping_batches_out_of_order_with_restarts(
    spark, awkward_dataset, land, tmp_path, job_type, name
):
    if job_type is CustomerMetrics:
        job_type(spark, f"{tmp_path}/out").seed(
            dataset.raw_extract(spark, awkward_dataset)
        )
    for rows in (DELIVERIES[100:220], DELIVERIES[:120], DELIVERIES[200:]):
        job_type(spark, f"{tmp_path}/out").follow(land(rows)).awaitTermination()
    assert_matches_sql(
        job_type(spark, f"{tmp_path}/out").result(), name, awkward_dataset
    )


@pytest.mark.parametrize(
    "job_type, name, last_table",
    [
        (MonthlyKpis, "stream_monthly_kpis", "customer_months"),
        (DeliveryQuality, "stream_delivery_quality", "quality"),
    ],
)
def test_recovers_from_mid_batch_failure(
    spark, awkward_dataset, land, tmp_path, monkeypatch, job_type, name, last_table
):
    original_write = BatchTable.write

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.path.endswith(last_table) and len(table.live_batches()) == 2:
            raise ConnectionError

    land(DELIVERIES[:150])
    landing_dir = land(DELIVERIES[150:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "write", write_then_fail)
        job_type(spark, f"{tmp_path}/out").follow(
            landing_dir, files_per_batch=1
        ).awaitTermination()

    restarted_job = job_type(spark, f"{tmp_path}/out")
    restarted_job.follow(landing_dir, files_per_batch=1).awaitTermination()
    assert_matches_sql(restarted_job.result(), name, awkward_dataset)


def test_incremental_star_merge_matches_full_rebuild(spark, tmp_path):
    seed_sales = [
        make_raw_sale("A"),
        make_raw_sale("B", order_status="Cancelado"),
        make_raw_sale("C", seller_id=None),
    ]
    incoming_sales = [
        make_raw_sale("A", unit_price="1"),
        make_raw_sale("B"),
        make_raw_sale("C", city="Natal", sale_date="2023-12-30"),
        make_raw_sale("D", city="Natal", product_id="11", sale_date="2024-02-02"),
        make_raw_sale("E", sale_date="sem data"),
        make_raw_sale(None),
    ]
    job = StarMerge(spark, str(tmp_path))
    job.seed(extract(spark, *seed_sales))
    rows = [
        make_delivery_row(line_no, sale)
        for line_no, sale in enumerate(incoming_sales, len(seed_sales) + 1)
    ]
    for _ in range(2):
        job.merge(make_df(spark, rows, dataset.DELIVERY_SCHEMA))

    rebuilt_star, rejected_df = build_star(extract(spark, *seed_sales, *incoming_sales))
    for table in TABLES:
        assert collect_sorted_rows(
            job.star()[table], *table.columns
        ) == collect_sorted_rows(rebuilt_star[table])
    assert collect_sorted_rows(job.quarantine.read()) == collect_sorted_rows(
        rejected_df
    )


def test_out_of_order_duplicate_rewrites_only_affected_rows_and_matches_rebuild(
    spark, tmp_path
):
    unaffected_sales = [
        make_raw_sale(f"S{index}", customer_id=str(index % 5)) for index in range(50)
    ]
    superseded_sales = [
        make_raw_sale("A", customer_id="99", product_id="11", sale_date="2024-01-20"),
        make_raw_sale("B", quantity="x"),
    ]
    earlier_sales = [
        make_raw_sale("A", city="Natal", sale_date="2024-01-16"),
        make_raw_sale("B"),
    ]
    rows = [
        make_delivery_row(line_no, sale)
        for line_no, sale in enumerate(
            [*earlier_sales, *unaffected_sales, *superseded_sales], 1
        )
    ]
    job = StarMerge(spark, str(tmp_path))
    for batch in (rows[2:], rows[:2]):
        job.merge(make_df(spark, batch, dataset.DELIVERY_SCHEMA))

    written_counts = {
        table.name: job.table(table.name).read_batch(2).count() for table in TABLES
    }
    assert written_counts == dict.fromkeys(written_counts, 1) | {
        "fact_sales": 2,
        "dim_date": 0,
    }
    rebuilt_star, _ = build_star(
        extract(spark, *earlier_sales, *unaffected_sales, *superseded_sales)
    )
    for table in TABLES:
        assert collect_sorted_rows(
            job.star()[table], *table.columns
        ) == collect_sorted_rows(rebuilt_star[table])
    assert collect_sorted_rows(job.quarantine.read()) == []


def test_ledger_prunes_descriptive_columns_and_is_not_shuffled_on_merge(
    spark, tmp_path, configure, monkeypatch
):
    sale_df = extract(spark, make_raw_sale("A")).drop("line_no", "sale_id")
    history_df = sale_df.selectExpr("explode(sequence(1L, 50000L)) AS line_no", "*")
    history_df.selectExpr("*", "md5(string(line_no)) AS sale_id").write.parquet(
        f"{tmp_path}/extract"
    )
    job = MonthlyKpis(spark, f"{tmp_path}/out")
    scanned_columns = []
    original_write = BatchTable.write

    def record_scans_and_write(table, batch_id, df, *args):
        scanned_columns.extend(get_scanned_columns(df))
        original_write(table, batch_id, df, *args)

    monkeypatch.setattr(BatchTable, "write", record_scans_and_write)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    seed_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: job.seed(spark.read.parquet(f"{tmp_path}/extract"))
    )
    assert scanned_columns[0] & set(TEXT_COLUMNS) == {"channel", "order_status"}

    boundary_keys_df = make_df(
        spark,
        [
            make_delivery_row(1, make_raw_sale("0")),
            make_delivery_row(2, make_raw_sale("z")),
        ],
        dataset.DELIVERY_SCHEMA,
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job.merge(boundary_keys_df))
        < seed_shuffle_bytes / 100
    )
    assert collect_sorted_rows(job.result(), "transactions") == [(50_002,)]


def test_streams_compact_batches_and_drop_late_duplicates_without_state_store(
    spark, land, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallystar.sources.batches.COMPACT_AFTER", 2)
    rows = [
        make_delivery_row(index, make_raw_sale(str(index)), delivery_id=index)
        for index in range(4)
    ]
    for row in [*rows, rows[0]]:
        landing_dir = land([row])
    quality_job = DeliveryQuality(spark, f"{tmp_path}/quality")
    ingest_job = FactIngest(spark, f"{tmp_path}/ingest")
    for query in [
        job.follow(landing_dir, files_per_batch=1) for job in (quality_job, ingest_job)
    ]:
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    assert collect_sorted_rows(quality_job.result(), "delivery_id", "row_count") == [
        (index, 1) for index in range(4)
    ]
    assert collect_sorted_rows(ingest_job.result(), "sale_id") == [
        (str(index),) for index in range(4)
    ]
    tables = [
        BatchTable(spark, str(schema_path.parent))
        for schema_path in tmp_path.glob("*/*/_SCHEMA")
    ]
    assert len(tables) == 5 and all(len(table.live_batches()) <= 2 for table in tables)


def test_daily_close_routes_late_facts_to_side_output(spark, tmp_path):
    job = DailyClose(spark, str(tmp_path))
    on_time_row = make_delivery_row(
        1, make_raw_sale("A"), received_at=datetime(2024, 1, 18, 23, 59)
    )
    late_row = make_delivery_row(
        2, make_raw_sale("B"), received_at=datetime(2024, 1, 19, 0, 0)
    )
    job.merge(make_df(spark, [on_time_row, late_row], dataset.DELIVERY_SCHEMA))
    assert collect_sorted_rows(job.result()) == [(date(2024, 1, 15), 1, 1, 180, 180, 4)]
    assert collect_sorted_rows(job.late_facts.read(), "sale_id") == [("B",)]
    with pytest.raises(ValueError, match="before the first delivery"):
        job.seed(extract(spark, make_raw_sale("C")))
