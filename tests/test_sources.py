import csv
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallystar.schema import CALENDAR, SELLER, TABLES
from tallystar.sources import dataset, fact_store, files, scratch, star_csv
from tallystar.sources.batches import BatchTable
from tests.awkward import EMOJI
from tests.builders import make_fact, make_df, make_small_warehouse, write_dataset
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " a ",
        "\t",
        "",
        None,
        "NA",
        "null",
        "#a",
        EMOJI,
    ]
    ddl = "head string, number int, tail string"
    rows = [(text, index, text) for index, text in enumerate(texts)]
    star_csv.write_csv(make_df(spark, rows, ddl), str(tmp_path / "out"))
    assert_same_rows(
        star_csv.read_csv(spark, str(tmp_path / "out"), ddl).collect(), rows
    )


def test_write_csv_rejects_null_sentinel(spark, tmp_path):
    with pytest.raises(PySparkException, match="cannot be exported"):
        star_csv.write_csv(
            make_df(spark, [(chr(0xFDD0) + chr(0xFDD1),)], "text string"),
            str(tmp_path / "out"),
        )


def test_star_export_round_trips_and_overwrites_only_its_own_tables(
    spark, awkward_dataset, tmp_path
):
    (tmp_path / "notes.csv").write_text("kept")
    star_csv.write_csv(
        make_df(spark, [(99, "Old", "Z")], SELLER.ddl), f"{tmp_path}/dim_seller"
    )
    star = dataset.warehouse(spark, awkward_dataset)

    star_csv.write_star(star, str(tmp_path))
    exported_star = star_csv.read_star(spark, str(tmp_path))
    for table in TABLES:
        assert collect_sorted_rows(exported_star[table]) == collect_sorted_rows(
            star[table]
        )
    assert (tmp_path / "notes.csv").read_text() == "kept"


def test_write_csv_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "fact_sales").mkdir()
    (tmp_path / "fact_sales" / "theirs.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        star_csv.write_csv(spark.range(1), f"{tmp_path}/fact_sales")
    assert (tmp_path / "fact_sales" / "theirs.csv").read_text() == "kept"


def test_fact_store_lookup_prunes_year_partitions(spark, tmp_path):
    sale_dates = [
        date(2023, 11, 5),
        date(2023, 12, 31),
        date(2023, 9, 30),
        date(2024, 11, 5),
        date(2030, 1, 1),
    ]
    facts = [
        make_fact(index, sale_date, customer_id=index)
        for index, sale_date in enumerate(sale_dates)
    ]
    star = dataset.warehouse(
        spark, write_dataset(tmp_path / "in", **make_small_warehouse(facts))
    )
    store_dir = tmp_path / "store"
    for _ in range(2):
        fact_store.store_facts(star, str(store_dir))
    assert collect_sorted_rows(spark.read.parquet(str(store_dir)), "year") == [
        (2023,),
        (2023,),
        (2023,),
        (2024,),
        (None,),
    ]

    for file in store_dir.glob("year=2024/*.parquet"):
        file.write_text("deliberately corrupted, so that opening it fails")
    q4_filter = {"year": 2023, "quarter": "Q4"}
    assert collect_sorted_rows(
        fact_store.find_facts(str(store_dir), star[CALENDAR], q4_filter), "sale_id"
    ) == [("0",), ("1",)]
    customer_facts_df = fact_store.find_facts(
        str(store_dir), star[CALENDAR], q4_filter | {"customer_id": 1}
    )
    assert collect_sorted_rows(customer_facts_df, "date") == [(sale_dates[1],)]


def test_batch_table_upserts_idempotently_and_compacts(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["key"], compact_after=2)

    def write_batch(batch_id, *rows):
        table.write(batch_id, make_df(spark, rows, "key string, value int"))

    write_batch(9, ("a", 1), ("b", 1))
    write_batch(10, ("b", 2))
    write_batch(10, ("b", 99))
    make_df(spark, [("half written", 0)], "key string, value int").write.parquet(
        f"{tmp_path}/batch=11"
    )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]

    write_batch(11, ("c", 3))
    assert table.live_batches() == [11]
    assert collect_sorted_rows(BatchTable(spark, str(tmp_path), ["key"]).read()) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert collect_sorted_rows(table.read(before=10)) == [("a", 1), ("b", 1)]


def test_compaction_preserves_deletes_and_skips_large_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_after=3)
    table.write(0, spark.range(100_000))
    for batch_id in range(1, 7):
        table.write(
            batch_id,
            spark.range(batch_id, batch_id + 1, 1, 1),
            removed=spark.range(batch_id - 1, batch_id + 1, 1, 1),
        )
        assert len(table.live_batches()) <= 3 and table.live_batches()[0] == 0
    assert collect_sorted_rows(table.read().where("id < 9")) == [(6,), (7,), (8,)]
    assert (
        collect_sorted_rows(table.read_batch(5)),
        collect_sorted_rows(table.removed_by(5)),
    ) == ([(5,)], [(4,), (5,)])


def test_working_tables_are_deleted_on_context_exit(spark):
    with scratch.working_tables(spark) as materialize:
        [temp_file] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        staged_df = scratch.stage(spark.read.parquet(temp_file))
    assert not files.exists(spark, temp_file) and staged_df.count() == 3


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir).name in Path(file).parts for file in staged_df.inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
