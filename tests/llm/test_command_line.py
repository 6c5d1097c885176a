from tallystar.llm.__main__ import main
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import write_table


def test_job_writes_all_result_rows(spark, tmp_path):
    main(
        [
            "language",
            write_table(tmp_path, [(1, "kata nimo", "ka"), (2, "12 + 34", "ka")]),
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "lang_pred"
    ) == [(1, "ka"), (2, "und")]
