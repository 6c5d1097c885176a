import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tallystar.sources.scratch import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_corpus,
    write_and_read_table,
    write_table,
)

SHOUTED, COPY, REFLOWED = 501, 502, 503


def test_stages_transform_rows_and_preserve_schema_with_edge_cases(spark, tmp_path):
    clean_rows = generate_corpus(60)[:60]
    rows = [
        (doc_id, f"{text}\nPage {doc_id} of our site", *rest)
        for doc_id, text, *rest in clean_rows
    ]
    rows += [(SHOUTED, clean_rows[0][1].upper(), "ka", "web"), (COPY, *rows[1][1:])]
    rows.append(
        (
            REFLOWED,
            clean_rows[2][1].replace("\n", " ") + " and more",
            *clean_rows[2][2:],
        )
    )

    def make_docs_df(name, rows):
        rows_with_length = [(*row, len(row[1] or "")) for row in rows]
        return write_and_read_table(
            spark,
            tmp_path / name,
            rows_with_length,
            ddl=f"{DOCUMENT_SCHEMA}, n_chars bigint",
        )

    docs_df = make_docs_df("rows", rows)
    edge_cases_df = make_docs_df("odd", EDGE_CASE_ROWS)
    results = {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.dtypes == edge_cases_df.dtypes
        docs_df = stage(
            stage_fn(spark, docs_df.union(edge_cases_df), str(tmp_path))
        ).where("doc_id >= 0")
        results[stage_name] = docs_df.collect()

    def count_by_id(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert (
        count_by_id("quality_rules")
        == count_by_id("line_dedup")
        == Counter([*range(60), COPY, REFLOWED])
    )
    assert [row.doc_id for row in results["line_dedup"] if "our site" in row.text] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert count_by_id("near_duplicates") == Counter(range(60))
    assert (
        len(count_by_id("source_mixing")) < 60
        and 1 < max(count_by_id("source_mixing").values()) <= 3
    )
    assert Counter(
        row.doc_id for row in results["packing"] if row.start == 0
    ) == count_by_id("source_mixing")
    assert all(
        (len(row.ids), zlib.crc32(row.ids)) == (4 * row.length, row.ids_crc32)
        for row in results["packing"]
    )


def test_output_is_empty_when_first_stage_drops_all_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_table(tmp_path, EDGE_CASE_ROWS))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_filter_stage(name, condition):
        def filter_docs(spark, docs_df, sf_dir):
            calls.append(name)
            return docs_df.where(condition)

        return name, filter_docs

    input_dir = write_table(tmp_path / "in", EDGE_CASE_ROWS)
    output_dir = str(tmp_path / "out")
    first_stage = make_filter_stage("first", "doc_id >= -3")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "assert_true(doc_id > -3) IS NULL")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.write_stages(spark, input_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id < -1")],
    )
    paths = corpus_pipeline.write_stages(spark, input_dir, output_dir)
    assert calls == ["first", "second", "second"]
    assert sorted(
        row.doc_id for row in spark.read.parquet(paths["second"]).collect()
    ) == [-3, -2]
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_stages(spark, str(tmp_path / "other"), output_dir)
