import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.exact_dedup import build_index, deduplicate, extend_index
from tallystar.llm.perfect_hash import build_levels, lookup_slots
from tallystar.sources.scratch import stage
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    generate_corpus,
    write_and_read_table,
    write_table,
)


@pytest.mark.parametrize("count", [0, 1, 65, 20_000])
def test_hash_is_minimal_and_perfect(count):
    digests = np.random.default_rng(1).integers(0, 2**64, (count, 4), np.uint64)
    digests[: count // 2, :3] = 7
    levels = build_levels(digests)
    assert sorted(lookup_slots(levels, digests)) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 3 * count + 500


def test_matches_sql_on_edge_cases_and_skewed_duplicates(spark, tmp_path, as_if_large):
    rows = generate_corpus()
    rows += [(100 + i, rows[7][1].replace(" ", " \t"[: 1 + i % 2])) for i in range(60)]
    rows += [
        (200, rows[90][1]),
        (201, " " + rows[3][1]),
        (202, "new"),
        (203, "new"),
        (204, None),
    ]
    folder = write_table(tmp_path, rows)
    assert_matches_sql(
        queries.exact_duplicates(spark, folder), "exact_duplicates", folder
    )


def test_persisted_index_deduplicates_new_documents_and_ignores_stale_entries(
    spark, tmp_path
):
    history = [(100 + i, f"text {i}") for i in range(40)] + [(150, "text  0")]
    build_index(
        write_and_read_table(spark, tmp_path / "then", history), shard_keys=10
    ).write.parquet(f"{tmp_path}/index")
    updated_history_df = write_and_read_table(
        spark, tmp_path / "now", [(101, "rewritten"), history[0], *history[3:]]
    )
    unmatched_rows = [(1000 + i, f"other {i}") for i in range(200)]
    docs = write_and_read_table(
        spark,
        tmp_path / "new",
        [(1, "text\n0"), (2, "text 1"), (3, "text 1"), (4, "text 2"), *unmatched_rows],
    )

    result_df = deduplicate(
        docs, spark.read.parquet(f"{tmp_path}/index"), updated_history_df, shard_keys=10
    )
    expected = [(1, 100, True), (2, 2, False), (3, 2, False), (4, 4, False)]
    expected += [(doc_id, doc_id, False) for doc_id, _ in unmatched_rows]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "keep_id", "in_history"), expected
    )


def test_incremental_index_updates_preserve_canonical_ids(spark, tmp_path):
    first_batch = [(100 + i, f"text {i}") for i in range(30)]
    second_batch = [(i, f"text\t{i}") for i in range(20, 60)] + [
        (None, "no id"),
        (70, None),
        (71, ""),
    ]
    index = stage(build_index(write_and_read_table(spark, tmp_path / "none", [])))
    for name, rows in (("first", first_batch), ("second", second_batch)):
        index = stage(
            extend_index(
                index, write_and_read_table(spark, tmp_path / name, rows), shard_keys=10
            )
        )

    query_rows = [(1000 + i, f"text {i}") for i in range(61)] + [
        (2000, "no id"),
        (2001, ""),
    ]
    expected_keep_ids = [*range(100, 130), *range(30, 60), 1060, 2000, 70]
    result_df = deduplicate(
        write_and_read_table(spark, tmp_path / "asked", query_rows), index
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "keep_id")) == dict(
        zip(dict(query_rows), expected_keep_ids)
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "a"), (None, "a")]], ids=["no rows", "no history"]
)
def test_handles_empty_index(spark, tmp_path, rows):
    folder = write_table(tmp_path, rows)
    assert_matches_sql(
        queries.exact_duplicates(spark, folder), "exact_duplicates", folder
    )
