from collections import Counter
from fractions import Fraction
from itertools import chain, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm import queries
from tallystar.llm.arrays import mix64, to_binary_array
from tallystar.llm.partition_join import keep_one_of_each, find_near_duplicate_groups
from tallystar.llm.segments import (
    PartitionScheme,
    Segments,
    count_tile_links,
    link_tile,
    shingle_sets,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    generate_corpus,
    tokenize_lowercase,
    write_and_read_table,
    tokenize_words,
    write_table,
)


def apply_random_edits(rng: Random, words: list, n_edits: int) -> list:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [rng.randrange(10**6)] * rng.randrange(2)
    return words


def reference_similar_pairs(
    sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    ]


def reference_components(sets: list[set], threshold: Fraction) -> list[int]:
    component_ids = list(range(len(sets)))
    for left, right in reference_similar_pairs(sets, threshold):
        low, high = sorted((component_ids[left], component_ids[right]))
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def postings(texts: list[list[int]], scheme: PartitionScheme):
    hashes = mix64(np.array([word for text in texts for word in text]))
    sets = shingle_sets(hashes, np.array(list(map(len, texts))), scheme.shingle_words)
    segments = Segments(*sets, scheme)
    return to_binary_array(*sets), *segments.postings(segments.tally()[1])


@pytest.mark.parametrize("deletion_share", [0, 0.25, 1])
@pytest.mark.parametrize("threshold", ["1/3", "4/5", "17/20", "1"])
def test_probes_find_all_similar_pairs(threshold, deletion_share):
    rng = Random(threshold)
    scheme = PartitionScheme(1, Fraction(threshold), deletion_share)
    originals = [
        rng.sample(range(150), size)
        for size in (0, 1, 2, 4, 5, 7, 11, 17, 20, 25, 38, 57, 86, 129)
    ]
    texts = [
        apply_random_edits(rng, words, rng.randint(0, 2 + len(words) // 4))
        for words in originals
        for _ in range(20)
    ]
    shingles, probes, entries = postings(texts, scheme)

    sets, probe_keys, index_keys = (
        list(map(set, lists))
        for lists in (texts, probes.to_pylist(), entries.to_pylist())
    )
    for pair in reference_similar_pairs(sets, scheme.threshold):
        smaller, larger = sorted(pair, key=lambda i: len(sets[i]))
        assert probe_keys[larger] & index_keys[smaller]

    nodes = np.arange(len(texts))
    tile = pa.table(
        {
            "node": nodes,
            "side": 0 * nodes,
            "shingles": shingles,
            "probes": probes,
            "entries": entries,
        }
    )
    roots = {row["node"]: row["root"] for row in link_tile(scheme, tile).to_pylist()}
    assert [roots.get(node, node) for node in nodes] == reference_components(
        sets, scheme.threshold
    )

    def build_cell_table(cell: int) -> pa.Table:
        cell_probes = pa.array(
            [[probe for probe in keys if probe % 3 == cell] for keys in probe_keys],
            probes.type,
        )
        extra_columns = {
            "cell": 0 * nodes + cell,
            "documents": nodes + 1,
            "all_probes": probes,
            "all_entries": entries,
        }
        return pa.table(
            {
                "node": nodes,
                "side": 0 * nodes,
                "shingles": shingles,
                "probes": cell_probes,
                **extra_columns,
            }
        )

    expected = np.zeros(len(nodes), int)
    for left, right in reference_similar_pairs(sets, scheme.threshold):
        expected[[left, right]] += right + 1, left + 1
    link_counts = count_tile_links(
        scheme, pa.concat_tables(map(build_cell_table, range(3)))
    )
    assert (
        np.bincount(link_counts["node"], link_counts["links"], len(nodes)).tolist()
        == expected.tolist()
    )


def test_probes_skip_passage_shared_by_all_documents():
    texts = [[*range(100), *range(1000 * i, 1000 * i + 100)] for i in range(1, 500)]
    _, probes, entries = postings(texts, PartitionScheme(4, Fraction(17, 20), 0.25))
    assert len(entries.flatten()) > len(texts) and len(probes.flatten()) == 0


def test_matches_sql_on_edge_cases_and_pairs_near_threshold(spark, tmp_path):
    rng, rows = Random(1), generate_corpus(30)
    for i in range(120):
        words = tokenize_words(rows[i % 31][1])
        rows.append(
            (
                100 + i,
                " ".join(
                    map(
                        str,
                        apply_random_edits(
                            rng, words, rng.randint(0, len(words) // 25)
                        ),
                    )
                ),
            )
        )
    distinct_words = [f"W{i}" for i in range(23)]
    rows += [
        (301, " ".join(distinct_words)),
        (302, " ".join(distinct_words[:20]).lower()),
        (303, " ".join(distinct_words[4:])),
    ]
    folder = write_table(tmp_path, rows)
    result_df = queries.near_duplicates(spark, folder)
    assert_matches_sql(result_df, "near_duplicates", folder)
    assert collect_sorted_rows(result_df.where("doc_id > 300")) == [
        (301, 20, 301),
        (302, 17, 301),
        (303, 16, 303),
    ]


def test_group_exceeding_tile_size_preserves_all_links(spark, tmp_path, as_if_large):
    rng, texts = Random(2), [list(range(100))]
    while len(texts) < 150:
        texts.append(apply_random_edits(rng, rng.choice(texts[:12]), rng.randint(0, 4)))
    texts += [texts[3], texts[3], list(range(500, 560)), list(range(500, 561)), [], []]
    rows = [(doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(texts)]
    doc_shingles = [
        set(zip(*(tokenize_lowercase(text)[offset:] for offset in range(5))))
        for _, text in rows
    ]
    expected = reference_components(doc_shingles, Fraction(4, 5))
    assert 10 < len(set(expected)) < 100

    docs = write_and_read_table(spark, tmp_path, [*rows, rows[0]])
    groups = find_near_duplicate_groups(docs, tile_shingles=4000, count_links=True)
    assert_same_rows(
        collect_sorted_rows(groups, "doc_id", "component_id"),
        [*enumerate(expected), (0, 0)],
    )
    n_links = Counter(
        chain.from_iterable(reference_similar_pairs(doc_shingles, Fraction(4, 5)))
    )
    assert set(collect_sorted_rows(groups, "doc_id", "n_links")) == {
        (doc_id, n_links[doc_id]) for doc_id in range(len(rows))
    }
    deduplicated_rows = [
        (*rows[doc_id], None, None, *CONFLICTING_COLUMNS) for doc_id in set(expected)
    ]
    assert_same_rows(keep_one_of_each(docs, groups).collect(), deduplicated_rows)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_handles_input_without_shingles(spark, tmp_path, rows):
    result_df = queries.near_duplicates(spark, write_table(tmp_path, rows))
    assert_same_rows(result_df.collect(), [(row[0], 0, row[0]) for row in rows])
