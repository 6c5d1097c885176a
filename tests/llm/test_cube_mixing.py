from collections import Counter
from itertools import cycle
from random import Random

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.cube_mixing import (
    run_flight_phase,
    run_landing_phase,
    plan_mix,
    resample,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_corpus,
    write_and_read_table,
    tokenize_words,
    write_table,
)


def compute_reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = Random(1)
    probabilities = [0.0, 1.0, *(rng.random() for _ in range(10))]
    sizes = [9, 9, 900, 50, 50, 50, 50, 7, 3, 0, 0, 0]
    results = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(4000)]
    )
    assert ((0 < results) & (results < 1)).sum(axis=1).max() <= 2
    assert results.sum(axis=1) == pytest.approx(sum(probabilities))
    assert results @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert results.mean(axis=0) == pytest.approx(probabilities, abs=0.03)


@pytest.mark.parametrize("chance", [0.3, 0.5, 0.7])
def test_very_long_document_is_resolved_before_landing_phase(chance):
    rng = Random(2)
    sizes = [20_000, *(rng.randint(1, 800) for _ in range(1000))]
    for _ in range(10):
        selected = run_landing_phase(
            run_flight_phase([chance] * len(sizes), sizes, rng), sizes
        )
        assert abs(np.dot(selected, sizes) - chance * sum(sizes)) < 50
        assert abs(sum(selected) - chance * len(sizes)) < 2


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase([1.0, 0.4, 0.4, 0.0], [5, 100, 70, 5]) == [1, 0, 1, 0]


def test_source_mix_meets_capped_targets_with_edge_cases(spark, tmp_path, as_if_large):
    rows = generate_corpus()
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(tokenize_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(tokenize_words(text)))
    targets = compute_reference_targets(sizes)

    mix_rows = queries.source_mix(spark, write_table(tmp_path, rows)).collect()
    expected = [
        (doc_id, len(tokenize_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([row[:4] for row in mix_rows], expected)
    for row in mix_rows:
        assert row.taken in [copies * row.size for copies in range(4)]
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_blockwise_sampling_is_balanced_and_independent_of_partitioning(
    spark, tmp_path
):
    rng = Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), None, "big" if doc_id % 4 else None)
        for doc_id in range(400)
    ]
    rows += [(400, "w w", None, None)] * 5 + [(401, "unnamed", None, "other")]
    docs_df = write_and_read_table(spark, tmp_path, rows)
    plan_df, repartitioned_plan_df = (
        plan_mix(df, {"big": 1, None: 1}, block_docs=20)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(repartitioned_plan_df)

    for source in ("big", None):
        source_rows = [row for row in plan_df.collect() if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(
                    row.size * (row.copies - sampling_rate * row.rows)
                    for row in source_rows
                )
            )
            <= 20
        )
        assert (
            abs(sum(row.copies - sampling_rate * row.rows for row in source_rows)) < 2
        )
    copies_by_id = dict(collect_sorted_rows(plan_df, "doc_id", "copies"))
    assert copies_by_id[401] == 0
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in set(rows)
        for _ in range(copies_by_id[row[0]])
    ]
    assert_same_rows(resample(docs_df, plan_df).collect(), expected)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_source_mix_handles_empty_or_blank_corpus(spark, tmp_path, rows):
    mix_df = queries.source_mix(spark, write_table(tmp_path, rows))
    assert collect_sorted_rows(mix_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0, 0)
    ] * len(rows)
