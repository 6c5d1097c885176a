import zlib
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from tallystar.llm import queries
from tallystar.llm.deleted_interpolation import (
    FREQUENCY_LEVELS,
    fit_mixture_weights,
    score_corpus,
)
from tallystar.llm.documents import deterministic_uniform
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_corpus,
    tokenize_lowercase,
    write_and_read_table,
    write_table,
)


def iter_token_contexts(text, order):
    """Return a (contexts, token) pair for each token, with contexts ordered from empty to longest."""
    tokens = ["\t"] * order + tokenize_lowercase(text) + [" "]
    return [
        ([tuple(tokens[pos - size : pos]) for size in range(order)], tokens[pos])
        for pos in range(order, len(tokens))
    ]


def count_ngrams_and_contexts(texts, order) -> tuple[Counter, Counter]:
    ngrams = [
        (context, token)
        for text in texts
        for contexts, token in iter_token_contexts(text, order)
        for context in contexts
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


@pytest.mark.parametrize(
    "order, direct_shards",
    [(1, 100), (3, 100), (2, 1)],
    ids=["unigrams", "trigrams", "relayed"],
)
def test_scores_match_brute_force_on_edge_cases(
    spark, tmp_path, monkeypatch, order, direct_shards
):
    monkeypatch.setattr("tallystar.llm.blocks.SHARD_KEYS", 5000)
    monkeypatch.setattr("tallystar.llm.blocks.DIRECT_SHARDS", direct_shards)
    docs = write_and_read_table(spark, tmp_path, generate_corpus())
    scores, weights = score_corpus(
        docs, pmod("doc_id", lit(5)) != 2, order, deleted_share=0.3
    )
    assert weights.sum(axis=1) == pytest.approx(1)

    rows = docs.select(
        "doc_id", "text", deterministic_uniform("doc_id", "text") < 0.3
    ).collect()
    train_rows = [row for row in rows if row[0] is not None and row[0] % 5 != 2]
    ngram_counts, context_counts = count_ngrams_and_contexts(
        [text for _, text, _ in train_rows], order
    )
    _, retained_counts = count_ngrams_and_contexts(
        [text for _, text, is_deleted in train_rows if not is_deleted], order
    )
    total_tokens = context_counts[()]
    vocab_size = sum(context == () for context, _ in ngram_counts)

    def interpolated_probability(contexts, token):
        levels = np.searchsorted(
            [1, 2, 8, 32, 128, 512, 2048, 8192],
            [retained_counts[context] for context in contexts],
            side="right",
        )
        bucket = sum(
            level * FREQUENCY_LEVELS**exponent
            for exponent, level in enumerate(reversed(levels[1:]))
        )
        assert all(
            weight == 0
            for weight, context in zip(weights[bucket][1:], contexts)
            if not context_counts[context]
        )
        return weights[bucket] @ [
            1 / (vocab_size + 1),
            *(
                ngram_counts[context, token] / (context_counts[context] or 1)
                for context in contexts
            ),
        ]

    def build_expected_row(row):
        counts = [
            ngram_counts[(), token] for _, token in iter_token_contexts(row.text, order)
        ]
        base_score = sum(
            log10((count + 1) / (total_tokens + vocab_size + 1)) for count in counts
        )
        score = sum(
            log10(interpolated_probability(*event))
            for event in iter_token_contexts(row.text, order)
        )
        return (
            row.doc_id,
            row in train_rows,
            len(counts),
            sum(map(bool, counts)),
            total_tokens,
            base_score,
            score,
        )

    assert_same_rows(scores.collect(), map(build_expected_row, rows))


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.25, 0.7], [0.25, 0.3], [0.25, 0.0], [0.25, 0.0]])
    token_counts = 1e6 * estimates @ [0.2, 0.8]
    assert fit_mixture_weights(
        estimates, token_counts, np.array([0.5, 0.5])
    ) == pytest.approx([0.2, 0.8], abs=1e-4)


def test_held_out_text_beats_unigram_baseline_unless_shuffled(spark, tmp_path):
    rng = Random(1)

    def sample_markov_chain():
        states = [rng.randrange(50)]
        while len(states) < 80:
            states.append((3 * states[-1] + rng.randrange(2)) % 50)
        return [f"w{state}" for state in states]

    words_by_id = {doc_id: sample_markov_chain() for doc_id in range(150)}
    shuffled_id, *held_out_ids = [
        doc_id for doc_id in words_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    rng.shuffle(words_by_id[shuffled_id])
    folder = write_table(
        tmp_path, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    )
    scores = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, folder).collect()
        if row.held_out
    }
    assert sorted(scores) == [shuffled_id, *held_out_ids]
    assert scores[shuffled_id].score < scores[shuffled_id].base_score
    assert all(
        scores[doc_id].score > 0.3 * scores[doc_id].base_score
        for doc_id in held_out_ids
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["no rows", "no training rows"]
)
def test_handles_empty_training_set(spark, tmp_path, rows):
    scores = score_corpus(
        write_and_read_table(spark, tmp_path, rows), lit(False), order=2
    ).scores.collect()
    assert len(scores) == len(rows)
    assert all(
        row.n_known == row.train_tokens == row.base_score == 0
        and np.isfinite(row.score)
        for row in scores
    )
