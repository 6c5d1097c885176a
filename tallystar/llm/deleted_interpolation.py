"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform term and the maximum-likelihood estimates of every order. The weights
depend on a *bucket*, which encodes the frequency of each of the token's contexts in powers of four. To fit them, a
fraction of the training documents is held out (*deleted*) from the counts, and expectation-maximisation (EM) finds the
weights that maximise the held-out likelihood under the retained counts. Scoring then uses the counts of all training
documents.

No n-grams are pruned. The counts stay sharded across the cluster, keyed by 64-bit hashes of the n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallystar.llm.arrays import (
    combine_hashes,
    distinct_hashes,
    mix64,
    lengths_to_offsets,
    run_sums,
)
from tallystar.llm.blocks import (
    Block,
    aggregate_corpus_counts,
    map_blocks,
    encode_blocks,
    decode_totals,
)
from tallystar.llm.documents import doc_id, deterministic_uniform, text_or_empty
from tallystar.operators.reshape import union_all
from tallystar.sources.scratch import stage, working_tables

SCORE_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)

MAX_ORDER = 5
FREQUENCY_LEVELS = 16
"""Context counts of 0, 1, 2-7, 8-31, ... map to levels 0, 1, 2, 3, ...; a bucket id has one such digit per context."""

_RETAINED, _DELETED, _SCORED_ONLY = range(3)
_START, _END = mix64(np.arange(2))

# Held-out tokens are binned by the ratio of each estimate to the token's largest, quantised in steps of 0.5 in log2.
# The last step represents zero probability. This bounds the size of the EM input regardless of corpus size.
_QUANTIZATION_STEPS = 32
_EM_ITERATIONS = 200


class ScoredCorpus(NamedTuple):
    scores: DataFrame
    weights: np.ndarray
    """Interpolation weights per bucket: the uniform term first, then each n-gram order."""


@dataclass(frozen=True)
class _TrainingStats:
    """Training set statistics. ``tokens`` and ``docs`` hold the counts for the retained and held-out splits."""

    order: int
    tokens: np.ndarray
    docs: np.ndarray
    vocabulary: int


def _lag_tokens(values: np.ndarray, block: Block, fill_value: object) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(block.lengths + 1)[:-1]] = fill_value
    return shifted


def _hash_ngrams(block: Block, order: int) -> np.ndarray:
    """Hash the n-gram that ends at each token, padding at the start of each document."""
    tokens = ngrams = np.insert(block.word_hashes, np.cumsum(block.lengths), _END)
    for _ in range(order - 1):
        ngrams = combine_hashes(_lag_tokens(ngrams, block, _START), tokens)
    return ngrams


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, occurrences = np.unique(_hash_ngrams(block, order), return_counts=True)
    counts = np.zeros((len(keys), 2), np.int32)
    if block.part != _SCORED_ONLY:
        counts[:, block.part] = occurrences
    return keys, counts


def _estimate_probabilities(
    block: Block, answers: pa.Table, training: _TrainingStats, with_deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket, and its uniform and maximum-likelihood probabilities with one row per order.

    Buckets use the retained counts even during scoring, so a context stays in the bucket it had during fitting.
    """
    buckets = np.zeros(len(block.word_hashes) + len(block.lengths), np.int64)
    estimates = np.full(
        (training.order + 1, len(buckets)), 1 / (training.vocabulary + 1)
    )
    context_counts = (
        training.tokens[_RETAINED] + with_deleted * training.tokens[_DELETED]
    )
    for order in range(1, training.order + 1):
        _, inverse = distinct_hashes(_hash_ngrams(block, order))
        retained, held_out = (
            decode_totals(answers.filter(pc.equal(answers["order"], order)))
            .take(inverse, axis=0)
            .T
        )
        counts = retained + held_out if with_deleted else retained
        estimates[order] = counts / np.maximum(context_counts, 1)
        if order < training.order:
            # Every n-gram before the end token is followed by another token, so its count is also its context count.
            context_counts = _lag_tokens(
                counts,
                block,
                training.docs[_RETAINED] + with_deleted * training.docs[_DELETED],
            )
            bit_lengths = np.frexp(
                _lag_tokens(retained, block, training.docs[_RETAINED])
            )[1]
            buckets = buckets * FREQUENCY_LEVELS + np.minimum(
                bit_lengths // 2 + (bit_lengths > 0), FREQUENCY_LEVELS - 1
            )
    return buckets, estimates


def _held_out_counts(
    training: _TrainingStats, block: Block, answers: pa.Table
) -> pa.Table:
    bin_ids, estimates = _estimate_probabilities(
        block, answers, training, with_deleted=False
    )
    max_estimate = estimates.max(axis=0)
    for estimate in estimates:
        steps_below_max = -2 * np.log2(
            np.maximum(estimate / max_estimate, 0.5 ** ((_QUANTIZATION_STEPS - 1) / 2))
        )
        bin_ids = bin_ids * _QUANTIZATION_STEPS + np.rint(steps_below_max).astype(
            np.int64
        )
    bin_ids, token_counts = np.unique(bin_ids, return_counts=True)
    buckets, steps = np.divmod(bin_ids, _QUANTIZATION_STEPS ** len(estimates))
    return pa.table({"bucket": buckets, "steps": steps, "tokens": token_counts})


def _uniform_weights(order: int) -> np.ndarray:
    """Return uniform weights for each bucket, giving zero weight to orders with an unseen context."""
    buckets = np.arange(FREQUENCY_LEVELS ** (order - 1))
    mask = np.ones((len(buckets), order + 1))
    for n in range(2, order + 1):
        mask[:, n] = buckets // FREQUENCY_LEVELS ** (order - n) % FREQUENCY_LEVELS > 0
    return mask / mask.sum(axis=1, keepdims=True)


def fit_mixture_weights(
    estimates: np.ndarray, token_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights with EM, given the held-out token count for each row of ``estimates``.

    ``prior`` initialises the weights and adds a pseudo-count of one token, so no usable estimate gets zero weight.
    """
    weights = prior
    for _ in range(_EM_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + prior
        )
        weights = expected_counts / expected_counts.sum()
    return weights


def _fit_weights(
    blocks: DataFrame, answers: DataFrame, training: _TrainingStats
) -> np.ndarray:
    weights = _uniform_weights(training.order)

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram, bucket = histogram.sort_by("steps"), histogram["bucket"][0].as_py()
        steps = np.stack(
            np.unravel_index(
                histogram["steps"].to_numpy(),
                [_QUANTIZATION_STEPS] * (training.order + 1),
            ),
            axis=1,
        )
        estimates = np.where(steps < _QUANTIZATION_STEPS - 1, 0.5 ** (steps / 2), 0)
        fitted = fit_mixture_weights(
            estimates, histogram["tokens"].to_numpy(), weights[bucket]
        )
        return pa.table({"bucket": [bucket], "weights": [fitted]})

    held_out = [df.where(col("part") == _DELETED) for df in (blocks, answers)]
    histogram = map_blocks(
        *held_out,
        partial(_held_out_counts, training),
        "bucket bigint, steps bigint, tokens bigint",
    )
    histogram = histogram.groupBy("bucket", "steps").agg(
        F.sum("tokens").alias("tokens")
    )
    for row in (
        histogram.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
        .collect()
    ):
        weights[row.bucket] = row.weights
    return weights


def _score_block(
    training: _TrainingStats, weights: np.ndarray, block: Block, answers: pa.Table
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(
        block, answers, training, with_deleted=True
    )
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    train_tokens = training.tokens.sum()
    n_tokens = block.lengths + 1
    add_one_probs = (np.rint(estimates[1] * train_tokens) + 1) / (
        train_tokens + training.vocabulary + 1
    )
    return pa.table(
        {
            "doc_id": block.keys,
            "is_training": np.full(len(n_tokens), block.part != _SCORED_ONLY),
            "n_tokens": n_tokens,
            "n_known": run_sums(estimates[1] > 0, n_tokens),
            "train_tokens": np.full(len(n_tokens), train_tokens),
            "base_score": run_sums(np.log10(add_one_probs), n_tokens),
            "score": run_sums(np.log10(interpolated_probs), n_tokens),
        }
    )


def score_corpus(
    docs: DataFrame, is_training: Column, order: int = 3, deleted_share: float = 0.1
) -> ScoredCorpus:
    """Train a model on the rows where ``is_training`` is true, and use it to score every row.

    Tokens are the ASCII-lower-cased words plus an end token. ``score`` is the log10 probability of the text, and
    ``base_score`` is the same under a unigram model with add-one smoothing. ``n_known`` is how many of the document's
    ``n_tokens`` occur in the training set, which has ``train_tokens`` tokens. All out-of-vocabulary words share one
    extra vocabulary entry.

    Null or empty text is scored as just the end token, and long text is never truncated. Rows are counted and scored
    individually, even with null or duplicate ids. A null ``is_training`` is treated as false. Without training rows the
    scores are finite but meaningless. Other columns are ignored, and empty input produces no scores.
    """
    if not 1 <= order <= MAX_ORDER or not 0 < deleted_share < 1:
        raise ValueError(
            f"order must be from 1 to {MAX_ORDER}, and deleted_share between 0 and 1"
        )
    split = when(
        deterministic_uniform("doc_id", "text") < deleted_share, _DELETED
    ).otherwise(_RETAINED)
    part = when(is_training, split).otherwise(_SCORED_ONLY).alias("part")
    with working_tables(docs.sparkSession) as stager:
        blocks = stager(
            encode_blocks(docs.select(doc_id().alias("key"), text_or_empty(), part))
        )
        n_docs, n_tokens = np.zeros((2, 3), np.int64)
        for part_id, doc_count, word_count in (
            blocks.groupBy("part").sum("n_docs", "n_words").collect()
        ):
            n_docs[part_id], n_tokens[part_id] = doc_count, word_count + doc_count
        # Aggregate one order at a time, highest first, to keep peak disk usage low.
        responses = union_all(
            stager(
                aggregate_corpus_counts(
                    blocks, partial(_count_ngrams, n), int(n_tokens.sum())
                )
            ).withColumn("order", lit(n))
            for n in range(order, 0, -1)
        )
        vocab_size = (
            responses.where("order = 1").agg(F.sum("counted_keys")).first()[0] or 0
        )
        training = _TrainingStats(
            order, n_tokens[:_SCORED_ONLY], n_docs[:_SCORED_ONLY], vocab_size
        )
        weights = _fit_weights(blocks, responses, training)
        scores = map_blocks(
            blocks, responses, partial(_score_block, training, weights), SCORE_SCHEMA
        )
        return ScoredCorpus(stage(scores), weights)
