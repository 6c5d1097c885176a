"""A linear-chain conditional random field that labels each word with a language (Lafferty et al., 2001).

A word's features are its character n-grams, prefixes, suffixes and lexicon class, all hashed into one weight table.
Transition weights between languages are learned jointly with them. All operations are vectorised across sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_sums,
)
from tallystar.llm.words import code_points, regex_matches, lookup_indices

FEATURE_BITS = 17
NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (2, 3, 4)
LEXICON_MIN_COUNT = 3

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_SHIFT = np.uint32(32 - FEATURE_BITS)
_CHAIN_WORDS = 48
_BATCH_CHAINS = 32
_LEARNING_RATE = 0.1
_MIN_STEPS = 60


class ForwardBackward:
    """Forward-backward inference over sequences of the given ``lengths``, from per-word label potentials."""

    def __init__(
        self, potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        # Use a time-major layout with the longest sequences first, so each step operates on a contiguous slice.
        self._active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_starts = lengths_to_offsets(lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        self._layout = sequence_starts[concat_ranges(0, self._active)] + parent_indices(
            self._active
        )
        self._moves = np.exp(transitions - transitions.max()).astype(potentials.dtype)
        self._potentials = potentials.take(self._layout, axis=0)
        self._total = np.ones((len(transitions), 1), potentials.dtype)

        step_offsets = lengths_to_offsets(self._active).tolist()
        positions = range(1, len(self._active))

        def get_step_slices(position: int) -> tuple[slice, slice]:
            prev_start, start, end = step_offsets[position - 1 : position + 2]
            return slice(prev_start, prev_start + end - start), slice(start, end)

        self._forward, self._backward = self._potentials.copy(), np.ones_like(
            self._potentials
        )
        for prev, curr in map(get_step_slices, positions):
            self._forward[curr] = self._normalised(
                self._potentials[curr] * (self._forward[prev] @ self._moves)
            )
        for prev, curr in map(get_step_slices, reversed(positions)):
            self._backward[prev] = self._normalised(
                (self._potentials[curr] * self._backward[curr]) @ self._moves.T
            )

    def _normalised(self, rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ self._total)

    def marginals(self) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole sequence."""
        inverse_layout = np.empty_like(self._layout)
        inverse_layout[self._layout] = np.arange(len(inverse_layout))
        return self._normalised(self._forward * self._backward).take(
            inverse_layout, axis=0
        )

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        alpha = self._forward[
            concat_ranges(lengths_to_offsets(self._active)[:-2], self._active[1:])
        ]
        weighted_beta = (self._potentials * self._backward)[
            len(self._layout) - len(alpha) :
        ]
        return self._moves * (
            alpha.T
            @ (weighted_beta / ((alpha @ self._moves * weighted_beta) @ self._total))
        )


@dataclass(frozen=True)
class Features:
    """Feature index matrices: ``of_characters`` has ``sizes`` columns per word, and ``of_words`` has one."""

    of_characters: np.ndarray
    sizes: np.ndarray
    of_words: np.ndarray
    has_letter: np.ndarray


@dataclass
class Tagger:
    languages: list[str]
    lexicon: list[str]
    lexicon_classes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Features:
        chars, sizes = code_points(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        )
        offsets = lengths_to_offsets(sizes)
        starts, ends = offsets[:-1], offsets[1:]
        char_features = []
        word_features = [
            np.append(self.lexicon_classes, 0)[lookup_indices(words, self.lexicon)]
        ]
        hashes = np.zeros(len(chars), np.uint32)
        for size in range(1, max(AFFIX_SIZES) + 2):
            hashes = (
                hashes ^ hashes >> _HASH_SHIFT ^ np.roll(chars, 1 - size)
            ) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                char_features.append(hashes >> _HASH_SHIFT)
                char_features[-1][ends[:, None] - np.arange(1, size)] = 0
            if size - 1 in AFFIX_SIZES:
                for affix_starts in (starts, np.maximum(ends - size, starts)):
                    word_features.append(
                        np.where(sizes >= size, ~hashes[affix_starts] >> _HASH_SHIFT, 0)
                    )
        return Features(
            np.stack(char_features),
            sizes,
            np.stack(word_features),
            regex_matches(words, r"\pL"),
        )

    def potentials(self, features: Features) -> np.ndarray:
        """Return each word's unary potential for each language.

        Words without letters get uniform potentials, so their labels depend only on context.
        """
        scores = run_sums(
            sum(self.weights.take(row, axis=0) for row in features.of_characters),
            features.sizes,
        )
        scores += sum(self.weights.take(row, axis=0) for row in features.of_words)
        scores[~features.has_letter] = 0
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def gradients(
        self, words: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the words into sequences and return the log-likelihood gradients for the weights and transitions.

        Each gradient is the observed minus the expected feature counts.
        """
        features = self.features(words)
        sequence_ids = np.arange(len(labels)) // _CHAIN_WORDS
        posterior = ForwardBackward(
            self.potentials(features), np.bincount(sequence_ids), self.transitions
        )
        observed = np.eye(len(self.languages))[labels]
        residuals = (observed - posterior.marginals()) * features.has_letter[:, None]
        feature_indices = np.concatenate(
            [features.of_characters.ravel(), features.of_words.ravel()]
        )
        word_indices = np.concatenate(
            [parent_indices(features.sizes)] * len(features.of_characters)
            + [np.arange(len(labels))] * len(features.of_words)
        )
        weight_grads = [
            np.bincount(feature_indices, residual[word_indices], len(self.weights))
            for residual in residuals.T
        ]
        edge_starts = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])
        transition_grads = (
            observed[edge_starts].T @ observed[edge_starts + 1]
            - posterior.expected_transitions()
        )
        return np.stack(weight_grads, axis=1, dtype=np.float32), transition_grads


def _build_lexicon(
    words: pa.Array, labels: np.ndarray, n_languages: int
) -> tuple[list[str], np.ndarray]:
    """Return the frequent words and their classes, which encode the dominant language and whether a word is shared."""
    encoded = words.dictionary_encode()
    counts = np.zeros((len(encoded.dictionary), n_languages), np.int32)
    np.add.at(counts, (encoded.indices.to_numpy(), labels), 1)
    is_frequent = counts.sum(axis=1) >= LEXICON_MIN_COUNT
    is_shared = counts.max(axis=1) < 0.9 * counts.sum(axis=1)
    classes = 1 + 2 * counts.argmax(axis=1) + is_shared
    return encoded.dictionary.filter(is_frequent).to_pylist(), classes[is_frequent]


def train(
    languages: list[str],
    words: pa.Array,
    lengths: np.ndarray,
    labels: np.ndarray,
    epochs: int = 1,
) -> Tagger:
    """Train a tagger with AdaGrad on passages of ``lengths`` words, with one language label per passage.

    Each epoch splits the passages at random and shuffles the segments to synthesise labelled code-switched text.
    Small training sets run for extra epochs.
    """
    labels = np.repeat(labels, lengths)
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    tagger = Tagger(
        languages,
        *_build_lexicon(words, labels, len(languages)),
        weights,
        np.zeros([len(languages)] * 2),
    )
    params = (tagger.weights, tagger.transitions)
    accumulators = [np.ones_like(param) for param in params]
    rng = np.random.default_rng(0)
    n_batches = -(-len(labels) // (_BATCH_CHAINS * _CHAIN_WORDS))
    for _ in range(max(epochs, _MIN_STEPS // n_batches)):
        starts = lengths_to_offsets(lengths)[:-1]
        splits = rng.integers(0, lengths + 1)
        segment_order = rng.permutation(2 * len(lengths))
        word_indices = concat_ranges(
            np.append(starts, starts + splits)[segment_order],
            np.append(splits, lengths - splits)[segment_order],
        )
        for batch in np.array_split(word_indices, n_batches):
            gradients = tagger.gradients(words.take(batch), labels[batch])
            for param, gradient, accumulator in zip(params, gradients, accumulators):
                accumulator += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return tagger
