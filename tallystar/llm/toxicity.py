"""Toxicity scoring based on fuzzy lexicon matching, weighted by context.

A *hit* is a word that the ``levenshtein`` automaton matches to a lexicon term. *Cues* are binary features of its
spelling and context that determine its probability of being abusive: an insult aimed at "you" scores high, while a
quoted one scores low. A text's score is the noisy-OR of its hit probabilities and a small base probability.

The lexicon, the allowlist of ordinary words that resemble a term, and the cue weights are learned from labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    to_list_array,
    to_struct_array,
)
from tallystar.llm.documents import doc_id, deterministic_uniform, text_or_empty
from tallystar.llm.levenshtein import STEM_MARKER, LexiconAutomaton
from tallystar.llm.words import (
    DictionaryEncodedWords,
    chunk_slices,
    regex_matches,
    map_text_batches,
    lookup_indices,
)
from tallystar.sources.scratch import Stager, working_tables

WINDOW = 6
"""Context window size, in words on each side of a hit."""
WIDE_WINDOW = 200
"""Number of words on each side of a hit to search for another hit, which would rule out an accidental match."""

# Prior log-odds that each cue adds to a hit. A cue that never occurs in the training data keeps its prior.
# A fuzzy hit is "disguised" if it contains a digit or symbol, else "confusable" if allowlisted words also resemble its
# term, else "misspelled". A hit is "crowded" if another exact or disguised hit is nearby. An exact hit on an ambiguous
# term is "stray" if the text is longer than WIDE_WINDOW and has no other exact or disguised hit within that window.
CUE_PRIORS = {
    "hit": 1.5,
    "misspelled": -1.0,
    "confusable": -3.0,
    "disguised": 0.0,
    "quoted": -4.0,
    "reported": -1.5,
    "addressed": 1.5,
    "crowded": 0.5,
    "stray": 0.0,
}

# Markers of reported speech and second-person address in English, French, German and Spanish.
REPORTING_WORDS = """
said says wrote writes called calls quoted quotes word term slur
dit écrit appelé traité cité mot terme
sagte schrieb nannte genannt zitiert wort begriff
dijo escribió llamó llamado citó palabra término
""".split()
ADDRESSING_WORDS = (
    "you your you're yourself tu toi t'es vous dich dir dein bist tú eres usted".split()
)

STEM_LENGTHS = (4, 5)
MIN_PRECISION = 0.7
MIN_EVIDENCE = 8.0
"""Minimum log-likelihood ratio, against the overall toxic label rate, for a word to become a candidate term."""

_ASSESSMENT_SCHEMA = (
    "struct<score: double, hits: array<struct<"
    "position: bigint, word: string, term: string, edits: bigint, cues: bigint, abuse: double>>>"
)
_OPENING_QUOTE_PATTERN = r"^[(\[]*[\"“„«‘]"
_CLOSING_QUOTE_PATTERN = r"(.[\"“’]|[”»])[[:punct:]]*$"
_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    terms: Sequence[str]
    ordinary: Sequence[str] = ()
    """Allowlist of words that fuzzy-match a term but are not misspellings of it."""
    confusable: Sequence[str] = ()
    """Terms that the allowlisted words fuzzy-match."""
    ambiguous: Sequence[str] = ()
    """Terms that also occur in non-toxic texts."""
    cue_weights: Sequence[float] = tuple(CUE_PRIORS.values())
    base_chance: float = 0.01


class _ContextWindows:
    """A tokenized batch of texts that supports context window lookups around any word."""

    def __init__(self, texts: pa.Array):
        raw_words = DictionaryEncodedWords.of(texts)
        self.words = raw_words.plain()
        self.text_of = parent_indices(raw_words.lengths)
        self.offsets = lengths_to_offsets(raw_words.lengths)
        self._opening, self._closing = (
            np.flatnonzero(regex_matches(raw_words.vocabulary, pattern)[raw_words.ids])
            for pattern in (_OPENING_QUOTE_PATTERN, _CLOSING_QUOTE_PATTERN)
        )

    def count_near(
        self, positions: np.ndarray, target_positions: np.ndarray, window: int = WINDOW
    ) -> np.ndarray:
        text_indices = self.text_of[positions]
        start, end = np.clip(
            [positions - window, positions + window + 1],
            self.offsets[text_indices],
            self.offsets[text_indices + 1],
        )
        return np.searchsorted(target_positions, end) - np.searchsorted(
            target_positions, start
        )

    def has_near(self, positions: np.ndarray, keywords: list[str]) -> np.ndarray:
        is_keyword = lookup_indices(self.words.vocabulary, keywords) >= 0
        return (
            self.count_near(positions, np.flatnonzero(is_keyword[self.words.ids])) > 0
        )

    def quoted(self) -> np.ndarray:
        """Return a mask of words between an opening quote and the next closing quote, within ``WINDOW`` of either."""
        closing = np.append(self._closing, len(self.text_of))[
            np.searchsorted(self._closing, self._opening)
        ]
        is_closed = closing < self.offsets[self.text_of[self._opening] + 1]
        first = self._opening[is_closed, None]
        last = closing[is_closed, None]
        steps = np.arange(WINDOW + 1)
        is_quoted = np.zeros(len(self.text_of), bool)
        is_quoted[np.minimum(first + steps, last)] = is_quoted[
            np.maximum(last - steps, first)
        ] = True
        return is_quoted


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_texts(
    model: ToxicityModel, automaton: LexiconAutomaton, texts: pa.Array
) -> pa.Array:
    contexts = _ContextWindows(texts)
    vocabulary = contexts.words.vocabulary
    ids = contexts.words.ids
    term_ids, edit_distances = automaton.match(vocabulary)
    positions = np.flatnonzero(
        ((term_ids >= 0) & (lookup_indices(vocabulary, list(model.ordinary)) < 0))[ids]
    )
    words = vocabulary.take(ids[positions])
    edits = edit_distances[ids[positions]]
    text_indices = contexts.text_of[positions]
    terms = pa.array(model.terms, pa.string()).take(term_ids[ids[positions]])

    is_disguised = (edits > 0) & regex_matches(words, r"[^\pL\pM'’-]")
    is_confident = (edits == 0) | is_disguised
    is_confusable = lookup_indices(terms, list(model.confusable)) >= 0
    is_isolated = (edits == 0) & (
        contexts.count_near(positions, positions[is_confident], WIDE_WINDOW) == 1
    )
    is_isolated &= contexts.words.lengths[text_indices] > WIDE_WINDOW
    cues = {
        "hit": np.ones(len(positions), bool),
        "misspelled": ~is_confident & ~is_confusable,
        "confusable": ~is_confident & is_confusable,
        "disguised": is_disguised,
        "quoted": contexts.quoted()[positions],
        "reported": contexts.has_near(positions, REPORTING_WORDS),
        "addressed": contexts.has_near(positions, ADDRESSING_WORDS),
        "crowded": contexts.count_near(positions, positions[is_confident])
        > is_confident,
        "stray": is_isolated & (lookup_indices(terms, list(model.ambiguous)) >= 0),
    }
    features = np.stack([cues[name] for name in CUE_PRIORS], axis=1)
    log_odds = features @ np.array(model.cue_weights)
    no_abuse_prob = np.exp(
        -np.bincount(text_indices, np.logaddexp(0, log_odds), len(texts))
    )
    hits = to_struct_array(
        position=positions - contexts.offsets[text_indices],
        word=words,
        term=terms,
        edits=edits,
        cues=features @ (1 << np.arange(len(cues))),
        abuse=_sigmoid(log_odds),
    )
    hit_lists = to_list_array(hits, np.bincount(text_indices, minlength=len(texts)))
    return to_struct_array(
        score=1 - (1 - model.base_chance) * no_abuse_prob, hits=hit_lists
    )


def score_toxicity(model: ToxicityModel) -> Column:
    """Return a struct column of ``score`` (0 to 1) and ``hits``, computed only from each row's full ``text``.

    Each hit holds the ``word``, its zero-based ``position``, the matched ``term``, the edit distance (``edits``), a
    ``cues`` bitmask in ``CUE_PRIORS`` order, and the ``abuse`` probability. A null or empty text has no hits and
    scores the model's base probability.
    """
    return map_text_batches(
        partial(_score_texts, model, LexiconAutomaton(model.terms)), _ASSESSMENT_SCHEMA
    )


def _extract_mentions(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (terms, text indices, term ids) of distinct unquoted mentions, for whole words and each stem length."""
    contexts = _ContextWindows(texts)
    vocabulary = contexts.words.vocabulary
    ids = contexts.words.ids
    is_eligible = regex_matches(vocabulary, r"\pL")[ids] & ~contexts.quoted()

    def deduplicate_pairs(
        text_indices: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(text_indices * len(vocabulary) + term_ids)
        return np.divmod(pairs[run_start_mask(pairs)], len(vocabulary))

    text_indices, word_ids = deduplicate_pairs(
        contexts.text_of[is_eligible], ids[is_eligible]
    )
    yield vocabulary, text_indices, word_ids
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            vocabulary, length, np.iinfo(np.int32).max, STEM_MARKER
        ).dictionary_encode()
        is_long_enough = (pc.utf8_length(vocabulary).to_numpy() >= length)[word_ids]
        yield stems.dictionary, *deduplicate_pairs(
            text_indices[is_long_enough],
            stems.indices.to_numpy()[word_ids[is_long_enough]],
        )


def _count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
        for terms, text_indices, term_ids in _extract_mentions(examples["text"]):
            toxic_counts, clean_counts = (
                np.bincount(term_ids[mask[text_indices]], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )


def _list_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        for terms, text_indices, term_ids in _extract_mentions(examples["text"]):
            yield pa.record_batch(
                {
                    "example": examples["example"].take(text_indices),
                    "term": terms.take(term_ids),
                }
            )


def _learn_terms(examples: DataFrame, toxic_rate: float, max_terms: int) -> list[str]:
    """Select words and stems associated with toxic labels, dropping those that merely co-occur with stronger terms.

    Each toxic example contributes its highest-scoring word and stem, plus any others that have at least a quarter of
    that score and no mentions in non-toxic examples.
    """
    counts = examples.mapInArrow(
        _count_mentions, "term string, toxic bigint, clean bigint"
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    doc_frequency = col("toxic") + col("clean")

    def log_likelihood_ratio(label: str, base_rate: float) -> Column:
        return when(
            col(label) > 0, col(label) * log(col(label) / (doc_frequency * base_rate))
        ).otherwise(0)

    candidates = totals.withColumn(
        "evidence",
        log_likelihood_ratio("toxic", toxic_rate)
        + log_likelihood_ratio("clean", 1 - toxic_rate),
    ).where(
        (col("toxic") >= max(MIN_PRECISION, toxic_rate) * doc_frequency)
        & (col("evidence") >= MIN_EVIDENCE)
    )
    mentions = examples.where("toxic").mapInArrow(
        _list_mentions, "example bigint, term string"
    )
    ranked_candidates = (
        mentions.join(candidates, "term")
        .groupBy("example", col("term").endswith(STEM_MARKER))
        .agg(
            sort_array(
                collect_list(struct("evidence", "term", "clean")), asc=False
            ).alias("ballot")
        )
    )
    selection_expr = "filter(ballot, (entry, rank) -> rank = 0 OR entry.clean = 0 AND 4 * entry.evidence >= ballot[0].evidence)"
    selected_terms = ranked_candidates.select(inline(expr(selection_expr))).distinct()
    top_terms = [
        row.term
        for row in selected_terms.orderBy(desc("evidence"), "term").take(max_terms)
    ]
    return sorted(top_terms, key=lambda term: term.endswith(STEM_MARKER))


def _fit_cue_weights(hits: pa.Table, base_prob: float) -> np.ndarray:
    """Fit MAP cue weights by sign-based gradient ascent (Rprop), with a unit Gaussian prior around ``CUE_PRIORS``."""
    hits = hits.sort_by([("example", "ascending"), ("cues", "ascending")])
    is_first = run_start_mask(hits["example"].to_numpy())
    example_indices = np.cumsum(is_first) - 1
    is_toxic = hits["toxic"].to_numpy()[is_first]
    features = hits["cues"].to_numpy()[:, None] >> np.arange(len(CUE_PRIORS)) & 1
    counts = hits["count"].to_numpy()
    priors = np.array(list(CUE_PRIORS.values()))
    weights = priors
    step_sizes = np.full(len(priors), 0.1)
    prev_gradient = np.zeros(len(priors))
    for _ in range(_ITERATIONS):
        log_odds = features @ weights
        clean_prob = (1 - base_prob) * np.exp(
            -np.bincount(example_indices, counts * np.logaddexp(0, log_odds))
        )
        example_gradients = np.where(is_toxic, clean_prob / (1 - clean_prob), -1)
        gradient = (
            example_gradients[example_indices] * counts * _sigmoid(log_odds)
        ) @ features - (weights - priors)
        step_sizes = np.minimum(
            step_sizes * np.where(gradient * prev_gradient < 0, 0.5, 1.2), 0.5
        )
        weights = weights + step_sizes * np.sign(gradient)
        prev_gradient = gradient
    return weights


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    prefiltered = valid_labels.where(
        deterministic_uniform("doc_id")
        < 2 * max_examples / max(valid_labels.select("doc_id").distinct().count(), 1)
    )
    sampled_labels = (
        prefiltered.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(deterministic_uniform("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("text").agg(
        F.max("toxic").alias("toxic"), xxhash64("text").alias("example")
    )


def _calibrate_model(
    model: ToxicityModel,
    examples: DataFrame,
    n_examples: int,
    n_toxic: int,
    max_allowlist_size: int,
    stage: Stager,
) -> ToxicityModel:
    """Fit the allowlist (fuzzy matches found in more non-toxic than toxic examples), ambiguous terms and weights."""
    scored = examples.select(
        "example",
        "toxic",
        score_toxicity(replace(model, ambiguous=model.terms))["hits"].alias("hits"),
    )
    hits = scored.select("example", "toxic", inline("hits"))
    hits = stage(
        hits.groupBy("example", "toxic", "word", "term", "edits", "cues").count()
    )
    fuzzy_hits = (
        hits.where("edits > 0").select("word", "term", "example", "toxic").distinct()
    )
    word_stats = stage(
        fuzzy_hits.groupBy("word", "term").agg(
            expr("count_if(NOT toxic) - count_if(toxic)").alias("lead")
        )
    )
    allowlist = word_stats.where("lead > 0")
    confusable = allowlist.groupBy("term").agg(count("*").alias("lookalikes"))
    cue_bits = {cue: 1 << index for index, cue in enumerate(CUE_PRIORS)}
    is_clean_use = f"(edits = 0 AND NOT toxic AND cues & {cue_bits['quoted']} = 0)"
    ambiguous = (
        hits.where(is_clean_use)
        .groupBy("term")
        .agg(count_distinct("example").alias("clean_uses"))
    )

    # Use leave-one-out word statistics so that each example is scored like an unseen document.
    is_allowlisted = expr("lead + if(toxic, 1, -1) > 0").eqNullSafe(True)
    misspelled_bit = cue_bits["misspelled"]
    toggle_mask = cue_bits["misspelled"] | cue_bits["confusable"]
    cues = expr(
        f"if(cues & {misspelled_bit} > 0 AND lookalikes > int(lead > 0), cues ^ {toggle_mask}, cues)"
    )
    cues = when(expr(f"clean_uses > int({is_clean_use})"), cues).otherwise(
        cues.bitwiseAND(~cue_bits["stray"])
    )
    training_hits = hits.join(word_stats, ["word", "term"], "left").where(
        ~is_allowlisted
    )
    training_hits = training_hits.join(confusable, "term", "left").join(
        ambiguous, "term", "left"
    )
    cue_counts = (
        training_hits.groupBy("example", "toxic", cues.alias("cues"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    labels_with_hits = (
        cue_counts.group_by(["example", "toxic"]).aggregate([])["toxic"].to_numpy()
    )
    base_prob = float(n_toxic - labels_with_hits.sum() + model.base_chance) / (
        n_examples - len(labels_with_hits) + 1
    )
    allowlist_rows = allowlist.orderBy(desc("lead"), "word").take(max_allowlist_size)
    return replace(
        model,
        ordinary=[row.word for row in allowlist_rows],
        confusable=sorted({row.term for row in allowlist_rows}),
        ambiguous=sorted(row.term for row in ambiguous.collect()),
        cue_weights=_fit_cue_weights(cue_counts, base_prob).tolist(),
        base_chance=base_prob,
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model on a hash-based sample of at most ``max_examples`` document ids from ``labels`` (doc_id, toxic).

    The model contains ``known_terms`` (which must be lowercase), up to ``max_terms`` learned terms, and up to
    ``max_terms`` allowlisted words. Labels with a null id or value are dropped. Identical texts are deduplicated, and
    a text or id with conflicting labels is treated as toxic. Training is skipped unless both classes are present.
    Other columns are ignored, and either DataFrame may be empty.
    """
    with working_tables(docs.sparkSession) as stage:
        examples = stage(_build_training_examples(docs, labels, max_examples))
        n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
        if n_toxic in (0, n_examples):
            return ToxicityModel(list(known_terms))
        model = ToxicityModel(
            [*known_terms, *_learn_terms(examples, n_toxic / n_examples, max_terms)]
        )
        return _calibrate_model(model, examples, n_examples, n_toxic, max_terms, stage)
