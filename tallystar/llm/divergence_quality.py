"""Quality filtering based on a document's divergence from per-language reference distributions.

Each language's *reference profile* is fitted on the corpus: the median proportion of each character class across its
documents, which is robust to outliers, and the frequencies of its most common words. A document is compared with the
nearest reference using the Jensen-Shannon distance of both histograms. Short texts are noisy, so each check has a
minimum length, and the divergence expected from sampling noise at the text's length is added to the threshold.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, struct, when

from tallystar.llm.arrays import (
    combine_hashes,
    run_start_mask,
    distinct_hashes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_sums,
    to_struct_array,
)
from tallystar.llm.documents import text_or_empty
from tallystar.llm.words import (
    DictionaryEncodedWords,
    chunk_slices,
    code_points,
    regex_matches,
    map_text_batches,
    lookup_indices,
    split_lines,
)
from tallystar.operators.ranking import top_n_per_group

SPACE, LOWER, UPPER, UNCASED, DIGIT, PUNCTUATION, MARKUP, OTHER = CLASSES = range(8)

MAX_LANGUAGES = 1000

_SPACES = " \t\n\v\f\r"
_MARKUP = "#*$%&|<>"
_CATEGORIES = {
    "Ll": LOWER,
    "Lu": UPPER,
    "L": UNCASED,
    "M": UNCASED,
    "N": DIGIT,
    "P": PUNCTUATION,
}

# Reference statistics are aggregated as item counts in several frequency tables: one per character class, keyed by
# quantized proportion, plus these two for word counts and totals.
_WORDS, _TOTAL = -1, -2
_QUANTIZATION_LEVELS = 200
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the two base rules and the two distance checks, with the minimum text length for each check."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.19
    character_test_from: int = 200
    max_word_distance: float = 0.22
    word_test_from: int = 100


@dataclass(frozen=True)
class ReferenceProfile:
    lang: str | None
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray
    """Relative frequency of each common word, followed by one bin for all other words."""


def _classify_character(character: str) -> int:
    if character in _SPACES:
        return SPACE
    if character in _MARKUP:
        return MARKUP
    category = unicodedata.category(character)
    return _CATEGORIES.get(category, _CATEGORIES.get(category[0], OTHER))


def _histograms(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        rows * shape[1] + columns, minlength=shape[0] * shape[1]
    ).reshape(shape)


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the characters of each class in each text."""
    codepoints, lengths = code_points(texts)
    alphabet = [*range(128), *np.unique(codepoints[codepoints >= 128]).tolist()]
    class_lookup = np.zeros(max(alphabet) + 1, np.uint8)
    class_lookup[alphabet] = [
        _classify_character(chr(codepoint)) for codepoint in alphabet
    ]
    codepoints_by_text = np.split(codepoints, np.cumsum(lengths)[:-1])
    return np.array(
        [
            np.bincount(class_lookup.take(text), minlength=len(CLASSES))
            for text in codepoints_by_text
        ]
    )


def js_divergence(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon divergence (squared distance) in bits between each row of counts and ``expected``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.clip(
        entropy((observed + expected) / 2)
        - (entropy(observed) + entropy(expected)) / 2,
        0,
        1,
    )


def _reference_counts(lang: pa.Scalar, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    def make_count_batch(
        table_id: int, items: pa.Array, counts: Sequence[int]
    ) -> pa.RecordBatch:
        key_columns = {
            "lang": pa.repeat(lang, len(items)),
            "table": np.full(len(items), table_id),
        }
        return pa.record_batch(
            key_columns | {"item": items.cast(pa.string()), "count": counts}
        )

    words = DictionaryEncodedWords.of(texts).plain()
    has_letter = regex_matches(words.vocabulary, r"\pL")
    yield make_count_batch(
        _WORDS, words.vocabulary.filter(has_letter), np.bincount(words.ids)[has_letter]
    )
    yield make_count_batch(
        _TOTAL,
        pa.array(["words", "documents"]),
        [len(words.ids), np.count_nonzero(words.lengths)],
    )
    class_counts = count_character_classes(texts)[words.lengths > 0]
    # Quantize on a square-root scale, which gives the finest resolution where the distance is most sensitive.
    levels = np.rint(
        _QUANTIZATION_LEVELS
        * np.sqrt(class_counts / class_counts.sum(axis=1, keepdims=True))
    ).astype(np.int64)
    for character_class in CLASSES:
        unique_levels, doc_counts = np.unique(
            levels[:, character_class], return_counts=True
        )
        yield make_count_batch(character_class, pa.array(unique_levels), doc_counts)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        for lang_index, lang in enumerate(langs.dictionary):
            texts = batch["text"].filter(langs.indices.to_numpy() == lang_index)
            for chunk in chunk_slices(texts):
                yield from _reference_counts(lang, texts[chunk])


def _median_share(documents_by_level: dict[str, int]) -> float:
    cumulative_counts = np.cumsum(
        [
            documents_by_level.get(str(level), 0)
            for level in range(_QUANTIZATION_LEVELS + 1)
        ]
    )
    return (
        np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)
        / _QUANTIZATION_LEVELS
    ) ** 2


def _build_reference(
    lang: str | None, tables: dict[int, dict[str, int]]
) -> ReferenceProfile:
    medians = np.array(
        [_median_share(tables[character_class]) for character_class in CLASSES]
    )
    common_word_counts = list(tables[_WORDS].values())
    word_counts = np.array(
        [*common_word_counts, tables[_TOTAL]["words"] - sum(common_word_counts)]
    )
    return ReferenceProfile(
        lang,
        medians / (medians.sum() or 1),
        list(tables[_WORDS]),
        word_counts / word_counts.sum(),
    )


def fit_references(
    docs: DataFrame, common_words: int = 16, min_documents: int = 10
) -> list[ReferenceProfile]:
    """Fit a reference profile for each ``lang``, including null, with at least ``min_documents`` containing words.

    Uses all documents, without sampling. Ties in word frequency are broken lexicographically. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` distinct values.
    """
    if docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    texts = docs.select(col("lang").cast("string"), text_or_empty())
    counts = texts.mapInArrow(
        _count_partition, "lang string, table bigint, item string, count bigint"
    )
    totals = counts.groupBy("lang", "table", "item").agg(F.sum("count").alias("count"))
    # The top-N limit applies only to words. The other tables are small, so each item gets its own group and is kept.
    keyed_totals = totals.withColumn(
        "contest", when(col("table") != _WORDS, col("item"))
    )
    ranked = top_n_per_group(
        keyed_totals,
        ["lang", "table", "contest"],
        [desc("count"), "item"],
        common_words,
        "rank",
    )
    tables_by_lang: dict = defaultdict(lambda: defaultdict(dict))
    for lang, table_id, item, count, *_ in sorted(
        ranked.collect(), key=lambda row: (str(row.lang), row.rank)
    ):
        tables_by_lang[lang][table_id][item] = count
    supported = [
        lang
        for lang, tables in tables_by_lang.items()
        if tables[_TOTAL]["documents"] >= max(min_documents, 1)
    ]
    return [_build_reference(lang, tables_by_lang[lang]) for lang in supported]


def _count_duplicate_lines(
    lines: pa.Array, line_counts: np.ndarray, has_word: np.ndarray
) -> np.ndarray:
    keys = np.sort(
        (
            parent_indices(line_counts) * len(lines)
            + lines.dictionary_encode().indices.to_numpy()
        )[has_word]
    )
    return np.bincount(
        keys[~run_start_mask(keys)] // len(lines), minlength=len(line_counts)
    )


def _count_repeated_words(words: DictionaryEncodedWords) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    hashes = mix64(parent_indices(words.lengths) * len(words.vocabulary) + words.ids)
    starts = concat_ranges(
        lengths_to_offsets(words.lengths)[:-1], np.maximum(words.lengths - 2, 0)
    )
    _, trigram_ids = distinct_hashes(
        combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])[starts]
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return run_sums(is_repeated, words.lengths)


def _find_nearest_reference(
    class_counts: np.ndarray,
    words: DictionaryEncodedWords,
    references: Sequence[ReferenceProfile],
) -> dict[str, pa.Array]:
    """Return the reference with the lowest total divergence and its distances; null without words or references."""
    common_words = sorted(
        {word for reference in references for word in reference.common_words}
    )
    word_indices = lookup_indices(words.vocabulary, common_words)[words.ids]
    text_indices = parent_indices(words.lengths)[word_indices >= 0]
    word_indices = word_indices[word_indices >= 0]
    nearest = np.zeros(len(class_counts), np.int64)
    best_divergences = np.full((2, len(class_counts)), np.inf)
    for reference_index, reference in enumerate(references):
        bins = len(reference.word_shares)
        bin_indices = (
            lookup_indices(pa.array(common_words, pa.string()), reference.common_words)
            % bins
        )
        counts = _histograms(
            text_indices, bin_indices[word_indices], (len(class_counts), bins)
        )
        counts[:, -1] += words.lengths - counts.sum(axis=1)
        divergences = np.stack(
            [
                js_divergence(class_counts, reference.class_shares),
                js_divergence(counts, reference.word_shares),
            ]
        )
        is_nearer = divergences.sum(axis=0) < best_divergences.sum(axis=0)
        nearest[is_nearer], best_divergences[:, is_nearer] = (
            reference_index,
            divergences[:, is_nearer],
        )
    null_mask = (words.lengths == 0) | (not references)
    return {
        "reference": pa.array([ref.lang for ref in references], pa.string()).take(
            pa.array(nearest, mask=null_mask)
        ),
        "character_distance": pa.array(np.sqrt(best_divergences[0]), mask=null_mask),
        "word_distance": pa.array(np.sqrt(best_divergences[1]), mask=null_mask),
    }


_PROFILE_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "reference string, character_distance double, word_distance double"
)


def _profile_texts(references: Sequence[ReferenceProfile], texts: pa.Array) -> pa.Array:
    lines, line_counts = split_lines(texts)
    line_words = DictionaryEncodedWords.of(lines)
    words = DictionaryEncodedWords(
        line_words.vocabulary, line_words.ids, run_sums(line_words.lengths, line_counts)
    )
    class_counts = count_character_classes(texts)
    return to_struct_array(
        n_words=words.lengths,
        word_chars=class_counts.sum(axis=1) - class_counts[:, SPACE],
        n_symbols=class_counts[:, MARKUP],
        n_dup_lines=_count_duplicate_lines(lines, line_counts, line_words.lengths > 0),
        n_repeat_words=_count_repeated_words(words),
        **_find_nearest_reference(class_counts, words.plain(), references),
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, length_col: str, min_length: int, bins: int
) -> Column:
    sampling_bias = (bins - 1) / (8 * float(np.log(2)) * greatest(length_col, lit(1)))
    return (col(length_col) >= min_length) & (
        col(distance_col) ** 2 > limit**2 + sampling_bias
    )


def assess_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row as a ``document`` struct with its quality metrics and the ``base_failed`` and ``kept`` flags.

    The metrics count words, word characters, markup symbols, non-blank lines that duplicate an earlier line, and words
    in repeated trigrams. The base rules reject texts with too few words or too much repetition. Distances are measured
    to the nearest ``reference`` (the first on a tie), so a wrong or null ``lang`` does not penalise a clean text.
    Only the base rules apply to a ``lang`` too rare to have a reference.

    Null or empty texts have no words and null distances, and are rejected. Long texts are not truncated. Rows are
    evaluated independently, even with null or duplicate ids. Other columns are preserved in ``document``, and empty
    input produces empty output.
    """
    profile = map_text_batches(
        partial(_profile_texts, references), _PROFILE_SCHEMA, _CHUNK_BYTES
    ).alias("profile")
    metrics = docs.select(struct("*").alias("document"), profile).select(
        "document", "profile.*"
    )
    n_words = col("n_words")
    lang = col("document.lang").cast("string")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    word_bins = max((len(reference.word_shares) for reference in references), default=1)
    is_character_outlier = _exceeds_distance_limit(
        "character_distance",
        thresholds.max_character_distance,
        "word_chars",
        thresholds.character_test_from,
        len(CLASSES),
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance",
        thresholds.max_word_distance,
        "n_words",
        thresholds.word_test_from,
        word_bins,
    )
    checks_apply = lang.isNull() | lang.isin(
        [reference.lang for reference in references if reference.lang is not None]
    )
    diverges = (checks_apply & (is_character_outlier | is_word_outlier)).eqNullSafe(
        True
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
    )
