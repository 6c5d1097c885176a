"""Word-level language identification, which detects code-switching that a document-level average would hide.

The ``crf`` tagger is trained on a bounded sample of labelled documents and sent to the tasks, which label every word
of every text. Each line is a separate CRF sequence. Only the sample is shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from tallystar.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    run_sums,
    to_list_array,
    to_struct_array,
)
from tallystar.llm.crf import ForwardBackward, Tagger, train
from tallystar.llm.documents import deterministic_uniform
from tallystar.llm.words import (
    CHUNK_BYTES,
    WORD_PATTERN,
    DictionaryEncodedWords,
    map_text_batches,
    split_lines,
)
from tallystar.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_WORDS = 64

PREDICTION_SCHEMA = "struct<lang_pred string, score double, spans array<struct<start bigint, words bigint, lang string>>>"


def _sample_passages(
    labelled: DataFrame, doc_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample up to ``per_language`` texts per language and extract a passage from each at a hash-based offset."""
    # Downsample by hash first to avoid splitting every text. Include the id so duplicates are sampled independently.
    rates = create_map(
        *[
            lit(item)
            for lang, n in doc_counts.items()
            for item in (lang, 2 * per_language / n)
        ]
    )
    sampled = labelled.where(
        deterministic_uniform("doc_id", "text") < rates[col("lang")]
    ).where(col("text").rlike(r"\p{L}"))
    words = sampled.select(
        "lang", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    )
    start = (
        pmod(F.hash("words"), greatest(size("words") - PASSAGE_WORDS + 1, lit(1))) + 1
    )
    passages = words.select(
        "lang", array_join(F.slice("words", start, PASSAGE_WORDS), " ").alias("passage")
    )
    return top_n_per_group(
        passages.distinct(), ["lang"], [xxhash64("passage")], per_language, "rank"
    ).drop("rank")


def fit(docs: DataFrame, max_passages: int = 2000) -> Tagger | None:
    """Train a tagger on rows with non-null ``text`` and ``lang``, or return ``None`` if no such text has a letter.

    The sample is at most ``max_passages`` passages of ``PASSAGE_WORDS`` words, stratified evenly by language and
    independent of partitioning. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    )
    doc_counts = dict(
        labelled.dropna(subset="lang").groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not doc_counts:
        return None
    sample = sorted(
        _sample_passages(
            labelled, doc_counts, max(max_passages // len(doc_counts), 1)
        ).collect()
    )
    if not sample:
        return None
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    words = DictionaryEncodedWords.of(pa.array([row.passage for row in sample])).plain()
    return train(
        languages.tolist(), words.vocabulary.take(words.ids), words.lengths, labels
    )


def _build_spans(
    labels: np.ndarray, n_words: np.ndarray, label_names: pa.Array
) -> pa.Array:
    text_indices = parent_indices(n_words)
    starts = np.flatnonzero(run_start_mask(labels) | run_start_mask(text_indices))
    spans = to_struct_array(
        start=starts - lengths_to_offsets(n_words)[text_indices[starts]],
        words=np.diff(starts, append=len(labels)),
        lang=label_names.take(labels[starts]),
    )
    return to_list_array(
        spans, np.bincount(text_indices[starts], minlength=len(n_words))
    )


def _predict(tagger: Tagger, texts: pa.Array) -> pa.Array:
    lines, line_counts = split_lines(texts)
    words = DictionaryEncodedWords.of(lines).plain()
    features = tagger.features(words.vocabulary)
    potentials = tagger.potentials(features).take(words.ids, axis=0)
    marginals = ForwardBackward(
        potentials, words.lengths, tagger.transitions
    ).marginals()

    n_words = run_sums(words.lengths, line_counts)
    expected_counts = run_sums(
        marginals * features.has_letter.astype(float)[words.ids, None], n_words
    )
    is_undetermined = ~expected_counts.any(axis=1)
    label_names = pa.array([*tagger.languages, UNDETERMINED])
    undetermined_label = len(tagger.languages)
    labels = np.where(
        np.repeat(is_undetermined, n_words),
        undetermined_label,
        marginals.argmax(axis=1),
    )
    return to_struct_array(
        lang_pred=label_names.take(
            np.where(
                is_undetermined, undetermined_label, expected_counts.argmax(axis=1)
            )
        ),
        score=expected_counts.max(axis=1)
        / np.where(is_undetermined, 1, expected_counts.sum(axis=1)),
        spans=_build_spans(labels, n_words, label_names),
    )


def predict_language(tagger: Tagger | None) -> Column:
    """Return a struct column of language predictions, based only on each row's full ``text``.

    ``spans`` lists runs of words in the same language, with zero-based word offsets. ``lang_pred`` is the language with
    the highest expected count of words containing a letter (the first on a tie), and ``score`` is its expected fraction
    of those words. The result is ``und`` with score 0 if the text is null, empty or has no letters, or if ``tagger`` is
    ``None``.
    """
    if tagger is None:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(PREDICTION_SCHEMA)
    return map_text_batches(
        partial(_predict, tagger),
        PREDICTION_SCHEMA,
        CHUNK_BYTES * 3 // max(len(tagger.languages), 4),
    )
