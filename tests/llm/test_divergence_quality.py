import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.divergence_quality import js_divergence
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_corpus,
    generate_text,
    tokenize_words,
    write_table,
)

_CLEAN_TEXT = generate_text(Random(7), 300)

# Deliberately corrupted text that passes the base rules.
LOW_QUALITY_TEXTS = {
    1001: _CLEAN_TEXT.upper(),
    1002: _CLEAN_TEXT.replace(" ", "### "),
    1003: " ".join(str(i**3) for i in range(200)),
    1004: " ".join(
        word for word in tokenize_words(generate_text(Random(8), 900)) if len(word) > 7
    ),
}
MISLABELLED = 1011
UNLABELLED = 1012
RARE_LANGUAGE = 1013
ROWS = [
    *generate_corpus(),
    *((doc_id, text, "ka", "web") for doc_id, text in LOW_QUALITY_TEXTS.items()),
    (MISLABELLED, _CLEAN_TEXT, "or", "web"),
    (UNLABELLED, _CLEAN_TEXT, None, "web"),
    (RARE_LANGUAGE, " ".join(chr(0x4E00 + i) * 3 for i in range(120)), "zz", "web"),
    (1021, "a b c a b c a b\n\n\n \n \nd\nd\nd \nD\nd", "ka", "web"),
    (1022, "buy it now " * 10 + generate_text(Random(9), 29), "ka", "web"),
    (1023, "buy it now " * 10 + generate_text(Random(9), 30), "ka", "web"),
]


def compute_base_counts(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    return queries.quality_verdicts(
        spark, write_table(tmp_path_factory.mktemp("quality"), ROWS)
    ).collect()


def test_base_counts_match_brute_force_on_edge_cases(verdicts):
    expected = [(doc_id, *compute_base_counts(text)) for doc_id, text, *_ in ROWS]
    assert_same_rows([(*row[:6], row.base_failed) for row in verdicts], expected)
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert all(
        (row.character_distance is None) == (row.n_words == 0) for row in verdicts
    )


def test_rejects_divergent_documents_and_keeps_clean_ones(verdicts):
    by_id = {row.doc_id: row for row in verdicts}
    assert [
        (by_id[doc_id].base_failed, by_id[doc_id].kept) for doc_id in LOW_QUALITY_TEXTS
    ] == [(False, False)] * len(LOW_QUALITY_TEXTS)
    assert all(
        by_id[doc_id].kept and by_id[doc_id].reference == lang
        for doc_id, _, lang, _ in ROWS[:91]
    )
    assert all(
        by_id[doc_id].kept for doc_id in (MISLABELLED, UNLABELLED, RARE_LANGUAGE)
    )


def test_js_divergence_matches_known_values():
    counts = np.array([[2, 2, 0], [0, 0, 9], [5, 0, 0]])
    assert js_divergence(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        [0, 1, 1.5 - 0.75 * np.log2(3)]
    )


def test_verdicts_match_sample_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labelled_df = queries.quality_verdicts(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labelled_df.collect() if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS[:3], ROWS[:2]],
    ids=["no rows", "no words", "no reference"],
)
def test_falls_back_to_base_rules_with_insufficient_reference_data(
    spark, tmp_path, rows
):
    verdicts = queries.quality_verdicts(spark, write_table(tmp_path, rows)).collect()
    assert len(verdicts) == len(rows) and all(
        row.kept != row.base_failed for row in verdicts
    )
