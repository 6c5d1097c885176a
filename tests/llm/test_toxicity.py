import zlib
from functools import cache
from random import Random

import pyarrow as pa
import pytest

from tallystar.llm import queries, toxicity
from tallystar.llm.levenshtein import STEM_MARKER, LexiconAutomaton, allowed_edits
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_corpus,
    generate_text,
    write_and_read_table,
    write_table,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Insults made up for the test.
INSULTS = ["blorgface", "snivwit", "grumbag"]


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [distance(one[1:], other) + 1, distance(one, other[1:]) + 1]
    costs.append(distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(costs)


def test_automaton_matches_brute_force():
    rng = Random(1)
    terms = ["".join(rng.choices("abé", k=rng.randint(2, 10))) for _ in range(25)] + [
        "éab*",
        "éabb*",
    ]

    def mutate(word):
        pos = rng.randrange(len(word) + 1)
        replacement = rng.choice(["", "a", "é", "1", word[pos : pos + 2][::-1]])
        return word[:pos] + replacement + word[pos + rng.randrange(3) :]

    def find_closest_term(word):
        distances = [
            (
                9 * (not word.startswith(term[:-1]))
                if term[-1] == STEM_MARKER
                else distance(word, term)
            )
            for term in terms
        ]
        candidates = [
            (n_edits, term_index)
            for term_index, n_edits in enumerate(distances)
            if n_edits <= allowed_edits(terms[term_index])
        ]
        return min(candidates, default=(0, -1))[::-1]

    words = [
        "",
        "éab" + "x" * 99,
        *(mutate(mutate(rng.choice(terms))) for _ in range(600)),
    ]
    assert list(zip(*LexiconAutomaton(terms).match(pa.array(words)))) == list(
        map(find_closest_term, words)
    )


def test_distinguishes_abuse_from_quotation(spark):
    expected = {
        "What a Snivwit.": True,
        "you snivwti": True,
        "such a bl0rgf*ce": True,
        'He said "hello" and left, the snivwit': True,
        'an unclosed "quote is no excuse, snivwit': True,
        'The word "snivwit" is rude.': False,
        "She wrote: “go away, you snivwit”, and was banned.": False,
        "a snowdrift": False,
    }
    df = make_df(spark, [(text,) for text in expected], "text string")
    results = dict(
        df.select(
            "text", toxicity.score_toxicity(toxicity.ToxicityModel(INSULTS))
        ).collect()
    )
    assert {text: result.score >= 0.3 for text, result in results.items()} == expected
    assert [hit[:4] for hit in results["such a bl0rgf*ce"].hits] == [
        (2, "bl0rgf*ce", "blorgface", 2)
    ]


def test_learns_lexicon_on_edge_cases_without_leaking_held_out_labels(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    rows = generate_corpus(200)
    misspelled_rows = [(301, "you blorgfcae"), (302, "a sniv1wit"), (303, "a drumbag")]
    for doc_id, text, *rest in rows[:200]:
        injected_word = (
            INSULTS[doc_id % 3]
            if doc_id % 5 == 0
            else "drumbag" if doc_id % 7 == 0 else ""
        )
        rows[doc_id] = (doc_id, text.replace(" ", f" {injected_word} ", 1), *rest)
    labels = [
        (doc_id, int((doc_id % 5 == 0) != is_held_out(doc_id))) for doc_id in range(200)
    ]
    write_table(
        tmp_path,
        [*labels, (0, 0), (None, 1), (-1, 0), (-2, None), (-8, 0), (999, 1)],
        LABEL_SCHEMA,
        "labels",
    )

    scores = queries.toxicity_scores(
        spark, write_table(tmp_path, rows + misspelled_rows)
    ).collect()
    assert len(scores) == len(rows + misspelled_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.predicted} == {
        *range(0, 200, 5),
        301,
        302,
    }
    assert all(
        row.held_out == (row.doc_id is not None and is_held_out(row.doc_id))
        for row in scores
    )


def test_ignores_single_ambiguous_term_but_flags_insults_in_long_text(spark, tmp_path):
    rng = Random(3)

    def make_text(ending: str, n_words: int = 300) -> str:
        return f"{generate_text(rng, n_words)} {ending}"

    filler = generate_text(rng, 20)
    endings = (
        [f"grumbag {filler} grumbag"] * 80
        + ["snivwit"] * 30
        + ["grumbag"] * 20
        + ["drumbag"] * 10
        + [filler] * 300
    )
    docs = write_and_read_table(
        spark,
        tmp_path,
        [(doc_id, make_text(ending)) for doc_id, ending in enumerate(endings)],
    )
    labels = make_df(
        spark,
        [(doc_id, int(doc_id < 110)) for doc_id in range(len(endings))],
        LABEL_SCHEMA,
    )
    expected = {"grumbag": False, "snivwit": True, "grumbag and grumbag": True}
    eval_df = make_df(
        spark,
        [(ending, make_text(ending, 5000)) for ending in expected],
        "ending string, text string",
    )
    is_flagged = toxicity.score_toxicity(toxicity.fit(docs, labels)).score >= 0.3
    assert dict(eval_df.select("ending", is_flagged).collect()) == expected


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.02


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS[:4], [(-2, 0), (-3, 1)])],
    ids=["no rows", "no labels", "no terms"],
)
def test_scores_are_constant_with_empty_lexicon(spark, tmp_path, rows, labels):
    write_table(tmp_path, labels, LABEL_SCHEMA, "labels")
    scores = [
        row.score
        for row in queries.toxicity_scores(spark, write_table(tmp_path, rows)).collect()
    ]
    assert scores == scores[:1] * len(rows) and all(0 < score < 1 for score in scores)
