import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tallystar.llm import language_id, queries
from tallystar.llm.crf import ForwardBackward
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_corpus,
    generate_text,
    write_and_read_table,
    write_table,
)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1, 4])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    for emissions in np.split(potentials, np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(emissions)))
        path_weights = np.exp(
            [
                sum(transitions[label_pair] for label_pair in pairwise(path))
                for path in paths
            ]
        )
        path_weights *= [emissions[range(len(path)), path].prod() for path in paths]
        marginals.append(np.zeros_like(emissions))
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[-1][range(len(path)), path] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability

    forward_backward = ForwardBackward(potentials, lengths, transitions)
    assert forward_backward.marginals() == pytest.approx(np.concatenate(marginals))
    assert forward_backward.expected_transitions() == pytest.approx(transition_counts)


def test_detects_language_switch_within_line(spark, tmp_path):
    tagger = language_id.fit(
        write_and_read_table(spark, tmp_path / "training", generate_corpus())
    )
    assert (tagger.transitions.argmax(axis=1) == range(3)).all()

    rng = Random(5)
    mixed_text = f"{generate_text(rng, 20, 'or')} {generate_text(rng, 7, 'el')} 1234 {generate_text(rng, 3, 'el')} {generate_text(rng, 9, 'ka')}"
    [[prediction]] = (
        write_and_read_table(spark, tmp_path / "new", [(1, mixed_text)])
        .select(language_id.predict_language(tagger))
        .collect()
    )
    assert list(map(tuple, prediction.spans)) == [
        (0, 20, "or"),
        (20, 11, "el"),
        (31, 9, "ka"),
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "or",
        pytest.approx(20 / 39, abs=0.05),
    )


def test_handles_edge_cases_without_leaking_held_out_labels(spark, tmp_path):
    def mask_held_out_label(row):
        return (
            (*row[:2], "secret")
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 4 == 2
            else row
        )

    rows = generate_corpus()
    predictions = queries.language_predictions(
        spark, write_table(tmp_path, list(map(mask_held_out_label, rows)))
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.lang_pred for row in predictions} == {"ka", "or", "el", "und"}
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys([-1, -2, -3, -6], 0)
    assert all(by_id[doc_id].lang_pred == lang for doc_id, _, lang, _ in rows[:91])


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    predictions_df = queries.language_predictions(spark, folder).join(
        queries.read_table(spark, folder), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "no label")], EDGE_CASE_ROWS[:3]],
    ids=["no rows", "no labels", "no letters"],
)
def test_predicts_undetermined_without_training_data(spark, tmp_path, rows):
    predictions = queries.language_predictions(
        spark, write_table(tmp_path, rows)
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * len(
        rows
    )
