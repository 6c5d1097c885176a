import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.arrays import (
    distinct_hashes,
    decode_varints,
    run_sums,
    encode_varints,
)
from tallystar.llm.words import DictionaryEncodedWords, chunk_slices
from tests.llm.corpus import tokenize_words

deterministic_settings = settings(database=None, derandomize=True, deadline=None)


@deterministic_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    encoded, widths = encode_varints(np.array(values, np.int64))
    assert decode_varints(encoded).tolist() == values
    assert widths.tolist() == [max(-(-value.bit_length() // 7), 1) for value in values]


@deterministic_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_distinct_hashes_preserves_low_bit_differences(values):
    distinct, inverse_indices = distinct_hashes(np.array(values, np.uint64))
    assert distinct.tolist() == sorted(set(values))
    assert distinct[inverse_indices].tolist() == values


def test_empty_runs_sum_to_zero():
    assert run_sums(np.arange(4), np.array([0, 3, 0, 1, 0])).tolist() == [0, 3, 0, 3, 0]


@deterministic_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\u00a0aé😀")))
def test_words_split_on_ascii_whitespace_only(texts):
    words = DictionaryEncodedWords.of(pa.array(texts, pa.string()))
    assert words.lengths.tolist() == [len(tokenize_words(text)) for text in texts]
    assert words.vocabulary.take(words.ids).to_pylist() == tokenize_words(
        " ".join(texts)
    )


def test_chunks_cover_every_row_once():
    texts = pa.array(["x" * 50, None, "", "x" * 500, "x" * 60, "x" * 60])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in chunk_slices(texts, limit=100)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()
