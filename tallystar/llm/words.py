"""Splitting Arrow batches of texts inside a task. A word is a run of anything but ASCII white space."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from tallystar.llm.arrays import (
    run_start_mask,
    from_binary_array,
    lengths_to_offsets,
    run_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 6 << 20
"""Text that a task works on at once. This bounds its memory, except that a single text is never divided."""

_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‚‘’–—…"


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Divide the rows into runs of about equal bytes, each within ``limit`` but for its last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    parts = -(-offsets[-1] // limit)
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * parts // max(offsets[-1], 1))
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_text_batches(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Column:
    """Compute one value from each ``text``, a chunk at a time. ``function`` sees a null text as empty."""

    @arrow_udf(result_type)
    def over_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows].fill_null("")) for rows in chunk_slices(texts, limit)]
        )

    return over_chunks(col("text").cast("string"))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines, and how many each text has."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.value_lengths().to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(parts.flatten()), 0)
    lengths = run_sums(
        is_word.to_numpy(zero_copy_only=False), parts.value_lengths().to_numpy()
    )
    return parts.flatten().filter(is_word), lengths


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters, and how many each text has."""
    decoded = str(from_binary_array(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(decoded, np.uint32), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def regex_matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def lookup_indices(texts: pa.Array, listed: list[str] | pa.Array) -> np.ndarray:
    """Where each text stands in ``listed``, or -1."""
    return pc.index_in(texts, pa.array(listed, texts.type)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """The words of some texts as indices into their distinct words, so that costly work is done once per spelling."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def plain(self) -> DictionaryEncodedWords:
        """The same words in lower case and without surrounding punctuation, which may leave a word empty."""
        encoded = pc.utf8_lower(
            pc.utf8_trim(self.vocabulary, _PUNCTUATION)
        ).dictionary_encode()
        return DictionaryEncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.lengths
        )
