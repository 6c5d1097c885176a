"""Batch tokenization that runs the tokenizer once per distinct word instead of once per occurrence."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallystar.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    run_sums,
    to_binary_array,
    to_list_array,
)
from tallystar.llm.words import lookup_indices

CACHE_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 4096

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each ASCII space or newline followed by a visible character; return fragments and per-text counts.

    The byte-level pre-tokenizer always starts a token at these boundaries and looks no further across them, so a
    text's token ids are the concatenation of its fragments' ids.
    """
    data, sizes = from_binary_array(texts)
    offsets = lengths_to_offsets(sizes)
    space_indices = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    next_bytes = data[space_indices + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_indices[
            (next_bytes > 0x20) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    # Do not split before a text's last byte, because the byte after it belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, np.diff(boundaries)).view(pa.string()), np.diff(
        np.searchsorted(boundaries, offsets)
    )


class TokenEncoder:
    """Encode Arrow strings with a ``tokenizers`` JSON definition. Special-token strings are treated as ordinary text.

    Plain byte-level tokenizers are applied word by word with a cache. All other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        fragments, fragment_counts = (
            _split_fragments(texts)
            if self._by_word
            else (texts, np.ones(len(texts), np.int64))
        )
        encoded = fragments.cast(pa.string()).dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return ids.flatten().to_numpy(), run_sums(
            pc.list_value_length(ids).to_numpy().astype(np.int64), fragment_counts
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget()
        cache_indices = lookup_indices(fragments, self._known).copy()
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        id_batches = [
            self._tokenize(uncached[start : start + _ENCODE_BATCH_SIZE])
            for start in range(0, len(uncached), _ENCODE_BATCH_SIZE)
        ]
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, *id_batches])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        strings = fragments.to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [], []
        for encoding in self._tokenizer.encode_batch_fast(
            strings, add_special_tokens=False
        ):
            ids += encoding.ids
            lengths.append(len(encoding))
        return to_list_array(np.array(ids, np.uint32), np.array(lengths))
