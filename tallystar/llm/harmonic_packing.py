"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece whose smallest fitting slot is ``capacity / k`` tokens belongs to size class ``k``, and a sequence of that class
holds exactly ``k`` pieces. Classes and workers are independent, so each task tokenises and packs its own partition
in a streaming pass, with no shuffle.

The standard algorithm wastes up to half a slot. To reduce padding, a piece that would underfill its slot is split so
that one part exactly fills the next smaller slot, and the few sequences still open when a partition ends are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from tallystar.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary_array,
)
from tallystar.llm.documents import doc_id, text_or_empty
from tallystar.llm.tokens import TokenEncoder
from tallystar.llm.words import chunk_slices
from tallystar.sources.scratch import stage

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "pieces_per_sequence bigint, sequence_id bigint, offset bigint"
)

_SEQUENCE_BITS = 32
_CHUNK_BYTES = 3 << 20


def slot_sizes(capacity: int, slack: int) -> np.ndarray:
    """Return ascending slot sizes ``capacity // k``, skipping similar ones because each class keeps a sequence open."""
    slots = [capacity]
    for size_class in range(2, capacity + 1):
        if slots[-1] - capacity // size_class >= max(min(slack, slots[-1]) / 2, 1):
            slots.append(capacity // size_class)
    return np.array(slots[::-1])


def cut(
    doc_tokens: np.ndarray, slots: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into pieces and return each piece's document index and length, in token order."""
    full_pieces, remaining = np.divmod(doc_tokens, slots[-1])
    doc_indices = [parent_indices(full_pieces)]
    lengths = [np.full(full_pieces.sum(), slots[-1])]
    while len(pending_docs := np.flatnonzero(remaining)):
        tail_lengths = remaining[pending_docs]
        slot_indices = np.searchsorted(slots, tail_lengths)
        doc_indices.append(pending_docs)
        lengths.append(
            np.where(
                slots[slot_indices] - tail_lengths <= slack,
                tail_lengths,
                slots[slot_indices - 1],
            )
        )
        remaining[pending_docs] -= lengths[-1]
    order = np.argsort(np.concatenate(doc_indices), kind="stable")
    return np.concatenate(doc_indices)[order], np.concatenate(lengths)[order]


class _Packer:
    """Streaming packer for one partition, with at most one open sequence per size class."""

    def __init__(self, capacity: int, slack: int, partition_id: int):
        self._capacity = capacity
        self._slack = slack
        self._slots = slot_sizes(capacity, slack)
        self._next_sequence = partition_id << _SEQUENCE_BITS
        self._waiting: list[pa.RecordBatch] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray
    ) -> pa.RecordBatch:
        """Split the documents, return the pieces of all completed sequences, and buffer the rest."""
        pieces = pa.concat_batches(
            [*self._waiting, self._pieces(doc_ids, token_ids, doc_tokens)]
        )
        size_classes = pieces["pieces_per_sequence"].to_numpy()
        order = np.argsort(size_classes, kind="stable")
        pieces_per_sequence, piece_counts = np.unique(size_classes, return_counts=True)
        sequence_counts = piece_counts // pieces_per_sequence
        is_packed = concat_ranges(0, piece_counts) < np.repeat(
            sequence_counts * pieces_per_sequence, piece_counts
        )
        self._waiting = [pieces.take(order[~is_packed])]
        return self._numbered(
            pieces.take(order[is_packed]),
            np.repeat(pieces_per_sequence, sequence_counts),
        )

    def close(self) -> pa.RecordBatch:
        """Flush the buffered pieces using first-fit decreasing bin packing."""
        [pieces] = self._waiting
        lengths = pieces["length"].to_numpy()
        remaining_capacity = np.full(len(lengths), self._capacity)
        assignments = np.zeros(len(lengths), np.int64)
        for piece in np.argsort(-lengths, kind="stable"):
            assignments[piece] = np.argmax(remaining_capacity >= lengths[piece])
            remaining_capacity[assignments[piece]] -= lengths[piece]
        merged = pieces.drop_columns("pieces_per_sequence")
        merged = merged.append_column(
            "pieces_per_sequence", pa.nulls(len(pieces), pa.int64())
        )
        return self._numbered(
            merged.take(np.argsort(assignments, kind="stable")),
            np.bincount(assignments),
        )

    def _pieces(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray
    ) -> pa.RecordBatch:
        doc_indices, lengths = cut(doc_tokens, self._slots, self._slack)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": lengths_to_offsets(lengths)[:-1]
                - lengths_to_offsets(doc_tokens)[doc_indices],
                "length": lengths,
                "ids": to_binary_array(token_ids.astype("<u4", copy=False), lengths),
                "doc_tokens": doc_tokens[doc_indices],
                "pieces_per_sequence": self._capacity
                // self._slots[np.searchsorted(self._slots, lengths)],
            }
        )

    def _numbered(
        self, pieces: pa.RecordBatch, piece_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Assign sequence ids and offsets to consecutive groups of pieces, with group sizes from ``piece_counts``."""
        sequence_indices = parent_indices(piece_counts)
        batch_offsets = lengths_to_offsets(pieces["length"].to_numpy())
        offsets = (
            batch_offsets[:-1]
            - batch_offsets[lengths_to_offsets(piece_counts)[sequence_indices]]
        )
        pieces = pieces.append_column(
            "sequence_id", pa.array(self._next_sequence + sequence_indices)
        )
        self._next_sequence += len(piece_counts)
        return pieces.append_column("offset", pa.array(offsets))


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    slack: int = 32,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack it into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``length`` tokens beginning at ``start`` in a document of ``doc_tokens`` tokens, placed
    at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    ``pieces_per_sequence`` is the size class, or null for the sequences merged at the end of a partition. ``slack`` is
    the maximum padding a document may leave in its slot; higher values mean fewer splits.

    Sequences never span partitions, so a retried task replaces whole sequences and identical partitions give identical
    results. A null or empty text yields only the end token, and a long one fills whole sequences. Each row is treated
    as a separate document, even with a null or duplicate id. Other columns are ignored, and empty input produces
    empty output.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive and slack must not be negative")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = packer = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_json)
            packer = packer or _Packer(capacity, slack, batch["partition"][0].as_py())
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                token_ids, counts = encoder.encode(batch["text"][chunk])
                yield packer.add(
                    batch["doc_id"][chunk],
                    np.insert(token_ids, np.cumsum(counts), end_id),
                    counts + 1,
                )
        if packer:
            yield packer.close()

    texts = docs.select(
        doc_id(), text_or_empty(), spark_partition_id().alias("partition")
    )
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble(pieces: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Return one row per sequence, with ``n_tokens``, ``ids`` padded to ``capacity``, and ``piece_offsets``.

    The pieces are materialised first: a retried task may receive its rows in a different order and pack them
    differently, and the shuffle must not mix output from the two attempts.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        stage(pieces)
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            call_function(
                "rpad", token_ids, lit(4 * capacity), lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            sorted_pieces["offset"].alias("piece_offsets"),
        )
    )
