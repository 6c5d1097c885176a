"""Count hashed features across the corpus and join the totals back to the documents that contain them.

Shuffling one row per n-gram would move several times the corpus size. Instead, documents are stored in *blocks* of
about a million words. Each block sends one request row to each *shard* of the hash range, holding its distinct keys in
that shard and their counts. The shard sums the counts and responds with only the totals, in request order. A key
appears at most once per block regardless of its frequency, and no count table is broadcast or collected.

With very many blocks and shards, each row would hold very few keys, and the shard of a hot key would receive a row from
every block. Aggregation then runs in two levels: each intermediate *relay* pre-aggregates one hash range for a subset
of the blocks and forwards the merged requests. This limits each task to about sqrt(number of shards) rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from tallystar.llm.arrays import (
    distinct_hashes,
    from_binary_array,
    decode_varints,
    run_sums,
    hash_to_range,
    to_binary_array,
    to_list_array,
    encode_varints,
)
from tallystar.llm.words import DictionaryEncodedWords, chunk_slices

SHARD_KEYS = 1_000_000
"""Target number of keys that one task aggregates at a time."""

DIRECT_SHARDS = 32_768
"""Maximum number of shards for single-level aggregation, enough for about 200 GB of text."""

_DOCUMENT_BITS = 33
_REQUEST_SCHEMA = "block bigint, part bigint, shard bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "block bigint, part bigint, shard bigint, counted_keys bigint, totals binary"
)


@dataclass(frozen=True)
class Block:
    """A batch of documents from one ``part`` of the corpus, with globally unique indices starting at ``id``."""

    id: int
    part: int
    keys: pa.Array
    lengths: np.ndarray
    word_hashes: np.ndarray


KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]
"""A function that returns a block's distinct 64-bit keys in ascending order, and a row of two counts per key."""


def _encode_block(block_id: int, part: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = DictionaryEncodedWords.of(pc.ascii_lower(docs["text"]))
    # Assign the smallest ids to the most frequent words so they encode as one-byte varints.
    by_frequency = np.argsort(-np.bincount(words.ids), kind="stable")
    ranks = np.empty(len(by_frequency), np.int32)
    ranks[by_frequency] = np.arange(len(ranks))
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "part": [part],
            "n_docs": [len(docs)],
            "n_words": [len(words.ids)],
            "keys": to_list_array(docs["key"], [len(docs)]),
            "lengths": [encode_varints(words.lengths)[0].tobytes()],
            "vocabulary": [hashes[by_frequency].tobytes()],
            "words": [encode_varints(ranks[words.ids])[0].tobytes()],
        }
    )


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Encode rows of ``key``, ``text`` and ``part`` as blocks, lower-casing ASCII and hashing words to 64 bits.

    Blocks depend on the input partitioning, so materialise the result before reading it more than once.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_offset = 0
        for batch in batches:
            for part in batch["part"].unique().to_pylist():
                part_docs = batch.filter(pc.equal(batch["part"], part))
                for chunk in chunk_slices(part_docs["text"]):
                    yield _encode_block(
                        (batch["partition"][0].as_py() << _DOCUMENT_BITS) + doc_offset,
                        part,
                        part_docs[chunk],
                    )
                    doc_offset += chunk.stop - chunk.start

    schema = (
        f"block bigint, part bigint, n_docs bigint, n_words bigint, keys array<{dict(docs.dtypes)['key']}>, "
        "lengths binary, vocabulary binary, words binary"
    )
    return docs.withColumn("partition", spark_partition_id()).mapInArrow(
        encode_partition, schema
    )


def _decode_block(blocks: pa.Table | pa.RecordBatch, row: int) -> Block:
    def read_bytes(column: str) -> np.ndarray:
        return np.frombuffer(blocks[column][row].as_buffer(), np.uint8)

    hashes = read_bytes("vocabulary").view(np.uint64)[
        decode_varints(read_bytes("words"))
    ]
    block_id = blocks["block"][row].as_py()
    part = blocks["part"][row].as_py()
    return Block(
        block_id,
        part,
        blocks["keys"][row].values,
        decode_varints(read_bytes("lengths")),
        hashes,
    )


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    data, widths = encode_varints(counts.ravel())
    return to_binary_array(data, run_sums(widths, 2 * lengths))


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    return decode_varints(from_binary_array(column)[0]).reshape(-1, 2)


def _questions(
    block_id: int, part: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids, lengths = np.unique(hash_to_range(keys, n_shards), return_counts=True)
    return pa.record_batch(
        {
            "block": np.full(len(shard_ids), block_id),
            "part": np.full(len(shard_ids), part),
            "shard": shard_ids,
            "keys": to_binary_array(keys, lengths),
            "counts": _pack_counts(counts, lengths),
        }
    )


class _RequestBatch:
    """A batch of count requests, with their distinct ``keys`` in ascending order."""

    def __init__(self, questions: pa.Table):
        self._questions = questions
        requested_keys, self._lengths = from_binary_array(questions["keys"], np.uint64)
        self.keys, self._places = distinct_hashes(requested_keys)

    def counts(self) -> np.ndarray:
        columns = _unpack_counts(self._questions["counts"]).T
        return np.stack(
            [np.bincount(self._places, column) for column in columns], axis=1
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, counted_keys: int) -> pa.Table:
        key_counts = np.zeros(len(self._questions), np.int64)
        key_counts[0] = counted_keys
        responses = self._questions.select(["block", "part", "shard"]).append_column(
            "counted_keys", pa.array(key_counts)
        )
        return responses.append_column(
            "totals", _pack_counts(totals.take(self._places, axis=0), self._lengths)
        )


def _sum_counts(questions: pa.Table) -> pa.Table:
    batch = _RequestBatch(questions)
    totals = batch.counts()
    return batch.answers(totals, np.count_nonzero(totals[:, 0] + totals[:, 1]))


def _aggregate_by_shard(questions: DataFrame) -> DataFrame:
    return questions.groupBy("shard").applyInArrow(_sum_counts, _RESPONSE_SCHEMA)


def _aggregate_two_level(questions: DataFrame, n_ranges: int) -> DataFrame:
    """Aggregate requests over ``n_ranges`` hash ranges, each with ``n_ranges`` relays and ``n_ranges`` shards."""

    def merge_requests(requests: pa.Table) -> pa.Table:
        batch = _RequestBatch(requests)
        return pa.table(
            _questions(
                requests["relay"][0].as_py(), 0, batch.keys, batch.counts(), n_ranges**2
            )
        )

    def fan_out_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _RequestBatch(requests).answers(
            decode_totals(responses), pc.sum(responses["counted_keys"]).as_py()
        )

    relay_id = col("shard") * n_ranges + pmod(xxhash64("block"), lit(n_ranges))
    by_relay = questions.withColumn("relay", relay_id).groupBy("relay")
    responses = _aggregate_by_shard(
        by_relay.applyInArrow(merge_requests, _REQUEST_SCHEMA)
    )
    return by_relay.cogroup(
        responses.withColumnRenamed("block", "relay").groupBy("relay")
    ).applyInArrow(fan_out_responses, _RESPONSE_SCHEMA)


def aggregate_corpus_counts(
    blocks: DataFrame, count_keys: KeyCounter, expected_keys: int
) -> DataFrame:
    """Sum the per-block counts from ``count_keys`` across the corpus and return the response rows for each block.

    The ``counted_keys`` column sums to the number of distinct keys with a non-zero count.
    """
    n_shards = max(-(-expected_keys // SHARD_KEYS), 1)
    is_direct = n_shards <= DIRECT_SHARDS
    n_ranges = n_shards if is_direct else isqrt(n_shards - 1) + 1

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            _decode_block(batch, row) for batch in batches for row in range(len(batch))
        ):
            yield _questions(block.id, block.part, *count_keys(block), n_ranges)

    requests = blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)
    return (
        _aggregate_by_shard(requests)
        if is_direct
        else _aggregate_two_level(requests, n_ranges)
    )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode a block's responses into two corpus-wide counts per requested key, in ascending key order."""
    return _unpack_counts(responses.sort_by("shard")["totals"])


def map_blocks(
    blocks: DataFrame,
    block_rows: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``blocks`` and ``block_rows`` by ``block``, and apply ``func`` to each decoded block and its rows."""

    def apply(block: pa.Table, rows: pa.Table) -> pa.Table:
        return func(_decode_block(block, 0), rows)

    return (
        blocks.groupBy("block")
        .cogroup(block_rows.groupBy("block"))
        .applyInArrow(apply, schema)
    )
