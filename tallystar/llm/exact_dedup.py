"""Exact deduplication against historical documents, using a sharded minimal perfect hash of their distinct digests.

Two texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The index
stores one 40-byte slot per distinct historical text: its SHA-256 and the id of its canonical document (``winner``),
the first to contain it. A perfect hash maps unknown keys to arbitrary slots, so each hit is verified byte for byte
against the stored digest and then against the canonical text. Unmatched documents are deduplicated among themselves.

Duplicates are pre-aggregated before the shuffle, so each distinct text is looked up only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tallystar.llm.arrays import from_binary_array, to_binary_array
from tallystar.llm.documents import doc_id, text_or_empty
from tallystar.llm.perfect_hash import build_levels, lookup_slots
from tallystar.operators.joins import join_lookup_tables, apply_bloom_filter
from tallystar.sources.scratch import Stager, stage, working_tables

INDEX_SCHEMA = (
    "shard bigint, shards bigint, levels array<binary>, digests binary, winners binary"
)

SHARD_KEYS = 50_000
"""Target number of digests that one task indexes or looks up at a time."""


def _normalised() -> Column:
    # Skip single spaces: they account for nearly all whitespace and need no replacement.
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("text_sha256"), lit(n_shards)).alias("shard")


def _digests_to_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return from_binary_array(column, np.uint64)[0].reshape(-1, 4)


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_sha256``, the lowercase hex digest of its normalised text."""
    return docs.select(doc_id(), sha2(_normalised(), 256).alias("text_sha256"))


def _build_index_shards(
    canonical_ids: DataFrame, max_keys: int, shard_keys: int
) -> DataFrame:
    n_shards = max(-(-max_keys // shard_keys), 1)

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _digests_to_uint64(entries["digest"])
        levels = build_levels(keys)
        slot_order = np.argsort(lookup_slots(levels, keys))
        return pa.table(
            {
                "shard": entries["shard"][:1],
                "shards": [n_shards],
                "levels": [levels],
                "digests": [keys[slot_order].tobytes()],
                "winners": [entries["winner"].to_numpy()[slot_order].tobytes()],
            }
        )

    entries = canonical_ids.select(
        _shard_id(n_shards), unhex("text_sha256").alias("digest"), "winner"
    )
    return entries.groupBy("shard").applyInArrow(build_shard, INDEX_SCHEMA)


def build_index(history: DataFrame, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Index the distinct texts of ``history`` in a table with one row per shard, which can be stored and reused.

    Rows with a null id are excluded because the index cannot reference them.
    """
    docs_with_id = history.where(isnotnull("doc_id"))
    canonical_ids = (
        compute_digests(docs_with_id)
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("winner"))
    )
    return _build_index_shards(canonical_ids, docs_with_id.count(), shard_keys)


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys = _digests_to_uint64(shard["digests"])
        canonical_ids = from_binary_array(shard["winners"], np.int64)[0]
        yield pa.record_batch(
            {
                "digest": to_binary_array(keys.ravel(), np.full(*keys.shape)),
                "winner": canonical_ids,
            }
        )


def extend_index(
    index: DataFrame, docs: DataFrame, shard_keys: int = SHARD_KEYS
) -> DataFrame:
    """Build a new index from the existing entries and the texts of ``docs``, without rescanning the history.

    An already indexed text keeps its canonical id, even if a new id is smaller. Rows with a null id are excluded, and
    either input may be empty.
    """
    docs_with_id = docs.where(isnotnull("doc_id"))
    entries = index.select("digests", "winners").mapInArrow(
        _read_index_entries, "digest binary, winner bigint"
    )
    existing = entries.select(lower(F.hex("digest")).alias("text_sha256"), "winner")
    combined = existing.unionByName(
        compute_digests(docs_with_id), allowMissingColumns=True
    )
    canonical_ids = combined.groupBy("text_sha256").agg(
        coalesce(F.min("winner"), F.min("doc_id")).alias("winner")
    )
    [n_existing_keys] = index.selectExpr(
        "zeroifnull(sum(length(winners) DIV 8))"
    ).first()
    return _build_index_shards(
        canonical_ids, n_existing_keys + docs_with_id.count(), shard_keys
    )


def _probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(len(groups), pa.int64())
    if len(groups) and len(shard):
        keys = _digests_to_uint64(groups["digest"])
        slots = lookup_slots(shard["levels"][0].as_py(), keys)
        is_member = (slots >= 0) & (
            _digests_to_uint64(shard["digests"])[slots] == keys
        ).all(axis=1)
        canonical_ids = pa.array(
            from_binary_array(shard["winners"], np.int64)[0][slots], mask=~is_member
        )
    return groups.select(["text_sha256", "first_id", "group_size"]).append_column(
        "winner", canonical_ids
    )


def _probe_index(digests: DataFrame, index: DataFrame, shard_keys: int) -> DataFrame:
    """Return one row per distinct digest, with its canonical id in ``winner`` if the digest is indexed.

    If input rows far outnumber index keys, the shards are replicated to limit the number of lookups per task.
    """
    n_shards = index.agg(F.max("shards")).first()[0] or 1
    n_replicas = max(digests.count() // (n_shards * shard_keys), 1)
    groups = digests.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("group_size")
    )
    replica = pmod(F.hash("text_sha256"), lit(n_replicas)).alias("replica")
    probes = groups.select(
        "*", _shard_id(n_shards), replica, unhex("text_sha256").alias("digest")
    )
    replicated_index = index.withColumn(
        "replica", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    cogrouped = probes.groupBy("shard", "replica").cogroup(
        replicated_index.groupBy("shard", "replica")
    )
    return cogrouped.applyInArrow(
        _probe_shard,
        "text_sha256 string, first_id bigint, group_size bigint, winner bigint",
    )


def _find_false_matches(
    groups: DataFrame,
    history: DataFrame,
    docs: DataFrame,
    digests: DataFrame,
    stage_temp: Stager,
) -> DataFrame:
    """Return the digests of candidate duplicates whose normalised text does not match their canonical document's."""
    hits = groups.where(
        "winner IS NOT NULL AND (group_size > 1 OR NOT first_id <=> winner)"
    )
    hits = stage_temp(hits.select("text_sha256", "winner"))
    candidates = join_lookup_tables(
        digests, {"text_sha256": hits}, spread_by="doc_id"
    ).where("NOT doc_id <=> winner")

    def lookup_texts(source: DataFrame, lookup_ids: DataFrame) -> DataFrame:
        prefiltered = apply_bloom_filter(
            source.select(doc_id(), "text"), lookup_ids.selectExpr("wanted AS doc_id")
        )
        return prefiltered.join(lookup_ids, col("doc_id").eqNullSafe(col("wanted")))

    candidate_ids = stage_temp(candidates.selectExpr("doc_id AS wanted").distinct())
    candidate_texts = (
        lookup_texts(docs, candidate_ids).select(_normalised().alias("text")).distinct()
    )
    canonical_texts = lookup_texts(
        history, hits.selectExpr("winner AS wanted", "text_sha256")
    )
    canonical_texts = canonical_texts.select(_normalised().alias("text"), "text_sha256")
    candidate_texts = candidate_texts.withColumn("text_sha256", sha2("text", 256))
    return (
        candidate_texts.join(canonical_texts, ["text_sha256", "text"], "left_anti")
        .select("text_sha256")
        .distinct()
    )


def deduplicate(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame | None = None,
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Map each row to the canonical id for its text: the one in ``index``, or else the smallest id in ``docs``.

    The output columns are ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text), ``kept``,
    ``text_sha256`` and ``in_history``. If ``history`` (the indexed documents) is given, each duplicate is verified
    against the canonical text and treated as unmatched if that text was changed or deleted. Otherwise the digests are
    trusted and no text is shuffled. ``docs`` may include historical rows, which match their own index entries.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id and text are one document
    and get the same result. Non-null ids take precedence; if a text has only null ids, ``keep_id`` is null and its rows
    are kept. Other columns are ignored, and either input may be empty.
    """
    digests = stage(compute_digests(docs))
    with working_tables(docs.sparkSession) as stage_temp:
        groups = stage_temp(_probe_index(digests, stage_temp(index), shard_keys))
        if history is not None:
            false_matches = stage_temp(
                _find_false_matches(groups, history, docs, digests, stage_temp)
            ).withColumn("refuted", lit(True))
            groups = groups.join(false_matches, "text_sha256", "left")
            groups = groups.withColumn("winner", when(isnull("refuted"), col("winner")))
        resolved_groups = stage(
            groups.select("text_sha256", "first_id", "group_size", "winner")
        )
    keep_id = coalesce("winner", "first_id")
    return join_lookup_tables(
        digests, {"text_sha256": resolved_groups}, spread_by="doc_id"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
        isnotnull("winner").alias("in_history"),
    )
