"""Group near-duplicates with an exact Jaccard self-join on word shingles. See ``segments`` for the signature scheme.

1. Identical texts are deduplicated into one *node*.
2. Signatures are counted across the corpus to give the cost of each probe. Most nodes have enough probes with no
   matches and are pruned here.
3. The remaining probes are joined to the index in buckets. Buckets that share members are merged into *cells*, so each
   set is shuffled roughly once rather than once per pair.
4. Cells are verified in *tiles* of bounded size. An oversized cell is split into chunks, which are first verified
   independently. Only nodes outside the cell's largest component are then compared against the other chunks.
5. Connected components are computed over the links. Links can optionally be counted, which compares all chunk pairs.

Candidates are never capped, so no link is missed. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.arrays import lengths_to_offsets, concat_ranges, to_binary_array
from tallystar.llm.blocks import (
    Block,
    aggregate_corpus_counts,
    map_blocks,
    encode_blocks,
    decode_totals,
)
from tallystar.llm.documents import doc_id, to_keyed_documents, row_key, text_or_empty
from tallystar.llm.segments import (
    PartitionScheme,
    Segments,
    count_tile_links,
    link_tile,
    shingle_sets,
)
from tallystar.operators.components import connected_components
from tallystar.operators.joins import join_lookup_tables
from tallystar.sources.scratch import Stager, stage, working_tables

TILE_SHINGLES = 1 << 18
"""Target load per chunk, measured as its shingle count plus a fixed overhead per set."""

_SET_OVERHEAD = 128
_NODE_SCHEMA = "block bigint, node bigint, size bigint, digest string, doc_id bigint, probes array<bigint>, entries array<bigint>"
_NODE_COLUMNS = ("block", "node", "size")


def _count_signatures(
    scheme: PartitionScheme, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    return Segments(
        *shingle_sets(block.word_hashes, block.lengths, scheme.shingle_words), scheme
    ).tally()


def _build_nodes(scheme: PartitionScheme, block: Block, answers: pa.Table) -> pa.Table:
    shingles, sizes = shingle_sets(
        block.word_hashes, block.lengths, scheme.shingle_words
    )
    probes, entries = Segments(shingles, sizes, scheme).postings(decode_totals(answers))
    return pa.table(
        {
            "block": np.full(len(sizes), block.id),
            "node": block.id + np.arange(len(sizes)),
            "size": sizes,
            "digest": block.keys.field("digest"),
            "doc_id": block.keys.field("doc_id"),
            "probes": probes,
            "entries": entries,
        }
    )


def _build_shingle_sets(
    scheme: PartitionScheme, block: Block, wanted: pa.Table
) -> pa.Table:
    nodes = wanted["node"].to_numpy()
    lengths = block.lengths[nodes - block.id]
    word_hashes = block.word_hashes[
        concat_ranges(lengths_to_offsets(block.lengths)[nodes - block.id], lengths)
    ]
    return pa.table(
        {
            "node": nodes,
            "shingles": to_binary_array(
                *shingle_sets(word_hashes, lengths, scheme.shingle_words)
            ),
        }
    )


def _assign_cells(nodes: DataFrame, materialise: Stager) -> DataFrame:
    """Return one row per ``cell`` and node, with its probes and entries there. Every candidate pair shares a cell."""
    probes = nodes.select(
        *_NODE_COLUMNS,
        explode("probes").alias("signature"),
        lit(True).alias("is_probe"),
    )
    postings = probes.union(
        nodes.select(*_NODE_COLUMNS, explode("entries"), lit(False))
    )
    buckets = probes.groupBy("signature").agg(
        F.min("node").alias("leader"), F.max("size").alias("largest")
    )
    matched = join_lookup_tables(
        postings, {"signature": materialise(buckets)}, spread_by="node"
    ).where("size <= largest")
    by_leader = matched.groupBy("leader", *_NODE_COLUMNS).agg(
        collect_list(when(col("is_probe"), col("signature"))).alias("probes"),
        collect_list(when(~col("is_probe"), col("signature"))).alias("entries"),
    )
    by_leader = materialise(by_leader)
    # Assign each bucket to its leader's own smallest leader, to co-locate the buckets of a near-duplicate group.
    cells = by_leader.groupBy(col("node").alias("leader")).agg(
        F.min("leader").alias("cell")
    )
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("probes", "entries")
    ]
    return materialise(
        join_lookup_tables(by_leader, {"leader": cells}, spread_by="node")
        .groupBy("cell", *_NODE_COLUMNS)
        .agg(*agg_exprs)
    )


def _total_load() -> Column:
    return F.sum(col("size") + _SET_OVERHEAD)


def _chunk_id(n_chunks: Column | str) -> Column:
    return pmod(xxhash64("node"), n_chunks)


def _assign_intra_chunk_tiles(
    members: DataFrame, split_cells: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign one tile to each chunk of a split cell, and hash-partition the other cells into shared tiles."""
    n_shared_tiles = (members.agg(_total_load()).first()[0] or 0) // tile_shingles + 1
    shared_tile = array(pmod(xxhash64("cell"), lit(n_shared_tiles)))
    tile = when(isnull("chunks"), shared_tile).otherwise(
        array("cell", _chunk_id("chunks"))
    )
    return join_lookup_tables(
        members, {"cell": split_cells}, spread_by="node", how="left"
    ).withColumns({"tile": tile, "side": lit(0)})


def _replicate_to_chunk_pairs(
    members: DataFrame, chunk: Column, n_partners: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its ``chunk`` with the first ``n_partners`` chunks of its cell."""
    paired = members.withColumn("chunk", chunk).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile = array("cell", least("chunk", "partner"), greatest("chunk", "partner"))
    return paired.withColumns(
        {"tile": tile, "side": expr("int(sign(chunk - partner))")}
    )


def _assign_cross_chunk_tiles(
    members: DataFrame, tile_shingles: int, materialise: Stager
) -> DataFrame:
    """Rechunk each cell with nodes outside its largest component first, and pair their chunks with every chunk."""
    component_loads = members.groupBy("cell", "root").agg(_total_load().alias("load"))
    chunk_counts = component_loads.groupBy("cell").agg(
        max_by("root", "load").alias("main"),
        ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("stray_chunks"),
        ceil(F.max("load") / tile_shingles).alias("main_chunks"),
    )
    unresolved = join_lookup_tables(
        members,
        {"cell": materialise(chunk_counts.where("stray_chunks > 0"))},
        spread_by="node",
    )
    in_minor_component = col("root") != col("main")
    n_minor_chunks = col("stray_chunks")
    chunk = when(in_minor_component, _chunk_id(n_minor_chunks)).otherwise(
        n_minor_chunks + _chunk_id("main_chunks")
    )
    return _replicate_to_chunk_pairs(
        unresolved,
        chunk,
        when(in_minor_component, n_minor_chunks + col("main_chunks")).otherwise(
            n_minor_chunks
        ),
    )


class _Cells(NamedTuple):
    """The ``members`` of all cells, their shingle ``sets``, and the chunk count of each split cell (``cut``)."""

    members: DataFrame
    sets: DataFrame
    cut: DataFrame


def _cells(
    blocks: DataFrame,
    nodes: DataFrame,
    scheme: PartitionScheme,
    tile_shingles: int,
    materialise: Stager,
) -> _Cells:
    members = _assign_cells(nodes, materialise)
    candidate_nodes = members.select("block", "node").distinct()
    sets = materialise(
        map_blocks(
            blocks,
            candidate_nodes,
            partial(_build_shingle_sets, scheme),
            "node bigint, shingles binary",
        )
    )
    split_cells = materialise(
        members.groupBy("cell")
        .agg(ceil(_total_load() / tile_shingles).alias("chunks"))
        .where("chunks > 1")
    )
    return _Cells(members, sets, split_cells)


def _find_component_roots(
    cells: _Cells, scheme: PartitionScheme, tile_shingles: int, materialise: Stager
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a node with a smaller id."""
    members, sets, split_cells = cells

    def verify_tile(tile: pa.Table) -> pa.Table:
        return link_tile(scheme, tile)

    def find_links(tiles: DataFrame) -> DataFrame:
        tiles_with_sets = tiles.select(
            "tile", "side", "node", "probes", "entries"
        ).join(sets, "node")
        return materialise(
            tiles_with_sets.groupBy("tile").applyInArrow(
                verify_tile, "node bigint, root bigint"
            )
        )

    roots = connected_components(
        find_links(_assign_intra_chunk_tiles(members, split_cells, tile_shingles))
    )
    if split_cells.isEmpty():
        return roots
    split_members = join_lookup_tables(
        members, {"cell": split_cells}, spread_by="node"
    ).join(roots, "node", "left")
    split_members = materialise(
        split_members.withColumn("root", coalesce("root", "node"))
    )
    return connected_components(
        roots.union(
            find_links(
                _assign_cross_chunk_tiles(split_members, tile_shingles, materialise)
            )
        )
    )


def _count_links(
    cells: _Cells,
    nodes: DataFrame,
    rows: DataFrame,
    scheme: PartitionScheme,
    tile_shingles: int,
) -> DataFrame:
    """Return ``n_links`` per ``digest``: the number of exact and near duplicates of a document with that digest."""
    doc_counts = (
        rows.select("digest", "doc_id")
        .distinct()
        .groupBy("digest")
        .agg(count("*").alias("documents"))
    )
    texts = nodes.selectExpr(
        "node", "digest", "probes AS all_probes", "entries AS all_entries"
    ).join(doc_counts, "digest")
    intra_chunk_tiles = _assign_intra_chunk_tiles(
        cells.members, cells.cut, tile_shingles
    )
    chunk_pair_tiles = _replicate_to_chunk_pairs(
        intra_chunk_tiles.where("chunks IS NOT NULL"),
        _chunk_id("chunks"),
        col("chunks"),
    )
    columns = ["tile", "side", "cell", "node", "probes"]
    tiles = (
        intra_chunk_tiles.where("chunks IS NULL")
        .select(columns)
        .union(chunk_pair_tiles.select(columns))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return count_tile_links(scheme, tile)

    tiles_with_sets = tiles.join(cells.sets.join(texts.drop("digest"), "node"), "node")
    partial_counts = tiles_with_sets.groupBy("tile").applyInArrow(
        verify_tile, "node bigint, links bigint"
    )
    link_counts = texts.join(
        partial_counts.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    return link_counts.selectExpr(
        "digest", "documents - 1 + zeroifnull(links) AS n_links"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    deletion_share: float = 0.25,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and group them.

    Returns each row's ``row_key``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether it is that document). A-Z is lower-cased. ``deletion_share`` is the fraction of
    segments that also index their one-deletion neighbourhoods. Higher values generate more signatures and more probe
    options, but do not affect the result.

    ``count_links`` adds ``n_links``, the exact number of other documents directly linked to each one. Pairs are never
    materialised, but all pairs of distinct texts in a group are compared, whereas grouping alone skips most of them.

    Text shorter than a shingle forms a single shingle, and long text is never truncated. Null, empty or blank text has
    no shingles or links and is kept. Every row is returned, and rows with the same id and text get the same result.
    Null ids are linked normally, but become the ``component_id`` only if the component has no other id. Other columns
    are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 <= deletion_share <= 1:
        raise ValueError(
            "shingle_words must be positive, threshold within (0, 1] and deletion_share within [0, 1]"
        )
    scheme = PartitionScheme(
        shingle_words, Fraction(threshold).limit_denominator(), deletion_share
    )
    digest = sha2(text_or_empty(), 256).alias("digest")
    with working_tables(docs.sparkSession) as materialise:
        texts = docs.groupBy(text_or_empty()).agg(F.min(doc_id()).alias("doc_id"))
        key = struct(digest, "doc_id").alias("key")
        blocks = materialise(
            encode_blocks(texts.select(key, "text", lit(0).alias("part")))
        )
        signature_counts = materialise(
            aggregate_corpus_counts(
                blocks,
                partial(_count_signatures, scheme),
                blocks.agg(F.sum("n_words")).first()[0] or 0,
            )
        )
        nodes = materialise(
            map_blocks(
                blocks, signature_counts, partial(_build_nodes, scheme), _NODE_SCHEMA
            )
        )
        cells = _cells(blocks, nodes, scheme, tile_shingles, materialise)
        roots = _find_component_roots(cells, scheme, tile_shingles, materialise)

        linked_nodes = roots.union(roots.selectExpr("root AS node", "root").distinct())
        linked_nodes = materialise(
            linked_nodes.join(nodes.select("node", "digest", "doc_id"), "node")
        )
        canonical_docs = linked_nodes.groupBy("root").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
        )
        canonical_by_digest = join_lookup_tables(
            linked_nodes, {"root": canonical_docs}, spread_by="node"
        ).select("digest", "first")
        groups = materialise(
            nodes.selectExpr("digest", "size", "doc_id AS own_id").join(
                canonical_by_digest, "digest", "left"
            )
        )
        rows = materialise(docs.select(row_key(), doc_id(), digest))
        if count_links:
            groups = materialise(
                groups.join(
                    _count_links(cells, nodes, rows, scheme, tile_shingles), "digest"
                )
            )
        rows = join_lookup_tables(rows, {"digest": groups}, spread_by="row_key")
        is_empty = col("size") == 0
        canonical_id = coalesce("first.doc_id", "own_id")
        is_canonical = canonical_id.eqNullSafe(col("doc_id")) & (
            coalesce("first.digest", "digest") == col("digest")
        )
        component_id = (
            when(is_empty, col("doc_id")).otherwise(canonical_id).alias("component_id")
        )
        is_kept = (is_empty | is_canonical).alias("kept")
        count_columns = (
            [when(is_empty, 0).otherwise(col("n_links")).alias("n_links")]
            if count_links
            else []
        )
        return stage(
            rows.select(
                "row_key",
                "doc_id",
                col("size").alias("n_shingles"),
                component_id,
                is_kept,
                *count_columns,
            )
        )


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per group, keeping the canonical document with all its columns."""
    canonical_docs = (
        to_keyed_documents(docs)
        .dropDuplicates(["row_key"])
        .join(groups.where("kept"), "row_key", "left_semi")
    )
    return canonical_docs.select("document.*")
