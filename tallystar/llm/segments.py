"""Signature generation and verification for the partition-based set-similarity join (Deng, Li, Wen and Feng, 2015).

Two sets that meet the threshold differ in at most H shingles, where H depends on their sizes. Shingles are
hash-partitioned into segments, using the same partitioning for all sets in a size band. A probing set assigns each
segment a level: 0 skips it, 1 matches an identical subset, and 2 also matches a subset with one shingle added or
removed. If the levels sum to H + 1, the pigeonhole principle guarantees that a similar set matches in some segment.
Levels are allocated to minimise the number of candidates, which avoids probing boilerplate and empty segments.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import (
    combine_hashes,
    run_start_mask,
    distinct_hashes,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_sums,
    hash_to_range,
    to_list_array,
)

BAND_LIMITS = np.unique((1.5 ** np.arange(56)).astype(np.int64))
"""The maximum set size of each band."""


@dataclass(frozen=True)
class PartitionScheme:
    shingle_words: int
    threshold: Fraction
    deletion_share: float

    def least_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum size another set needs to meet the similarity threshold with it."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)


def shingle_sets(
    word_hashes: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes and their count. Text under ``width`` words is one shingle."""
    padded = np.insert(word_hashes, np.repeat(np.cumsum(lengths), width - 1), 0)
    windows = padded
    for shift in range(1, width):
        windows = combine_hashes(windows[:-1], padded[shift:])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = windows[
        concat_ranges(lengths_to_offsets(lengths + width - 1)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], run_sums(is_first, counts)


class Segments:
    """A batch of sets partitioned into segments, once for their own band and once per lower band that may hold a match.

    Each (set, band) pair is a *view*. A signature is a sum of hashes, so deleting a shingle is a subtraction.
    """

    def __init__(
        self, shingles: np.ndarray, sizes: np.ndarray, scheme: PartitionScheme
    ):
        numerator = scheme.threshold.numerator
        denominator = scheme.threshold.denominator
        home_bands, min_bands = np.searchsorted(
            BAND_LIMITS, [sizes, scheme.least_partner(sizes)]
        )
        view_counts = np.where(sizes > 0, home_bands - min_bands + 1, 0)
        set_ids = parent_indices(view_counts)
        bands = concat_ranges(min_bands, view_counts)
        view_sizes = sizes[set_ids]
        limits = BAND_LIMITS[bands]
        segment_counts = (denominator - numerator) * limits // numerator + 1

        self._n_sets = len(sizes)
        self._budgets = (denominator - numerator) * (
            view_sizes + np.minimum(view_sizes, limits)
        ) // (denominator + numerator) + 1
        self._view = parent_indices(segment_counts)
        self._set = set_ids[self._view]
        self._is_home = (bands == home_bands[set_ids])[self._view]

        view_shingles = shingles[
            concat_ranges(lengths_to_offsets(sizes)[set_ids], view_sizes)
        ]
        segment_ids = np.repeat(
            lengths_to_offsets(segment_counts)[:-1], view_sizes
        ) + hash_to_range(view_shingles, np.repeat(segment_counts, view_sizes))
        segment_positions = concat_ranges(0, segment_counts)
        hash_terms = mix64(view_shingles)
        segment_sizes = np.bincount(segment_ids, minlength=len(segment_positions))
        self._subsets = run_sums(hash_terms, segment_sizes) + mix64(
            segment_positions * len(BAND_LIMITS) + bands[self._view]
        )

        has_deletions = (
            segment_positions < (segment_counts * scheme.deletion_share)[self._view]
        )
        deletable = np.flatnonzero(np.repeat(has_deletions, segment_sizes))
        self._flexible = np.flatnonzero(has_deletions)
        self._deleted_from = segment_ids[deletable]
        self._deletions = self._subsets[self._deleted_from] - hash_terms[deletable]
        self._keys, key_indices = distinct_hashes(
            np.concatenate([self._subsets, self._deletions])
        )
        self._places = np.split(key_indices, [len(self._subsets)])

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct signatures and how often each occurs as a full subset and as a one-deletion variant."""
        return self._keys, np.stack(
            [
                np.bincount(key_indices, minlength=len(self._keys))
                for key_indices in self._places
            ],
            axis=1,
        )

    def postings(self, totals: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return each set's probe signatures and index entries, given the corpus-wide signature counts.

        Signatures that cannot match another set are pruned. Indexed deletion signatures are bitwise complemented to
        distinguish them from full subsets.
        """
        exact_counts, superset_counts = totals.take(self._places[0], axis=0).T
        exact_counts = exact_counts - 1
        subset_counts = totals[self._places[1], 0]
        near_counts = superset_counts + np.bincount(
            self._deleted_from, subset_counts, len(exact_counts)
        )
        probe_exact, probe_near = self._allocate(exact_counts, near_counts)
        has_match = subset_counts > 0
        deletion_set_ids = self._set[self._deleted_from]
        probes = self._by_set(
            (self._set, self._subsets, probe_exact),
            (self._set, ~self._subsets, probe_near & (superset_counts > 0)),
            (
                deletion_set_ids,
                self._deletions,
                probe_near[self._deleted_from] & has_match,
            ),
        )
        entries = self._by_set(
            (
                self._set,
                self._subsets,
                self._is_home & (exact_counts + superset_counts > 0),
            ),
            (
                deletion_set_ids,
                ~self._deletions,
                self._is_home[self._deleted_from] & has_match,
            ),
        )
        return probes, entries

    def _allocate(
        self, exact_counts: np.ndarray, near_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Allocate each view's budget to the cheapest levels; return masks of segments to probe at levels 1 and 2."""
        view_ids = np.concatenate([self._view, self._view[self._flexible]])
        costs = np.concatenate(
            [exact_counts, (exact_counts + near_counts)[self._flexible]]
        )
        remaining_budgets = self._budgets - np.bincount(
            view_ids[costs == 0], minlength=len(self._budgets)
        )
        options = np.flatnonzero((costs > 0) & (remaining_budgets > 0)[view_ids])
        # The sort is stable and level 2 never costs less, so a segment gets level 1 first.
        options = options[np.lexsort((costs[options], view_ids[options]))]
        is_selected = np.zeros(len(costs), bool)
        is_selected[options] = (
            concat_ranges(0, np.bincount(view_ids[options]))
            < remaining_budgets[view_ids[options]]
        )
        probe_near = np.zeros(len(exact_counts), bool)
        probe_near[self._flexible] = is_selected[len(exact_counts) :]
        return is_selected[: len(exact_counts)], probe_near

    def _by_set(self, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
        set_ids = np.concatenate([set_ids[mask] for set_ids, _, mask in parts])
        signatures = np.concatenate(
            [signatures[mask] for _, signatures, mask in parts]
        ).view(np.int64)
        return to_list_array(
            signatures[np.argsort(set_ids, kind="stable")],
            np.bincount(set_ids, minlength=self._n_sets),
        )


def _flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


class _CandidatePairs:
    """An inverted index that matches each set's probes to candidate sets within a tile."""

    def __init__(self, probes: pa.ChunkedArray, entries: pa.ChunkedArray):
        index_keys, entry_counts = _flatten_lists(entries)
        sort_order = np.argsort(index_keys)
        index_keys = index_keys[sort_order]
        self._holders = parent_indices(entry_counts)[sort_order]
        self._probes, probe_counts = _flatten_lists(probes)
        self._first = np.searchsorted(index_keys, self._probes)
        self._found = (
            np.searchsorted(index_keys, self._probes, side="right") - self._first
        )
        self._starts = lengths_to_offsets(probe_counts)
        self.probers = np.flatnonzero(run_sums(self._found, probe_counts))

    def found_by(self, query_idx: int) -> np.ndarray:
        """Return the candidate set index for each match of the query set's probes, in probe order."""
        probe_slice = slice(*self._starts[query_idx : query_idx + 2])
        return self._holders[
            concat_ranges(self._first[probe_slice], self._found[probe_slice])
        ]

    def signatures_of(self, query_idx: int) -> np.ndarray:
        """Return the signature of each match, in the same order as ``found_by``."""
        probe_slice = slice(*self._starts[query_idx : query_idx + 2])
        return np.repeat(self._probes[probe_slice], self._found[probe_slice])


class _Verifier:
    """Exact Jaccard verification for the sets in a tile.

    Each set is stored as its symmetric difference from the shingles present in a majority of the sets. This preserves
    pairwise differences, so the cost of comparing near-duplicates scales with their edits rather than their length.
    """

    def __init__(self, scheme: PartitionScheme, tile: pa.Table):
        self._scheme = scheme
        self._sides = tile["side"].to_numpy()
        hashes, self.sizes = from_binary_array(tile["shingles"], np.uint64)
        vocabulary, shingle_ids = distinct_hashes(hashes)
        is_majority = 2 * np.bincount(shingle_ids) > len(tile)
        set_ids = parent_indices(self.sizes)
        majority_ids = np.flatnonzero(is_majority)
        is_extra = ~is_majority[shingle_ids]
        is_missing = np.ones((len(tile), len(majority_ids)), bool)
        is_missing[
            set_ids[~is_extra], np.searchsorted(majority_ids, shingle_ids[~is_extra])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        edit_set_ids = np.concatenate([set_ids[is_extra], missing_rows])
        self._edits = np.concatenate(
            [shingle_ids[is_extra], majority_ids[missing_cols]]
        )[np.argsort(edit_set_ids, kind="stable")]
        self._counts = np.bincount(edit_set_ids, minlength=len(tile))
        self._starts = lengths_to_offsets(self._counts)
        self._edited_by = np.full(len(vocabulary), -1, np.int32)

    def within_reach(self, query_idx: int) -> np.ndarray:
        """Flag sets on the opposite ``side`` that are no larger than the query set but large enough to match it."""
        size = self.sizes[query_idx]
        in_size_range = (self.sizes <= size) & (
            self.sizes >= self._scheme.least_partner(size)
        )
        return in_size_range & (self._sides == -self._sides[query_idx])

    def similar(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to the query set meets the threshold."""
        self._edited_by[
            self._edits[slice(*self._starts[query_idx : query_idx + 2])]
        ] = query_idx
        edit_counts = self._counts[candidates]
        size_sums = self.sizes[query_idx] + self.sizes[candidates]
        shared_edits = run_sums(
            self._edited_by[
                self._edits[concat_ranges(self._starts[candidates], edit_counts)]
            ]
            == query_idx,
            edit_counts,
        )
        overlap = (
            size_sums - self._counts[query_idx] - edit_counts
        ) // 2 + shared_edits
        return candidates[overlap >= self._scheme.least_partner(size_sums - overlap)]


def link_tile(scheme: PartitionScheme, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs and map each linked ``node`` to the smallest node in its component.

    A set is compared with the sets its probes match, provided they are no larger and on the opposite ``side``. Pairs
    that are already connected are skipped, so a dense cluster costs about one comparison per member.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    component = np.arange(len(tile))
    candidate_pairs = _CandidatePairs(tile["probes"], tile["entries"])
    verifier = _Verifier(scheme, tile)

    def merge_if_similar(query_idx: int, candidates: np.ndarray) -> None:
        if len(candidates) and len(linked := verifier.similar(query_idx, candidates)):
            roots = component[np.append(linked, query_idx)]
            component[np.isin(component, roots)] = roots.min()

    for query_idx in candidate_pairs.probers:
        is_matched = np.zeros(len(nodes), bool)
        is_matched[candidate_pairs.found_by(query_idx)] = True
        candidates = np.flatnonzero(
            is_matched
            & verifier.within_reach(query_idx)
            & (component != component[query_idx])
        )
        if len(candidates):
            representatives = np.unique(component[candidates], return_index=True)[1]
            merge_if_similar(query_idx, candidates[representatives])
            remaining = np.delete(candidates, representatives)
            merge_if_similar(
                query_idx, remaining[component[remaining] != component[query_idx]]
            )
    is_linked = nodes != nodes[component]
    return pa.table({"node": nodes[is_linked], "root": nodes[component][is_linked]})


def count_tile_links(scheme: PartitionScheme, tile: pa.Table) -> pa.Table:
    """Verify all candidate pairs in a tile and, for each ``node``, sum the ``documents`` of its linked sets.

    A pair may match on several signatures and therefore appear in several cells. Each set carries ``all_probes`` and
    ``all_entries``, so any tile can determine whether it holds the pair's first match. The pair is counted only in
    that tile, which avoids materialising pairs to deduplicate them.
    """
    nodes, cells, doc_counts = (
        tile[name].to_numpy() for name in ("node", "cell", "documents")
    )
    candidate_pairs = _CandidatePairs(tile["all_probes"], tile["all_entries"])
    verifier = _Verifier(scheme, tile)
    link_counts = np.zeros(len(tile), np.int64)
    for query_idx in candidate_pairs.probers:
        matches = candidate_pairs.found_by(query_idx)
        first_match = np.full(len(tile), len(matches))
        np.minimum.at(first_match, matches, np.arange(len(matches)))
        is_matched = (first_match < len(matches)) & (cells == cells[query_idx])
        precedes_query = (verifier.sizes < verifier.sizes[query_idx]) | (
            nodes < nodes[query_idx]
        )
        candidates = np.flatnonzero(
            is_matched & precedes_query & verifier.within_reach(query_idx)
        )
        first_match_in_tile = np.isin(
            candidate_pairs.signatures_of(query_idx)[first_match[candidates]],
            tile["probes"][query_idx].values.to_numpy(),
        )
        if first_match_in_tile.any():
            linked = verifier.similar(query_idx, candidates[first_match_in_tile])
            link_counts[linked] += doc_counts[query_idx]
            link_counts[query_idx] += doc_counts[linked].sum()
    return pa.table(
        {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
    )
