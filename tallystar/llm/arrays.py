"""NumPy helpers for ragged arrays, represented as a flat array of values plus the length of each run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element, which must already be well mixed."""
    return hashes * _HASH_MULTIPLIER + next_hashes


def hash_to_range(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly onto ``range(size)``, preserving their order."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.asarray(size, np.uint64) >> shift).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    sums = np.zeros(
        (len(lengths), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(hashes, return_inverse=True)``, optimised for uniformly distributed hashes.

    A sort is much cheaper than an argsort, so each index is packed into the low bits of its hash. Sorting the packed
    values leaves the hashes nearly sorted, and a stable sort finishes in linear time.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    nearly_sorted = hashes[order]
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    sorted_hashes = nearly_sorted[fixup_order]
    is_first = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order[fixup_order]] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as base-128 varints, returning the bytes and the byte width of each value."""
    widths = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return data, widths


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(values))
    while len(pending):
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run, without copying the data."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and run lengths of a binary or string column, which must not contain nulls."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths)).cast(pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
