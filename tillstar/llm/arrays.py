"""Hashing and grouping utilities for flat NumPy arrays, used inside Spark tasks."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer tag to produce a hash of the pair."""
    return hashes + tags.astype(np.uint64) * GOLDEN_GAMMA


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def hash_sequences(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash for each segment of 64-bit values."""
    return segment_sums(
        mix64(hash_with_tags(mix64(values), segment_positions(counts) + 1)),
        counts_to_offsets(counts),
    )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of `data`, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    counts = (ends - starts + 7) >> 3
    offsets = np.repeat(starts, counts) + 8 * segment_positions(counts)
    chunks = (
        uint64_view[offsets]
        & LOW_BYTE_MASKS[np.minimum(np.repeat(ends, counts) - offsets, 8)]
    )
    return mix64(hash_with_tags(hash_sequences(chunks, counts), ends - starts))


def hash_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the `width`-value window at each position and a mask of windows that fit in one segment."""
    hashes = values.astype(np.uint64)
    is_complete = np.ones(len(values), bool)
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += values[step:]
        tail_indices = offsets[1:] - step
        is_complete[tail_indices[tail_indices >= offsets[:-1]]] = False
    return mix64(hashes), is_complete


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element of `keys`."""
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    first_indices = np.empty(len(keys), np.int64)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(keys))
    )
    return first_indices


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    return first_occurrence_indices(keys) != np.arange(len(keys))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
