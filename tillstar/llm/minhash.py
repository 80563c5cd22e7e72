"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_sequences,
    hash_windows,
    mix64,
    is_run_start,
    segment_sums,
)
from tillstar.llm.texts import Words

# Each signature symbol stores the lowest 16 bits of a MinHash value.
SYMBOL = np.dtype("<u2")

SKETCH_DDL = "n_shingles bigint, fingerprint binary, signature binary"


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    hashes, is_valid = hash_windows(words.hashes, words.bounds, width)
    is_short = (words.counts > 0) & (words.counts < width)
    hashes[words.bounds[:-1][is_short]] = hash_sequences(
        words.hashes[is_short[words.owners]], words.counts[is_short]
    )
    is_valid[words.bounds[:-1][is_short]] = True
    hashes = hashes[is_valid]
    text_ids = words.owners[is_valid]
    row_indices = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(text_ids, row_indices).tolist()):
        hashes[start:end].sort()
    is_distinct = is_run_start(hashes) | is_run_start(text_ids)
    return to_list_array(
        hashes[is_distinct], np.searchsorted(text_ids[is_distinct], row_indices)
    )


def sketch(texts: pa.Array, width: int, symbols: int) -> pa.Array:
    """Return the size, 128-bit fingerprint and MinHash signature (of length `symbols`) of each text's shingle set."""
    sets = shingle_sets(texts, width)
    shingles = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    low_bits = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    # The shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        mix64(np.arange(1, symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(texts), symbols), SYMBOL)
    signatures[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(low_bits * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    fingerprints = np.column_stack(
        (segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets))
    )
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=_rows_as_bytes(fingerprints),
        signature=_rows_as_bytes(signatures),
    )


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())
