"""Apply NumPy functions to a text column in small batches of complete texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillstar.llm.arrays import counts_to_offsets, hash_bytes, is_run_start

# Intermediate arrays are many times larger than the input text. Small slices bound worker memory and fit in cache.
SLICE_BYTES = 512 * 1024
ROW_BYTES = 128

NEWLINE = ord("\n")

TextBatchFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    text: Column | str, function: TextBatchFunction, result_type: DataType | str
) -> Column:
    """Apply `function` to Arrow batches of texts, with nulls as empty strings. It must return one value per text."""
    return map_texts_with_setup(text, lambda: function, result_type)


def map_texts_with_setup(
    text: Column | str,
    setup: Callable[[], TextBatchFunction],
    result_type: DataType | str,
) -> Column:
    """Like `map_texts`, but call `setup` once per task to build the function."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = setup()
        for texts in batches:
            yield apply_in_slices(function, texts)

    return F.arrow_udf(process_batches, result_type)(text)


def apply_in_slices(
    function: Callable[..., pa.Array], texts: pa.Array, *extra_arrays: pa.Array
) -> pa.Array:
    """Call `function` on small slices of complete texts, along with the corresponding rows of `extra_arrays`."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )[:-1]
    split_indices = np.flatnonzero(is_run_start(byte_offsets // SLICE_BYTES))[1:]
    results = []
    for start, end in pairwise([0, *split_indices, len(texts)]):
        text_slice = texts[start:end].fill_null("").cast(pa.string())
        results.append(
            function(text_slice, *(array[start:end] for array in extra_arrays))
        )
    return pa.concat_arrays(results)


class Words:
    """A batch of texts split into words on ASCII whitespace (space and U+0009 to U+000D).

    `data` holds the UTF-8 bytes of all texts, each followed by a newline. Text i lies between `byte_bounds[i]` and
    `byte_bounds[i + 1]`, and has `counts[i]` words starting at word `bounds[i]`. Word j is `data[starts[j]:ends[j]]`,
    belongs to text `owners[j]` and has the 64-bit hash `hashes[j]`.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts, "", "\n")
        self.byte_bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.byte_bounds[-1]
        )
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_bytes(self.data, self.starts, self.ends)

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the containing text."""
        text_starts = self.byte_bounds[
            np.searchsorted(self.byte_bounds, byte_offsets, "right") - 1
        ]
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, text_starts
        )
        return (byte_offsets - text_starts - extra_bytes).astype(np.int32)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a newline after each text, and the offsets of the texts."""
    joined = "\n".join([*texts.to_pylist(), ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), counts_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


def byte_class(characters: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))
