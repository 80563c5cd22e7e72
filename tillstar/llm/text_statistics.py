"""Word, line, symbol and repetition counts for text columns."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillstar.llm.arrays import (
    to_struct_array,
    first_occurrence_indices,
    hash_bytes,
    hash_windows,
    is_duplicate,
    segment_sums,
    hash_with_tags,
)
from tillstar.llm.texts import NEWLINE, Words, byte_class, map_texts

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

COUNTED_BYTES = {
    "n_symbols": byte_class("#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_digits": byte_class(string.digits),
    "n_punctuation": byte_class(".,;:!?"),
    # Every byte starts a code point, except UTF-8 continuation bytes (10xxxxxx).
    "word_chars": ~byte_class(string.whitespace) & (np.arange(256) >> 6 != 0b10),
}
COUNTS = (
    "n_words",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *COUNTED_BYTES,
)
COUNTS_DDL = ", ".join(f"{name} bigint" for name in COUNTS)


def text_counts(text: Column | str) -> Column:
    """Return a struct of the `COUNTS` over the full text. All counts are 0 for null or empty text.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` counts those
    that duplicate an earlier line. `n_repeat_words` counts the words covered by any trigram that occurs more than
    once. Words and lines are compared by 64-bit hashes.
    """
    return map_texts(
        text, lambda texts: to_struct_array(**count_texts(texts)), COUNTS_DDL
    )


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for a batch of texts."""
    words = Words(texts)
    return {
        "n_words": words.counts,
        "n_short_words": segment_sums(
            words.ends - words.starts <= SHORT_WORD_BYTES, words.bounds
        ),
        "n_distinct_words": segment_sums(
            ~is_duplicate(hash_with_tags(words.hashes, words.owners)), words.bounds
        ),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        **_line_counts(words),
        **_byte_counts(words),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes, is_full_window = hash_windows(words.hashes, words.bounds, REPEAT_WINDOW)
    first_indices = first_occurrence_indices(
        hash_with_tags(hashes, words.owners)[is_full_window]
    )
    starts = np.flatnonzero(is_full_window)[
        np.bincount(first_indices)[first_indices] > 1
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == NEWLINE)
    starts = np.concatenate(([0], ends + 1))[:-1]
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.byte_bounds)
    text_ids = np.searchsorted(words.byte_bounds, starts, "right")
    is_repeated = is_duplicate(
        hash_with_tags(hash_bytes(words.data, starts, ends), text_ids)
    )
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": segment_sums(is_repeated, offsets),
    }


def _byte_counts(words: Words) -> dict[str, np.ndarray]:
    row_offsets = np.arange(len(words.counts)) * 256
    bin_indices = np.repeat(row_offsets, np.diff(words.byte_bounds)) + words.data
    histograms = np.bincount(bin_indices, minlength=len(row_offsets) * 256).reshape(
        -1, 256
    )
    return {
        name: histograms[:, byte_mask].sum(axis=1)
        for name, byte_mask in COUNTED_BYTES.items()
    }
