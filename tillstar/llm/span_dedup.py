"""Deduplicate passages using sliding spans of sentences.

Every span of consecutive sentences is hashed. The first occurrence of a span in the corpus is kept, and the
sentences covered by later occurrences are removed. Only hashes and ids are shuffled to find the duplicates.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    hash_sequences,
    is_run_start,
    segment_positions,
    is_duplicate,
    segment_sums,
    hash_with_tags,
)
from tillstar.llm.texts import NEWLINE, Words, byte_class, apply_in_slices, map_texts
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import salted_join
from tillstar.sources.scratch import stage

SENTENCE_TERMINATORS = byte_class(".!?")
CLOSING_MARKS = byte_class("\"')]")

DOCUMENT_KEYS = ["doc_id", "variant"]
DEDUP_RESULT_DDL = "text string, removed_sentences bigint, removed_chars bigint, removed_spans array<struct<start int, end int>>"


class SpanConfig(NamedTuple):
    """A span is `sentences` consecutive sentences, extended to `min_words` because shorter spans repeat by chance.

    A sentence ends at the end of a line, or at a word ending in `.`, `!` or `?`. Passages are often pasted
    mid-sentence and may not contain a complete sentence, so sentences longer than `max_sentence_words` are split at
    content-defined boundaries (winnowing; Schleimer, Wilkerson and Aiken, 2003). With the defaults, every repeated
    passage of 49 words or more contains a span. With None, only whole sentences are compared and removed.
    """

    sentences: int = 3
    min_words: int = 20
    max_sentence_words: int | None = 12


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_sentences`, `removed_chars` and `removed_spans` for each row.

    A span's first occurrence is its earliest position in the document with the lowest id. Spans are compared by a
    64-bit hash of their words. A sentence is removed with its trailing whitespace; all other text is unchanged.
    `removed_spans` holds zero-based, end-exclusive code point ranges in the original text.

    Texts are never truncated; null and empty texts are returned unchanged. Rows with the same id are not deduplicated
    against each other, and a row with a null id is only deduplicated against itself. Empty input returns no rows.
    Other input columns are not read.
    """
    # Ids need not be unique. Adding a text hash to the key limits each span list to the spans of a single text.
    keyed_docs = docs.selectExpr("doc_id", "hash(text) AS variant", "text")
    hashes = map_texts("text", partial(_distinct_span_hashes, shape), "array<bigint>")
    hashed, _ = stage(keyed_docs.select(*DOCUMENT_KEYS, hashes.alias("spans")))
    spans = hashed.filter("doc_id IS NOT NULL").selectExpr(
        *DOCUMENT_KEYS, "explode(spans) AS span"
    )
    span_stats = summarise(spans, "span", first_doc="min(doc_id)", documents="count(*)")
    shared_spans = salted_join(
        spans, span_stats.filter("documents > 1").drop("documents"), ["span"], "inner"
    )
    duplicate_spans = summarise(
        shared_spans.filter("doc_id > first_doc"),
        *DOCUMENT_KEYS,
        borrowed="collect_set(span)"
    )

    def deduplicate_batch(texts: pa.Array, spans_to_remove: pa.Array) -> pa.Array:
        return apply_in_slices(partial(_remove_spans, shape), texts, spans_to_remove)

    result = F.arrow_udf(deduplicate_batch, DEDUP_RESULT_DDL)("text", "borrowed").alias(
        "cut"
    )
    joined = salted_join(keyed_docs, duplicate_spans, DOCUMENT_KEYS, keys_like=hashed)
    deduplicated = joined.select("doc_id", F.isnull("text").alias("missing"), result)
    text = F.expr("if(missing, NULL, text)")
    return (
        deduplicated.select("doc_id", "cut.*", "missing")
        .withColumn("text", text)
        .drop("missing")
    )


class _Spans:
    """Sentences and spans of a batch of texts, in text order.

    Sentence i starts at word `sentence_bounds[i]` and belongs to text `sentence_owners[i]`. Span j covers the
    sentences from `firsts[j]` to `ends[j]` (exclusive).
    """

    def __init__(self, texts: pa.Array, shape: SpanConfig):
        self.words = words = Words(texts)
        self.sentence_bounds = np.append(
            0, np.flatnonzero(_is_sentence_end(words, shape.max_sentence_words)) + 1
        )
        self.sentence_owners = words.owners[self.sentence_bounds[:-1]]
        self.firsts, self.ends = self._shortest_runs(shape)
        self.owners = self.sentence_owners[self.firsts]
        lengths = self.ends - self.firsts
        sentence_hashes = hash_sequences(words.hashes, np.diff(self.sentence_bounds))
        self.hashes = hash_sequences(
            sentence_hashes[
                np.repeat(self.firsts, lengths) + segment_positions(lengths)
            ],
            lengths,
        )
        self.repeats_own_text = is_duplicate(hash_with_tags(self.hashes, self.owners))

    def _shortest_runs(self, shape: SpanConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest spans starting and ending at each sentence, so both ends of a passage are covered."""
        offsets = self.sentence_bounds
        indices = np.arange(len(self.sentence_bounds))
        forward_ends = np.maximum(
            indices + shape.sentences,
            np.searchsorted(offsets, offsets + shape.min_words),
        )
        backward_starts = np.minimum(
            indices - shape.sentences,
            np.searchsorted(offsets, offsets - shape.min_words, "right") - 1,
        )
        starts = np.concatenate((indices, backward_starts))
        ends = np.concatenate((forward_ends, indices))
        valid = (starts >= 0) & (ends < len(indices))
        valid[valid] = (
            self.sentence_owners[starts[valid]] == self.sentence_owners[ends[valid] - 1]
        )
        encoded_spans = np.sort(starts[valid] * len(indices) + ends[valid])
        return np.divmod(encoded_spans[is_run_start(encoded_spans)], len(indices))


def _is_sentence_end(words: Words, max_words: int | None) -> np.ndarray:
    last_bytes = words.data[words.ends - 1]
    penultimate_bytes = words.data[words.ends - 2]
    is_end = SENTENCE_TERMINATORS[last_bytes] | (
        CLOSING_MARKS[last_bytes] & SENTENCE_TERMINATORS[penultimate_bytes]
    )
    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.data == NEWLINE))
    is_end[line_ends[line_ends > 0] - 1] = True
    if max_words is None:
        return is_end

    def reduce_windows(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduce(
            ufunc,
            (
                values[offset : len(values) - max_words + 1 + offset]
                for offset in range(max_words)
            ),
        )

    # In each window of `max_words` words, the lowest-ranked word ends a sentence. Actual sentence ends rank lowest.
    ranks = np.where(is_end, 0, words.hashes.astype(np.uint32) | 1)
    return ranks == reduce_windows(
        np.maximum, reduce_windows(np.minimum, np.pad(ranks, max_words - 1))
    )


def _distinct_span_hashes(shape: SpanConfig, texts: pa.Array) -> pa.Array:
    spans = _Spans(texts, shape)
    is_first = ~spans.repeats_own_text
    return to_list_array(
        spans.hashes[is_first].view(np.int64),
        np.searchsorted(spans.owners[is_first], np.arange(len(texts) + 1)),
    )


def _remove_spans(shape: SpanConfig, texts: pa.Array, borrowed: pa.Array) -> pa.Array:
    """Remove sentences covered by cross-document duplicate spans (`borrowed`) or by spans repeated within a text."""
    spans = _Spans(texts, shape)
    words = spans.words
    text_indices = spans.sentence_owners
    row_bounds = np.arange(len(texts) + 1)
    duplicate_rows = np.repeat(row_bounds[:-1], borrowed.value_lengths().fill_null(0))
    duplicate_keys = hash_with_tags(
        borrowed.flatten().to_numpy().view(np.uint64), duplicate_rows
    )
    is_repeated = is_duplicate(
        np.concatenate((duplicate_keys, hash_with_tags(spans.hashes, spans.owners)))
    )[len(duplicate_keys) :]
    boundary_counts = [
        np.bincount(positions[is_repeated], minlength=len(text_indices) + 1)
        for positions in (spans.firsts, spans.ends)
    ]
    removed = np.flatnonzero(np.cumsum(boundary_counts[0] - boundary_counts[1]))

    # Merge adjacent removed sentences of the same text into a single byte range.
    starts = words.starts[spans.sentence_bounds[removed]]
    next_word_starts = np.append(words.starts, len(words.data))[
        spans.sentence_bounds[removed + 1]
    ]
    ends = np.minimum(
        next_word_starts, words.byte_bounds[text_indices[removed] + 1] - 1
    )
    starts, ends = starts[starts != np.roll(ends, 1)], ends[ends != np.roll(starts, -1)]
    range_offsets = np.searchsorted(starts, words.byte_bounds)

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[np.repeat(starts, ends - starts) + segment_positions(ends - starts)] = (
        False
    )
    keep_mask[words.byte_bounds[1:] - 1] = False
    offsets = counts_to_offsets(
        np.diff(words.byte_bounds) - 1 - segment_sums(ends - starts, range_offsets)
    ).astype(np.int32)
    char_starts, char_ends = (
        words.code_points_before(positions) for positions in (starts, ends)
    )
    return to_struct_array(
        text=pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])
        ),
        removed_sentences=np.diff(np.searchsorted(text_indices[removed], row_bounds)),
        removed_chars=segment_sums(char_ends - char_starts, range_offsets).astype(
            np.int64
        ),
        removed_spans=to_list_array(
            to_struct_array(start=char_starts, end=char_ends), range_offsets
        ),
    )
