"""Approximate multi-pattern string matching over batches of texts. Runs inside Spark tasks.

An item allowing k errors is split into k + 1 pieces, so any match contains at least one piece unchanged. An
Aho-Corasick automaton finds exact piece matches, and the bit-parallel edit distance of Myers (1999) verifies them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import counts_to_offsets, segment_sums
from tillstar.llm.texts import code_points

# Most piece hits are false positives. In a true match, some group of pieces has fewer errors than pieces, so a hit
# is kept only if its own group does (Navarro and Baeza-Yates, 1999). The checked group prefix fits one machine word.
GROUP_PIECES = 3
GROUP_CHARS = 63
HIT_BATCH_SIZE = 8192

Bits = TypeVar("Bits", int, np.ndarray)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of lower-case alphanumeric tokens, each followed by a space, and per-text offsets."""
    codes, offsets = code_points(pc.utf8_lower(texts))
    alnum_lookup = np.bincount(codes) > 0
    alnum_lookup[alnum_lookup] = [
        chr(code).isalnum() for code in np.flatnonzero(alnum_lookup)
    ]
    is_alnum = alnum_lookup[codes]
    keep_mask = is_alnum | np.roll(is_alnum, 1)
    return np.where(is_alnum, codes, np.uint32(ord(" ")))[keep_mask], counts_to_offsets(
        segment_sums(keep_mask, offsets)
    )


def iter_edit_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """For each text position, yield the minimum edit distance from a pattern to any substring ending there.

    `match_masks` has a bitmask of matching pattern positions per text character. Python integers represent one pattern
    of any length; unsigned NumPy arrays represent many patterns of up to 63 characters, each with its own text.
    """
    mask, top_bit = (1 << length) - 1, length - 1
    vert_pos, vert_neg, distance = mask, 0, length
    for eq_mask in match_masks:
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> top_bit & 1) - (horiz_neg >> top_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = diag_zero & horiz_pos << 1 & mask
        yield distance


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    return min(
        iter_edit_distances(map(char_masks.__getitem__, text), len(pattern)),
        default=len(pattern),
    )


class ItemMatcher:
    """Match `items` within `error_percent` edits per 100 normalised characters, ignoring those under `min_chars`."""

    def __init__(self, items: Sequence[str], error_percent: int, min_chars: int):
        codes, offsets = normalise(pa.array(items, pa.string()))
        joined = _decode_code_points(codes)
        self._items = [
            joined[start:end].rstrip(" ") for start, end in pairwise(offsets.tolist())
        ]
        self._budgets = [len(item) * error_percent // 100 for item in self._items]
        pieces, indices_by_piece = [], defaultdict(list)
        for item_idx, (item, budget) in enumerate(zip(self._items, self._budgets)):
            if len(item) >= max(min_chars, 1):
                for splits in _grouped_piece_offsets(len(item), budget + 1):
                    for start, end in pairwise(splits):
                        indices_by_piece[item[start:end]].append(len(pieces))
                        pieces.append(
                            (
                                item_idx,
                                end - 1,
                                splits[0],
                                min(splits[-1] - splits[0], GROUP_CHARS),
                                len(splits) - 2,
                            )
                        )
        self._pieces = np.array(pieces)
        self._item_starts = offsets
        self._item_bytes = codes.astype(np.uint8)
        self._automaton = ahocorasick.Automaton()
        for piece, piece_indices in indices_by_piece.items():
            self._automaton.add_word(piece, piece_indices)
        self._automaton.make_automaton()

    def find(self, texts: pa.Array) -> list[dict[int, int]]:
        """Return one dict per text, mapping each matched item's index to its minimum edit distance."""
        matches = [{} for _ in range(len(texts))]
        if not len(self._pieces):
            return matches
        codes, offsets = normalise(texts)
        joined = _decode_code_points(codes)
        for (row, item_idx), starts in self._candidates(
            joined, codes.astype(np.uint8), offsets
        ).items():
            item, budget = self._items[item_idx], self._budgets[item_idx]
            windows = _merge_overlapping_ranges(
                (start - budget, start + len(item) + budget) for start in sorted(starts)
            )
            lower, upper = offsets[row], offsets[row + 1] - 1
            distance = min(
                substring_edit_distance(
                    item, joined[max(start, lower) : min(end, upper)]
                )
                for start, end in windows
            )
            if distance <= budget:
                matches[row][item_idx] = distance
        return matches

    def _candidates(
        self, joined: str, text_bytes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return the candidate start offsets implied by piece hits, keyed by (text index, item index)."""
        candidates = defaultdict(set)
        hits = (
            (end, piece_idx)
            for end, piece_indices in self._automaton.iter(joined)
            for piece_idx in piece_indices
        )
        while len(batch := np.fromiter(islice(hits, HIT_BATCH_SIZE), (np.int64, 2))):
            ends, piece_indices = batch.T
            item_indices, piece_ends, group_starts, lengths, max_errors = self._pieces[
                piece_indices
            ].T
            starts = ends - piece_ends
            # Comparing only the low byte of each character can underestimate a distance, but never overestimate it.
            positions = (self._item_starts[item_indices] + group_starts)[
                :, None
            ] + np.arange(64)
            groups = self._item_bytes.take(positions, mode="clip")
            steps = np.arange((lengths + 2 * max_errors).max())[:, None]
            columns = text_bytes.take(
                starts + group_starts - max_errors + steps, mode="clip"
            )
            match_masks = (
                np.packbits(groups == column[:, None], bitorder="little").view("<u8")
                for column in columns
            )
            is_match = (
                reduce(
                    np.minimum,
                    iter_edit_distances(match_masks, lengths.astype(np.uint64)),
                )
                <= max_errors
            )
            rows = np.searchsorted(offsets, ends[is_match], "right") - 1
            for row, item_idx, start in zip(
                rows.tolist(),
                item_indices[is_match].tolist(),
                starts[is_match].tolist(),
            ):
                candidates[row, item_idx].add(start)
        return candidates


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def _grouped_piece_offsets(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Yield the piece boundary offsets for each group of an item's pieces."""
    n_groups = max(n_pieces // GROUP_PIECES, 1)
    for first, last in pairwise(
        n_pieces * group_idx // n_groups for group_idx in range(n_groups + 1)
    ):
        yield [length * piece_idx // n_pieces for piece_idx in range(first, last + 1)]


def _merge_overlapping_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping ranges. The input ranges must be sorted and of equal length."""
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
