"""Detect and drop documents that contain an exact or approximate match of a benchmark item.

The items are shipped to the executors, so the corpus is never shuffled. A benchmark larger than `block_chars`
characters is hash-partitioned into blocks of roughly that size, each requiring a separate pass over the corpus.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillstar.llm.edit_matching import ItemMatcher
from tillstar.llm.texts import TextBatchFunction, map_texts_with_setup
from tillstar.operators.grouping import summarise, union_all
from tillstar.sources.scratch import stage, stage_with_metrics


class MatchRule(NamedTuple):
    """Fuzzy match settings. An item matches if a substring is within `error_percent` edits per 100 item characters.

    Items and texts are first normalised to lower-case alphanumeric tokens joined by single spaces. Null items and
    those under `min_item_chars` normalised characters are not evidence of contamination and never match.
    """

    error_percent: int = 10
    min_item_chars: int = 20
    block_chars: int = 2_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return a `contaminated` flag and sorted `matches` (`item_id`, `distance`) for each `doc_id`.

    `benchmark` must have `item_id` and `text`. All matches within the error budget are found, whatever the text length.
    Null or empty texts never match. Rows with the same id, including null, are merged into one row with the union of
    their matches. Empty input returns no rows. Other columns are not read.
    """
    block_matches = union_all(
        docs.select("doc_id", col.alias("matches"))
        for col in _iter_match_columns(benchmark, rule)
    )
    merged = summarise(
        block_matches,
        "doc_id",
        matches="sort_array(array_distinct(flatten(collect_set(matches))))",
    )
    return merged.selectExpr("doc_id", "size(matches) > 0 AS contaminated", "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose text matches a benchmark item, preserving all columns."""
    for block_idx, matches in enumerate(_iter_match_columns(benchmark, rule)):
        # Stage between blocks so that a worker never holds multiple blocks' automata in memory.
        docs = (stage(docs)[0] if block_idx else docs).where(F.size(matches) == 0)
    return docs


def _iter_match_columns(benchmark: DataFrame, rule: MatchRule) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the block's items found in `text`."""
    if not 0 <= rule.error_percent < 100:
        raise ValueError(
            f"error_percent must be from 0 to 99, not {rule.error_percent}"
        )
    distinct_items = benchmark.select("item_id", "text").where("text <> ''").distinct()
    items, metrics = stage_with_metrics(
        distinct_items, chars="coalesce(sum(length(text)), 1)"
    )
    n_blocks = math.ceil(metrics["chars"] / rule.block_chars)
    match_type = (
        StructType()
        .add("item_id", items.schema["item_id"].dataType)
        .add("distance", IntegerType())
    )
    for block_idx in range(n_blocks):
        rows = items.where(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_idx}"
        ).collect()
        yield _block_match_column(
            [row.item_id for row in rows],
            [row.text for row in rows],
            rule,
            ArrayType(match_type),
        )


def _block_match_column(
    ids: list, items: list[str], rule: MatchRule, result_type: ArrayType
) -> Column:
    arrow_type = to_arrow_type(result_type)

    def setup() -> TextBatchFunction:
        matcher = ItemMatcher(items, rule.error_percent, rule.min_item_chars)

        def match_batch(texts: pa.Array) -> pa.Array:
            results = [
                [(ids[idx], distance) for idx, distance in matches.items()]
                for matches in matcher.find(texts)
            ]
            return pa.array(results, arrow_type)

        return match_batch

    return map_texts_with_setup("text", setup, result_type)
