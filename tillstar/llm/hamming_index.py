"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) as a join that finds all signatures within a Hamming radius.

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in fewer than
`chunks * (chunk_errors + 1)` symbols have a chunk with at most `chunk_errors` differences. Each chunk is indexed once
per combination of that many omitted symbols, so the two signatures are guaranteed to share a join key.
"""

import math
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.llm.minhash import SYMBOL
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join, salted_join
from tillstar.sources.scratch import stage


class MultiIndex(NamedTuple):
    """Index parameters. The defaults give 64-bit keys and a false negative rate below 1e-5 at similarity 0.8."""

    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return an upper bound on the probability that MinHash signatures at `similarity` exceed `max_distance`."""
        return sum(
            math.comb(self.symbols, errors)
            * (1 - similarity) ** errors
            * similarity ** (self.symbols - errors)
            for errors in range(self.max_distance + 1, self.symbols + 1)
        )


def find_candidate_groups(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return (`leader`, `id`) rows such that any two ids whose `signature`s are within `max_distance` share a leader.

    Pairs are never materialised: a key shared by n signatures produces n rows, with the minimum id as `leader`.
    Members are then reassigned to their leader's own minimum leader, so near-duplicates whose keys have different
    leaders are compared roughly once. Ids that share no key with another id are omitted.
    """
    keys = _explode_index_keys(signatures, index)
    shared_keys = (
        summarise(keys, "key", leader="min(id)", holders="count(*)")
        .filter("holders > 1")
        .drop("holders")
    )
    members, _ = stage(
        salted_join(keys, shared_keys, ["key"], "inner", row_id="id")
        .select("leader", "id")
        .distinct()
    )
    min_leaders, _ = stage(
        summarise(members, "id", head="min(leader)").withColumnRenamed("id", "leader")
    )
    return (
        lookup_join(members, min_leaders, ["leader"], "inner", row_id="id")
        .selectExpr("head AS leader", "id")
        .distinct()
    )


def _explode_index_keys(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    width = SYMBOL.itemsize
    positions = range(index.chunk_symbols)
    starts = f"sequence(1, {index.symbols * width}, {index.chunk_symbols * width})"
    symbols = [
        f"substring(signature, start + {pos * width}, {width}) AS s{pos}"
        for pos in positions
    ]
    subsets = combinations(positions, index.chunk_symbols - index.chunk_errors)
    keys = [
        f"xxhash64(start, {idx}, {', '.join(f's{pos}' for pos in subset)})"
        for idx, subset in enumerate(subsets)
    ]
    chunks = signatures.selectExpr(
        "id", "signature", f"explode({starts}) AS start"
    ).selectExpr("id", "start", *symbols)
    return chunks.selectExpr("id", f"explode(array({', '.join(keys)})) AS key")
