"""Verify near-duplicates within each candidate group, using tasks of bounded size.

A candidate group that fits in one block is verified directly. An oversized group takes three steps, none of which
loses a match:

1. Prune members with too many exclusive shingles (found in no other document) to be similar to any other member.
   This eliminates groups that share only a common passage.
2. Compare each remaining block with itself and with the group's most representative member, its hub. For a group of
   near-duplicates, this linear step connects almost all members.
3. Compare the members that are still not connected to the hub with every block.

Members that are already connected are never compared, and a task returns one row per member, not per pair.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import to_list_array, first_occurrence_indices, is_run_start
from tillstar.llm.minhash import SYMBOL, shingle_sets
from tillstar.llm.texts import apply_in_slices
from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import stage, stage_with_metrics

# A block holds about `block_documents` documents, or fewer if they have more than this many shingles each.
SHINGLES_PER_SLOT = 1_000

# Approximate number of shingles counted per chunk or partition.
MAX_COUNTED_SHINGLES = 1_000_000

# Row roles within a tile. Targets are compared with probes, but not with each other.
HUB, PROBE, TARGET = range(3)


class SimilarityRule(NamedTuple):
    """Texts match if their signatures are within `max_distance` and their Jaccard similarity reaches `threshold`."""

    shingle_words: int
    threshold: Fraction
    max_distance: int

    def sets(self, texts: pa.Array) -> pa.ListArray:
        return apply_in_slices(partial(shingle_sets, width=self.shingle_words), texts)

    def reached(
        self, numerator: np.ndarray | int, denominator: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )


def find_verified_edges(
    members: DataFrame, texts: DataFrame, rule: SimilarityRule, block_documents: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the matching pairs within the candidate groups.

    `members` has `leader` and `id`. `texts` has one row per `id`, with `n_shingles`, `signature` and `text`.
    """
    verifier = _EdgeVerifier(texts, rule, block_documents)
    assignments, oversized_count = verifier.seated(
        members.join(texts.select("id", "n_shingles"), "id")
    )
    roots = [
        verifier.compare(
            _assign_tiles(assignments.filter("blocks = 1"), "array(block)", PROBE)
        )
    ]
    if oversized_count:
        roots += verifier.crowd_roots(
            assignments.filter("blocks > 1").select("leader", "id", "n_shingles")
        )
    return union_all(roots).filter("id <> root").selectExpr("id AS a", "root AS b")


class _EdgeVerifier(NamedTuple):
    texts: DataFrame
    rule: SimilarityRule
    block_documents: int

    def seated(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Hash each group into `blocks` blocks. Return the rows with their `block`, and the oversized group count."""
        members, _ = stage(members)
        slots_sql = f"sum(greatest(n_shingles / {SHINGLES_PER_SLOT}, 1))"
        sizes = summarise(
            members,
            "leader",
            blocks=f"least(ceil({slots_sql} / {self.block_documents}), count(*))",
        )
        sizes, metrics = stage_with_metrics(sizes, crowds="count_if(blocks > 1)")
        joined = lookup_join(members, sizes, ["leader"], "inner", row_id="id")
        return (
            joined.selectExpr("*", "pmod(xxhash64(id), blocks) AS block"),
            metrics["crowds"],
        )

    def compare(self, tiles: DataFrame) -> DataFrame:
        """For each input `root` in a tile (returned as `id`), return its merged `root` and whether that is the hub."""
        rule = self.rule

        def connect_tile(tile: pa.Table) -> pa.Table:
            return _connect_tile(tile, rule)

        with_text = tiles.join(self.texts.select("id", "signature", "text"), "id")
        exploded = with_text.selectExpr(
            "leader", "explode(tiles) AS tile", "root", "part", "signature", "text"
        )
        return exploded.groupBy("leader", "tile").applyInArrow(
            connect_tile, "leader long, id long, root long, at_hub boolean"
        )

    def crowd_roots(self, oversized_groups: DataFrame) -> list[DataFrame]:
        assignments, _ = self.seated(self._hopeful(oversized_groups))
        hubs = _assign_tiles(
            assignments.filter("id = hub"), "sequence(0, blocks - 1)", HUB
        )
        non_hubs = _assign_tiles(assignments.filter("id <> hub"), "array(block)", PROBE)
        roots, metrics = stage_with_metrics(
            self.compare(hubs.union(non_hubs)), strays="count_if(NOT at_hub)"
        )
        if not metrics["strays"]:
            return [roots]
        with_roots = assignments.filter("blocks > 1").join(roots, ["leader", "id"])
        members, _ = stage(
            with_roots.withColumnsRenamed({"block": "column", "blocks": "columns"})
        )
        unmatched, _ = self.seated(members.filter("NOT at_hub"))
        probe_block_counts = unmatched.select("leader", "blocks").distinct()
        row_tiles_sql = "sequence(block * columns, (block + 1) * columns - 1)"
        column_tiles_sql = "sequence(column, blocks * columns - 1, columns)"
        probes = _assign_tiles(unmatched, row_tiles_sql, PROBE, "root")
        targets = _assign_tiles(
            lookup_join(members, probe_block_counts, ["leader"], "inner", row_id="id"),
            column_tiles_sql,
            TARGET,
            "root",
        )
        return [roots, self.compare(probes.union(targets))]

    def _hopeful(self, oversized_groups: DataFrame) -> DataFrame:
        """Return the members whose Jaccard upper bound meets the threshold, along with their group's `hub`."""
        with_counts = oversized_groups.join(
            self._private_shingles(oversized_groups), "id", "left"
        ).fillna(0, "private")
        member_stats, _ = stage(with_counts)
        hub_sql = "min_by(id, struct(private / n_shingles, id))"
        group_stats = summarise(
            member_stats, "leader", smallest="min(n_shingles)", hub=hub_sql
        )
        numerator, denominator = self.rule.threshold.as_integer_ratio()
        # At best, the other set is a subset of this one's shared shingles, or is no larger than the group's smallest.
        shared_sql = "(n_shingles - private)"
        min_union_sql = f"n_shingles + greatest(smallest - {shared_sql}, 0)"
        joined = lookup_join(
            member_stats, group_stats, ["leader"], "inner", row_id="id"
        )
        return joined.filter(
            f"{denominator} * {shared_sql} >= {numerator} * ({min_union_sql})"
        ).drop("private", "smallest")

    def _private_shingles(self, oversized_groups: DataFrame) -> DataFrame:
        """Count the shingles of each `id` that occur in no other member of any oversized group."""
        total_shingles = oversized_groups.selectExpr("sum(n_shingles)").first()[0]
        shuffle_partitions = int(
            oversized_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            math.ceil(total_shingles / MAX_COUNTED_SHINGLES), shuffle_partitions
        )
        texts = self.texts.join(oversized_groups, "id", "left_semi").select(
            "id", "n_shingles", "text"
        )
        partitioned = texts.mapInArrow(
            partial(_partition_shingles, self.rule, num_partitions),
            "portion long, shingles array<long>, holders array<long>",
        )
        counts = partitioned.groupBy("portion").applyInArrow(
            _count_exclusive_shingles, "counts array<struct<id long, private long>>"
        )
        return summarise(
            counts.selectExpr("inline(counts)"), "id", private="sum(private)"
        )


def _assign_tiles(
    members: DataFrame, tile_ids_sql: str, role: int, root_col: str = "id"
) -> DataFrame:
    """Assign members to the given tiles of their candidate group. Members with the same root are already connected."""
    return members.selectExpr(
        "leader",
        f"{tile_ids_sql} AS tiles",
        "id",
        f"{root_col} AS root",
        f"{role} AS part",
    )


def _connect_tile(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    tile = tile.sort_by([("part", "ascending"), ("root", "ascending")])
    roots = tile["root"].to_numpy()
    roles = tile["part"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), SYMBOL).reshape(
        len(tile), -1
    )
    shingle_lists = rule.sets(tile["text"].combine_chunks())
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    shingles = np.split(shingle_lists.values.to_numpy(), np.cumsum(sizes)[:-1])

    # A row's label is the index of the first row in its connected component.
    labels = first_occurrence_indices(roots)
    representatives = np.flatnonzero(labels == np.arange(len(tile)))
    num_probes = np.searchsorted(roles, TARGET)
    for row in range(num_probes):
        candidates = np.arange(
            num_probes if num_probes < len(tile) else row + 1, len(tile)
        )
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[
            rule.reached(
                np.minimum(sizes[candidates], sizes[row]),
                np.maximum(sizes[candidates], sizes[row]),
            )
        ]
        for candidate in candidates[
            (signatures[candidates] != signatures[row]).sum(axis=1) <= rule.max_distance
        ]:
            low, high = sorted((labels[row], labels[candidate]))
            if low != high:
                intersection_size = len(
                    np.intersect1d(
                        shingles[row], shingles[candidate], assume_unique=True
                    )
                )
                if rule.reached(
                    intersection_size, sizes[row] + sizes[candidate] - intersection_size
                ):
                    labels[labels == high] = low
    merged_labels = labels[representatives]
    leaders = tile["leader"].take(representatives)
    return pa.table(
        {
            "leader": leaders,
            "id": roots[representatives],
            "root": roots[merged_labels],
            "at_hub": roles[merged_labels] == HUB,
        }
    )


def _unique_shingle_owners(
    shingles: np.ndarray, doc_ids: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted distinct shingles, each with its document id if it occurs once, or null otherwise."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(is_run_start(shingles[order]))
    is_shared = np.diff(starts, append=len(order)) > 1
    return shingles[order[starts]], doc_ids.take(
        pa.array(order[starts], mask=is_shared)
    )


def _partition_shingles(
    rule: SimilarityRule, portions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the shingles of each chunk of texts, then range-partition them into `portions` partitions."""
    for batch in batches:
        sizes = batch["n_shingles"].to_numpy()
        chunk_starts = np.flatnonzero(
            is_run_start(np.cumsum(sizes) // MAX_COUNTED_SHINGLES)
        )
        for rows in np.split(np.arange(len(batch)), chunk_starts[1:]):
            hashes = rule.sets(batch["text"].take(rows)).values.to_numpy()
            shingles, doc_ids = _unique_shingle_owners(
                hashes, batch["id"].take(np.repeat(rows, sizes[rows]))
            )
            partition_ids = ((shingles >> 32) * np.uint64(portions) >> 32).astype(
                np.int64
            )
            offsets = np.append(
                np.flatnonzero(is_run_start(partition_ids)), len(partition_ids)
            )
            list_columns = {
                "shingles": to_list_array(shingles.view(np.int64), offsets),
                "holders": to_list_array(doc_ids, offsets),
            }
            yield pa.record_batch(
                {"portion": partition_ids[offsets[:-1]], **list_columns}
            )


def _count_exclusive_shingles(portion: pa.Table) -> pa.Table:
    shingles, doc_ids = (
        portion[name].combine_chunks().flatten() for name in ("shingles", "holders")
    )
    counts = (
        _unique_shingle_owners(shingles.to_numpy(), doc_ids)[1]
        .drop_null()
        .value_counts()
    )
    count_structs = pa.StructArray.from_arrays(counts.flatten(), ["id", "private"])
    return pa.table(
        {"counts": to_list_array(count_structs, np.array([0, len(count_structs)]))}
    )
