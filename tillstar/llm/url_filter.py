"""URL allowlists and blocklists, stored as memory-mapped arrays of sorted 64-bit digests.

Pages are never shuffled, regardless of host skew. Spark sends the index files to each executor once, and its workers
share them through the page cache, so a list of millions of rules uses no heap memory.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import quoted
from tillstar.llm.arrays import counts_to_offsets, is_run_start
from tillstar.operators.grouping import summarise
from tillstar.sources.folders import Folder
from tillstar.sources.scratch import new_scratch_folder, stage_with_metrics

RULES_PER_SHARD = 1_000_000
MAX_INDEX_BYTES = 8 * 1024**3

# Per-rule overhead on top of the rule text: a digest, an offset and a verdict.
BYTES_PER_RULE = 8 + 8 + 1

URL_PARTS = quoted("://([^/?#]*)([^?#]*)")
LOWER_CASE = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


class UrlIndex(NamedTuple):
    """Index `files` for a rule list, and its distinct rule `shapes` as (host label count, path length) pairs."""

    files: list[str]
    shapes: list[tuple[int, int]]


def build_url_index(
    rules: DataFrame,
    folder: str | None = None,
    shard_rules: int = RULES_PER_SHARD,
    max_bytes: int = MAX_INDEX_BYTES,
) -> UrlIndex:
    """Write `rules` (`host`, `path`, `verdict`) as index files to a new `folder`, by default in shared scratch space.

    A verdict is `allow` or `block`; `block` takes precedence if a rule is listed with both. A null path is treated as
    empty and matches every path. Rules with no host or verdict, or with a path that lacks a leading slash, cannot
    match and are ignored. Every executor receives the full index, so exceeding `max_bytes` raises a ValueError.
    """
    spark = rules.sparkSession
    normalised = rules.selectExpr(
        f"{LOWER_CASE.format('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    valid_rules = normalised.filter(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
    )
    distinct_rules, metrics = stage_with_metrics(
        summarise(valid_rules, "host", "path", blocks="bool_or(verdict = 'block')"),
        rules="count(*)",
        bytes=f"coalesce(sum(octet_length(host || path) + {BYTES_PER_RULE}), 0)",
    )
    if metrics["bytes"] > max_bytes:
        raise ValueError(
            f"the URL index would take {metrics['bytes']} bytes on every executor, over {max_bytes}"
        )
    if not metrics["rules"]:
        return UrlIndex([], [])
    num_shards = math.ceil(metrics["rules"] / shard_rules)
    entries = distinct_rules.selectExpr(
        "host || path AS rule", "xxhash64(host || path) AS digest", "blocks"
    )
    sharded = entries.selectExpr(
        "*",
        f"shiftright((shiftright(digest, 32) + {2**31}) * {num_shards}, 32) AS shard",
    )
    serialised = sharded.groupBy("shard").applyInArrow(_serialise_shard, "file binary")
    target = Folder(spark, folder or new_scratch_folder(spark, "url-index"))
    # The text writer stores row bytes unchanged, so each shard becomes a flat file that can be memory-mapped.
    serialised.selectExpr("string(file)").write.option("maxRecordsPerFile", 1).text(
        target.path, compression="none"
    )
    shapes = (
        distinct_rules.selectExpr("size(split(host, '[.]'))", "length(path)")
        .distinct()
        .collect()
    )
    files = [
        f"{target.uri}/{name}" for name in target.names() if name.startswith("part-")
    ]
    return UrlIndex(files, sorted(map(tuple, shapes)))


def classify_urls(
    pages: DataFrame, index: UrlIndex, default: str = "allow"
) -> DataFrame:
    """Return `pages` with the `host` and `path` parsed from `url`, the best matching `rule` and the `verdict`.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties broken by
    the longer host. If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without
    `://`, has an empty host and path. Input columns with these four names are replaced. URLs may have any length,
    duplicate rows are preserved, and empty input returns no rows.
    """
    for file in index.files:
        pages.sparkSession.sparkContext.addFile(file)
    file_names = [file.rpartition("/")[2] for file in index.files]

    def match_rules(candidates: pa.Array) -> pa.Array:
        return _first_matching_rule(
            candidates, [Shard.open(SparkFiles.get(name)) for name in file_names]
        )

    host, path = (
        f"coalesce(regexp_extract(url, {URL_PARTS}, {group}), '')" for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.expr(LOWER_CASE.format(host)), "path": F.expr(path)}
    )
    best_match = F.arrow_udf(match_rules, "rule string, verdict string")(
        F.expr(_candidates(index.shapes))
    )
    return parsed.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
    )


class Shard(NamedTuple):
    """One digest range of the index. File layout: rule count, sorted digests, rule offsets, verdicts, rule text."""

    digests: np.ndarray
    rules: pa.Array
    blocks: np.ndarray

    @classmethod
    def open(cls, path: str) -> "Shard":
        buffer = pa.memory_map(path).read_buffer()
        count = int.from_bytes(buffer[:8], "little")
        if not count:
            return cls(
                np.zeros(0, np.int64),
                pa.array([], pa.large_string()),
                np.zeros(0, bool),
            )
        _, digests_start, offsets_start, verdicts_start, text_start = counts_to_offsets(
            np.array([8, 8 * count, 8 * (count + 1), count])
        ).tolist()
        rules = pa.LargeStringArray.from_buffers(
            count, buffer[offsets_start:verdicts_start], buffer[text_start:]
        )
        return cls(
            np.frombuffer(buffer, "<i8", count, digests_start),
            rules,
            np.frombuffer(buffer, bool, count, verdicts_start),
        )

    def to_bytes(self) -> bytes:
        offsets = counts_to_offsets(pc.binary_length(self.rules).to_numpy())
        header = np.concatenate(([len(self.digests)], self.digests, offsets)).astype(
            "<i8"
        )
        return (
            header.tobytes()
            + self.blocks.tobytes()
            + "".join(self.rules.to_pylist()).encode()
        )

    def find(self, digests: np.ndarray, rules: pa.Array) -> np.ndarray:
        """Return each rule's position, or -1 if absent. Rule text is also compared to guard against hash collisions."""
        match_positions = np.full(len(digests), -1)
        if not len(self.digests):
            return match_positions
        pending = np.flatnonzero(
            (self.digests[0] <= digests) & (digests <= self.digests[-1])
        )
        positions = np.searchsorted(self.digests, digests[pending])
        while len(pending):
            digest_matches = positions < len(self.digests)
            digest_matches[digest_matches] = (
                self.digests[positions[digest_matches]]
                == digests[pending[digest_matches]]
            )
            pending = pending[digest_matches]
            positions = positions[digest_matches]
            text_matches = pc.equal(
                self.rules.take(positions), rules.take(pending)
            ).to_numpy(zero_copy_only=False)
            match_positions[pending[text_matches]] = positions[text_matches]
            pending = pending[~text_matches]
            positions = positions[~text_matches] + 1
        return match_positions


def _serialise_shard(entries: pa.Table) -> pa.Table:
    ordered = entries.sort_by("digest")
    shard = Shard(
        ordered["digest"].to_numpy(),
        ordered["rule"].combine_chunks(),
        ordered["blocks"].to_numpy(),
    )
    return pa.table({"file": [shard.to_bytes()]})


def _candidates(shapes: list[tuple[int, int]]) -> str:
    """Build SQL listing each shape's candidate rule and digest for `host` and `path`, in order of precedence."""
    shapes_sql = ", ".join(
        f"struct({label_count}, {path_length})" for label_count, path_length in shapes
    )
    applicable_sql = f"filter(CAST(array({shapes_sql}) AS array<struct<labels int, chars int>>), it -> it.chars <= length(path))"
    rule_sql = "substring_index(host, '.', -it.labels) || left(path, it.chars)"
    entry_sql = f"struct(-length({rule_sql}) AS shortness, it.chars, {rule_sql} AS rule, xxhash64({rule_sql}) AS digest)"
    return f"sort_array(transform({applicable_sql}, it -> {entry_sql}))"


def _first_matching_rule(candidates: pa.Array, shards: list[Shard]) -> pa.Array:
    flattened = candidates.flatten()
    digests = flattened.field("digest").to_numpy()
    rules = flattened.field("rule")
    is_match, is_blocked = np.zeros((2, len(flattened)), bool)
    for shard in shards:
        positions = shard.find(digests, rules)
        is_match |= positions >= 0
        is_blocked[positions >= 0] = shard.blocks[positions[positions >= 0]]
    match_indices = np.flatnonzero(is_match)
    page_indices = np.repeat(np.arange(len(candidates)), candidates.value_lengths())[
        match_indices
    ]
    best_indices = np.full(len(candidates), -1)
    best_indices[page_indices[is_run_start(page_indices)]] = match_indices[
        is_run_start(page_indices)
    ]
    rule_verdicts = pa.StructArray.from_arrays(
        [rules, pc.if_else(is_blocked, "block", "allow")], ["rule", "verdict"]
    )
    return rule_verdicts.take(pa.array(best_indices, mask=best_indices < 0))
