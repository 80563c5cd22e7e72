"""Join helpers that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_CONF_KEY = "spark.tillstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Spark estimates sizes from compressed files. Trust an estimate only if it is below the limit by this factor, and never
# for variable-width types: dictionary encoding stores a long string once, however many rows contain it.
MAX_COMPRESSION_RATIO = 32
VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
BYTES_PER_FIELD = 16

# Keys that make up at least this share of the sample are salted. There are at most 1 / HOT_KEY_SHARE of them.
HOT_KEY_SHARE = 0.002
HOT_KEY_SAMPLE_FRACTION = 0.01

# Used when there is no row ID. The partition ID distinguishes identical rows in different partitions.
DEFAULT_ROW_ID = "*, spark_partition_id()"

# Spark creates one scan task per 4 MB, so inputs below this size leave most cores idle.
SMALL_INPUT_BYTES = 8 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without reading any data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether `table` is within `spark.tillstar.broadcastBytes`. Files are measured once per state."""
    limit = int(
        table.sparkSession.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    if limit <= 0:
        return False
    estimate = estimated_bytes(table)
    if not _variable_width_columns(table) and estimate * MAX_COMPRESSION_RATIO <= limit:
        return True
    if files := frozenset(table.inputFiles()):
        return (
            _cached_size_bytes(
                _TableState(table.semanticHash(), files, estimate, table)
            )
            <= limit
        )
    return _measured_bytes(table) <= limit


@dataclass(frozen=True)
class _TableState:
    """Cache key that identifies a table by its query plan, input files and estimated size."""

    plan: int
    files: frozenset[str]
    estimate: int
    table: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _cached_size_bytes(state: _TableState) -> int:
    return _measured_bytes(state.table)


def _measured_bytes(table: DataFrame) -> int:
    widths = [
        f"coalesce(octet_length(string(`{column}`)), 0)"
        for column in _variable_width_columns(table)
    ]
    row_bytes = " + ".join([f"{BYTES_PER_FIELD * len(table.columns)}L", *widths])
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _variable_width_columns(table: DataFrame) -> list[str]:
    return [
        column
        for column, sql_type in table.dtypes
        if sql_type.startswith(VARIABLE_WIDTH_TYPES)
    ]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str = DEFAULT_ROW_ID,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` while avoiding skew. `lookup` should be cheap to read and have few rows per key.

    Broadcasts `lookup` if it fits, and otherwise falls back to `salted_join`.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, row_id, keys_like)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str = DEFAULT_ROW_ID,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join `rows` to a large `lookup` table with few rows per key, salting the hot keys.

    Rows with a hot key are spread over all partitions by a hash of `row_id`, and the matching lookup rows are replicated
    for each salt. Hot keys are detected by sampling; pass `keys_like` to sample it instead when `rows` is expensive
    or streaming. The sample affects only the partitioning, never the join result.
    """
    # Cast the keys to common types, since equal values of different types hash differently.
    keys, types = list(keys), dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {types[key]})' for key in keys)})"
    )
    sample = (
        (rows if keys_like is None else keys_like)
        .selectExpr(f"{key_hash} AS key")
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    hot_keys = sample.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    if not hot_keys:
        return rows.join(lookup, keys, how)
    is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = "_salt"
    while salt_col in {*types, *lookup.columns}:
        salt_col += "_"
    salted = rows.selectExpr(
        "*", f"if({is_hot}, pmod(xxhash64({row_id}), {num_salts}), 0) AS {salt_col}"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0L, if({is_hot}, {num_salts - 1}, 0))) AS {salt_col}"
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` to shrink a later shuffle. No-op if `keys` is too large to broadcast."""
    return (
        rows.join(F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else rows
    )


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other`, using null-safe equality. Both sides should have one row per key."""
    join_condition = " AND ".join(
        f"mine.`{column}` <=> theirs.`{column}`" for column in key
    )
    return rows.alias("mine").join(
        other.alias("theirs"), F.expr(join_condition), "left_anti"
    )


def repartition_across_cores(rows: DataFrame, partition_by: str) -> DataFrame:
    """Hash-partition rows across all cores. By default, Spark would use only a few tasks for small data."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism,
        F.expr(f"hash({partition_by})"),
    )


def repartition_small_input(rows: DataFrame, partition_by: str) -> DataFrame:
    """Repartition a small input to parallelise expensive downstream work. Large inputs are returned unchanged."""
    return (
        repartition_across_cores(rows, partition_by)
        if estimated_bytes(rows) < SMALL_INPUT_BYTES
        else rows
    )
