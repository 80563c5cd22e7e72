"""Sample a corpus to target weights by iterative proportional fitting (Deming and Stephan, 1940), in pure Spark SQL.

Documents are aggregated into cells, one per combination of the target dimensions (e.g. source, language and topic).
Raking rescales the cells' sampling rates one dimension at a time until all targets are met.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import stage, stage_with_metrics

# Cap the scaling factor to avoid overflow: it grows on every sweep for a level that cannot reach its target.
MAX_FACTOR = 1e100

# Up to this many cells, each sweep runs as one small job. Job count matters because Spark keeps job history in memory.
FEW_CELLS = 10_000

log = logging.getLogger(__name__)


class Tempered(NamedTuple):
    """Weight each level by its token count raised to `exponent`: 1 preserves the mix and 0 makes it uniform."""

    exponent: float


Target = Tempered | Mapping[str | None, float]


def build_sampling_plan(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add a calibrated `probability` and a `sampled` flag to every row, replacing existing columns with those names.

    `docs` must have `doc_id`, `n_tokens` and the columns named in `targets`. In expectation, the sample contains
    `token_share` of all tokens, split across each target column's levels in proportion to their weights. Null counts
    as a level, and levels without a weight are excluded. Documents are never upsampled: a level too small for its
    target is included in full. Raking converges when no probability's relative change in a sweep exceeds `tolerance`.

    The random draw depends only on `seed` and `doc_id`, so reruns are deterministic and rows with the same id and cell
    are sampled together. Null and negative token counts are treated as 0. Empty input returns no rows.
    """
    level_cols = [f"level_{i}" for i in range(len(targets))]
    # Wrap each level in an array to make it a null-safe join key.
    level_exprs = [
        f"array(string(`{column}`)) AS {level_col}"
        for column, level_col in zip(targets, level_cols)
    ]
    keyed_docs = docs.selectExpr(
        "struct(*) AS row", "greatest(bigint(n_tokens), 0) AS tokens", *level_exprs
    )
    cells, metrics = stage_with_metrics(
        summarise(keyed_docs, *level_cols, tokens="sum(tokens)"),
        tokens="coalesce(sum(tokens), 0)",
        cells="count(*)",
    )
    token_budget = token_share * metrics["tokens"]
    target_exprs = {
        level_col: _token_target(cells, level_col, target, token_budget)
        for level_col, target in zip(level_cols, targets.values())
    }
    single_partition = metrics["cells"] <= FEW_CELLS
    rates = _rake_probabilities(
        cells, single_partition, target_exprs, token_share, tolerance, max_sweeps
    ).select(*level_cols, "probability")

    passthrough_cols = [
        f"row.`{column}`"
        for column in docs.columns
        if column.lower() not in ("probability", "sampled")
    ]
    uniform_sql = (
        f"shiftrightunsigned(xxhash64({int(seed)}L, row.doc_id), 11) / pow(2, 53)"
    )
    docs_with_rates = lookup_join(
        keyed_docs, rates, level_cols, "inner", row_id="row.doc_id"
    )
    return docs_with_rates.selectExpr(
        *passthrough_cols, "probability", f"{uniform_sql} < probability AS sampled"
    )


def sample_mixture(
    docs: DataFrame, targets: Mapping[str, Target], token_share: float, seed: int = 0
) -> DataFrame:
    """Return the rows sampled by `build_sampling_plan`, with their `probability`."""
    return (
        build_sampling_plan(docs, targets, token_share, seed)
        .filter("sampled")
        .drop("sampled")
    )


def _token_target(
    cells: DataFrame, level_col: str, target: Target, token_budget: float
) -> str:
    """Build the SQL expression for a level's target token count, given its `level_tokens` column."""
    if isinstance(target, Tempered):
        weight_sql = f"pow(level_tokens, {literal(target.exponent, 'double')})"
    elif any(weight < 0 for weight in target.values()):
        raise ValueError(f"target weights cannot be negative: {dict(target)}")
    else:
        cases = [
            f"if({level_col}[0] <=> {literal(name, 'string')}, {float(target[name])!r}D, NULL)"
            for name in target
        ]
        weight_sql = f"coalesce({', '.join([*cases, '0D'])})"
    weight_sql = f"if(level_tokens > 0, {weight_sql}, 0D)"
    total_weight = (
        summarise(cells, level_col, level_tokens="sum(tokens)")
        .selectExpr(f"sum({weight_sql})")
        .first()[0]
    )
    return f"{weight_sql} * {literal(token_budget / total_weight if total_weight else 0, 'double')}"


def _rake_probabilities(
    cells: DataFrame,
    single_partition: bool,
    target_exprs: Mapping[str, str],
    start: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit each cell's sampling `probability`: the product of its per-level scaling factors, capped at 1."""
    probability_sql = "least(factor, 1D)"
    cells = cells.withColumn("factor", F.lit(float(start))).withColumn(
        "probability", F.expr(probability_sql)
    )
    for _ in range(max_sweeps):
        for level_col, target_sql in target_exprs.items():
            cells_with_sums = _with_level_sums(
                cells,
                single_partition,
                level_col,
                level_tokens="tokens",
                drawn=f"tokens * {probability_sql}",
            )
            factor_sql = f"least(factor * coalesce(try_divide({target_sql}, drawn), 0D), {MAX_FACTOR})"
            cells = cells_with_sums.withColumn("factor", F.expr(factor_sql)).drop(
                "level_tokens", "drawn"
            )
        cells, change_metrics = stage_with_metrics(
            cells,
            most=f"coalesce(max(abs(try_divide({probability_sql}, probability) - 1)), 0D)",
        )
        cells = cells.withColumn("probability", F.expr(probability_sql))
        if change_metrics["most"] <= tolerance:
            return cells
    log.warning(
        "the last sweep still moved a probability by %.2g of itself; the targets may conflict",
        change_metrics["most"],
    )
    return cells


def _with_level_sums(
    cells: DataFrame, single_partition: bool, level_col: str, **exprs: str
) -> DataFrame:
    """Add a column for each of `exprs`, summed over all cells with the same `level_col` value."""
    if single_partition:
        window_sums = [
            f"sum({expr}) OVER (PARTITION BY {level_col}) AS {name}"
            for name, expr in exprs.items()
        ]
        return cells.coalesce(1).selectExpr("*", *window_sums)
    cells, _ = stage(cells)
    totals = summarise(
        cells, level_col, **{name: f"sum({expr})" for name, expr in exprs.items()}
    )
    return lookup_join(cells, totals, [level_col], "inner")
