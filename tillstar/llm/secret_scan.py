"""Detect and redact credentials in pure Spark SQL.

A high-recall regex extracts candidates: private keys, assigned values, passwords in URLs and long tokens. A random
forest, trained on labelled findings and compiled to SQL, filters out the false positives. Each row is processed
independently, so there is no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal, quoted
from tillstar.llm.secret_features import (
    ASSIGNMENT_PATTERN,
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    build_feature_expressions,
)
from tillstar.llm.trees import Tree, train_random_forest, forest_probability_sql
from tillstar.sources.scratch import checkpoint, checkpoint_with_metrics

REDACTED = "[SECRET]"


def train_secret_forest(
    findings: DataFrame,
    max_training_rows: int = 50_000,
    num_trees: int = 15,
    max_depth: int = 9,
) -> list[Tree]:
    """Train a random forest on up to `max_training_rows` labelled findings.

    `findings` must have `value`, `before`, `after`, `path` and `label` (1 for a secret). Null strings are treated as
    empty, and rows without a 0/1 label are ignored. If no rows remain, every candidate is classified as a secret.
    """
    text_exprs = [
        f"coalesce({column}, '') AS {column}"
        for column in ("value", "before", "after", "path")
    ]
    labelled = findings.filter("label IN (0, 1)").selectExpr(
        "double(label) AS label", *text_exprs
    )
    sampled_findings = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(
        max_training_rows
    )
    sample, metrics = checkpoint_with_metrics(sampled_findings, rows="count(*)")
    if not metrics["rows"]:
        return [1.0]
    feature_exprs = build_feature_expressions(
        "value",
        f"right(before, {CONTEXT_CHARS})",
        f"left(after, {CONTEXT_CHARS})",
        "path",
    )
    examples = sample.selectExpr(
        "label", *[f"{expr} AS {name}" for name, expr in feature_exprs.items()]
    )
    return train_random_forest(
        checkpoint(examples), list(feature_exprs), num_trees, max_depth
    )


def redact_secrets(
    docs: DataFrame,
    forest: Sequence[Tree],
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact `text` and add the other `secret_scan` fields to every row, replacing existing columns with those names.

    Duplicate rows are preserved, and texts are scanned in full regardless of length. Empty input returns no rows.
    """
    scanned = docs.withColumn("text", secret_scan(forest, path_col, threshold))
    return scanned.withColumns(
        {name: F.col(f"text.{name}") for name in scanned.schema["text"].dataType.names}
    )


def secret_scan(
    forest: Sequence[Tree], path_col: str = "source", threshold: float = 0.5
) -> Column:
    """Return a struct column of `text` (secrets replaced by `[SECRET]`), `n_candidates`, `n_secrets` and `secrets`.

    A candidate is a secret if its score is at least `threshold`. `secrets` lists each one's `score` and its `start` and
    `end` in the original text (zero-based code points, end exclusive), but never its value. `path_col` names the source
    path column. Null and empty texts are returned unchanged with no candidates, and null paths are treated as empty.
    """
    pattern = quoted(CANDIDATE_PATTERN)
    prefix_sql = f"regexp_extract(match, {quoted(f'^(?:{ASSIGNMENT_PATTERN})?')}, 0)"
    candidate_sql = f"""struct(
        gaps[place] || {prefix_sql} AS gap,
        substring(match, length({prefix_sql}) + 1) AS value,
        right(if(place > 0, matches[place - 1], '') || gaps[place] || {prefix_sql}, {CONTEXT_CHARS}) AS before,
        left(gaps[place + 1], {CONTEXT_CHARS}) AS after)"""
    feature_exprs = build_feature_expressions(
        "it.value", "it.before", "it.after", "path"
    )
    features_sql = f"struct(it.gap, it.value, {', '.join(f'{expr} AS {name}' for name, expr in feature_exprs.items())})"
    scored_sql = (
        f"struct(it.gap, it.value, {forest_probability_sql(forest, 'it')} AS score)"
    )
    is_secret_sql = f"it.score >= {literal(threshold, 'double')}"
    redacted_segments_sql = f"transform(scored, it -> it.gap || if({is_secret_sql}, {quoted(REDACTED)}, it.value))"
    result_sql = f"""struct(
        array_join({redacted_segments_sql}, '') || element_at(gaps, -1) AS text,
        size(scored) AS n_candidates,
        size(filter(scored, it -> {is_secret_sql})) AS n_secrets,
        {_secret_spans(is_secret_sql)} AS secrets)"""
    bindings = {
        "path": f"coalesce(string(`{path_col}`), '')",
        "matches": f"regexp_extract_all(coalesce(text, ''), {pattern}, 0)",
        "gaps": f"if(size(matches) > 0, split(text, {pattern}), array(text))",
        "candidates": f"transform(matches, (match, place) -> {candidate_sql})",
        "scored": f"transform(transform(candidates, it -> {features_sql}), it -> {scored_sql})",
    }
    # Bind each intermediate value to a lambda variable so that it is evaluated only once.
    for name, value_sql in reversed(bindings.items()):
        result_sql = f"transform(array({value_sql}), {name} -> {result_sql})[0]"
    return F.expr(result_sql)


def _secret_spans(is_secret_sql: str) -> str:
    """Build the SQL expression for the spans of the `scored` candidates classified as secrets.

    End offsets are prefix sums of the segment lengths, computed by doubling the stride on each pass. Appending to an
    array one secret at a time would take quadratic time on a credential dump.
    """
    end_offsets_sql = """aggregate(
        sequence(0, int(log2(size(scored) + 1))),
        transform(scored, it -> length(it.gap) + length(it.value)),
        (sums, power) -> transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, power)), 0)))"""
    spans_sql = f"zip_with(scored, {end_offsets_sql}, (it, upto) -> struct(upto - length(it.value) AS start, upto AS end, it.score))"
    return f"filter({spans_sql}, it -> {is_secret_sql})"
