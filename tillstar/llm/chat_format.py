"""Format conversations as ChatML training text with a loss mask, and parse them back.

A turn consists of `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Roles and texts are escaped by
inserting a backslash wherever `<` and `|` are adjacent or separated only by backslashes. This prevents special token
injection and is reversed by removing the backslash. In roles, `%` and newline are encoded as `%25` and `%0A`.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.functions.literals import is_in, quoted
from tillstar.llm.reply_trees import PART_COLUMNS, TURNS_PER_PART, select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

NEWLINE = quoted("\n")
ESCAPE_ARGS = ", ".join(map(quoted, (r"<(?=\\*+\|)", r"<\\")))
UNESCAPE_ARGS = ", ".join(map(quoted, (r"<\\(?=\\*+\|)", "<")))


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int = 1,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each selected path as a conversation: `tree_id`, `leaf_id`, `rank`, `score`, `formatted`, `loss_spans`.

    `loss_spans` holds a zero-based, end-exclusive code point range in `formatted` for the text of each turn whose role
    is in `trained_roles`. See `select_best_paths` for the handling of nulls, ties, duplicates and malformed trees.

    Conversations longer than `turns_per_part` turns are split into `n_parts` rows without truncation. Concatenating
    them in `part` order gives the full text. Span offsets are relative to the start of each row.
    """
    role = f"replace(replace(regexp_replace(it.role, {ESCAPE_ARGS}), '%', '%25'), {NEWLINE}, '%0A')"
    escaped_turn = f"""struct(
        {quoted(TURN_START)} || {role} || {NEWLINE} AS head,
        regexp_replace(it.text, {ESCAPE_ARGS}) AS body,
        {is_in("it.role", trained_roles)} AS trained)"""
    start = "done.chars + length(it.head)"
    end = "done.chars + length(it.head) + length(it.body)"
    spans = f"""aggregate(
        pieces,
        struct(0 AS chars, CAST(array() AS array<struct<start int, end int>>) AS spans),
        (done, it) -> struct(
            {end} + {len(TURN_END)} AS chars,
            if(it.trained, array_append(done.spans, struct({start} AS start, {end} AS end)), done.spans) AS spans),
        done -> done.spans)"""
    formatted = f"array_join(transform(pieces, it -> it.head || it.body || {quoted(TURN_END)}), '')"
    paths = select_best_paths(messages, paths_per_tree, turns_per_part)
    escaped = paths.selectExpr(
        *PART_COLUMNS, f"transform(turns, it -> {escaped_turn}) AS pieces"
    )
    return escaped.selectExpr(
        *PART_COLUMNS, f"{formatted} AS formatted", f"{spans} AS loss_spans"
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add the original `turns` and the spans' `loss_texts`, parsed using only `formatted` and `loss_spans`."""
    raw_turns = (
        f"filter(split(formatted, {quoted(re.escape(TURN_END))}), piece -> piece <> '')"
    )
    role = f"substring(substring_index(piece, {NEWLINE}, 1), {len(TURN_START) + 1})"
    turn = f"""struct(
        regexp_replace(replace(replace({role}, '%0A', {NEWLINE}), '%25', '%'), {UNESCAPE_ARGS}) AS role,
        regexp_replace(substring(piece, instr(piece, {NEWLINE}) + 1), {UNESCAPE_ARGS}) AS text)"""
    loss_text = f"regexp_replace(substring(formatted, span.start + 1, span.end - span.start), {UNESCAPE_ARGS})"
    return conversations.drop("turns", "loss_texts").selectExpr(
        "*",
        f"transform({raw_turns}, piece -> {turn}) AS turns",
        f"transform(loss_spans, span -> {loss_text}) AS loss_texts",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of `parse_conversations` output, to verify the round trip against the source.

    Digests are order-sensitive, so the parts of a long conversation are hashed incrementally in order
    and never need to be in memory together.
    """
    lines = f"array_join(transform(turns, it -> it.role || {NEWLINE} || it.text || {NEWLINE}), '')"
    parts = parse_conversations(conversations).selectExpr(
        *(
            "tree_id AS conv_id",
            "rank",
            "part",
            "n_parts",
            f"{lines} AS lines",
            "array_join(loss_texts, '') AS loss",
        ),
        *(
            "bigint(size(turns)) AS n_turns",
            "bigint(length(formatted)) AS formatted_chars",
        ),
    )
    single_part = parts.filter("n_parts = 1").selectExpr(
        *(
            "conv_id",
            "n_turns",
            "sha2(lines, 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
        ),
        *("sha2(loss, 256) AS loss_sha256", "formatted_chars"),
    )
    multi_part = (
        parts.filter("n_parts > 1")
        .repartition("conv_id", "rank")
        .sortWithinPartitions("conv_id", "rank", "part")
    )
    return single_part.union(
        multi_part.mapInArrow(_compute_digests, single_part.schema.toNullable())
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of digests per conversation. Its parts must be contiguous and in order."""
    for batch in batches:
        for row_idx in range(len(batch)):
            (part,) = batch.slice(row_idx, 1).to_pylist()
            if part["part"] == 0:
                turns_hash = sha256()
                loss_hash = sha256()
                sizes = Counter()
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["loss"].encode())
            sizes.update(
                turns=part["n_turns"],
                loss=len(part["loss"]),
                formatted=part["formatted_chars"],
            )
            if part["part"] == part["n_parts"] - 1:
                yield pa.record_batch(
                    {
                        "conv_id": batch["conv_id"].slice(row_idx, 1),
                        "n_turns": [sizes["turns"]],
                        "turns_sha256": [turns_hash.hexdigest()],
                        "loss_chars": [sizes["loss"]],
                        "loss_sha256": [loss_hash.hexdigest()],
                        "formatted_chars": [sizes["formatted"]],
                    }
                )
