"""Select the best root-to-leaf paths in reply trees using pointer-doubling self-joins.

A tree of depth d takes log2(d) joins to compute each message's path length and score, and another log2(d) to expand
the selected paths into their messages. These joins carry only ids and scores, so trees can be any size. Long paths
are split into numbered parts, so no single task has to collect an entire path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.grouping import summarise, top_n_per_group, union_all
from tillstar.operators.joins import lookup_join, prefilter_by_keys
from tillstar.operators.ranking import with_row_numbers
from tillstar.sources.scratch import stage, stage_with_metrics

NODE_KEYS = ["tree_id", "message_id"]
PATH_COLUMNS = ["tree_id", "leaf_id", "rank", "score"]
PART_COLUMNS = [*PATH_COLUMNS, "part", "n_parts"]
SCORE_SQL = "coalesce(nanvl(double(score), NULL), 0D)"

TURNS_PER_PART = 500


def turns_as_messages(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to reply trees by chaining consecutive turns.

    Duplicate rows are preserved. Null turns sort last, and ties are broken by role and text. Row numbers come from one
    distributed sort, which spreads a long conversation over many tasks. The `parent_id` of a conversation's first turn
    points outside its tree, which makes that turn a root.
    """
    sort_order = [F.asc_nulls_last(column) for column in ("conv_id", "turn", "role")]
    numbered = with_row_numbers(
        turns.select("conv_id", "turn", "role", "text"),
        sort_order,
        then=[F.asc_nulls_last("text")],
    )
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "position AS message_id",
        "position - 1 AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(
    messages: DataFrame, paths_per_tree: int = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each tree's top paths as `tree_id`, `leaf_id`, `rank`, `score` and `turns` (`role`, `text`), root first.

    `messages` must have `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by mean
    score, then by length (longest first), then by leaf id. Null and NaN scores become 0; null roles and texts become
    empty strings. Paths longer than `turns_per_part` are split into `n_parts` rows, ordered by the zero-based `part`.

    A message with a null or missing parent is a root. Rows with the same id are deduplicated, keeping the highest
    score. Messages with null ids or a cycle among their ancestors are excluded. Texts can be any length, and no other
    columns are read. Empty input returns no rows.
    """
    valid_messages = messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
    dedup_order_sql = f"{SCORE_SQL} AS total, parent_id AS above"
    nodes = summarise(valid_messages, *NODE_KEYS, it=f"max(struct({dedup_order_sql}))")
    path_totals, ancestor_tables = _accumulate_path_totals(
        nodes.selectExpr(*NODE_KEYS, "it.*", "1L AS length")
    )

    leaves = path_totals.join(
        ancestor_tables[0].selectExpr("tree_id", "above AS message_id").distinct(),
        NODE_KEYS,
        "left_anti",
    )
    scored_leaves = leaves.selectExpr(
        *NODE_KEYS,
        "message_id AS leaf_id",
        "total / length AS score",
        "length - 1 AS position",
    )
    top_leaves = top_n_per_group(
        scored_leaves, paths_per_tree, "tree_id", "score DESC, position DESC, leaf_id"
    )
    path_nodes, _ = stage(
        _expand_paths(
            top_leaves.selectExpr("*", f"position div {turns_per_part} + 1 AS n_parts"),
            ancestor_tables,
        )
    )

    content_sql = "coalesce(role, '') AS role, coalesce(text, '') AS text"
    texts = summarise(
        valid_messages, *NODE_KEYS, it=f"max(struct({dedup_order_sql}, {content_sql}))"
    ).select(*NODE_KEYS, "it.role", "it.text")
    path_messages = path_nodes.join(texts, NODE_KEYS).selectExpr(
        "*", f"position div {turns_per_part} AS part"
    )
    sorted_turns_sql = "sort_array(collect_list(struct(position, role, text)))"
    return summarise(
        path_messages,
        *PART_COLUMNS,
        turns=f"transform({sorted_turns_sql}, it -> struct(it.role, it.text))",
    )


def _accumulate_path_totals(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the path `length` and `total` score of every message reachable from a root.

    Also return lookup tables mapping each message to its ancestor (`above`) at distance 1, 2, 4 and so on.
    """
    resolved_dfs = []
    ancestor_tables = []
    prev_unresolved_count = None
    while True:
        nodes, metrics = stage_with_metrics(nodes, climbing="count(above)")
        unresolved = nodes.filter("above IS NOT NULL")
        resolved_dfs.append(nodes.filter("above IS NULL"))
        # Each join resolves at least one message reachable from a root, so no progress means the rest lead to cycles.
        if ancestor_tables and metrics["climbing"] in (0, prev_unresolved_count):
            return union_all(resolved_dfs), ancestor_tables
        ancestor_tables.append(unresolved.select(*NODE_KEYS, "above"))
        prev_unresolved_count = metrics["climbing"]
        ancestors = union_all([*resolved_dfs, unresolved]).selectExpr(
            "tree_id",
            "message_id AS above",
            "above AS next",
            "length AS more_length",
            "total AS more_total",
        )
        # Only deep trees remain after a few joins, so prefilter to avoid reshuffling the other trees' messages.
        filtered_ancestors = prefilter_by_keys(
            ancestors, unresolved.select("tree_id", "above")
        )
        nodes = lookup_join(
            unresolved, filtered_ancestors, ["tree_id", "above"], row_id="message_id"
        ).selectExpr(
            *(*NODE_KEYS, "next AS above"),
            *(
                "length + coalesce(more_length, 0) AS length",
                "total + coalesce(more_total, 0) AS total",
            ),
        )


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into all messages on its path, with a zero-based `position`. Each join halves the gaps."""
    path_nodes = leaves
    for power, ancestors in reversed(list(enumerate(ancestor_tables))):
        pair_sql = f"array(struct(message_id, position), struct(above AS message_id, position - {2**power} AS position))"
        path_nodes = (
            path_nodes.join(ancestors, NODE_KEYS, "left")
            .selectExpr(*PATH_COLUMNS, "n_parts", f"inline({pair_sql})")
            .filter("position >= 0")
        )
    return path_nodes
