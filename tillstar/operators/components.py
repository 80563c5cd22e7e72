"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step, every node merges into the neighbour with the lowest hash. This removes a constant fraction of
the nodes regardless of topology, so even a chain of n nodes takes only O(log n) steps, each on a smaller graph.
The first two steps order by node ID instead, which immediately contracts stars centred on the lowest ID. No step
collects a node's neighbours or a component's members in one place.
"""

from pyspark.sql import DataFrame

from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import stage

STEPS_ORDERED_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` of the edges (`a`, `b`) and its `component`, labelled with one member's ID."""
    mappings = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        mapping, _ = stage(_min_neighbours(edges, step=len(mappings)))
        mappings.append(mapping)
        edges, edge_count = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping, edges), "b", mapping, edges
            )
        )
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")
    components = mappings.pop()
    for prev_mapping in reversed(mappings):
        components, _ = stage(
            _relabel_nodes(prev_mapping, "component", components, prev_mapping)
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, and return the staged result with its row count."""
    return stage(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node: str) -> str:
        return f"struct({0 if step < STEPS_ORDERED_BY_ID else f'xxhash64({step}, {node})'} AS hash, {node} AS node)"

    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({sort_key('a')}, {sort_key('b')}) AS lowest",
    )
    return summarise(endpoints, "node", component="min(lowest).node")


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its component from `mapping`. Unmapped nodes are unchanged."""
    joined = lookup_join(
        df,
        mapping.selectExpr(f"node AS {column}", "component AS merged"),
        [column],
        keys_like=keys_like,
    )
    other_cols = [name for name in df.columns if name != column]
    return joined.selectExpr(*other_cols, f"coalesce(merged, {column}) AS {column}")
