"""Near-duplicate detection using MinHash signatures, a multi-index Hamming join and exact Jaccard verification."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hamming_index import MultiIndex, find_candidate_groups
from tillstar.llm.minhash import SKETCH_DDL, sketch
from tillstar.llm.set_links import SimilarityRule, find_verified_edges
from tillstar.llm.texts import map_texts
from tillstar.operators.components import connected_components
from tillstar.operators.grouping import last_row_per_key, summarise
from tillstar.operators.joins import lookup_join, salted_join
from tillstar.sources.scratch import stage, stage_with_metrics

MAX_MISS_PROBABILITY = 1e-4

# Tie-breaker for duplicate ids: the row with the highest value represents the document.
ROW_ORDER = "xxhash64(text)"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
    block_documents: int = 500,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `kept` and `n_rows` per document.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least `threshold`.
    `component_id` is the minimum id in the connected component, and that document is marked `kept`. There are no false
    positive edges. An edge is missed only if the signature distance exceeds the search radius of `index`; a ValueError
    is raised if the probability of this at the threshold exceeds 1 in 10,000. Identical shingle sets are deduplicated
    first, so exact duplicates add no comparisons.

    Null texts and texts with no words have no shingles or edges. Rows with the same integer id are treated as one
    document and counted in `n_rows`; rows with a null id are excluded. Texts are never truncated, and no other columns
    are read. Empty input returns no rows.
    """
    if index.miss_probability(threshold) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"{index} would miss pairs of similarity {threshold}; use shorter chunks or more errors"
        )
    valid_docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS id", "text"
    )
    sketches, _ = stage(_compute_sketches(valid_docs, shingle_words, index.symbols))
    non_empty_sketches = sketches.filter("n_shingles > 0")
    distinct_sketches, _ = stage(
        summarise(
            non_empty_sketches, "fingerprint", "n_shingles", "signature", id="min(id)"
        )
    )

    candidates, _ = stage(find_candidate_groups(distinct_sketches, index))
    candidate_docs = lookup_join(
        valid_docs, candidates.select("id").distinct(), ["id"], "left_semi"
    )
    texts, _ = stage(
        last_row_per_key(candidate_docs, ["id"], ROW_ORDER, ["text"]).join(
            distinct_sketches.drop("fingerprint"), "id"
        )
    )
    rule = SimilarityRule(
        shingle_words, Fraction(threshold).limit_denominator(10_000), index.max_distance
    )
    components = _min_component_ids(
        find_verified_edges(candidates, texts, rule, block_documents)
    )

    component_lookup = distinct_sketches.join(components, "id", "left").selectExpr(
        "fingerprint", "coalesce(lowest, id) AS lowest"
    )
    return salted_join(
        sketches, component_lookup, ["fingerprint"], row_id="id"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(lowest, id) AS component_id",
        "coalesce(lowest, id) = id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all columns, per group from `find_near_duplicate_groups`. Rows with a null id are all kept."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    duplicates, metrics = stage_with_metrics(
        groups.filter("NOT kept OR n_rows > 1"), repeated="count_if(kept)"
    )
    deduplicated = lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti", row_id="text"
    )
    if metrics["repeated"]:
        duplicate_id_rows = lookup_join(
            docs,
            duplicates.filter("kept").select("doc_id"),
            ["doc_id"],
            "left_semi",
            row_id="text",
        )
        representatives = duplicate_id_rows.groupBy("doc_id").agg(
            F.max_by(F.struct("*"), F.expr(ROW_ORDER)).alias("row")
        )
        deduplicated = deduplicated.unionByName(representatives.select("row.*"))
    return deduplicated.select([f"`{column}`" for column in docs.columns])


def _compute_sketches(docs: DataFrame, shingle_words: int, symbols: int) -> DataFrame:
    sketch_col = map_texts(
        "text", partial(sketch, width=shingle_words, symbols=symbols), SKETCH_DDL
    )
    ranked = docs.select(
        "id", F.expr(ROW_ORDER).alias("rank"), sketch_col.alias("sketch")
    )
    return summarise(
        ranked, "id", sketch="max_by(sketch, rank)", n_rows="count(*)"
    ).select("id", "sketch.*", "n_rows")


def _min_component_ids(edges: DataFrame) -> DataFrame:
    """Map each node `id` in `edges` to the minimum id in its connected component (`lowest`)."""
    components = connected_components(edges)
    nodes_with_min_id = lookup_join(
        components,
        summarise(components, "component", lowest="min(node)"),
        ["component"],
        row_id="node",
    )
    return nodes_with_min_id.selectExpr("node AS id", "lowest")
