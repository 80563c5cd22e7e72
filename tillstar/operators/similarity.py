"""Top-N similar items for each item, by exact Jaccard similarity of the baskets that contain them.

Every basket and candidate is accounted for, without exploding baskets into one row per item pair:

* Small baskets are shuffled as short arrays, and each pair is counted under its less frequent item. An item's arrays
  are merged in salted groups of bounded size. Items that co-occur only once, as nearly all do, are dropped before the explode.
* Large baskets, however many, are encoded as bitmaps. Items in the same large baskets form an equivalence class, and
  only classes are compared. A class's least frequent items are the most similar to any other item, so only those few
  become candidates, and only for items whose small-basket matches they could still outrank.
"""

from pyspark.sql import DataFrame

from tillstar.operators.grouping import summarise, top_n_per_group, union_all
from tillstar.operators.joins import lookup_join, repartition_across_cores
from tillstar.sources.scratch import checkpoint, checkpoint_with_metrics

# Minimum number of shared baskets for items to count as similar. A single co-occurrence is treated as noise.
MIN_SHARED_BASKETS = 2

# A basket with more lines than this is large.
ORDINARY_LINES = 1000

# If an item's baskets hold more items than this in total, its arrays are merged in several salted groups.
GROUP_VOLUME = 200_000

# Number of large baskets encoded in each bitmap word (one word per row).
WORD_BITS = 64


def find_most_similar(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` best matches per `item` as `other`, `shared`, `similarity` and `rank`.

    Ties are broken by ascending name. `lines` has the non-null string columns `basket` and `item`, and may
    contain duplicates.
    """
    large_sizes = (
        summarise(lines, "basket", lines="count(*)")
        .filter(f"lines > {ORDINARY_LINES}")
        .hint("rebalance")
    )
    bit_positions = large_sizes.selectExpr(
        "basket", "monotonically_increasing_id() AS bit"
    )
    large_baskets, large_metrics = checkpoint_with_metrics(
        bit_positions, baskets="count(*)"
    )
    tagged_lines = lookup_join(lines, large_baskets, ["basket"])
    bitmap_expr = f"bit_or(shiftleft(1L, int(bit % {WORD_BITS})))"
    words = checkpoint(
        summarise(
            tagged_lines.filter("bit IS NOT NULL"),
            "item",
            f"bit div {WORD_BITS} AS word",
            bits=bitmap_expr,
        )
    )

    item_ids = checkpoint(_assign_item_ids(lines, words))
    small_basket_lines = lookup_join(
        tagged_lines.filter("bit IS NULL"),
        item_ids.select("item", "id"),
        ["item"],
        "inner",
        keys_like=lines,
    )
    baskets = checkpoint(summarise(small_basket_lines, "basket", ids="collect_set(id)"))
    basket_items = baskets.selectExpr("size(ids) AS size", "explode(ids) AS id")
    item_stats = item_ids.join(
        summarise(basket_items, "id", in_ordinary="count(*)", volume="sum(size)"),
        "id",
        "left",
    ).fillna(0)
    items = checkpoint(
        item_stats.selectExpr("*", "in_ordinary + in_large AS baskets").filter(
            f"baskets >= {MIN_SHARED_BASKETS}"
        )
    )

    cooccurrences = _count_small_basket_cooccurrences(baskets, items)
    if not large_metrics["baskets"]:
        return _select_top_matches(
            _symmetrize_pairs(cooccurrences.withColumnRenamed("met", "shared")), top_n
        )
    class_bitmaps = checkpoint(
        words.join(items, "item").select("class", "word", "bits").distinct()
    )
    matches = checkpoint(
        _select_top_matches(
            _symmetrize_pairs(_add_large_basket_counts(cooccurrences, class_bitmaps)),
            top_n,
        )
    )
    candidates = _find_large_basket_candidates(
        items.filter(f"in_large >= {MIN_SHARED_BASKETS}"), class_bitmaps, matches, top_n
    )
    all_matches = union_all([matches, candidates])
    return _select_top_matches(
        summarise(
            all_matches,
            "item",
            "other",
            shared="max(shared)",
            similarity="max(similarity)",
        ),
        top_n,
    )


def _assign_item_ids(lines: DataFrame, words: DataFrame) -> DataFrame:
    """Return each `item` with its equivalence `class`, its large-basket count `in_large`, and an `id`.

    Ids increase with item frequency, and are odd for items in large baskets. A class is identified by a 128-bit hash.
    """
    fingerprint = "struct(bit_xor(xxhash64(word, bits)) AS high, bit_xor(xxhash64(bits, word, 1)) AS low)"
    classes = summarise(
        words, "item", **{"class": fingerprint}, in_large="sum(bit_count(bits))"
    )
    items = summarise(lines, "item", lines="count(*)").join(classes, "item", "left")
    id_expr = "shiftleft(bigint(log2(lines)), 57) + 2 * monotonically_increasing_id() + int(class IS NOT NULL)"
    return items.selectExpr(
        "item", "class", "coalesce(in_large, 0) AS in_large", f"{id_expr} AS id"
    )


def _count_small_basket_cooccurrences(
    baskets: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the small baskets shared by each pair (`of_a`, `of_b`) as `met`, omitting pairs certain to share only one basket."""
    neighbor_lists = baskets.selectExpr("*", "explode(ids) AS a").selectExpr(
        "a", "xxhash64(basket) AS lot", "filter(ids, b -> b > a) AS partners"
    )
    salt_counts = items.selectExpr(
        "id AS a", f"volume div {GROUP_VOLUME} + 1 AS groups"
    )
    merged_lists = summarise(
        lookup_join(
            neighbor_lists,
            salt_counts,
            ["a"],
            "inner",
            row_id="lot",
            keys_like=baskets.selectExpr("explode(ids) AS a"),
        ),
        "a",
        "pmod(lot, groups) AS group",
        "groups = 1 AS complete",
        partners="sort_array(flatten(collect_list(partners)))",
    )
    may_recur = "NOT complete OR a & b & 1 = 1 OR b = get(partners, i - 1) OR b = get(partners, i + 1)"
    candidate_pairs = merged_lists.selectExpr(
        "a", f"explode(filter(partners, (b, i) -> {may_recur})) AS b"
    )
    pair_counts = summarise(candidate_pairs, "a", "b", met="count(*)")
    enriched_pairs = pairs = checkpoint(
        pair_counts.filter(f"met >= {MIN_SHARED_BASKETS} OR a & b & 1 = 1")
    )
    for side in "ab":
        item_details = items.selectExpr(
            f"id AS {side}",
            f"struct(item, baskets) AS of_{side}",
            f"class AS class_{side}",
        )
        enriched_pairs = lookup_join(
            enriched_pairs,
            item_details,
            [side],
            "inner",
            row_id="a, b",
            keys_like=pairs,
        )
    return enriched_pairs


def _add_large_basket_counts(
    cooccurrences: DataFrame, class_bitmaps: DataFrame
) -> DataFrame:
    """Add each pair's large-basket count to its small-basket count, returning the total as `shared`."""
    bitmaps_a, bitmaps_b = (
        class_bitmaps.selectExpr(
            f"class AS class_{side}", "word", f"bits AS bits_{side}"
        )
        for side in "ab"
    )
    pair_bitmaps = lookup_join(
        lookup_join(cooccurrences, bitmaps_a, ["class_a"], row_id="a, b"),
        bitmaps_b,
        ["class_b", "word"],
        row_id="a, b",
    )
    return summarise(
        pair_bitmaps,
        "of_a",
        "of_b",
        shared="max(met) + coalesce(sum(bit_count(bits_a & bits_b)), 0)",
    )


def _find_large_basket_candidates(
    items: DataFrame, class_bitmaps: DataFrame, matches: DataFrame, top_n: int
) -> DataFrame:
    """Return candidate pairs scored on large baskets alone, covering every top match that shares no small basket."""
    thresholds = matches.filter(f"rank = {top_n}").selectExpr(
        "item", "similarity AS floor"
    )
    query_items = checkpoint(
        items.join(thresholds, "item", "left")
        .fillna(0, "floor")
        .filter("in_large / baskets >= floor")
    )
    rarest_items = checkpoint(
        top_n_per_group(items, top_n + 1, "class", "baskets, item")
    )

    query_classes = summarise(
        query_items, "class", "in_large", floor="min(floor)"
    ).join(class_bitmaps, "class")
    candidate_classes = summarise(rarest_items, "class", fewest="min(baskets)").join(
        class_bitmaps, "class"
    )
    candidate_bitmaps = checkpoint(
        candidate_classes.selectExpr(
            "class AS other_class", "word", "bits AS other_bits", "fewest"
        )
    )
    class_pairs = lookup_join(
        repartition_across_cores(query_classes, "class"),
        candidate_bitmaps,
        ["word"],
        "inner",
        row_id="class",
    )
    viable_pairs = class_pairs.filter(
        "bits & other_bits <> 0 AND in_large / fewest >= floor"
    )
    overlaps = summarise(
        viable_pairs, "class", "other_class", shared="sum(bit_count(bits & other_bits))"
    )

    candidate_items = rarest_items.selectExpr(
        "class AS other_class", "item AS other", "baskets AS other_baskets"
    )
    candidates = lookup_join(
        overlaps.filter(f"shared >= {MIN_SHARED_BASKETS}"),
        candidate_items,
        ["other_class"],
        "inner",
        row_id="class",
    )
    # Among candidates with the same overlap with a class, again only the least frequent can be top matches.
    top_candidates = checkpoint(
        top_n_per_group(candidates, top_n + 1, "class, shared", "other_baskets, other")
    )
    item_pairs = lookup_join(
        query_items, top_candidates.drop("rank"), ["class"], "inner", row_id="id"
    ).filter("item <> other")
    return _select_top_matches(
        item_pairs.selectExpr(
            "item", "other", "shared", _jaccard_expr("baskets", "other_baskets")
        ),
        top_n,
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = "array(struct(of_a.item AS item, of_b.item AS other), struct(of_b.item AS item, of_a.item AS other))"
    similar_pairs = pairs.filter(f"shared >= {MIN_SHARED_BASKETS}")
    return similar_pairs.selectExpr(
        f"inline({both_directions})",
        "shared",
        _jaccard_expr("of_a.baskets", "of_b.baskets"),
    )


def _jaccard_expr(left_count_col: str, right_count_col: str) -> str:
    return f"shared / ({left_count_col} + {right_count_col} - shared) AS similarity"


def _select_top_matches(matches: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(matches, top_n, "item", "similarity DESC, other")
