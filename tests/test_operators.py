"""Compare distributed operators with reference implementations on synthetic data with skew, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, permutations
from math import prod
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_tuples, settings
from tillstar.functions.literals import literal
from tillstar.operators import joins, similarity
from tillstar.operators.as_of import as_of_join
from tillstar.operators.components import connected_components
from tillstar.operators.grouping import with_global_aggregates
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.joins import (
    BROADCAST_CONF_KEY,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from tillstar.operators.quantiles import compute_box_stats, value_counts
from tillstar.operators.ranking import NtileSpec, with_row_numbers, with_ntiles
from tillstar.sources.frames import create_small_df
from tillstar.sources.scratch import checkpoint

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_string_literal_round_trips_special_characters(spark):
    texts = ["it's", "back\\slash\\", "${spark.app.name}", "%_\n\t😀", "", '"']
    assert collect_tuples(
        spark.range(1).selectExpr(*[literal(text, "string") for text in texts])
    ) == [tuple(texts)]


def test_global_aggregates_are_exact_without_double_counting(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "CAST(id AS decimal(18,2)) + 999999999999.01 AS amount"
    )
    aggregates_df = (
        with_global_aggregates(df, total="sum(amount)", size="count(*)")
        .select("total", "size")
        .distinct()
    )
    assert collect_tuples(aggregates_df) == [
        (Decimal("999999999999.01") * 1000 + 499500, 1000)
    ]


def test_row_numbers_and_running_sums_match_window_functions(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id % 9 = 0, 'few', 'many') AS kind", "hash(id) % 5 AS value"
    )
    window = "PARTITION BY kind ORDER BY value DESC, id"
    expected_df = df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window}))",
        "count(*) OVER (PARTITION BY kind)",
        f"sum(value) OVER ({window})",
        "sum(value) OVER (PARTITION BY kind)",
    )
    assert_same_rows(
        with_row_numbers(df, [F.desc("value"), "id"], "kind", "value").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("size", [0, 1, 4, 5, 6, 503])
def test_with_ntiles_matches_builtin_ntile(spark, size):
    df = spark.range(-3, size - 3).selectExpr(
        "id", "if(id % 3 = 0, NULL, hash(id) % 4) AS value"
    )
    ntile_specs = {
        "everyone": NtileSpec("value"),
        "even": NtileSpec("-value", among="id % 2 = 0"),
    }
    expected_df = df.selectExpr(
        "*",
        "ntile(5) OVER (ORDER BY value NULLS LAST, id)",
        "if(id % 2 = 0, ntile(5) OVER (PARTITION BY id % 2 ORDER BY -value NULLS LAST, id), NULL)",
    )
    assert_same_rows(
        with_ntiles(df, "id", ntile_specs, 5).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 250])
def test_quartiles_match_numpy_interpolation(spark, size):
    values = random.Random(size).choices([*range(-50, 50), *[7] * 50], k=size)
    df = create_small_df(spark, [(None,), *[(value,) for value in values]], "units int")
    stats = compute_box_stats(value_counts(df, ["units"]), ["units"])["units"]
    actual = spark.range(1).selectExpr(stats.q1, stats.median, stats.q3).first()
    assert list(map(float, actual)) == list(np.quantile(values, [0.25, 0.5, 0.75]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, how):
    df = spark.range(5000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = lookup_join(df, spark.range(90_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_fits_broadcast_respects_threshold(spark):
    with settings(spark, {BROADCAST_CONF_KEY: "100000"}):
        assert fits_broadcast(spark.range(1000))
        assert not fits_broadcast(
            spark.range(1000).selectExpr("repeat('x', 200) AS text")
        )


def test_fits_broadcast_caches_uncompressed_size_until_files_change(spark, output):
    def append_and_check() -> bool:
        spark.range(300, numPartitions=1).selectExpr(
            "repeat('x', 10000) AS text"
        ).write.mode("append").parquet(output)
        return fits_broadcast(spark.read.parquet(output))

    with settings(spark, {BROADCAST_CONF_KEY: "5000000"}):
        assert append_and_check()
        assert not append_and_check()
        reloaded_df = spark.read.parquet(output)
        with patch.object(
            joins, "_measured_bytes", side_effect=AssertionError("measured again")
        ):
            assert not fits_broadcast(reloaded_df)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [f"n{i}" for i in random.Random(2).sample(range(3000), 3000)]
    star = [("hub", f"spoke{i}") for i in range(100)]
    edges_df = create_small_df(
        spark,
        [*zip(chain, chain[1:]), *star, *star, ("alone", "alone")],
        "a string, b string",
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {node for edge in star for node in edge},
        set(chain),
    ]


def test_as_of_join_matches_latest_event_at_or_before_timestamp(spark):
    rng = random.Random(3)

    def generate_events(count):
        timestamps = [
            datetime(2023, 1, 1) + timedelta(hours=7 * rng.randrange(40))
            for _ in range(count)
        ]
        return [
            (rng.choice([1, 1, 1, 2, 3]), timestamp, seq)
            for seq, timestamp in enumerate(timestamps)
        ]

    rows = generate_events(60)
    events = generate_events(80)
    schema = "key int, at timestamp_ntz, seq int"
    joined_df = as_of_join(
        create_small_df(spark, rows, schema),
        create_small_df(spark, events, schema),
        ["key"],
        "at",
        "seq",
    )
    expected = {
        seq: max(
            [event for event in events if event[0] == key and event[1] <= timestamp],
            default=[None],
        )[-1]
        for key, timestamp, seq in rows
    }
    assert dict(collect_tuples(joined_df.select("seq", "match.seq"))) == expected


def generate_baskets(seed, sizes):
    rng = random.Random(seed)
    items = [f"item{i}" for i in range(60)]
    baskets = {
        f"basket{i}": set(rng.sample(items, size)) for i, size in enumerate(sizes)
    }
    for name in list(baskets)[::3]:
        baskets[name].add("best seller")
    return baskets


def make_basket_lines_df(spark, baskets):
    rows = [
        (basket, item) for basket, items in baskets.items() for item in sorted(items)
    ]
    return create_small_df(spark, rows + rows[::5], "basket string, item string")


@pytest.mark.parametrize(
    ("sizes", "word_bits"),
    [
        pytest.param([3] * 80, 64, id="small baskets"),
        pytest.param([60] + [3] * 40, 64, id="one giant"),
        pytest.param([60, 60, 50, 40, 20, 20] + [2] * 30, 64, id="several giants"),
        pytest.param([60, 50, 40, 30] + [4] * 30, 2, id="more giants than bits"),
        pytest.param([20] * 150 + [5] * 100, 64, id="very many giants"),
    ],
)
def test_most_similar_items_match_brute_force_jaccard(
    spark, monkeypatch, sizes, word_bits
):
    monkeypatch.setattr(similarity, "ORDINARY_LINES", 8)
    monkeypatch.setattr(similarity, "GROUP_VOLUME", 20)
    monkeypatch.setattr(similarity, "WORD_BITS", word_bits)
    baskets = generate_baskets(4, sizes)
    item_baskets = defaultdict(set)
    matches = defaultdict(list)
    for basket, items in baskets.items():
        for item in items:
            item_baskets[item].add(basket)
    for item, other in permutations(item_baskets, 2):
        if (shared_count := len(item_baskets[item] & item_baskets[other])) >= 2:
            matches[item].append(
                (
                    -shared_count / len(item_baskets[item] | item_baskets[other]),
                    other,
                    shared_count,
                )
            )
    expected = [
        (item, other, shared_count, -neg_score, rank)
        for item in matches
        for rank, (neg_score, other, shared_count) in enumerate(
            sorted(matches[item])[:3], start=1
        )
    ]
    assert_same_rows(
        similarity.find_most_similar(make_basket_lines_df(spark, baskets), 3).collect(),
        expected,
    )


@pytest.mark.parametrize("baskets", [63, 200])
def test_checkpoint_rows_per_item_are_bounded_for_large_baskets(
    spark, monkeypatch, baskets
):
    checkpointed_dfs = []

    def record_checkpoint(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(similarity, "checkpoint", record_checkpoint)
    lines_df = spark.range(baskets * 3000).selectExpr(
        "string(id div 3000) AS basket", "string(id % 3000) AS item"
    )
    assert (
        similarity.find_most_similar(lines_df, 5).filter(f"shared = {baskets}").count()
        == 15_000
    )
    assert max(df.count() for df in checkpointed_dfs) <= 10 * 3000


def test_frequent_itemsets_are_exact_at_min_support(spark):
    baskets = generate_baskets(5, [60] + [14] * 99)
    counts = Counter(
        itemset
        for items in baskets.values()
        for size in (1, 2, 3)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (
            *[*itemset, None][:3],
            count,
            count / 100,
            count / 100 / prod(counts[item,] / 100 for item in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 7
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(
        find_frequent_itemsets(make_basket_lines_df(spark, baskets), 0.07).collect(),
        expected,
    )


def test_salted_join_matches_int_and_bigint_keys(spark):
    df = spark.range(10_000).selectExpr("int(id % 3) AS key", "id")
    assert (
        salted_join(
            df, spark.range(2).selectExpr("id AS key"), ["key"], "inner"
        ).count()
        == 6667
    )
