import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.support import physical_plan
from tillstar.llm.url_filter import Shard, build_url_index, classify_urls
from tillstar.sources.frames import create_small_df


def make_url_index(spark, rules, **options):
    return build_url_index(
        create_small_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def collect_url_verdicts(spark, urls, index, **options):
    pages_df = create_small_df(
        spark, enumerate(urls), "page_id bigint, url string"
    ).selectExpr("*", "1 AS rule", "2 AS host")
    result_df = classify_urls(pages_df, index, **options).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert "Exchange" not in physical_plan(result_df)
    return [tuple(row)[1:] for row in sorted(result_df.collect())]


def test_sharded_index_matches_brute_force(spark):
    rng = random.Random(2)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "ü"], k=rng.randint(1, 4)))

    def random_path():
        return rng.choice(
            ["", "/"] + ["/" + "".join(rng.choices("xy/é", k=rng.randint(1, 4)))] * 20
        )

    rules = {
        (random_host(), random_path()): rng.choice(["allow", "block"])
        for _ in range(200)
    }
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(2000)
    ]
    expected = []
    for url in urls:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    index = make_url_index(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], shard_rules=40
    )
    assert len(index.files) > 3
    assert collect_url_verdicts(spark, urls, index) == expected


def test_hash_collisions_are_resolved_by_rule_text(tmp_path):
    original = Shard(
        np.array([-5, 7, 7, 7]),
        pa.array(["w/", "x/", "ÿ/", "z/"]),
        np.array([True, False, True, False]),
    )
    (tmp_path / "shard").write_bytes(original.to_bytes())
    shard = Shard.open(str(tmp_path / "shard"))
    lookup_keys = pa.array(["z/", "ÿ/", "other/", "w/", "w/"])
    assert shard.find(np.array([7, 7, 7, -5, 8]), lookup_keys).tolist() == [
        3,
        2,
        -1,
        0,
        -1,
    ]
    assert (
        not shard.digests.flags.owndata
        and shard.blocks.tolist() == original.blocks.tolist()
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Bad.org", None, "block"),
        ("both.org", "/", "allow"),
        ("both.org", "/", "block"),
    ]
    rules += [
        ("ok.org", "/", "allow"),
        (None, "/", "block"),
        ("", "", "block"),
        ("x.org", "/", None),
    ]
    index = make_url_index(spark, rules)
    long_host = "a." * 50_000 + "bad.org"
    cases = {
        None: ("", "", None, "allow"),
        "bad.org/page": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "HTTP://WWW.BAD.ORG?x=/": ("www.bad.org", "", "bad.org", "block"),
        "http://notbad.org/Ä": ("notbad.org", "/Ä", None, "allow"),
        "http://both.org/a://bad.org": (
            "both.org",
            "/a://bad.org",
            "both.org/",
            "block",
        ),
        "http://both.org": ("both.org", "", None, "allow"),
        f"http://{long_host}/\n": (long_host, "/\n", "bad.org", "block"),
    }
    assert collect_url_verdicts(spark, [*cases, *cases], index) == [*cases.values()] * 2
    allowlist_results = collect_url_verdicts(
        spark, ["a://ok.org/", "a://x.org/"], index, default="block"
    )
    assert [verdict for *_, verdict in allowlist_results] == ["allow", "block"]
    assert collect_url_verdicts(spark, [], index) == []


def test_empty_index_uses_default_verdict_and_oversized_index_raises(spark):
    assert collect_url_verdicts(
        spark, ["http://a.org/"], make_url_index(spark, [])
    ) == [("a.org", "/", None, "allow")]
    with pytest.raises(ValueError, match="every executor"):
        make_url_index(spark, [("a.org", "/", "block")], max_bytes=10)
