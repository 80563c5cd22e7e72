import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_prose,
)
from tests.support import physical_plan
from tillstar.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from tillstar.llm.edit_matching import ItemMatcher, substring_edit_distance
from tillstar.sources.frames import create_small_df


def reference_edit_distance(pattern: str, text: str) -> int:
    """Compute the minimum edit distance from `pattern` to any substring of `text` by dynamic programming."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != pattern_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    """Corrupt a synthetic text with random character deletions, substitutions and insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet), rng.choice(alphabet) + text[pos]])
            + text[pos + 1 :]
        )
    return text


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=80))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("letters", "error_percent"),
    [("abcš", 10), ("ab", 20), ("abcdefgh", 2), ("abc", 0)],
)
def test_finds_all_matches_within_max_edit_distance(letters, error_percent):
    rng = random.Random(10)

    def random_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    items = [random_text(20, 110) for _ in range(5)]
    edit_limits = [len(item) * error_percent // 100 for item in items]
    texts = [
        random_text(0, 9)
        + apply_random_edits(rng, item, edit_limit + extra_edits, letters)
        + random_text(0, 9)
        for item, edit_limit in zip(items, edit_limits)
        for extra_edits in (-1, 0, 0, 1, 2, 3)
    ]
    texts += [items[0][:10], items[0][10:]]
    distances = [
        [reference_edit_distance(item, text) for item in items] for text in texts
    ]
    expected = [
        {i: distance for i, distance in enumerate(row) if distance <= edit_limits[i]}
        for row in distances
    ]
    assert ItemMatcher(items, error_percent, 20).find(pa.array(texts)) == expected


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(block_chars=1500)])
def test_drops_only_contaminated_documents(spark, rule):
    rng = random.Random(11)
    items = [random_prose(rng, 3) for _ in range(20)]
    contaminated = {
        100: items[0],
        101: f"{random_prose(rng)} {'!! '.join(items[1].upper().split())} {random_prose(rng)}",
        102: f"{random_prose(rng, 20_000)}\n{apply_random_edits(rng, items[2], 5, 'xyz')}",
        103: f"{items[4]} {items[3]}",
    }
    clean = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        10: random_prose(rng),
        11: items[5][:60],
        None: random_prose(rng),
    }
    docs = make_documents_df(
        spark,
        [*contaminated.items(), *clean.items(), (100, items[0])],
        "matches",
        "item_id",
    )
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(items), (0, items[0]), (30, None), (31, "one"), (32, "?!")]
    )
    result = find_contamination(docs, benchmark_df, rule).collect()
    actual = {
        row.doc_id: [match.item_id for match in row.matches]
        for row in result
        if row.contaminated
    }
    assert actual == {100: [0], 101: [1], 102: [2], 103: [3, 4]} and len(result) == len(
        contaminated
    ) + len(clean)
    filtered_df = drop_contaminated(docs, benchmark_df, rule)
    assert filtered_df.columns == docs.columns and set(
        collect_by_doc_id(filtered_df)
    ) == set(clean)
    assert "Exchange" not in physical_plan(filtered_df)


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "x" * 30)])
        ).collect()
        == []
    )
    assert tuple(
        find_contamination(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ).first()
    ) == (1, False, [])
