import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_prose, words
from tillstar.llm.hamming_index import MultiIndex, find_candidate_groups
from tillstar.llm.minhash import SYMBOL, sketch
from tillstar.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tillstar.sources.frames import create_small_df


def brute_force_duplicate_groups(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and labels[a] != labels[b]
            and 5 * overlap >= 4 * (len(left) + len(right) - overlap)
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id, 1)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = words(rng, 1)[0]
    return edited


def near_duplicate_edge_cases() -> list[str | None]:
    """Generate near-threshold pairs, a transitive chain, near-duplicate and shared-prefix clusters, and edge cases."""
    rng = random.Random(7)
    texts = []
    for _ in range(60):
        original = words(rng, rng.randint(8, 120))
        texts += [
            original,
            apply_random_edits(rng, original, rng.randint(1, 3)),
            original[: len(original) * 4 // 5 + 1],
        ]
    chain = words(rng, 400)
    base = words(rng, 150)
    shared_prefix = words(rng, 80)
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts += [apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(150)]
    texts += [shared_prefix + words(rng, rng.randint(5, 60)) for _ in range(80)]
    all_texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "A\tB\n c",
        "a b c d",
    ]
    rng.shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize("block_documents", [500, 6])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, like_a_cluster, block_documents
):
    texts = near_duplicate_edge_cases()
    docs = make_documents_df(spark, enumerate(texts), "id", "signature", "kept")
    groups_df = find_near_duplicate_groups(
        docs, shingle_words=4, block_documents=block_documents
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts, 4
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=4, chunk_symbols=6, chunk_errors=2)]
)
def test_signatures_within_max_hamming_distance_share_candidate_group(spark, index):
    rng = np.random.default_rng(8)
    rows = []
    for pair in range(200):
        # Spread the errors so that exactly one chunk is within its error limit for even pairs, and none for odd pairs.
        original = rng.integers(0, 2**16, (index.chunks, index.chunk_symbols)).astype(
            SYMBOL
        )
        errors = np.full(index.chunks, index.chunk_errors + 1)
        errors[rng.integers(index.chunks)] -= pair % 2 == 0
        perturbed = original + rng.permuted(
            np.arange(index.chunk_symbols) < errors[:, None], axis=1
        ).astype(SYMBOL)
        assert (perturbed != original).sum() == index.max_distance + pair % 2
        rows += [(2 * pair, original.tobytes()), (2 * pair + 1, perturbed.tobytes())]
    groups = defaultdict(set)
    for group_id, member_id in find_candidate_groups(
        create_small_df(spark, rows, "id bigint, signature binary"), index
    ).collect():
        groups[group_id].add(member_id)
    assert groups == {2 * pair: {2 * pair, 2 * pair + 1} for pair in range(0, 200, 2)}


def test_signature_distances_are_binomial_at_threshold():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = (
        sketch(pa.array(texts), width=1, symbols=100).field("signature").to_pylist()
    )
    pairs = np.frombuffer(b"".join(signatures), SYMBOL).reshape(-1, 2, 100)
    distances = (pairs[:, 0] != pairs[:, 1]).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx((20, 4), abs=0.3)
    assert (
        distances.max() <= MultiIndex().max_distance
        and MultiIndex().miss_probability(0.8) < 1e-5
    )


def test_keeps_one_row_per_duplicate_group(spark, like_a_cluster):
    rng = random.Random(9)
    long_text = random_prose(rng, 20_000)
    short_text = random_prose(rng)
    rows = [
        (-5, long_text),
        (2, f"{long_text} more"),
        (3, short_text),
        (3, short_text),
        (4, short_text),
        (5, None),
        (6, None),
        (None, short_text),
    ]
    docs = make_documents_df(
        spark, rows + [(3, short_text)] * 1000, "kept", "row", "a.b", "_salt"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -5,
        3,
        5,
        6,
        None,
    ]


def test_handles_empty_input_and_rejects_unsupported_threshold(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="would miss"):
        find_near_duplicate_groups(make_documents_df(spark, []), threshold=0.6)
