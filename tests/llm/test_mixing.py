import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tests.support import assert_same_rows, physical_plan
from tillstar.llm import mixing
from tillstar.llm.mixing import Tempered, sample_mixture, build_sampling_plan
from tillstar.llm.topics import with_tokens_and_topic
from tillstar.sources.frames import create_small_df

DOCUMENTS_DDL = (
    "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
)


def weighted_shares(rows, column: str, weight_fn) -> dict:
    token_totals = Counter()
    for row in rows:
        token_totals[row[column]] += weight_fn(row) * row.n_tokens
    return {
        level: n_tokens / token_totals.total()
        for level, n_tokens in token_totals.items()
    }


def test_sampling_plan_matches_reference_raking_and_target_marginals(spark):
    rng = random.Random(12)
    levels = (["web", "books", None], ["en", "de"], ["law", "sport"])
    rows, cell_tokens = [], np.zeros((3, 2, 2))
    for doc_id in range(20_000):
        source = rng.choices(range(3), [6, 3, 1])[0]
        cell, n_tokens = (
            source,
            int(rng.random() < 0.2 + 0.1 * source),
            rng.randrange(2),
        ), rng.randint(1, 100)
        rows.append((doc_id, *(names[i] for names, i in zip(levels, cell)), n_tokens))
        cell_tokens[cell] += n_tokens
    lang_weights = np.sqrt(cell_tokens.sum((0, 2)))
    target_shares = (
        np.array([0.4, 0.4, 0.2]),
        lang_weights / lang_weights.sum(),
        np.array([0.75, 0.25]),
    )
    fitted = cell_tokens.copy()
    for axis in list(range(3)) * 50:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            0.2 * cell_tokens.sum() * target_shares[axis], other_axes
        ) / fitted.sum(other_axes, keepdims=True)

    targets = {
        "source": {"web": 2, "books": 2, None: 1},
        "lang": Tempered(0.5),
        "topic": {"law": 3, "sport": 1},
    }
    plan = build_sampling_plan(
        create_small_df(spark, rows, DOCUMENTS_DDL), targets, token_share=0.2
    )
    actual = plan.collect()
    for row in actual[:200]:
        cell = tuple(names.index(row[column]) for names, column in zip(levels, targets))
        assert row.probability == pytest.approx((fitted / cell_tokens)[cell], rel=2e-3)
    for column, names, weights in zip(targets, levels, target_shares):
        assert weighted_shares(
            actual, column, lambda row: row.probability
        ) == pytest.approx(dict(zip(names, weights)), abs=1e-3)
        assert weighted_shares(
            actual, column, lambda row: row.sampled
        ) == pytest.approx(dict(zip(names, weights)), abs=0.03)
    assert "Python" not in physical_plan(plan)


def test_handles_small_unlisted_and_empty_levels(spark, like_a_cluster):
    rows = [(doc_id, "large", None, None, 10) for doc_id in range(100)] + [
        (100, "small", None, None, 10)
    ] * 2
    rows += [
        (101, "unlisted", None, None, 10),
        (102, "small", None, None, None),
        (None, "hollow", None, None, -3),
    ]
    docs = create_small_df(spark, rows, DOCUMENTS_DDL).selectExpr(
        "*", "1 AS probability", "2 AS level_0", "3 AS row"
    )
    targets = {"source": {"large": 1, "small": 1, "hollow": 1, "absent": 1}}
    plan = build_sampling_plan(docs, targets, token_share=0.5)
    assert plan.columns == [*docs.drop("probability").columns, "probability", "sampled"]
    rates = {row.source: row.probability for row in plan.collect()}
    assert rates == pytest.approx(
        {"large": 0.2575, "small": 1, "unlisted": 0, "hollow": 0}
    )
    sampled_ids = sorted(
        row.doc_id
        for row in sample_mixture(docs.repartition(5), targets, 0.5).collect()
    )
    assert sampled_ids == sorted(
        row.doc_id for row in plan.filter("sampled").collect()
    ) and sampled_ids[-3:] == [100, 100, 102]


def make_multi_target_plan(spark, n_sweeps: int):
    level_exprs = (
        "nullif(id % 5, 0) AS source",
        "id % 5 + id % 2 AS lang",
        "id % 5 + id % 3 AS topic",
    )
    docs = spark.range(300).selectExpr("id AS doc_id", *level_exprs, "id AS n_tokens")
    targets = {"source": Tempered(0.3), "lang": Tempered(0.5), "topic": Tempered(0.7)}
    return build_sampling_plan(docs, targets, 0.4, tolerance=0, max_sweeps=n_sweeps)


def test_raking_few_cells_runs_one_spark_job_per_sweep(spark):
    sc, job_counts = spark.sparkContext, {}
    try:
        for n_sweeps in (1, 4):
            sc.setLocalProperty("spark.jobGroup.id", f"sweeps-{n_sweeps}")
            make_multi_target_plan(spark, n_sweeps)
            sc._jsc.sc().listenerBus().waitUntilEmpty()
            job_counts[n_sweeps] = len(
                sc.statusTracker().getJobIdsForGroup(f"sweeps-{n_sweeps}")
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[4] - job_counts[1] == 3


def test_join_based_raking_produces_same_sampling_rates(
    spark, like_a_cluster, monkeypatch, plans
):
    expected = make_multi_target_plan(spark, 2).collect()
    plans.clear()
    monkeypatch.setattr(mixing, "FEW_CELLS", 0)
    assert_same_rows(make_multi_target_plan(spark, 2).collect(), expected)
    assert not any("Window" in plan for plan in plans)


def test_empty_input(spark):
    assert (
        sample_mixture(
            create_small_df(spark, [], DOCUMENTS_DDL), {"source": Tempered(0)}, 0.5
        ).collect()
        == []
    )


def test_counts_tokens_and_assigns_topics(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The COURT, the judge and a team.",
        "team court",
        "word " * 200_000 + "physics",
    ]
    actual = collect_by_doc_id(
        with_tokens_and_topic(
            make_documents_df(spark, enumerate(texts), "topic", "used")
        )
    )
    assert [actual[i].n_tokens for i in range(len(texts))] == [
        0,
        0,
        0,
        1,
        3,
        1,
        7,
        2,
        200_001,
    ]
    assert [actual[i].topic for i in range(len(texts))] == [
        *["general"] * 6,
        "law",
        "law",
        "science",
    ]
