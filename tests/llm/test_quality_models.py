import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    labelled_texts,
    make_labels_df,
    random_prose,
    words,
)
from tests.support import physical_plan
from tillstar.llm.corpus import sample_labelled_documents
from tillstar.llm.ngram_model import (
    hashed_features,
    fit_platt_scaling,
    train_ngram_model,
)
from tillstar.llm.quality_rules import drop_low_quality, evaluate_quality
from tillstar.llm.rule_ensemble import (
    fit_rules,
    score_quality,
    train_quality_classifier,
)
from tillstar.llm.trees import (
    assemble_feature_vectors,
    train_random_forest,
    forest_probability_sql,
)

TRAINING_ROWS = 300


@pytest.fixture(scope="module")
def graded():
    return labelled_texts(500)


@pytest.fixture(scope="module")
def corpus(spark, graded):
    train_labels = [
        (doc_id, label) for doc_id, (_, label) in enumerate(graded[:TRAINING_ROWS])
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(graded)],
        "label",
        "score",
        "counts",
    )
    return docs, make_labels_df(
        spark, [*train_labels, (None, 1), (TRAINING_ROWS, None), (9999, 0)]
    )


@pytest.fixture(scope="module")
def rules(corpus):
    return train_quality_classifier(*corpus)


@pytest.fixture(scope="module")
def ngrams(corpus):
    return train_ngram_model(*corpus)


@pytest.fixture(scope="module")
def odd_rows():
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "two"),
        (50, random_prose(random.Random(0), 20_000)),
    ]


@pytest.fixture(scope="module")
def square(spark):
    points = spark.range(900, numPartitions=1).selectExpr(
        "id % 30 AS x", "id div 30 AS y", "hash(id) AS noise"
    )
    return points.selectExpr("*", "double(x > 10 AND y <= 20) AS label")


def test_sample_is_bounded_and_has_one_row_per_document(spark):
    docs = make_documents_df(spark, [(i % 50, "text") for i in range(100)])
    labels_df = make_labels_df(
        spark, [(doc_id, label) for doc_id in range(1000) for label in (0, 1)]
    )
    sample = sample_labelled_documents(docs, labels_df, 20).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 20 and {
        row.label for row in sample
    } == {0}


def test_forest_sql_matches_mllib_predictions(square):
    features = ["x", "y", "noise"]
    sql_predictions = square.selectExpr("struct(*) AS it").selectExpr(
        forest_probability_sql(train_random_forest(square, features, 5, 4), "it")
    )
    regressor = RandomForestRegressor(
        numTrees=5, maxDepth=4, maxBins=64, featureSubsetStrategy="sqrt", seed=0
    )
    predictions = (
        regressor.fit(assemble_feature_vectors(square, features))
        .transform(assemble_feature_vectors(square, features))
        .select("prediction")
    )
    assert [row[0] for row in sql_predictions.collect()] == pytest.approx(
        [row[0] for row in predictions.collect()]
    )


def test_lasso_selects_sparse_rules_and_finds_conjunction(square):
    model = fit_rules(square, ["x", "y", "noise"], penalty=0.02)
    assert 0 < len(model.rules) <= 10
    assert " AND " in max(model.rules, key=lambda rule: abs(model.rules[rule]))
    assert (
        square.filter((model.probability() >= 0.5) != (square.label == 1)).count() == 0
    )


def test_rule_ensemble_classifies_held_out_documents(corpus, graded, rules):
    scores = collect_by_doc_id(score_quality(corpus[0], rules))
    assert (
        np.mean(
            [
                (scores[i].score >= 0.5) == graded[i][1]
                for i in range(TRAINING_ROWS, len(graded))
            ]
        )
        >= 0.98
    )


def test_rule_ensemble_scores_edge_case_rows(spark, rules, odd_rows):
    scores = score_quality(make_documents_df(spark, odd_rows), rules).collect()
    assert len(scores) == len(odd_rows) and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (0, 1, 2)}) == 1
    assert score_quality(make_documents_df(spark, []), rules).collect() == []


def test_ngram_model_classifies_held_out_documents_with_calibrated_probabilities(
    corpus, graded, ngrams
):
    verdicts = evaluate_quality(corpus[0], ngrams)
    actual = collect_by_doc_id(verdicts)
    held_out_ids = range(TRAINING_ROWS, len(graded))
    assert np.mean([actual[i].kept == graded[i][1] for i in held_out_ids]) >= 0.98
    assert (
        np.mean([(actual[i].probability - graded[i][1]) ** 2 for i in held_out_ids])
        < 0.01
    )
    assert "Exchange" not in physical_plan(verdicts)
    filtered_df = drop_low_quality(corpus[0], ngrams)
    assert filtered_df.columns == corpus[0].columns
    assert set(collect_by_doc_id(filtered_df)) == {
        doc_id for doc_id, row in actual.items() if row.kept
    }


def test_length_and_repetition_thresholds_with_edge_case_rows(spark, ngrams, odd_rows):
    rng = random.Random(6)
    repeated = words(rng, 25)
    boundary_cases = [
        words(rng, 49),
        words(rng, 50),
        repeated + words(rng, 49) + repeated,
        repeated + words(rng, 50) + repeated,
    ]
    rows = [
        *odd_rows,
        *[(100 + i, " ".join(tokens)) for i, tokens in enumerate(boundary_cases)],
    ]
    verdicts = evaluate_quality(
        make_documents_df(spark, rows, "verdict", "kept"), ngrams
    ).collect()
    assert len(verdicts) == len(rows) and all(
        0 <= row.probability <= 1 for row in verdicts
    )
    assert {row.doc_id for row in verdicts if not row.base_failed} == {50, 101, 103}
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert evaluate_quality(make_documents_df(spark, []), ngrams).collect() == []


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_models_trained_without_both_classes_accept_all_documents(spark, known, score):
    docs = make_documents_df(spark, [(1, None), (2, random_prose(random.Random(1)))])
    scores = score_quality(
        docs, train_quality_classifier(docs, make_labels_df(spark, known))
    )
    assert [row.score for row in scores.collect()] == pytest.approx([score, score])
    assert list(
        collect_by_doc_id(
            drop_low_quality(
                docs, train_ngram_model(docs, make_labels_df(spark, known))
            )
        )
    ) == [2]


def test_hashed_features_are_independent_of_batching():
    texts = ["a b c a b", "", "x", "ünï çode 😀 again"]
    buckets, values, offsets = hashed_features(pa.array(texts))
    for i, text in enumerate(texts):
        unbatched = hashed_features(pa.array([text]))
        assert buckets[offsets[i] : offsets[i + 1]].tolist() == unbatched[0].tolist()
        assert values[offsets[i] : offsets[i + 1]].tolist() == unbatched[1].tolist()
    assert (values[: offsets[1]] ** 2).sum() == pytest.approx(3)


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    outcomes = rng.random(len(margins)) < 1 / (1 + np.exp(-(3 * margins - 1)))
    assert fit_platt_scaling(margins, outcomes.astype(float)) == pytest.approx(
        (3, -1), abs=0.1
    )
