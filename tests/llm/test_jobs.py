import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id
from tests.support import assert_same_rows
from tillstar.cli import main
from tillstar.llm import jobs, sql
from tillstar.llm.chat_format import parse_conversations
from tillstar.llm.corpus import read_table
from tillstar.sources.frames import create_small_df
from tillstar.sources.scratch import stage

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.page_verdicts, sql.PAGE_VERDICTS, id="page_verdicts"),
        pytest.param(jobs.near_duplicates, sql.NEAR_DUPLICATES, id="near_duplicates"),
        pytest.param(jobs.quality_verdicts, sql.TEXT_COUNTS, id="quality_verdicts"),
    ],
)
def test_jobs_match_reference_sql(spark, corpus, job, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        assert_same_rows(
            job(spark, corpus).select(expected.columns).collect(), expected.fetchall()
        )


def test_quality_scores_are_accurate_on_held_out_documents(spark, corpus):
    scores = (
        jobs.quality_scores(spark, corpus)
        .filter("held_out")
        .join(jobs.quality_labels(spark, corpus), "doc_id")
    )
    row_count, accuracy = scores.selectExpr(
        "count(*)", "avg(int(predicted = label))"
    ).first()
    assert row_count > 100 and accuracy > 0.97


def test_each_pipeline_stage_transforms_documents(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    outputs = {"input": collect_by_doc_id(docs)}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, corpus, "documents").dtypes
        docs, _ = stage(apply_stage(spark, docs, corpus))
        outputs[name] = collect_by_doc_id(docs)
    labels = dict(jobs.quality_labels(spark, corpus).collect())
    long_doc_ids = {
        doc_id for doc_id in labels if len(outputs["input"][doc_id].text.split()) >= 50
    }
    assert sum(
        (doc_id in outputs["quality_rules"]) != labels[doc_id]
        for doc_id in long_doc_ids
    ) <= 0.02 * len(long_doc_ids)

    texts = {
        name: [row.text for row in rows.values()] for name, rows in outputs.items()
    }
    assert (
        len(set(texts["near_dedup"]))
        == len(texts["near_dedup"])
        < len(set(texts["quality_rules"]))
    )
    items = [row.text for row in read_table(spark, corpus, "benchmark").collect()]
    contaminated = {
        text for text in texts["near_dedup"] if any(item in text for item in items)
    }
    assert contaminated and not contaminated & set(texts["decontamination"])
    assert (
        len(texts["decontamination"])
        >= len(texts["near_dedup"]) - len(contaminated) - 2
    )

    redacted_ids = {
        row.doc_id
        for row in outputs["secret_scan"].values()
        if row != outputs["decontamination"][row.doc_id]
    }
    assert redacted_ids and redacted_ids == {
        row.doc_id
        for row in outputs["decontamination"].values()
        if 'token = "' in row.text
    }
    assert all(row.n_chars == len(row.text) for row in outputs["secret_scan"].values())
    assert len(outputs["mixing"]) / len(outputs["secret_scan"]) == pytest.approx(
        jobs.MIX_TOKEN_SHARE, abs=0.08
    )


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, corpus, name, apply_stage):
    rows = [
        (-i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ] * 2 + [(None,) * 5]
    docs = create_small_df(spark, rows, DOCUMENTS_DDL).selectExpr(
        "*", "1 AS kept", "2 AS secrets", "3 AS n_secrets", "4 AS id"
    )
    result = apply_stage(spark, docs, corpus).select(docs.columns).collect()
    assert set(result) <= set(docs.collect())
    expected_counts = {"quality_rules": 0, "near_dedup": len(EDGE_CASE_TEXTS) + 1}
    assert name == "mixing" or len(result) == expected_counts.get(name, len(rows))


def test_pipeline_runs_on_empty_tables(spark, corpus, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, corpus, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_job_with_options(spark, corpus, tmp_path, output):
    rules_path = str(tmp_path / "rules")
    create_small_df(
        spark, [("org", None, "block")], "host string, path string, verdict string"
    ).write.parquet(rules_path)
    main(
        ["page_verdicts", corpus, "--rules", rules_path, "--save-to", output], jobs.JOBS
    )
    verdicts = read_table(spark, output, "page_verdicts").selectExpr(
        "endswith(host, '.org')", "verdict"
    )
    assert set(verdicts.collect()) == {(True, "block"), (False, "allow")}


def test_every_conversation_is_formatted(spark, corpus):
    turn_counts = read_table(spark, corpus, "conversations").groupBy("conv_id").count()
    chats = parse_conversations(jobs.formatted_chats(spark, corpus))
    assert_same_rows(
        chats.selectExpr("conv_id", "size(turns)").collect(), turn_counts.collect()
    )
