import random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_prose,
    random_sentence,
    words,
)
from tillstar.llm.span_dedup import SpanConfig, remove_repeated_spans


def test_sentence_dedup_matches_brute_force(spark, like_a_cluster):
    rng = random.Random(3)
    pool = [random_sentence(rng, rng.randint(1, 20)) for _ in range(9)]
    corpus = [rng.choices(pool, k=rng.randint(0, 12)) for _ in range(150)]
    seen, expected = set(), []
    for sentences in corpus:
        removed = set()
        for i, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            removed |= {i, i + 1, i + 2} if span in seen else set()
            seen.add(span)
        expected.append(
            (
                " ".join(
                    sentence for i, sentence in enumerate(sentences) if i not in removed
                ).split(),
                len(removed),
            )
        )
    texts = [
        "".join(sentence + rng.choice([" ", "\n", "  "]) for sentence in sentences)
        for sentences in corpus
    ]
    actual = collect_by_doc_id(
        remove_repeated_spans(
            make_documents_df(spark, enumerate(texts)), SpanConfig(3, 1, None)
        )
    )
    assert [
        (actual[i].text.split(), actual[i].removed_sentences) for i in range(len(texts))
    ] == expected
    for i, text in enumerate(texts):
        for span in reversed(actual[i].removed_spans):
            text = text[: span.start] + text[span.end :]
        assert (actual[i].text, actual[i].removed_chars) == (
            text,
            len(texts[i]) - len(text),
        )


def test_detects_mid_sentence_duplicates_and_preserves_clean_texts(spark):
    rng = random.Random(4)
    passages = [" ".join(words(rng, 49)) for _ in range(100)]
    passages += [" ".join(random_prose(rng, 12).split()[:49]) for _ in range(100)]
    injected = [
        f"{random_prose(rng, 3)} {' '.join(words(rng, 4))} {passage} {random_sentence(rng)}"
        for passage in passages * 2
    ]
    clean = [f"Yes. No. Maybe. Home and away.\n{random_prose(rng)}" for _ in range(100)]
    actual = collect_by_doc_id(
        remove_repeated_spans(make_documents_df(spark, enumerate(clean + injected)))
    )
    assert [actual[i].text for i in range(300)] == clean + injected[:200]
    for i, passage in enumerate(passages):
        deduped = actual[300 + i]
        assert passage not in deduped.text and deduped.removed_chars > len(passage) / 3
        assert deduped.text.startswith(injected[200 + i][:80])


def test_handles_exact_duplicates_long_texts_and_edge_cases(spark):
    rng = random.Random(5)
    long_text = random_prose(rng, 20_000)
    short_text = random_prose(rng)
    unique_text = random_prose(rng)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, long_text),
        (12, short_text),
        (12, short_text),
        (None, f"{unique_text}\n{unique_text}"),
    ]
    rows += [(doc_id, short_text) for doc_id in range(100, 1100)]
    result = remove_repeated_spans(
        make_documents_df(spark, rows, "span", "cut", "borrowed")
    ).collect()
    text_by_id = {row.doc_id: row.text for row in result}
    assert len(result) == len(rows)
    assert [text_by_id[i] for i in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert (text_by_id[10], text_by_id[11], text_by_id[None]) == (
        long_text,
        "",
        f"{unique_text}\n",
    )
    assert [row.text for row in result if row.doc_id == 12] == [short_text, short_text]
    assert {text_by_id[doc_id] for doc_id in range(100, 1100)} == {""}


def test_rows_sharing_a_doc_id_are_deduplicated_independently(spark, like_a_cluster):
    rng = random.Random(6)
    originals, unique_texts = (
        [random_prose(rng) for _ in range(200)] for _ in range(2)
    )
    rows = [
        *enumerate(originals),
        *[(500, text) for text in originals + unique_texts],
        *[(500, originals[0])] * 2_000,
    ]
    result = (
        remove_repeated_spans(make_documents_df(spark, rows, "variant"))
        .filter("doc_id = 500")
        .collect()
    )
    assert sorted(row.text for row in result) == sorted([""] * 2_200 + unique_texts)


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
    assert remove_repeated_spans(make_documents_df(spark, [(1, None)])).collect() == [
        (1, None, 0, 0, [])
    ]
