"""Tests for secret detection and redaction. All credentials are synthetic, from a seeded random generator."""

import random
import re
import string

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_prose,
)
from tests.support import physical_plan
from tillstar.llm.secret_examples import generate_synthetic_findings
from tillstar.llm.secret_scan import REDACTED, redact_secrets, train_secret_forest
from tillstar.sources.frames import create_small_df

FINDINGS_DDL = "value string, before string, after string, path string, label int"
HEX = "0123456789abcdef"


def random_string(
    rng: random.Random,
    length: int,
    alphabet: str = string.ascii_letters + string.digits,
) -> str:
    return "".join(rng.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    rng = random.Random(15)
    secrets, non_secrets = [], []
    for _ in range(30):
        key_body = "\n".join(random_string(rng, 64) for _ in range(5))
        secrets += [
            ('token = "{}"', random_string(rng, 40, HEX)),
            ("export STORAGE_SECRET_KEY={}", random_string(rng, 40)),
            ('{{"apiKey": "{}", "retries": 3}}', random_string(rng, 32)),
            (
                "sign in with {} today",
                "AKIA" + random_string(rng, 16, string.ascii_uppercase + "234567"),
            ),
            ("Authorization: Bearer {}", "7" + random_string(rng, 47)),
            ("mysql://shop:{}@db.example.com/orders", random_string(rng, 14)),
            (
                "key: {}",
                f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END RSA PRIVATE KEY-----",
            ),
        ]
        non_secrets += [
            f"fixed in commit {random_string(rng, 40, HEX)}",
            f'sha256 = "{random_string(rng, 64, HEX)}"',
            f"request_id: {'-'.join(random_string(rng, length, HEX) for length in (8, 4, 4, 4, 12))}",
            'api_key = "YOUR_API_KEY_HERE"',
            "password = settings.database_password",
            f"see https://example.com/static/release-{rng.randrange(99)}/index.html",
            f"call {random_string(rng, 16, string.digits)} or mail maximiliane.oberhauser.{rng.randrange(99)}@example.com",
        ]
    contexts = [
        (f"{random_prose(rng, 2)} ", f"\n{random_prose(rng, 2)}")
        for _ in secrets + non_secrets
    ]
    lines = [template.format(value) for template, value in secrets] + non_secrets
    expected = [template.format(REDACTED) for template, _ in secrets] + non_secrets
    texts = [line.join(context) for line, context in zip(lines, contexts)]
    actual = collect_by_doc_id(
        redact_secrets(make_documents_df(spark, enumerate(texts), "source"), forest)
    )
    mismatches = [
        lines[i]
        for i, context in enumerate(contexts)
        if actual[i].text != expected[i].join(context)
    ]
    assert len(mismatches) <= 0.02 * len(lines), mismatches
    assert all(actual[i].n_candidates for i in range(len(lines)))


def test_reports_secret_offsets_and_handles_edge_case_rows(spark, forest):
    rng = random.Random(16)
    first_secret = random_string(rng, 40, HEX)
    second_secret = random_string(rng, 32, HEX)
    text = f'😀 token = "{first_secret}" commit {random_string(rng, 40, HEX)} {random_prose(rng, 20_000)}\nsecret={second_secret}'
    rows = [*enumerate(EDGE_CASE_TEXTS), (10, text), (10, text), (None, "x" * 100_000)]
    docs = make_documents_df(
        spark, rows, "matches", "row", "secrets", "path"
    ).selectExpr("*", "string(NULL) AS source")
    scanned = redact_secrets(docs, forest)
    result = scanned.collect()
    actual = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and {row.matches for row in result} == {"extra"}
    assert [
        (actual[i].text, actual[i].secrets) for i in range(len(EDGE_CASE_TEXTS))
    ] == [(original, []) for original in EDGE_CASE_TEXTS]
    assert [text[secret.start : secret.end] for secret in actual[10].secrets] == [
        first_secret,
        second_secret,
    ]
    assert actual[10].text == text.replace(first_secret, REDACTED).replace(
        second_secret, REDACTED
    )
    assert (actual[10].n_candidates, actual[10].n_secrets, actual[None].n_secrets) == (
        3,
        2,
        0,
    )
    assert not re.search("Python|Exchange", physical_plan(scanned))
    assert (
        redact_secrets(make_documents_df(spark, [], "source"), forest).collect() == []
    )


def test_custom_training_labels_control_redaction(spark):
    rng = random.Random(17)
    path_labels = {"deploy/.env": 1, "tests/fixtures.py": 0}
    findings = [
        (random_string(rng, 30), "key=", None, path, label)
        for path, label in path_labels.items()
        for _ in range(200)
    ]
    forest = train_secret_forest(
        create_small_df(
            spark, [*findings, (None, None, None, None, None)], FINDINGS_DDL
        )
    )
    rows = [
        (f"key={random_string(rng, 30)}", path)
        for path in path_labels
        for _ in range(20)
    ]
    docs = create_small_df(spark, rows, "text string, file string")
    assert {
        (row.file, row.n_secrets)
        for row in redact_secrets(docs, forest, "file").collect()
    } == set(path_labels.items())
    untrained = train_secret_forest(create_small_df(spark, [], FINDINGS_DDL))
    assert {row.text for row in redact_secrets(docs, untrained, "file").collect()} == {
        f"key={REDACTED}"
    }


def test_locates_every_secret_in_large_dump(spark):
    # Use a synthetic password dump and a forest that classifies every candidate as a secret.
    passwords = [f"é{i}x{'z' * (4 + i % 7)}" for i in range(2**16 + 1)]
    dump = "".join(f"password={password}\n" for password in passwords)
    row = redact_secrets(make_documents_df(spark, [(1, dump)], "source"), [1.0]).first()
    assert [dump[secret.start : secret.end] for secret in row.secrets] == passwords
