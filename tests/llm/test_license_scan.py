import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_prose,
)
from tests.support import physical_plan
from tillstar.llm import license_templates as wordings
from tillstar.llm.license_scan import scan_licenses
from tillstar.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def brute_force_license_scan(text: str, templates: list[tuple[str, set]]) -> tuple:
    """Score every passage against every template by Dice similarity, without pruning."""
    matches = []
    for passage in {
        text,
        *re.split(r"\n[^\w\n]*\n", text),
        *text.split("\n"),
        *re.split(r"[.!?]\s", text),
    }:
        passage_bigrams = bigrams(passage)
        scores = [
            (
                -2
                * len(passage_bigrams & template)
                / (len(passage_bigrams) + len(template)),
                -len(passage_bigrams & template),
                name,
            )
            for name, template in templates
        ]
        neg_dice, neg_overlap, name = min(scores)
        if -neg_dice >= 0.8:
            matches.append((neg_overlap, neg_dice, name))
    return (
        (
            min(matches)[2],
            pytest.approx(-min(matches)[1]),
            sorted({match[2] for match in matches}),
        )
        if matches
        else (None, None, [])
    )


def test_pruned_scan_matches_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for template in STANDARD_TEMPLATES * 2:
        edit_rate = rng.choice([0, 0.05, 0.1, 0.2])
        edited = " ".join(
            "other" if rng.random() < edit_rate else word
            for word in template.text.split()
        )
        texts.append(f"{random_prose(rng, 2)}\n{edited}\n{random_prose(rng, 1)}")
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    )
    templates = [
        (template.license, bigrams(template.text)) for template in STANDARD_TEMPLATES
    ]
    expected = [brute_force_license_scan(text, templates) for text in texts]
    assert [
        (actual[i].license, actual[i].dice, actual[i].licenses)
        for i in range(len(texts))
    ] == expected
    assert 50 < sum(name is None for name, _, _ in expected) < len(texts) - 50


def test_detects_licenses_in_files_headers_and_sentences(spark):
    clauses = [
        wordings.BSD_TWO_CLAUSES,
        wordings.BSD_THIRD_CLAUSE,
        wordings.BSD_DISCLAIMER,
    ]
    header = "\n".join(
        f"# {line}" for line in wordings.GNU_HEADER.format("General", "2").splitlines()
    )
    cases = {
        "\n\n".join(
            ["Copyright 2020 Somebody. All rights reserved.", *clauses]
        ): "BSD-3-Clause",
        f"# A tool\n#\n{header}\n#\nprint(1)": "GPL-2.0",
        "A story ends here. RELEASED under the MIT licence! Read on.": "MIT",
        f"{random_prose(random.Random(0), 20_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "The pub lost its license, and all rights to the name are gone.": None,
    }
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, enumerate(cases)))
    )
    assert [actual[i].license for i in range(len(cases))] == list(cases.values())
    assert (actual[1].category, actual[3].category) == ("copyleft", "restricted")


def test_handles_edge_case_rows_ties_and_custom_templates(spark):
    templates = [
        LicenseTemplate(name, "own", "Use it as you please") for name in ("B", "A")
    ]
    templates.append(LicenseTemplate("without words", "own", ""))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "use it as you please"),
        (9, "use it as you please"),
        (None, "Use it as you"),
    ]
    result = scan_licenses(
        make_documents_df(spark, rows, "license", "bigrams", "it"), templates
    )
    unmatched = [(i, None, None, None, []) for i in range(len(EDGE_CASE_TEXTS))]
    expected = [
        *unmatched,
        (9, "A", "own", 1.0, ["A"]),
        (None, "A", "own", 6 / 7, ["A"]),
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)
    assert not re.search("Python|Cartesian|NestedLoop", physical_plan(result))


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    assert (
        scan_licenses(make_documents_df(spark, [(1, "All rights reserved.")]), [])
        .first()
        .licenses
        == []
    )
