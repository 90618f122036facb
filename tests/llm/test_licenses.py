"""Tests for license expressions, and for the license scan against a naive phrase search. All notices are synthetic."""

import re

import pytest

from tallylake.llm import queries
from tallylake.llm.license_expressions import evaluate, tokenize_expression
from tallylake.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_df,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_input, collect_tuples


def reference_findings(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (i, label)
        for ngram, label in phrases
        for i in range(len(words))
        if words[i : i + len(ngram)] == ngram
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


@pytest.mark.parametrize(
    "expression, labels, restrictiveness",
    [
        ("MIT", "mit", 0.1),
        ("GPL-3.0-or-later OR Apache-2.0", "apache-2 gpl-3", 0.1),
        ("MIT or GPL-2.0+ and CC-BY-NC-4.0", "cc-by-nc-4 gpl-2 mit", 0.1),
        ("(MIT OR GPL-2.0+) AND CC-BY-NC-4.0", "cc-by-nc-4 gpl-2 mit", 0.9),
        ("MIT AND GPL-2.0-only WITH Classpath-exception-2.0", "gpl-2 mit", 0.4),
        ("LicenseRef-house WITH Anything", "licenseref-house", 0.7),
        ("((LGPL-2.1))) is what applies", "lgpl-2.1", 0.4),
        ("MIT. And then\nOR prose", "mit", 0.1),
        pytest.param(
            "(" * 5_000 + "0BSD" + ")" * 5_000, "0bsd", 0.0, id="deeply nested"
        ),
    ],
)
def test_evaluation_respects_operator_precedence(expression, labels, restrictiveness):
    assert evaluate(list(tokenize_expression(expression.encode()))) == (
        set(labels.split()),
        restrictiveness,
    )


@pytest.mark.parametrize(
    "tokens",
    [
        "",
        "a or",
        "and a",
        "( a",
        "a )",
        "( )",
        "a b",
        "a ) or ( b",
        "a with ( b or c )",
    ],
)
def test_rejects_invalid_syntax(tokens):
    with pytest.raises(ValueError):
        evaluate(tokens.split())


def test_base_findings_match_reference(spark, small_dir, tmp_path):
    synthetic_texts = [
        "CC-BY-NC cc_by\nnc; UNDER the (MIT) license",
        "acc by nc, cc by ncé, cc by by nc, cc\u00a0by nc, Apache License, Version 20",
        "ends with cc by",
        "nc begins the next",
        f"{LONG_TEXT} Apache License, Version 2.0",
    ]
    texts = [
        *synthetic_texts,
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_input(small_dir, "documents")),
    ]
    findings = collect_tuples(
        queries.license_findings(
            spark, write_corpus(tmp_path, documents=enumerate(texts))
        )
    )
    assert_same_rows(
        [row[:6] for row in findings],
        [(doc_id, *reference_findings(text)) for doc_id, text in enumerate(texts)],
    )
    for *_, base_labels, labels, score in findings:
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_combines_spdx_tags_and_notices_using_most_restrictive_score(spark):
    cases = {
        "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */": (["gpl-2", "mit"], 0.1),
        "é SPDX-License-Identifier: MIT\nAll rights reserved.": (
            ["all-rights-reserved", "mit"],
            1.0,
        ),
        "spdx-license-identifier:": (["unreadable-spdx"], 0.7),
        "SPDX-License-Identifier:MIT OR " * 20_000
        + "ISC": (["isc", "mit", "unreadable-spdx"], 0.7),
        "MIT is no notice by itself": ([], 0.0),
    }
    assert collect_tuples(
        scan_licenses(documents(spark, cases)).orderBy("doc_id"), "licenses", "score"
    ) == list(cases.values())


def test_handles_overlapping_phrases_duplicates_and_column_collisions(spark):
    df = with_extra_columns(
        make_df(spark, "doc_id long, text string", [(None, "no no no")] * 2),
        "Score",
        "notices",
    )
    scanned_df = scan_licenses(df, {"No, no": "closed"})
    assert (
        collect_tuples(scanned_df, "doc_id", "notices.word", "score", "`a.b`")
        == [(None, [0, 1], 0.7, "clutter")] * 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.license_findings(spark, write_corpus(tmp_path)).isEmpty()
