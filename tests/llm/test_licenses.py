"""Test licence detection against a Python reference that runs every rule on every text."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.license_rules import RULES, Rule
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.queries_sql import RIGHTS_PHRASE_POSITIONS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    with_conflicting_columns,
)

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "GNU Lesser General Public License": ["lgpl"],
    "the GNU General Public License, version 3. All Rights Reserved!": [
        "gpl-3.0",
        "reserved",
    ],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "This is not licensed under the GPL.": ["not-licensed"],
    "Tous droits réservés.": ["reserved"],
    "Er kam mit dem Apache; acc by all rights.": [],
}


@pytest.fixture(scope="module")
def examples():
    """Generate matching example texts for each rule."""
    texts_by_rule = {rule: set() for rule in RULES}

    def collect_examples(rule):
        @settings(max_examples=4, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(rule.pattern.replace("[^ ]+", "x"), fullmatch=True))
        def record_example(text):
            texts_by_rule[rule].add(text)

        record_example()

    for rule in RULES:
        collect_examples(rule)
    return texts_by_rule


def reference_licenses(text):
    matches = [
        (
            start := text.count(" ", 0, match.start()),
            start + len(match[0].split(" ")),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]
    spans = {m[:2] for m in matches}
    outer = [
        m
        for m in matches
        if not any(a <= m[0] and m[1] <= b for a, b in spans - {m[:2]})
    ]
    detections = [
        m
        for m in outer
        if not any(o[0] < m[1] and m[0] < o[1] and o[2] < m[2] for o in outer)
    ]
    return sorted(matches), sorted(detections)


def test_every_rule_match_contains_its_keyword(examples):
    assert len(examples) == len(RULES) > 200
    assert all(
        rule.keyword in text.split() for rule in RULES for text in examples[rule]
    )


def test_keyword_prefilter_and_overlap_suppression_match_reference(spark, examples):
    phrases = sorted(text for texts in examples.values() for text in texts)
    rng = random.Random(0)
    texts = [*phrases, *(" ".join(rng.choices(phrases, k=30)) for _ in range(30))]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        result = [m[:3] for m in row.matches], [m[:3] for m in row.detections]
        assert result == reference_licenses(row.text)


def test_detects_most_specific_license(spark):
    result = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.labels for row in result} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in result)


def test_containment_takes_precedence_over_rule_priority(spark):
    rules = [
        Rule("in", "b", "b", 1),
        Rule("late", "c", "c d", 0.4),
        Rule("out", "a", "a b c", 1),
    ]
    result = scan_licenses(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), rules
    ).sort("doc_id")
    assert [(row.labels, row.score) for row in result.collect()] == [
        (["out"], 1),
        (["late"], 0.4),
    ]


def test_handles_edge_case_rows_and_many_repeated_notices(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (99, "CC BY-SA " * 40_000)])
    )
    scanned = scan_licenses(docs)
    result = scanned.selectExpr(
        "doc_id", "size(detections) n", "score", "kept"
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 1 and {row.kept for row in result} == {
        "mine"
    }
    assert {row.doc_id: row.n for row in result if row.score} == {-9: 1, 99: 40_000}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(
        queries.license_labels(spark, path), RIGHTS_PHRASE_POSITIONS, path
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("EvalPython|MapIn|Exchange", capsys.readouterr().out)
