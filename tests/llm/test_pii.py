"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import tracemalloc
from operator import ne

import pyarrow as pa
import pytest

from tablewright.llm import pii, queries
from tablewright.llm.pii import pii_spans, redact
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] com"),
    ("email", "jo(AT)mail(DOT)example(DOT)org"),
    ("email", "jo at example dot com"),
    ("email", "jo.doe at example.com"),
    ("email", "jo AT example.com"),
    ("email", "jo @ example.nl"),
    ("email", "jo [at] example.museum"),
    ("email", "jo_at_example_dot_com"),
    ("email", "jо@ехample.cоm"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", f"jo@exam{chr(0x200B)}ple.com"),
    ("email", "".join(char + chr(0x336) for char in "jo@example.co") + "m"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "jo at example . com"),
    ("email", "jo @ mail . example . org"),
    ("email", "jo@ example.com"),
    ("email", "&#106;o&#64;example&#x2E;com"),
    ("email", "jo&commat;example&period;com"),
    ("email", "jo%40example.com"),
    ("email", "jo  at\nexample  dot  com"),
    ("email", "jo -at- example -dot- com"),
    ("email", "jo arroba ejemplo punto es"),
    ("email", "jo at beispiel punkt de"),
    ("ip", "one  nine  two dot 0 dot 2 dot 1"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "eins punkt zwei punkt drei punkt vier"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "𝟒𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 ١١١١ 1111"),
    ("card", "4111 1111 1111 111l"),
    ("card", "four triple one dash 1111 dash 1111 dash 1111"),
    ("phone", "+1 555 555 O1OO"),
    ("phone", "plus four four double seven oh oh nine zero zero one two three"),
    ("phone", "plus one five five five, five five five-zero one zero zero"),
    ("phone", "+33 un deux trois quatre cinq six sept"),
]
NON_PII_TEXTS = [
    "It is available at example.com today.",
    "Look at the dot com years, at this point in time.",
    "At one point net income fell. Oh, oh: at some point de facto rules double.",
    "Follow @jo.doe, or buy 5l of oil at 20%40 off; a b c . d e f",
    "The price is 5 @ 3.50 each, or 12 AT 2.99. Meet me @ home.Later we go.",
    "Doors open @ 7.30pm; v2.0 at build.time fails, and so does node @ 18.x now.",
    "The years 1996 2000 2004 2008 2012 were leap years.",
    "One or two of the nine came at six. Three left.",
    "Привет, мир: version 1.2.3.400, order 4111 1111 1111 1112, score +1 to 2.",
]


def reference_pii_spans(text):
    def get_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def is_card(value):
        weighted = (
            digit * (1 + n % 2) for n, digit in enumerate(reversed(get_digits(value)))
        )
        return (
            16 <= len(get_digits(value)) <= 19
            and sum(w // 10 + w % 10 for w in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(get_digits(s)) <= 15),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def scrambled(tmp_path_factory):
    rng = random.Random(0)
    parts = [
        *"a1.@_-+ (😀",
        "0255.",
        "256",
        "1.2.",
        "a@b.c",
        "4111 1111 ",
        "1111 1111",
        "+1 555",
    ]
    rows = [(n, "".join(rng.choices(parts, k=25))) for n in range(3000)]
    return write_corpus(tmp_path_factory.mktemp("scrambled"), rows)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "scrambled"])
def test_unobfuscated_spans_match_reference_regexes(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = []
    for row in read_rows(path):
        spans = ",".join(reference_pii_spans(row["text"]))
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected.append((row["doc_id"], *map(spans.count, pii.KINDS), digest, spans))
    actual = sort_rows(queries.personal_data_spans(spark, path).collect())
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert actual_row[:-1] == expected_row[:-1]
        assert set(expected_row[-1].split(",")) <= {"", *actual_row[-1].split(",")}


def test_obfuscated_spans_have_exact_source_offsets(spark):
    prefix = "😀 Ｆｉｒｓｔ, two three (dot) things; "
    texts = [f"{prefix}{value}; done" for _, value in OBFUSCATED_PII] + NON_PII_TEXTS
    spans = dict(
        documents(spark, enumerate(texts)).select("doc_id", pii_spans("text")).collect()
    )
    for n, (kind, value) in enumerate(OBFUSCATED_PII):
        assert list(map(tuple, spans[n])) == [
            (kind, len(prefix), len(prefix + value), True)
        ], value
    assert not any(spans[n] for n in range(len(OBFUSCATED_PII), len(texts)))


def test_redaction_masks_only_pii(spark):
    cases = [(f"<{value}>", f"<[{kind.upper()}]>") for kind, value in OBFUSCATED_PII]
    cases += [
        ("jo@192.0.2.1 or +1 (555) 555-0100 un jour", "[EMAIL] or [PHONE] un jour")
    ]
    cases += [(text, text) for text in NON_PII_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *((0, text) for text, _ in cases)])
    )
    redacted_df = redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [*EDGE_CASE_ROWS, *((0, text) for _, text in cases)]
    assert sort_rows(row[:2] for row in redacted_df.collect()) == sort_rows(expected)


def test_redacts_pii_adjacent_to_other_digits(spark):
    cases = {
        "4111 1111 1111 1111 12/29": "[CARD] 12/29",
        "4111111111111111 4111111111111111": "[CARD] [CARD]",
        "Call +1 (555) 555-0100. 20000 did.": "Call [PHONE]. 20000 did.",
        "jo@example.com point de vue": "[EMAIL] point de vue",
    }
    redacted_df = redact(documents(spark, enumerate(cases))).sort("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_prefilter_and_triggers_cause_no_false_negatives(monkeypatch):
    rng = random.Random(1)
    word_parts = [
        *"jo|x.y|ex|com|de|é|а|one|two |oh |double |fünf |plus |, |-|.| |\n| . ".split(
            "|"
        ),
        *" at | AT |[at]| -at- | arroba |&commat;| dot |(dot)| *dot* | punto | dash ".split(
            "|"
        ),
        "&period;",
    ]
    numeric_parts = "1|0.|l|O| |+|4111 1111 |1111 |one |one, |[.]| point |@| @ |%40|\u200b|４".split(
        "|"
    )
    texts = [
        "".join(rng.choices(parts, k=rng.randint(3, 12)))
        for parts in (word_parts, numeric_parts, word_parts + numeric_parts)
        for _ in range(30_000)
    ]
    candidates = pii._prefilter_texts(pa.array(texts))
    spans = pii._find_spans(candidates)
    monkeypatch.setattr(pii, "_holding", lambda batch, _: range(len(batch)))
    missed = [
        text
        for text, *results in zip(texts, spans, pii._find_spans(texts))
        if ne(*results)
    ]
    assert None in candidates and not missed


def test_peak_memory_is_bounded_for_long_non_latin_text():
    text = "Привет, дорогой сосед. " * 100_000 + "jо@ехample.cоm"
    tracemalloc.start()
    spans = pii._find_spans([text])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [[("email", len(text) - 14, len(text), True)]]
    assert peak_bytes < 6 * len(text.encode())


def test_redacts_long_repetitive_text_in_linear_time(spark):
    parts = [
        "a",
        "1",
        "a.",
        "1 ",
        "one ",
        "a at ",
        "@",
        "+1",
        " ",
        "a ",
        "l",
        "a . ",
        "- ",
        "@ a ",
    ]
    rows = [(n, part * 200_000 + "; jo@example.com") for n, part in enumerate(parts)]
    assert all(
        row.text.endswith("; [EMAIL]")
        for row in redact(documents(spark, rows)).collect()
    )
