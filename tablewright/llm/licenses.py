"""Scan texts for licences with prioritised regex rules, using only built-in Spark functions.

The rules are embedded in the query plan as a single literal. A rule is evaluated only if the text
contains its keyword, so most texts skip every rule. No shuffle is needed.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tablewright.llm.license_rules import RULES, Rule

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE = "struct<rule int, label string, confidence double, pattern string>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``matches``, ``detections``, ``labels`` and ``score`` to each row.

    ``matches`` lists every ``(start, end, rule, label, confidence)``, using zero-based word offsets
    with ``end`` exclusive; ``rule`` is an index into ``rules``. ``detections`` holds what remains
    after suppressing matches contained in a longer one, then matches that overlap one from an
    earlier rule. ``labels`` holds their sorted distinct labels, and ``score`` their maximum
    confidence.

    A null or empty text has no words, no matches and a score of 0. Runtime is linear in text
    length. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with these names are replaced.
    """
    lowered = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )

    def scan_words(words: Column) -> Column:
        return _let(
            _matches(words, rules), lambda matches: _build_report(size(words), matches)
        )

    report = _let(regexp_extract_all(lowered, lit(_WORD), 0), scan_words)
    base_df = docs.drop("n_words", "matches", "detections", "labels", "score")
    return base_df.select("*", inline(array(report)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _matches(words: Column, rules: Sequence[Rule]) -> Column:
    rules_by_keyword: dict[str, list[dict]] = {}
    for rule_index, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        entry = rule._asdict() | {"rule": rule_index, "pattern": whole_word_pattern}
        rules_by_keyword.setdefault(entry.pop("keyword"), []).append(entry)
    rule_map = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE}>>"
    )

    def apply_rules(keywords: Column) -> Column:
        candidates = flatten(transform(keywords, lambda keyword: rule_map[keyword]))
        return _let(
            when(size(keywords) > 0, array_join(words, " ")),
            lambda text: flatten(
                transform(candidates, lambda rule: _find_rule_matches(text, rule))
            ),
        )

    return sort_array(_let(array_intersect(words, map_keys(rule_map)), apply_rules))


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Return all matches of a rule, marking each start with "<", which no word contains."""
    marked = split(regexp_replace(text, rule["pattern"], lit("<$0")), " ")
    starts = array_compact(
        transform(marked, lambda word, i: when(word.startswith("<"), i))
    )

    def build_match(start: Column, matched_text: Column) -> Column:
        end = start + size(split(matched_text, " "))
        rule_fields = (
            rule[name].alias(name) for name in ("rule", "label", "confidence")
        )
        return struct(start.alias("start"), end.alias("end"), *rule_fields)

    return _let(
        regexp_extract_all(text, rule["pattern"], 0),
        lambda extracted: zip_with(
            when(size(extracted) > 0, starts).otherwise(array()), extracted, build_match
        ),
    )


def _build_report(n_words: Column, matches: Column) -> Column:
    def contains(other: Column, match: Column) -> Column:
        covers = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        return covers & (_match_length(other) > _match_length(match))

    def has_priority(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & (other["rule"] < match["rule"])

    def build_struct(detections: Column) -> Column:
        return struct(
            n_words.cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            sort_array(array_distinct(detections["label"])).alias("labels"),
            coalesce(array_max(detections["confidence"]), lit(0.0)).alias("score"),
        )

    outermost = _suppress_overlaps(matches, contains)
    return _let(
        _let(outermost, lambda spans: _suppress_overlaps(spans, has_priority)),
        build_struct,
    )


def _suppress_overlaps(
    matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches suppressed by an overlapping match. ``matches`` must be sorted by start.

    Overlapping matches start within the longest match's length of each other, and each rule has
    at most one match starting at any word. This bounds the number of neighbours to check.
    """

    def filter_matches(radius: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            neighbours = F.slice(
                matches, greatest(i + 1 - radius, lit(1)), 2 * radius + 1
            )
            return ~exists(neighbours, lambda other: suppresses(other, match))

        return F.filter(matches, should_keep)

    n_rules = size(array_distinct(matches["rule"]))
    return _let(n_rules * array_max(transform(matches, _match_length)), filter_matches)


def _match_length(match: Column) -> Column:
    return match["end"] - match["start"]
