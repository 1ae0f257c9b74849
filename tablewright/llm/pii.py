"""Detect and redact emails, IP addresses, card numbers and phone numbers, even when obfuscated.

A chain of transducers normalises escapes, homoglyphs, spaced-out letters, spelled-out digits and
"at"/"dot" obfuscation, and separates adjacent numbers. Each transducer records its edits, so that
a span detected in the normalised text maps back to its offsets in the original text.
"""

from __future__ import annotations

import html
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from tablewright.llm.words import map_texts
from tablewright.operators.columns import unique_column_name

KINDS = ("email", "ip", "card", "phone")

# Emails are matched outwards from the "@", and digit runs only from their first digit, which
# keeps the search linear in the length of the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_BACKWARDS = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, dashes and full stops that look like ASCII characters.
_CONFUSABLES = {
    "АВЕЅІЈКМНОРСТХ": "ABESIJKMHOPCTX",
    "аеѕіјорсухԁһӏ": "aesijopcyxdhl",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "‐‑‒–—−": "------",
    "。｡": "..",
}
# Soft hyphen, combining underline and strikethroughs, zero-width characters and byte order mark.
_INVISIBLE = "\u00ad\u0332\u0335\u0336\u0337\u0338\u200b\u200c\u200d\u2060\ufeff"
_LETTERS_FOR_DIGITS = str.maketrans("OoIl", "0011")
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"
_AMBIGUOUS_DIGIT_NAMES = {"oh", "un", "uno"}
_REPEATS = {"double": 2, "triple": 3}
_COMMON_TLDS = "com org net edu gov info io de fr es uk".split()
# Additional top-level domains of more than two letters that are common in email addresses.
_EXTENDED_TLDS = (
    "app biz dev email example int mil name online pro site tech test xyz".split()
)


def _build_homoglyph_map() -> dict[str, str]:
    """Map confusables, Unicode digits, and full-width, circled and mathematical forms to ASCII."""
    mapping = dict.fromkeys(_INVISIBLE, "")
    for char in map(chr, range(0xA0, 0x1FC00)):
        normalised = (
            str(int(char)) if char.isdecimal() else unicodedata.normalize("NFKC", char)
        )
        if len(normalised) == 1 and normalised.isascii():
            mapping[char] = normalised
    for confusables, replacements in _CONFUSABLES.items():
        mapping.update(zip(confusables, replacements, strict=True))
    return mapping


_HOMOGLYPHS = _build_homoglyph_map()
_HOMOGLYPH_TRANSLATION = str.maketrans(_HOMOGLYPHS)
_GAP = r"[ \t\r\n]{1,4}"
_DIGIT_NAME = f"(?:(?:{'|'.join(_REPEATS)})[ -])?(?:{'|'.join(_DIGITS)})"
# A spelled-out digit is treated as an ordinary word unless it is adjacent to one of these.
_NUMBER_PART = rf"(?:[0-9]|\b(?:{_DIGIT_NAME}|dash|dot|punkt|point|punto)\b)"
_DELIMITED = r" ?[\[({{<] ?(?:{0}) ?[\])}}>] ?| [-_*](?:{0})[-_*] "
_DELIMITED_AT = _DELIMITED.format("at|arroba|arobase|@") + "|_at_| arroba | arobase "
_DELIMITED_DOT = _DELIMITED.format(r"dot|punkt|point|punto|\.")
_DOT = rf"{_DELIMITED_DOT}|{_GAP}dot{_GAP}|_dot_"
_LABEL = r"[a-z0-9-]{1,63}"
_LABELS = rf"{_LABEL}(?:\.{_LABEL}){{0,8}}"
_TLD = rf"(?:{'|'.join(_COMMON_TLDS)})\b"
# These also occur in prose, so they count as dots only between digits or "@" and a common TLD.
_LOOSE_DOT = r" (?:punkt|point|punto|\.) "
_LOOSE_DOMAIN = rf"(?:{_LABEL} (?:punkt|punto|\.) ){{1,4}}{_TLD}"
# A bare "at" is an ordinary word, unless a dot is also obfuscated or a username precedes it.
_AT = (
    rf"{_DELIMITED_AT}| @ |@ "
    rf"|{_GAP}at{_GAP}(?!(?:the|an?|this|that)\s)"
    rf"(?={_LABELS}(?:{_DOT})[a-z]{{2}}|{_LOOSE_DOMAIN})"
    rf"|(?:(?-i: AT )|(?<=[a-z][._][a-z0-9]{{1,64}}|[a-z][0-9]{{1,8}}) at )"
    rf"(?={_LABELS}\.(?-i:[a-z]{{2}}))"
)
_SPACED_EMAIL = (
    r"(?<![\w@.]|(?<!\w)[a-z0-9._+-] )(?:[a-z0-9._+-] )++@(?: [a-z0-9.-](?!\w)){3,}+"
)
# Marks the end of a sentence or card number, so that subsequent digits do not break validation.
_NUMBER_BREAK = (
    r" (?=[0-9(])(?:(?<=[0-9]\. )|(?<=(?<![0-9][ -]?)[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3} )"
    r"|(?<=[0-9] )(?=[0-9]{16}))"
)
# Prone to false positives on ordinary prose, such as "5 @ 3.50" or "me @ home.Later".
_LIGHTLY_OBFUSCATED = re.compile(r"(?i)(?:@| at) [a-z0-9.-]++\Z")
_PLAIN_PII_PREFILTER = r"@|[0-9](?:\.[0-9]+){3}|(?:[0-9][ -]?){16}|\+[0-9]"
# Every identifier, plain or obfuscated, matches this; other texts are not scanned in Python.
_PII_PREFILTER = (
    rf"(?i)[0-9@{''.join(c for c in _HOMOGLYPHS if not c.casefold().isascii())}]"
    rf"|(?-i:[{''.join(c for c in _HOMOGLYPHS if c.casefold().isascii())}])"
    rf"|\b{_DIGIT_NAME}[\s.,(\[{{<_*-]+(?:{_DIGIT_NAME}|dash|dot|punkt|point|punto|[.\])}}>])"
    rf"|&commat;|&period;|{_DELIMITED_AT}|{_DOT}|{_LOOSE_DOT}{_TLD}| at [a-z0-9-]+\.[a-z0-9-]"
)


@dataclass(frozen=True)
class OffsetMap:
    """Start and end offsets of each transducer edit, in the output and in the input."""

    columns: list[array] = field(default_factory=lambda: [array("q") for _ in range(4)])

    def add(self, *edit: int) -> None:
        for values, position in zip(self.columns, edit):
            values.append(position)

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        idx = bisect_right(self.columns[0], position) - 1
        _, new_end, old_start, old_end = (
            col[idx] if idx >= 0 else 0 for col in self.columns
        )
        if position < new_end:
            return old_start, old_end
        return position - new_end + old_end, position - new_end + old_end + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern and tracks the offsets back to the input.

    It is applied only to texts that match ``trigger``, a much cheaper prefilter run in Arrow.
    """

    pattern: regex.Pattern
    rewrite: Callable[[str], str]
    trigger: str

    def apply(self, text: str) -> tuple[str, OffsetMap]:
        """Return the rewritten text and its offset map. Length-preserving edits need no entry."""
        offsets, shift = OffsetMap(), 0

        def replace_match(match: regex.Match) -> str:
            nonlocal shift
            replacement, (start, end) = self.rewrite(match[0]), match.span()
            if len(replacement) != end - start:
                offsets.add(start + shift, start + shift + len(replacement), start, end)
                shift += len(replacement) - (end - start)
            return replacement

        return self.pattern.sub(replace_match, text), offsets


def _words_to_digits(names: str) -> str:
    words = regex.findall(r"\w+", names.casefold())
    if (
        _AMBIGUOUS_DIGIT_NAMES.issuperset(words)
        or set(words) - _DIGITS.keys() - _REPEATS.keys()
    ):
        return names
    repeats = [1, *(_REPEATS.get(word, 1) for word in words)]
    return "".join(_DIGITS.get(word, "") * n for word, n in zip(words, repeats))


def _make_transducer(
    pattern: str, rewrite: str | Callable[[str], str], trigger: str = ""
) -> Transducer:
    rewrite_fn = rewrite if callable(rewrite) else lambda _: rewrite
    return Transducer(regex.compile(pattern), rewrite_fn, trigger or pattern)


TRANSDUCERS = (
    _make_transducer(
        r"&(?:#[0-9]{2,5}|#[xX][0-9a-fA-F]{2,4}|commat|period);", html.unescape
    ),
    _make_transducer(r"%(?:40|2[bBeE])", unquote),
    _make_transducer(f"[{_INVISIBLE}]+", ""),
    _make_transducer(
        r"(?s)[^\x00-\x9f\xc0-\xff].{0,4095}",
        lambda chunk: chunk.translate(_HOMOGLYPH_TRANSLATION),
        f"[{''.join(_HOMOGLYPHS)}]",
    ),
    _make_transducer(
        rf"(?i){_SPACED_EMAIL}", lambda email: email.replace(" ", ""), " @ . . ."
    ),
    _make_transducer(
        r"\b[OoIl]*+[0-9][0-9OoIl]*+\b",
        lambda number: number.translate(_LETTERS_FOR_DIGITS),
        "[0-9][OoIl]|[OoIl][0-9]",
    ),
    _make_transducer(
        rf"(?i)\b(?={_DIGIT_NAME}\b)(?:(?<={_NUMBER_PART}\W+)|(?={_DIGIT_NAME}\W+{_NUMBER_PART}))"
        rf"{_DIGIT_NAME}(?:(?:,?{_GAP}|-){_DIGIT_NAME}\b)*+\b",
        _words_to_digits,
        rf"(?i)\b{_DIGIT_NAME}\W+{_NUMBER_PART}|{_NUMBER_PART}\W+{_DIGIT_NAME}\b",
    ),
    _make_transducer(r"(?i)\bplus ?(?=[0-9])", "+", "(?i)plus ?[0-9]"),
    _make_transducer(r"(?i)(?<=[0-9]) dash (?=[0-9])", "-", "(?i)[0-9] dash [0-9]"),
    _make_transducer(
        rf"(?i)(?<=[a-z0-9])(?:{_AT})(?=[a-z0-9])",
        "@",
        rf"(?i){_DELIMITED_AT}|@ |\sat\s+[a-z0-9-]+(?:\.[a-z0-9-]|{_DOT}|{_LOOSE_DOT})",
    ),
    _make_transducer(rf"(?i)(?<=[a-z0-9])(?:{_DOT})(?=[a-z0-9])", ".", f"(?i){_DOT}"),
    _make_transducer(
        rf"(?i)(?<=[0-9]){_LOOSE_DOT}(?=[0-9])", ".", f"(?i)[0-9]{_LOOSE_DOT}[0-9]"
    ),
    _make_transducer(
        rf"(?i){_LOOSE_DOT}(?<=@(?:{_LABEL}{_LOOSE_DOT}){{1,4}})"
        rf"(?=(?:{_LABEL}{_LOOSE_DOT}){{0,3}}{_TLD})",
        ".",
        f"(?i)@[a-z0-9-]+{_LOOSE_DOT}",
    ),
    _make_transducer(
        _NUMBER_BREAK, "\n", r"(?:[0-9]\.|[0-9]{4}) [0-9(]|[0-9] [0-9]{16}"
    ),
)


def pii_spans(text: Column | str) -> Column:
    """Return an array of ``(kind, start, end, disguised)``, in ``KINDS`` order, then by position.

    Offsets are code points in the original text, and ``end`` is exclusive. ``disguised`` marks
    spans detected only after normalisation; they never replace a plain match. Null or empty text
    has no spans, and time and memory are linear in the text length. Duplicate rows get identical
    spans, and an empty DataFrame yields none.
    """

    def detect_batch(texts: pa.Array) -> list[list[tuple]]:
        return _find_spans(_prefilter_texts(texts))

    return_type = "array<struct<kind string, start long, end long, disguised boolean>>"
    return map_texts(text, detect_batch, return_type)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each identifier with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    All rows, including duplicates, and all other columns are preserved. Text without PII,
    including null or empty text, is unchanged, and an empty DataFrame stays empty.
    """

    def mask_batch(texts: pa.Array) -> list[str | None]:
        candidates = _prefilter_texts(texts)
        return list(map(_masked, candidates, _find_spans(candidates)))

    masked_col = unique_column_name("_masked", docs)
    masked_df = docs.withColumn(masked_col, map_texts(text_col, mask_batch, "string"))
    return masked_df.withColumn(text_col, coalesce(masked_col, text_col)).drop(
        masked_col
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Convert texts to Python strings, substituting None for those that cannot contain PII."""
    matches = pc.match_substring_regex(texts, _PII_PREFILTER).to_pylist()
    return [
        texts[i].as_py() if is_candidate else None
        for i, is_candidate in enumerate(matches)
    ]


def _masked(text: str | None, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _find_spans(originals: list[str | None]) -> list[list[tuple[str, int, int, bool]]]:
    """Find each text's PII spans. Each step runs in Python only on texts matching its trigger."""
    texts = list(originals)
    arrow_texts = pa.array(originals, pa.large_string())
    is_obfuscated = [{} for _ in texts]
    offset_maps = [[] for _ in texts]
    for i in _holding(arrow_texts, _PLAIN_PII_PREFILTER):
        is_obfuscated[i] = dict.fromkeys(_find_identifiers(texts[i]), False)
    for transducer in TRANSDUCERS:
        if triggered := _holding(arrow_texts, transducer.trigger):
            for i in triggered:
                texts[i], offsets = transducer.apply(texts[i])
                offset_maps[i].append(offsets)
            arrow_texts = pa.array(texts, pa.large_string())

    for i in _holding(arrow_texts, _PLAIN_PII_PREFILTER):
        for kind, start, end in (
            _find_identifiers(texts[i]) if texts[i] != originals[i] else ()
        ):
            identifier = texts[i][start:end]
            for offsets in reversed(offset_maps[i]):
                start = offsets.source_of(start)[0]
                end = offsets.source_of(end - 1)[1]
            if kind != "email" or _has_plausible_tld(
                identifier, originals[i][start:end]
            ):
                is_obfuscated[i].setdefault((kind, start, end), True)
    return [
        [
            (*span, spans[span])
            for span in sorted(spans, key=lambda s: (KINDS.index(s[0]), s))
        ]
        for spans in is_obfuscated
    ]


def _holding(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _has_plausible_tld(address: str, original: str) -> bool:
    """Check for an alphabetic TLD, or a recognised one if the address is lightly obfuscated."""
    labels = address.partition("@")[2].split(".")[1:]
    tlds = [label for label in labels if len(label) > 1 and label.isalpha()]
    if not _LIGHTLY_OBFUSCATED.search(original):
        return bool(tlds)
    known_tlds = _COMMON_TLDS + _EXTENDED_TLDS
    return any(
        not tld.istitle() if len(tld) == 2 else tld.lower() in known_tlds
        for tld in tlds
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches per kind, dropping those that fail validation."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_BACKWARDS.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield "email", local_part.start(), last_end
    checks = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15
