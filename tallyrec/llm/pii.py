"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, digits, and keywords such as "IBAN". Each
anchor triggers a small parser, which expands to the boundaries of the value and validates it. Parsers run only at
anchors and resume after their previous match, so the cost is linear. No shuffle is required.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from tallyrec.llm.columns import map_texts, sanitize_text

# PII kinds identifiable by format alone. All other kinds need context, and have lower priority where spans overlap.
BASE_KINDS = ("email", "ip", "card", "phone")

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class PiiParser:
    """A rule for extracting and validating a PII value around an anchor.

    :param shape: regex matched at the start of the value or its keyword. If it has a group named ``value``, the span
        covers only that group.
    :param leftwards: characters to scan backwards over from the anchor to find the start of the match.
    """

    kind: str
    anchors: tuple[str, ...]
    shape: str
    valid: Callable[[str], bool] = bool
    leftwards: str = ""


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value)) and len(_extract_digits(value)) >= 3
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    value: str,
    validator: Callable[[str], bool] = bool,
) -> PiiParser:
    """Build a parser for a value preceded by a keyword, as in "Account no.: 12345678"."""
    keyword_pattern = rf"(?<![^\W_])(?i:(?:{'|'.join(keywords)})(?: (?:number|no\b))?)"
    return PiiParser(
        kind,
        keywords,
        rf"""{keyword_pattern}[ \t.:=#"']{{1,6}}(?P<value>{value})(?!\w)""",
        validator,
    )


_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"
_PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
_SECRET_KEYWORDS = (
    "token",
    "password",
    "passwd",
    "secret",
    "api_key",
    "apikey",
    "apiKey",
)

PARSERS = (
    PiiParser(
        "email",
        ("@",),
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        leftwards=_EMAIL_LOCAL_CHARS,
    ),
    PiiParser(
        "ip",
        tuple(f"{digit}." for digit in string.digits),
        r"[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        string.digits,
    ),
    PiiParser("card", tuple(string.digits), r"[0-9](?:[ -]?[0-9])++", _is_card),
    PiiParser(
        "phone", ("+",), r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(10, 15)
    ),
    PiiParser(
        "spelled_email",
        ("[at]", "(at)", " [at]", " (at)"),
        r"(?ai)[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        leftwards=_EMAIL_LOCAL_CHARS,
    ),
    PiiParser(
        "url_login",
        ("://",),
        r"[A-Za-z0-9]++://(?P<value>[^\s/:@]++:[^\s/@]++)@",
        leftwards=_ALPHANUMERIC,
    ),
    PiiParser(
        "ipv6",
        (":",),
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)",
        _is_ipv6,
        string.hexdigits,
    ),
    _make_keyword_parser(
        "local_phone",
        _PHONE_KEYWORDS,
        r"[(0-9][ ().0-9-]{5,20}[0-9]",
        _make_digit_count_validator(7, 15),
    ),
    _make_keyword_parser(
        "iban",
        ("iban",),
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _is_iban,
    ),
    _make_keyword_parser("account", ("account", "acct"), r"[0-9](?:[ -]?[0-9]){5,19}"),
    _make_keyword_parser(
        "ssn",
        ("ssn", "social security"),
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    PiiParser(
        "street_address",
        tuple(f"{digit} " for digit in string.digits),
        r"(?<![\w.,])[0-9]{1,5} (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd)\b",
        leftwards=string.digits,
    ),
    PiiParser(
        "secret",
        _SECRET_KEYWORDS,
        rf"""(?i:{"|".join(_SECRET_KEYWORDS)})["']? ?[:=] ?["']?(?P<value>[A-Za-z0-9_+/=-]{{8,}}+(?:\.[\w-]++)*+)""",
        lambda value: bool(_extract_digits(value)),
    ),
)


def build_span_finder() -> Callable[[str], list[tuple[str, int, int]]]:
    """Build the Aho-Corasick automaton and return a function that lists a text's spans as ``(kind, start, end)``."""
    parsers_by_anchor = defaultdict(list)
    for parser_idx, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            for case_variant in {
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            }:
                parsers_by_anchor[case_variant].append(
                    (parser_idx, parser, re.compile(parser.shape))
                )
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor) - 1, parsers))
    automaton.make_automaton()

    def find_spans(text: str) -> list[tuple[str, int, int]]:
        spans, last_match_end = [], [0] * len(PARSERS)
        for anchor_end, (offset, parsers) in automaton.iter(text):
            for parser_idx, parser, pattern in parsers:
                start = anchor_end - offset
                if start < last_match_end[parser_idx]:
                    continue
                while (
                    start > last_match_end[parser_idx]
                    and text[start - 1] in parser.leftwards
                ):
                    start -= 1
                if match := pattern.match(text, start):
                    last_match_end[parser_idx] = match.end()
                    start, end = match.span(match.lastgroup or 0)
                    if parser.valid(text[start:end]):
                        spans.append((start, parser_idx, end))
        return [
            (PARSERS[parser_idx].kind, start, end)
            for start, parser_idx, end in sorted(
                _drop_redundant_spans(spans, len(text))
            )
        ]

    return find_spans


def _drop_redundant_spans(
    spans: list[tuple[int, int, int]], text_length: int
) -> list[tuple[int, int, int]]:
    """Keep all ``BASE_KINDS`` spans and drop any other span that they fully cover."""
    covered = bytearray(text_length if spans else 0)
    for start, parser_idx, end in spans:
        if parser_idx < len(BASE_KINDS):
            covered[start:end] = b"\1" * (end - start)
    return [
        span
        for span in spans
        if span[1] < len(BASE_KINDS) or 0 in covered[span[0] : span[2]]
    ]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of every PII match in the full text.

    Offsets are zero-based code point positions, end-exclusive. Spans are sorted by start, then by ``PARSERS`` order.
    Spans of one kind are the leftmost non-overlapping matches, and a value that fails validation is skipped entirely.

    All rows are preserved, including duplicates. Null or empty texts have no spans. An existing ``spans`` column is
    overwritten.
    """

    def make_batch_finder() -> Callable[[pa.Array], pa.Array]:
        find_spans = build_span_finder()
        return lambda texts: pa.array(map(find_spans, texts.to_pylist()), SPANS_TYPE)

    return documents.withColumn(
        "spans", map_texts("text", SPANS_TYPE, make_batch_finder)
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace ``spans`` in each text with tags such as ``[EMAIL]``. Overlaps use the first tag; nulls are preserved."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return documents.withColumn(
        "text",
        when(col("text").isNotNull(), redact_udf(sanitize_text("text"), "spans")),
    )
