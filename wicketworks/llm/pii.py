"""PII detection by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords. Each anchor triggers a
small parser, which expands the match left and right and validates it. Text without anchors needs no further
processing, and no parser scans the same span twice.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import when

from wicketworks.llm.batches import as_list, map_texts

# Detected by format alone, regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")
# Numbers embedded in a longer digit run that fails validation as a whole, such as a card followed by its expiry date.
RUN_ON_KINDS = ("run_on_card", "run_on_phone")
EXTENDED_KINDS = (
    "spelled_email",
    "ipv6",
    "cued_phone",
    "credentials",
    "iban",
    "account",
    "secret",
    "address",
)
KINDS = (*BASE_KINDS, *RUN_ON_KINDS, *EXTENDED_KINDS)

ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "routing",
    "sort code",
    "ssn",
    "social security",
    "passport",
    "tax id",
)
PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
STREET_KEYWORDS = ("street", "avenue", "road", "boulevard", "lane", "drive")

Span = tuple[str, int, int]
# (start, end, is_valid). An invalid span is still consumed.
ParseResult = tuple[int, int, bool] | None
# Takes the text, the anchor's start and end, and the offset up to which this kind has already consumed the text.
Parser = Callable[[str, int, int, int], ParseResult]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_HEX_DIGITS = frozenset(string.hexdigits)
_MAX_STREET_LENGTH = 60
# Accepted two-digit prefixes of payment card numbers.
_ISSUER_PREFIXES = frozenset(divmod(prefix, 10) for prefix in range(22, 70))

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
)
_IPV4_TRAILING_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
_IPV6_GROUPS = re.compile(r"(?:[0-9A-Fa-f]{0,4}:){2,8}[0-9A-Fa-f]{0,4}(?![\w:])")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
# Standard card number formats: groups of four, 4-6-5 groups, or no separators.
_FORMATTED_CARDS = re.compile(
    r"(?<![\w.-])[0-9]{4}(?:([ -])[0-9]{4}(?:\1[0-9]{4}\b){2,}+|([ -])[0-9]{6}\2[0-9]{5}|[0-9]{11,12})\b"
)
_ADJACENT_NUMBER = re.compile(r"(?<=[0-9][ -])|[ -][0-9]")
_LEADING_PHONE = re.compile(r"\+(?:[ ().-]{0,3}[0-9]){10,15}(?=\.? )")
_PHONE_CHARACTERS = re.compile(r"[ ().0-9-]*+")
_PHONE_AFTER_KEYWORD = re.compile(
    r"(?i: number| no)?\.?:? ?(\(?[0-9][ ().0-9-]{5,22}[0-9])(?![0-9])"
)
_USER_AND_PASSWORD = re.compile(r"([^\s/@:]++:[^\s/@]++)@[\w\[]")
_IBAN = re.compile(
    r"[ :]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT = re.compile(
    r"(?i: number| no| id)?\.?[ :#=]{1,4}([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})\b"
)
_SECRET = re.compile(r"""["']? ?[:=] ?["']?([^\s"',;]++)""")
_STREET_NUMBER_AND_NAME = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?,? (?:[A-Z0-9][\w'.-]* ){1,4}\Z"
)


def personal_data(text: Column | str) -> Column:
    """Return an array of PII spans (`kind`, `start`, `end`), sorted by start and then in `KINDS` order.

    Offsets are in code points, with an exclusive end. Spans of the same kind never overlap: the leftmost match takes
    precedence, and substrings of an invalid match are not retried. Null text is treated as empty and has no spans.
    """
    return map_texts(
        text,
        _find_spans_batch,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )


def redact_pii(text: Column) -> Column:
    """Replace each PII span with a tag like `<EMAIL>`. Overlapping spans share one tag, and nulls are preserved."""
    return when(text.isNotNull(), map_texts(text, _redact_batch, "string"))


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(
        map(partial(find_spans, build_anchor_automaton()), as_list(texts)),
        pa.list_(span_type),
    )


def _redact_batch(texts: pa.Array) -> pa.Array:
    automaton, results = build_anchor_automaton(), []
    for text in as_list(texts):
        parts, cursor = [], 0
        for kind, start, end in find_spans(automaton, text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        results.append("".join(parts) + text[cursor:])
    return pa.array(results, pa.string())


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the (kind, parser) pairs it triggers."""
    rules: dict[str, tuple[Parser, tuple[str, ...]]] = {
        "email": (partial(_parse_email, _DOMAIN, ""), ("@",)),
        "ip": (_parse_ipv4, tuple(f"{digit}." for digit in string.digits)),
        "card": (_parse_card, tuple(string.digits)),
        "phone": (_parse_phone, tuple(f"+{digit}" for digit in string.digits)),
        "run_on_card": (_parse_embedded_card, tuple(string.digits)),
        "run_on_phone": (
            _parse_embedded_phone,
            tuple(f"+{digit}" for digit in string.digits),
        ),
        "spelled_email": (
            partial(_parse_email, _OBFUSCATED_DOMAIN, " "),
            ("[at]", "(at)"),
        ),
        "ipv6": (_parse_ipv6, (":",)),
        "cued_phone": (
            partial(
                _parse_value_after_keyword, _PHONE_AFTER_KEYWORD, _is_local_phone_number
            ),
            PHONE_KEYWORDS,
        ),
        "credentials": (_parse_credentials, ("://",)),
        "iban": (partial(_parse_value_after_keyword, _IBAN, _passes_mod_97), ("iban",)),
        "account": (
            partial(_parse_value_after_keyword, _ACCOUNT, bool),
            ACCOUNT_KEYWORDS,
        ),
        "secret": (
            partial(_parse_value_after_keyword, _SECRET, _looks_like_secret),
            SECRET_KEYWORDS,
        ),
        "address": (_address, STREET_KEYWORDS),
    }
    parsers_by_anchor = defaultdict(list)
    for kind, (parser, anchors) in rules.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    spans, cursors = [], dict.fromkeys(KINDS, 0)
    # Lowercase only ASCII characters to preserve offsets.
    for last, (length, parsers) in automaton.iter(text.encode().lower().decode()):
        first = last + 1 - length
        for kind, parser in parsers:
            if first >= cursors[kind] and (
                parsed := parser(text, first, last + 1, cursors[kind])
            ):
                start, cursors[kind], is_valid = parsed
                if is_valid:
                    spans.append((kind, start, cursors[kind]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_backward(
    allowed: frozenset[str], text: str, position: int, floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _parse_email(
    domain: re.Pattern, gap: str, text: str, first: int, after: int, floor: int
) -> ParseResult:
    local_part_end = first - len(gap) if text.endswith(gap, floor, first) else first
    start = _scan_backward(_EMAIL_LOCAL_CHARS, text, local_part_end, floor)
    match = domain.match(text, after) if start < local_part_end else None
    return match and (start, match.end(), True)


def _parse_ipv4(text: str, first: int, after: int, floor: int) -> ParseResult:
    if not (match := _IPV4_TRAILING_OCTETS.match(text, after - 1)):
        return None
    start = _scan_backward(_DIGITS, text, first, floor)
    octets = (octet.lstrip("0") for octet in text[start : match.end()].split("."))
    return (
        start,
        match.end(),
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_ipv6(text: str, first: int, after: int, floor: int) -> ParseResult:
    start = _scan_backward(_HEX_DIGITS, text, first, floor)
    prev_char = text[max(start - 1, 0) : start]
    if (
        prev_char.isalnum()
        or prev_char == ":"
        or not (match := _IPV6_GROUPS.match(text, start))
    ):
        return None
    try:
        address = ipaddress.IPv6Address(match[0])
    except ValueError:
        return start, match.end(), False
    return start, match.end(), not address.is_reserved


def _parse_card(text: str, first: int, after: int, floor: int) -> ParseResult:
    if not (match := _CARD.match(text, first)):
        return None
    digits = _extract_digits(match[0])
    return first, match.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_embedded_card(text: str, first: int, after: int, floor: int) -> ParseResult:
    """Parse formatted cards in a longer digit run. To exclude tables, every four-digit group must belong to a card."""
    if not (match := _FORMATTED_CARDS.match(text, first)):
        return None
    cards = list(batched(_extract_digits(match[0]), 16))
    is_embedded = len(cards) > 1 or any(
        _ADJACENT_NUMBER.match(text, boundary) for boundary in match.span()
    )
    card_checks = (
        len(card) >= 15 and card[:2] in _ISSUER_PREFIXES and _passes_luhn(card)
        for card in cards
    )
    return first, match.end(), is_embedded and all(card_checks)


def _parse_phone(text: str, first: int, after: int, floor: int) -> ParseResult:
    rest = _PHONE_CHARACTERS.match(text, after)[0].rstrip(" ().-")
    return first, after + len(rest), 10 <= 1 + len(_extract_digits(rest)) <= 15


def _parse_embedded_phone(text: str, first: int, after: int, floor: int) -> ParseResult:
    """Parse the longest space-terminated phone number from a digit run that is too long to be valid."""
    _, end, is_valid_phone = _parse_phone(text, first, after, floor)
    match = None if is_valid_phone else _LEADING_PHONE.match(text, first, end)
    return match and (*match.span(), True)


def _parse_credentials(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _USER_AND_PASSWORD.match(text, after)
    return match and (*match.span(1), True)


def _address(text: str, first: int, after: int, floor: int) -> ParseResult:
    if not text[first].isupper() or text[after : after + 1].isalnum():
        return None
    match = _STREET_NUMBER_AND_NAME.search(
        text, max(floor, first - _MAX_STREET_LENGTH), first
    )
    return match and (match.start(), after, True)


def _parse_value_after_keyword(
    value: re.Pattern,
    is_valid: Callable[[str], bool],
    text: str,
    first: int,
    after: int,
    floor: int,
) -> ParseResult:
    """Parse the value following a keyword, unless the keyword is a suffix of a longer word."""
    match = (
        None if text[max(first - 1, 0) : first].isalpha() else value.match(text, after)
    )
    return match and (*match.span(1), is_valid(match[1]))


def _is_local_phone_number(value: str) -> bool:
    return 7 <= len(_extract_digits(value)) <= 15


def _passes_luhn(digits: Sequence[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _looks_like_secret(value: str) -> bool:
    """Use length and digits to distinguish secrets (`password: x7k2m9qp`) from plain words (`password: required`)."""
    return len(value) >= 8 and (len(value) >= 24 or not _DIGITS.isdisjoint(value))
