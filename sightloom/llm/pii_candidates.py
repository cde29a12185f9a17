"""PII candidate span generation and feature extraction for classifying the candidates.

Every search in this module runs in linear time, even on adversarial input.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "bank_account", "birth_date", "secret")


class Span(NamedTuple):
    """A labelled half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


_MAILBOX_CHARACTER = re.compile(r"[A-Za-z0-9._%+-]")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT_PATTERN = r"(?: ?[\[(<{]at[\])>}] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[(<{]dot[\])>}] ?| dot |\.)"
_DOMAIN_LABEL_PATTERN = r"[\w-]{1,63}+"

# These patterns favour recall over precision. A capture group, if present, is the candidate span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,5}}",
        ),
        ("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}+(?![\w:])"),
        ("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
        (
            "card",
            r"(?<![0-9])(?=([0-9]{4}(?:(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{5}))(?![0-9]))",
        ),
        ("phone", r"(?<![\w+(])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
        (
            "phone",
            r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        ),
        ("phone", r"\+[0-9](?:[ ()./-]{0,2}[0-9]){8,14}?(?![0-9])"),
        ("national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
        (
            "bank_account",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        (
            "birth_date",
            r"(?<![0-9])[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+(?![0-9])",
        ),
        ("secret", r"[:=] {0,2}[\"']?([^\s\"',;]{5,}[^\s\"',;.])"),
        # The pattern above matches a whole URL as one value, so match its parameters separately.
        ("secret", r"[?&#][\w.-]++=([^\s\"',;&]{5,}[^\s\"',;&.])"),
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,200}+[0-9]|A[KS]IA)[A-Za-z0-9_+/-]{16,}+",
        ),
    )
]

# Every span falls within a line that matches this pattern, so all other lines can be skipped.
PREFILTER_PATTERN = (
    r"[0-9@:=]|A[KS]IA|"
    r"[\[(<{][Aa][Tt][\])>}]| [Aa][Tt] [^ .]+(?:\.[^ \n]| ?[\[(<{ ][Dd][Oo][Tt])"
)

# Context keywords that suggest the kind of a nearby value. The last two groups indicate non-PII.
_CUE_PATTERNS = [
    re.compile(rf"(?<![a-z])(?:{keywords})(?![a-z])")
    for keywords in (
        "e-?mail|mail|contact|write|reach",
        "ip|ipv6|host|client|address",
        "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
        "phone|tel|telephone|telefon|teléfono|téléphone|call|mobile|cell|fax",
        "ssn|social security|national id|taxpayer",
        "iban|account|konto|compte|cuenta|transfer",
        "born|birth|birthday|dob|geboren|née?|nacid[oa]",
        "password|passwd|pwd|passwort|secret|token|key|apikey|bearer|auth",
        "order|invoice|tracking|isbn|serial|ticket|part|ref|id|timestamp",
        "commit|sha|md5|checksum|hash|uuid|version|published|updated|total|price|color|file|url",
    )
]
_CUE_WINDOW = 32

# Access key prefixes of widely used services.
_KEY_PREFIX = re.compile(r"A[KS]IA|gh[pous]_|xox[abp]-|sk[-_]|AIza|eyJ")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_NUMBER_BEFORE = re.compile(r"[0-9+][ ()./:-]{0,2}$")
_NUMBER_AFTER = re.compile(r"[ ()./:-]{0,2}[0-9]")


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return "".join(_DIGIT_GROUP.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces. A valid IBAN has remainder 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def base_spans(text: str) -> list[Span]:
    """Detect PII by format alone, returning each kind's leftmost matches that pass validation."""

    def is_valid_ipv4(value: str) -> bool:
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(
            len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
        )

    def is_valid_card(value: str) -> bool:
        return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)

    detectors = (
        ("ip", _DOTTED_QUAD, is_valid_ipv4),
        ("card", _DIGIT_RUN, is_valid_card),
        (
            "phone",
            _INTERNATIONAL_PHONE,
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_find_emails(text), *numeric_spans]


def generate_candidates(text: str) -> list[Span]:
    """Return the distinct candidate spans. They may overlap or share a range across kinds."""
    candidates = {}
    prefilter = re.compile(PREFILTER_PATTERN)
    position = 0
    while match := prefilter.search(text, position):
        line_start = text.rfind("\n", 0, match.start()) + 1
        position = text.find("\n", match.start()) + 1 or len(text)
        for kind, pattern in _CANDIDATE_PATTERNS:
            for candidate in pattern.finditer(text, line_start, position):
                candidates[Span(kind, *candidate.span(pattern.groups))] = None
    return list(candidates)


def extract_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CUE_WINDOW) : span.start].lower()
    right_context = text[span.end : span.end + _CUE_WINDOW].lower()
    group_sizes = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]
    compact = value.replace(" ", "")
    is_iban_like = len(compact) <= 34 and compact.isascii() and compact.isalnum()
    char_predicates = (
        str.isdigit,
        str.isupper,
        str.islower,
        "0123456789abcdef".__contains__,
    )
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(set(value)),
        *(sum(map(predicate, value)) / len(value) for predicate in char_predicates),
        *(value.count(separator) for separator in (*" -./:_(+@[", " at ", " dot ")),
        *(
            sum(group_sizes),
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        int(value[0]) if value[0] in "0123456789" else -1,
        passes_luhn(extract_digits(value)),
        is_iban_like and iban_remainder(compact) == 1,
        span.kind == "ip" and _is_ipv6(value),
        bool(_KEY_PREFIX.match(value)),
        bool(_NUMBER_BEFORE.search(left_context)),
        bool(_NUMBER_AFTER.match(right_context)),
        *(
            left_context[-1:].isalnum(),
            right_context[:1].isalnum(),
            left_context.rstrip("\"' ").endswith(("=", ":")),
        ),
        *(_cue_distance(cue, left_context) for cue in _CUE_PATTERNS),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each @, which avoids quadratic time on long words."""
    previous_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > previous_end and _MAILBOX_CHARACTER.match(text, start - 1):
            start -= 1
        if start < domain.start():
            previous_end = domain.end()
            yield Span("email", start, previous_end)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _cue_distance(cue: re.Pattern, left_context: str) -> int:
    return min(
        (len(left_context) - match.end() for match in cue.finditer(left_context)),
        default=_CUE_WINDOW,
    )
