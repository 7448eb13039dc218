"""Detect PII in a text: match candidates by regex, validate them, and adjust their scores using context words.

All patterns run in linear time. Their lookbehinds only skip start positions that would fail again.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

_CONTEXT_CHARS = 48
_CONTEXT_WEIGHT = 0.35
_CONTEXT_WORD = regex.compile(r"\p{L}+")
# Every supported PII type contains a digit or an at sign.
_PREFILTER_PATTERN = regex.compile(r"[0-9@]")

# Context words that suggest a number is not PII.
_NON_PII_WORDS = frozenset(
    {"build", "invoice", "isbn", "order", "serial", "sku", "tracking", "version"}
)
# Context words for each PII type, in English, German, French and Spanish.
_EMAIL_WORDS = frozenset({"email", "mail", "contact", "kontakt", "courriel", "correo"})
_ADDRESS_WORDS = frozenset({"ip", "host", "address", "adresse", "dirección"})
_CARD_WORDS = frozenset(
    {"card", "visa", "mastercard", "amex", "karte", "kreditkarte", "carte", "tarjeta"}
)
_PHONE_WORDS = frozenset(
    {"phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"}
)
_ACCOUNT_WORDS = frozenset({"iban", "account", "bank", "konto", "compte", "cuenta"})
_SSN_WORDS = frozenset({"ssn", "social", "taxpayer"})

_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IPV4 = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
_INTERNATIONAL_PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = regex.compile(
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,3})?)\b"
)
_LOCAL_PHONE = regex.compile(
    r"(?<![\w+.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})(?![\w-])"
)
_SSN = regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
_IPV6 = regex.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")


class Finding(NamedTuple):
    """A detected PII span with half-open code point offsets and a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """A PII detection rule. ``score`` is the base score of valid matches, and ``always`` bypasses the threshold."""

    kind: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float
    context: frozenset[str]
    always: bool = False


def passes_luhn(number: str) -> bool:
    """Return whether ``number`` passes the Luhn checksum used by payment cards."""
    digits = [int(digit) for digit in reversed(_digits(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether ``account`` has a valid IBAN length and mod-97 checksum."""
    iban = account.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _digits(number: str) -> str:
    return "".join(filter(str.isdigit, number))


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return bool(_digits(address)) and not ipaddress.IPv6Address(address).is_reserved
    except ValueError:
        return False


def _is_card(number: str) -> bool:
    return 16 <= len(_digits(number)) <= 19 and passes_luhn(number)


def _is_short_card(number: str) -> bool:
    return (
        13 <= len(_digits(number)) <= 15 and number[0] in "34" and passes_luhn(number)
    )


def _is_phone(number: str) -> bool:
    return 8 <= len(_digits(number)) <= 15


def _is_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


RECOGNIZERS = (
    Recognizer("email", _EMAIL, bool, 0.9, _EMAIL_WORDS, always=True),
    Recognizer("ip", _IPV4, _is_ipv4, 0.6, _ADDRESS_WORDS, always=True),
    Recognizer("card", _DIGIT_GROUPS, _is_card, 0.7, _CARD_WORDS, always=True),
    Recognizer(
        "phone", _INTERNATIONAL_PHONE, _is_phone, 0.6, _PHONE_WORDS, always=True
    ),
    Recognizer("iban", _IBAN, passes_mod_97, 0.9, _ACCOUNT_WORDS),
    Recognizer("short_card", _DIGIT_GROUPS, _is_short_card, 0.4, _CARD_WORDS),
    Recognizer("local_phone", _LOCAL_PHONE, _is_phone, 0.3, _PHONE_WORDS),
    Recognizer("ssn", _SSN, _is_ssn, 0.4, _SSN_WORDS),
    Recognizer("ipv6", _IPV6, _is_ipv6, 0.6, _ADDRESS_WORDS),
)


def findings(text: str, min_score: float) -> list[Finding]:
    """Return the PII findings in ``text``, in ``RECOGNIZERS`` order and then by position.

    For types subject to ``min_score``, a match is skipped if earlier findings fully cover it.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    pii_findings, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for finding in _find_valid_matches(recognizer, text):
            span = slice(finding.start, finding.end)
            if recognizer.always or (
                finding.score >= min_score and not all(covered[span])
            ):
                pii_findings.append(finding)
                covered[span] = b"\1" * (finding.end - finding.start)
    return pii_findings


def redacted(text: str, pii_findings: list[Finding]) -> str:
    """Replace each finding with a tag such as ``[EMAIL]``. Overlapping findings share the first one's tag."""
    parts, cursor = [], 0
    for finding in sorted(
        pii_findings, key=lambda finding: (finding.start, -finding.end)
    ):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


def _find_valid_matches(recognizer: Recognizer, text: str) -> Iterator[Finding]:
    for match in recognizer.pattern.finditer(text):
        if recognizer.confirms(match[0]):
            start, end = match.span()
            context = f"{text[max(0, start - _CONTEXT_CHARS) : start]} {text[end : end + _CONTEXT_CHARS]}"
            context_words = set(_CONTEXT_WORD.findall(context.lower()))
            context_signal = (
                1
                if context_words & recognizer.context
                else -1 if context_words & _NON_PII_WORDS else 0
            )
            score = min(
                1.0, max(0.0, recognizer.score + context_signal * _CONTEXT_WEIGHT)
            )
            yield Finding(recognizer.kind, start, end, round(score, 2))
