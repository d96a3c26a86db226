"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator

PII_TYPES = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not change the matches; it avoids retrying at every digit of a long run.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return ``(pii_type, start, end)`` spans sorted by start, then in ``PII_TYPES`` order.

    For each type, find the leftmost non-overlapping matches and drop those that fail validation:
    IP octets up to 255, 12 to 19 card digits with a valid Luhn checksum, 9 to 15 phone digits.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, is_card),
            ("phone", _PHONE, _is_phone),
        )
        for pii_type, pattern, is_valid in detectors:
            spans += [
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span[1])


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and scan back from its ``@``, in linear time regardless of word length."""
    prev_email_end = prev_domain_start = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(prev_email_end, prev_domain_start)
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        prev_domain_start = domain.start()
        if start < domain.start():
            prev_email_end = domain.end()
            yield "email", start, prev_email_end


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def is_card(match: str) -> bool:
    """Return whether the string has 12 to 19 digits with a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
