"""Regex patterns for standard PII formats, format-independent validation, and generators for data augmentation."""

import re
import string
from collections.abc import Iterator
from random import Random

PII_KINDS = ["email", "ip", "card", "phone"]
Finding = tuple[str, int, int]

# The possessive quantifiers and lookbehind don't affect what matches. They keep the search linear on long runs.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}
_CONTINUATION = re.compile(r"[0-9A-Za-z]|[-./,:][0-9]")
_DIGITS = re.compile("[0-9]+")
_OBFUSCATED_EMAIL = re.compile(
    r"[\w.%+-]+ ?(?:@|[\[({](?:at|AT)[\])}]) ?[\w-]+(?:\.[\w-]+)+"
)


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_valid(kind: str, text: str) -> bool:
    """Return whether the text is a valid value of the given PII kind, regardless of its separators."""
    if kind == "email":
        return _OBFUSCATED_EMAIL.fullmatch(text) is not None
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in _DIGITS.findall(text)]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    digits = _extract_digits(text)
    return len(digits) in _DIGIT_COUNTS[kind] and (
        kind == "phone" or _passes_luhn(digits)
    )


def is_standalone(text: str, start: int, end: int) -> bool:
    """Return whether a span is a complete value rather than part of a longer word or number."""
    before = text[max(start - 2, 0) : start]
    after = text[end : end + 2]
    return not (_CONTINUATION.match(before[::-1]) or _CONTINUATION.match(after))


def _find_emails(text: str) -> Iterator[Finding]:
    """Yield email spans by expanding from each @, since trying a local part at every offset would be quadratic."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        is_email = start < match.start() and match[0] != "@"
        if is_email:
            yield "email", start, match.end()
        min_start = match.end() if is_email else match.start() + 1


def find_pattern_spans(text: str) -> list[Finding]:
    """Find the leftmost, non-overlapping matches of each kind and return the valid ones, by kind and then start."""
    findings = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern in _NUMBER_PATTERNS.items():
            findings += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(kind, match[0])
            ]
    return findings


def generate_format_variant(kind: str, value: str, rng: Random) -> str:
    """Rewrite a standard-format value in another common format, usually one that the detection patterns miss."""
    digits = _extract_digits(value)
    if kind == "email":
        return value.replace(
            "@", rng.choice(["[at]", " [at] ", "(at)", " (at) ", " @ "])
        )
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", "(.)"]))
    if kind == "card":
        return rng.choice(" -./").join(re.findall(".{1,4}", digits))
    area, exchange, line = re.fullmatch(".*(...)(...)(....)", digits.zfill(10)).groups()
    return rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}"]).format(
        area, exchange, line
    )


# Templates for numbers and bracketed words that are not PII. Each 9 is a placeholder for any digit.
_NON_PII_FORMATS = [
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "99999999",
    "9999999999",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99:99",
    "9999-9999",
    "999-999",
    "9.9",
    "9.99.9",
    "$9,999.99",
    "999,999,999",
    "999 999 999",
    "(9999)",
    "[99]",
    "(or)",
    "[sic]",
    "@home",
]


def generate_non_pii_value(rng: Random) -> str:
    """Generate a date, amount, count or similar hard negative, so the tagger learns that not every number is PII."""
    return re.sub(
        "9", lambda _: rng.choice(string.digits), rng.choice(_NON_PII_FORMATS)
    )
