"""Detection of personally identifiable information (PII) and credentials in text.

Numbers must pass checksum or range validation. A name requires a title, an introduction phrase, a
known given name or a matching email address. This avoids false positives on order numbers and
ordinary capitalised words.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from homeledger.llm.names import (
    FAMILY,
    GIVEN,
    INTRODUCTIONS,
    GIVEN_NAME_TO_KIND,
    TITLES,
)

_SECRET_LABELS = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
# Documented prefixes of widely used access keys.
_KEY_PREFIXES = r"(?:AKIA|ASIA|AIza|gh[opsur]_|sk_live_|sk-|xox[abps]-)"
_STREET_TYPES = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Ct|Way|Place)"
)
_INTRODUCTION_PHRASES = f"(?i:{'|'.join(INTRODUCTIONS)})"
_NUMBER_START = r"(?<![0-9A-Za-z]) (?<!\d[.-])"
_NUMBER_END = r"(?![0-9A-Za-z] | [.-]\d)"

# Regex for each entity kind, in order of precedence. The matched group is the span to replace.
_PATTERNS = {
    "email": r"""(?u: (?<![\w.%+-])
        ( [\w.%+-]{1,64} @ [\w-]{1,63} (?:\.[\w-]{1,63}){0,8} ) \.[^\W\d_]{2} )""",
    "secret": rf"""
        {_SECRET_LABELS} ["']? [ ]{{0,3}} [:=] [ ]{{0,3}}
        (?: ["'] ([^\s"']{{8,}}) ["'] | (?=[\w+/-]{{0,64}}\d) ([\w+/-]{{8,}}) )
        | \b {_KEY_PREFIXES} (?=[\w-]{{0,64}}[\dA-Z]) ([\w-]{{16,}})
        | \b (?:Bearer[ ])? eyJ ( [\w-]{{8,4096}} (?:\.[\w-]{{8,4096}}){{2}} )
        | \b Bearer [ ] (?=[\w+/~-]{{0,64}}\d) ( [\w+/~-]{{16,}} (?:\.[\w+/~-]+)* )
        | :// [\w.%+-]{{1,64}} : ([^\s/@]{{1,128}}) @
        | PRIVATE[ ]KEY----- \s+ ( [\w+/=]{{16,}} (?:\r?\n[\w+/=]+)* )""",
    "iban": r"\b ( [A-Z]{2}\d\d (?:[ ]?[A-Z\d]{4}){2,7} (?:[ ]?\d{1,3})? ) \b",
    "card": _NUMBER_START
    + r"( \d{13,19} | \d{4} (?:[ -]\d{4}){3} | \d{4} [ -]\d{6} [ -]\d{5} )"
    + _NUMBER_END,
    "ssn": _NUMBER_START
    + r"( (?!000|666|9)\d{3} - (?!00)\d\d - (?!0000)\d{4} )"
    + _NUMBER_END,
    "ipv4": r"(?<![0-9A-Za-z]) (?<!\d\.) ( \d{1,3} (?:\.\d{1,3}){3} ) (?![0-9A-Za-z] | \.\d)",
    "ipv6": r"(?<![\w:]) ( [\da-fA-F]{4} (?::[\da-fA-F]{0,4}){2,7} ) (?![\w:])",
    "phone": _NUMBER_START
    + r"""(?: (?:\+?1[ .-]?)? ( (?:\(\d{3}\)[ ]? | \d{3}[.-]) \d{3} [ .-] \d{4} )
        | \+ (?:\d{1,3}[ .-] | [17] | \d\d)
          ( (?:\(\d{1,4}\)[ ]?)? \d{1,12} (?:[ .-]\d{2,8}){0,4} ) )"""
    + _NUMBER_END,
    "street": _NUMBER_START
    + rf"( \d{{1,5}} (?:[ ][A-Z][a-z]+){{1,3}} ) [ ] {_STREET_TYPES} \b",
}
_IDENTIFIER_REGEXES = {
    kind: re.compile(pattern, re.ASCII | re.VERBOSE)
    for kind, pattern in _PATTERNS.items()
}

# Cheap prefilters in RE2 syntax. A text that does not match cannot contain that entity kind.
PREFILTER_PATTERNS = {
    "email": "@",
    "secret": rf"{_SECRET_LABELS}|{_KEY_PREFIXES}|eyJ|Bearer |://[^\s/@]+@|PRIVATE KEY-",
    "iban": r"[A-Z]{2}\d\d",
    "card": r"\d{4}[ -]?\d{4}",
    "ssn": r"\d-\d\d-\d",
    "ipv4": r"\d\.\d+\.\d",
    "ipv6": r"[\da-fA-F]{4}:[\da-fA-F]{0,4}:",
    "phone": r"\+\d|\d[ .-]\d{4}",
    "street": rf"[a-z] {_STREET_TYPES}\b",
    "name": rf"(?:{'|'.join([*TITLES, *GIVEN_NAME_TO_KIND, _INTRODUCTION_PHRASES])})\.? \p{{Lu}}"
    r"|[._][^\s.@\d]{2,}\d*@",
}

# Issuer identification number (IIN) prefixes of the major card networks.
_CARD_PREFIX_REGEX = re.compile(
    r"222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[4-7]|4|5[1-5]|6011|62|64[4-9]|65"
)
_WORD_REGEX = re.compile(r"[^\W\d_]+(?:(?:-|['’](?!s\b))[^\W\d_]+)*")
_NEXT_WORD_REGEX = re.compile(rf" (?:[^\W\d_]\. )?({_WORD_REGEX.pattern})")
_INTRODUCTION_REGEX = re.compile(rf"\b{_INTRODUCTION_PHRASES}")
_EMAIL_NAME_REGEX = re.compile(r"\b([^\W\d_]{2,32})[._]([^\W\d_]{2,32})\d{0,4}@")


class Mention(NamedTuple):
    """An entity's character span in a text. All mentions of an entity share the same ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str, kinds=tuple(PREFILTER_PATTERNS)) -> list[Mention]:
    """Return the mentions of ``kinds`` in ``text`` in order, keeping the first of any overlap."""
    candidates = list(_find_name_mentions(text)) if "name" in kinds else []
    for kind in (kind for kind in _IDENTIFIER_REGEXES if kind in kinds):
        for match in _IDENTIFIER_REGEXES[kind].finditer(text):
            if value := _normalize_entity_value(kind, match[match.lastindex]):
                candidates.append(Mention(*match.span(match.lastindex), kind, value))
    mentions: list[Mention] = []
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if not mentions or mentions[-1].end <= mention.start:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(sum(divmod(int(d) << (n & 1), 10)) for n, d in enumerate(reversed(digits)))
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalize_entity_value(kind: str, raw_value: str) -> str | None:
    """Normalize an entity's case and separators, or return ``None`` if it fails validation."""
    if kind in ("email", "secret", "street"):
        return raw_value if kind == "secret" else raw_value.lower()
    if kind in ("ipv4", "ipv6"):
        try:
            return str(ipaddress.ip_address(raw_value))
        except ValueError:
            return None
    cleaned = "".join(filter(str.isalnum, raw_value))
    if kind == "card":
        return (
            cleaned
            if _CARD_PREFIX_REGEX.match(cleaned) and luhn_remainder(cleaned) == 0
            else None
        )
    if kind == "iban":
        return cleaned if iban_remainder(cleaned) == 1 else None
    return cleaned if 7 <= len(cleaned) <= 14 else None


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every capitalised occurrence of each part of the names detected in ``text``."""
    part_to_kind: dict[str, str] = {}
    for parts, default_kinds in _find_introduced_names(text):
        for part, default_kind in zip(parts, default_kinds, strict=False):
            part_to_kind.setdefault(
                part.lower(), GIVEN_NAME_TO_KIND.get(part, default_kind)
            )
    for word in _WORD_REGEX.finditer(text) if part_to_kind else ():
        if word[0][0].isupper() and (kind := part_to_kind.get(word[0].lower())):
            yield Mention(*word.span(), kind, word[0].lower())


def _find_introduced_names(text: str) -> Iterator[tuple[list[str], list[str]]]:
    """Yield each name's parts, with default kinds for parts that are not known given names."""
    email_names = {
        (given.lower(), family.lower())
        for given, family in _EMAIL_NAME_REGEX.findall(text)
    }
    for word in _WORD_REGEX.finditer(text):
        if word[0] in TITLES:
            parts = _next_capitalised_words(
                text, word.end() + text.startswith(".", word.end())
            )
            yield parts, [TITLES[word[0]], FAMILY][-len(parts) :]
        elif word[0][0].isupper():
            parts = list(
                dict.fromkeys([word[0], *_next_capitalised_words(text, word.end())[:1]])
            )
            matches_email = tuple(map(str.lower, parts)) in email_names
            if len(parts) > 1 and (word[0] in GIVEN_NAME_TO_KIND or matches_email):
                yield parts, [GIVEN, FAMILY]
    for introduction in _INTRODUCTION_REGEX.finditer(text):
        yield _next_capitalised_words(text, introduction.end()), [GIVEN, FAMILY]


def _next_capitalised_words(text: str, position: int) -> list[str]:
    """Return up to two capitalised words that follow ``position``, skipping a middle initial."""
    words: list[str] = []
    while len(words) < 2 and (match := _NEXT_WORD_REGEX.match(text, position)):
        if not match[1][0].isupper() or len(match[1]) < 2 or match[1] in TITLES:
            break
        words.append(match[1])
        position = match.end()
    return words
