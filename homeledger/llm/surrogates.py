"""Format-preserving surrogate values for PII, generated deterministically from a secret key."""

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import count

from homeledger.llm.entities import iban_remainder, luhn_remainder
from homeledger.llm.names import FAMILY, FEMALE, GIVEN, MALE, SCRIPTS, get_script_name

NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)

# After this many collisions the format's value space is likely running out, so allow longer values.
_FORMAT_PRESERVING_ATTEMPTS = 6
_NAME_LIST_ATTEMPTS = 2
_OCTET_RANGES_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


class _KeyedRandom:
    """A deterministic HMAC-based random generator seeded by the key and ``context``."""

    def __init__(self, key: bytes, *context):
        self._seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        self._steps = count()

    def pick(self, choices: Sequence):
        digest = hmac.digest(self._seed, next(self._steps).to_bytes(8), "sha256")
        return choices[int.from_bytes(digest) % len(choices)]

    def like(self, text: str, is_hexadecimal: bool = False) -> str:
        """Randomize digits and letters, preserving each character's class, script and case."""
        return "".join(
            self.pick(_get_replacement_characters(char, is_hexadecimal))
            for char in text
        )

    def spoken(self, words: str) -> str:
        """Generate pronounceable Latin text with the same vowel/consonant pattern as ``words``."""
        latin = SCRIPTS["LATIN"]
        choices = {" ": " "} | dict.fromkeys(latin.vowels, latin.vowels)
        return "".join(self.pick(choices.get(char, latin.consonants)) for char in words)


def propose_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return the candidate surrogate for an entity's value on the given zero-based ``attempt``."""
    rng = _KeyedRandom(key, kind, value, attempt)
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, attempt)
    padding = "0" * max(0, attempt - _FORMAT_PRESERVING_ATTEMPTS + 1)
    if kind == "email":
        local_part, _, domain = value.partition("@")
        return f"{rng.like(local_part + padding)}@{_KeyedRandom(key, 'domain', domain).like(domain)}"
    if kind == "card":
        payload = value[:4] + rng.like(value[4:-1] + padding)
        return payload + str(-luhn_remainder(payload + "0") % 10)
    if kind == "iban":
        country = value[:2]
        account = rng.like(value[4:] + padding)
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    if kind == "ssn":
        area, group, serial = (rng.pick(range(1, end)) for end in (666, 100, 10_000))
        return f"{area:03d}{group:02d}{serial:04d}{rng.like(padding)}"
    if kind == "ipv4":
        octet_ranges = [
            range(256) if padding else _OCTET_RANGES_BY_DIGITS[len(octet)]
            for octet in value.split(".")
        ]
        return ".".join(str(rng.pick(octet_range)) for octet_range in octet_ranges)
    if kind == "ipv6":
        groups = [
            int(group, 16) for group in ipaddress.IPv6Address(value).exploded.split(":")
        ]
        random_groups = [
            group and rng.pick(range(0x1000, 0x10000)) for group in [1, *groups[1:]]
        ]
        return str(
            ipaddress.IPv6Address(":".join(f"{group:x}" for group in random_groups))
        )
    if kind == "phone":
        return ("0" if value[0] == "0" else rng.pick("23456789")) + rng.like(
            value[1:] + padding
        )
    if kind == "street":
        house_number, _, street_name = value.partition(" ")
        return f"{rng.pick('123456789')}{rng.like(house_number[1:] + padding)} {rng.spoken(street_name)}"
    return rng.like(value + padding, is_hexadecimal=set(value) <= set(string.hexdigits))


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format ``surrogate`` with the casing and separators of the ``original`` mention."""
    if kind in ("card", "iban", "phone", "ssn"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if c.isalnum() else c for c in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.capitalize()
    char_pairs = zip(surrogate, original.ljust(len(surrogate)), strict=False)
    return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)


def _generate_name(rng: _KeyedRandom, kind: str, value: str, attempt: int) -> str:
    """Pick a common given name on early attempts, or else build syllables plus a matching suffix."""
    script = SCRIPTS.get(get_script_name(value[0]))
    if script is None:
        return rng.like(value + value[0] * attempt)
    if kind in script.given_names and attempt < _NAME_LIST_ATTEMPTS:
        return rng.pick(script.given_names[kind]).lower()
    pattern = [
        script.consonants,
        *[script.vowels, script.consonants] * (1 + (attempt + 1) // 2),
    ]
    is_feminine = kind == FAMILY and value.endswith(script.feminine)
    suffix = script.feminine[0] if is_feminine else script.endings[kind]
    return "".join(map(rng.pick, pattern)) + suffix


@cache
def _get_replacement_characters(sign: str, is_hexadecimal: bool) -> str:
    if not sign.isalnum():
        return sign
    if sign in string.digits:
        return string.digits
    if script := SCRIPTS.get(get_script_name(sign)):
        letters = "abcdef" if is_hexadecimal else script.consonants + script.vowels
        return letters.upper() if sign.isupper() else letters
    block_start = ord(sign) & ~0x7F
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 0x80))
        if get_script_name(candidate) == get_script_name(sign)
        and unicodedata.category(candidate) == unicodedata.category(sign)
    )
