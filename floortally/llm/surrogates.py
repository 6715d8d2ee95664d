"""Keyed, format-preserving surrogates for pseudonymizing entities."""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import zip_longest

from floortally.llm.entities import (
    GIVEN_NAMES,
    LISTED_NAMES,
    NUMBER_KINDS,
    SECRET_PREFIXES,
    WEB_TOKEN_PREFIX,
)

MAX_FORMAT_PRESERVING_ATTEMPTS = 8

# Each character is replaced by one of the same class: a digit, or a vowel or consonant of the same script.
_CHAR_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуя",
    "бвгдзклмнпрстфхш",
    "αεηιουω",
    "βγδθκλμνπρστφχ",
)
_SCRIPT_VOWELS = {"LATIN": "aeiou", "CYRILLIC": "аеиоуя", "GREEK": "αεηιουω"}
_HEX_DIGITS = "0123456789abcdef"
# Name suffixes that indicate gender.
_GENDERED_ENDINGS = {
    "given_name": "ette ine a e o us а я ий ος ης ας α η".split(),
    "family_name": "ова ева ина ская ов ев ин ский ova eva ska ov ev ski ος ης ας ου η".split(),
}


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded by a key and a context. Unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._seed = hmac.digest(key, repr(context).encode(), "sha256")
        self._throws = 0

    def choose(self, options: Sequence):
        self._throws += 1
        digest = hashlib.blake2b(
            self._throws.to_bytes(8, "big"), key=self._seed, digest_size=8
        ).digest()
        return options[int.from_bytes(digest, "big") % len(options)]


def generate_surrogate(key: bytes, kind: str, identity: str, attempt: int = 0) -> str:
    """Generate a surrogate of the same kind, script and format. Each attempt produces a new candidate.

    A format may have too few values for all its entities, so surrogates grow longer from attempt
    ``MAX_FORMAT_PRESERVING_ATTEMPTS`` onwards. A listed given name maps to the next in a keyed permutation
    of its list. On the first attempt, names in an email address use their own first-attempt surrogates.
    """
    if kind == "given_name" and identity in LISTED_NAMES:
        return _next_given_name(key, identity)
    if kind.endswith("_name"):
        return _generate_name(key, kind, identity, attempt)
    rng = _KeyedRandom(key, kind, identity, attempt)
    extra_length = _extra_length(attempt)

    def randomize(value: str) -> str:
        pad_char = next(filter(str.isalnum, value), "0")
        return _randomize_chars(
            rng, value + pad_char * extra_length, hexadecimal=kind in ("ipv6", "secret")
        )

    if kind == "email":
        local_part, _, host = identity.rpartition("@")
        domain, _, tld = host.rpartition(".")
        local_part = (
            randomize(local_part)
            if attempt
            else _generate_email_local_part(key, rng, local_part)
        )
        return f"{local_part}@{_randomize_chars(_KeyedRandom(key, 'host', host), domain)}.{tld}"
    if kind == "ipv4":
        ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        octet_ranges = (
            range(128 << extra_length) if extra_length else ranges_by_length[len(octet)]
            for octet in identity.split(".")
        )
        return ".".join(str(rng.choose(values)) for values in octet_ranges)
    if kind == "card":
        payload = identity[0] + randomize(identity[1:-1])
        return payload + str(
            (luhn_remainder(identity) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        country = identity[:2]
        account = randomize(identity[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    prefix = next(
        (
            prefix
            for prefix in (*SECRET_PREFIXES, WEB_TOKEN_PREFIX)
            if identity.startswith(prefix)
        ),
        "",
    )
    return prefix + randomize(identity.removeprefix(prefix))


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators and letter case to the surrogate."""
    if kind in NUMBER_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if character.isalnum() else character
            for character in mention
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip_longest(mention, surrogate, fillvalue="")
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _next_given_name(key: bytes, identity: str) -> str:
    candidates = (name.lower() for name in GIVEN_NAMES[LISTED_NAMES[identity]])
    permuted_names = sorted(
        candidates, key=lambda name: hmac.digest(key, name.encode(), "sha256")
    )
    return permuted_names[(permuted_names.index(identity) + 1) % len(permuted_names)]


def _generate_name(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Randomize the stem and preserve the gendered suffix, so relatives' names still share a stem."""
    suffix = next(
        (suffix for suffix in _GENDERED_ENDINGS[kind] if identity[1:].endswith(suffix)),
        "",
    )
    stem = identity.removesuffix(suffix)
    return (
        _randomize_chars(
            _KeyedRandom(key, kind, stem, attempt),
            stem + stem[0] * _extra_length(attempt),
        )
        + suffix
    )


def _generate_email_local_part(key: bytes, rng: _KeyedRandom, local_part: str) -> str:
    """Replace listed names and the first of multiple words as given names, and all other words as family names."""
    tokens = re.split(r"([^\W\d_]+)", local_part)
    for i in range(1, len(tokens), 2):
        is_given_name = tokens[i] in LISTED_NAMES or (i == 1 and len(tokens) > 3)
        tokens[i] = generate_surrogate(
            key, "given_name" if is_given_name else "family_name", tokens[i]
        )
    tokens[::2] = [_randomize_chars(rng, separator) for separator in tokens[::2]]
    surrogate = "".join(tokens)
    return (
        unicodedata.normalize("NFD", surrogate).encode("ascii", "ignore").decode()
        if local_part.isascii()
        else surrogate
    )


def _extra_length(attempt: int) -> int:
    return max(attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS, 0)


def _randomize_chars(rng: _KeyedRandom, value: str, hexadecimal: bool = False) -> str:
    if hexadecimal and not value.lower().strip(_HEX_DIGITS + ":-"):
        digits = _HEX_DIGITS.upper() if value.isupper() else _HEX_DIGITS
        return "".join(
            rng.choose(digits) if character.isalnum() else character
            for character in value
        )
    replacements = (
        rng.choose(_get_char_class(character.lower()[0])) for character in value
    )
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, replacements)
    )


def _get_char_class(character: str) -> Sequence[str]:
    if not character.isalnum():
        return character
    base_char = unicodedata.normalize("NFD", character)[0]
    script = unicodedata.name(character, "").partition(" ")[0]
    if char_class := next(
        (members for members in _CHAR_CLASSES if base_char in members),
        _SCRIPT_VOWELS.get(script),
    ):
        return char_class
    # For other scripts, fall back to nearby code points in the same Unicode category.
    nearby_chars = map(chr, range(ord(character) & ~63, (ord(character) | 63) + 1))
    return [
        candidate
        for candidate in nearby_chars
        if unicodedata.category(candidate) == unicodedata.category(character)
    ]
