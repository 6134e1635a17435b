"""Keyed PII surrogates that preserve entity type, gender, script and format."""

import hmac
import itertools
import unicodedata
from collections.abc import Iterator, Sequence

from cirrolake.llm.entities import GIVEN_NAMES, iban_remainder

# After this many collisions, treat the format's value space as saturated and generate longer surrogates.
PLAIN_ATTEMPTS = 4

# Vowels and consonants by script, used to generate pronounceable words.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыэюя", "бвгдзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρτφχ"),
}

# Name suffixes that indicate gender, longest first. Surrogates preserve them.
GENDERED_ENDINGS = (
    "ская ский ова ева ина ska ski ová ов ев ин ος ης ας ου a а я α η".split()
)


class _KeyedRandom:
    """An HMAC-based PRNG that is deterministic for a key and context, and unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._numbers = self._stream(key, "\0".join(map(str, context)))

    @staticmethod
    def _stream(key: bytes, context: str) -> Iterator[int]:
        for counter in itertools.count():
            digest = hmac.digest(key, f"{counter}\0{context}".encode(), "sha256")
            yield from map(int.from_bytes, itertools.batched(digest, 4))

    def choose[T](self, options: Sequence[T]) -> T:
        return options[next(self._numbers) % len(options)]

    def like(self, text: str) -> str:
        """Replace each digit, vowel and consonant with a random character of the same class and script."""
        return "".join(
            self.choose(_similar_characters(character)) for character in text
        )


def _similar_characters(character: str) -> Sequence[str]:
    if character.isdecimal():
        return [chr(ord(character) - int(character) + digit) for digit in range(10)]
    if not character.isalpha():
        return character
    script = _unicode_script(character)
    if script in ALPHABETS:
        vowels, consonants = ALPHABETS[script]
        return (
            vowels
            if unicodedata.normalize("NFD", character.lower())[0] in vowels
            else consonants
        )
    candidates = map(chr, range(ord(character) & ~63, (ord(character) | 63) + 1))
    category = unicodedata.category(character)
    return [
        char
        for char in candidates
        if unicodedata.category(char) == category and _unicode_script(char) == script
    ]


def _unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a card number with a valid check digit."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def _surrogate_given_name(key: bytes, name: str) -> str:
    """Return the next name of the same script and gender in a keyed order, so the mapping is one-to-one."""
    candidates = next(names for names in GIVEN_NAMES.values() if name in names)
    shuffled = sorted(
        candidates, key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256")
    )
    return shuffled[(shuffled.index(name) + 1) % len(shuffled)]


def _surrogate_hextet(rng: _KeyedRandom, hextet: str) -> str:
    """Generate an IPv6 hextet of the same length. Zero is preserved so the address compresses the same way."""
    return (
        hextet
        if hextet == "0"
        else f"{rng.choose(range(16 ** (len(hextet) - 1), 16 ** len(hextet))):x}"
    )


def _match_ipv6_format(mention: str, replacement: str) -> str:
    """Apply the mention's padding and zero compression if both addresses have the same number of zero hextets."""
    hextets = mention.split(":")
    new_hextets = [hextet for hextet in replacement.split(":") if hextet != "0"]
    if len(new_hextets) != sum(1 for hextet in hextets if hextet.strip("0")):
        return replacement
    return ":".join(
        new_hextets.pop(0).zfill(len(hextet)) if hextet.strip("0") else hextet
        for hextet in hextets
    )


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate the surrogate for an entity. Increment ``attempt`` to resample after a collision."""
    rng = _KeyedRandom(key, kind, value, attempt)
    padding = max(attempt - PLAIN_ATTEMPTS + 1, 0)
    match kind:
        case "given_name":
            return _surrogate_given_name(key, value)
        case "name":
            suffix = next(
                (ending for ending in GENDERED_ENDINGS if value[2:].endswith(ending)),
                "",
            )
            stem = value.removesuffix(suffix)
            return (rng.like(stem + stem[-2:] * padding) + suffix).capitalize()
        case "email":
            user, _, domain = value.rpartition("@")
            host, dot, tld = domain.rpartition(".")
            return f"{rng.like(user + '0' * padding)}@{_KeyedRandom(key, 'host', host).like(host)}{dot}{tld}"
        case "ipv4":
            ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
            octet_ranges = (
                range(256) if padding else ranges_by_width[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.choose(options)) for options in octet_ranges)
        case "ipv6":
            return ":".join(
                _surrogate_hextet(rng, "ffff" if padding else hextet)
                for hextet in value.split(":")
            )
        case "card":
            payload = value[0] + rng.like(value[1:-1] + "0" * padding)
            return payload + str(
                (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
            )
        case "iban":
            account = rng.like(value[4:] + "0" * padding).upper()
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case _:
            trunk_prefix = "0" if value[0] == "0" else ""
            return (
                trunk_prefix
                + rng.choose("2345678")
                + rng.like(value[len(trunk_prefix) + 1 :] + "0" * padding)
            )


def match_mention_format(mention: str, kind: str, replacement: str) -> str:
    """Format a surrogate with the case and separators of the mention it replaces."""
    if kind == "ipv6":
        replacement = _match_ipv6_format(mention, replacement)
    if kind in ("given_name", "name", "ipv4", "ipv6"):
        return replacement.upper() if mention.isupper() else replacement
    if kind == "email":
        char_pairs = itertools.zip_longest(replacement, mention, fillvalue="")
        return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)
    characters = iter(replacement)
    return "".join(
        [next(characters) if old.isalnum() else old for old in mention]
    ) + "".join(characters)
