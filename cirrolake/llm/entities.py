"""Detect personally identifiable information (PII) in text: contact details, account numbers and person names."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sofia Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Edward George Hans Henry Jacques James Javier John "
        "Joseph Juan Klaus Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra "
    "г-н г-жа господин госпожа κύριος κυρία"
).split()

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
)

# Salutations, matched only before a known given name.
GREETINGS = (
    "Dear Hello Hi Liebe Lieber Hallo Cher Chère Bonjour Querida Querido Hola".split()
)

# Surname particles. These are excluded from mentions, so they are left unchanged.
NAME_PARTICLES = "da de del della den der di du la le van von".split()

# Russian surnames: the masculine form followed by a gender, number or case suffix.
_INFLECTED_SURNAME_RE = regex.compile(
    r"(?i)(\p{L}{2,}(?:ов|ев|ин))(?:а|е|у|ы|ой|ым|ых|ыми)"
)

_HEXTET_PATTERN = r"[0-9a-fA-F]{1,4}"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IDENTIFIER_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?\b",
    "ipv6": (
        rf"(?<![\w:])(?:(?:{_HEXTET_PATTERN}:){{7}}|(?:[23][0-9a-fA-F]{{2}}|[fF][c-fC-F][0-9a-fA-F])[0-9a-fA-F]"
        rf"(?::{_HEXTET_PATTERN}){{0,5}}::(?:{_HEXTET_PATTERN}:){{0,5}}){_HEXTET_PATTERN}(?![\w:]|\.\d)"
    ),
    "ipv4": rf"(?<!\w)(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\w|\.\d)",
    "card": r"(?<![\w+])(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)",
    "phone": (
        r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(?\d\)?){7,12}"
        r"|(?<!\d[ .,/-])(?:(?:[2-9]\d\d |0[1-9]\d{1,2}[ /-]\d?)\d{3}[ -]\d{4}|0[1-9](?:[ .]\d\d){4})"
        r"(?![ .,/-]\d))(?!\w)"
    ),
}
_IDENTIFIER_RE = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _IDENTIFIER_PATTERNS.items())
)
_CALLING_CODE_RE = re.compile(r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)[ .-]?")

_ALL_GIVEN_NAMES = frozenset(name for names in GIVEN_NAMES.values() for name in names)
_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
_NAME_WORD_RE = regex.compile(rf"\b(?:{_NAME_PATTERN}|\p{{Lu}}{{2,}})\b")
_NEXT_NAME_PATTERN = (
    rf"(?:(?: (?:{'|'.join(NAME_PARTICLES)})){{0,2}}[ -]{_NAME_PATTERN})"
)
_GIVEN_NAME_PATTERN = "|".join(sorted(_ALL_GIVEN_NAMES))
_NAME_CUE_PATTERN = "|".join(
    f"[{cue[0]}{cue[0].upper()}]{cue[1:]}" for cue in (*TITLES, *INTRODUCTIONS)
)
_GREETING_PATTERN = "|".join(GREETINGS)
_PERSON_RE = regex.compile(
    rf"\b(?:(?:(?:{_NAME_CUE_PATTERN})\.? )+(?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}(?P<names>{_NAME_PATTERN}{_NEXT_NAME_PATTERN}{{0,2}})"
    rf"|(?P<names>(?:{_GIVEN_NAME_PATTERN})(?: \p{{Lu}}\.)?{_NEXT_NAME_PATTERN}{{1,2}})"
    rf"|(?P<names>(?:{_GIVEN_NAME_PATTERN.upper()})(?: \p{{Lu}}\.)? \p{{Lu}}{{3,}})(?! \p{{Lu}}{{2}})"
    rf"|(?:{_GREETING_PATTERN})(?= (?P<names>{_GIVEN_NAME_PATTERN})\b))\b"
)

# RE2 prefilters with no false negatives. They let most texts skip the full search.
IDENTIFIER_PREFILTER_PATTERN = (
    r"@|\p{Nd}\p{Nd}|\p{Nd}\.\p{Nd}\.\p{Nd}|\+\p{Nd}|:[[:xdigit:]]*:"
)
PERSON_PREFILTER_PATTERN = (
    rf"({_NAME_CUE_PATTERN}|{_GREETING_PATTERN}|{_GIVEN_NAME_PATTERN}|{_GIVEN_NAME_PATTERN.upper()})\.?[ -]"
    rf"(({'|'.join(NAME_PARTICLES)})[ -])*\p{{Lu}}"
)


class Mention(NamedTuple):
    """An entity span in code point offsets, with a normalized ``value`` that is independent of formatting."""

    start: int
    end: int
    kind: str
    value: str


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    for match in _IDENTIFIER_RE.finditer(text):
        kind, (start, end) = match.lastgroup, match.span()
        if kind == "phone" and (calling_code := _CALLING_CODE_RE.match(match[0])):
            start += calling_code.end()
        if value := _normalize_identifier(kind, text[start:end]):
            yield Mention(start, end, kind, value)


def _normalize_identifier(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an identifier, or None if it is invalid."""
    if kind == "ipv6":
        try:
            hextets = ipaddress.IPv6Address(raw_value).exploded.split(":")
        except ipaddress.AddressValueError:
            return None
        return ":".join(f"{int(hextet, 16):x}" for hextet in hextets)
    value = (
        raw_value.lower()
        if kind in ("email", "ipv4")
        else "".join(filter(str.isalnum, raw_value))
    )
    return value if kind != "iban" or iban_remainder(value) == 1 else None


def _strip_inflection(word: str) -> str:
    """Strip a surname's gender and case suffix so that all inflected forms map to one entity."""
    inflected_match = (
        word.capitalize() not in _ALL_GIVEN_NAMES
        and _INFLECTED_SURNAME_RE.fullmatch(word)
    )
    return inflected_match[1] if inflected_match else word


def _find_person_names(text: str) -> Iterator[Mention]:
    """Detect names that follow a cue or start with a given name, and yield every occurrence of their words."""
    full_names = (match["names"] for match in _PERSON_RE.finditer(text))
    known_stems = {
        _strip_inflection(word).capitalize()
        for full_name in full_names
        for word in _NAME_WORD_RE.findall(full_name)
    }
    for match in _NAME_WORD_RE.finditer(text) if known_stems else ():
        stem = _strip_inflection(match[0])
        if (name := stem.capitalize()) in known_stems:
            kind = "given_name" if name in _ALL_GIVEN_NAMES else "name"
            yield Mention(match.start(), match.start() + len(stem), kind, name)


def find_mentions(
    text: str, include_identifiers: bool = True, include_names: bool = True
) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start and then longest span."""
    candidates = [
        *(_find_identifiers(text) if include_identifiers else ()),
        *(_find_person_names(text) if include_names else ()),
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        candidates, key=lambda candidate: (candidate.start, -candidate.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions
