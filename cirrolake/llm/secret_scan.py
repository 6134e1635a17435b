"""Secret detection with regex patterns and sliding-window entropy, using only column expressions."""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

ENTROPY_KIND = "entropy"
ENTROPY_WINDOW = 20


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``least_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    regex: str
    group: int
    least_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` and its window entropy threshold, ``least_bits``, in bits per character."""

    alphabet: str
    least_bits: float


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", group=0, least_length=16),
    SecretPattern("hex", "[0-9a-f]{32,}", group=0, least_length=32),
)

# Hex, base32 and base64. A candidate belongs to the first class that contains all its characters.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.8),
)

# Known false positives: strings that may have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[^0-9]*$|^[^A-Za-z]*$",  # long words and plain numbers
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}",  # placeholders
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # sequential characters
    r"([A-Za-z][a-z]{2,24}[0-9]{0,4}[/_-]){3}|([A-Z][a-z]{3,24}[0-9]{0,4}){3}",  # paths and identifiers
)

_CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}"
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, bits: double>>"
)
# Sums of count * log2(count) are stored as integer multiples of this unit to avoid floating-point drift.
_FIXED_POINT_UNIT = 2.0**-40


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums of ``count`` values by stride doubling, since array appends would be quadratic."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)


def _map_matches(
    text: Column, regex: str, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_span(match, end)`` to each leftmost match, deriving end offsets from gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_sums(segment_lengths, size(matches)), to_span)
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return _bind_once(regexp_extract_all(text, lit(regex), 0), build_spans)


def _span_struct(
    secret: Column, end: Column, rank: int, kind: str, bits: Column
) -> Column:
    fields = {
        "start": end - length(secret),
        "rank": rank,
        "end": end,
        "kind": kind,
        "bits": bits,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _find_pattern_spans(
    text: Column, pattern: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, pattern.regex, pattern.group)
        span = _span_struct(
            match if whole_matches else secret,
            end,
            rank,
            pattern.kind,
            lit(None).cast("double"),
        )
        return when(length(secret) >= pattern.least_length, span)

    return F.filter(
        _map_matches(text, pattern.regex, to_span), lambda span: span.isNotNull()
    )


def max_window_entropy(candidate: Column, alphabet: str) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over windows of size ``ENTROPY_WINDOW``.

    The window slides one character at a time. Only the counts of the entering and leaving characters
    change, so the sum of count * log2(count) is updated incrementally from those two terms.
    """
    terms = [
        round(count * math.log2(max(count, 1)) / _FIXED_POINT_UNIT)
        for count in range(ENTROPY_WINDOW + 1)
    ]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def make_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), term_sum.alias("mass"), min_sum.alias("least")
        )

    def find_min_sum(symbols: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            entering = symbols[i]
            leaving = get(symbols, i - ENTROPY_WINDOW)
            counts = acc["counts"]
            prior_count = counts[entering] - entering.eqNullSafe(leaving).cast("int")
            term_sum = (
                acc["mass"]
                + deltas[prior_count]
                - coalesce(deltas[counts[leaving] - 1], lit(0))
            )

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == entering).cast("int")
                    - symbol.eqNullSafe(leaving).cast("int")
                )

            min_sum = when(i >= ENTROPY_WINDOW - 1, least(acc["least"], term_sum))
            return make_state(transform(counts, update_count), term_sum, min_sum)

        zero_counts = array_repeat(lit(0), len(alphabet))
        initial_state = make_state(
            zero_counts, lit(0).cast("long"), lit(None).cast("long")
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["least"]

    symbols = transform(
        split(candidate, ""), lambda char: position(char, lit(alphabet)) - 1
    )
    return math.log2(ENTROPY_WINDOW) - _bind_once(symbols, find_min_sum) * (
        _FIXED_POINT_UNIT / ENTROPY_WINDOW
    )


def _find_entropy_spans(text: Column, allow_list: Sequence[str], rank: int) -> Column:
    def score_candidate(candidate: Column, charset: CharacterClass) -> Column:
        max_entropy = max_window_entropy(candidate, charset.alphabet)
        return _bind_once(
            max_entropy, lambda bits: when(bits >= charset.least_bits, bits)
        )

    def to_span(candidate: Column, end: Column) -> Column:
        bits = when(lit(False), None)
        for regex in allow_list:
            bits = bits.when(candidate.rlike(regex), None)
        for charset in CHARACTER_CLASSES:
            bits = bits.when(
                translate(candidate, charset.alphabet, "") == "",
                score_candidate(candidate, charset),
            )
        return _span_struct(candidate, end, rank, ENTROPY_KIND, bits)

    return F.filter(
        _map_matches(text, _CANDIDATE_PATTERN, to_span),
        lambda span: span["bits"].isNotNull(),
    )


def with_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = BASE_PATTERNS,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: an array of (``kind``, ``start``, ``end``, ``bits``) structs, empty for null text.

    Offsets are zero-based code point positions with exclusive ends. Each pattern yields its leftmost
    non-overlapping matches. In addition, every run of 20 or more base64 characters is a candidate,
    and is reported in full, as kind ``entropy``, if any window meets its character class's threshold.
    The ``allow_list`` regexes suppress entropy candidates, but never pattern matches. Spans are sorted
    by start offset, then by pattern order, with entropy last.

    A pattern's span covers only the secret or, with ``whole_matches``, the entire match, such as an
    assignment starting at its keyword.
    """

    def find_spans(text: Column) -> Column:
        spans = [
            _find_pattern_spans(text, pattern, rank, whole_matches)
            for rank, pattern in enumerate(patterns)
        ]
        sorted_spans = sort_array(
            concat(*spans, _find_entropy_spans(text, allow_list, len(patterns)))
        )
        return transform(sorted_spans, lambda span: span.dropFields("rank"))

    return docs.withColumn("secrets", _bind_once(coalesce("text", lit("")), find_spans))
