"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_components(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Return each row's ID, shingle count, component and degree by comparing all pairs that share a shingle."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set if rows[index][0] is not None else ():
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    min_similarity = Fraction(threshold)
    neighbors = defaultdict(list)
    for (a, b), overlap in overlaps.items():
        if overlap * min_similarity.denominator >= min_similarity.numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    component_ids = {}
    for root in sorted(neighbors, key=lambda index: rows[index][0]):
        stack = [root]
        while stack:
            if (index := stack.pop()) not in component_ids:
                component_ids[index] = rows[root][0]
                stack += neighbors[index]
    return [
        (
            doc_id,
            len(shingle_sets[index]),
            component_ids.get(index, doc_id),
            len(neighbors[index]),
        )
        for index, (doc_id, _) in enumerate(rows)
    ]


def quality_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *match.span(2))
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(text: str, window_size: int) -> float:
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    return max(
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    )


def common_subsequence_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def first_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + size <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    return placements
