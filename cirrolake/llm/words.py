"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 1024 * 1024

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_bounds(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``slice_bytes``, which bound the working memory of a task."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their ``text`` column."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in slice_bounds(batch["text"], slice_bytes)
    )


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """One Arrow list for each of at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is far slower on many distinct integers."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit integers that looks random."""
    values = values.astype(np.uint64) + _ODD_MULTIPLIER
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive 64-bit hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined ^= combined >> 29
        combined += hashes[shift : shift + count]
        combined *= _ODD_MULTIPLIER
    return combined


def long_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Like :func:`window_hashes`, with other values. Each pass doubles the runs, so long ones cost less."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        combined = hashes[:-shift] * _ODD_MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[shift:]
        hashes, covered = combined, covered + shift
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of ``text_count`` texts in order, each with its text's index and its ``vocabulary`` code.

    Whatever depends on a word's spelling is worked out once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at spaces, tabs, line ends and form feeds. A null text has no words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> TokenizedTexts:
        """Take the non-empty strings of each list as a text's words."""
        encoded = lists.flatten().dictionary_encode()
        owners = as_numpy(pc.list_parent_indices(lists))
        return cls(
            encoded.dictionary, as_numpy(encoded.indices), owners, len(lists)
        )._without_empty()

    def respelled(self, spellings: pa.Array) -> TokenizedTexts:
        """Replace each vocabulary entry; words that become equal share a code and empty ones go."""
        encoded = spellings.dictionary_encode()
        codes = as_numpy(encoded.indices)[self.codes]
        return TokenizedTexts(
            encoded.dictionary, codes, self.owners, self.text_count
        )._without_empty()

    def where(self, kept: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.vocabulary, self.codes[kept], self.owners[kept], self.text_count
        )

    def _without_empty(self) -> TokenizedTexts:
        empty = self.vocabulary.index("").as_py()
        return self if empty < 0 else self.where(self.codes != empty)

    def distinct(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Each text's distinct words, and how often the text has each."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return (
            TokenizedTexts(
                self.vocabulary, pairs & 0xFFFFFFFF, pairs >> 32, self.text_count
            ),
            counts,
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in any batch."""
        spellings = as_numpy(self.vocabulary.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.codes]

    def each(self, per_entry: pa.Array) -> np.ndarray:
        """Give every word the value of its vocabulary entry."""
        return as_numpy(per_entry)[self.codes]

    def matching(self, pattern: str) -> np.ndarray:
        """Whether each word holds a match of an RE2 pattern."""
        return self.each(pc.match_substring_regex(self.vocabulary, pattern))

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.text_count + 1)))

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """The sum of a value over each text's words."""
        return np.bincount(self.owners, per_word, self.text_count)

    def greatest(self, per_word: np.ndarray) -> np.ndarray:
        """The greatest value among each text's words, and at least 0."""
        result = np.zeros(self.text_count, per_word.dtype)
        np.maximum.at(result, self.owners, per_word)
        return result
