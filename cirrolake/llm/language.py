"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram binds (multiplies) its letters' vectors, each
rotated by its position. A profile bundles (sums) a text's n-gram vectors, and a language prototype
bundles those of its documents. The prediction is the prototype with the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cirrolake.llm.frames import sum_arrays, with_text_metrics
from cirrolake.llm.words import as_numpy, run_start_mask, splitmix64, slice_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Three 21-bit code points are packed into one 64-bit key.
_GRAM, _CODE_BITS = 3, 21
_SPACE = ord(" ")
_SLICE_BYTES = 1024 * 1024
_TRIGRAMS_PER_BLOCK = 1024
_TEXTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class _TrigramMatrix:
    """Sparse text-by-trigram weight matrix in coordinate (COO) format, sorted by ``column``."""

    keys: np.ndarray
    column: np.ndarray
    owner: np.ndarray
    weight: np.ndarray


def _extract_trigrams(texts: pa.Array) -> _TrigramMatrix:
    """Extract lowercase character trigrams, collapsing each run of non-letters to one space.

    Each trigram is weighted by the square root of its count so that frequent ones do not dominate,
    and each text's weights are L2-normalized.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), list(map(len, padded))
    )
    distinct_codes = np.flatnonzero(np.bincount(codes))
    translation_table = np.zeros(distinct_codes[-1] + 1, np.int64)
    translation_table[distinct_codes] = [
        code if chr(code).isalpha() else _SPACE for code in distinct_codes
    ]
    codes = translation_table[codes]
    keep_mask = (codes != _SPACE) | run_start_mask(codes) | run_start_mask(text_indices)
    codes = codes[keep_mask]
    text_indices = text_indices[keep_mask]

    same_text_mask = text_indices[:-2] == text_indices[2:]
    keys = (codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:])[
        same_text_mask
    ]
    encoded = pa.array(keys).dictionary_encode()
    packed_coords = (
        as_numpy(encoded.indices).astype(np.int64) << 32
        | text_indices[2:][same_text_mask]
    )
    packed_coords, counts = np.unique(packed_coords, return_counts=True)
    row_indices = packed_coords & 0xFFFFFFFF
    weights = np.sqrt(counts / np.bincount(row_indices, counts)[row_indices])
    return _TrigramMatrix(
        as_numpy(encoded.dictionary), packed_coords >> 32, row_indices, weights
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class HypervectorSpace:
    """Bipolar hypervectors for any letter, generated from ``seed``. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    seed: int = 1

    def letter_bits(self, codes: np.ndarray) -> np.ndarray:
        """Return one row of pseudorandom bits per code point. A set bit represents -1."""
        seeds = splitmix64(codes + (self.seed << _CODE_BITS))
        hashes = splitmix64(
            seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        return np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1)

    def bind(self, keys: np.ndarray) -> np.ndarray:
        """Return each trigram's hypervector. Multiplying signs is equivalent to XORing their bits."""
        bound_bits = np.zeros((len(keys), self.dimensions), np.uint8)
        for position in range(_GRAM):
            letters, inverse = np.unique(
                (keys >> position * _CODE_BITS) % 2**_CODE_BITS, return_inverse=True
            )
            bound_bits ^= np.roll(self.letter_bits(letters), position, axis=1)[inverse]
        return (1 - 2 * bound_bits.view(np.int8)).astype(np.float32)

    def bundle(
        self, trigrams: _TrigramMatrix, bundle_indices: np.ndarray, num_bundles: int
    ) -> np.ndarray:
        """Sum each text's weighted trigram vectors into the output row given by ``bundle_indices``."""
        total = np.zeros((num_bundles, self.dimensions), np.float32)
        for start in range(0, len(trigrams.keys), _TRIGRAMS_PER_BLOCK):
            keys = trigrams.keys[start : start + _TRIGRAMS_PER_BLOCK]
            block = slice(*np.searchsorted(trigrams.column, [start, start + len(keys)]))
            flat_indices = (
                bundle_indices[trigrams.owner[block]] * len(keys)
                + trigrams.column[block]
                - start
            )
            weights = np.bincount(
                flat_indices, trigrams.weight[block], num_bundles * len(keys)
            ).astype(np.float32)
            total += weights.reshape(num_bundles, -1) @ self.bind(keys)
        return total

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalized profile, or a zero vector if it has no letters."""
        return _normalize_rows(
            self.bundle(_extract_trigrams(texts), np.arange(len(texts)), len(texts))
        )


@dataclass(frozen=True)
class LanguageModel:
    space: HypervectorSpace
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TEXTS_PER_BLOCK):
            profiles = self.space.profiles(texts[start : start + _TEXTS_PER_BLOCK])
            nonzero_rows = np.flatnonzero(profiles.any(axis=1))
            similarities = profiles[nonzero_rows] @ self.prototypes.T
            predictions[start + nonzero_rows] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1).round(4)
        return {"lang_pred": predictions, "score": scores}


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    space: HypervectorSpace = HypervectorSpace(),
) -> LanguageModel:
    """Fit one prototype per language from all documents with a non-null ``label_col`` and at least one letter.

    Documents are weighted equally regardless of length.
    """
    labelled_docs = docs.select(col(label_col).alias("lang"), "text").where(
        col("lang").isNotNull()
    )
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col!r} has over {MAX_LANGUAGES} values, so it cannot be a language"
        )

    def bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            language_indices = as_numpy(pc.index_in(batch["lang"], pa.array(languages)))
            yield space.bundle(
                _extract_trigrams(batch["text"].fill_null("")),
                language_indices,
                len(languages),
            )

    sums = sum_arrays(
        labelled_docs, bundle_by_language, (len(languages), space.dimensions)
    )
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    return LanguageModel(
        space,
        [languages[index] for index in nonzero_rows],
        _normalize_rows(sums[nonzero_rows]),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language of the nearest prototype, and its cosine similarity as ``score`` (0 to 1).

    Ties go to the language that sorts first. Texts that are null or have no letters get ``und`` and
    a score of 0, as do all texts if the model has no languages.
    """
    return with_text_metrics(
        docs, model.identify, "lang_pred string, score double", _SLICE_BYTES
    )
