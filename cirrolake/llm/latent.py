"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cirrolake.llm.frames import map_batches, sum_arrays
from cirrolake.llm.words import (
    TokenizedTexts,
    as_numpy,
    long_window_hashes,
    slice_bounds,
    slice_batches,
    sorted_distinct,
)

# A passage is two consecutive tiles of a text, so neighbouring passages overlap by half.
TILE_WORDS = 16
PASSAGE_WORDS = 2 * TILE_WORDS

# Words are hashed into this many term buckets. Term 0 is reserved for padding after a text's last word.
NUM_TERM_BUCKETS = 1 << 18

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_ROWS_PER_BLOCK = 512
_TILES_PER_BLOCK = 17_000
_STRIP_COLUMNS = 8
_SUMMANDS = 32
_TILE_BYTES = TILE_WORDS * np.dtype(np.int32).itemsize


def hash_words(texts: pa.Array) -> tuple[np.ndarray, TokenizedTexts]:
    """Hash each word, ignoring case and non-alphanumeric characters, and return the hashes and words.

    The low bits of a hash are the word's term id, which is never 0.
    """
    words = TokenizedTexts.of(texts)
    # Trim first: it is much cheaper than the regex and leaves few matches to replace.
    trimmed = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    normalized = pc.replace_substring_regex(trimmed, r"[^\pL\pN]+", "")
    words = replace(words, vocabulary=normalized).where(
        words.each(pc.not_equal(normalized, ""))
    )
    hashes = words.hashes() >> 1
    return hashes | (hashes_to_terms(hashes) == 0), words


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_TERM_BUCKETS - 1)


@dataclass(frozen=True)
class Passages:
    """Tiled word hashes for a batch of texts, with each passage's first tile and text index (``owner``).

    Text ``i`` occupies ``tiles[edges[i] : edges[i + 1]]``.
    """

    tiles: np.ndarray
    edges: np.ndarray
    first_tile: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        hashes, words = hash_words(texts)
        word_counts = words.counts()
        tile_counts = np.maximum(-(-word_counts // TILE_WORDS), 2 * (word_counts > 0))
        edges = np.append(0, np.cumsum(tile_counts))
        padding_offsets = edges[:-1] * TILE_WORDS - (
            np.cumsum(word_counts) - word_counts
        )
        tiles = np.zeros(edges[-1] * TILE_WORDS, np.uint64)
        tiles[np.arange(len(hashes)) + padding_offsets[words.owners]] = hashes
        return cls._of_tiles(tiles.reshape(-1, TILE_WORDS), edges)

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> Passages:
        """Deserialize passages from the columns produced by :meth:`packed`."""
        (lower, text_indices), (upper, _) = _unpack_tiles(
            batch["terms"]
        ), _unpack_tiles(batch["upper_halves"])
        tiles = upper.astype(np.uint64) << 32 | lower
        return cls._of_tiles(
            tiles, np.searchsorted(text_indices, np.arange(len(batch) + 1))
        )

    @classmethod
    def _of_tiles(cls, tiles: np.ndarray, edges: np.ndarray) -> Passages:
        text_indices = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        first_tile = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        return cls(tiles, edges, first_tile, text_indices[first_tile])

    def terms(self) -> np.ndarray:
        """Return one row of ``PASSAGE_WORDS`` term ids per passage."""
        tiles = hashes_to_terms(self.tiles).astype(np.int32)
        return np.hstack([tiles[self.first_tile], tiles[self.first_tile + 1]])

    def packed(self) -> dict[str, pa.Array]:
        """Serialize each text's tiles into binary columns holding the lower and upper 32 bits of each hash.

        The lower halves are enough to recover the term ids.
        """
        offsets = pa.py_buffer((self.edges * _TILE_BYTES).astype(np.int32))

        def to_binary_array(halves: np.ndarray) -> pa.Array:
            buffers = [None, offsets, pa.py_buffer(halves.astype(np.uint32).ravel())]
            return pa.Array.from_buffers(pa.binary(), len(self.edges) - 1, buffers)

        return {
            "terms": to_binary_array(self.tiles),
            "upper_halves": to_binary_array(self.tiles >> 32),
        }

    def terms_around(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return one row of term ids per given passage, with one tile of context on each side.

        At a text boundary, the first or last tile is repeated.
        """
        first_tile = self.first_tile[passage_indices, None]
        text_indices = self.owner[passage_indices, None]
        indices = np.clip(
            first_tile + np.arange(-1, 3),
            self.edges[text_indices],
            self.edges[text_indices + 1] - 1,
        )
        return hashes_to_terms(self.tiles[indices]).reshape(-1, 4 * TILE_WORDS)

    def words(self, passage_idx: int, before: int = 0, after: int = 0) -> np.ndarray:
        """Return a passage's word hashes, extended by up to ``before`` and ``after`` tiles of the same text."""
        first = self.first_tile[passage_idx]
        text_idx = self.owner[passage_idx]
        start = max(first - before, self.edges[text_idx])
        end = min(first + 2 + after, self.edges[text_idx + 1])
        tiles = self.tiles[start:end]
        return tiles[tiles != 0]

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``width``-word n-gram within a text, and the last passage it starts in."""
        words = self.tiles.ravel()
        hashes = long_window_hashes(words, width)
        passage_by_tile = (
            np.searchsorted(
                self.first_tile, np.arange(len(self.tiles)), "right"
            ).astype(np.int32)
            - 1
        )
        text_indices = np.repeat(
            self.owner[passage_by_tile].astype(np.int32), TILE_WORDS
        )
        is_valid = (words[width - 1 :] != 0) & (
            text_indices[: len(hashes)] == text_indices[width - 1 :]
        )
        return (
            hashes[is_valid],
            np.repeat(passage_by_tile, TILE_WORDS)[: len(hashes)][is_valid],
        )


def with_tiled_terms(docs: DataFrame) -> DataFrame:
    """Tile each full ``text`` and replace it with the columns produced by :meth:`Passages.packed`."""

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            other_columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(other_columns | Passages.of(batch["text"]).packed())

    schema = (
        docs.drop("text").schema.add("terms", "binary").add("upper_halves", "binary")
    )
    return map_batches(docs, tile_batches, schema.toDDL())


def iter_tiled_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Passages]]:
    """Yield bounded-size slices of :func:`with_tiled_terms` batches, each with its passages."""
    for batch in batches:
        for bounds in slice_bounds(batch["terms"]):
            yield batch[bounds], Passages.unpacked(batch[bounds])


def count_passages(tiled_df: DataFrame) -> int:
    """Count the passages in the output of :func:`with_tiled_terms`."""
    passage_count = expr(f"greatest(octet_length(terms) DIV {_TILE_BYTES} - 1, 0)")
    return tiled_df.agg(F.sum(passage_count)).first()[0] or 0


def _unpack_tiles(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or list array of 32-bit hash halves into tiles and the text index of each tile."""
    texts = terms.to_numpy(zero_copy_only=False)
    text_indices = np.repeat(
        np.arange(len(texts)),
        [memoryview(text).nbytes // _TILE_BYTES for text in texts],
    )
    return (
        np.frombuffer(b"".join(texts), np.uint32).reshape(-1, TILE_WORDS),
        text_indices,
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over all documents. The padding term gets weight 0.

    ``docs`` must have a ``text`` column or be the output of :func:`with_tiled_terms`.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            tiles, doc_indices = _unpack_tiles(batch["terms"])
            offsets = (doc_indices[:, None] * NUM_TERM_BUCKETS).astype(
                np.min_scalar_type(len(batch) * NUM_TERM_BUCKETS)
            )
            doc_term_keys = sorted_distinct(
                (offsets | tiles & (NUM_TERM_BUCKETS - 1)).ravel()
            )
            counts = np.bincount(
                (doc_term_keys & (NUM_TERM_BUCKETS - 1)).astype(np.intp),
                minlength=NUM_TERM_BUCKETS,
            )
            # Reuse the padding slot to store the document count.
            counts[0] = len(batch)
            yield counts

    tiled_df = with_tiled_terms(docs.select("text")) if "text" in docs.columns else docs
    doc_frequencies = sum_arrays(
        tiled_df.select("terms"), count_doc_frequencies, (NUM_TERM_BUCKETS,)
    )
    idf = np.log((1 + doc_frequencies[0]) / (1 + doc_frequencies)) + 1
    idf[0] = 0
    return idf.astype(np.float32)


def tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the TF-IDF vector for each row of term ids."""
    sorted_terms = np.ascontiguousarray(np.sort(terms, axis=1).T)
    prior_counts = np.zeros(sorted_terms.shape, np.int8)
    for i in range(1, len(sorted_terms)):
        prior_counts[i] = (prior_counts[i - 1] + 1) * (
            sorted_terms[i] == sorted_terms[i - 1]
        )
    # Square each term count incrementally: n squared is the sum of the first n odd numbers.
    squares = (
        (2 * counts + 1) * np.square(idf.take(ids))
        for counts, ids in zip(prior_counts, sorted_terms)
    )
    return np.sqrt(sum(squares))


def _split_column_strips(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into column strips narrow enough for random row lookups to hit the CPU cache."""
    split_points = range(_STRIP_COLUMNS, matrix.shape[1], _STRIP_COLUMNS)
    return [
        np.ascontiguousarray(strip, np.float32)
        for strip in np.hsplit(matrix, split_points)
    ]


def _iter_row_blocks(strips: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
    """Reassemble column strips one row block at a time, yielding each block's slice and rows."""
    for start in range(0, len(strips[0]), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        yield block, np.concatenate([strip[block] for strip in strips], axis=1)


class CountMatrix:
    """A sparse count matrix with a precomputed layout for repeated multiplication by column strips.

    Row ``i`` counts the next ``row_sizes[i]`` entries of ``columns``. Rows are split into short segments
    sorted by length, so one vectorized step adds the n-th summand of every segment that has one, without
    padding. The partial sums of a long row are then reduced in the same way.
    """

    def __init__(self, columns: np.ndarray, row_sizes: np.ndarray):
        self._levels: list[tuple[int, list[np.ndarray]]] = []
        indices = columns.astype(np.intp)
        while not self._levels or row_sizes.max(initial=0) > 1:
            segment_counts = -(-row_sizes // _SUMMANDS)
            lengths = np.full(segment_counts.sum(), _SUMMANDS, np.int8)
            lengths[np.cumsum(segment_counts)[row_sizes > 0] - 1] = (
                row_sizes[row_sizes > 0] - 1
            ) % _SUMMANDS + 1
            longest_first = np.argsort(-lengths, kind="stable")
            starts = (np.cumsum(lengths) - lengths)[longest_first]
            active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
            steps = [
                indices.take(starts[:count] + step)
                for step, count in enumerate(active_counts)
            ]
            self._levels.append((len(lengths), steps))
            indices, row_sizes = np.empty_like(longest_first), segment_counts
            indices[longest_first] = np.arange(len(lengths))
        # Empty rows point to the all-zero row after the last segment.
        self._places = np.full(len(row_sizes), len(indices))
        self._places[row_sizes > 0] = indices

    @classmethod
    def by_tile(cls, tiles: np.ndarray) -> CountMatrix:
        """Build the tile-by-term count matrix, ignoring index 0."""
        return cls(tiles[tiles > 0], np.count_nonzero(tiles, axis=1))

    @classmethod
    def by_term(cls, tiles: np.ndarray, term_count: int) -> CountMatrix:
        """Build the transpose of :meth:`by_tile` for term indices below ``term_count``."""
        positions = np.flatnonzero(tiles > 0)
        # Downcast because NumPy sorts the narrowest integer types in linear time.
        terms = tiles.take(positions).astype(np.min_scalar_type(term_count))
        tile_indices = positions.take(np.argsort(terms, kind="stable")) // TILE_WORDS
        return cls(tile_indices, np.bincount(terms, minlength=term_count))

    def __matmul__(self, strip: np.ndarray) -> np.ndarray:
        for num_segments, steps in self._levels:
            sums = np.zeros((num_segments + 1, strip.shape[1]), strip.dtype)
            for rows in steps:
                sums[: len(rows)] += strip.take(rows, axis=0, mode="clip")
            strip = sums
        return strip.take(self._places, axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """IDF-weighted right singular vectors. ``row_of`` maps each term id to its row; row 0 is all zeros."""

    idf: np.ndarray
    row_of: np.ndarray
    term_vectors: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's TF-IDF vector into the latent space."""
        rows = self.row_of.take(hashes_to_terms(passages.tiles))
        strips = _split_column_strips(self.term_vectors)
        projected = np.empty(
            (len(passages.first_tile), self.term_vectors.shape[1]), np.float32
        )
        for start in range(0, len(rows), _TILES_PER_BLOCK):
            passage_slice = slice(
                *np.searchsorted(passages.first_tile, [start, start + _TILES_PER_BLOCK])
            )
            pair_indices = passages.first_tile[passage_slice] - start
            projections = _project_passages(
                rows[start : start + _TILES_PER_BLOCK + 1], strips
            )
            for block, vectors in _iter_row_blocks(
                [strip.take(pair_indices, axis=0) for strip in projections]
            ):
                projected[passage_slice][block] = vectors
        return projected


def _iter_weighted_tiles(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of tiles with the factors that scale each tile pair's TF-IDF norm to its ``weight``.

    Blocks overlap by one tile. The factor is 0 for a pair that spans two texts.
    """
    for batch in batches:
        tiles, text_indices = _unpack_tiles(batch["terms"])
        weights = as_numpy(batch["weight"])[text_indices[1:]] * (
            text_indices[:-1] == text_indices[1:]
        )
        for start in range(0, len(weights), _TILES_PER_BLOCK):
            block = tiles[start : start + _TILES_PER_BLOCK + 1] & (NUM_TERM_BUCKETS - 1)
            norms = tfidf_norms(np.hstack([block[:-1], block[1:]]), idf)
            yield block, (weights[start : start + _TILES_PER_BLOCK] / norms).astype(
                np.float32
            )[:, None]


def _project_passages(
    rows: np.ndarray, strips: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the projections of all consecutive tile pairs, one column strip at a time."""
    counts = CountMatrix.by_tile(rows)
    for strip in strips:
        tile_vectors = counts @ strip
        yield tile_vectors[:-1] + tile_vectors[1:]


def fit_latent_space(
    texts: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int, seed: int = 0
) -> LatentSpace:
    """Fit a randomised SVD (Halko, Martinsson and Tropp, 2011) to the TF-IDF matrix A of all passages.

    Each row of ``texts`` has ``terms`` in complete tiles, as binary or an array, and each of its passages
    is scaled to an L2 norm of ``weight``. The columns of A are the terms in ``vocabulary``. A is never
    collected: each pass multiplies a tall-skinny matrix by ``A.T @ A`` on the executors, and only the
    product is collected and orthonormalized. The final pass needs ``A.T @ A`` only within that basis.
    """
    row_of = np.zeros(NUM_TERM_BUCKETS, np.int32)
    row_of[vocabulary] = np.arange(1, len(vocabulary) + 1)
    weights = np.append(0, idf[vocabulary])[:, None]

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        strips = _split_column_strips(weights * matrix)

        def iter_partial_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            totals = [np.zeros(strip.shape) for strip in strips]
            for tiles, factors in _iter_weighted_tiles(batches, idf):
                rows = row_of.take(tiles)
                squared_factors = np.square(factors).repeat(_STRIP_COLUMNS, axis=1)
                transposed = CountMatrix.by_term(rows, len(weights))
                for total, projections in zip(totals, _project_passages(rows, strips)):
                    projections *= squared_factors[:, : projections.shape[1]]
                    tile_sums = np.concatenate(
                        [projections, np.zeros_like(projections[:1])]
                    )
                    tile_sums[1:] += projections
                    total += transposed @ tile_sums
            yield np.hstack(totals)

        return weights * sum_arrays(texts, iter_partial_products, matrix.shape)

    def compute_projected_gram(matrix: np.ndarray) -> np.ndarray:
        strips = _split_column_strips(weights * matrix)

        def iter_partial_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for tiles, factors in _iter_weighted_tiles(batches, idf):
                for block, projections in _iter_row_blocks(
                    list(_project_passages(row_of.take(tiles), strips))
                ):
                    projections *= factors[block]
                    yield projections.T @ projections

        return sum_arrays(texts, iter_partial_products, (matrix.shape[1],) * 2)

    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(weights), rank + _OVERSAMPLING)
        )
    ).Q
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    rotation = np.linalg.eigh(compute_projected_gram(basis)).eigenvectors[:, ::-1][
        :, :rank
    ]
    return LatentSpace(idf, row_of, (weights * (basis @ rotation)).astype(np.float32))
