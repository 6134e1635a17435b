"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the benchmark passages by
cosine similarity. Candidates are verified by word-level longest common subsequence (LCS), with a
lower threshold when the item's answer follows. A partial quotation of an item can be too short for
either step, so long word n-grams from each item are also matched exactly.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)

from cirrolake.llm.frames import (
    map_batches,
    row_key,
    unique_column_name,
    with_annotation,
)
from cirrolake.llm.latent import (
    NUM_TERM_BUCKETS,
    TILE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    count_passages,
    hashes_to_terms,
    tfidf_norms,
    iter_tiled_passages,
    with_tiled_terms,
    hash_words,
)
from cirrolake.llm.words import sorted_distinct
from cirrolake.session import estimate_size_bytes
from cirrolake.sources.scratch import materialize, pinned

_MATCH_SCHEMA = (
    "key long, doc_id long, item_id long, first_word long, cosine double, common_share double, "
    "answer_found boolean"
)
_TRAILING_ANSWER_PATTERN = r"(?is)^(.*\S)\s+answer\s*:\s*(\S.*)$"
_SCORES_PER_BLOCK = 1 << 19
_PAIRS_PER_BLOCK = 1 << 11
_ANSWER_TILES = 4
_HASH_BYTES_PER_TASK = 128 * 1024 * 1024


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    The latent space has ``rank`` dimensions and covers the benchmark's terms plus the ``corpus_terms``
    most frequent others. It is fitted on all benchmark passages and all document passages, with equal
    total weight for the two sets. The benchmark is searched in blocks of about ``block_bytes``, each
    with its own latent space and corpus pass, which bounds memory use per task.
    """

    rank: int = 128
    least_cosine: float = 0.4
    corpus_terms: int = 4096
    block_bytes: int = 2 * 1024 * 1024


@dataclass(frozen=True)
class VerificationConfig:
    """Thresholds for candidate verification.

    The LCS must cover at least ``least_share`` of the benchmark passage's words, and the matched words
    must account for the same fraction of its IDF weight. If the answer follows, the threshold is
    ``share_with_answer``. In both cases at least ``least_words`` words must match, or every word of a
    shorter passage. A passage under half that length is inconclusive without its answer.

    An exact match of ``run_words`` consecutive words from anywhere in an item is sufficient on its
    own, regardless of cosine similarity.
    """

    least_share: float = 0.6
    share_with_answer: float = 0.4
    least_words: int = 8
    run_words: int = 13


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence length using the bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        matches = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


class NgramIndex:
    """An index of the ``width``-word n-grams in benchmark items, keyed by 64-bit hash."""

    def __init__(self, items: Passages, width: int):
        ngrams = np.unique(np.rec.fromarrays(items.runs(width), names="hash, passage"))
        self.width = width
        self.hashes = ngrams["hash"].copy()
        self.item_passages = ngrams["passage"].copy()
        # Most corpus n-grams hash to an empty bucket and can skip the binary search.
        self.filled = (
            np.bincount(hashes_to_terms(self.hashes), minlength=NUM_TERM_BUCKETS) > 0
        )

    def quotations(self, passages: Passages) -> set[tuple[int, int]]:
        """Return the (passage, benchmark passage) pairs in which the same n-gram starts."""
        hashes, passage_indices = passages.runs(self.width)
        candidates = np.flatnonzero(self.filled[hashes_to_terms(hashes)])
        starts, ends = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        matches = np.column_stack([passage_indices[candidates], starts, ends])[
            starts < ends
        ]
        return {
            (int(passage), item_passage)
            for passage, start, end in matches
            for item_passage in self.item_passages[start:end].tolist()
        }


class BenchmarkIndex:
    """A latent-space search index over one block of benchmark items."""

    def __init__(self, items: Passages, answers: pa.Array, space: LatentSpace):
        self.items, self.space = items, space
        hashes, words = hash_words(answers)
        self.answers = [
            answer_hashes.tobytes()
            for answer_hashes in np.split(hashes, np.cumsum(words.counts())[:-1])
        ]
        self.has_answer = (words.counts() > 0)[items.owner]
        terms = items.terms()
        self.lengths = tfidf_norms(terms, space.idf)
        self.sizes = np.count_nonzero(terms, axis=1)
        # Benchmark terms are encoded from 1. Padding and out-of-vocabulary terms are encoded as 0.
        self.vocabulary = sorted_distinct(terms[terms > 0])
        self.code_of = np.zeros(NUM_TERM_BUCKETS, np.int32)
        self.code_of[self.vocabulary] = np.arange(1, len(self.vocabulary) + 1)
        self.codes = self.code_of[terms]
        projected = space.project(items)
        # Scale so that each passage has a self-similarity of 1, however much of its norm the projection retains.
        squared_norms = np.maximum(np.square(projected).sum(axis=1), 1e-6)
        self.directions = (projected * (self.lengths / squared_norms)[:, None]).T

    def candidates(
        self,
        passages: Passages,
        min_cosine: float,
        config: VerificationConfig,
        exact_pairs: Iterable[tuple[int, int]],
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, benchmark passage, cosine) for similar pairs that could pass verification.

        When the benchmark passage is the shorter of the two, the threshold is scaled by the highest
        cosine that a passage fully containing it could reach. ``exact_pairs`` bypass the threshold.
        """
        norms = tfidf_norms(passages.terms(), self.space.idf)[:, None]
        projected = self.space.project(passages)
        projected /= norms
        for passage, item_passage in exact_pairs:
            cosine = projected[passage] @ self.directions[:, item_passage]
            yield passage, item_passage, min(float(cosine), 1.0)
        step = max(_SCORES_PER_BLOCK // len(self.lengths), 1)
        for offset in range(0, len(projected), step):
            cosines = projected[offset : offset + step] @ self.directions
            block_norms = norms[offset : offset + step]
            thresholds = self.lengths * (1 / block_norms)
            np.minimum(thresholds, np.ones_like(self.lengths), out=thresholds)
            thresholds *= min_cosine
            pair_indices = np.flatnonzero(cosines >= thresholds)
            for start in range(0, len(pair_indices), _PAIRS_PER_BLOCK):
                rows, item_passages = np.divmod(
                    pair_indices[start : start + _PAIRS_PER_BLOCK], len(self.lengths)
                )
                is_candidate = self.may_confirm(
                    passages, offset + rows, item_passages, config
                )
                for row, item_passage in zip(
                    rows[is_candidate].tolist(), item_passages[is_candidate].tolist()
                ):
                    yield offset + row, item_passage, min(
                        float(cosines[row, item_passage]), 1.0
                    )

    def may_confirm(
        self,
        passages: Passages,
        passage_indices: np.ndarray,
        item_passages: np.ndarray,
        config: VerificationConfig,
    ) -> np.ndarray:
        """Return a mask of the candidate pairs that have enough words in common, ignoring order.

        The overlap is an upper bound on the LCS length, so this prefilter has no false negatives.
        """
        distinct, inverse = np.unique(passage_indices, return_inverse=True)
        has_term = np.zeros((len(distinct), len(self.vocabulary) + 1), bool)
        np.put_along_axis(
            has_term, self.code_of[passages.terms_around(distinct)], True, axis=1
        )
        has_term[:, 0] = False
        overlap = has_term.take(
            inverse[:, None] * has_term.shape[1] + self.codes[item_passages]
        ).sum(axis=1)
        lowest_ratio = min(config.share_with_answer, config.least_share)
        sizes = self.sizes[item_passages]
        min_ratios = np.where(
            self.has_answer[item_passages], lowest_ratio, config.least_share
        )
        return overlap >= np.maximum(
            min_ratios * sizes, np.minimum(config.least_words, sizes)
        )

    def confirm(
        self,
        passages: Passages,
        passage: int,
        item_passage: int,
        config: VerificationConfig,
        is_exact: bool = False,
    ) -> tuple[float, bool] | None:
        """Verify a pair and return its LCS ratio and whether the answer follows, or None if it fails.

        The ratio is relative to the benchmark passage. An exact n-gram match (``is_exact``) always passes.
        """
        target = self.items.words(item_passage)
        context = passages.words(passage, 1, 1).tolist()
        item = self.items.owner[item_passage]
        answer = self.answers[item]
        tiles_to_end = self.items.edges[item + 1] - self.items.first_tile[item_passage]
        lookahead_tiles = (
            tiles_to_end + _ANSWER_TILES + len(answer) // (target.itemsize * TILE_WORDS)
        )
        answer_found = (
            bool(answer)
            and answer in passages.words(passage, 0, lookahead_tiles).tobytes()
        )
        min_ratio = config.share_with_answer if answer_found else config.least_share
        lcs_len = lcs_length(target.tolist(), context)
        if is_exact:
            return lcs_len / len(target), answer_found
        min_words = min(
            config.least_words,
            len(target) if answer_found else max(len(target), config.least_words // 2),
        )
        if lcs_len < max(min_ratio * len(target), min_words):
            return None
        weights = self.space.idf[hashes_to_terms(target)]
        is_matched = np.isin(target, np.array(context, target.dtype))
        return (
            (lcs_len / len(target), answer_found)
            if weights[is_matched].sum() >= min_ratio * weights.sum()
            else None
        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    retrieval: RetrievalConfig = RetrievalConfig(),
    verification: VerificationConfig = VerificationConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with a matching passage.

    Each row describes the best matching passage: its approximate offset (``first_word``), ``cosine``,
    LCS ratio (``common_share``) and whether the answer follows (``answer_found``). ``key`` is the
    document's row key. Answers are read from ``answer_col`` if given, otherwise parsed from a trailing
    "Answer:" in the item's text. Documents and items with no words never match.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        *_split_question_and_answer(answer_col)
    )
    items = items.where(col("text").rlike(r"[\p{L}\p{N}]")).distinct()
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer"))
    ).first()[0]
    if not total_bytes:
        return docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    texts_df = docs.select(
        row_key().alias("key"), col("doc_id").cast("long").alias("doc_id"), "text"
    )
    num_blocks = math.ceil(total_bytes / retrieval.block_bytes)
    match_dfs = []
    with pinned(with_tiled_terms(texts_df)) as tiled_df:
        # Every task receives a full copy of a tall-and-skinny matrix, so coalesce to amortize that cost.
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        corpus = tiled_df.coalesce(
            max(parallelism, estimate_size_bytes(tiled_df) // _HASH_BYTES_PER_TASK)
        )
        idf = compute_idf(corpus)
        num_corpus_passages = count_passages(corpus)
        for block in range(num_blocks):
            block_items = items.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
            ).toArrow()
            index = _fit_index(block_items, corpus, num_corpus_passages, idf, retrieval)
            item_ids = block_items["item_id"].combine_chunks()
            match_dfs.append(
                materialize(
                    _search_corpus(corpus, index, item_ids, retrieval, verification)
                )
            )
    return reduce(DataFrame.union, match_dfs)


def with_contamination(
    docs: DataFrame, matches: DataFrame, output_col: str = "contamination"
) -> DataFrame:
    """Add a struct with ``n_items`` and the best match from :func:`find_benchmark_matches`.

    The best match has the highest ``common_share``, with ties broken by lowest ``item_id``. The
    struct is null for uncontaminated rows.
    """
    sort_key = struct(-col("common_share"), "item_id", "first_word")
    best_match = min_by(
        struct("item_id", "first_word", "cosine", "common_share", "answer_found"),
        sort_key,
    )
    per_item_df = (
        matches.groupBy("key", "item_id")
        .agg(best_match.alias("best"))
        .select("key", "best.*")
    )
    annotations_df = per_item_df.groupBy("key").agg(
        best_match.withField("n_items", count("*")).alias("best")
    )
    return with_annotation(
        docs.drop(output_col), row_key(), materialize(annotations_df), output_col
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows that have a match from :func:`find_benchmark_matches`."""
    flag_col = unique_column_name(docs, "contaminated")
    annotations_df = materialize(matches.select("key", lit(True)).distinct())
    return (
        with_annotation(docs, row_key(), annotations_df, flag_col)
        .where(col(flag_col).isNull())
        .drop(flag_col)
    )


def _split_question_and_answer(answer_col: str | None) -> list[Column]:
    if answer_col:
        return [
            col("text"),
            coalesce(col(answer_col).cast("string"), lit("")).alias("answer"),
        ]
    question = regexp_replace("text", _TRAILING_ANSWER_PATTERN, "$1")
    return [
        question.alias("text"),
        regexp_extract("text", _TRAILING_ANSWER_PATTERN, 2).alias("answer"),
    ]


def _fit_index(
    items: pa.Table,
    corpus: DataFrame,
    num_corpus_passages: int,
    idf: np.ndarray,
    retrieval: RetrievalConfig,
) -> BenchmarkIndex:
    passages = Passages.of(items["text"].combine_chunks())
    terms = passages.terms()
    frequent_terms = np.argsort(idf, kind="stable")[: retrieval.corpus_terms + 1]
    vocabulary = sorted_distinct(
        np.append(terms, frequent_terms[idf[frequent_terms] < idf.max()])
    )
    spark = corpus.sparkSession
    benchmark_df = spark.createDataFrame(
        pa.table({"terms": passages.packed()["terms"]})
    ).coalesce(1)
    corpus_weight = max(num_corpus_passages, len(terms)) ** -0.5
    training_df = benchmark_df.withColumn("weight", lit(len(terms) ** -0.5)).union(
        corpus.select("terms").withColumn("weight", lit(corpus_weight))
    )
    space = fit_latent_space(
        training_df, idf, vocabulary[vocabulary > 0], retrieval.rank
    )
    return BenchmarkIndex(passages, items["answer"].combine_chunks(), space)


def _search_corpus(
    corpus: DataFrame,
    index: BenchmarkIndex,
    item_ids: pa.Array,
    retrieval: RetrievalConfig,
    config: VerificationConfig,
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_index = NgramIndex(index.items, config.run_words)
        for batch, passages in iter_tiled_passages(batches):
            exact_pairs = ngram_index.quotations(passages)
            best = {}
            candidates = index.candidates(
                passages, retrieval.least_cosine, config, sorted(exact_pairs)
            )
            for passage, item_passage, cosine in candidates:
                pair = doc_row, _ = (
                    passages.owner[passage],
                    index.items.owner[item_passage],
                )
                is_exact = (passage, item_passage) in exact_pairs
                result = index.confirm(
                    passages, passage, item_passage, config, is_exact
                )
                if result and (pair not in best or (*result, cosine) > best[pair][:3]):
                    first_word = (
                        passages.first_tile[passage] - passages.edges[doc_row]
                    ) * TILE_WORDS
                    best[pair] = (*result, cosine, first_word)
            if best:
                (doc_rows, item_rows), (
                    lcs_ratios,
                    answer_found,
                    cosines,
                    first_words,
                ) = zip(*best), zip(*best.values())
                columns = {
                    name: batch[name].take(list(doc_rows)) for name in ("key", "doc_id")
                }
                columns |= {
                    "item_id": item_ids.take(list(item_rows)),
                    "first_word": np.array(first_words),
                }
                columns |= {
                    "cosine": np.round(cosines, 3),
                    "common_share": lcs_ratios,
                    "answer_found": answer_found,
                }
                yield pa.record_batch(columns)

    return map_batches(corpus, search_batches, _MATCH_SCHEMA)
