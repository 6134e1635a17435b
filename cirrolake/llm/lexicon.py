"""A weighted lexicon of words and word stems, learned from document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    desc,
    inline,
    lit,
    struct,
    substring,
    when,
)

from cirrolake.llm.frames import map_batches
from cirrolake.llm.words import TokenizedTexts, as_numpy, slice_batches

STEM_LENGTHS = range(3, 9)

# Lookalike characters and the letters they substitute for.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_WORD_END = " "
_CLEAN_PSEUDOCOUNT = 2.0
_FIT_ITERATIONS = 50


def deobfuscate_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation, decode leetspeak and remove inner separators."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^[^\pL\pN]+|[^\pL\pM\pN]+$", ""
    )
    for char, replacement in (LEETSPEAK_MAP | dict.fromkeys(".-_", "")).items():
        words = pc.replace_substring(words, char, replacement)
    return words


def _iter_term_indices(vocabulary: pa.Array, terms: pa.Array) -> Iterator[np.ndarray]:
    """Yield each word's index in ``terms`` (-1 if absent), first for whole words, then per stem length."""
    whole_words = pc.binary_join_element_wise(
        vocabulary.cast(pa.string()), _WORD_END, ""
    )
    yield as_numpy(pc.index_in(whole_words, terms).fill_null(-1))
    lengths = as_numpy(pc.utf8_length(vocabulary))
    for length in STEM_LENGTHS:
        indices = pc.index_in(
            pc.utf8_slice_codeunits(whole_words, 0, length), terms
        ).fill_null(-1)
        yield np.where(lengths >= length, as_numpy(indices), -1)


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted by the probability that one occurrence gives a document a positive label.

    A term is either a stem or a whole word followed by a space.
    """

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word from :func:`deobfuscate_words` as the noisy-OR of its matching term weights."""
        clean_probs = np.append(1 - self.weights, 1.0)
        return 1 - np.prod(
            [
                clean_probs[indices]
                for indices in _iter_term_indices(vocabulary, self.terms)
            ],
            axis=0,
        )


@dataclass(frozen=True)
class TermCounts:
    """The number of distinct words matching each candidate term in each sampled document."""

    terms: pa.Array
    uses: pa.Table

    def lexicon(self, holdout_fold: int = -1) -> Lexicon:
        """Fit a noisy-OR model by expectation maximisation, excluding ``holdout_fold``.

        The terms in a positive document share responsibility for its label. A term that always co-occurs
        with a stronger predictor, such as a rare word in a heavily duplicated document, is explained away
        and its weight decays to zero.
        """
        train_rows = self.uses.filter(pc.field("fold") != holdout_fold)
        term, count, label = (
            as_numpy(train_rows[name]) for name in ("term", "count", "label")
        )
        doc_indices = np.unique(as_numpy(train_rows["doc_id"]), return_inverse=True)[1]
        smoothed_counts = np.bincount(term, count, len(self.terms)) + _CLEAN_PSEUDOCOUNT
        weights = np.where(np.bincount(term, label, len(self.terms)) > 1, 0.1, 0.0)
        for _ in range(_FIT_ITERATIONS):
            clean_probs = np.exp(
                np.bincount(doc_indices, count * np.log1p(-weights[term]))
            )
            responsibilities = (
                label * count * weights[term] / (1 - 0.999 * clean_probs[doc_indices])
            )
            weights = (
                np.bincount(term, responsibilities, len(self.terms)) / smoothed_counts
            )
        is_informative = weights > 0.01
        return Lexicon(self.terms.filter(is_informative), weights[is_informative])


def _distinct_words(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    return words.respelled(deobfuscate_words(words.vocabulary)).distinct()[0]


def count_terms(sample: DataFrame, max_terms: int) -> TermCounts:
    """Select up to ``max_terms`` candidate terms and count their matches per document.

    ``sample`` (``doc_id``, ``label``, ``fold``, ``text``) must be bounded, as the counts are collected.
    """
    terms = _select_candidate_terms(sample, max_terms)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _distinct_words(batch["text"])
            term_indices = [
                indices[words.codes]
                for indices in _iter_term_indices(words.vocabulary, terms)
            ]
            matches = np.concatenate(
                [
                    (words.owners << 32 | indices)[indices >= 0]
                    for indices in term_indices
                ]
            )
            doc_term_keys, counts = np.unique(matches, return_counts=True)
            doc_rows = batch.select(["doc_id", "label", "fold"]).take(
                doc_term_keys >> 32
            )
            yield doc_rows.append_column(
                "term", doc_term_keys & 0xFFFFFFFF
            ).append_column("count", counts)

    docs = sample.withColumn("doc_id", col("doc_id").cast("long"))
    term_counts = map_batches(
        docs, count_matches, "doc_id long, label int, fold int, term long, count long"
    ).toArrow()
    return TermCounts(
        terms, term_counts.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select terms whose positive rate is at least halfway from the base rate to 1, ranked by positive count.

    A stem qualifies only if different words branch from it. A prefix of a single word fits the sample
    as well as the word itself, but would also match unrelated words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _distinct_words(batch["text"])
            positive_codes = words.codes[as_numpy(batch["label"])[words.owners] == 1]
            doc_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            positive_counts = np.bincount(
                positive_codes, minlength=len(words.vocabulary)
            )
            yield pa.record_batch(
                {
                    "word": words.vocabulary,
                    "used": doc_counts,
                    "marked": positive_counts,
                }
            )

    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    branch_by_length = {
        length: substring("word", length + 1, 1) for length in STEM_LENGTHS
    }
    branch_by_length[STEM_LENGTHS[-1]] = col("word")
    terms = [
        struct(
            concat("word", lit(_WORD_END)).alias("term"), F.hash("word").alias("branch")
        )
    ]
    for length, branch in branch_by_length.items():
        stem = when(F.length("word") >= length, substring("word", 1, length))
        terms.append(struct(stem.alias("term"), F.hash(branch).alias("branch")))
    totals = [F.sum(name).alias(name) for name in ("used", "marked")]
    candidates_df = (
        map_batches(sample, count_words, "word string, used long, marked long")
        .groupBy("word")
        .agg(*totals)
        .select("used", "marked", inline(array(*terms)))
        .dropna()
        .groupBy("term")
        .agg(*totals, (F.min("branch") < F.max("branch")).alias("branches"))
        .where(col("branches") | col("term").endswith(_WORD_END))
        .where(
            (col("marked") > 1) & (col("marked") >= col("used") * (1 + base_rate) / 2)
        )
        .orderBy(desc("marked"), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in candidates_df.collect()], pa.string())
