"""Document quality filtering: fixed base rules, then gradient-boosted trees over document statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cirrolake.llm.boosting import (
    FALLING,
    FREE,
    RISING,
    BoostingConfig,
    Forest,
    sigmoid,
)
from cirrolake.llm.frames import (
    collect_features,
    sample_labelled_documents,
    with_text_metrics,
)
from cirrolake.llm.words import TokenizedTexts, as_numpy, splitmix64, window_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their monotonic constraints.
FEATURES = {
    "words": RISING,
    "lettered_share": RISING,
    "symbols_per_word": FALLING,
    "duplicate_line_share": FALLING,
    "repeated_share": FALLING,
    "top_word_share": FALLING,
    "upper_case_share": FALLING,
    "exclaiming_share": FALLING,
    "distinct_share": FREE,
    "short_word_share": FREE,
    "full_stop_share": FREE,
    "numeric_share": FREE,
    "word_length": FREE,
    "words_per_line": FREE,
}


def compute_document_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``COUNT_COLUMNS`` arrays by name and a ``FEATURES`` matrix with one row per text."""
    words = TokenizedTexts.of(texts)
    distinct_words, frequencies = words.distinct()
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(lines.matching(r"[^\x20\x09-\x0D]"))
    word_lengths = words.each(pc.utf8_length(words.vocabulary))
    symbol_counts = sum(
        as_numpy(pc.count_substring(words.vocabulary, symbol)) for symbol in SYMBOLS
    )
    counts = {
        "n_words": words.counts(),
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(symbol_counts[words.codes]),
        "n_dup_lines": lines.counts() - lines.distinct()[0].counts(),
        "n_repeat_words": words.total(_in_repeated_window(words)),
    }
    per_word = {
        "lettered_share": words.total(words.matching(r"\pL")),
        "symbols_per_word": counts["n_symbols"],
        "repeated_share": counts["n_repeat_words"],
        "top_word_share": distinct_words.greatest(frequencies),
        "upper_case_share": words.total(words.each(pc.utf8_is_upper(words.vocabulary))),
        "exclaiming_share": words.total(words.matching("[!?]")),
        "distinct_share": distinct_words.counts(),
        "short_word_share": words.total(word_lengths <= 3),
        "full_stop_share": words.total(words.each(pc.ends_with(words.vocabulary, "."))),
        "numeric_share": words.total(words.matching(r"\d")),
        "word_length": counts["word_chars"],
    }
    per_line = {
        "duplicate_line_share": counts["n_dup_lines"],
        "words_per_line": counts["n_words"],
    }
    features = {"words": counts["n_words"]}
    for totals, units in ((per_word, words), (per_line, lines)):
        features |= {
            name: total / np.maximum(units.counts(), 1)
            for name, total in totals.items()
        }
    int_counts = {name: count.astype(np.int64) for name, count in counts.items()}
    return int_counts, np.column_stack([features[name] for name in FEATURES])


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    hashes = window_hashes(splitmix64(words.owners << 32 | words.codes), REPEAT_WINDOW)
    # Each hash includes the text index, so a window that spans two texts never matches another.
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        order[[duplicates, duplicates + 1]].reshape(-1, 1) + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(depth=4),
) -> Forest:
    """Train on at most ``max_rows`` documents that ``labels`` marks as good (1) or bad (0).

    If there are no labels, every score is 0.5 and only the base rules reject documents.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_rows)
    features, rows = collect_features(
        sample,
        lambda batch: compute_document_statistics(batch["text"])[1],
        len(FEATURES),
    )
    return boosting.fit(features, as_numpy(rows["label"]), list(FEATURES.values()))


def with_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the model's ``score``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in 5-grams
    that occur more than once. A text fails the base rules if it has fewer than ten words (including
    null and empty texts) or if more than 20% of its words are in repeated 5-grams. Otherwise it is
    kept if its score is at least ``min_score``.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counts, features = compute_document_statistics(texts)
        too_short = counts["n_words"] < MIN_WORDS
        failed = too_short | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        score = sigmoid(model.margins(features))
        return counts | {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }

    count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_text_metrics(
        docs,
        score_batch,
        f"{count_schema}, base_failed boolean, kept boolean, score double",
    )
