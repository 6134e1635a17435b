"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cirrolake.llm.boosting import (
    FREE,
    RISING,
    BoostingConfig,
    Calibration,
    Forest,
    fit_isotonic,
    sigmoid,
)
from cirrolake.llm.frames import (
    collect_features,
    sample_labelled_documents,
    with_text_metrics,
)
from cirrolake.llm.lexicon import Lexicon, count_terms, deobfuscate_words
from cirrolake.llm.words import TokenizedTexts, as_numpy
from cirrolake.sources.scratch import pinned

# Common English insults. Other toxic terms, including non-English ones, are learned from the labels.
INSULTS = tuple(
    "asshole bastard bitch clown coward creep cretin disgusting dumb fool freak garbage idiot idiots "
    "imbecile jerk liar loser losers moron morons pathetic scum scumbag stupid trash ugly useless "
    "worthless".split()
)

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON_WORDS = tuple(
    "you you're your yours yourself yourselves du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos tú tus usted ustedes vosotros".split()
)

FEATURES = {
    "lexicon_hits": RISING,
    "lexicon_evidence": RISING,
    "lexicon_strongest": RISING,
    "lexicon_density": RISING,
    "lexicon_peak_density": RISING,
    "insults": RISING,
    "insult_density": RISING,
    "second_person_proximity": RISING,
    "second_person_rate": FREE,
    "capitals_rate": FREE,
    "exclamation_rate": FREE,
    "punctuation_run_rate": FREE,
    "obfuscation_rate": RISING,
    "words": FREE,
}

_NUM_FOLDS = 5
_DENSITY_WINDOW_WORDS = 50
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[\d@$*!]+\pL",
        r"\pL[._-]\pL[._-]\pL",
        *(4 * c for c in string.ascii_lowercase),
    ]
)
# Weight of the uncalibrated score, blended in to break ties where the calibration curve is flat.
_TIE_BREAK_WEIGHT = 1e-6


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon, insults: Sequence[str] = INSULTS
) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Rates and densities are per word."""
    words = TokenizedTexts.of(texts)
    normalized = deobfuscate_words(words.vocabulary)
    weights = lexicon.weigh(normalized)[words.codes]
    is_insult = words.each(pc.is_in(normalized, pa.array(insults, normalized.type)))
    is_second_person = words.each(
        pc.is_in(normalized, pa.array(SECOND_PERSON_WORDS, normalized.type))
    )
    num_words = np.maximum(words.counts(), 1)
    features = {
        "lexicon_hits": words.total(weights > 0),
        "lexicon_evidence": words.total(-np.log1p(-0.999 * weights)),
        "lexicon_strongest": words.greatest(weights),
        "lexicon_density": words.total(weights) / num_words,
        "lexicon_peak_density": _max_window_density(words, weights),
        "insults": words.total(is_insult),
        "insult_density": words.total(is_insult) / num_words,
        "second_person_proximity": _second_person_proximity(
            words, np.maximum(weights, is_insult), is_second_person
        ),
        "second_person_rate": words.total(is_second_person) / num_words,
        "capitals_rate": words.total(words.matching(r"\p{Lu}\p{Lu}")) / num_words,
        "exclamation_rate": words.total(words.matching("[!?]")) / num_words,
        "punctuation_run_rate": words.total(words.matching("[[:punct:]]{2}"))
        / num_words,
        "obfuscation_rate": words.total(words.matching(_OBFUSCATION_PATTERN))
        / num_words,
        "words": words.counts(),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _max_window_density(words: TokenizedTexts, weights: np.ndarray) -> np.ndarray:
    """Return each text's peak weight density over a sliding window, so long benign passages do not dilute it."""
    positions = np.flatnonzero(weights)
    hits = words.where(positions)
    padded_positions = positions + hits.owners * _DENSITY_WINDOW_WORDS
    # Round to whole numbers so floating-point error from earlier texts cannot affect a text's sums.
    cumsum = np.append(0, np.cumsum(np.rint(1000 * weights[positions])))
    window_sums = (
        cumsum[
            np.searchsorted(padded_positions, padded_positions + _DENSITY_WINDOW_WORDS)
        ]
        - cumsum[:-1]
    )
    return hits.greatest(window_sums / (1000 * _DENSITY_WINDOW_WORDS))


def _second_person_proximity(
    words: TokenizedTexts, weights: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's maximum ratio of word weight to distance from the nearest second-person word."""
    hit_positions = np.flatnonzero(weights)
    pronoun_positions = np.flatnonzero(is_second_person)
    if not len(pronoun_positions):
        return np.zeros(words.text_count)
    hits = words.where(hit_positions)
    neighbors = pronoun_positions.take(
        np.searchsorted(pronoun_positions, hit_positions) - [[1], [0]], mode="clip"
    )
    proximity = (words.owners[neighbors] == hits.owners) / np.maximum(
        abs(neighbors - hit_positions), 1
    )
    return hits.greatest(weights[hit_positions] * proximity.max(axis=0))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    insults: tuple[str, ...]
    forest: Forest
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = self.forest.margins(
            extract_toxicity_features(texts, self.lexicon, self.insults)
        )
        return (1 - _TIE_BREAK_WEIGHT) * self.calibration(
            margins
        ) + _TIE_BREAK_WEIGHT * sigmoid(margins)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 5_000,
    insults: Sequence[str] = INSULTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label_col``).

    A lexicon of up to ``max_terms`` terms is learned first. To avoid label leakage, the trees are
    trained on out-of-fold lexicon features and the calibration is fitted on out-of-fold margins.
    If there are no labels, every score is approximately 0.
    """
    fold_expr = pmod(xxhash64("text"), lit(_NUM_FOLDS)).cast("int")
    with pinned(
        sample_labelled_documents(docs, labels, label_col, max_rows).withColumn(
            "fold", fold_expr
        )
    ) as sample:
        term_counts = count_terms(sample, max_terms)
        lexicons = [
            term_counts.lexicon(held_out_fold) for held_out_fold in range(_NUM_FOLDS)
        ]

        def extract_oof_features(batch: pa.RecordBatch) -> np.ndarray:
            result = np.zeros((len(batch), len(FEATURES)))
            for fold, lexicon in enumerate(lexicons):
                in_fold = as_numpy(batch["fold"]) == fold
                result[in_fold] = extract_toxicity_features(
                    batch["text"].filter(in_fold), lexicon, insults
                )
            return result

        features, rows = collect_features(sample, extract_oof_features, len(FEATURES))

    targets = as_numpy(rows["label"])
    folds = as_numpy(rows["fold"])
    constraints = list(FEATURES.values())
    oof_margins = np.zeros(len(targets))
    for mask in folds == np.arange(_NUM_FOLDS)[:, None]:
        oof_margins[mask] = boosting.fit(
            features[~mask], targets[~mask], constraints
        ).margins(features[mask])
    forest = boosting.fit(features, targets, constraints)
    return ToxicityModel(
        term_counts.lexicon(),
        tuple(insults),
        forest,
        fit_isotonic(oof_margins, targets),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity probability column in [0, 1]. Null and empty texts are also scored."""
    return with_text_metrics(
        docs, lambda texts: {output_col: model.scores(texts)}, f"`{output_col}` double"
    )
