import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cirrolake.llm import queries
from cirrolake.llm.language import HypervectorSpace, fit_language_model, with_language
from tests.llm.samples import (
    TextGenerator,
    assert_columns_untouched,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_df

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {
    "forth": "kal mon sut rip",
    "back": "lak nom tus pir",
    "east": "ка ло ми не 猫",
}


@pytest.fixture(scope="module")
def model():
    generators = {
        lang: TextGenerator(1, syllables) for lang, syllables in SYLLABLES.items()
    }
    rows = [
        (lang, generator.text(40))
        for lang, generator in generators.items()
        for _ in range(20)
    ]
    invalid_rows = [(None, "words without a label"), ("mute", "123"), ("mute", None)]
    return fit_language_model(
        make_df([*rows, *invalid_rows], "lang string, text string")
    )


def test_profile_is_bundle_of_bound_and_rotated_letter_vectors():
    space = HypervectorSpace(dimensions=256)
    normalized_text = " abab äb "
    letter_vectors = {
        letter: 1 - 2.0 * space.letter_bits(np.array([ord(letter)]))[0]
        for letter in normalized_text
    }
    bundle = sum(
        math.sqrt(count)
        * np.roll(letter_vectors[first], 2)
        * np.roll(letter_vectors[second], 1)
        * letter_vectors[third]
        for (first, second, third), count in Counter(
            zip(normalized_text, normalized_text[1:], normalized_text[2:])
        ).items()
    )
    profiles = space.profiles(pa.array(["other", "ABab, 12 Äb!", "?"]))
    assert profiles[1] == pytest.approx(bundle / np.linalg.norm(bundle), abs=1e-6)
    assert not profiles[2].any()


def test_distinguishes_languages_by_letter_order_and_script(model):
    texts = [TextGenerator(2, syllables).text(8) for syllables in SYLLABLES.values()]
    predictions = (
        with_language(make_numbered_docs(*texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == list(
        SYLLABLES
    ) and model.languages == sorted(SYLLABLES)


def test_prediction_uses_full_text_not_only_prefix(model):
    text = f"{TextGenerator(3, SYLLABLES['forth']).text(2000)} {TextGenerator(3, SYLLABLES['back']).text(20_000)}"
    assert with_language(make_numbered_docs(text), model).first().lang_pred == "back"


def test_language_is_undetermined_iff_text_has_no_letters(model):
    predictions_df = with_language(
        with_conflicting_columns(documents(edge_case_rows())), model
    )
    rows = predictions_df.select("text", "lang_pred", "score").collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        for row in rows
    )
    assert_columns_untouched(predictions_df)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined():
    train_df = make_df(
        [("b", "same words"), ("a", "same words")], "lang string, text string"
    )
    assert (
        with_language(make_numbered_docs("same"), fit_language_model(train_df))
        .first()
        .lang_pred
        == "a"
    )
    assert with_language(
        make_numbered_docs("same"), fit_language_model(train_df.limit(0))
    ).first()[2:] == ("und", 0)


def test_accuracy_on_held_out_documents(spark, export):
    labels_df = queries.read_corpus_table(spark, export, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, export)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (predictions.lang == predictions.lang_pred).mean() > 0.995
