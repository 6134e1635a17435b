"""The insults in this module, whether real or invented words, are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from cirrolake.llm import queries
from cirrolake.llm.frames import sample_labelled_documents
from cirrolake.llm.lexicon import Lexicon
from cirrolake.llm.toxicity import (
    FEATURES,
    fit_toxicity_model,
    extract_toxicity_features,
    with_toxicity,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    TextGenerator,
    assert_columns_untouched,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_df

LABEL_SCHEMA = "doc_id long, toxic int"
EMPTY_LEXICON = Lexicon(pa.array([], pa.string()), np.empty(0))


def extract_features(*texts: str) -> list[dict[str, float]]:
    return [
        dict(zip(FEATURES, row))
        for row in extract_toxicity_features(pa.array(texts), EMPTY_LEXICON)
    ]


@pytest.fixture(scope="module")
def model():
    generator, texts = TextGenerator(1), []
    for doc_id in range(600):
        slurs = (
            [f"zrbk{suffix}" for suffix in generator.words(3)]
            if doc_id % 5 == 0
            else []
        )
        texts.append(
            " ".join([*generator.words(30), *slurs, *generator.words(doc_id % 7 * 40)])
        )
    docs_df = make_numbered_docs(*texts).union(
        documents(edge_case_rows()).where("doc_id IS NULL OR doc_id < 0")
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    return fit_toxicity_model(
        docs_df,
        make_df([*labels, (None, 1), (-5, 0), (1, None), (9999, 1)], LABEL_SCHEMA),
    )


def test_features_count_obfuscated_insults_capitals_and_punctuation():
    (features,) = extract_features("YOU are an 1d10t, a m.o.r.o.n and sooooo stupid!!")
    assert (
        features["words"],
        features["insults"],
        features["second_person_proximity"],
    ) == (9, 3, 1 / 3)
    rate_features = [
        "insult_density",
        "capitals_rate",
        "exclamation_rate",
        "obfuscation_rate",
    ]
    assert [9 * features[name] for name in rate_features] == pytest.approx([3, 1, 1, 3])


def test_proximity_does_not_cross_document_boundaries():
    feature_rows = extract_features("thank you", "idiot", "you idiot")
    assert [row["second_person_proximity"] for row in feature_rows] == [0, 0, 1]


def test_learned_stem_flags_unseen_forms_in_short_and_long_texts(model):
    generator = TextGenerator(1)
    short_text = generator.text(40)
    long_text = generator.text(50_000)
    slurs = "Zrbkfoo zrbkbar ZRBKBAZ!"
    scored_df = with_toxicity(
        make_numbered_docs(
            short_text, long_text, f"{short_text} {slurs}", f"{long_text} {slurs}"
        ),
        model,
    )
    assert [row.score >= 0.5 for row in scored_df.orderBy("doc_id").collect()] == [
        False,
        False,
        True,
        True,
    ]
    assert model.lexicon.weigh(pa.array(["zrbk", "zrbo"])).astype(bool).tolist() == [
        True,
        False,
    ]


def test_edge_case_rows_score_low_and_preserve_columns(model):
    docs_df = with_conflicting_columns(documents(edge_case_rows())).selectExpr(
        "*", "'old' AS score"
    )
    scored_df = with_toxicity(docs_df, model)
    scores = [row.score for row in scored_df.select("score").collect()]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for score in scores
    )
    assert_columns_untouched(scored_df)


def test_model_fitted_without_labels_predicts_non_toxic():
    model = fit_toxicity_model(make_numbered_docs(), make_df([], LABEL_SCHEMA))
    assert with_toxicity(make_numbered_docs("anything"), model).first().score < 0.001
    assert with_toxicity(make_numbered_docs(), model).collect() == []


def test_sampling_respects_limit_and_resolves_duplicate_labels():
    docs_df = documents([(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d")])
    labels_df = make_df(
        [(1, 1), (1, 0), (2, 0), (2, 0), (2, 1), (3, None), (4, 0), (5, 1)],
        LABEL_SCHEMA,
    )
    assert_same_rows(
        sample_labelled_documents(docs_df, labels_df, "toxic", 10),
        [(1, 1, "a"), (2, 0, ""), (4, 0, "d")],
    )
    assert sample_labelled_documents(docs_df, labels_df, "toxic", 2).count() == 2


def test_held_out_recall_precision_and_brier_score_meet_thresholds(spark, export):
    labels_df = queries.read_corpus_table(spark, export, "labels")
    held_out_pdf = (
        queries.toxicity_scores(spark, export)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out_pdf.toxic.sum()
        and true_positives >= 0.95 * held_out_pdf.predicted.sum()
    )
    assert ((held_out_pdf.score - held_out_pdf.toxic) ** 2).mean() < 0.015
