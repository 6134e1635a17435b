import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cirrolake.llm import queries
from cirrolake.llm.quality import (
    COUNT_COLUMNS,
    compute_document_statistics,
    fit_quality_model,
    with_quality,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_untouched,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_df


def make_untrained_model():
    return fit_quality_model(
        make_numbered_docs(), make_df([], "doc_id long, quality int")
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é# ", "\n", "\r", "\xa0"])).map("".join),
        min_size=1,
    )
)
def test_batch_counts_match_per_document_brute_force(texts):
    counts, _ = compute_document_statistics(pa.array(texts))
    assert list(zip(*counts.values())) == [
        brute_force.quality_counts(text)[:-1] for text in texts
    ]


def test_base_rules_require_ten_words_and_at_most_twenty_percent_repetition():
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        f"{make_distinct_words(44)} {make_distinct_words(5)}",
        f"{make_distinct_words(45)} {make_distinct_words(5)}",
    ]
    scored_df = with_quality(
        make_numbered_docs(*texts), make_untrained_model()
    ).orderBy("doc_id")
    assert scored_df.select("n_repeat_words", "base_failed", "kept").collect() == [
        (0, True, False),
        (0, False, True),
        (10, True, False),
        (10, False, True),
    ]


def test_edge_case_rows_have_exact_counts_and_preserve_columns():
    docs_df = with_conflicting_columns(documents(edge_case_rows())).selectExpr(
        "*", "1 AS n_words"
    )
    scored_df = with_quality(docs_df, make_untrained_model())
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert_columns_untouched(scored_df)


def test_model_rejects_held_out_low_quality_documents_that_pass_base_rules(
    spark, export
):
    labels_df = queries.read_corpus_table(spark, export, "labels")
    verdicts_df = queries.quality_verdicts(spark, export).join(labels_df, "doc_id")
    held_out_pdf = verdicts_df.where("held_out AND NOT base_failed").toPandas()
    retention_rates = held_out_pdf.groupby("quality").kept.mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99
