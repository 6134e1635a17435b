from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cirrolake.llm import token_groups
from cirrolake.llm.jaccard import drop_near_duplicates, find_jaccard_components
from cirrolake.llm.token_groups import TokenSetGroup, find_links
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    TextGenerator,
    assert_columns_untouched,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus with duplicates, edit chains, a near-threshold cluster, shared passages and short texts."""
    generator, texts = TextGenerator(4), []
    for length in (12, 40, 150, 600):
        text = generator.text(length)
        texts += [text, text.upper(), text.replace(" ", "\t \n")]
        for _ in range(25):
            texts.append(text := generator.edited(text, max(length // 100, 1)))
    base_text = generator.text(120)
    passage = generator.text(60)
    texts += [generator.edited(base_text, i % 4) for i in range(120)]
    texts += [f"{passage} {generator.text(i)}" for i in range(40)]
    texts += [generator.text(i % 9) for i in range(200)]
    return [
        *zip(generator.chance.sample(range(1000, 9000), len(texts)), texts),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5"), (2, "1")]
)
def test_components_and_link_counts_match_brute_force(width, threshold):
    rows = make_adversarial_corpus()
    components_df = find_jaccard_components(documents(rows), width, float(threshold))
    assert_same_rows(
        components_df, brute_force.jaccard_components(rows, width, threshold)
    )


def test_cluster_split_across_many_groups_keeps_all_links(as_if_large):
    rows = make_adversarial_corpus()
    with mock.patch.multiple(
        token_groups, GROUP_SETS=7, GROUP_TOKENS=1000, _BLOCK_TOKENS=50
    ):
        components_df = find_jaccard_components(documents(rows), 3, 0.9)
    assert_same_rows(components_df, brute_force.jaccard_components(rows, 3, "0.9"))


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(102)]
    docs = make_numbered_docs(
        " ".join(words), " ".join(words[10:]), " ".join(words[:91])
    )
    assert_same_rows(
        find_jaccard_components(docs, 3, 0.9),
        [(0, 100, 0, 1), (1, 90, 0, 1), (2, 89, 2, 0)],
    )


def test_group_is_pruned_when_similarity_upper_bound_is_below_threshold():
    def make_group(first_id: int, *token_sets: range) -> TokenSetGroup:
        return TokenSetGroup.of(
            [
                (first_id + offset, 1, np.array(tokens))
                for offset, tokens in enumerate(token_sets)
            ]
        )

    target = make_group(0, range(10), range(10, 20))
    threshold = Fraction(4, 5)
    with mock.patch.object(
        token_groups, "_dense", side_effect=AssertionError("opened")
    ):
        assert not find_links(make_group(5, range(15, 25)), target, threshold).any()
    links = find_links(make_group(5, range(5, 15), range(11, 21)), target, threshold)
    assert links.tolist() == [[False, False], [False, True]]


def test_keeps_one_row_per_component_and_preserves_columns(any_plan):
    generator = TextGenerator(5)
    text = generator.text(200)
    other_text = generator.text(200)
    rows = [
        (7, text),
        (3, generator.edited(text, 2)),
        (9, text),
        (4, other_text),
        (4, other_text),
    ]
    rows += [(None, text), (5, ""), (6, "")]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(rows)))
    assert_same_rows(deduped_df.select("doc_id"), [(3,), (4,), (None,), (5,), (6,)])
    assert_columns_untouched(deduped_df)


def test_finds_link_when_different_texts_share_a_doc_id():
    generator = TextGenerator(5)
    text = generator.text(200)
    components_df = find_jaccard_components(
        documents([(1, text), (2, generator.edited(text, 1)), (2, generator.text(900))])
    )
    assert_same_rows(
        components_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (2, 1)]
    )


def test_counts_many_exact_duplicates_without_enumerating_pairs(spark, as_if_large):
    duplicates_df = spark.range(30_000).select(
        col("id").alias("doc_id"), lit(TextGenerator(6).text(20)).alias("text")
    )
    counts_df = (
        find_jaccard_components(duplicates_df)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert counts_df.collect() == [(0, 29_999, 30_000)]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(make_numbered_docs(), threshold=0)
