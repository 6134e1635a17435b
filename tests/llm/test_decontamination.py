from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cirrolake.llm import latent
from cirrolake.llm.decontamination import (
    BenchmarkIndex,
    VerificationConfig,
    RetrievalConfig,
    NgramIndex,
    find_benchmark_matches,
    lcs_length,
    drop_contaminated,
    with_contamination,
)
from cirrolake.llm.words import long_window_hashes, splitmix64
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
from tests.samples import make_df

ITEM_SCHEMA = "item_id long, text string"


def collect_match_pairs(matches) -> set[tuple]:
    return set(map(tuple, matches.select("doc_id", "item_id").collect()))


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    assert lcs_length(left, right) == brute_force.common_subsequence_length(left, right)


def test_distributed_svd_retains_nearly_as_much_energy_as_exact_svd():
    generator = TextGenerator(9)
    texts = [generator.text(32) for _ in range(400)]
    idf = latent.compute_idf(make_numbered_docs(*texts))
    passages = latent.Passages.of(pa.array(texts))
    vocabulary, term_indices = np.unique(passages.terms(), return_inverse=True)
    tfidf = (
        np.array([np.bincount(row, minlength=len(vocabulary)) for row in term_indices])
        * idf[vocabulary]
    )
    norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
    assert latent.tfidf_norms(passages.terms(), idf) == pytest.approx(
        norms[:, 0], rel=1e-5
    )

    passages_df = make_df(
        [(terms, 1.0) for terms in passages.terms().tolist()],
        "terms array<int>, weight double",
    )
    space = latent.fit_latent_space(
        passages_df.repartition(5), idf, vocabulary, rank=30
    )
    exact_energy = np.square(np.linalg.svd(tfidf / norms, compute_uv=False)[:30]).sum()
    assert (
        0.85 * exact_energy
        < np.square(space.project(passages) / norms).sum()
        <= 1.0001 * exact_energy
    )


@pytest.mark.parametrize(
    "retrieval",
    [RetrievalConfig(), RetrievalConfig(block_bytes=20_000)],
    ids=["whole", "blocks"],
)
def test_detects_verbatim_and_paraphrased_items_without_false_positives(retrieval):
    generator = TextGenerator(10)
    items = [generator.text(15 + i % 45) for i in range(150)]

    def pad_with_filler(passage: str) -> str:
        return " ".join(
            [
                generator.text(generator.chance.randrange(100)),
                passage,
                generator.text(30),
            ]
        )

    verbatim = [pad_with_filler(item.upper().replace(" ", ", ")) for item in items]
    paraphrased = [
        pad_with_filler(generator.edited(item, item.count(" ") // 5)) for item in items
    ]
    clean = [pad_with_filler(" ".join(item.split()[:4])) for item in items]
    docs = make_numbered_docs(
        *verbatim, *paraphrased, *clean, f"{generator.text(100_000)} {items[0]}"
    )
    pairs = collect_match_pairs(
        find_benchmark_matches(
            docs, make_df(enumerate(items), ITEM_SCHEMA), retrieval=retrieval
        )
    )
    assert pairs >= {(i, i) for i in range(150)} | {(450, 0)}
    assert len(pairs & {(150 + i, i) for i in range(150)}) >= 0.95 * 150
    assert all(
        doc_id % 150 == item_id and not 300 <= doc_id < 450 for doc_id, item_id in pairs
    )


def test_candidate_retrieval_has_high_recall_against_exhaustive_search():
    generator = TextGenerator(11)
    items = [generator.text(20 + i % 12) for i in range(200)]
    docs = make_numbered_docs(
        *[
            f"{generator.text(9)} {generator.edited(item, len(item) % 10)}"
            for item in items
        ]
    )
    benchmark = make_df(enumerate(items), ITEM_SCHEMA)
    exhaustive = collect_match_pairs(
        find_benchmark_matches(
            docs, benchmark, retrieval=RetrievalConfig(least_cosine=-1e9)
        )
    )
    retrieved = collect_match_pairs(find_benchmark_matches(docs, benchmark))
    assert (
        len(exhaustive) > 150
        and retrieved <= exhaustive
        and len(retrieved) >= 0.95 * len(exhaustive)
    )


def test_candidate_retrieval_has_high_recall_when_rarest_words_are_replaced():
    generator = TextGenerator(15)
    items = [generator.text(20 + i % 40) for i in range(100)]
    clean_texts = [generator.text(200) for _ in range(1000)]
    doc_freq = Counter(word for text in clean_texts for word in set(text.split()))

    # Build synthetic paraphrases by replacing the rarest sixth of an item's words with unseen names.
    def paraphrase(item_id: int, item: str) -> str:
        words = item.split()
        for position in sorted(
            range(len(words)), key=lambda position: doc_freq[words[position]]
        )[: len(words) // 6]:
            words[position] = f"name{item_id}x{position}"
        return " ".join([generator.text(item_id), *words, generator.text(30)])

    docs = make_numbered_docs(
        *[paraphrase(*item_row) for item_row in enumerate(items)], *clean_texts
    )
    benchmark = make_df(enumerate(items), ITEM_SCHEMA)
    exhaustive = collect_match_pairs(
        find_benchmark_matches(
            docs, benchmark, retrieval=RetrievalConfig(least_cosine=-1e9)
        )
    )
    retrieved = collect_match_pairs(find_benchmark_matches(docs, benchmark))
    assert (
        len(exhaustive) > 80
        and retrieved <= exhaustive
        and len(retrieved) >= 0.95 * len(exhaustive)
    )


@pytest.mark.parametrize("answer", ["", "ka"], ids=["unanswered", "answered"])
def test_word_overlap_prefilter_prunes_most_pairs_without_false_negatives(answer):
    generator = TextGenerator(16)
    items = [generator.text(word_count) for word_count in range(1, 61, 2)]
    edited = [
        generator.edited(item, item.count(" ") // divisor)
        for item in items
        for divisor in (2, 3, 9)
    ]
    passages = latent.Passages.of(
        pa.array([f"{generator.text(i)} {text}" for i, text in enumerate(edited)])
    )
    space = latent.LatentSpace(
        np.ones(latent.NUM_TERM_BUCKETS),
        np.zeros(latent.NUM_TERM_BUCKETS, np.int32),
        np.zeros((1, 1)),
    )
    index = BenchmarkIndex(
        latent.Passages.of(pa.array(items)), pa.array([answer] * len(items)), space
    )
    all_pairs = np.indices((len(passages.owner), len(index.lengths))).reshape(2, -1)
    is_confirmed = np.array(
        [
            bool(index.confirm(passages, *pair, VerificationConfig()))
            for pair in all_pairs.T
        ]
    )
    is_candidate = index.may_confirm(passages, *all_pairs, VerificationConfig())
    assert (
        is_confirmed.sum() > 100
        and is_candidate[is_confirmed].all()
        and is_candidate.mean() < 0.5
    )


def test_detects_13_gram_overlap_at_any_offset_in_long_items():
    generator = TextGenerator(17)
    items = [generator.words(count) for count in (32, 38, 48, 59, 100)]
    excerpts = [
        (item_id, " ".join(words[start : start + 13]))
        for item_id, words in enumerate(items)
        for start in range(len(words) - 12)
    ]
    texts = [
        f"{generator.text(i % 37)} {excerpt} {generator.text(i % 3 * 20)}"
        for i, (_, excerpt) in enumerate(excerpts)
    ]
    docs = make_numbered_docs(*texts, *[generator.text(200) for _ in range(200)])
    matches = find_benchmark_matches(
        docs, make_df(enumerate(map(" ".join, items)), ITEM_SCHEMA)
    )
    assert collect_match_pairs(matches) == {
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(excerpts)
    }


def test_ngram_index_ignores_short_interrupted_and_cross_text_overlaps():
    def make_passages(*texts: list[str]) -> latent.Passages:
        return latent.Passages.of(pa.array([" ".join(words) for words in texts]))

    item_words = [f"asked{i}" for i in range(64)]
    filler = TextGenerator(18).words(25)
    index = NgramIndex(
        make_passages(item_words[:32], item_words[32:]), VerificationConfig().run_words
    )
    assert index.quotations(make_passages(item_words[:13], item_words[-13:])) == {
        (0, 0),
        (1, 1),
    }
    assert not index.quotations(
        make_passages(
            item_words[:12],
            [*item_words[:7], "ka", *item_words[7:14]],
            item_words[25:39],
        )
    )
    assert not index.quotations(
        make_passages(filler + item_words[:7], item_words[7:14] + filler)
    )
    assert not index.quotations(make_passages([]))


def test_detects_item_present_in_most_documents_but_not_when_reversed():
    generator = TextGenerator(12)
    item = generator.text(30)
    texts = [f"{generator.text(50)} {item} {generator.text(50)}" for _ in range(60)]
    matches = find_benchmark_matches(
        make_numbered_docs(*texts, " ".join(item.split()[::-1])),
        make_df([(1, item)], ITEM_SCHEMA),
    )
    assert collect_match_pairs(matches) == {(doc_id, 1) for doc_id in range(60)}


@pytest.mark.parametrize("in_column", [True, False], ids=["column", "marker"])
def test_loose_paraphrase_matches_only_when_followed_by_answer(in_column):
    generator = TextGenerator(13)
    question = [f"asked{i}" for i in range(24)]
    paraphrase = " ".join(
        word if i % 2 or i == 0 else "ka" for i, word in enumerate(question)
    )
    clean_texts = [generator.text(50) for _ in range(30)]
    docs = make_numbered_docs(
        f"{paraphrase}? It is Forty Two.", f"{paraphrase}? Nobody knows.", *clean_texts
    )
    text = " ".join(question) + ("" if in_column else "\nAnswer: forty two")
    benchmark = make_df([(1, text, "forty two")], f"{ITEM_SCHEMA}, solution string")
    matches = find_benchmark_matches(docs, benchmark, "solution" if in_column else None)
    assert matches.select("doc_id", "common_share", "answer_found").collect() == [
        (0, 13 / 24, True)
    ]


def test_contamination_is_evaluated_per_row_for_edge_case_documents_and_items(any_plan):
    item = TextGenerator(14, "zu xe qo wy").text(25)
    contaminated_rows = [(None, item), (77, item), (77, item)]
    docs = with_conflicting_columns(documents([*edge_case_rows(), *contaminated_rows]))
    benchmark = make_df(
        [(2, item), (2, item), (1, item), (3, None), (4, "?!"), (None, "one")],
        ITEM_SCHEMA,
    )
    matches = find_benchmark_matches(docs, benchmark)
    flagged_df = (
        with_contamination(docs, matches)
        .select("doc_id", "contamination.*")
        .dropna(subset="n_items")
    )
    assert_same_rows(
        flagged_df.select("doc_id", "item_id", "n_items"),
        [(doc_id, 1, 2) for doc_id, _ in contaminated_rows],
    )
    clean_df = drop_contaminated(docs, matches)
    assert_same_rows(clean_df.select("doc_id", "text"), edge_case_rows())
    assert_columns_untouched(clean_df)


def test_empty_corpus_or_benchmark_has_no_matches():
    assert find_benchmark_matches(
        make_numbered_docs(), make_df([(1, "some words to look for")], ITEM_SCHEMA)
    ).isEmpty()
    assert find_benchmark_matches(
        make_numbered_docs("some words"), make_df([], ITEM_SCHEMA)
    ).isEmpty()


def test_latent_space_is_fitted_on_every_passage_of_every_document():
    generator = TextGenerator(19)
    item = generator.text(50)
    texts = [generator.text(70_000), "", *[generator.text(20) for _ in range(5100)]]
    with mock.patch.object(
        BenchmarkIndex, "__init__", autospec=True, side_effect=InterruptedError
    ) as mock_init:
        with pytest.raises(InterruptedError):
            find_benchmark_matches(
                make_numbered_docs(*texts),
                make_df([(1, item)], ITEM_SCHEMA),
                retrieval=RetrievalConfig(rank=4),
            )
    space = mock_init.call_args.args[-1]

    datasets = [
        latent.Passages.of(pa.array(dataset_texts)).terms().tolist()
        for dataset_texts in ([item], texts)
    ]
    passages = [
        (terms, len(dataset) ** -0.5) for dataset in datasets for terms in dataset
    ]
    passages_df = make_df(passages, "terms array<int>, weight double").coalesce(1)
    expected = latent.fit_latent_space(
        passages_df, space.idf, np.flatnonzero(space.row_of), rank=4
    )
    assert np.allclose(abs(space.term_vectors), abs(expected.term_vectors), atol=1e-3)


def test_corpus_is_scanned_once_for_fitting_and_searching_all_blocks(spark):
    generator = TextGenerator(20)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generator.text(30) for _ in range(6)]
    docs = make_numbered_docs(
        *[f"{generator.text(40)} {item}" for item in items],
        generator.text(90),
        "",
        None,
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    two_block_config = RetrievalConfig(block_bytes=len("".join(items)) - 1)
    benchmark = make_df(enumerate(items), ITEM_SCHEMA)
    matches = find_benchmark_matches(
        docs.mapInArrow(count_rows, docs.schema), benchmark, retrieval=two_block_config
    )
    assert (
        collect_match_pairs(matches) == {(i, i) for i in range(6)}
        and rows_read.value == 9
    )


def test_packed_passages_round_trip_from_any_batch_slice():
    generator = TextGenerator(21)
    texts = pa.array(
        [None, generator.text(1), "?!", generator.text(32), generator.text(100), ""]
    )
    packed = pa.record_batch(latent.Passages.of(texts).packed())
    for row_slice in (slice(None), slice(0, 1), slice(2, 5)):
        unpacked = latent.Passages.unpacked(packed[row_slice])
        np.testing.assert_equal(
            vars(unpacked), vars(latent.Passages.of(texts[row_slice]))
        )


@pytest.mark.parametrize(
    "tile_count, term_count", [(0, 5), (3, 1), (2, 2), (3000, 300), (20, 70_000)]
)
def test_sparse_count_matrix_product_matches_dense(tile_count, term_count):
    rng = np.random.default_rng(22)
    tiles = rng.zipf(1.2, (tile_count, latent.TILE_WORDS)) % term_count
    tiles[::7] = 0
    dense = np.zeros((tile_count, term_count))
    np.add.at(dense, (np.arange(tile_count)[:, None], tiles), tiles > 0)
    tile_vectors, term_vectors = (
        rng.integers(-9, 9, (row_count, 5)).astype(np.float32)
        for row_count in dense.shape
    )
    assert np.array_equal(
        latent.CountMatrix.by_tile(tiles) @ term_vectors, dense @ term_vectors
    )
    assert np.array_equal(
        latent.CountMatrix.by_term(tiles, term_count) @ tile_vectors,
        dense.T @ tile_vectors,
    )


@pytest.mark.parametrize("width", [1, 2, 8, 13, 3001])
def test_long_window_hashes_match_only_for_equal_windows(width):
    words = np.random.default_rng(23).integers(0, 2, 3000)
    windows = [
        words[start : start + width].tobytes()
        for start in range(len(words) - width + 1)
    ]
    hashes = long_window_hashes(splitmix64(words), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
