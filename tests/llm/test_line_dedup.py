from collections import Counter
from itertools import accumulate, combinations, pairwise
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from cirrolake.llm import line_dedup
from cirrolake.llm.line_dedup import (
    line_chunks,
    find_passage_spans,
    remove_repeated_chunks,
)
from cirrolake.llm.queries import read_documents
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    TextGenerator,
    assert_columns_untouched,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)


def chunk_lines(lines: list[str]) -> list[bytes]:
    content = "\n".join(lines).encode()
    return [content[start:end] for start, end, *_ in line_chunks(content)]


def find_passages(lines: list[str], words: int = 50) -> list[tuple[int, int]]:
    """Every run of lines with more than so many words that starts and ends in a filled line."""
    before = list(accumulate((len(line.encode().split()) for line in lines), initial=0))
    return [
        (first, beyond)
        for first, beyond in combinations(range(len(before)), 2)
        if before[beyond] - before[first] > words
        and lines[first].strip()
        and lines[beyond - 1].strip()
    ]


def reference_line_dedup(texts: list[list[str]], words: int = 50) -> list[tuple]:
    """The result for texts without blank lines, from a set of all the chunks and passages seen so far."""
    seen, rows = set(), []
    for doc_id, lines in enumerate(texts):
        chunks = pairwise(
            accumulate(
                (chunk.count(b"\n") + 1 for chunk in chunk_lines(lines)), initial=0
            )
        )
        removed = set()
        for first, beyond in sorted({*chunks, *find_passages(lines, words)}):
            if tuple(lines[first:beyond]) in seen:
                removed.update(range(first, beyond))
            seen.add(tuple(lines[first:beyond]))
        text = "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        )
        rows.append(
            (
                doc_id,
                text,
                sum(number - 1 not in removed for number in removed),
                len(removed),
            )
        )
    return rows


def repetitive_texts() -> list[list[str]]:
    writer = TextGenerator(7, "kä lo mi 猫 su ta")
    block, footer = writer.lines(20), writer.lines(1)
    texts = [
        [*writer.lines(number % 6), *block, *writer.lines(number % 4)]
        for number in range(150)
    ]
    texts += [[*writer.lines(number % 5), *footer] for number in range(30)]
    return [*texts, texts[-1], writer.lines(9) * 4]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(["", " ", "\r", *"abcdefgh"])))
def test_chunks_have_several_lines_and_cover_all_that_are_not_blank(lines):
    filled = [line.encode() for line in lines if line.strip()]
    chunks = [chunk.split() for chunk in chunk_lines(lines)]
    assert all(len(chunk) > 1 for chunk in chunks)
    assert [line for chunk in chunks for line in chunk] == (
        filled if len(filled) > 1 else []
    )


def test_inserted_lines_change_only_the_chunks_beside_them():
    writer = TextGenerator(8)
    lines = writer.lines(300)
    shifted = [*writer.lines(1), *lines[:150], *writer.lines(1), *lines[150:]]
    assert (
        len(chunk_lines(lines)) > 80
        and len(set(chunk_lines(lines)) - set(chunk_lines(shifted))) <= 5
    )


def test_each_chunk_stays_only_where_it_first_stands(any_plan):
    texts = repetitive_texts()
    expected = reference_line_dedup(texts)
    assert_same_rows(
        remove_repeated_chunks(make_numbered_docs(*map("\n".join, texts))), expected
    )
    assert (
        expected[0][2] == 0
        and min(row[3] for row in expected[1:150]) == 20
        and expected[-2][1] == ""
    )


def test_equal_fingerprints_remove_nothing_unless_the_bytes_are_equal():
    def colliding(content, window):
        return [(*chunk[:2], 0) for chunk in line_chunks(content, window)]

    texts = repetitive_texts()
    colliding.__module__ = line_dedup.__name__
    with mock.patch.object(line_dedup, "line_chunks", colliding):
        rewritten = remove_repeated_chunks(make_numbered_docs(*map("\n".join, texts)))
    assert_same_rows(rewritten, reference_line_dedup(texts))


def test_white_space_around_a_chunk_stays_and_rare_chunks_can_be_spared():
    docs = documents([(None, "a\nb"), (2, "a\nb"), (3, "\n a\nb"), (4, "\na\nb\n \n")])
    expected = [
        (None, "", 1, 2),
        (2, "a\nb", 0, 0),
        (3, "\n a\nb", 0, 0),
        (4, "\n \n", 1, 2),
    ]
    assert_same_rows(remove_repeated_chunks(docs), expected)
    assert_same_rows(
        remove_repeated_chunks(docs, least_uses=4).select("doc_id", "text"), docs
    )


def test_a_repeated_row_counts_as_one_use():
    docs = documents([(1, "a\nb")] * 3 + [(2, "a\nb")] * 2)
    assert_same_rows(
        remove_repeated_chunks(docs), [(1, "a\nb", 0, 0)] * 3 + [(2, "", 1, 2)] * 2
    )
    assert_same_rows(
        remove_repeated_chunks(docs, least_uses=3).select("doc_id", "text"), docs
    )


def test_one_of_a_crowd_of_copies_stays(any_plan):
    rewritten = remove_repeated_chunks(make_numbered_docs(*["a\nb"] * 3000))
    assert_same_rows(
        rewritten,
        [(0, "a\nb", 0, 0), *((doc_id, "", 1, 2) for doc_id in range(1, 3000))],
    )


def test_a_line_of_over_fifty_words_stays_only_once_whatever_surrounds_it(any_plan):
    writer = TextGenerator(9, "kä lo mi 猫 su ta")
    passage = writer.text(51)
    shorter = writer.text(50) + " "
    surroundings = [
        (writer.lines(number % 4), writer.lines(number % 3)) for number in range(24)
    ]
    quoting = ["\n".join([*before, passage, *after]) for before, after in surroundings]
    spared = [shorter, shorter, f"{writer.text(8)}\n{shorter}"]
    expected = [
        (quoting[0], 0, 0),
        *(("\n".join(before + after), 1, 1) for before, after in surroundings[1:]),
        *((text, 0, 0) for text in spared),
    ]
    rewritten = remove_repeated_chunks(make_numbered_docs(*quoting, *spared))
    assert_same_rows(rewritten, [(doc_id, *row) for doc_id, row in enumerate(expected)])


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["", " ", "a", "b c", "d e f", "g h i j k l"]), max_size=12
    )
)
def test_every_passage_is_covered_by_the_runs_within_it(lines):
    content = "\n".join(lines).encode()
    spans = [(start, end) for start, end, _ in find_passage_spans(content, 4)]
    runs = [
        range(content.count(b"\n", 0, start), content.count(b"\n", 0, end) + 1)
        for start, end in spans
    ]
    assert all(len(content[start:end].split()) > 4 for start, end in spans)
    for first, beyond in find_passages(lines, 4):
        covered = {
            number
            for run in runs
            if first <= run.start and run.stop <= beyond
            for number in run
        }
        assert covered >= {
            number for number in range(first, beyond) if lines[number].strip()
        }


def test_a_passage_of_short_lines_goes_from_its_first_line_to_its_last(any_plan):
    writer = TextGenerator(11, "kä lo mi 猫 su ta")
    passage = [writer.text(17), "", writer.text(1), writer.text(30), writer.text(3)]
    surroundings = [
        (writer.lines(number % 7), writer.lines(number % 5)) for number in range(35)
    ]
    quoting = ["\n".join([*before, *passage, *after]) for before, after in surroundings]
    expected = [
        (quoting[0], 0, 0),
        *(("\n".join(sum(around, [])), 1, 4) for around in surroundings[1:]),
    ]
    rewritten = remove_repeated_chunks(make_numbered_docs(*quoting))
    assert_same_rows(rewritten, [(doc_id, *row) for doc_id, row in enumerate(expected)])


def test_overlapping_and_periodic_passages_go_as_if_every_run_were_compared():
    writer = TextGenerator(12)
    stock = [writer.text(words) for words in (1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 7, 9)]
    texts = [writer.chance.choices(stock, k=1 + number % 25) for number in range(120)]
    texts += [["la"] * 40, ["tra", "li"] * 20]
    rewritten = remove_repeated_chunks(
        make_numbered_docs(*map("\n".join, texts)), passage_words=8
    )
    assert_same_rows(rewritten, reference_line_dedup(texts, 8))


def test_long_lines_within_a_removed_chunk_are_counted_once():
    writer = TextGenerator(10)
    text = "\n".join([writer.text(60), writer.text(5), writer.text(70)])
    assert_same_rows(
        remove_repeated_chunks(make_numbered_docs(text, text)),
        [(0, text, 0, 0), (1, "", 1, 3)],
    )


def test_the_export_keeps_every_distinct_line_and_no_long_line_twice(spark, export):
    def lines(docs) -> Counter:
        texts = (row.text or "" for row in docs.select("text").collect())
        return Counter(
            line
            for text in texts
            for line in text.encode().split(b"\n")
            if line.strip()
        )

    docs = read_documents(spark, export)
    before = lines(docs)
    after = lines(remove_repeated_chunks(docs))
    passages = [line for line in before if len(line.split()) > 50]
    assert after.keys() == before.keys()
    assert max(map(before.get, passages)) > 1 and max(map(after.get, passages)) == 1


def test_odd_and_repeated_rows_stay_as_they_are():
    rewritten = remove_repeated_chunks(
        with_conflicting_columns(documents(edge_case_rows()))
    )
    assert_same_rows(
        rewritten.select("doc_id", "text", "removed_lines"),
        [(*row, 0) for row in edge_case_rows()],
    )
    assert_columns_untouched(rewritten)
