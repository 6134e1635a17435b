from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cirrolake.llm.packing import (
    assemble_sequences,
    first_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from cirrolake.llm.queries import TOKENIZER_FILENAME
from cirrolake.llm.tokenizing import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_df

PIECE_SCHEMA = "doc_id long, start long, length long"


def ids_of(content: bytes) -> list[int]:
    return np.frombuffer(content, ID_TYPE).tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_reference_tokenizer(name, by_word):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*EDGE_CASE_TEXTS[1:-1], *"aZsß'é \n.!<|_1\u0301\u030cÿµ×", "'ll", "word"]
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert list(map(ids_of, encoder.encode(pa.array(texts)))) == expected

    assert encoder.works_by_word == by_word
    assert_ids_match()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_brute_force(sizes):
    assert first_fit(sizes, 20) == brute_force.first_fit(sizes, 20)


def test_first_fit_rejects_oversized_piece():
    with pytest.raises(ValueError, match="no bin"):
        first_fit([21], 20)


def test_packs_longest_pieces_first():
    packed_df = pack_pieces(
        make_df([(length, 0, length) for length in (2, 3, 4, 6, 7, 8)], PIECE_SCHEMA),
        10,
    )
    expected = [(8, 0, 0), (2, 0, 8), (7, 1, 0), (3, 1, 7), (6, 2, 0), (4, 2, 6)]
    assert_same_rows(packed_df.select("length", "sequence_id", "offset"), expected)


def test_grouped_packing_is_dense_seeded_and_independent_of_partitioning(as_if_large):
    pieces_df = make_df(
        [(doc_id, 0, 1 + doc_id * doc_id % 97) for doc_id in range(3000)], PIECE_SCHEMA
    )
    packed_rows = pack_pieces(pieces_df, 128, group_tokens=20_000).collect()
    sequence_ids = {row.sequence_id for row in packed_rows}
    assert sum(row.length for row in packed_rows) > 0.98 * 128 * len(sequence_ids)
    assert_same_rows(
        pack_pieces(pieces_df.repartition(5), 128, group_tokens=20_000), packed_rows
    )
    assert set(
        pack_pieces(pieces_df, 128, seed=1, group_tokens=20_000).collect()
    ) != set(packed_rows)


def test_documents_round_trip_through_padded_sequences():
    generator = TextGenerator(18)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    rows = [
        *edge_case_rows(),
        (200, "a " * 255),
        *[(300 + i, generator.text(i)) for i in range(200)],
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(rows)),
        tokenizer_path,
        end_id=2,
        capacity=256,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 256, group_tokens=50_000
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, pad_id=7).collect()
    }
    offsets, actual = defaultdict(list), []
    for piece in packed_df.orderBy("offset").collect():
        offsets[piece.sequence_id].append(piece.offset)
        ids = ids_of(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids))
    for sequence_id, sequence in sequences.items():
        *starts, token_count = accumulate(sequence.lengths, initial=0)
        assert offsets[sequence_id] == starts and ids_of(sequence.ids)[
            token_count:
        ] == [7] * (256 - token_count)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    assert_same_rows(actual, expected)
