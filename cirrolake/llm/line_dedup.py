"""Deduplicate repeated runs of lines using content-defined chunking.

Chunk boundaries are the local minima of a rolling hash over line hashes. They depend only on nearby
lines, so a block is split the same way wherever it occurs. Boundaries are never adjacent, so every
chunk has multiple lines. The chunks at the edges of a block vary with the surrounding text, so runs
of lines long enough to form a passage are compared as well.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    inline,
    isnull,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from cirrolake.llm.frames import (
    nondeterministic_arrow_udf,
    map_batches,
    row_key,
    unique_column_name,
    with_annotation,
    with_text_metrics,
)
from cirrolake.llm.words import slice_batches
from cirrolake.operators.lookup import lookup_join, salts_per_key, with_salt
from cirrolake.sources.scratch import materialize, pinned, delete_materialized

ROLLING_LINES = 2
PASSAGE_WORDS = 50

# Use smaller slices than usual, since chunking short lines creates many Python objects.
_SLICE_BYTES = 512 * 1024

_BASE, _MODULUS = 0x9E3779B97F4A7C15, 2**64
_CHUNK = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "cell", "fingerprint")]
)
_CHUNKS = "chunks array<struct<start: long, end: long, cell: long, fingerprint: long>>"
_RESULT = pa.struct({"text": pa.string(), "chunks": pa.int64(), "lines": pa.int64()})


def _rolling_hashes(hashes: list[int], window: int) -> list[int]:
    outgoing_factor = pow(_BASE, window, _MODULUS)
    deltas = (
        incoming - outgoing * outgoing_factor
        for incoming, outgoing in zip(hashes, [0] * window + hashes)
    )
    return list(accumulate(deltas, lambda acc, delta: (acc * _BASE + delta) % _MODULUS))


def _fingerprint(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1


def line_chunks(
    content: bytes, window: int = ROLLING_LINES
) -> list[tuple[int, int, int]]:
    """Return the start byte, end byte and fingerprint of each chunk.

    Blank lines are ignored when choosing boundaries. A text with fewer than two non-blank lines has no chunks.
    """
    lines = content.split(b"\n")
    offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
    nonblank_indices = [
        i for i, line in enumerate(lines) if line and not line.isspace()
    ]
    if len(nonblank_indices) < 2:
        return []
    hashes = _rolling_hashes(
        [xxhash.xxh3_64_intdigest(lines[i]) for i in nonblank_indices], window
    )
    boundaries = [
        i + 1
        for i in range(1, len(nonblank_indices) - 2)
        if hashes[i - 1] > hashes[i] < hashes[i + 1]
    ]
    chunks = []
    for first, stop in pairwise([0, *boundaries, len(nonblank_indices)]):
        start = offsets[nonblank_indices[first]]
        end = offsets[nonblank_indices[stop - 1] + 1] - 1
        chunks.append((start, end, _fingerprint(content[start:end])))
    return chunks


def find_passage_spans(
    content: bytes, words: int = PASSAGE_WORDS
) -> set[tuple[int, int, int]]:
    """Find the shortest runs of lines with more than ``words`` words that start or end at each line.

    Any longer run is covered by the runs it contains. Each span is a start byte, end byte and cell,
    where the cell is a bucket of starting word offsets. A cell is no longer than a run, so all runs
    that start in the same cell overlap.
    """
    lines = content.split(b"\n")
    byte_offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
    word_counts = [len(line.split(maxsplit=words)) for line in lines]
    word_offsets = list(accumulate(word_counts, initial=0))
    nonblank_indices = [i for i, count in enumerate(word_counts) if count]
    forward = [
        (first, bisect_right(word_offsets, word_offsets[first] + words))
        for first in nonblank_indices
    ]
    backward = [
        (bisect_left(word_offsets, word_offsets[last + 1] - words) - 1, last + 1)
        for last in nonblank_indices
    ]
    return {
        (
            byte_offsets[first],
            byte_offsets[stop] - 1,
            word_offsets[first] // (words + 1),
        )
        for first, stop in forward + backward
        if first >= 0 and stop <= len(lines)
    }


def _extract_spans(
    content: bytes, window: int, passage_words: int
) -> list[tuple[int, int, int, int]]:
    """Return each distinct passage or chunk span with its cell and fingerprint. Each chunk gets a unique cell."""
    spans = {
        (start, end): (cell, _fingerprint(content[start:end]))
        for start, end, cell in find_passage_spans(content, passage_words)
    }
    for start, end, fingerprint in line_chunks(content, window):
        spans[start, end] = (-1 - start, fingerprint)
    return [span + metadata for span, metadata in spans.items()]


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = ROLLING_LINES,
    least_uses: int = 2,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``removed_chunks`` and ``removed_lines`` counts.

    If a chunk occurs at least ``least_uses`` times across all documents, only its first occurrence is
    kept, ordered by id (nulls last) and then position. Fingerprints only identify candidates: a chunk
    is removed if its bytes equal those of the first occurrence. Its line ending is removed with it,
    and all other bytes are preserved. Null texts stay null. Duplicate rows count once, so they all
    get the same result.

    The same rule removes any passage of whole lines with more than ``passage_words`` words in full,
    regardless of the surrounding text. Shorter passages are removed only as part of their chunks. The
    first occurrence of every line is kept. Adjacent or overlapping chunks and passages count as one
    removed chunk.
    """
    texts = docs.select(
        row_key().alias("key"), col("doc_id").cast("long").alias("doc_id"), "text"
    )
    candidates_df = _find_candidate_spans(texts, window, least_uses, passage_words)
    occurrences_df = materialize(_with_span_content(texts, candidates_df))
    duplicates_df = _find_duplicate_spans(occurrences_df)
    delete_materialized(candidates_df, occurrences_df)

    temp_col = unique_column_name(docs, "spans")
    rewrite_udf = nondeterministic_arrow_udf(
        _rewrite_texts, "text string, chunks long, lines long"
    )
    rewritten = rewrite_udf(when(col(temp_col).isNotNull(), col("text")), temp_col)
    output_columns = {
        "text": coalesce(col(temp_col)["text"], "text"),
        "removed_chunks": col(temp_col)["chunks"],
        "removed_lines": col(temp_col)["lines"],
    }
    annotated_df = with_annotation(docs, row_key(), duplicates_df, temp_col)
    return (
        annotated_df.withColumn(temp_col, rewritten)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _position_struct() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "start", "end")


def _find_duplicate_spans(df: DataFrame) -> DataFrame:
    """Return a materialized table of each document's spans whose ``content`` also occurs at an earlier position.

    The content is shuffled once. Skewed content keys are salted, and only the first occurrence per
    salt goes through a second comparison.
    """

    def is_duplicate(*partition_cols: str) -> Column:
        return (
            dense_rank().over(
                Window.partitionBy(*partition_cols).orderBy(_position_struct())
            )
            > 1
        )

    salted_df = with_salt(df, ["content"], "salt").withColumn(
        "split", salts_per_key(df, ["content"]) > 1
    )
    flagged_df = salted_df.withColumn("later", is_duplicate("content", "salt")).where(
        col("later") | col("split")
    )
    with pinned(
        flagged_df.withColumn("content", when(~col("later"), col("content")))
    ) as materialized_df:
        rechecked_df = materialized_df.where(~col("later")).withColumn(
            "later", is_duplicate("content")
        )
        return materialize(
            _group_spans_by_document(materialized_df.union(rechecked_df).where("later"))
        )


def _group_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def _find_candidate_spans(
    texts: DataFrame, window: int, least_uses: int, passage_words: int
) -> DataFrame:
    """Return a materialized table of spans with repeated fingerprints and their first occurrences, by document.

    The two outermost duplicates in a cell cover the rest. Comparing only those keeps the shuffle size
    proportional to the amount of duplicated text, however short its lines are.
    """

    def chunk_batch(batch: pa.Array) -> dict[str, pa.Array]:
        contents = batch.cast(pa.binary()).to_pylist()
        spans = [_extract_spans(content, window, passage_words) for content in contents]
        return {"chunks": pa.array(spans, pa.list_(_CHUNK))}

    chunked_df = with_text_metrics(texts, chunk_batch, _CHUNKS, _SLICE_BYTES)
    chunks = materialize(chunked_df.select("key", "doc_id", inline("chunks")))
    # Duplicate rows have identical span positions, so they only affect thresholds above two.
    spans_df = chunks.distinct() if least_uses > 2 else chunks
    counts_df = spans_df.groupBy("fingerprint").agg(
        F.min(_position_struct()).alias("first"), F.count("*").alias("uses")
    )
    frequent_df = materialize(counts_df.where(col("uses") >= least_uses))
    duplicates_df = lookup_join(
        chunks, frequent_df, ["fingerprint"], demand="uses"
    ).where(_position_struct() != col("first"))
    pair = array(_position_struct(), "first")
    outermost = concat(
        min_by(pair, struct("start", "end")), max_by(pair, struct("end", "start"))
    )
    cells_df = duplicates_df.groupBy("key", "cell").agg(outermost.alias("places"))
    candidates_df = materialize(
        _group_spans_by_document(cells_df.select(inline("places")))
    )
    delete_materialized(chunks, frequent_df)
    return candidates_df


def _with_span_content(texts: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return one row per candidate span, with its bytes in ``content``."""

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            contents = batch["text"].cast(pa.binary()).to_pylist()
            row_indices, spans = (
                batch["spans"].value_parent_indices(),
                batch["spans"].flatten().flatten(),
            )
            ranges = zip(*(column.to_pylist() for column in (row_indices, *spans)))
            chunks = pa.array(
                [contents[row_idx][start:end] for row_idx, start, end in ranges],
                pa.binary(),
            )
            columns = [
                batch["key"].take(row_indices),
                batch["doc_id"].take(row_indices),
                *spans,
                chunks,
            ]
            yield pa.record_batch(columns, ["key", "doc_id", "start", "end", "content"])

    annotated_df = with_annotation(texts, col("key"), candidates_df, "spans").dropna(
        subset="spans"
    )
    schema = "key long, doc_id long, start long, end long, content binary"
    return map_batches(annotated_df, extract_content, schema)


def _rewrite_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
    return pa.array(
        [
            _remove_spans(content, ranges) if ranges else (None, 0, 0)
            for content, ranges in rows
        ],
        _RESULT,
    )


def _remove_spans(
    content: bytes, spans: list[dict[str, int]]
) -> tuple[bytes, int, int]:
    """Remove sorted spans from a text.

    Return the remaining text and the numbers of merged spans and non-blank lines removed.
    """
    boundaries: list[int] = []
    for span in spans:
        if boundaries and span["start"] <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], span["end"] + 1)
        else:
            boundaries += [span["start"], span["end"] + 1]
    terminated = content + b"\n"
    parts = [terminated[start:end] for start, end in pairwise([0, *boundaries, None])]
    remaining = b"".join(parts[::2])
    removed = b"".join(parts[1::2])
    return (
        remaining[:-1],
        len(boundaries) // 2,
        sum(1 for line in removed.split(b"\n") if line.strip()),
    )
