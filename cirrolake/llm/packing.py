"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from cirrolake.llm.frames import map_batches
from cirrolake.llm.tokenizing import ID_TYPE, Encoder
from cirrolake.llm.words import slice_batches
from cirrolake.operators.lookup import with_salt
from cirrolake.sources.scratch import materialize

# Approximate size of a packing group, in tokens or pieces, whichever limit is reached first.
GROUP_TOKENS = 1 << 23
PIECES_PER_GROUP = 1 << 16

# Use smaller slices than usual, since each task also holds the tokenizer in memory.
_SLICE_BYTES = 1024 * 1024

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TournamentTree:
    """Track the remaining capacity of ``num_bins`` bins. Each internal node holds the maximum of its children."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits; return the bin index and the item's offset within it."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size} tokens")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the first-fit bin index and offset of each item, in input order.

    At most one used bin ends up half full or less, which bounds the number of bins.
    """
    tree = TournamentTree(2 * sum(sizes) // capacity + 1, capacity)
    return [tree.place(size) for size in sizes]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into the fewest pieces that fit ``capacity``.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    and its ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``.
    The tokenizer definition is shipped in the task closure, so executors do not need the file.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_size = ID_TYPE.itemsize
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_definition)
            pieces = []
            for row_idx, encoded in enumerate(
                encoder.encode(batch["text"].fill_null(""))
            ):
                ids = encoded + end_bytes
                for offset in range(0, len(ids), capacity * id_size):
                    piece = ids[offset : offset + capacity * id_size]
                    pieces.append(
                        (
                            row_idx,
                            offset // id_size,
                            len(piece) // id_size,
                            len(ids) // id_size,
                            piece,
                        )
                    )
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    return map_batches(
        docs.select(col("doc_id").cast("long").alias("doc_id"), "text"),
        tokenize_batches,
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, seed: int = 0, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    Pieces (``doc_id``, ``start``, ``length`` and any other columns) are partitioned by a seeded hash into
    groups of about ``group_tokens`` tokens, so every group has the corpus's length distribution and wastes
    little space beyond its last sequence. Each group is packed independently, longest piece first, with
    ties broken by hash. Sequence ids are unique but not consecutive. Duplicate pieces are all packed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized_df = materialize(
        pieces.select("doc_id", "start", "length", struct("*").alias("piece"))
    )
    num_pieces, num_tokens = materialized_df.agg(count("*"), F.sum("length")).first()
    num_groups = math.ceil(
        max((num_tokens or 0) / group_tokens, num_pieces / PIECES_PER_GROUP, 1)
    )
    piece_hash = xxhash64(lit(seed), "doc_id", "start", "salt")
    bucketed_df = with_salt(materialized_df, ["doc_id", "start"], "salt").select(
        "piece",
        "length",
        piece_hash.alias("draw"),
        pmod(piece_hash, lit(num_groups)).alias("group"),
    )

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        order = np.lexsort([group["draw"].to_numpy(), -group["length"].to_numpy()])
        placements = np.empty((len(order), 2), np.int64)
        placements[order] = first_fit(group["length"].take(order).to_pylist(), capacity)
        sequence_ids = placements[:, 0] * num_groups + key[0].as_py()
        return pa.table(
            {
                "piece": group["piece"],
                "sequence_id": sequence_ids,
                "offset": placements[:, 1],
            }
        )

    schema = (
        bucketed_df.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        bucketed_df.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
