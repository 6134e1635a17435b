"""Bounded groups of similar token sets, encoded against their token union, and task-local operations on them."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cirrolake.llm.words import to_list_array, as_numpy

GROUP_SETS = 512
GROUP_TOKENS = 1 << 18

GROUP_SCHEMA = (
    "struct<ids: array<long>, copies: array<long>, sizes: array<long>, "
    "token_union: array<long>, places: array<int>>"
)

_BLOCK_TOKENS = 4096


@dataclass(frozen=True)
class TokenSetGroup:
    """Dictionary-encoded token sets with their ``ids``, ``copies`` and ``sizes``.

    ``places`` holds each set's indices into ``token_union``, concatenated in set order.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    token_union: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, members: list[tuple[int, int, np.ndarray]]) -> TokenSetGroup:
        ids, copies, token_sets = zip(*members)
        union, indices = np.unique(np.concatenate(token_sets), return_inverse=True)
        sizes = np.array([len(tokens) for tokens in token_sets])
        return cls(
            np.array(ids), np.array(copies), sizes, union, indices.astype(np.int32)
        )

    def probes(self, group_counts: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return prefix-filter tokens: another group must contain one to match any member at the threshold.

        ``group_counts`` is the number of groups containing each token of the union. A match can lack
        at most k of a set's tokens, so probing any k + 1 is sufficient; the rarest are chosen.
        """
        is_probe = np.zeros(len(self.token_union), bool)
        for indices in np.split(self.places, np.cumsum(self.sizes)[:-1]):
            max_missing = int(len(indices) * (1 - threshold))
            is_probe[
                indices[
                    np.argsort(group_counts[indices], kind="stable")[: max_missing + 1]
                ]
            ] = True
        return self.token_union[is_probe & (group_counts > 1)]

    def cells_among(self, union_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) coordinates of the sparse incidence matrix of members by ``union_indices``."""
        column_lookup = np.full(len(self.token_union), -1)
        column_lookup[union_indices] = np.arange(len(union_indices))
        columns = column_lookup[self.places]
        return (
            np.repeat(np.arange(len(self.ids)), self.sizes)[columns >= 0],
            columns[columns >= 0],
        )


def find_links(
    queries: TokenSetGroup, target: TokenSetGroup, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of query-target pairs that meet the Jaccard threshold, excluding self-pairs.

    A query's overlap with the target's token union is an upper bound on its overlap with any member.
    Exact overlaps are computed only for queries whose bound is high enough.
    """
    unions = queries.token_union, target.token_union
    _, *common_indices = np.intersect1d(
        *unions, assume_unique=True, return_indices=True
    )
    query_coords = queries.cells_among(common_indices[0])
    bound = np.minimum(
        np.bincount(query_coords[0], None, len(queries.ids)), target.sizes.max()
    )
    is_candidate = _meets_jaccard_threshold(
        bound, queries.sizes, np.maximum(target.sizes.min(), bound), threshold
    )
    overlap = np.zeros((len(queries.ids), len(target.ids)), np.int64)
    if is_candidate.any():
        target_coords = target.cells_among(common_indices[1])
        for start in range(0, len(common_indices[0]), _BLOCK_TOKENS):
            columns = range(start, min(start + _BLOCK_TOKENS, len(common_indices[0])))
            query_block = _dense(query_coords, len(queries.ids), columns)[is_candidate]
            overlap[is_candidate] += (
                query_block @ _dense(target_coords, len(target.ids), columns).T
            ).astype(np.int64)
    adjacency = _meets_jaccard_threshold(
        overlap, queries.sizes[:, None], target.sizes, threshold
    )
    return adjacency & (queries.ids[:, None] != target.ids)


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator
        >= (size + other - overlap) * threshold.numerator
    )


def _dense(
    coords: tuple[np.ndarray, np.ndarray], rows: int, columns: range
) -> np.ndarray:
    row_indices, column_indices = coords
    in_range = (column_indices >= columns.start) & (column_indices < columns.stop)
    matrix = np.zeros((rows, len(columns)), np.float32)
    matrix[row_indices[in_range], column_indices[in_range] - columns.start] = 1
    return matrix


def summarise_links(
    queries: TokenSetGroup, target: TokenSetGroup, adjacency: np.ndarray
) -> np.ndarray:
    """Return one (id, anchor, linked document count) row per linked set instead of one per pair.

    The anchor is the minimum id in the set's connected component within ``adjacency``.
    """
    sentinel = np.iinfo(np.int64).max
    anchors, converged = queries.ids, False
    while not converged:
        target_anchors = np.minimum(
            target.ids, np.where(adjacency, anchors[:, None], sentinel).min(axis=0)
        )
        new_anchors = np.minimum(
            anchors, np.where(adjacency, target_anchors, sentinel).min(axis=1)
        )
        anchors, converged = new_anchors, np.array_equal(anchors, new_anchors)
    summaries = [np.column_stack([queries.ids, anchors, adjacency @ target.copies])]
    if queries is not target:
        summaries.append(
            np.column_stack([target.ids, target_anchors, queries.copies @ adjacency])
        )
    rows = np.concatenate(summaries)
    return rows[rows[:, 2] > 0]


def split_into_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenSetGroup]:
    """Split rows sorted by ``family`` into bounded groups. An oversized set gets its own group."""
    rows = itertools.chain.from_iterable(
        zip(*(as_numpy(batch[name]) for name in ("family", "id", "copies", "tokens")))
        for batch in batches
    )
    for _, family_rows in itertools.groupby(rows, key=lambda row: row[0]):
        members, token_count = [], 0
        for _, set_id, copies, tokens in family_rows:
            if members and (
                len(members) == GROUP_SETS or token_count + len(tokens) > GROUP_TOKENS
            ):
                yield TokenSetGroup.of(members)
                members, token_count = [], 0
            members.append((set_id, copies, tokens))
            token_count += len(tokens)
        yield TokenSetGroup.of(members)


def groups_to_arrow(groups: Iterable[TokenSetGroup]) -> Iterator[pa.StructArray]:
    """Batch groups into ``GROUP_SCHEMA`` arrays of roughly ``GROUP_TOKENS`` tokens each."""
    names = [field.name for field in fields(TokenSetGroup)]
    pending, token_count = [], 0
    for group in itertools.chain(groups, [None]):
        if pending and (group is None or token_count >= GROUP_TOKENS):
            columns = [
                to_list_array(
                    [getattr(pending_group, name) for pending_group in pending]
                )
                for name in names
            ]
            yield pa.StructArray.from_arrays(columns, names)
            pending, token_count = [], 0
        if group:
            pending.append(group)
            token_count += len(group.places)


def groups_from_arrow(structs: pa.StructArray) -> Iterator[TokenSetGroup | None]:
    for arrays in zip(*map(as_numpy, structs.flatten())):
        yield None if arrays[0] is None else TokenSetGroup(*arrays)
