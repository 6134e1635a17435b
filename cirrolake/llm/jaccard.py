"""Exact Jaccard similarity join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical sets and prune documents with too many unique tokens to match any other.
2. Partition similar sets into groups of bounded size, each stored with its token union.
3. Build a sparse token-group matrix from the unions. Probe it with each set's rarest tokens to find
   the few candidate groups that could contain a match.
4. Use the set's overlap with a candidate group's union as an upper bound on its overlap with every
   member, and compare the members only if that bound reaches the threshold.

A token is the 64-bit hash of a shingle. Document pairs are never materialized: a verified group yields
one row per linked set. A large near-duplicate cluster is split into many groups, compared in separate tasks.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cirrolake.llm.frames import (
    map_batches,
    unique_column_name,
    with_annotation,
    with_text_metrics,
)
from cirrolake.llm.token_groups import (
    GROUP_SCHEMA,
    GROUP_SETS,
    split_into_groups,
    groups_from_arrow,
    groups_to_arrow,
    find_links,
    summarise_links,
)
from cirrolake.llm.words import (
    TokenizedTexts,
    to_list_array,
    as_numpy,
    sorted_distinct,
    window_hashes,
)
from cirrolake.operators.components import connected_components
from cirrolake.operators.lookup import lookup_join
from cirrolake.sources.scratch import (
    materialize,
    pinned,
    replace_materialized,
    delete_materialized,
)

# Short shingles often recur by chance, so count at least this fraction of the hash range even at high thresholds.
_MIN_COUNTED_FRACTION = Fraction(3, 10)

_BLOCKING_KEY_TOKENS = 9
# Families are salted into buckets of about _FEW_SETS sets. Buckets grow only once there are _ENOUGH_PARTS of them.
_FEW_SETS, _ENOUGH_PARTS = 64, 32


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens. Texts under ``width`` words yield one shingle, or none if blank."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_counts = words.counts()
    # Zero-pad each text so that its windows do not extend into the next one.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = words.hashes()
    tokens = window_hashes(padded, width).view(np.int64)
    starts = np.cumsum(word_counts + width) - word_counts - width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [sorted_distinct(tokens[start:end]) for start, end in zip(starts, ends)]


def find_jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard
    similarity of their sets of ``width``-word shingles is at least ``threshold``, compared as exact
    fractions. ``component_id`` is the minimum id in the document's connected component, and
    ``n_links`` counts the other rows directly linked to it, including duplicates of the row itself.
    Rows with no words or a null id have no links. Different texts that share an id keep all their
    links, but may also be assigned each other's.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    doc_digests = _prefilter_documents(texts, width, exact_threshold)
    candidate_docs = doc_digests.where(col("digest").isNotNull())
    digest_counts = candidate_docs.groupBy("digest").agg(
        F.min("doc_id").alias("id"), count("*").alias("copies")
    )
    distinct_sets = materialize(digest_counts, sized_like=doc_digests)

    groups = _build_groups(texts, distinct_sets, width)
    candidate_pairs = _find_candidate_groups(groups, exact_threshold)
    links = replace_materialized(
        candidate_pairs,
        _verify_candidates(groups, candidate_pairs, exact_threshold),
        sized_like=groups,
    )
    components = connected_components(
        links.select(col("id").alias("a"), col("anchor").alias("b"))
    )
    set_components = materialize(
        distinct_sets.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components.toDF("id", "component"), "id", "left")
        .select(
            "digest",
            "copies",
            coalesce("component", "id").alias("component_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        ),
        sized_like=distinct_sets,
    )
    delete_materialized(distinct_sets, groups, links)
    doc_components = lookup_join(
        candidate_docs, set_components, ["digest"], demand="copies"
    )
    singletons = doc_digests.where(col("digest").isNull()).select(
        "doc_id", "n_shingles", "doc_id", lit(0)
    )
    return doc_components.select(
        "doc_id", "n_shingles", "component_id", "n_links"
    ).union(singletons)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near duplicates, keeping one row with the minimum id per component and all unlinked rows."""
    linked = find_jaccard_components(docs, width, threshold).where(col("n_links") > 0)
    flags_by_id = linked.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicate_ids = materialize(
        flags_by_id.where(~col("stays") | (col("rows") > 1)).drop("rows")
    )
    keep_col = unique_column_name(docs, "stays")
    annotated = with_annotation(docs, col("doc_id"), duplicate_ids, keep_col)
    deduplicated = annotated.where(col(keep_col).isNull())
    if not duplicate_ids.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            annotated.where(col(keep_col)).dropDuplicates(["doc_id"])
        )
    return deduplicated.drop(keep_col)


def _prefilter_documents(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and set ``digest``, which is null if no match is possible.

    A match may be missing only a limited fraction of a set's tokens. Tokens in a larger fraction of
    the hash range are counted across the corpus, and a set with too many unique ones provably has
    no match. This keeps most documents out of the matrix without false negatives.
    """
    counted_fraction = min(
        max(Fraction(3, 2) * (1 - threshold), _MIN_COUNTED_FRACTION), 1
    )
    max_counted_token = int(counted_fraction * (2**64 - 1)) - 2**63

    def compute_sketches(batch: pa.Array) -> dict[str, pa.Array]:
        shingle_sets = build_shingle_sets(batch, width)
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "counted": to_list_array(
                [tokens[tokens <= max_counted_token] for tokens in shingle_sets]
            ),
        }

    sketched = with_text_metrics(
        texts, compute_sketches, "n_shingles long, digest binary, counted array<long>"
    )
    with pinned(sketched.drop("text")) as sketches:
        unique_token_counts = (
            sketches.select("doc_id", explode("counted").alias("token"))
            .groupBy("token")
            .agg(count("*").alias("holders"), F.max("doc_id").alias("doc_id"))
            .where(col("holders") == 1)
            .unionByName(sketches.select("doc_id"), allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                count("holders").alias("private"),
                count_if(isnull("holders")).alias("rows"),
            )
            .where(col("rows") == 1)
        )
        set_size = col("n_shingles")
        max_overlap = set_size - coalesce("private", lit(0))
        is_candidate = (set_size > 0) & (
            max_overlap * threshold.denominator >= set_size * threshold.numerator
        )
        digest = when(is_candidate & col("doc_id").isNotNull(), col("digest")).alias(
            "digest"
        )
        doc_digests = sketches.join(unique_token_counts, "doc_id", "left").select(
            "doc_id", "n_shingles", digest
        )
        return materialize(doc_digests, sized_like=sketches)


def _build_groups(texts: DataFrame, distinct_sets: DataFrame, width: int) -> DataFrame:
    """Materialize one row per group, with its ``group`` key (weight and first set id) and its ``members``."""

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"members": groups})
            for groups in groups_to_arrow(split_into_groups(batches))
        )

    annotated = with_annotation(
        texts, col("doc_id"), distinct_sets.select("id", "copies"), "copies"
    )
    shingled = with_text_metrics(
        annotated.dropna(subset="copies").distinct(),
        lambda batch: {"tokens": to_list_array(build_shingle_sets(batch, width))},
        "tokens array<long>",
    )
    shingle_sets = materialize(
        shingled.select(col("doc_id").alias("id"), "copies", "tokens")
    )
    families = materialize(_assign_families(shingle_sets), sized_like=distinct_sets)
    group_key = struct(
        size("members.places").alias("weight"), col("members.ids")[0].alias("first")
    )
    sorted_sets = (
        with_annotation(shingle_sets, col("id"), families, "family")
        .where(size("tokens") > 0)
        .repartition("family")
        .sortWithinPartitions("family", size("tokens"), "id")
    )
    groups = materialize(
        map_batches(sorted_sets, group_partition, f"members {GROUP_SCHEMA}").select(
            group_key.alias("group"), "*"
        )
    )
    delete_materialized(shingle_sets, families)
    return groups


def _assign_families(shingle_sets: DataFrame) -> DataFrame:
    """Assign each set ``id`` a ``family``, a blocking key that similar sets tend to share.

    The key affects only performance. It is derived from the first of the set's lowest tokens with
    near-median frequency, since much rarer tokens come from edits and much more frequent ones from
    boilerplate. Frequent tokens are salted into buckets of at most about one group each.
    """
    lowest_tokens = shingle_sets.select(
        "id", explode(F.slice("tokens", 1, _BLOCKING_KEY_TOKENS)).alias("token")
    )
    token_frequencies = lowest_tokens.groupBy("token").agg(count("*").alias("holders"))
    candidate_tokens = sort_array(collect_list(struct("token", "holders"))).alias(
        "options"
    )
    median = get(sort_array("options.holders"), (size("options") / 2).cast("int"))
    key_token = F.filter(
        "options",
        lambda candidate: candidate["holders"].between(median / 2, median * 2),
    )[0]
    bucket_size = least(
        greatest(key_token["holders"] / _ENOUGH_PARTS, lit(_FEW_SETS)), lit(GROUP_SETS)
    )
    salt = pmod(xxhash64("id"), ceil(key_token["holders"] / bucket_size))
    return (
        lookup_join(lowest_tokens, token_frequencies, ["token"], demand="holders")
        .groupBy("id")
        .agg(candidate_tokens)
        .select("id", xxhash64(key_token["token"], salt).alias("family"))
    )


def _find_candidate_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the (``group``, ``target``) pairs that may contain a match, lower-weight group first."""

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = []
            shared_tokens = zip(as_numpy(batch["token"]), as_numpy(batch["holders"]))
            for group, (tokens, counts) in zip(
                groups_from_arrow(batch["members"]), shared_tokens
            ):
                frequencies = np.ones(len(group.token_union), np.int64)
                frequencies.put(
                    np.searchsorted(group.token_union, tokens), counts, mode="clip"
                )
                probes.append(group.probes(frequencies, threshold))
            yield pa.record_batch(
                {"group": batch["group"], "probes": to_list_array(probes)}
            )

    group_tokens = groups.select("group", explode("members.token_union").alias("token"))
    token_frequencies = group_tokens.groupBy("token").agg(count("*").alias("holders"))
    with pinned(
        token_frequencies.where(col("holders") > 1), sized_like=groups
    ) as shared_frequencies:
        matrix = materialize(
            lookup_join(group_tokens, shared_frequencies, ["token"], demand="holders"),
            sized_like=groups,
        )
    tokens_by_group = matrix.groupBy("group").agg(
        collect_list(struct("token", "holders")).alias("shared")
    )
    enriched_groups = groups.join(tokens_by_group, "group").select(
        "group", "members", "shared.token", "shared.holders"
    )
    probes_by_group = map_batches(
        enriched_groups,
        select_probes,
        "group struct<weight: int, first: long>, probes array<long>",
    )
    probes = materialize(
        probes_by_group.select("group", explode("probes").alias("token")),
        sized_like=matrix,
    )
    inverted_index = matrix.select("token", col("group").alias("target"))
    probe_hits = lookup_join(probes, inverted_index, ["token"]).where(
        col("group") < col("target")
    )
    candidate_pairs = materialize(
        probe_hits.select("group", "target").distinct(), sized_like=matrix
    )
    delete_materialized(matrix, probes)
    return candidate_pairs


def _verify_candidates(
    groups: DataFrame, candidate_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare sets within each group and across candidate pairs, returning ``id``, ``anchor`` and ``links``."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [np.empty((0, 3), np.int64)]
            for queries, target in zip(*map(groups_from_arrow, batch.columns)):
                queries = queries or target
                link_mask = find_links(queries, target, threshold)
                if link_mask.any():
                    summaries.append(summarise_links(queries, target, link_mask))
            yield pa.record_batch(
                list(np.concatenate(summaries).T), ["id", "anchor", "links"]
            )

    query_groups = lookup_join(
        candidate_pairs, groups.toDF("group", "queries"), ["group"]
    ).drop("group")
    cross_group = query_groups.join(groups.toDF("target", "members"), "target").select(
        "queries", "members"
    )
    within_group = groups.where(size("members.ids") > 1).select("members")
    comparisons = cross_group.unionByName(within_group, allowMissingColumns=True)
    links = map_batches(comparisons, compare_groups, "id long, anchor long, links long")
    return links.groupBy("id", "anchor").agg(F.sum("links").alias("links"))
