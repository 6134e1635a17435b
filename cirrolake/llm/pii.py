"""Replace PII with surrogates that are consistent and unique across the corpus.

A surrogate is a keyed function of the entity and an attempt number, so any task can compute it
independently. Corpus-wide data is needed only to resolve collisions, and only the few entities that
required a retry are joined back to the documents.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from cirrolake.llm.entities import (
    IDENTIFIER_PREFILTER_PATTERN,
    PERSON_PREFILTER_PATTERN,
    Mention,
    find_mentions,
)
from cirrolake.llm.frames import (
    nondeterministic_arrow_udf,
    row_key,
    unique_column_name,
    with_annotation,
    with_text_metrics,
)
from cirrolake.llm.surrogates import match_mention_format, surrogate
from cirrolake.operators.lookup import lookup_join
from cirrolake.sources.scratch import (
    materialize,
    pinned,
    replace_materialized,
    delete_materialized,
)

MAX_ATTEMPTS = 32

_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REWRITTEN_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def _iter_mentions(texts: pa.Array) -> Iterator[list[Mention]]:
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (IDENTIFIER_PREFILTER_PATTERN, PERSON_PREFILTER_PATTERN)
    )
    for text, scan_identifiers, scan_names in zip(texts, *prefilter_masks):
        yield (
            find_mentions(text.as_py(), scan_identifiers, scan_names)
            if scan_identifiers or scan_names
            else []
        )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return a materialized table of each distinct ``kind`` and ``value`` with its ``attempt`` and ``surrogate``.

    Surrogates are unique within a kind and never equal a real value of that kind in the corpus. On a
    collision, the entity with the earliest attempt, then the smallest value, keeps the surrogate and
    the others retry. Given names are only permuted among themselves, so they may match real values.
    """

    @arrow_udf("string")
    def surrogate_udf(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    initial_columns = {"attempt": lit(0), "surrogate": lit(None).cast("string")}
    mapping_df = materialize(
        entities.select("kind", "value").distinct().withColumns(initial_columns)
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        "attempt", "value"
    )
    is_first = row_number().over(collision_window) == 1
    for attempt in range(MAX_ATTEMPTS):
        pending_df = mapping_df.where(col("surrogate").isNull())
        if pending_df.isEmpty():
            return mapping_df
        generated_df = pending_df.select(
            "kind", "value", lit(attempt), surrogate_udf("kind", "value", lit(attempt))
        )
        reserved_df = mapping_df.where(col("kind") != "given_name").select(
            "kind", "value", lit(-1), "value"
        )
        candidates_df = (
            mapping_df.dropna(subset="surrogate").union(generated_df).union(reserved_df)
        )
        resolved_df = candidates_df.withColumn(
            "surrogate", when(is_first, col("surrogate"))
        )
        mapping_df = replace_materialized(
            mapping_df, resolved_df.where(col("attempt") >= 0)
        )
    raise RuntimeError(
        "a kind of entity has too few values left to give each a surrogate of its own"
    )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``: each one's ``kind``, ``start`` and ``end`` in the new text.

    Covers e-mail and IP addresses; phone, card, bank account and social security numbers; and names
    that follow a title or an introduction, or start with a known given name. Every mention of an entity
    gets the same surrogate, formatted to match the mention. Standalone mentions of a detected name in
    the same document are also replaced, as are inflected forms of Russian family names. All other text
    is unchanged, and null texts stay null.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    def extract_entities(texts: pa.Array) -> dict[str, pa.Array]:
        entities = [
            list({(mention.kind, mention.value) for mention in mentions})
            for mentions in _iter_mentions(texts)
        ]
        return {"entities": pa.array(entities, _ENTITIES_TYPE)}

    def rewrite_texts(texts: pa.Array, retries_by_doc: pa.Array) -> pa.Array:
        rows = zip(texts, _iter_mentions(texts), retries_by_doc.to_pylist())
        results = [
            (
                _replace_mentions(key, text.as_py(), mentions, retries)
                if mentions
                else (None, [])
            )
            for text, mentions, retries in rows
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "spans": _SPANS_TYPE}))

    schema = "entities array<struct<kind: string, value: string>>"
    extracted_df = with_text_metrics(
        docs.select(row_key().alias("key"), "text"), extract_entities, schema
    )
    with pinned(extracted_df.select("key", inline("entities"))) as doc_entities_df:
        mapping_df = assign_surrogates(doc_entities_df, key)
        retried_df = replace_materialized(
            mapping_df, mapping_df.where(col("attempt") > 0).drop("surrogate")
        )
        affected_docs = lookup_join(
            doc_entities_df, retried_df, ["kind", "value"]
        ).groupBy("key")
        annotations_df = materialize(
            affected_docs.agg(
                collect_set(struct("kind", "value", "attempt")).alias("redrawn")
            )
        )
        delete_materialized(retried_df)
    temp_col = unique_column_name(docs, "redrawn")
    result = nondeterministic_arrow_udf(rewrite_texts, _REWRITTEN_SCHEMA)(
        coalesce("text", lit("")), temp_col
    )
    output_columns = {
        "text": coalesce(col(temp_col)["text"], "text"),
        "surrogates": col(temp_col)["spans"],
    }
    return (
        with_annotation(docs, row_key(), annotations_df, temp_col)
        .withColumn(temp_col, result)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _replace_mentions(
    key: bytes, text: str, mentions: list[Mention], retries: list[dict] | None
) -> tuple[str, list[tuple[str, int, int]]]:
    attempts = {
        (retry["kind"], retry["value"]): retry["attempt"] for retry in retries or ()
    }
    parts, spans, cursor, offset_shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate_value = surrogate(key, kind, value, attempts.get((kind, value), 0))
        replacement = match_mention_format(text[start:end], kind, surrogate_value)
        parts += [text[cursor:start], replacement]
        spans.append(
            (kind, start + offset_shift, start + offset_shift + len(replacement))
        )
        cursor = end
        offset_shift = offset_shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
