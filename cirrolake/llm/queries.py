"""Queries that run each corpus operator on an export's tables with production settings.

The export contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cirrolake.llm.decontamination import find_benchmark_matches, with_contamination
from cirrolake.llm.jaccard import find_jaccard_components
from cirrolake.llm.language import fit_language_model, with_language
from cirrolake.llm.line_dedup import remove_repeated_chunks
from cirrolake.llm.packing import pack_pieces, tokenize_into_pieces
from cirrolake.llm.pii import replace_personal_data
from cirrolake.llm.quality import COUNT_COLUMNS, fit_quality_model, with_quality
from cirrolake.llm.secret_scan import BASE_PATTERNS, ENTROPY_KIND, with_secrets
from cirrolake.llm.sharding import build_shard_manifest
from cirrolake.llm.tokenizing import resolve_tokenizer_path
from cirrolake.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from cirrolake.operators.spread import spread
from cirrolake.sources.datasets import table_path

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 8
SEQUENCE_LENGTH = 4096
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Spark config entry for the PII surrogate HMAC key, and a non-secret fallback for development runs.
SURROGATE_KEY_CONF = "spark.cirrolake.surrogates.secret"
_DEV_SURROGATE_KEY = "for trial runs only"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def held_out() -> Column:
    """Return whether a row is in the 20% holdout split. Rows with a null id are always held out."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return coalesce(bucket == 0, lit(True))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~held_out())


def train_toxicity_from_export(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the export's labelled documents, excluding the holdout split."""
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with an ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = with_toxicity(
        read_documents(spark, data_dir), train_toxicity_from_export(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links, at Jaccard >= 0.9 on three-word shingles."""
    return find_jaccard_components(
        read_documents(spark, data_dir), width=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    model = fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )
    scored = with_quality(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "score",
        held_out().alias("held_out"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_documents(spark, data_dir)
    predictions = with_language(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with PII replaced by surrogates, along with the surrogates' spans."""
    key = spark.conf.get(SURROGATE_KEY_CONF, _DEV_SURROGATE_KEY)
    if key == _DEV_SURROGATE_KEY:
        log.warning(
            "%s is not set, so the surrogates come from a public key",
            SURROGATE_KEY_CONF,
        )
    replaced = replace_personal_data(read_documents(spark, data_dir), key.encode())
    n_entities = size("surrogates").cast("long")
    return replaced.select(
        "doc_id",
        "text",
        n_entities.alias("n_entities"),
        _format_spans("surrogates").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the best match's metrics."""
    docs = read_documents(spark, data_dir)
    annotated = with_contamination(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )
    return annotated.select(
        "doc_id",
        col("contamination").isNotNull().alias("contaminated"),
        coalesce("contamination.n_items", lit(0)).alias("n_items"),
        *(
            f"contamination.{name}"
            for name in ("item_id", "cosine", "common_share", "answer_found")
        ),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight contiguous shards of roughly equal byte size."""
    return build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that appear earlier in the corpus, and report removal counts per document."""
    deduplicated = remove_repeated_chunks(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "removed_chunks", "removed_lines")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern match spans, and all spans."""

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return with_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in BASE_PATTERNS),
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans("secrets").alias("spans"),
        count_secrets(ENTROPY_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    return pack_pieces(
        tokenize_with_checksums(read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_LENGTH,
    )
