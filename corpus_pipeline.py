"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the export directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cirrolake.llm import queries
from cirrolake.llm.decontamination import find_benchmark_matches, drop_contaminated
from cirrolake.llm.frames import unique_column_name
from cirrolake.llm.jaccard import drop_near_duplicates
from cirrolake.llm.line_dedup import remove_repeated_chunks
from cirrolake.llm.packing import pack_pieces
from cirrolake.llm.toxicity import with_toxicity
from cirrolake.operators.spread import spread
from cirrolake.sources.scratch import materialize, replace_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the export's labels."""
    score_column = unique_column_name(docs, "score")
    scored_df = with_toxicity(
        spread(docs, "doc_id"),
        queries.train_toxicity_from_export(spark, sf_dir),
        score_column,
    )
    return scored_df.where(col(score_column) < queries.TOXICITY_THRESHOLD).drop(
        score_column
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed when the text changes. Documents that were already null or blank are kept.
    """
    other_columns = struct("*").dropFields("text").alias("row")
    deduped_df = remove_repeated_chunks(docs.select("doc_id", "text", other_columns))
    is_changed = col("removed_chunks") > 0
    columns = {name: col("row").getField(name) for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.where(~is_changed | col("text").rlike(r"\S"))
    return filtered_df.select(*(expr.alias(name) for name, expr in columns.items()))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the export's benchmark."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark_df))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per segment with its token ``ids``, sequence and offset."""
    return pack_pieces(queries.tokenize_with_checksums(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the export's documents, materializing each stage's output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    result_df = materialize(
        first_stage(
            spark, queries.read_corpus_table(spark, sf_dir, "documents"), sf_dir
        )
    )
    for _, stage in remaining_stages:
        result_df = replace_materialized(result_df, stage(spark, result_df, sf_dir))
    return result_df
