"""Data profiling with exact statistics and bounded-size approximate sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from cirrolake.operators.periods import aggregate_by_month
from cirrolake.operators.spread import scoped_parallelism
from cirrolake.plans.silver import dated_rows
from cirrolake.schemas import DAY_KEY, LOAD_ID, METRICS
from cirrolake.sources.scratch import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def profile_columns(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Return one row per column: counts, plus min/max/mean if numeric or lengths and mode otherwise.

    All statistics are derived from value counts computed in a single scan. An ID column has as
    many distinct values as rows, so parallelism scales with the input row count.
    """
    value_structs = [
        struct(
            lit(index).alias("index"),
            (col(name) if name in numeric_columns else lit(None))
            .cast("double")
            .alias("number"),
            (lit(None) if name in numeric_columns else col(name))
            .cast("string")
            .alias("text"),
        )
        for index, name in enumerate(df.columns)
    ]
    value_counts_df = (
        df.select(inline(array(*value_structs)))
        .groupBy("index", "number", "text")
        .count()
    )
    count, number = col("count"), col("number")
    is_null = isnull("number") & isnull("text")
    stats_df = value_counts_df.groupBy("index").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        (F.sum(number * count) / F.sum(when(~is_null, count))).alias("mean_value"),
        F.min(length("text")).alias("min_length"),
        F.max(length("text")).alias("max_length"),
        F.min(when(isnotnull("text"), struct(-count, "text")))["text"].alias(
            "top_value"
        ),
    )
    with scoped_parallelism(df):
        stats_df = materialize(stats_df)
    column_names_df = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "index", "column_name"
    )
    profile_df = column_names_df.join(stats_df, "index", "left").drop("index")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def estimate_distinct_keys(raw_df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct (location, date) keys, locations and loads, per month and overall (``all``).

    Monthly HyperLogLog sketches are merged for the total, so the input is scanned once. The default
    precision has a standard error under 1%. Estimates depend only on the set of distinct values,
    not on row order, duplicates or partitioning.
    """
    hash_exprs = {
        "key_estimate": xxhash64(*DAY_KEY),
        "location_estimate": xxhash64("location"),
        "load_estimate": when(isnotnull(LOAD_ID), xxhash64(LOAD_ID)),
    }
    sketches = {
        name: hll_sketch_agg(expr, precision_bits) for name, expr in hash_exprs.items()
    }
    monthly_df = aggregate_by_month(
        dated_rows(raw_df), [], row_count=F.count("*"), **sketches
    )
    return (
        monthly_df.withColumn("period", explode(array("year_month", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                _estimate_cardinality(hll_union_agg(name)).alias(name)
                for name in sketches
            ],
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality, using a self-union to drop the sketch's order-dependent running estimate."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_metric_quantiles(
    daily_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each metric's monthly quantiles with a relative rank error of at most ``rank_error``."""
    sketches = {
        name: struct(
            F.count(name).alias("value_count"),
            percentile_approx(
                name, list(QUANTILES.values()), int(1 / rank_error)
            ).alias("values"),
        )
        for name in METRICS
    }
    return (
        aggregate_by_month(daily_df, [], **sketches)
        .unpivot("year_month", list(METRICS), "metric", "sketch")
        .where(col("sketch.value_count") > 0)
        .select(
            "year_month",
            "metric",
            "sketch.value_count",
            *[
                col("sketch.values")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.003
) -> DataFrame:
    """Return the values that make up at least ``min_support`` of a column's non-null rows, with counts.

    A frequent-items sketch yields at most ``1 / min_support`` candidates with no false negatives.
    A second scan counts only those candidates, which avoids shuffling every distinct value.
    """
    non_null_df = df.select(column).dropna()
    candidates = non_null_df.freqItems([column], min_support).first()[0]
    candidate_key = when(col(column).isin(candidates), col(column)).alias(column)
    return (
        non_null_df.groupBy(candidate_key)
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("total_rows", F.sum("row_estimate").over(Window.partitionBy()))
        .where(
            isnotnull(column) & (col("row_estimate") >= min_support * col("total_rows"))
        )
    )
