"""Parity checks that reconcile the outputs of the main path and the SQL path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cirrolake.operators.diff import diff_by_key
from cirrolake.plans.gold import MEASURES
from cirrolake.schemas import DAY_KEY, METRICS, MONTH_KEY

_OUTCOME_COLUMNS = {
    "matched": "matched",
    "different": "different",
    "only_left": "only_main",
    "only_right": "only_sql",
}


@dataclass(frozen=True)
class ParityReport:
    """Totals from :func:`compare_paths` across both layers and all locations."""

    passed: bool
    matched: int
    different: int
    only_main: int
    only_sql: int

    @classmethod
    def of(cls, comparison: DataFrame) -> ParityReport:
        matched, *mismatch_counts = (
            comparison.agg(*map(F.sum, _OUTCOME_COLUMNS.values())).fillna(0).first()
        )
        return cls(not any(mismatch_counts), matched, *mismatch_counts)


def compare_paths(
    main_silver: DataFrame,
    main_gold: DataFrame,
    sql_silver: DataFrame,
    sql_gold: DataFrame,
) -> DataFrame:
    """Count the days or months that match, differ or exist in only one path, per layer and location.

    ``updated_at`` is excluded because the two paths never run at exactly the same time.
    """
    silver_diff = diff_by_key(
        main_silver, sql_silver, DAY_KEY, [*METRICS, "ingestion_load_id"]
    )
    gold_diff = diff_by_key(main_gold, sql_gold, MONTH_KEY, MEASURES)
    outcomes = silver_diff.select(
        lit("silver").alias("layer"), "location", "outcome"
    ).union(gold_diff.select(lit("gold"), "location", "outcome"))
    counts = [
        count_if(col("outcome") == outcome).alias(name)
        for outcome, name in _OUTCOME_COLUMNS.items()
    ]
    return outcomes.groupBy("layer", "location").agg(*counts)
