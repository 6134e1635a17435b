"""End-to-end pipeline runs. Each layer's job is idempotent, so an interrupted run can be restarted."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, lit, when

from cirrolake.lake import Lake, LayerReport
from cirrolake.plans.bronze import load_bronze
from cirrolake.plans.gold import rebuild_gold
from cirrolake.plans.ingestion import LoadReport, ingest
from cirrolake.plans.silver import merge_silver
from cirrolake.plans.sql_path import SqlPathReport, run_sql_path
from cirrolake.session import run_concurrently
from cirrolake.sources import landing
from cirrolake.sources.scratch import materialize


@dataclass(frozen=True)
class MedallionReport:
    """The state of the Bronze, Silver and Gold layers after a run."""

    bronze: LayerReport
    silver: LayerReport
    gold: LayerReport


@dataclass(frozen=True)
class DailyReport:
    """The results of a daily run. ``passed`` is true if the SQL path's tests passed."""

    load: LoadReport
    main_path: MedallionReport
    sql_path: SqlPathReport

    @property
    def passed(self) -> bool:
        return self.sql_path.passed


def rebuild_bronze(
    lake: Lake, locations: DataFrame, run_time: datetime, strict: bool
) -> LayerReport:
    """Rebuild Bronze, the first layer of the daily run, from the landing folder."""
    tables = lake.bronze, lake.bronze_quarantine
    return load_bronze(
        lake.landing, locations, *tables, run_time, strict, lake.withdrawn()
    )


def merge_bronze(lake: Lake, run_time: datetime, strict: bool) -> LayerReport:
    """Merge Bronze into Silver as part of the daily run."""
    return merge_silver(
        lake.standing_rows(), lake.silver, lake.silver_quarantine, run_time, strict
    )


def _run_silver_and_gold(
    lake: Lake, run_time: datetime, strict: bool
) -> tuple[LayerReport, LayerReport]:
    return merge_bronze(lake, run_time, strict), rebuild_gold(lake.silver, lake.gold)


def run_medallion(
    lake: Lake, locations: DataFrame, run_time: datetime, strict: bool = True
) -> MedallionReport:
    """Run Bronze, Silver and Gold in order, each reading from the stored upstream layer.

    In strict mode, a failed check raises and downstream layers do not run.
    """
    bronze_report = rebuild_bronze(lake, locations, run_time, strict)
    return MedallionReport(bronze_report, *_run_silver_and_gold(lake, run_time, strict))


def run_day(
    lake: Lake,
    responses: DataFrame,
    locations: DataFrame,
    run_time: datetime,
    strict: bool = True,
    extra_tasks: Sequence[Callable[[], object]] = (),
) -> DailyReport:
    """Ingest, load Bronze, then run the main path and the SQL path concurrently.

    If one path fails, the other runs to completion before the error is raised. Any ``extra_tasks``
    run concurrently with the two paths, once the landing folder and Bronze have been written.
    """
    load_report = ingest(responses, locations, lake.landing, run_time, lake.history())
    bronze_report = rebuild_bronze(lake, locations, run_time, strict)
    main_path_reports, sql_path_report, *_ = run_concurrently(
        lake.spark,
        lambda: _run_silver_and_gold(lake, run_time, strict),
        lambda: run_sql_path(lake.standing_rows(), locations, lake, run_time),
        *extra_tasks,
    )
    return DailyReport(
        load_report, MedallionReport(bronze_report, *main_path_reports), sql_path_report
    )


def run_and_count_day(
    lake: Lake,
    responses: DataFrame,
    locations: DataFrame,
    run_time: datetime,
    strict: bool = True,
) -> DataFrame:
    """Call :func:`run_day` and return the result of :func:`count_rows_per_layer`.

    Listing one folder per location leaves the executors idle, so the landed lines are counted
    concurrently with the two paths.
    """
    landed_counts = []
    run_day(
        lake,
        responses,
        locations,
        run_time,
        strict,
        [lambda: landed_counts.append(materialize(_count_landed_rows(lake)))],
    )
    return count_rows_per_layer(lake, locations, *landed_counts)


def count_rows_per_layer(
    lake: Lake, locations: DataFrame, landed_counts: DataFrame | None = None
) -> DataFrame:
    """Count each registered location's rows in the landing folder and in the five stored tables.

    Pass ``landed_counts`` to reuse a precomputed ``count`` by ``location`` for the landing folder.
    """
    tables = {
        "bronze_rows": lake.bronze,
        "silver_rows": lake.silver,
        "gold_rows": lake.gold,
        "sql_silver_rows": lake.sql_silver,
        "sql_gold_rows": lake.sql_gold,
    }
    counts_by_layer = {
        "landed_rows": (
            _count_landed_rows(lake) if landed_counts is None else landed_counts
        )
    }
    counts_by_layer |= {
        name: table.read().groupBy("location").count() for name, table in tables.items()
    }
    tagged_counts = [
        df.withColumn("layer", lit(name)) for name, df in counts_by_layer.items()
    ]
    counts = (
        reduce(DataFrame.union, tagged_counts)
        .groupBy("location")
        .agg(
            *[
                F.sum(when(col("layer") == name, col("count"))).alias(name)
                for name in counts_by_layer
            ]
        )
    )
    return locations.select("location").join(counts, "location", "left").fillna(0)


def _count_landed_rows(lake: Lake) -> DataFrame:
    lines = landing.read_lines(lake.spark, lake.landing)
    return lines.groupBy(
        get_json_object("line_text", "$.location").alias("location")
    ).count()
