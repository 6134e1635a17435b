"""An independent Bronze-to-Gold pipeline written as SQL models, with its own tables and data tests.

It shares no logic with the DataFrame jobs, so the two paths can be reconciled against each other.
It does not filter out rows with invalid values; instead, it tests its tables after writing them.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cirrolake.functions.dates import to_naive_utc
from cirrolake.lake import Lake
from cirrolake.schemas import DAY_KEY
from cirrolake.sources.scratch import pinned
from cirrolake.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SqlPathReport:
    """Outcome of a SQL path run. Test failures do not roll back the tables."""

    passed: bool
    failed_tests: list[str]


def _build_model(
    name: str, inputs: dict[str, DataFrame], **sql_params: str
) -> DataFrame:
    """Plan ``sql/<name>.sql`` over temporary views, uniquely named so concurrent runs cannot collide."""
    spark = next(iter(inputs.values())).sparkSession
    query = (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    views = {parameter: f"{parameter}_{uuid.uuid4().hex}" for parameter in inputs}
    try:
        for parameter, df in inputs.items():
            df.createTempView(views[parameter])
        return spark.sql(query, args=views | sql_params)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def silver_model(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Build the Silver model from the staging view, which is not materialized."""
    staging = _build_model("staging", {"bronze": bronze})
    return _build_model(
        "silver", {"staging": staging}, run_time=to_naive_utc(run_time).isoformat()
    )


def gold_model(silver: DataFrame) -> DataFrame:
    """Build the Gold model from Silver."""
    return _build_model("gold", {"silver": silver})


def run_table_tests(
    silver: DataFrame, gold: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per data test: ``test_name``, ``table_rows``, ``failures`` and ``passed``."""
    return _build_model(
        "tests", {"silver": silver, "gold": gold, "locations": locations}
    )


def merge_silver(bronze: DataFrame, silver: Table, run_time: datetime) -> None:
    """Create the SQL path's Silver table on the first run, and upsert into it on later runs."""
    batch = silver_model(bronze, run_time)
    if not silver.exists():
        silver.replace(batch)
        return
    with pinned(batch) as source:
        silver.merge(source, DAY_KEY)


def run_models(bronze: DataFrame, lake: Lake, run_time: datetime) -> None:
    """Run the staging, Silver and Gold models in order."""
    merge_silver(bronze, lake.sql_silver, run_time)
    lake.sql_gold.replace(gold_model(lake.sql_silver.read()))


def run_sql_path(
    bronze: DataFrame, locations: DataFrame, lake: Lake, run_time: datetime
) -> SqlPathReport:
    """Run the models, then test the stored tables and record the results in the lake."""
    run_models(bronze, lake, run_time)
    results = lake.sql_test_results
    results.replace(
        run_table_tests(lake.sql_silver.read(), lake.sql_gold.read(), locations)
    )
    failed_tests = sorted(
        row.test_name for row in results.read().where(~col("passed")).collect()
    )
    report = SqlPathReport(not failed_tests, failed_tests)
    log.info("%s", report)
    return report
