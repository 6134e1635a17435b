"""Compare sketch-based estimates with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from cirrolake.quality.profiles import (
    QUANTILES,
    find_heavy_hitters,
    estimate_distinct_keys,
    estimate_metric_quantiles,
)
from cirrolake.schemas import PRECIPITATION, TEMP_MAX
from tests.samples import daily, daily_row, make_df, raw, raw_row


def test_distinct_key_estimates_are_accurate_and_ignore_duplicates_and_date_formats():
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(days=rng.randrange(60)) for _ in range(30_000)]
    keys = [
        (day, f"place_{rng.randrange(3000)}", str(rng.randrange(500))) for day in days
    ]
    keys.append((date(2024, 5, 1), "alone", None))
    rows = [
        raw_row(str(day), location, load=load_id) for day, location, load_id in keys
    ]
    rows += [
        raw_row(f" {day.year}-{day.month}-{day.day}", location, load=load_id)
        for day, location, load_id in keys
    ]
    estimates = estimate_distinct_keys(
        raw(*rows, raw_row("soon"), raw_row(location=None))
    ).collect()
    assert {row.period for row in estimates} == {"2024-01", "2024-02", "2024-05", "all"}
    for period, row_count, *estimated_counts in estimates:
        period_keys = [key for key in keys if period in ("all", str(key[0])[:7])]
        distinct = [
            {key[:2] for key in period_keys},
            {key[1] for key in period_keys},
            {key[2] for key in period_keys},
        ]
        assert row_count == 2 * len(period_keys)
        assert estimated_counts == pytest.approx(
            [len(values - {None}) for values in distinct], rel=0.03
        )


def test_distinct_key_estimates_are_invariant_to_duplication_and_repartitioning(spark):
    date_expr = "CAST(date_add(DATE '2024-01-01', CAST(30 * log2(id + 1) AS INT)) AS STRING) AS date"
    df = spark.range(0, 120_000, 1, 1).selectExpr(
        date_expr,
        "concat('place_', id % 40000) AS location",
        "CAST(id % 3000 AS STRING) AS _dlt_load_id",
    )
    estimates = sorted(estimate_distinct_keys(df).collect())
    for num_partitions in (2, 23):
        actual = estimate_distinct_keys(
            df.union(df).repartition(num_partitions)
        ).collect()
        assert sorted(actual) == [
            (period, 2 * count, *distinct_counts)
            for period, count, *distinct_counts in estimates
        ]
    assert estimates[-1][2:] == pytest.approx((120_000, 40_000, 3000), rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance():
    rng = random.Random(6)
    values = {
        TEMP_MAX: [rng.gauss(10, 8) for _ in range(30_000)],
        PRECIPITATION: [max(round(rng.gauss(0, 5), 1), 0.0) for _ in range(30_000)],
    }
    rows = [
        daily_row(high=high, low=None, rain=rain)
        for high, rain in zip(*values.values())
    ]
    estimates = estimate_metric_quantiles(
        daily(*rows, daily_row(high=None, low=None, rain=None))
    ).collect()
    assert {row.metric: row.value_count for row in estimates} == dict.fromkeys(
        values, 30_000
    )
    for row in estimates:
        sorted_values = sorted(values[row.metric])
        tolerance = 0.002 * row.value_count + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.value_count
                <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters_with_exact_counts():
    counts = Counter({"flood": 7000, "": 90, "borderline": 80, "light": 39})
    counts.update(f"rare_{i}" for i in range(20_000 - counts.total()))
    names = random.Random(7).sample([*counts.elements(), None, None], 20_002)
    heavy_hitters_df = find_heavy_hitters(
        make_df([(name,) for name in names], "location string"), "location"
    )
    assert sorted(heavy_hitters_df.collect()) == [
        ("", 90, 20_000),
        ("borderline", 80, 20_000),
        ("flood", 7000, 20_000),
    ]
