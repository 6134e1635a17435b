import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cirrolake.functions.dates import timestamp_literal, parse_date, parse_iso_date
from cirrolake.functions.exact import rounded_mean, rounded_sum
from cirrolake.functions.json_values import parse_json_map, parse_json_struct, json_type
from cirrolake.session import overridden
from tests.samples import make_df

# Synthetic inputs, none of which is exactly one well-formed JSON object.
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "7",
    '[{"x": 1}]',
    '{"x": 1',
    '{"x": 1} and more',
    '{"x": 1}{"x": 2}',
    '{"x": 1}, {"x": 2}',
    '{"x": 1}, {"_seal": 0}]}',
    '{"x": 1,}',
    "{'x': 1}",
    '{"x": NaN}',
    '{"x": 01}',
    '{"xs": [1, NaN, 3], "x": 1}',
    '{"other": "bad \\q escape", "x": 1}',
]


def evaluate_expression(expression, texts):
    return dict(
        make_df([(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_parse_date_tolerates_only_unpadded_fields_and_surrounding_spaces():
    valid = ["2024-02-09", "2024-2-9", "  2024-02-09 ", "2024-02-9 "]
    invalid = [
        "2023-02-29",
        "2024-02",
        "2024",
        "2024-02-9T",
        "2024-02-9\t",
        "2024-02-09\n",
        "0000-01-01",
        "",
    ]
    expected = dict.fromkeys(valid, date(2024, 2, 9)) | dict.fromkeys([*invalid, None])
    assert evaluate_expression(parse_date("text"), expected) == expected


def test_parse_iso_date_requires_strict_format():
    expected = {"2024-02-29": date(2024, 2, 29), "0999-01-01": date(999, 1, 1)}
    expected |= dict.fromkeys(
        ["2024-2-29", " 2024-02-29", "2024-02-9 ", "2024-13-01", "12024-2-29"]
    )
    assert evaluate_expression(parse_iso_date("text"), expected) == expected


def test_timestamp_literal_is_utc_regardless_of_session_time_zone(spark):
    ist_timestamp = datetime(
        2024, 3, 10, 8, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert spark.range(1).select(timestamp_literal(ist_timestamp)).first()[
            0
        ] == datetime(2024, 3, 10, 2, 30)


def test_invalid_json_objects_parse_to_null():
    record = parse_json_struct("text", StructType.fromDDL("x double, xs array<double>"))
    is_rejected = record.isNull() & parse_json_map("text").isNull()
    assert evaluate_expression(is_rejected, INVALID_JSON_OBJECTS) == dict.fromkeys(
        INVALID_JSON_OBJECTS, True
    )


def test_type_mismatch_nulls_only_the_affected_value():
    expected = {
        ' {"x": 1, "xs": [2.5, null, 1e2], "name": "a"} ': (
            1.0,
            [2.5, None, 100.0],
            "a",
        ),
        '{"x": "7.5", "xs": [1, "2", true, [3], {"a": 4}, 5]}': (
            None,
            [1.0, *[None] * 4, 5.0],
            None,
        ),
        '{"x": "NaN", "X": 3, "name": "b"}': (None, None, "b"),
        '{"x": 2, "_seal": "a field of its own"}': (2.0, None, None),
        "{}": (None, None, None),
    }
    record = parse_json_struct(
        "text", StructType.fromDDL("x double, xs array<double>, name string")
    )
    assert evaluate_expression(record, expected) == expected


def test_json_type_matches_source_literal():
    type_by_literal = {
        '"1"': "string",
        "1": "number",
        "-1.5": "number",
        "1e300": "number",
        "false": "boolean",
        '[1, "a", {"b": 1}, {"B": []}]': "array",
        "{}": "object",
        "null": None,
    }
    expected = {
        f'{{"x": {literal}}}': type_name
        for literal, type_name in type_by_literal.items()
    }
    assert (
        evaluate_expression(json_type(parse_json_map("text")["x"]), expected)
        == expected
    )


def test_sums_and_means_match_decimal_rounding():
    rng = random.Random(1)
    groups = [[1.005], [-1.005], [0.1, 0.2, 0.015], [2.675, 2.675]]
    groups += [[0.0049999999, 0.0000000001], [1e12, 0.25], [123456789012.345, -0.01]]
    groups += [
        [0.005, -1e-15],
        [-0.005, 1e-15],
        [-0.0049999999, -0.0000000001],
        [0.1, 0.2, -0.3],
    ]
    groups += [
        [
            round(rng.uniform(-50, 50), scale)
            for _ in range(rng.choice([2, 4, 8, 20, 31]))
        ]
        for scale in (1, 2, 3, 9)
        for _ in range(150)
    ]

    def round_half_up(value: Decimal) -> float:
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    totals = [sum(Decimal(repr(value)) for value in values) for values in groups]
    df = make_df(
        [(key, value) for key, values in enumerate(groups) for value in values],
        "key int, x double",
    )
    assert df.groupBy("key").agg(rounded_sum("x"), rounded_mean("x")).orderBy(
        "key"
    ).collect() == [
        (key, round_half_up(total), round_half_up(total / len(groups[key])))
        for key, total in enumerate(totals)
    ]


def test_sums_and_means_ignore_nulls_and_handle_large_values():
    df = make_df([(1, None), (2, None), (2, 3.0), (3, 1e300)], "key int, x double")
    summary_df = (
        df.groupBy("key").agg(rounded_sum("x"), rounded_mean("x")).orderBy(col("key"))
    )
    assert summary_df.collect() == [(1, None, None), (2, 3.0, 3.0), (3, 1e300, 1e300)]
