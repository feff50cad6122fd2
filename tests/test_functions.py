"""Tests for rounding and datetime functions against Python reference results."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from matchlog.functions import clock, rounding
from matchlog.schemas import DOUBLE, TIMESTAMP, STRING, struct
from tests.rows import at, make_df, values


def ratios(spark):
    return spark.range(801 * 80).selectExpr(
        "id % 801 - 400 AS n", "id div 801 + 1 AS d"
    )


def test_round_half_even_matches_python(spark):
    rounded_df = ratios(spark).withColumn("two", rounding.round_half_even("n / d"))
    for n, d, two_dp, one_dp in rounded_df.withColumn(
        "one", rounding.round_half_even("two", 1)
    ).collect():
        assert (two_dp, one_dp) == (round(n / d, 2), round(round(n / d, 2), 1))


def test_to_hundredths_rounds_exact_binary_value(spark):
    for n, d, hundredths in (
        ratios(spark).withColumn("h", rounding.to_hundredths("n / d")).collect()
    ):
        assert hundredths == 100 * Decimal(n / d).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    for n, d, rounded in (
        ratios(spark).withColumn("r", rounding.rounded_ratio("n", "d")).collect()
    ):
        hundredths = math.floor(abs(Fraction(100 * n, d)) + Fraction(1, 2))
        assert rounded == math.copysign(hundredths, n) / 100


def test_rounding_handles_extreme_values(spark):
    extremes = [None, math.nan, math.inf, -math.inf, 1e300]
    df = make_df(spark, struct(x=DOUBLE), [{"x": x} for x in extremes])
    assert values(df.select(rounding.to_hundredths("x").alias("h"))) == [
        (None,)
    ] * 4 + [(1e302,)]
    operands = [("5", "0"), ("9000000000000000000", "1000000"), ("1e30D", "10")]
    result = (
        spark.range(1)
        .select(*[rounding.rounded_ratio(*pair) for pair in operands])
        .first()
    )
    assert tuple(result) == (None, 9e12, 1e30 / 10)


def test_date_week_and_iso_format_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(1969, 12, 28, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 9, 2, 30, 0, 500000, UTC),
        datetime(2025, 3, 10, tzinfo=UTC),
        datetime(2025, 11, 2, 9, 30, tzinfo=UTC),
    ]
    df = make_df(
        spark, struct(t=TIMESTAMP), [{"t": t} for t in timestamps]
    ).withColumns(
        {
            "day": clock.utc_date("t"),
            "week": clock.utc_week("t"),
            "text": clock.format_iso("t"),
        }
    )
    assert values(df) == [
        (t, t.date(), date.fromisocalendar(*t.isocalendar()[:2], 1), t.isoformat())
        for t in timestamps
    ]


def test_parse_iso_accepts_only_valid_datetimes(spark):
    expected = {
        "2025-03-03T10:00:00": at(hours=10),
        "2025-03-03T10:00:00Z": at(hours=10),
        "2025-03-03T10:00+02": at(hours=8),
        "2025-03-03T10:00:00.25-08:00": at(hours=18, milliseconds=250),
        "2025-03-03T10:00:00+0530": at(hours=4, minutes=30),
    }
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025",
        "now",
        "",
        "2025-03-03T10:00:00 UTC",
        "T10:00",
    ]
    expected |= dict.fromkeys([*invalid, "20250230T000000Z", "20250303T1"]) | {
        "20250303T100000Z": at(hours=10),
        "20250303T1030+01": at(hours=9.5),
        "20250303T100000.25": at(hours=10, seconds=0.25),
        "2025-03-03T10:00:00,5Z": at(hours=10, seconds=0.5),
    }
    df = make_df(spark, struct(text=STRING), [{"text": text} for text in expected])
    assert dict(values(df.withColumn("t", clock.parse_iso(col("text"))))) == expected
