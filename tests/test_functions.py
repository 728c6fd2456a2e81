"""Scalar expressions: week labels, rounding, the bot test, buckets, zones."""

from __future__ import annotations

import pytest
from helpers import ts
from pyspark.sql import functions as F

from repolens.functions import (
    cut_off,
    epoch_day_label,
    is_bot,
    lead_bucket_label,
    lead_bucket_order,
    local_hour,
    local_weekday,
    parse_instant,
    round_half_up_tenths,
    tenths_of_mean,
    week_label,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "day,label",
    [
        ("2025-12-31", "2025-W52"),
        ("2026-01-01", "2026-W00"),
        ("2026-01-05", "2026-W01"),
        ("2024-12-31", "2024-W53"),
        ("2026-01-10", "2026-W01"),
        ("2026-01-17", "2026-W02"),
    ],
)
def test_week_label_counts_mondays_of_the_calendar_year(spark, day, label):
    assert one(spark, week_label(F.to_timestamp(F.lit(day)))) == label


def test_week_label_matches_strftime_on_every_day_of_eight_years(spark):
    from datetime import date, timedelta

    days = spark.range(0, 366 * 8).select(
        F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("d")
    )
    got = {
        r["d"]: r["w"]
        for r in days.select("d", week_label(F.col("d").cast("timestamp")).alias("w")).collect()
    }
    start = date(2020, 1, 1)
    for i in range(366 * 8):
        d = start + timedelta(days=i)
        assert got[d] == d.strftime("%Y-W%W")


@pytest.mark.parametrize(
    "seconds,count,hours",
    [(900, 1, 0.3), (-900, 1, -0.2), (16200, 1, 4.5), (13198, 1, 3.7), (7200 + 21600, 2, 4.0)],
)
def test_mean_hours_round_halves_up(spark, seconds, count, hours):
    value = one(spark, round_half_up_tenths(tenths_of_mean(F.lit(seconds), F.lit(count))))
    assert value == hours


@pytest.mark.parametrize(
    "login,bot",
    [("ci[bot]", True), ("Lint[BOT]", True), ("Lintwise[BoT]", True), ("abbot", False),
     ("ci-bot", False), ("robotnik-dev", False), ("bob", False)],
)
def test_bot_test_ignores_ascii_case(spark, login, bot):
    assert one(spark, is_bot(F.lit(login))) is bot


def test_lead_buckets_exclude_upper_bounds(spark):
    hours = [-1, 0, 3.99, 4, 12, 24, 72, 168, 1000]
    df = spark.createDataFrame([(int(h * 3600),) for h in hours], "s long")
    got = [r["b"] for r in df.select(lead_bucket_label(lead_bucket_order("s")).alias("b")).collect()]
    assert got == ["0-4h", "0-4h", "0-4h", "4-12h", "12-24h", "1-3d", "3-7d", "7d+", "7d+"]


def test_local_weekday_and_hour_follow_the_zone(spark):
    t = F.lit(ts("2026-01-04 23:30:00")).cast("timestamp")
    assert (one(spark, local_weekday(t, "Asia/Tokyo")), one(spark, local_hour(t, "Asia/Tokyo"))) == (1, 8)
    assert (one(spark, local_weekday(t)), one(spark, local_hour(t))) == (0, 23)
    summer = F.lit(ts("2025-07-01 12:00:00")).cast("timestamp")
    assert one(spark, local_hour(summer, "America/New_York")) == 8
    assert one(spark, local_hour(t, "America/New_York")) == 18


def test_a_time_without_a_date_is_no_instant(spark):
    for text in ("12:30:00", "T12", "2024-01-01", "2024-01-01T10:00:00"):
        assert one(spark, parse_instant(F.lit(text))) is None


def test_parse_instant_reads_offsets_and_rejects_junk(spark):
    assert one(spark, parse_instant(F.lit("2024-01-01T10:00:00+05:30"))) == ts("2024-01-01 04:30:00")
    assert one(spark, parse_instant(F.lit("2024-01-01T10:00:00Z"))) == ts("2024-01-01 10:00:00")
    # Deliberately broken timestamps, made up for the test.
    for junk in ["", "not-a-date", "garbage"]:
        assert one(spark, parse_instant(F.lit(junk))) is None
    assert one(spark, parse_instant(F.lit(None).cast("string"))) is None


def test_cut_off_truncates_to_the_second(spark):
    as_of = F.lit(ts("2026-03-01 12:00:00.750")).cast("timestamp")
    assert one(spark, cut_off(as_of, F.lit(30))) == ts("2026-01-30 12:00:00")


def test_epoch_day_label_is_the_utc_date(spark):
    assert one(spark, epoch_day_label(F.lit(1735689600))) == "2025-01-01"
    assert one(spark, epoch_day_label(F.lit(1736294399))) == "2025-01-07"
