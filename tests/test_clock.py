from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ditchbook.functions import clock
from ditchbook.operators.migration import convert_timestamps_to_utc
from tests.support import day, evaluate, collect_rows

# Covers wall-clock times in Denver's DST gap and overlap, week boundaries, and a pre-epoch value.
TIMES = [
    datetime(2023, 3, 12, 2, 30, 0, 123, UTC),
    datetime(2023, 3, 14, 9, 0, 0, 0, UTC),
    datetime(2023, 11, 5, 1, 30, 0, 0, UTC),
    datetime(2024, 2, 4, 23, 59, 59, 999_999, UTC),
    datetime(2024, 2, 5, 0, 0, 0, 0, UTC),
    datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
]


@pytest.fixture(params=["UTC", "America/Denver", "Pacific/Kiritimati"], autouse=True)
def zone(request, configure):
    configure({"spark.sql.session.timeZone": request.param})


def test_calendar_functions_use_utc(spark):
    mondays = [ts.date() - timedelta(days=ts.weekday()) for ts in TIMES]
    assert evaluate(spark, clock.week_start, TIMES, "TIMESTAMP") == mondays
    artifact_names = [f"dom-error-{ts:%Y%m%d-%H%M%S-%f}Z.html" for ts in TIMES]
    assert evaluate(spark, clock.artifact_name, TIMES, "TIMESTAMP") == artifact_names


def test_refresh_interval_is_168_hours_across_dst(spark):
    interval = clock.REFRESH_INTERVAL
    shifted = evaluate(
        spark, lambda ts: clock.shift_timestamp(ts, -interval), TIMES, "TIMESTAMP"
    )
    assert shifted == [ts - timedelta(hours=168) for ts in TIMES]


def test_refresh_is_not_due_at_exactly_one_week(spark):
    scrape_times = [None, day(-7), day(-7, microseconds=-1), day(1)]
    now = clock.instant(day(0))
    due = evaluate(
        spark,
        lambda ts: clock.is_refresh_due(F.col(ts), now),
        scrape_times,
        "TIMESTAMP",
    )
    assert due == [True, False, True, False]


def test_migration_converts_only_ntz_columns_and_is_idempotent(spark):
    legacy_df = spark.range(1).selectExpr(
        *[f"TIMESTAMP_NTZ '{ts:%F %T.%f}' AS t{i}" for i, ts in enumerate(TIMES)],
        "TIMESTAMP '2024-01-31 00:00:00Z' AS zoned",
    )
    assert collect_rows(convert_timestamps_to_utc(legacy_df)) == [(*TIMES, day(0))]
    assert collect_rows(
        convert_timestamps_to_utc(convert_timestamps_to_utc(legacy_df))
    ) == [(*TIMES, day(0))]
