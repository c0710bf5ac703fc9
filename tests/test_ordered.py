import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ditchbook.operators.ordered import (
    MAX_UNSLICED_ROWS_KEY,
    LastNonNull,
    OrderedGroups,
    Lag,
    RunningSum,
)
from ditchbook.operators.throttle import throttle
from tests.support import assert_rows, day, make_df

SCHEMA = "key STRING, time TIMESTAMP, seq BIGINT, value INT"


@pytest.fixture
def events():
    """Generate skewed events: about half share a hot key, and half of those share a timestamp."""
    rng = random.Random(5)
    return sorted(
        (
            rng.choice(["hot", str(rng.randrange(300))]),
            rng.choice([day(3), day(0, hours=rng.randrange(1000))]),
            seq,
            rng.choice([1, 2] + [None] * 150),
        )
        for seq in range(4000)
    )


@pytest.fixture
def groups(spark, events, configure):
    configure({MAX_UNSLICED_ROWS_KEY: "100", "spark.sql.shuffle.partitions": "16"})
    return OrderedGroups.of(make_df(spark, SCHEMA, events), "key", ["time", "seq"])


def group_by_key(events):
    return [list(rows) for _, rows in itertools.groupby(events, lambda row: row[0])]


def test_only_hot_key_is_split_into_small_slices(spark, events, groups):
    slices = (
        make_df(spark, SCHEMA, events)
        .groupBy("key", groups.slice_number)
        .count()
        .collect()
    )
    assert {key for key, slice_number, _ in slices if slice_number >= 0} == {"hot"}
    assert max(size for _, _, size in slices) < len(events) / 16


def test_evenly_sized_groups_are_not_sliced(spark, configure):
    configure({MAX_UNSLICED_ROWS_KEY: "100"})
    df = spark.range(50_000).selectExpr("id % 5000 AS key", "id")
    assert OrderedGroups.of(df, "key", ["id"]).slice_number is None


@pytest.mark.parametrize(("max_cuts", "largest"), [(32_768, 500), (20, 3_000)])
def test_slice_size_follows_row_target_with_few_shuffle_partitions(
    spark, configure, monkeypatch, max_cuts, largest
):
    configure({MAX_UNSLICED_ROWS_KEY: "100", "spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("ditchbook.operators.ordered.ROWS_PER_TASK", 500)
    monkeypatch.setattr("ditchbook.operators.ordered._MAX_CUTS", max_cuts)
    df = spark.range(50_000).selectExpr("if(id % 5 = 0, 0, id) AS key", "id")
    slice_counts_df = df.groupBy(
        "key", OrderedGroups.of(df, "key", ["id"]).slice_number
    ).count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < largest


def test_only_hot_key_is_written_to_scratch(spark, events, groups):
    annotated_df = groups.annotate(
        make_df(spark, SCHEMA, events), number=RunningSum(F.lit(1))
    )
    assert_rows(
        spark.read.parquet(*annotated_df.inputFiles()).select("key").distinct(),
        [("hot",)],
    )


def test_window_values_propagate_across_slice_boundaries(spark, events, groups):
    def get_first_non_null(rows):
        return next((row[3] for row in rows if row[3] is not None), None)

    expected = []
    for rows in group_by_key(events):
        seqs = [None, *[row[2] for row in rows], None]
        expected += [
            (
                *row,
                seqs[i],
                seqs[i + 2],
                get_first_non_null(rows[i::-1]),
                get_first_non_null(rows[i:]),
                i + 1,
            )
            for i, row in enumerate(rows)
        ]
    annotated_df = groups.annotate(
        make_df(spark, SCHEMA, events),
        before=Lag(F.col("seq")),
        after=Lag(F.col("seq"), backwards=True),
        latest=LastNonNull(F.col("value")),
        upcoming=LastNonNull(F.col("value"), backwards=True),
        number=RunningSum(F.lit(1)),
    )
    assert_rows(annotated_df, expected)


def test_runs_span_slice_boundaries(spark, events, groups):
    expected = []
    for rows in group_by_key(events):
        runs = [list(run) for _, run in itertools.groupby(rows, lambda row: row[3])]
        next_seqs = [run[0][2] for run in runs[1:]] + [None]
        expected += [
            (run[0][0], i + 1, len(run), run[0][2], run[-1][2], next_seqs[i])
            for i, run in enumerate(runs)
        ]
    runs = groups.runs(make_df(spark, SCHEMA, events), ["value"])
    assert_rows(
        runs.select("key", "run", "length", "first.seq", "last.seq", "next.seq"),
        expected,
    )


@pytest.mark.parametrize("walk_limit", [10, 10_000])
def test_throttle_matches_sequential_implementation(spark, events, walk_limit):
    interval, expected = timedelta(hours=48), []
    for rows in group_by_key(events):
        last_accepted_at = None
        for _, event_time, seq, _ in rows:
            if last_accepted_at is None or event_time - last_accepted_at > interval:
                last_accepted_at = event_time
                expected.append((seq,))
    accepted_df = throttle(
        make_df(spark, SCHEMA, events), "key", "time", interval, walk_limit
    )
    assert_rows(accepted_df, expected)
