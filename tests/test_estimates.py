"""Check that approximate aggregation and sampling jobs stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ditchbook.plans import feed_statistics
from ditchbook.plans.registry_reports import audit_sample
from ditchbook.sources.store import read_table
from tests.support import assert_rows, collect_row_counts, collect_rows, sql_rows


@pytest.fixture(params=["supplied", "awkward", "empty"])
def folder(request, supplied, awkward, data):
    return {"supplied": supplied(0.1), "awkward": awkward, "empty": data()}[
        request.param
    ]


def test_approx_distinct_members_is_within_five_percent(spark, folder, output):
    count_rows = sql_rows(
        folder,
        """SELECT subdivision_id, date_trunc('week', observed_at)::DATE AS week,
                  count(DISTINCT member_id)
           FROM sightings WHERE member_id IS NOT NULL AND subdivision_id IS NOT NULL
           GROUP BY CUBE (subdivision_id, week)""",
    )
    exact_counts = {row[:2]: row[2] for row in count_rows}
    estimates = collect_rows(
        feed_statistics.approx_distinct_members(spark, folder, output)
    )
    assert Counter(row[:2] for row in estimates) == Counter(exact_counts.keys())
    for *group_key, estimate in estimates:
        assert estimate == pytest.approx(
            exact_counts[tuple(group_key)], rel=0.05, abs=2
        )

    sketches_df = read_table(spark, output, feed_statistics.MEMBER_SKETCHES)
    [(total,)] = collect_rows(
        sketches_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    )
    assert total == pytest.approx(exact_counts[None, None], rel=0.05, abs=2)


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, folder):
    weekly_gaps = sql_rows(
        folder,
        """SELECT date_trunc('week', observed_at)::DATE, list(gap / 3.6e9 ORDER BY gap)
           FROM (SELECT observed_at, epoch_us(observed_at) - lag(epoch_us(observed_at))
                            OVER (PARTITION BY member_id ORDER BY observed_at) AS gap
                 FROM sightings WHERE member_id IS NOT NULL)
           WHERE gap > 0 GROUP BY 1 ORDER BY 1""",
    )
    result = sorted(
        collect_rows(feed_statistics.approx_sighting_gap_quantiles(spark, folder))
    )
    for (week, gaps), row in zip(weekly_gaps, result, strict=True):
        assert row[:3] == (week, len(gaps), sum(gap > 168 for gap in gaps))
        assert row[3] <= row[4] <= row[5]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * len(gaps)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(gaps)), len(gaps))
            assert gaps[min_rank - 1] - 1e-9 <= estimate <= gaps[max_rank - 1] + 1e-9


def test_audit_samples_up_to_five_rows_per_subdivision_without_bias(spark, folder):
    strata = defaultdict(list)
    for key, subdivision in sql_rows(
        folder, "SELECT id, subdivision_id FROM api_addresses ORDER BY id"
    ):
        strata[subdivision].append(key)
    sample = collect_rows(audit_sample(spark, folder))
    assert len(set(sample)) == len(sample)
    expected_counts = {
        subdivision: min(len(ids), 5) for subdivision, ids in strata.items()
    }
    assert Counter(row[1] for row in sample) == expected_counts
    assert all(size == len(strata[subdivision]) for _, subdivision, _, size in sample)
    offsets = [
        (strata[subdivision].index(key) + 0.5) / size - 0.5
        for key, subdivision, _, size in sample
    ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(sum(row[3] > 5 for row in sample))


def test_audit_sample_depends_on_seed_not_row_order(spark, awkward, data):
    reordered_dir = data(
        api_addresses=sql_rows(awkward, "FROM api_addresses ORDER BY address")
    )
    sample = collect_row_counts(audit_sample(spark, awkward, seed=1))
    assert_rows(audit_sample(spark, reordered_dir, seed=1), sample)
    assert collect_row_counts(audit_sample(spark, awkward, seed=2)) != sample
