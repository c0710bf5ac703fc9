from hypothesis import given
from hypothesis import strategies as st

from ditchbook import tables
from ditchbook.operators import merge
from ditchbook.plans import upserts
from ditchbook.sources.store import read_table
from tests.support import (
    assert_rows,
    collect_row_counts,
    catalog,
    day,
    make_df,
    schedule,
)


def test_subdivision_upsert_updates_name_and_preserves_other_rows(spark, data, output):
    initial_dir = data(
        catalog_responses=[(1, "A", 200, catalog((1, "Oak"), (2, "Elm")), day(1))]
    )
    assert_rows(
        upserts.upsert_subdivisions(spark, initial_dir, output),
        [("1", "Oak", day(1), day(1), None), ("2", "Elm", day(1), day(1), None)],
    )
    refresh_responses = [
        (1, "1", 404, None, day(2)),
        (2, "3", 200, schedule(2), day(2)),
    ]
    upserts.mark_refreshed(spark, data(schedule_responses=refresh_responses), output)
    update_dir = data(
        catalog_responses=[(2, "A", 200, catalog((1, "Oak Hill")), day(3))]
    )
    assert_rows(
        upserts.upsert_subdivisions(spark, update_dir, output),
        [("1", "Oak Hill", day(1), day(3), day(2)), ("2", "Elm", day(1), day(1), None)],
    )


def test_sightings_violating_constraints_are_quarantined_once(spark, data, output):
    orphan = (3, "5", "999", "3 Elm St", day(3))
    data_dir = data(
        api_subdivisions=[("1", "Oak", day(0), day(0), None)],
        sightings=[
            (1, "5", "1", "1 Elm St", day(1)),
            (2, "5", "1", None, day(2)),
            orphan,
            orphan,
        ],
    )
    for _ in range(2):
        merged = upserts.upsert_addresses(spark, data_dir, output)
        assert_rows(merged, [("5", "1", "1 Elm St", day(1), day(1))])
        rejected = read_table(spark, output, tables.REJECTED_SIGHTINGS)
        assert_rows(
            rejected.select("seq", "reason"), [(2, "null_value"), (3, "unknown_parent")]
        )


def test_upsert_jobs_are_idempotent(spark, awkward, output):
    for job in (
        upserts.upsert_subdivisions,
        upserts.upsert_addresses,
        upserts.mark_refreshed,
    ):
        assert collect_row_counts(job(spark, awkward, output)) == collect_row_counts(
            job(spark, awkward, output)
        )


VALUES = (st.sampled_from([None, "1", "2"]), st.text("ab"), st.integers(0, 5).map(day))
MEMBER_IDS = st.sampled_from(["9", "10", "09", ""])


@given(
    st.dictionaries(MEMBER_IDS, st.tuples(*VALUES)),
    st.lists(st.tuples(MEMBER_IDS, *VALUES)),
)
def test_merge_members_matches_sequential_upserts(spark, existing, updates):
    table = {
        key: (key, subdivision_id, address, ts, ts)
        for key, (subdivision_id, address, ts) in existing.items()
    }
    target_df = make_df(spark, tables.API_ADDRESSES.schema, table.values())
    sightings = [(seq, *update) for seq, update in enumerate(updates)]
    observations = merge.sighting_observations(
        make_df(spark, tables.SIGHTINGS.schema, reversed(sightings))
    )
    for key, subdivision_id, address, ts in updates:
        table[key] = (
            key,
            subdivision_id,
            address,
            table[key][3] if key in table else ts,
            ts,
        )
    assert_rows(merge.merge_members(target_df, observations), table.values())
