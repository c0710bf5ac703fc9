"""Member history and change tracking derived from the sightings feed."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.clock import instant
from ditchbook.operators.graph import resolve_chain_ends
from ditchbook.operators.merge import collapse_by_key
from ditchbook.operators.ordered import Lag
from ditchbook.operators.sightings import (
    get_complete_sightings,
    build_member_timelines,
    get_visit_order,
)
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import publish, read_table

WEEKLY_SNAPSHOTS = tuple(
    datetime(2024, 2, 7, tzinfo=UTC) + timedelta(weeks=n) for n in range(6)
)


def collapse_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sightings per member: first and last seen, first address and latest values."""
    return (
        _repartition_by_member(_read_sightings(spark, data_dir))
        .distinct()
        .groupBy("member_id")
        .agg(
            F.min(F.struct("observed_at", "seq", "address")).alias("first"),
            F.max(F.struct("observed_at", "seq", "address", "subdivision_id")).alias(
                "last"
            ),
            F.count("*").alias("sighting_count"),
        )
        .selectExpr(
            "member_id",
            "last.subdivision_id",
            "last.address",
            "first.address AS first_address",
            "first.observed_at AS first_seen_at",
            "last.observed_at AS last_seen_at",
            "sighting_count",
        )
    )


def address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each member's subdivision and address.

    A version is valid until the next one starts. Reverting to earlier values starts a new version.
    """
    tracked_cols = ["subdivision_id", "address"]
    by_member, visits = build_member_timelines(
        _read_sightings(spark, data_dir), tracked_cols
    )
    versions = by_member.runs(visits, tracked_cols).selectExpr(
        "member_id",
        "int(run) AS version",
        *tracked_cols,
        "first.observed_at AS valid_from",
        "last.observed_at AS last_seen_at",
        "next.observed_at AS valid_to",
    )
    return publish(versions, output_dir, "address_history")


def registry_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert, move and respell changes to the registry, with old and new values.

    Uses each member's latest sighting, unless it is older than the stored ``last_seen_at``.
    """
    latest = collapse_by_key(
        get_complete_sightings(_read_sightings(spark, data_dir)).withColumnRenamed(
            "member_id", "id"
        ),
        ["id"],
        ["observed_at", "seq"],
        last=["subdivision_id", "address", "observed_at"],
    )
    existing = read_table(spark, data_dir, tables.API_ADDRESSES)
    return (
        latest.alias("new")
        .join(existing.alias("old"), "id", "left")
        .selectExpr(
            "id",
            """CASE WHEN old.address IS NULL THEN 'insert'
                    WHEN observed_at < old.last_seen_at THEN NULL
                    WHEN NOT old.subdivision_id <=> new.subdivision_id THEN 'move'
                    WHEN old.address <> new.address THEN 'respell' END AS change""",
            "old.subdivision_id AS old_subdivision_id",
            "old.address AS old_address",
            "new.subdivision_id AS new_subdivision_id",
            "new.address AS new_address",
            "observed_at",
        )
        .filter("change IS NOT NULL")
    )


def membership_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    instants: Sequence[datetime] = WEEKLY_SNAPSHOTS
) -> DataFrame:
    """Count members and distinct addresses per subdivision as of each snapshot time."""
    snapshot_times = F.array(*map(instant, sorted(set(instants)))).cast(
        "ARRAY<TIMESTAMP>"
    )
    # Assign each sighting to the first snapshot at or after it. Only the latest sighting per
    # member and snapshot is needed.
    first_snapshot_index = F.size(
        F.filter(snapshot_times, lambda ts: ts < F.col("observed_at"))
    )
    sightings = (
        _repartition_by_member(_read_sightings(spark, data_dir))
        .filter(F.col("observed_at") <= F.array_max(snapshot_times))
        .withColumn("since", first_snapshot_index)
    )
    states = collapse_by_key(
        sightings,
        ["member_id", "since"],
        ["observed_at", "seq"],
        last=["subdivision_id", "address"],
    )
    # Each window partition has at most one row per snapshot.
    next_state_index = F.lead("since").over(
        Window.partitionBy("member_id").orderBy("since")
    )
    covered_times = F.slice(snapshot_times, F.col("since") + 1, F.expr("until - since"))
    return (
        states.withColumn("until", F.coalesce(next_state_index, F.size(snapshot_times)))
        .withColumn("as_of", F.explode(covered_times))
        .groupBy("as_of", "subdivision_id")
        .agg(
            F.count("*").alias("member_count"),
            F.count_distinct("address").alias("address_count"),
        )
    )


def member_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves and distinct members for each pair of source and destination subdivisions."""
    return (
        _find_subdivision_arrivals(spark, data_dir)
        .filter("from_subdivision_id IS NOT NULL")
        .groupBy("from_subdivision_id", "to_subdivision_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("member_id").alias("member_count"),
            F.min("observed_at").alias("first_moved_at"),
            F.max("observed_at").alias("last_moved_at"),
        )
    )


def subdivision_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged or renumbered subdivision to its final successor.

    A subdivision's successor is its most common destination, if over half its members moved there.
    ``final_id`` and ``hops`` are null when the successor chain leads to a cycle.
    """
    arrivals = materialize(
        _find_subdivision_arrivals(spark, data_dir).drop("observed_at").distinct()
    )
    member_counts = arrivals.groupBy(F.col("to_subdivision_id").alias("node")).agg(
        F.count_distinct("member_id").alias("members")
    )
    top_destinations = (
        arrivals.filter("from_subdivision_id IS NOT NULL")
        .groupBy(F.col("from_subdivision_id").alias("node"), "to_subdivision_id")
        .agg(F.count("*").alias("movers"))
        .groupBy("node")
        .agg(
            F.expr("min_by(to_subdivision_id, (-movers, to_subdivision_id)) AS next"),
            F.max("movers").alias("movers"),
        )
    )
    successors = top_destinations.join(member_counts, "node").filter(
        "2 * movers > members"
    )
    return resolve_chain_ends(
        materialize(successors.select("node", "next"))
    ).selectExpr(
        "node AS subdivision_id",
        "next AS successor_id",
        "end AS final_id",
        "int(hops) AS hops",
    )


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, tables.SIGHTINGS)


def _repartition_by_member(sightings: DataFrame) -> DataFrame:
    """Return the complete sightings, partitioned by member unless that key is skewed."""
    return get_visit_order(sightings).gather(get_complete_sightings(sightings))


def _find_subdivision_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first sighting and every later change of subdivision."""
    by_member, visits = build_member_timelines(
        _read_sightings(spark, data_dir),
        ["subdivision_id"],
        required=["member_id", "subdivision_id"],
    )
    return (
        by_member.annotate(visits, from_subdivision_id=Lag(F.col("subdivision_id")))
        .withColumnRenamed("subdivision_id", "to_subdivision_id")
        .filter("NOT from_subdivision_id <=> to_subdivision_id")
    )
