"""Validation and preparation of the sightings feed (at-least-once, unordered delivery)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.operators.constraints import flag_orphans, has_missing_required
from ditchbook.operators.merge import collapse_by_key
from ditchbook.operators.ordered import OrderedGroups

# Columns that must be non-null for a sighting to be loaded into the address table.
REQUIRED_COLUMNS = ("member_id", "address")


def get_complete_sightings(sightings: DataFrame) -> DataFrame:
    """Return sightings with no nulls in the required columns."""
    return sightings.filter(~has_missing_required(REQUIRED_COLUMNS))


def get_incomplete_sightings(sightings: DataFrame) -> DataFrame:
    """Return deduplicated sightings missing a required value, with a quarantine ``reason``."""
    return (
        sightings.filter(has_missing_required(REQUIRED_COLUMNS))
        .distinct()
        .withColumn("reason", F.lit("null_value"))
    )


def validate_sightings(sightings: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for complete sightings with a null or known subdivision."""
    flagged = flag_orphans(sightings, "subdivision_id", subdivisions, "id")
    reason = F.when(has_missing_required(REQUIRED_COLUMNS), "null_value").when(
        F.col("is_orphan"), "unknown_parent"
    )
    return flagged.withColumn("reason", reason).drop("is_orphan")


def get_visit_order(sightings: DataFrame) -> OrderedGroups:
    """Return the ordering of each member's visits by ``observed_at``."""
    return OrderedGroups.of(sightings, "member_id", ["observed_at"])


def build_member_timelines(
    sightings: DataFrame,
    value_columns: Sequence[str],
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> tuple[OrderedGroups, DataFrame]:
    """Return the visit ordering and one row per visit with the latest ``value_columns`` by ``seq``.

    Sightings with a null in any ``required`` column are filtered out.
    """
    visit_order = get_visit_order(sightings)
    complete_sightings = visit_order.gather(
        sightings.filter(~has_missing_required(required))
    )
    return visit_order, collapse_by_key(
        complete_sightings, ["member_id", "observed_at"], ["seq"], last=value_columns
    )
