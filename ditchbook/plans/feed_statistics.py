"""Summary statistics for the sightings feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import clock
from ditchbook.functions.text import normalize_address
from ditchbook.operators.ordered import Lag
from ditchbook.operators.sightings import get_visit_order
from ditchbook.sources.store import Store, read_table

MEMBER_SKETCHES = tables.Table(
    "member_sketches",
    "subdivision_id STRING, week_start DATE, sketch BINARY",
    ("subdivision_id", "week_start"),
)

# Sketches have up to 2**14 registers, for a standard error of 0.8%. Small sketches use less space.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_distinct_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct members per subdivision and UTC week; null grouping keys mark totals.

    Writes one HyperLogLog sketch per subdivision and week to ``member_sketches``. Totals are
    computed by merging these sketches, which can also be reused for other rollups.
    """
    # HLL sketches ignore empty strings, so hash the id first.
    sketch = F.hll_sketch_agg(F.xxhash64("member_id"), _HLL_LG_CONFIG_K)
    weekly_sketches = (
        read_table(spark, data_dir, tables.SIGHTINGS)
        .filter("member_id IS NOT NULL AND subdivision_id IS NOT NULL")
        .groupBy("subdivision_id", clock.week_start("observed_at").alias("week_start"))
        .agg(sketch.alias("sketch"))
    )
    sketches = Store(spark, output_dir).replace(MEMBER_SKETCHES, weekly_sketches)

    estimates = sketches.select(
        "subdivision_id",
        "week_start",
        F.hll_sketch_estimate("sketch").alias("member_estimate"),
    )
    merged_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "member_estimate"
    )
    for grouping_set in (["subdivision_id"], ["week_start"], []):
        totals = sketches.groupBy(*grouping_set).agg(merged_estimate)
        estimates = estimates.unionByName(totals, allowMissingColumns=True)
    return estimates


def approx_sighting_gap_quantiles(
    spark: SparkSession, data_dir: str, *, interval: timedelta = clock.REFRESH_INTERVAL
) -> DataFrame:
    """Estimate quantiles of the hours between a member's sightings, by the UTC week each gap ends.

    The total gap count and the count of gaps longer than the refresh ``interval`` are exact.
    """
    visits = (
        read_table(spark, data_dir, tables.SIGHTINGS)
        .filter("member_id IS NOT NULL")
        .select("member_id", "observed_at")
    )
    visit_order = get_visit_order(visits)
    gaps = visit_order.annotate(
        visit_order.gather(visits).distinct(), seen_before_at=Lag(F.col("observed_at"))
    )
    gap_micros = clock.elapsed_micros("seen_before_at", "observed_at")
    gap_hours = gap_micros / clock.to_micros(clock.HOUR)
    return (
        gaps.filter("seen_before_at IS NOT NULL")
        .groupBy(clock.week_start("observed_at").alias("week_start"))
        .agg(
            F.count("*").alias("gap_count"),
            F.count_if(gap_micros > clock.to_micros(interval)).alias("overdue_count"),
            F.percentile_approx(gap_hours, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "hours"
            ),
        )
        .selectExpr(
            "* EXCEPT (hours)",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def frequent_address_texts(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find normalized addresses frequent enough in the feed to be considered placeholders.

    Counts are exact and include duplicate deliveries.
    """
    sightings = read_table(spark, data_dir, tables.SIGHTINGS).filter(
        "address IS NOT NULL"
    )
    # Pre-aggregate by raw address so each distinct value is normalized only once.
    raw_counts = sightings.groupBy("address").count()
    total = raw_counts.agg(F.sum("count")).scalar()
    return (
        raw_counts.groupBy(normalize_address("address").alias("address"))
        .agg(F.sum("count").alias("count_estimate"))
        .filter(F.col("count_estimate") / total >= min_share)
    )
