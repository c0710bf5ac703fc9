"""Reports on the state of the stored registry."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import clock
from ditchbook.functions.text import address_key, is_short, normalize_address
from ditchbook.operators.duplicates import shared_addresses
from ditchbook.operators.joins import lookup_join
from ditchbook.operators.merge import collapse_by_key
from ditchbook.sources import responses
from ditchbook.sources.store import read_table


def address_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page route address keys shared by multiple members, including spelling variants."""
    return (
        _read_members_with_address_id(spark, data_dir)
        .groupBy("address_id")
        .agg(
            F.count("*").alias("member_count"),
            F.count_distinct("address").alias("spelling_count"),
            F.min("id").alias("keeper_id"),
        )
        .filter("member_count > 1")
    )


def reconcile_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each address key was ingested by the JSON route, the page route or both."""
    api_addresses = (
        _read_members_with_address_id(spark, data_dir)
        .groupBy("address_id")
        .agg(
            F.count("*").alias("member_count"),
            F.max("last_seen_at").alias("api_last_seen_at"),
        )
    )
    page_addresses = read_table(spark, data_dir, tables.PAGE_ADDRESSES).selectExpr(
        "address_id", "last_seen_at AS page_last_seen_at"
    )
    return api_addresses.join(page_addresses, "address_id", "full").selectExpr(
        "address_id",
        """CASE WHEN member_count IS NULL THEN 'page'
                WHEN page_last_seen_at IS NULL THEN 'api'
                ELSE 'both' END AS found_in""",
        "coalesce(member_count, 0) AS member_count",
        "api_last_seen_at",
        "page_last_seen_at",
    )


def link_accounts_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each water account to the member at its address, if there is exactly one.

    Searches return account numbers and schedules return member IDs, so subdivision and address are
    the only available join keys.
    """
    members = (
        read_table(spark, data_dir, tables.API_ADDRESSES)
        .groupBy("subdivision_id", normalize_address("address").alias("street_address"))
        .agg(F.count("*").alias("candidate_count"), F.min("id").alias("member_id"))
    )
    accounts = get_latest_water_accounts(responses.read_searches(spark, data_dir))
    return lookup_join(
        accounts, members, ["subdivision_id", "street_address"]
    ).selectExpr(
        "account_number",
        "subdivision_id",
        "street_address",
        "coalesce(candidate_count, 0) AS candidate_count",
        "if(candidate_count = 1, member_id, NULL) AS member_id",
    )


def get_latest_water_accounts(searches: DataFrame) -> DataFrame:
    """Return the latest complete search hit for each account, with a normalized street address."""
    value_columns = ["subdivision_id", "complete_address"]
    hits = responses.explode_search_hits(searches).dropna(
        subset=["account_number", *value_columns]
    )
    latest = collapse_by_key(
        hits, ["account_number"], ["fetched_at", "seq", "position"], last=value_columns
    )
    street_address = normalize_address(F.substring_index("complete_address", ",", 1))
    return latest.select(
        "account_number", "subdivision_id", street_address.alias("street_address")
    )


def subdivision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subdivision's size, freshness and counts of short and shared addresses."""
    addresses = read_table(spark, data_dir, tables.API_ADDRESSES)
    address_stats = addresses.groupBy(
        F.col("subdivision_id").alias("id"), "address"
    ).agg(F.count("*").alias("members"), F.max("last_seen_at").alias("last_seen_at"))
    shared = shared_addresses(addresses).selectExpr("address", "true AS shared")
    count_exprs = {
        "member_count": F.sum("members"),
        "address_count": F.count("*"),
        "short_count": F.sum(F.when(is_short("address"), F.col("members"))),
        "shared_count": F.sum(F.when(F.col("shared"), F.col("members"))),
    }
    profiles = (
        lookup_join(address_stats, shared, "address")
        .groupBy("id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max("last_seen_at").alias("newest_seen_at"),
        )
    )
    subdivisions = read_table(spark, data_dir, tables.API_SUBDIVISIONS)
    return (
        subdivisions.select("id", "name", "last_scraped_at")
        .join(profiles, "id", "left")
        .fillna(0, list(count_exprs))
    )


def vanished_addresses(
    spark: SparkSession, data_dir: str, *, grace: timedelta = clock.HOUR
) -> DataFrame:
    """Find members who were missing from their subdivision's latest refresh.

    Upserts never delete rows. ``grace`` allows for a short lag between observing the addresses and
    recording the refresh timestamp.
    """
    refresh_times = read_table(spark, data_dir, tables.API_SUBDIVISIONS).selectExpr(
        "id AS subdivision_id", "last_scraped_at"
    )
    micros_missing = clock.elapsed_micros("last_seen_at", "last_scraped_at")
    return (
        lookup_join(
            read_table(spark, data_dir, tables.API_ADDRESSES),
            refresh_times,
            "subdivision_id",
            "inner",
        )
        .filter(micros_missing > clock.to_micros(grace))
        .withColumn(
            "days_missing", clock.count_whole_intervals(micros_missing, clock.DAY)
        )
        .drop("first_seen_at")
    )


def registry_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative addresses per route and UTC week, filling in missing weeks."""

    def read_first_seen_weeks(route: str, table: tables.Table) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            F.lit(route).alias("route"), clock.week_start("first_seen_at").alias("week")
        )

    first_seen_weeks = read_first_seen_weeks("api", tables.API_ADDRESSES).union(
        read_first_seen_weeks("page", tables.PAGE_ADDRESSES)
    )
    # Each window partition holds only one row per week, regardless of table size.
    route_window = Window.partitionBy("route").orderBy("week")
    gap_fill_end = F.coalesce(F.date_sub(F.lead("week").over(route_window), 7), "week")
    return (
        first_seen_weeks.groupBy("route", "week")
        .agg(F.count("*").alias("found"))
        .withColumns(
            {"total_count": F.sum("found").over(route_window), "until": gap_fill_end}
        )
        .withColumn(
            "offset", F.explode(F.expr("sequence(0, datediff(until, week), 7)"))
        )
        .selectExpr(
            "route",
            "date_add(week, offset) AS week_start",
            "if(offset = 0, found, 0) AS new_count",
            "total_count",
        )
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, per_subdivision: int = 5, seed: int = 0
) -> DataFrame:
    """Randomly sample members from each subdivision for manual review against the source.

    Rows are ranked by a hash of the seed and ID, so the sample is independent of storage layout.
    """
    members = read_table(spark, data_dir, tables.API_ADDRESSES)
    # Spark also applies the rank limit before the shuffle, which avoids shuffling whole subdivisions.
    sample_window = Window.partitionBy("subdivision_id").orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    sampled = members.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_subdivision
    )
    group_sizes = members.groupBy("subdivision_id").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(
        sampled.select("id", "subdivision_id", "address"), group_sizes, "subdivision_id"
    )


def _read_members_with_address_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, tables.API_ADDRESSES)
        .filter("subdivision_id IS NOT NULL")
        .withColumn("address_id", address_key("subdivision_id", "address"))
    )
