"""Entity resolution: build one record per property from all sources that reference it.

Each source record has a *place* key: its site address or, if it has no usable address, a key unique
to that record. Properties are the connected components of places, with edges between:

* the site addresses that the county lists for the same parcel;
* a place missing from the county data and at most one county place, either confirmed by manual
  review or the unique match for a misspelled or incomplete address. Such an edge can be a false
  match, but it can never merge two parcels.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.streets import (
    ANY_NUMBER,
    STREET_FIELDS,
    site_address,
    parse_site_address,
)
from ditchbook.functions.text import first_word, starts_with_digit
from ditchbook.operators.edit_distance import find_fuzzy_matches
from ditchbook.operators.graph import components_by_min_node
from ditchbook.operators.joins import lookup_join, anti_join
from ditchbook.operators.merge import collapse_by_key
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.plans.registry_reports import get_latest_water_accounts
from ditchbook.sources import responses
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, TableWrite, read_table
from ditchbook.tables import Table

PROPERTIES = Table(
    "properties",
    "property_id STRING, address STRING, parcel_id BIGINT, parcel_count BIGINT,"
    " member_count BIGINT, page_address_count BIGINT, account_count BIGINT,"
    " first_seen_at TIMESTAMP, last_seen_at TIMESTAMP",
    ("property_id",),
)
PROPERTY_RECORDS = Table(
    "property_records",
    "source STRING, record_id STRING, place STRING, property_id STRING, generation INT",
    ("source", "record_id"),
)

SOURCES = ("parcel", "member", "page_address", "account")

# Fuzzy matching allows one edit per this many characters of the street name.
LETTERS_PER_EDIT = 3


def resolve_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_edits: int = 2,
) -> DataFrame:
    """Merge members, page addresses, water accounts and parcels into one record per property.

    Returns ``properties``. Also writes ``property_records``, which maps each source record to its
    property, or to null if it cannot be located. Property IDs are stable across runs with the same
    ``output_dir``, even when a property gains a parcel, loses members or absorbs another property.
    New IDs are derived from the minimum parcel ID, or the minimum place key if there is no parcel.
    """
    store = Store(spark, output_dir)
    source_records = materialize(_read_records_with_sites(spark, data_dir))
    parcel_sites = source_records.filter("source = 'parcel'")
    parcels = materialize(
        _with_place(
            parcel_sites.groupBy("source", "record_id").agg(F.min("site").alias("site"))
        )
    )
    non_parcel_records = _with_place(source_records.filter("source <> 'parcel'"))

    parcel_edges = lookup_join(parcel_sites, parcels, "record_id").select(
        "site", "place"
    )
    reviews = read_table(spark, data_dir, tables.PARCEL_REVIEWS)
    match_edges = _match_unlisted_places(
        non_parcel_records, parcels, parcel_sites, reviews, max_edits
    )
    components = components_by_min_node(match_edges.union(parcel_edges).toDF("a", "b"))
    # A member with a placeholder address gets no property unless a manual review links it to one.
    singleton_component = F.when(
        (F.col("source") == "parcel") | _is_site("place"), F.col("place")
    )
    records = lookup_join(
        parcels.unionByName(non_parcel_records, allowMissingColumns=True),
        components.withColumnRenamed("node", "place"),
        "place",
    ).withColumn("component", F.coalesce("component", singleton_component))

    previous_records = store.open(PROPERTY_RECORDS)
    generation = previous_records.agg(
        F.expr("coalesce(max(generation) + 1, 0)")
    ).scalar()
    # New IDs include the run's generation, so a retired ID is never reused.
    natural_key = F.expr("coalesce('parcel:' || parcel_id, component)")
    new_id = F.md5(F.concat_ws(":", generation, natural_key))
    properties = materialize(
        _summarize_components(records)
        .join(_inherit_property_ids(records, previous_records), "component", "left")
        .withColumn("property_id", F.coalesce("property_id", new_id))
    )
    resolved = lookup_join(
        records, properties.select("component", "property_id"), "component"
    ).select(
        "source", "record_id", "place", "property_id", generation.alias("generation")
    )
    # Later runs inherit IDs from property_records, so write it before publishing them in properties.
    store.commit(
        TableWrite(PROPERTY_RECORDS, resolved),
        TableWrite(PROPERTIES, properties.drop("component")),
    )
    return store.read(PROPERTIES)


def _read_records_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sources and add a nullable ``site``. Only parcels can have multiple sites."""
    timestamp_columns = ("first_seen_at", "last_seen_at")
    parcel_address = (
        f"if(trim(streetname) <> '', concat_ws(' ', {', '.join(STREET_FIELDS)}), '')"
    )
    source_dfs = (
        read_table(spark, data_dir, tables.PARCELS)
        .selectExpr("string(parcel_id) AS record_id", f"{parcel_address} AS address")
        .distinct(),
        repartition_for_parallelism(
            read_table(spark, data_dir, tables.API_ADDRESSES), "id"
        ).selectExpr("id AS record_id", "address", *timestamp_columns),
        repartition_for_parallelism(
            read_table(spark, data_dir, tables.PAGE_ADDRESSES), "address_id"
        ).selectExpr("address_id AS record_id", "address", *timestamp_columns),
        get_latest_water_accounts(responses.read_searches(spark, data_dir)).selectExpr(
            "account_number AS record_id", "street_address AS address"
        ),
    )
    tagged_dfs = [
        df.withColumn("source", F.lit(name)) for name, df in zip(SOURCES, source_dfs)
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        .withColumn("site", evaluate_once(site_address("address")))
        .drop("address")
    )


def _with_place(df: DataFrame) -> DataFrame:
    place = F.expr("coalesce(site, source || ':' || record_id)")
    return df.withColumn("place", place).drop("site")


def _is_site(place: str) -> Column:
    return starts_with_digit(place)


def _match_unlisted_places(
    records: DataFrame,
    parcels: DataFrame,
    parcel_sites: DataFrame,
    reviews: DataFrame,
    max_edits: int,
) -> DataFrame:
    """Match each ``place`` missing from the county data to at most one county ``target``."""
    county_sites = materialize(
        parcel_sites.selectExpr("site AS place").dropna().distinct()
    )
    unlisted = materialize(anti_join(records, county_sites, ["place"]))
    review_support = materialize(_compute_review_support(unlisted, parcels, reviews))
    fuzzy_matches = _find_closest_sites(unlisted, county_sites, max_edits).withColumn(
        "support", F.lit(0)
    )
    candidates = review_support.filter("support > 0").unionByName(
        anti_join(
            fuzzy_matches, review_support.filter("support < 0"), ["place", "target"]
        )
    )
    return collapse_by_key(
        candidates, ["place"], ["support", "target"], last=["target"]
    )


def _compute_review_support(
    records: DataFrame, parcels: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute ``support`` (confirmations minus rejections) for each reviewed ``(place, target)``.

    Manual reviews contain errors, so pairs with different house numbers are ignored.
    """
    members = records.filter("source = 'member'").selectExpr(
        "record_id AS member_id", "place"
    )
    targets = parcels.selectExpr("bigint(record_id) AS parcel_id", "place AS target")
    decided_reviews = lookup_join(
        reviews.filter("is_match IS NOT NULL"), members, "member_id", "inner"
    )
    both_have_house_number = _is_site("place") & _is_site("target")
    return (
        lookup_join(decided_reviews, targets, "parcel_id", "inner")
        .filter(~both_have_house_number | (first_word("place") == first_word("target")))
        .groupBy("place", "target")
        .agg(F.expr("sum(if(is_match, 1, -1)) AS support"))
    )


def _find_closest_sites(
    records: DataFrame, county_sites: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match each ``place`` to its closest county site (``target``), dropping ties.

    Matches are ranked by street name edit distance. Direction and street type may be missing on
    either side but must not conflict: N and S are one edit apart but on opposite sides of town. A
    street name that exists in the county data is never treated as a typo of another.
    """

    def parse_sites(sites: DataFrame, side: str) -> DataFrame:
        parsed = sites.select(
            "place", evaluate_once(parse_site_address("place")).alias("parts")
        )
        return parsed.selectExpr(
            f"parts.core AS {side}", f"struct(place, parts.*) AS of_{side}"
        )

    def select_distinct_cores(sites: DataFrame) -> DataFrame:
        return sites.select(F.col(sites.columns[0]).alias("text")).distinct()

    probes = parse_sites(
        records.filter(_is_site("place")).select("place").distinct(), "probe"
    )
    targets = materialize(parse_sites(county_sites, "target"))
    known_streets = targets.select(
        _strip_house_number("target").alias("street"), F.lit(True).alias("is_real")
    )
    matches = find_fuzzy_matches(
        select_distinct_cores(probes), select_distinct_cores(targets), max_edits
    ).filter(_is_likely_typo())
    # Join fan-out is bounded: a core address has at most one site per direction and street type.
    return (
        lookup_join(
            matches.withColumn("street", _strip_house_number("probe")),
            known_streets.distinct(),
            "street",
        )
        .filter("distance = 0 OR is_real IS NULL")
        .join(probes, "probe")
        .join(targets, "target")
        .filter("coalesce(of_probe.direction = of_target.direction, true)")
        .filter("coalesce(of_probe.type = of_target.type, true)")
        .selectExpr("of_probe.place AS probe", "of_target.place AS target", "distance")
        .groupBy(F.col("probe").alias("place"))
        .agg(
            F.expr("min_by(target, (distance, target)) AS first_of_closest"),
            F.expr("max_by(target, (-distance, target)) AS last_of_closest"),
        )
        .filter("first_of_closest = last_of_closest")
        .selectExpr("place", "first_of_closest AS target")
    )


def _strip_house_number(column: str) -> Column:
    return F.regexp_replace(column, f"^{ANY_NUMBER} ", "")


def _is_likely_typo() -> Column:
    """Return whether ``probe`` is a likely typo of ``target``, given their edit ``distance``.

    Digits must match exactly, since 5th Street is not a typo of 15th. Even short names are allowed
    one edit or a transposition.
    """

    def is_equal_by(key_func: Callable[[str], Column]) -> Column:
        return key_func("probe") == key_func("target")

    max_distance = F.greatest(
        F.floor(F.length(_strip_house_number("target")) / LETTERS_PER_EDIT), F.lit(1)
    )
    has_same_digits = is_equal_by(lambda column: F.regexp_replace(column, "[^0-9]", ""))
    is_anagram = is_equal_by(lambda column: F.sort_array(F.split(column, "")))
    return has_same_digits & ((F.col("distance") <= max_distance) | is_anagram)


def _inherit_property_ids(records: DataFrame, previous_records: DataFrame) -> DataFrame:
    """Return the ``property_id`` that each ``component`` inherits from ``previous_records``.

    IDs are matched on parcel and site keys rather than members, since members can move. Each ID is
    assigned to the component that shares the most keys with it. A component assigned multiple IDs
    keeps the one with the largest overlap.
    """
    join_key_expr = (
        "explode(array(place, if(source = 'parcel', 'parcel:' || record_id, NULL)))"
    )
    previous_keys = (
        previous_records.selectExpr(f"{join_key_expr} AS landmark", "property_id")
        .dropna()
        .distinct()
    )
    current_keys = (
        records.selectExpr(f"{join_key_expr} AS landmark", "component")
        .dropna()
        .distinct()
    )
    overlaps = (
        current_keys.join(previous_keys, "landmark")
        .groupBy("component", "property_id")
        .count()
    )
    best_matches = collapse_by_key(
        overlaps, ["property_id"], ["count", "component"], last=["component", "count"]
    )
    return collapse_by_key(
        best_matches, ["component"], ["count", "property_id"], last=["property_id"]
    )


def _summarize_components(records: DataFrame) -> DataFrame:
    """Aggregate records to one row per component, preferring the county's address."""
    is_parcel = F.col("source") == "parcel"
    address_sort_key = F.when(_is_site("place"), F.struct(~is_parcel, "place"))
    return (
        records.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min(address_sort_key)["place"].alias("address"),
            F.min(F.when(is_parcel, F.col("record_id")).cast("bigint")).alias(
                "parcel_id"
            ),
            *[
                F.expr(f"count_if(source = '{name}') AS {name}_count")
                for name in SOURCES
            ],
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
