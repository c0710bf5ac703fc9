"""Build county parcel addresses and match member addresses to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.streets import STREET_FIELDS, join_fields, parse_street_address
from ditchbook.functions.text import (
    after_first_word,
    first_word,
    normalize_address,
    starts_with_digit,
)
from ditchbook.operators.edit_distance import find_fuzzy_matches
from ditchbook.operators.joins import lookup_join, anti_join
from ditchbook.operators.ordered import LastNonNull, OrderedGroups
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.operators.texts import (
    normalize_parcel_addresses,
    with_street_address,
    with_normalized_address,
)
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import read_table


def parcel_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a street address for every parcel row that has all four street fields."""
    parcels = read_table(spark, data_dir, tables.PARCELS)
    return with_street_address(parcels).select("parcel_id", "address")


def parcel_address_sample(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return up to ``size`` arbitrary parcel addresses as a preview."""
    return parcel_addresses(spark, data_dir).select("address").limit(size)


def parse_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each member's address into the street fields of the parcel schema."""
    members = repartition_for_parallelism(
        read_table(spark, data_dir, tables.API_ADDRESSES), "id"
    )
    parsed = members.select(
        "id", evaluate_once(parse_street_address("address")).alias("street")
    )
    return parsed.select("id", "street.*")


def match_addresses_to_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on normalized address and return each member's parcel count and lowest parcel ID."""
    parcels = (
        _read_normalized_parcels(spark, data_dir)
        .groupBy("text")
        .agg(
            F.count_distinct("parcel_id").alias("parcel_count"),
            F.min("parcel_id").alias("parcel_id"),
        )
    )
    return lookup_join(
        _read_normalized_members(spark, data_dir), parcels, "text"
    ).selectExpr(
        "id", "address", "coalesce(parcel_count, 0) AS parcel_count", "parcel_id"
    )


def street_irrigation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of parcels on each street that match a member's address."""
    parcels = (
        _read_normalized_parcels(spark, data_dir)
        .withColumn(
            "street", evaluate_once(normalize_address(join_fields(*STREET_FIELDS[1:])))
        )
        .filter("street <> ''")
    )
    irrigated_addresses = (
        _read_normalized_members(spark, data_dir)
        .selectExpr("text", "true AS irrigated")
        .distinct()
    )
    return (
        lookup_join(parcels, irrigated_addresses, "text")
        .groupBy("street", "parcel_id")
        .agg(F.max("irrigated").alias("irrigated"))
        .groupBy("street")
        .agg(
            F.count("*").alias("parcel_count"),
            F.count("irrigated").alias("irrigated_count"),
        )
        .withColumn("irrigated_share", F.expr("irrigated_count / parcel_count"))
    )


def nearest_parcel_on_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each member to the parcel with the closest house number on the same street.

    Members and parcels are sorted by house number within each street, and each member is compared
    with the preceding and following parcel. Ties go to the lower number, then the lower parcel ID.
    """
    parcels = (
        _parse_numbered_addresses(_read_normalized_parcels(spark, data_dir))
        .groupBy("street", "number")
        .agg(F.min("parcel_id").alias("parcel_id"))
    )
    members = _parse_numbered_addresses(
        _read_normalized_members(spark, data_dir)
    ).select("street", "number", "id")
    # Parcel rows have a null ``id``, so they sort before members with the same house number.
    combined = materialize(parcels.unionByName(members, allowMissingColumns=True))
    parcel = F.expr("if(parcel_id IS NULL, NULL, struct(number, parcel_id))")
    with_neighbors = OrderedGroups.of(combined, "street", ["number", "id"]).annotate(
        combined, below=LastNonNull(parcel), above=LastNonNull(parcel, backwards=True)
    )
    nearest_sql = "if(above.number - number < number - below.number, above, coalesce(below, above))"
    return (
        with_neighbors.withColumn("nearest", F.expr(nearest_sql))
        .filter("id IS NOT NULL AND nearest IS NOT NULL")
        .selectExpr(
            "id",
            "street",
            "number AS house_number",
            "nearest.parcel_id",
            "nearest.number AS parcel_number",
            "abs(nearest.number - number) AS gap",
        )
    )


def fuzzy_parcel_match(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Suggest a parcel within ``max_edits`` edits for each address that has no exact match.

    House numbers must match. Selects the lowest edit distance, breaking ties by lowest parcel ID
    and then by address text.
    """
    parcels = materialize(
        _read_normalized_parcels(spark, data_dir)
        .groupBy("text")
        .agg(F.min("parcel_id").alias("parcel_id"))
    )
    members = _read_normalized_members(spark, data_dir).filter(
        starts_with_digit("text")
    )
    unmatched = materialize(
        anti_join(members.select("id", "address", "text"), parcels, ["text"])
    )
    matches = find_fuzzy_matches(
        unmatched.select("text").distinct(), parcels.select("text"), max_edits
    )
    best_matches = (
        lookup_join(matches, parcels.withColumnRenamed("text", "target"), "target")
        .groupBy(F.col("probe").alias("text"))
        .agg(F.min(F.struct("distance", "parcel_id", "target")).alias("best"))
    )
    return lookup_join(unmatched, best_matches, "text", "inner").selectExpr(
        "id",
        "address",
        "best.parcel_id",
        "best.target AS parcel_address",
        "best.distance",
    )


def _read_normalized_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_normalized_address(read_table(spark, data_dir, tables.API_ADDRESSES))


def _read_normalized_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_parcel_addresses(read_table(spark, data_dir, tables.PARCELS))


def _parse_numbered_addresses(df: DataFrame) -> DataFrame:
    """Split ``text`` into ``number`` and ``street``, dropping rows with no numeric house number."""
    return df.filter(F.col("text").rlike("^[0-9]{1,9} ")).withColumns(
        {
            "street": after_first_word("text"),
            "number": first_word("text").try_cast("bigint"),
        }
    )
