"""Frequent pair mining: count the distinct owners whose baskets contain both items of a pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.operators.joins import lookup_join, semi_join
from ditchbook.sources.scratch import materialize

# Baskets with more items than this are matched against candidate pairs instead of self-joined.
LARGE_BASKET_THRESHOLD = 32
# Approximate maximum number of a basket's items on each side of one task's self-join.
ITEMS_PER_TASK = 1_000

_BASKET_KEY = ["owner", "basket"]


def find_frequent_pairs(
    items: DataFrame,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find item pairs ``a < b`` that co-occur in baskets of at least ``min_support`` owners.

    ``items`` must have distinct ``(owner, basket, item)`` rows. Small baskets are self-joined.
    Large baskets are matched against those pairs and their own from ``generate_candidate_pairs``,
    so the counts returned in ``owners`` are exact.
    """
    basket_sizes = items.groupBy(*_BASKET_KEY).count().filter("count > 1")
    items_with_size = materialize(
        lookup_join(items, basket_sizes, _BASKET_KEY, "inner")
    )
    is_large = F.col("count") > large_basket_threshold
    small_baskets = items_with_size.filter(~is_large).drop("count")
    large_baskets = items_with_size.filter(is_large)

    left, right = (small_baskets.withColumnRenamed("item", side) for side in "ab")
    pairs = left.join(right, _BASKET_KEY).filter("a < b")
    if not large_baskets.isEmpty():
        candidates = (
            pairs.select("a", "b")
            .union(generate_candidate_pairs(large_baskets, min_support))
            .distinct()
        )
        left, right = (
            large_baskets.drop("count").withColumnRenamed("item", side) for side in "ab"
        )
        pairs = pairs.unionByName(
            semi_join(left.join(candidates, "a"), right, [*_BASKET_KEY, "b"])
        )
    return _filter_by_min_support(pairs, ["a", "b"], min_support)


def generate_candidate_pairs(large_baskets: DataFrame, min_support: int) -> DataFrame:
    """Return a superset of the pairs ``a < b`` that co-occur for at least ``min_support`` owners.

    The input must have each basket's size in ``count``. A pair shared by two baskets only needs to
    be generated by the smaller one. So when ``min_support`` exceeds one, each basket pairs only the
    items that also occur in a larger basket, and the largest basket generates no candidates.
    """
    if min_support > 1:
        basket_rank = F.struct("count", *_BASKET_KEY)
        item_stats = large_baskets.groupBy("item").agg(
            F.max(basket_rank).alias("largest"),
            F.count_distinct("owner").alias("owners"),
        )
        large_baskets = lookup_join(large_baskets, item_stats, "item")
        large_baskets = large_baskets.filter(
            (basket_rank < F.col("largest")) & (F.col("owners") >= min_support)
        )

    def salt_join_side(side: str, other_side: str) -> DataFrame:
        num_salts = F.ceil(F.col("count") / ITEMS_PER_TASK)
        return large_baskets.select(
            *_BASKET_KEY,
            F.col("item").alias(side),
            F.pmod(F.xxhash64("item"), num_salts).alias(f"part_{side}"),
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(f"part_{other_side}"),
        )

    pairs = salt_join_side("a", "b").join(
        salt_join_side("b", "a").hint("merge"), [*_BASKET_KEY, "part_a", "part_b"]
    )
    return pairs.filter("a < b").select("a", "b")


def _filter_by_min_support(
    df: DataFrame, group_cols: list[str], min_support: int
) -> DataFrame:
    owner_counts = df.groupBy(*group_cols).agg(
        F.count_distinct("owner").alias("owners")
    )
    return owner_counts.filter(F.col("owners") >= min_support)
