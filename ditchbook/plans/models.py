"""Models trained on the registry and its archive."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import clock
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.streets import ANY_NUMBER, STREET_FIELDS, parse_street_address
from ditchbook.functions.text import normalize_address
from ditchbook.operators.joins import lookup_join, semi_join
from ditchbook.operators.logistic import fit_logistic_regression
from ditchbook.operators.ordered import RunningSum
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.plans.archive import get_fetch_order, compute_roster_changes
from ditchbook.sources import responses
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import read_table

TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)

# Maximum edit distance at which two street names count as a possible typo.
_MAX_TYPO_EDITS = 2


def learn_parcel_matcher(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train an address-to-parcel match classifier on manual reviews and score the remaining ones.

    Training uses labeled reviews queued before ``cutoff``. Features encode only which street fields
    agree, conflict or are missing. A parcel with several rows is scored on its best-matching row.
    """
    members = read_table(spark, data_dir, tables.API_ADDRESSES).selectExpr(
        "id AS member_id", "address"
    )
    reviews = read_table(spark, data_dir, tables.PARCEL_REVIEWS)
    reviewed_parcels = semi_join(
        read_table(spark, data_dir, tables.PARCELS),
        reviews.select("parcel_id").distinct(),
        ["parcel_id"],
    )

    pair_keys = ["member_id", "parcel_id"]
    addresses = lookup_join(
        reviews.select(*pair_keys).distinct(), members, "member_id"
    ).withColumn("street", evaluate_once(parse_street_address("address", ANY_NUMBER)))
    field_scores = _join_candidate_parcel_rows(addresses, reviewed_parcels).select(
        *pair_keys, *[_field_match_score(field).alias(field) for field in STREET_FIELDS]
    )
    total_score = F.expr(" + ".join(STREET_FIELDS)).alias("fit")
    best_matches = field_scores.groupBy(*pair_keys).agg(
        F.max(F.struct(total_score, *STREET_FIELDS)).alias("best")
    )
    features = {
        f"{field}_{outcome}": F.expr(f"best.{field} <=> {score}")
        for field in STREET_FIELDS
        for outcome, score in {"agrees": 2, "conflicts": -2}.items()
    } | {"streetname_is_close": F.expr("best.streetname <=> 1")}
    examples = materialize(
        lookup_join(reviews, best_matches, pair_keys).withColumns(features)
    )

    is_training = F.isnotnull("is_match") & (F.col("queued_at") < clock.instant(cutoff))
    probability = fit_logistic_regression(
        examples.filter(is_training), list(features), "is_match"
    )
    return (
        examples.filter(~is_training)
        .select("review_id", *pair_keys, probability.alias("match_probability"))
        .withColumn("predicted_match", F.col("match_probability") >= 0.5)
    )


def predict_schedule_change(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a schedule changed since its last fetch, to prioritize fetches.

    The model is trained on fetches before ``cutoff`` and scores the rest. Features use only what is
    known before a fetch: time since the previous fetch, the previous roster size, and the
    subdivision's historical change rate.
    """
    roster_changes = compute_roster_changes(responses.read_schedules(spark, data_dir))
    fetches = materialize(
        roster_changes.selectExpr(
            "seq",
            "request_key",
            "fetched_at",
            "joined_count + left_count + respelled_count > 0 AS changed",
            "member_count - joined_count + left_count AS members_before",
            "unix_seconds(fetched_at) - unix_seconds(previous_fetched_at) AS waited",
        )
    )
    with_history = (
        get_fetch_order(fetches)
        .annotate(
            fetches,
            changes=RunningSum(F.expr("int(changed)")),
            watched=RunningSum(F.col("waited")),
        )
        .selectExpr(
            "*",
            "changes - int(changed) AS changes_before",
            "waited / 86400 AS days_waited",
            "(watched - waited) / 86400 AS days_watched_before",
        )
    )
    # The change rate is smoothed with a prior of one change per two weeks.
    features = {
        "wait": _quantized_log("days_waited + 0.01"),
        "size": _quantized_log("members_before + 1"),
        "change_rate": _quantized_log(
            "(changes_before + 0.5) / (days_watched_before + 7)"
        ),
        "was_empty": F.expr("members_before = 0"),
        "was_emptied": F.expr("members_before = 0 AND changes_before > 0"),
    }
    examples = with_history.withColumns(features)

    is_training = F.col("fetched_at") < clock.instant(cutoff)
    probability = fit_logistic_regression(
        examples.filter(is_training), list(features), "changed"
    )
    return examples.filter(~is_training).select(
        "seq",
        "request_key",
        "fetched_at",
        "changed",
        probability.alias("change_probability"),
    )


def score_odd_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per address to catch invalid values that a length check misses.

    ``oddness`` is the mean negative log-likelihood, in nats, under a character bigram model with
    add-one smoothing, trained on all normalized addresses.
    """
    # Normalized text has no tabs or line feeds, so they are safe as start and end markers.
    padded_address = F.concat(F.lit("\t"), normalize_address("address"), F.lit("\n"))
    addresses = read_table(spark, data_dir, tables.API_ADDRESSES)
    members = repartition_for_parallelism(addresses.select("id", "address"), "id")
    # Pack each bigram into one integer, using 21 bits per code point.
    bigrams = (
        members.select(
            "id", evaluate_once(F.split(padded_address, "")).alias("symbols")
        )
        .selectExpr("id", "symbols", "explode(sequence(1, size(symbols) - 1)) AS at")
        .selectExpr(
            "id", "bigint(ascii(symbols[at - 1])) << 21 | ascii(symbols[at]) AS step"
        )
    )
    bigram_counts = (
        bigrams.groupBy("step").count().withColumn("origin", F.expr("step >> 21"))
    )
    # Count distinct second symbols: every character and the end marker, but not the start marker.
    vocab_size = bigram_counts.agg(
        F.expr("count(DISTINCT step - (origin << 21))")
    ).scalar()
    # Each window partition has at most one row per symbol in the vocabulary.
    context_count = F.sum("count").over(Window.partitionBy("origin"))
    model = materialize(
        bigram_counts.select(
            "step",
            F.log((context_count + vocab_size) / (F.col("count") + 1)).alias(
                "surprise"
            ),
        )
    )
    scores = (
        bigrams.join(model, "step", "left")
        .groupBy("id")
        .agg(F.avg("surprise").alias("oddness"))
    )
    return members.join(scores.hint("merge"), "id")


def _join_candidate_parcel_rows(addresses: DataFrame, parcels: DataFrame) -> DataFrame:
    """Join each parsed ``street`` to candidate rows of its ``parcel`` using blocking keys.

    Candidates are the most complete row in each of four blocks: same house number, same street
    name, both, and all rows. This bounds the join fan-out regardless of a parcel's row count.
    """

    def explode_blocking_keys(struct_col: str) -> Column:
        number = f"{struct_col}.streetnumb"
        name = f"{struct_col}.streetname"
        keys_sql = (
            f"array({number} || '|' || {name}, {number} || '|', '|' || {name}, '')"
        )
        return F.explode(F.expr(keys_sql))

    fields = [
        F.nullif(normalize_address(name), F.lit("")).alias(name)
        for name in STREET_FIELDS
    ]
    completeness_sql = " + ".join(
        f"int(parcel.{name} IS NOT NULL)" for name in STREET_FIELDS
    )
    candidates = (
        parcels.withColumn("parcel", evaluate_once(F.struct(*fields)))
        .withColumn("hook", explode_blocking_keys("parcel"))
        .groupBy("parcel_id", "hook")
        .agg(F.expr(f"max_by(parcel, ({completeness_sql}, parcel)) AS parcel"))
    )
    keyed_addresses = addresses.withColumn("hook", explode_blocking_keys("street"))
    return lookup_join(keyed_addresses, candidates, ["parcel_id", "hook"], "inner")


def _field_match_score(field: str) -> Column:
    """Score a member's field against the parcel's: 2 exact, 1 fuzzy, -2 mismatch, 0 missing."""
    member_col = f"street.{field}"
    parcel_col = f"parcel.{field}"
    distance = F.levenshtein(
        member_col, parcel_col, _MAX_TYPO_EDITS if field == "streetname" else 0
    )
    return (
        F.when(distance == 0, 2)
        .when(distance > 0, 1)
        .when(distance < 0, -2)
        .otherwise(0)
    )


def _quantized_log(value_sql: str) -> Column:
    """Round the natural log to the nearest 0.25 to limit distinct training examples."""
    return F.expr(f"rint(4 * ln({value_sql})) / 4")
