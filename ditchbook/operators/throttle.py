"""Per-key event throttling, where each accepted event starts a cooldown for its key."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.functions.clock import is_refresh_due, shift_timestamp
from ditchbook.operators.graph import find_reachable_nodes
from ditchbook.operators.joins import semi_join, anti_join
from ditchbook.operators.ordered import LastNonNull, OrderedGroups
from ditchbook.sources.scratch import materialize

# Keys with up to this many events are collected into one array and scanned sequentially.
MAX_SEQUENTIAL_EVENTS = 5_000


def throttle(
    events: DataFrame,
    key_column: str,
    time_column: str,
    interval: timedelta,
    max_sequential_events: int = MAX_SEQUENTIAL_EVENTS,
) -> DataFrame:
    """Return the ``seq`` of the earliest events per key that are more than ``interval`` apart.

    Each decision depends on the previous one, so this cannot be a window function. Small keys are
    scanned sequentially. For hot keys, each event is linked to the first event after its cooldown,
    and the chain is traversed by pointer doubling.
    """
    deduplicated_events = events.groupBy(
        F.col(key_column).alias("key"), F.col(time_column).alias("time")
    ).agg(F.min("seq").alias("seq"))
    event_counts = events.groupBy(F.col(key_column).alias("key")).count()
    hot_keys = materialize(event_counts.filter(F.col("count") > max_sequential_events))
    if hot_keys.isEmpty():
        return _throttle_sequentially(deduplicated_events, interval)
    return _throttle_sequentially(
        anti_join(deduplicated_events, hot_keys, ["key"]), interval
    ).unionByName(
        _throttle_by_reachability(
            materialize(semi_join(deduplicated_events, hot_keys, ["key"])), interval
        )
    )


def _throttle_sequentially(
    deduplicated_events: DataFrame, interval: timedelta
) -> DataFrame:
    def append_if_due(acc: Column, event: Column) -> Column:
        is_due = is_refresh_due(F.element_at(acc, -1)["time"], event["time"], interval)
        return F.when(is_due, F.concat(acc, F.array(event))).otherwise(acc)

    history = F.sort_array(F.collect_list(F.struct("time", "seq")))
    accepted_events = F.aggregate("history", F.slice("history", 1, 1), append_if_due)
    histories = deduplicated_events.groupBy("key").agg(history.alias("history"))
    return histories.select(F.explode(accepted_events["seq"]).alias("seq"))


def _throttle_by_reachability(
    deduplicated_events: DataFrame, interval: timedelta
) -> DataFrame:
    # A cooldown end sorts after an event with the same timestamp, so that event is still throttled.
    events = deduplicated_events.select(
        "key", "time", F.lit(False).alias("is_end"), "seq"
    )
    cooldown_ends = events.withColumns(
        {"time": shift_timestamp("time", interval), "is_end": F.lit(True)}
    )
    timeline = events.unionByName(cooldown_ends)
    next_event = LastNonNull(F.expr("if(is_end, NULL, seq)"), backwards=True)
    edges = (
        OrderedGroups.of(timeline, "key", ["time", "is_end"])
        .annotate(timeline, next=next_event)
        .filter("is_end AND next IS NOT NULL")
        .selectExpr("seq AS node", "next")
    )
    start_nodes = (
        deduplicated_events.groupBy("key")
        .agg(F.min_by("seq", "time").alias("node"))
        .select("node")
    )
    return find_reachable_nodes(start_nodes, edges).withColumnRenamed("node", "seq")
