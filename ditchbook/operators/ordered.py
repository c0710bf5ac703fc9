"""Window functions that tolerate skewed groups.

A window sends each group to one task, which fails when one member, subdivision or street holds a
large share of the rows. ``OrderedGroups`` detects skewed groups by sampling and range-partitions
them into slices. The window then runs per slice, and a small table with one row per slice carries
values across slice boundaries. All other groups use a standard window with one shuffle.

Sampling only affects how the work is partitioned. Results are always exact.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ditchbook.operators.joins import semi_join
from ditchbook.sources.scratch import materialize

# Groups up to this many rows are never sliced. The session config overrides the default.
MAX_UNSLICED_ROWS_KEY = "spark.ditchbook.wholeGroupRows"
DEFAULT_MAX_UNSLICED_ROWS = 25_000

# A group is sliced once it reaches roughly this many rows or the average shuffle partition size,
# whichever is smaller.
ROWS_PER_TASK = 2_000_000

# Slice boundaries are embedded in the query plan. Beyond this limit, slices grow larger instead.
_MAX_CUTS = 32_768
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 8

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True, eq=False)
class LastNonNull:
    """Forward fill from the nearest non-null value, or backward fill if ``backwards``."""

    value: Column
    backwards: bool = False

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the result computed over the row's own window partition."""
        return F.last(self.value, True).over(
            _window_frame(partition_by, order_by, 0, self.backwards)
        )

    def of_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice."""
        agg_func = F.min_by if self.backwards else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def carried(self, partial_column: str, key: str) -> Column:
        """Return the value carried into a slice from the other slices in its group."""
        return F.last(partial_column, True).over(
            _window_frame([key], ["_slice"], -1, self.backwards)
        )

    def combine(self, local_column: str, carry_column: str) -> Column:
        """Combine the slice-local and carried values into the result for the full group."""
        return F.coalesce(local_column, carry_column)


class Lag(LastNonNull):
    """The previous row's value, or the next row's if ``backwards``. Wrap nullables in a struct."""

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        offset_func = F.lead if self.backwards else F.lag
        return offset_func(self.value).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The cumulative sum of a non-null value, including the current row."""

    value: Column

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return F.sum(self.value).over(_window_frame(partition_by, order_by, 0))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, partial_column: str, key: str) -> Column:
        return F.sum(partial_column).over(_window_frame([key], ["_slice"], -1))

    def combine(self, local_column: str, carry_column: str) -> Column:
        return F.col(local_column) + F.coalesce(carry_column, F.lit(0))


RunningAggregate = LastNonNull | RunningSum


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """A skew-aware window over the non-null column ``key``. ``order`` must be unique per group."""

    key: str
    order: Sequence[str]
    is_cut: Column | None = None
    slice_number: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "OrderedGroups":
        """Choose slice boundaries by counting and sampling ``df``.

        ``df`` can be the base table from which the rows to annotate are later derived.
        """
        sort_keys_df = df.select(key, *order)
        boundaries = _sample_slice_boundaries(sort_keys_df)
        if not boundaries:
            return cls(key, order)
        is_sliced = F.col(key).isin(sorted({boundary[key] for boundary in boundaries}))
        return cls(
            key,
            order,
            is_sliced,
            F.when(is_sliced, _slice_number(sort_keys_df, boundaries)).otherwise(-1),
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no group is skewed, so aggregations and windows share a shuffle."""
        return df.repartition(self.key) if self.slice_number is None else df

    def annotate(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add a column to ``df`` for each named running aggregate."""
        return self._whole_or_sliced(
            df, lambda subset, annotate: annotate(subset, **aggs)
        )

    def runs(self, df: DataFrame, state_columns: Sequence[str]) -> DataFrame:
        """Return one row per run of consecutive rows with equal ``state_columns`` (gaps and islands).

        The output has the group key, the state columns, ``run`` (1-based), ``length``, and structs of
        the order columns for the run's ``first`` and ``last`` rows and the ``next`` row after it.
        """
        return self._whole_or_sliced(
            df, lambda subset, annotate: self._runs(subset, state_columns, annotate)
        )

    def _whole_or_sliced(
        self, df: DataFrame, transform: Callable[[DataFrame, Callable], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to unsliced and sliced groups, each with its own annotate method."""
        if self.slice_number is None:
            return transform(df, self._annotate_whole)
        unsliced = transform(df.filter(~self.is_cut), self._annotate_whole)
        return unsliced.unionByName(
            transform(df.filter(self.is_cut), self._annotate_sliced)
        )

    def _annotate_whole(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        return self._windowed(df, [self.key], aggs)

    def _annotate_sliced(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        slice_key = [self.key, "_slice"]
        sliced = materialize(df.withColumn("_slice", self.slice_number))
        # Safe to broadcast: there is one row per slice, and the sample size bounds the slice count.
        carry_values = F.broadcast(self._carried_into_slices(sliced, aggs))
        combined = {
            name: agg.combine(name, f"_carried.{name}") for name, agg in aggs.items()
        }
        return (
            self._windowed(sliced, slice_key, aggs)
            .join(carry_values, slice_key, "left")
            .withColumns(combined)
            .drop("_slice", "_carried")
        )

    def _runs(
        self, df: DataFrame, state_columns: Sequence[str], annotate: Callable
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        current_state = F.struct(*state_columns)
        annotated = annotate(
            df,
            _row=RunningSum(F.lit(1)),
            _before=Lag(current_state),
            _after=Lag(current_state, backwards=True),
            next=Lag(sort_key, backwards=True),
        )
        # Only the first and last rows of each run are needed from here on.
        run_boundaries = (
            annotated.withColumn("_starts", ~current_state.eqNullSafe(F.col("_before")))
            .withColumn("_ends", ~current_state.eqNullSafe(F.col("_after")))
            .filter("_starts OR _ends")
            .drop("_before", "_after")
        )
        run_start = F.when(
            F.col("_starts"), F.struct("_row", sort_key.alias("position"))
        )
        return (
            annotate(
                run_boundaries,
                run=RunningSum(F.expr("int(_starts)")),
                _start=LastNonNull(run_start),
            )
            .filter("_ends")
            .select(
                self.key,
                "run",
                *state_columns,
                F.expr("_row - _start._row + 1 AS length"),
                F.col("_start.position").alias("first"),
                sort_key.alias("last"),
                "next",
            )
        )

    def _windowed(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        return df.withColumns(
            {name: agg.within(partition_by, self.order) for name, agg in aggs.items()}
        )

    def _carried_into_slices(
        self, sliced: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        carry_columns = [
            agg.carried(name, self.key).alias(name) for name, agg in aggs.items()
        ]
        return (
            sliced.groupBy(self.key, "_slice")
            .agg(*[agg.of_slice(sort_key).alias(name) for name, agg in aggs.items()])
            .select(self.key, "_slice", F.struct(*carry_columns).alias("_carried"))
        )


def _window_frame(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    end_offset: int,
    backwards: bool = False,
) -> WindowSpec:
    """Build a window frame from the start of the partition to ``end_offset`` from the current row."""
    ordering = map(F.desc if backwards else F.asc, order_by)
    window = Window.partitionBy(*partition_by).orderBy(*ordering)
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _sample_slice_boundaries(sort_keys_df: DataFrame) -> list[dict]:
    """Return sorted, evenly spaced slice boundaries for groups estimated to be skewed."""
    conf = sort_keys_df.sparkSession.conf
    key = sort_keys_df.columns[0]
    max_unsliced_rows = int(
        conf.get(MAX_UNSLICED_ROWS_KEY, str(DEFAULT_MAX_UNSLICED_ROWS))
    )
    row_count = sort_keys_df.count()
    if row_count <= max_unsliced_rows:
        return []

    avg_partition_rows = row_count / int(conf.get("spark.sql.shuffle.partitions"))
    samples_per_partition = _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE
    target_partition_rows = max(
        min(avg_partition_rows, ROWS_PER_TASK), max_unsliced_rows, samples_per_partition
    )
    sample = sort_keys_df.sample(
        fraction=samples_per_partition / target_partition_rows, seed=0
    ).filter(F.isnotnull(key))

    max_samples = _MAX_CUTS * _SAMPLES_PER_SLICE
    if row_count / target_partition_rows * samples_per_partition > max_samples:
        sample = materialize(sample)
        skewed_keys = (
            sample.groupBy(key).count().filter(F.col("count") >= samples_per_partition)
        )
        sample = semi_join(sample, skewed_keys, [key])
        sample = sample.sample(
            fraction=max_samples / max(sample.count(), max_samples), seed=0
        )
    sample = (
        sample.orderBy(*sort_keys_df.columns)
        .limit(2 * max_samples)
        .select(F.to_json(F.struct("*"), _TIMESTAMP_OPTIONS))
        .collect()
    )
    boundaries = [json.loads(row_json) for (row_json,) in sample[::_SAMPLES_PER_SLICE]]
    boundaries_per_key = Counter(boundary[key] for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if boundaries_per_key[boundary[key]] >= _SLICES_PER_PARTITION
    ]


def _slice_number(sort_keys_df: DataFrame, boundaries: list[dict]) -> Column:
    """Count the slice boundaries at or before each row using binary search."""
    sort_key = F.struct(*sort_keys_df.columns)
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)),
        ArrayType(sort_keys_df.schema),
        _TIMESTAMP_OPTIONS,
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, index + step - 1) <= sort_key
        return F.when(can_advance, index + step).otherwise(index)

    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
