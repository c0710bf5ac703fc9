"""Repartition input so that CPU-intensive work uses all available cores."""

from pyspark.sql import DataFrame


def repartition_for_parallelism(
    df: DataFrame, unique_column: str, judging_by: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores.

    Response bodies and pages compress so well that a few input splits can take minutes to parse.
    A scan with enough partitions, as any large scan has, is returned unchanged without a shuffle.
    A stream has no partition count, so pass a batch scan of the same files as ``judging_by``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (judging_by or df).rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, unique_column)
