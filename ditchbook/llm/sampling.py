"""Deterministic, bounded-size sampling that is independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, unique_key: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``unique_key`` hashes, or all rows if fewer.

    A prefilter reduces the input to about twice the sample size, which bounds the total number of
    rows that the final top-k task receives from all partitions.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(unique_key), 1)
    hash_threshold = 2**63 * 2 * (sample_size + 20) / max(df.count(), 1)
    return df.filter(key_hash <= hash_threshold).orderBy(key_hash).limit(sample_size)
