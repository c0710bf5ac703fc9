"""Near-duplicate document detection using SimHash fingerprints bucketed by Golay-code keys.

Each fingerprint is split into three segments. By the pigeonhole principle, two differing bits leave
at least one segment identical, and each of the two fingerprints can flip one of those bits. A key
therefore combines one unchanged segment with the Golay codeword indices of the other two after at
most one bit flip. This gives up to 33 keys of 45 bits, and fingerprints within Hamming distance two
are guaranteed to share one.

Keys are generated only for distinct fingerprints, so exact duplicates count as one row.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.llm.batches import map_blocks
from ditchbook.llm.columns import document_key, unique_column_name
from ditchbook.llm.golay import INDEX_BITS, CODEWORD_BITS, nearby_codeword_indices
from ditchbook.operators.graph import connected_components
from ditchbook.operators.joins import lookup_join
from ditchbook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more fingerprints than this are re-bucketed with finer-grained keys.
HOT_BUCKET_THRESHOLD = 32

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
# (start bit, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if over half its XXH64 shingle hashes set it.

    Text is split on ASCII whitespace with A-Z lowercased, and repeated shingles count each time.
    A text with too few words forms a single shingle. Null or blank text has fingerprint zero.
    """

    def fingerprint_block(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_blocks(text, fingerprint_block, "BIGINT")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all
    null and blank texts share a group. Duplicate rows are preserved. ``component_id`` is null only
    if every id in the group is null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    groups = _with_canonical_keys(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group to a single row with the minimum id, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    groups = _with_canonical_keys(docs, shingle_words, max_distance)
    duplicate_keys = (
        groups.filter("key <> keeper").select(F.col("key").alias(key_col)).distinct()
    )
    # Matching the key types exactly lets the join reuse the shuffle from dropDuplicates.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(duplicate_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find pairs ``a < b`` of distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    A large cluster of near duplicates creates a few hot Golay buckets. Their members are
    re-bucketed by their undecoded one-bit neighbours, which gives the same recall guarantee with at
    most 65 fingerprints per key. This bounds the comparisons per fingerprint without missing pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find fingerprints up to {MAX_DISTANCE} bits apart."
        )
    bucket_keys = F.array_distinct(
        F.arrow_udf(_golay_keys, "ARRAY<BIGINT>")("fingerprint")
    )
    collisions = materialize(
        fingerprints.select("fingerprint", F.explode(bucket_keys).alias("bucket"))
        .withColumn("members", F.count("*").over(Window.partitionBy("bucket")))
        .filter("members > 1")
    )
    is_hot_bucket = F.col("members") > HOT_BUCKET_THRESHOLD
    neighbours = F.expr("transform(sequence(0, 63), bit -> fingerprint ^ (1L << bit))")
    hot_fingerprints = collisions.filter(is_hot_bucket).select("fingerprint").distinct()
    rebucketed = hot_fingerprints.withColumn(
        "bucket", F.explode(F.array_append(neighbours, F.col("fingerprint")))
    )
    bucketed = collisions.filter(~is_hot_bucket).drop("members").unionByName(rebucketed)
    left, right = (bucketed.withColumnRenamed("fingerprint", side) for side in "ab")
    verified_pairs = left.join(right, "bucket").filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    )
    return verified_pairs.select("a", "b").distinct()


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and its group's canonical key, ``keeper``."""
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            evaluate_once(fingerprint("text", shingle_words)).alias("fingerprint"),
        )
    )
    min_key = F.expr("min(struct(key.doc_id IS NULL, key)).key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    )
    members = materialize(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct_fingerprints, "fingerprint"
        )
    )
    canonical_keys = lookup_join(
        members, members.groupBy("component").agg(min_key.alias("keeper")), "component"
    )
    canonical_keys = distinct_fingerprints.join(
        canonical_keys.select("fingerprint", "keeper"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("keeper", "key").alias("keeper"))
    return lookup_join(doc_fingerprints, canonical_keys, "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def _golay_keys(fingerprints: pa.Array) -> pa.Array:
    values = fingerprints.to_numpy()
    segments = [values >> start & (1 << width) - 1 for start, width in _SEGMENTS]
    indices = [nearby_codeword_indices(segment) for segment in segments]
    keys = []
    for i, exact_segment in enumerate(segments):
        left_indices, right_indices = indices[:i] + indices[i + 1 :]
        prefix = (i << CODEWORD_BITS | exact_segment[:, None]) << 2 * INDEX_BITS
        keys.append(prefix | left_indices << INDEX_BITS | right_indices[:, :1])
        keys.append(prefix | left_indices[:, :1] << INDEX_BITS | right_indices[:, 1:])
    keys = np.hstack(keys)
    return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
        pa.list_(pa.int64())
    )
