"""Pack tokenized documents into sequences using Karmarkar-Karp multiway differencing.

Documents are split only when they exceed the sequence capacity. The pieces are hash-partitioned
into groups of a few thousand, which also shuffles the corpus, and each group is bin-packed into
windows of nearly equal length. The window count starts near the lower bound for the group and
increases until no window overflows.
"""

import bisect
import heapq
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.llm.batches import lengths_to_offsets, iter_sorted_groups
from ditchbook.llm.tokenizing import tokenize

CAPACITY = 4_096
PIECES_PER_GROUP = 2_000

_ID_BYTES = 4
# Rough estimate, used only to choose the number of groups.
_TEXT_BYTES_PER_TOKEN = 3
# Fraction of capacity left free on the first attempt, since a perfect fit is very unlikely.
_CAPACITY_HEADROOM = 0.003
_MAX_REBALANCE_PARTNERS = 100

# A window as (total token count, piece indices).
_Window = tuple[int, tuple[int, ...]]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = CAPACITY,
    by_word: bool = False,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per piece: ``length`` tokens from position ``start`` of document ``doc_id``
    (``doc_tokens`` tokens in total), placed at ``offset`` in ``sequence_id``. ``ids`` holds the
    token IDs as little-endian unsigned 32-bit integers. Pieces are contiguous within a sequence,
    but sequence IDs are not consecutive. See ``tokenize`` for ``by_word``.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null ID are packed
    normally. Ties are broken by hash, so the result is independent of partitioning. Other columns
    are ignored.
    """
    num_docs, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    expected_pieces = num_docs + (text_bytes or 0) / _TEXT_BYTES_PER_TOKEN / capacity
    num_groups = max(1, round(expected_pieces / pieces_per_group))

    tokenized = tokenize(docs.select("doc_id", "text"), tokenizer_file, by_word)
    ids_with_eos = F.concat("ids", F.lit(eos_id.to_bytes(_ID_BYTES, "little")))
    pieces = split_into_pieces(
        tokenized.select("doc_id", evaluate_once(ids_with_eos).alias("ids")), capacity
    )
    return assign_pieces_to_sequences(
        pieces, capacity, num_groups, 2 * pieces_per_group
    )


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each document's ``ids`` into pieces of ``capacity`` tokens plus any remainder."""
    doc_tokens = f"octet_length(ids) DIV {_ID_BYTES}"
    piece_starts = tokenized.selectExpr(
        "doc_id",
        "ids",
        f"explode(sequence(0L, {doc_tokens} - 1, {capacity}L)) AS start",
    )
    return piece_starts.selectExpr(
        "doc_id",
        "start",
        f"least({doc_tokens} - start, {capacity}) AS length",
        f"{doc_tokens} AS doc_tokens",
        f"substring(ids, int(start * {_ID_BYTES} + 1), {capacity * _ID_BYTES}) AS ids",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, num_groups: int, max_pieces: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. Each task buffers at most ``max_pieces`` at a time."""
    columns = pieces.columns

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for group in iter_sorted_groups(batches, "group", max_pieces):
            next_id = max(next_id, group["group"][0].as_py() << 32)
            lengths = group["length"].to_numpy()
            windows = pack_balanced_windows(lengths.tolist(), capacity)
            order = np.fromiter(itertools.chain.from_iterable(windows), np.int64)
            window_ids = np.repeat(
                np.arange(len(windows)), [len(window) for window in windows]
            )
            starts = lengths_to_offsets(lengths[order])
            offsets = (
                starts[:-1] - starts[lengths_to_offsets(map(len, windows))[window_ids]]
            )
            packed = group.select(columns).take(order)
            packed = packed.append_column("sequence_id", [next_id + window_ids])
            yield from packed.append_column("offset", [offsets]).to_batches()
            next_id += len(windows)

    piece_hash = F.xxhash64("doc_id", "start", "ids")
    return (
        pieces.withColumn("draw", piece_hash)
        .withColumn("group", F.pmod("draw", F.lit(num_groups)))
        .repartition("group")
        .sortWithinPartitions("group", "draw", "doc_id", "start", "doc_tokens")
        .mapInArrow(
            pack_partition,
            f"{pieces.schema.toDDL()}, sequence_id BIGINT, offset BIGINT",
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, padded ``ids`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(capacity)
        * _ID_BYTES
    )
    padded = F.rpad(
        concatenated, num_bytes.cast("int"), F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "length",
        padded.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_balanced_windows(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, ...]]:
    """Return the piece indices assigned to each window. No piece may exceed ``capacity``."""
    full_windows = [
        (index,) for index, length in enumerate(lengths) if length >= capacity
    ]
    remaining = [
        (length, (index,)) for index, length in enumerate(lengths) if length < capacity
    ]
    if not remaining:
        return full_windows
    overflow = sum(length for length, _ in remaining)
    num_windows = int(overflow / capacity * _CAPACITY_HEADROOM)
    while overflow:
        num_windows += math.ceil(overflow / capacity)
        windows = _rebalance_overflows(
            _partition_by_differencing(remaining, num_windows), lengths, capacity
        )
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
    return full_windows + [indices for _, indices in windows]


def _rebalance_overflows(
    windows: list[_Window], lengths: Sequence[int], capacity: int
) -> list[_Window]:
    """Rebalance each overflowing window against one within capacity, trying several pairings."""
    for attempt in range(_MAX_REBALANCE_PARTNERS):
        num_within_capacity = sum(load <= capacity for load, _ in windows)
        for rank, overflow_idx in enumerate(
            reversed(range(num_within_capacity, len(windows)))
        ):
            partner_idx = (rank + attempt) % num_within_capacity
            pieces = [
                (lengths[i], (i,))
                for i in windows[partner_idx][1] + windows[overflow_idx][1]
            ]
            smaller, larger = _partition_by_differencing(pieces, 2)
            if larger < windows[overflow_idx]:
                windows[partner_idx], windows[overflow_idx] = smaller, larger
        windows.sort()
    return windows


def _partition_by_differencing(
    pieces: list[_Window], num_windows: int
) -> list[_Window]:
    """Partition ``pieces`` into ``num_windows`` windows using the largest differencing method.

    Each piece starts as its own partition. The two partitions with the largest difference between
    maximum and minimum window load are merged until only one remains. Each partition stores its
    non-empty windows in ascending order of load.
    """
    heap = [(-piece[0], index, [piece]) for index, piece in enumerate(pieces)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge_partitions(*sorted([first, second], key=len), num_windows)
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], index, merged))
    return heap[0][2]


def _merge_partitions(
    smaller: list[_Window], larger: list[_Window], num_windows: int
) -> list[_Window]:
    """Merge ``smaller`` into ``larger`` in place, pairing windows in opposite order of load."""
    num_pairs = max(len(smaller) + len(larger) - num_windows, 0)
    paired = [
        (a[0] + b[0], a[1] + b[1])
        for a, b in zip(larger[:num_pairs], reversed(smaller[:num_pairs]))
    ]
    del larger[:num_pairs]
    for window in paired + smaller[num_pairs:]:
        bisect.insort(larger, window)
    return larger
