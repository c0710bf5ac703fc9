import itertools
import pickle
import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ditchbook.llm.batches import iter_blocks, iter_sorted_groups
from ditchbook.llm.byte_bpe import Vocabulary
from ditchbook.llm.sampling import sample_by_hash
from ditchbook.llm.sharing import _CloudpickleWrapper


def test_wrapped_object_unpickles_without_package_installed():
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    script = (
        "import pickle, sys; sys.modules['ditchbook'] = None;"
        "print(pickle.load(sys.stdin.buffer).size)"
    )
    payload = pickle.dumps(_CloudpickleWrapper(vocabulary))
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload).strip()
        == b"256"
    )


@settings(max_examples=100)
@given(st.lists(st.none() | st.binary(max_size=9)), st.integers(1, 12))
def test_blocks_keep_values_intact_and_stay_near_target_size(values, block_bytes):
    blocks = [
        block.to_pylist()
        for block in iter_blocks(pa.array(values, pa.binary()), block_bytes)
    ]
    assert list(itertools.chain(*blocks)) == [value or b"" for value in values]
    assert all(sum(map(len, block[:-1])) < block_bytes for block in blocks)


@settings(max_examples=100)
@given(st.lists(st.integers(0, 3)).map(sorted), st.integers(1, 5), st.integers(1, 5))
def test_groups_are_independent_of_batch_boundaries(keys, batch_rows, max_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    runs = [list(run) for _, run in itertools.groupby(keys)]
    assert [
        group["key"].to_pylist()
        for group in iter_sorted_groups(batches, "key", max_rows)
    ] == [
        run[start : start + max_rows]
        for run in runs
        for start in range(0, len(run), max_rows)
    ]


def test_prefiltering_does_not_change_hash_sample(spark):
    df = spark.range(20_000)
    expected = (
        df.selectExpr("id", "xxhash64(id) >>> 1 AS draw").orderBy("draw").limit(50)
    )
    assert sample_by_hash(df, "id", 50).collect() == expected.select("id").collect()
