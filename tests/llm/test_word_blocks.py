"""Test varint serialization and block partitioning for corpus-wide counting."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from shelfgap.llm import word_blocks
from shelfgap.llm.arrays import Ragged
from shelfgap.llm.varints import pack, unpack

UINT64_VALUES = st.integers(0, 2**64 - 1) | st.builds(
    lambda bits, minus_one: 2**bits - minus_one, st.integers(0, 63), st.booleans()
)


@settings(deadline=None)
@given(st.lists(st.lists(UINT64_VALUES)), st.sampled_from([np.uint8, np.uint16]))
def test_pack_unpack_round_trip(rows, unit_dtype):
    values = np.array([value for row in rows for value in row], np.uint64)
    packed = pack(Ragged.of_sizes(values, [len(row) for row in rows]), unit_dtype)
    assert [row.tolist() for row in unpack(packed, unit_dtype)] == rows
    assert [row.tolist() for row in unpack(packed[1:], unit_dtype)] == rows[1:]


def test_small_values_encode_to_one_byte():
    assert pack(Ragged.of_sizes(np.array([0, 127, 128]), [2, 1])).to_pylist() == [
        b"\x00\x7f",
        b"\x80\x01",
    ]


def test_blocks_are_partitioned_evenly_and_shuffled_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(word_blocks, "GROUPS_PER_TASK", 3)
    docs = spark.range(0, 36, 1, 4).selectExpr(
        "id AS doc_id", "'same word, same' AS text"
    )
    blocks = word_blocks.build_word_blocks(docs, role=col("doc_id"))

    def count_words(block):
        keys, counts = np.unique(block.words.values, return_counts=True)
        return keys, counts[None, :]

    def get_max_count(block, totals):
        return pa.table({"most": [totals[0].max()]})

    result_df = word_blocks.map_blocks_with_counts(
        blocks,
        [word_blocks.aggregate_corpus_counts(blocks, count_words)],
        get_max_count,
        "most bigint",
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert Counter(result_df.select("most", spark_partition_id()).collect()) == {
        (72, partition_id): 3 for partition_id in range(12)
    }
