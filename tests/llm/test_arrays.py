"""Tests for the vectorised helpers used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmatch.llm.arrays import sliding_min
from reelmatch.llm.chunks import (
    ARROW_BATCH_BYTES_KEY,
    chunk_slices,
    chunked_udf,
    use_small_arrow_batches,
)
from reelmatch.llm.columns import sanitize_text
from reelmatch.llm.words import Words, span_hashes
from tests.llm.support import split_words
from tests.support.compare import collect_rows


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x0b\r\x1c\x85\xa0é\0")))
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words(pa.array(["left out", *texts])[1:])
    assert words.flat.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_span_hash_is_position_independent():
    hashes = span_hashes(Words(pa.array(["a b c b a"])).hashes, np.array([0, 2]), 3)
    shifted_hashes = span_hashes(
        Words(pa.array(["x y", "z a b c"])).hashes, np.array([3]), 3
    )
    assert hashes[0] == shifted_hashes[0] != hashes[1]


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values), width).tolist() == expected


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_items_within_size_limit(sizes):
    chunks = [sizes[row_slice] for row_slice in chunk_slices(np.array(sizes, int), 20)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) <= 20 for chunk in chunks)


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    identity_udf = chunked_udf(lambda texts: pa.array(texts.to_pylist()), "string")
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_rows(invalid_df.select(identity_udf(sanitize_text()))) == [
        ("a\ufffdb",)
    ]


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure(ARROW_BATCH_BYTES_KEY, "12345")
    use_small_arrow_batches(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"
