"""Tests comparing the executor-side helpers with pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcurve.llm.arrays import KeyGroups
from loadcurve.llm.batches import rebatch_by_bytes
from loadcurve.llm.parcels import serialize_records, deserialize_records
from loadcurve.llm.tables import with_row_index
from loadcurve.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts
from tests.llm.corpus import plain_words, split_at_spaces

deterministic_settings = settings(deadline=None, database=None, derandomize=True)

KEYS = st.integers(0, 3) | st.integers(2**64 - 3, 2**64 - 1) | st.integers(0, 2**64 - 1)
TEXTS = st.lists(st.none() | st.text("aaaaaaaaaB1 \n.é\x00", max_size=120), max_size=6)


@deterministic_settings
@given(st.lists(st.tuples(KEYS, KEYS)))
def test_groups_are_sorted_by_key_and_track_first_row(rows):
    groups = KeyGroups.by(*np.array(rows, np.uint64).reshape(-1, 2).T)
    distinct_keys = sorted(set(rows))
    assert groups.first_row.tolist() == [rows.index(key) for key in distinct_keys]
    assert [distinct_keys[group] for group in groups.of_row] == rows


@deterministic_settings
@given(st.lists(st.lists(st.tuples(KEYS, KEYS), min_size=1).map(sorted), min_size=1))
def test_record_serialization_round_trips(runs):
    records = np.array([row for run in runs for row in run], np.uint64).T
    offsets = np.cumsum([0, *map(len, runs)])[:-1]
    decoded_records, decoded_offsets = deserialize_records(
        serialize_records(records, offsets)
    )
    assert np.array_equal(decoded_records, records)
    assert np.array_equal(decoded_offsets, offsets)


@deterministic_settings
@given(TEXTS)
def test_words_are_tokenized_and_hashed_by_content(texts):
    for pattern, lowercase, tokenize in (
        (NON_SPACE, False, split_at_spaces),
        (ALPHANUMERIC, True, plain_words),
    ):
        tokenized = TokenizedTexts.of(pa.array(texts, pa.string()), pattern, lowercase)
        expected = [word.encode() for text in texts for word in tokenize(text)]
        assert tokenized.spelled(slice(None)) == expected
        assert tokenized.counts().tolist() == [len(tokenize(text)) for text in texts]
        hashes = tokenized.hashes().tolist()
        assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_rebatches_by_byte_size():
    texts = ["a" * size for size in (10, 500, 10, 10, 90, 10)]
    batches = [
        pa.record_batch({"text": texts[:3]}),
        pa.record_batch({"text": texts[3:]}),
    ]
    sizes = [
        list(map(len, batch["text"].to_pylist()))
        for batch in rebatch_by_bytes(batches, 100)
    ]
    assert sizes == [[10, 500], [10, 10, 90], [10]]


def test_row_index_is_contiguous_across_partitions_with_skewed_keys(
    spark, many_partitions
):
    skewed_df = spark.range(500, numPartitions=5).selectExpr(
        "greatest(id, 400) AS value"
    )
    actual = sorted(
        with_row_index(skewed_df, ["value"], "place").select("place", "value").collect()
    )
    assert actual == [(index, max(index, 400)) for index in range(500)]
