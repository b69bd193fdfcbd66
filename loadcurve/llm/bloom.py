"""Bloom filters over 64-bit hashes, built with Spark and broadcast with a bounded size.

Each hash sets four bits in one 64-bit word, one per 16-bit quarter. The high bits of the hash
select the word, so a filter can be built in segments and halved by ORing adjacent words. An
undersized filter has a higher false positive rate, but never produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright, shiftrightunsigned

from loadcurve.llm.arrays import run_start_mask
from loadcurve.llm.batches import Columns, map_batches
from loadcurve.llm.parcels import serialize_records, deserialize_records
from loadcurve.llm.tables import settle
from loadcurve.storage.scratch import Workspace

# Enough for about 30 million hashes at a 3% false positive rate.
MAX_FILTER_BYTES = 32 * 2**20

_QUARTERS = range(4)
# A segment, which is merged by a single task, has at most 2 ** _SEGMENT_BITS words.
_SEGMENT_BITS = 20


def _bit_positions(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> 4 * quarter & 15) + 16 * quarter for quarter in _QUARTERS]


def _index_bits(num_entries: int, max_bytes: int) -> int:
    """Return the index width that gives two to four words per entry, capped by ``max_bytes``."""
    return max(1, min(num_entries.bit_length() + 1, (max_bytes // 8).bit_length() - 1))


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter for membership tests on executors."""

    words: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        hashes, words = hashes.view(np.uint64), self.words.value
        words = words[(hashes >> (65 - len(words).bit_length())).view(np.int64)]
        matches = words > 0
        bit_masks = [
            np.uint64(1) << position for position in _bit_positions(hashes[matches])
        ]
        matches[matches] = reduce(np.bitwise_or, bit_masks) & ~words[matches] == 0
        return matches


def _collect_filter(
    df: DataFrame, index: Column, word: Column, index_bits: int
) -> BloomFilter:
    nonzero_words = (
        df.groupBy(index.alias("index")).agg(bit_or(word).alias("word")).toArrow()
    )
    words = np.zeros(2**index_bits, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    return BloomFilter(df.sparkSession.sparkContext.broadcast(words.view(np.uint64)))


def build_bloom_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of all values in the ``hash`` column."""
    index_bits = _index_bits(hashes.count(), max_bytes)
    bit_masks = (
        expr(f"shiftleft(1L, int(hash >> {4 * q} & 15) + {16 * q})") for q in _QUARTERS
    )
    index = shiftrightunsigned("hash", 64 - index_bits)
    return _collect_filter(
        hashes, index, reduce(lambda a, b: a.bitwiseOR(b), bit_masks), index_bits
    )


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of the values that occur more than once in the ``hash`` column.

    Each batch builds two partial filters, for bits set at least once and bits set more than once,
    and shuffles only their populated words. These filters are sized for all rows and exist only as
    segments on the executors. The second is sparse and is folded down to its final size.
    """
    full_index_bits = max(1, hashes.count().bit_length() - 1)
    # Split even a small filter into 16 segments for merging.
    segment_bits = min(_SEGMENT_BITS, max(0, full_index_bits - 4))

    def build_partial_filters(batch: pa.RecordBatch) -> Columns:
        values = batch["hash"].to_numpy().view(np.uint64)
        bits = [
            values >> (64 - full_index_bits) << 6 | position
            for position in _bit_positions(values)
        ]
        bits, counts = np.unique(np.concatenate(bits), return_counts=True)
        word_starts = np.flatnonzero(run_start_mask(bits >> 6))
        bit_masks = np.uint64(1) << (bits & 63)
        batch_seen, batch_repeated = (
            np.bitwise_or.reduceat(x, word_starts)
            for x in (bit_masks, bit_masks * (counts > 1))
        )
        index = bits[word_starts] >> 6
        segment_starts = np.flatnonzero(run_start_mask(index >> segment_bits))
        payloads = serialize_records(
            [index % 2**segment_bits, batch_seen, batch_repeated], segment_starts
        )
        return {"segment": index[segment_starts] >> segment_bits, "parcel": payloads}

    def merge_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros((2, 2**segment_bits), np.uint64)
        for batch in batches:
            for payload in batch["parcel"]:
                (index, batch_seen, batch_repeated), _ = deserialize_records(
                    [payload.as_py()]
                )
                repeated[index] |= batch_repeated | seen[index] & batch_seen
                seen[index] |= batch_seen
        # Drop words with an empty quarter, since their bits can only come from collisions.
        index = np.flatnonzero(repeated.view(np.uint16).reshape(-1, 4).all(axis=1))
        segment_offset = key[0].as_py() << segment_bits
        yield pa.record_batch(
            {"index": segment_offset + index, "word": repeated[index].view(np.int64)}
        )

    segments = map_batches(
        hashes.select("hash"), build_partial_filters, "segment bigint, parcel binary"
    )
    with Workspace(hashes.sparkSession, "bloom") as workspace:
        words = segments.groupBy("segment").applyInArrow(
            merge_segment, "index bigint, word bigint"
        )
        words = settle(words, workspace)
        folded_index_bits = min(full_index_bits, _index_bits(words.count(), max_bytes))
        return _collect_filter(
            words,
            shiftright("index", full_index_bits - folded_index_bits),
            col("word"),
            folded_index_bits,
        )
