"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are
then placed longest first, each into the open sequence with the least free space that fits it.

Chunks of equal length are interchangeable, so the whole corpus can be planned from a histogram of
chunk lengths. The plan packs as tightly as placing chunks one by one, its size depends only on the
sequence length, and each chunk looks up its placement by rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from loadcurve.functions.frames import broadcast_if_small
from loadcurve.llm.arrays import sizes_to_offsets, concat_ranges
from loadcurve.llm.batches import (
    Columns,
    to_list_array,
    select_id_and_text,
    map_batches,
)
from loadcurve.llm.tables import with_row_index, settle, unique_column_name
from loadcurve.llm.tokens import Encoder, max_token_id
from loadcurve.storage.scratch import Workspace

# Token ids are stored as bytes: little-endian uint32, or uint16 if all ids fit.
ID_TYPE = np.dtype("<u4")
SHORT_ID_TYPE = np.dtype("<u2")

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, starts array<bigint>, "
    "offsets array<bigint>, input_ids array<int>"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. A null or empty text gives one chunk containing only ``end_id``.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, sizes = encoder.encode(batch["text"])
        ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype(id_type), sizes + 1
        chunk_counts = -(-sizes // capacity)
        doc_index = np.repeat(np.arange(batch.num_rows), chunk_counts)
        start = capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        length = np.minimum(sizes[doc_index] - start, capacity)
        offsets = sizes_to_offsets(length).tolist()
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": sizes[doc_index],
            "ids": [ids[lo:hi].tobytes() for lo, hi in zip(offsets, offsets[1:])],
        }

    return map_batches(select_id_and_text(docs), chunk_batch, _PIECES_SCHEMA)


class _OpenSequences:
    """Ranges of sequence ids bucketed by free space, with a segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 2 ** capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: list[list[range]] = [[] for _ in range(self._leaves)]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequences)``; None if nothing fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._by_room[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


class Placement(NamedTuple):
    """Assignment of consecutively ranked chunks to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield placements for ``counts[length]`` chunks of each length, ranked longest first.

    Each length splits off at most three ranges of sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the plan size is bounded regardless of the counts.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    open_sequences = _OpenSequences(capacity)
    n_opened = 0
    rank = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequences = best_fit
            else:
                n_new = -(-remaining // (capacity // length))
                free_space = capacity
                sequences = range(n_opened, n_opened + n_new)
                n_opened = n_opened + n_new
            # A sequence that has just received a chunk stays the best fit until no more fit.
            per_sequence = min(free_space // length, remaining)
            n_used = min(len(sequences), remaining // per_sequence)
            yield Placement(
                length,
                rank,
                n_used * per_sequence,
                sequences.start,
                per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space, sequences[n_used:])
            open_sequences.add(free_space - per_sequence * length, sequences[:n_used])
            rank = rank + n_used * per_sequence
            remaining = remaining - n_used * per_sequence


def place_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a zero-based ``sequence_id`` and an ``offset`` to each chunk.

    Requires ``doc_id``, ``start`` and ``length``. Chunks of equal length are placed in ``doc_id``
    and ``start`` order, and duplicate rows are placed separately. Other columns are preserved.
    """
    spark = chunks.sparkSession
    rank_col = unique_column_name(chunks, "rank")
    plan_col = unique_column_name(chunks, "run")
    with Workspace(spark, "pieces") as workspace:
        ranked = with_row_index(
            settle(chunks, workspace), [desc("length"), "doc_id", "start"], rank_col
        )
    plan = list(
        plan_best_fit(dict(ranked.groupBy("length").count().collect()), capacity)
    )
    placements = pa.array(
        plan, pa.struct([(name, pa.int64()) for name in Placement._fields])
    )
    placements = broadcast_if_small(
        spark.createDataFrame(pa.table({plan_col: placements})), len(plan)
    )

    index = f"({rank_col} - {plan_col}.first_rank)"
    join_condition = (
        f"length = {plan_col}.length AND {index} BETWEEN 0 AND {plan_col}.pieces - 1"
    )
    position_cols = {
        "sequence_id": expr(
            f"{plan_col}.first_sequence + {index} div {plan_col}.per_sequence"
        ),
        "offset": expr(
            f"{plan_col}.first_offset + {index} % {plan_col}.per_sequence * length"
        ),
    }
    return (
        ranked.join(placements, expr(join_condition))
        .withColumns(position_cols)
        .drop(rank_col, plan_col)
    )


def assemble_sequences(
    placed_chunks: DataFrame,
    capacity: int,
    pad_id: int = 0,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``n_tokens``, chunk metadata and ``ids``.

    The metadata arrays hold each chunk's document (``doc_ids``), offset in that document
    (``starts``) and offset in the sequence (``offsets``), for masking attention between chunks.
    ``ids`` are padded to ``capacity`` unless their count is a power of two, which batches as is.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "start", "ids")))
    # A sequence's chunks are scattered across partitions, so map-side aggregation would only copy.
    grouped = placed_chunks.repartition("sequence_id").groupBy("sequence_id")
    grouped = grouped.agg(F.sum("length").alias("n_tokens"), chunks.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = lit(np.array(pad_id, id_type).tobytes())
    padded = call_function(
        "rpad", ids, (padded_length * id_type.itemsize).cast("int"), pad_bytes
    )
    metadata_cols = (
        col("pieces")[name].alias(f"{name}s") for name in ("doc_id", "start", "offset")
    )
    return grouped.select(
        "sequence_id", "n_tokens", *metadata_cols, padded.alias("ids")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, pad_id: int = 0
) -> DataFrame:
    """Pack documents into training sequences, with token ids in the ``input_ids`` array.

    Every row is packed in full, including duplicates; a null or empty text becomes just ``end_id``.
    Texts are tokenised once, and planning uses only the chunk lengths.
    """
    fits_uint16 = (
        max(max_token_id(tokenizer_path), end_id, pad_id) <= np.iinfo(SHORT_ID_TYPE).max
    )
    id_type = SHORT_ID_TYPE if fits_uint16 else ID_TYPE
    chunks = chunk_documents(docs, tokenizer_path, capacity, end_id, id_type)
    chunks = settle(chunks.withColumn("piece", monotonically_increasing_id()))
    layout = place_pieces(chunks.drop("ids"), capacity).select(
        "piece", "sequence_id", "offset"
    )
    placed_chunks = chunks.join(broadcast_if_small(layout, chunks.count()), "piece")

    def deserialize_ids(batch: pa.RecordBatch) -> Columns:
        buffers = batch["ids"].to_pylist()
        sizes = [len(buffer) // id_type.itemsize for buffer in buffers]
        input_ids = to_list_array(
            np.frombuffer(b"".join(buffers), id_type).astype(np.int32), sizes
        )
        return dict(zip(batch.column_names, batch.columns), input_ids=input_ids)

    sequences = assemble_sequences(placed_chunks, capacity, pad_id, id_type)
    return map_batches(sequences, deserialize_ids, _SEQUENCES_SCHEMA)
