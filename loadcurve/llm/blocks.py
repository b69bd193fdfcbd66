"""Compute corpus-wide statistics for each word position without exploding to one row per word.

The corpus is written once as *blocks* of a few megabytes. Each block pre-aggregates its records by
hash key and sends the partial sums to the *shard* that owns the key range. The shard merges them
and replies in request order, so neither positions nor text are shuffled, and a block sends each
key only once regardless of its frequency.

With many shards, each message would contain few records. Messages are then routed through relays,
each of which aggregates a few hundred senders, as in a tree aggregation. This keeps group sizes
bounded as the corpus grows, even for hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from loadcurve.functions.frames import union_all
from loadcurve.llm.arrays import KeyGroups, run_start_mask, mix64
from loadcurve.llm.batches import select_id_and_text, rebatch_by_bytes
from loadcurve.llm.parcels import Records, serialize_records, deserialize_records
from loadcurve.llm.tables import MAX_BUCKETS, write_bucketed
from loadcurve.storage.scratch import Workspace

MESSAGE_SCHEMA = "receiver bigint, sender bigint, parcel binary"


@dataclass(frozen=True)
class PartitionSizing:
    """Partitioning settings. These do not affect results.

    Attributes:
        block_bytes: Target bytes of text per block and per shard. A task needs roughly 30 times
            this much memory.
        max_fan: Maximum fan-out (number of receivers) of a block or relay.
    """

    block_bytes: int = 5 * 2**20
    max_fan: int = 512


def _to_message_table(
    sender: int, receivers: np.ndarray, payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "receiver": pa.array(receivers, pa.int64()),
            "sender": np.full(len(payloads), sender, np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _payloads_by_sender(messages: pa.Table) -> list[bytes]:
    return messages.sort_by("sender")["parcel"].to_pylist()


class Inbox:
    """One receiver's records, grouped by their first ``key_columns`` columns and summed."""

    def __init__(self, messages: pa.Table, key_columns: int = 1) -> None:
        self.receiver = messages["receiver"][0].as_py()
        self._senders = np.sort(messages["sender"].to_numpy())
        records, self._starts = deserialize_records(_payloads_by_sender(messages))
        self._groups = KeyGroups.by(*records[:key_columns])
        self.totals = [
            *(key[self._groups.first_row] for key in records[:key_columns]),
            *(self._groups.sums(values) for values in records[key_columns:]),
        ]

    def reply(self, to_all: Records, to_one: np.ndarray | int = 0) -> pa.Table:
        """Build replies from values aligned with `totals`, in each sender's request order.

        ``to_all`` goes to every block that sent the key. ``to_one`` is appended as the last column
        and goes to only one of those blocks; the others receive 0.
        """
        if any(len(values) != len(self.totals[0]) for values in to_all):
            raise ValueError(
                "answers are matched by position, so each key needs exactly one"
            )
        to_one_column = np.zeros(len(self._groups.of_row), np.uint64)
        to_one_column[self._groups.first_row] = to_one
        records = [*(values[self._groups.of_row] for values in to_all), to_one_column]
        return _to_message_table(
            self.receiver, self._senders, serialize_records(records, self._starts)
        )


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of 64-bit keys into ``fan ** hops`` equal shards, in ``hops`` shuffles.

    Shards that only serve lookups from stored data can be replicated ``copies`` times, with each
    replica serving a subset of the senders. Replica ``c`` of shard or relay ``r`` has the ID
    ``c * count + r``.
    """

    fan: int
    hops: int
    copies: int = 1

    @classmethod
    def at_least(cls, min_shards: int, max_fan: int) -> ShardLayout:
        hops = math.ceil(math.log2(max(min_shards, 2)) / math.log2(max_fan))
        return cls(max(2, math.ceil(min_shards ** (1 / hops))), hops)

    @property
    def count(self) -> int:
        return self.fan**self.hops

    @property
    def width(self) -> int:
        """The number of keys in a shard's range."""
        return -(-(2**64) // self.count)

    def address(self, sender: int, records: Records, hop: int = 1) -> pa.Table:
        """Partition records into messages by key range. Each hop narrows the range.

        ``records`` must be sorted by key, with no duplicate keys.
        """
        relays_per_range = self.fan ** (self.hops - hop)
        key_range = (records[0] // np.uint64(self.width * relays_per_range)).view(
            np.int64
        )
        starts = np.flatnonzero(run_start_mask(key_range))
        receivers = key_range[starts] * relays_per_range + sender % relays_per_range
        replica = sender // self.count % self.copies
        return _to_message_table(
            sender, replica * self.count + receivers, serialize_records(records, starts)
        )

    def deliver(self, messages: DataFrame, key_columns: int = 1) -> RoutedMessages:
        """Route messages from blocks to shards, aggregating at any relays in between."""

        def relay(incoming: DataFrame, hop: int) -> DataFrame:
            def aggregate_and_forward(received: pa.Table) -> pa.Table:
                inbox = Inbox(received, key_columns)
                return self.address(inbox.receiver, inbox.totals, hop)

            return incoming.groupBy("receiver").applyInArrow(
                aggregate_and_forward, MESSAGE_SCHEMA
            )

        stages = [messages]
        for hop in range(2, self.hops + 1):
            stages.append(relay(stages[-1], hop))
        return RoutedMessages(stages[-1], stages[:-1], key_columns)


@dataclass(frozen=True)
class RoutedMessages:
    """The messages received by the shards and by each preceding relay stage."""

    arrived: DataFrame
    at_relays: Sequence[DataFrame]
    key_columns: int

    def send_back(self, replies: DataFrame) -> DataFrame:
        """Route the shards' replies back through the relays to the blocks."""
        key_columns = self.key_columns

        def fan_out_replies(requests: pa.Table, responses: pa.Table) -> pa.Table:
            (*to_all, to_one), _ = deserialize_records(_payloads_by_sender(responses))
            return Inbox(requests, key_columns).reply(to_all, to_one)

        for requests in reversed(self.at_relays):
            responses = replies.toDF(*replies.columns).groupBy("receiver")
            requests = requests.toDF(*requests.columns).groupBy("receiver")
            replies = requests.cogroup(responses).applyInArrow(
                fan_out_replies, MESSAGE_SCHEMA
            )
        return replies


@dataclass(frozen=True)
class Block:
    """A batch of complete documents, with the reply payloads for each of its earlier requests."""

    id: int
    doc_ids: pa.Array
    texts: pa.Array
    replies: Sequence[list[bytes]] = ()

    @classmethod
    def read(cls, row: dict, replies: Sequence[list[bytes]] = ()) -> Block:
        batch = pa.ipc.open_stream(row["documents"]).read_next_batch()
        return cls(row["block"], batch["doc_id"], batch["text"], replies)

    def answer(self, request_index: int, columns: int) -> Records:
        """Return the first ``columns`` columns of the reply to a request, in its key order."""
        return deserialize_records(self.replies[request_index], columns)[0][:columns]


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus materialised as blocks, which are stable across task retries."""

    table: DataFrame
    shards: ShardLayout
    # Restrict processing to the blocks where `id % parts == part`.
    part: int = 0
    parts: int = 1

    @classmethod
    def write(
        cls, docs: DataFrame, workspace: Workspace, sizing: PartitionSizing
    ) -> BlockedCorpus:
        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_serial = TaskContext.get().partitionId() << 32
            for serial, batch in enumerate(
                rebatch_by_bytes(batches, sizing.block_bytes), first_serial
            ):
                block_id = mix64(np.array([serial], np.uint64)).view(np.int64)
                yield pa.record_batch(
                    {
                        "block": block_id,
                        "bytes": [batch.nbytes],
                        "documents": [_serialize_batch(batch)],
                    }
                )

        texts = select_id_and_text(docs)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(MAX_BUCKETS, max(parallelism, texts.rdd.getNumPartitions()))
        # Sort deterministically so that a retried task produces the same blocks.
        texts = texts.sortWithinPartitions("doc_id", "text")
        blocks = texts.mapInArrow(
            build_blocks, "block bigint, bytes bigint, documents binary"
        )
        blocks = blocks.repartition(num_buckets, "block")
        table = write_bucketed(blocks, workspace.new_path(), "block", num_buckets)
        num_shards = (table.agg(F.sum("bytes")).first()[0] or 0) // sizing.block_bytes
        return cls(
            table,
            ShardLayout.at_least(
                max(num_shards, min(parallelism, sizing.max_fan)), sizing.max_fan
            ),
        )

    def split(self, num_parts: int) -> list[BlockedCorpus]:
        """Split into disjoint subsets, which need less shuffle space if processed sequentially."""
        return [
            BlockedCorpus(self.table, self.shards, part, num_parts)
            for part in range(num_parts)
        ]

    def map(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        replies: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply ``func`` to each block, attaching its messages from each of ``replies``."""
        request_indices = range(len(replies))

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from func(Block.read(row.as_py())).to_batches()

        def apply_with_replies(block_table: pa.Table, messages: pa.Table) -> pa.Table:
            request_ids = messages["question"].to_numpy()
            payloads = [
                _payloads_by_sender(messages.filter(request_ids == index))
                for index in request_indices
            ]
            return func(Block.read(block_table.to_pylist()[0], payloads))

        blocks = self._own(self.table, "block")
        if not replies:
            return blocks.mapInArrow(apply, schema)
        messages = union_all(
            replies[i].withColumn("question", lit(i)) for i in request_indices
        )
        messages = self._own(messages, "receiver").groupBy("receiver")
        return (
            blocks.groupBy("block")
            .cogroup(messages)
            .applyInArrow(apply_with_replies, schema)
        )

    def _own(self, df: DataFrame, block_col: str) -> DataFrame:
        # Replies derive from the blocks, so assign new attribute IDs to avoid self-join ambiguity.
        return df.where(pmod(block_col, lit(self.parts)) == self.part).toDF(*df.columns)
