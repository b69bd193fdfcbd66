"""An n-gram language model with Katz backoff, for scoring text likelihood.

With ``r`` the count of history ``h`` followed by token ``w``, ``r*`` its Good-Turing discounted
count, and ``h'`` the history without its first token::

    P(w | h) = r* / count(h)           if r > 0
             = alpha(h) * P(w | h')    otherwise

    alpha(h) = (freed(h) / count(h)) / (1 - taken(h) / count(h'))

``freed`` is the total discount of the tokens seen after ``h``, and ``taken`` is the discounted
count of the same tokens after ``h'``. Both are summed and stored as integers, so the backoff
weights normalize every distribution to 1 regardless of partitioning.

The model has one table per order, bucketed by ranges of the n-grams' 64-bit hashes. It contains
every training n-gram and is never collected or broadcast. It is shuffled only when scoring a corpus
larger than the training set, in which case each shard is replicated to keep group sizes bounded.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from loadcurve.functions.frames import union_all
from loadcurve.llm.arrays import KeyGroups, find, hash_pairs
from loadcurve.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    Inbox,
    ShardLayout,
    PartitionSizing,
)
from loadcurve.llm.good_turing import FIXED_POINT_SCALE, Discounts
from loadcurve.llm.parcels import serialize_records, deserialize_records
from loadcurve.llm.tables import MAX_BUCKETS, read_bucketed, settle, write_bucketed
from loadcurve.llm.words import NON_SPACE, TokenizedTexts
from loadcurve.storage.files import Folder
from loadcurve.storage.scratch import Workspace

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)
_SCORE_COLUMNS = [column.split()[0] for column in _SCORES_SCHEMA.split(",")]
# One row per shard: its n-grams (hash, count) and its histories' backoff sums (slot, freed, taken).
_NGRAM_TABLE_SCHEMA = "shard bigint, grams binary, backoff binary"
_SHARDS_PER_BUCKET = 8

# Sentinel values used in place of a word hash at the start and end of every text.
_START, _END = 1, 2


class _TokenStream:
    """A block's texts as a single token stream, each wrapped in a start marker and an end token."""

    def __init__(self, block: Block) -> None:
        words = TokenizedTexts.of(block.texts, NON_SPACE, lower=True)
        self.starts = words.bounds[:-1] + 2 * np.arange(len(block.texts))
        self.stream = np.full(len(words) + 2 * len(block.texts), _END, np.uint64)
        self.stream[np.arange(1, len(words) + 1) + 2 * words.owners()] = words.hashes()
        self.stream[self.starts] = _START

    def predicted(self) -> np.ndarray:
        """Return the positions of all tokens, excluding start markers."""
        return np.delete(np.arange(len(self.stream)), self.starts)

    def grams(self, order: int) -> tuple[np.ndarray, KeyGroups]:
        """Hash the n-gram ending at each position, and return the distinct hashes and their groups.

        Histories are padded with start markers. The padding itself also counts as an n-gram, so a
        history's count is always available at the previous position.
        """
        hashes = self.stream
        for _ in range(order - 1):
            hashes = hash_pairs(np.roll(hashes, 1), self.stream)
            hashes[self.starts] = _START
        groups = KeyGroups.by(hashes)
        return hashes[groups.first_row], groups


class _NgramStats(NamedTuple):
    """Model statistics for a block's distinct n-grams of one order."""

    gram_at: np.ndarray
    count: np.ndarray
    freed: np.ndarray | None = None
    taken: np.ndarray | None = None

    def count_at(self, positions: np.ndarray) -> np.ndarray:
        return self.count[self.gram_at[positions]]


def _probability(
    stats: Sequence[_NgramStats],
    discounts: Sequence[Discounts],
    order: int,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the probability of each token at ``positions`` given the previous ``order - 1`` tokens."""
    if order == 1:
        return discounts[0].share(stats[0].count_at(positions))
    counts = stats[order - 1].count_at(positions)
    history_counts = stats[order - 2].count_at(positions - 1)
    probs = discounts[order - 1].kept(counts) / (
        np.maximum(history_counts, 1) * FIXED_POINT_SCALE
    )
    if len(unseen_positions := positions[counts == 0]):
        lower_order_probs = _probability(stats, discounts, order - 1, unseen_positions)
        probs[counts == 0] = (
            _backoff_weight(stats, discounts, order - 1, unseen_positions - 1)
            * lower_order_probs
        )
    return probs


def _backoff_weight(
    stats: Sequence[_NgramStats],
    discounts: Sequence[Discounts],
    length: int,
    positions: np.ndarray,
) -> np.ndarray:
    """Return ``alpha`` for each history of ``length`` tokens ending at ``positions``, or 1 if unseen."""
    histories = stats[length - 1]
    weights = np.ones(len(positions))
    is_seen = histories.count_at(positions) > 0
    ngram_indices = histories.gram_at[positions[is_seen]]
    lower_order_total = FIXED_POINT_SCALE * (
        stats[length - 2].count_at(positions[is_seen])
        if length > 1
        else discounts[0].total
    )
    leftover_mass = histories.freed[ngram_indices] / (
        histories.count[ngram_indices] * FIXED_POINT_SCALE
    )
    weights[is_seen] = (
        leftover_mass
        * lower_order_total
        / (lower_order_total - histories.taken[ngram_indices])
    )
    return weights


def _score_block(
    block: Block,
    tokens: _TokenStream,
    stats: Sequence[_NgramStats],
    discounts: Sequence[Discounts],
) -> pa.Table:
    positions = tokens.predicted()
    doc_offsets = tokens.starts - np.arange(len(tokens.starts))
    counts = stats[0].count_at(positions)
    unigram_discounts = discounts[0]
    add_one_probs = (counts + 1) / (
        unigram_discounts.total + unigram_discounts.distinct + 1
    )
    katz_probs = _probability(stats, discounts, len(stats), positions)
    columns = [
        block.doc_ids,
        np.diff(doc_offsets, append=len(positions)),
        np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
        np.add.reduceat(np.log10(add_one_probs), doc_offsets),
        np.add.reduceat(np.log10(katz_probs), doc_offsets),
    ]
    return pa.table(columns, _SCORE_COLUMNS)


def _first_slot(shards: ShardLayout, shard: int) -> np.uint64:
    """Return the shard's base slot.

    An n-gram's *slot* is this base plus its row index in the shard. As a key, it serializes far
    more compactly than the hash.
    """
    return np.uint64(shard * shards.width)


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model, with discounts and an n-gram table for each order starting from 1."""

    discounts: Sequence[Discounts]
    tables: Sequence[DataFrame]
    shards: ShardLayout
    buckets: int

    @property
    def training_tokens(self) -> int:
        return self.discounts[0].total

    def score(
        self, docs: DataFrame, sizing: PartitionSizing = PartitionSizing()
    ) -> DataFrame:
        """Score every row of ``docs``.

        Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. A null
        or empty text has only the end token. All out-of-vocabulary words map to a single token
        that often has a high probability, so rank texts by `perplexity` rather than by score.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score``
        (baseline log10 probability under add-one unigrams) and ``score`` (log10 probability under
        the model). A model trained on an empty corpus returns scores of 0.
        """
        discounts = self.discounts
        orders = range(1, len(self.tables) + 1)
        blocks = BlockedCorpus.write(
            docs, Workspace(docs.sparkSession, "katz-scoring"), sizing
        )

        def compute_scores(block: Block) -> pa.Table:
            tokens = _TokenStream(block)
            stats = [
                _NgramStats(
                    tokens.grams(order)[1].of_row, *block.answer(order - 1, columns=3)
                )
                for order in orders
            ]
            return _score_block(block, tokens, stats, discounts)

        return blocks.map(
            compute_scores,
            _SCORES_SCHEMA,
            [self._look_up(blocks, order) for order in orders],
        )

    def perplexity(self) -> Column:
        """Return a per-token perplexity column for the output of `score`; lower is more fluent.

        The unknown token's probability is spread over enough words that none is more probable than
        a word seen once. For a model trained on an empty corpus, every perplexity is 1.
        """
        oov_count = col("n_tokens") - col("n_known")
        neg_log_likelihood = oov_count * math.log10(
            self.discounts[0].unseen_kinds
        ) - col("score")
        return F.pow(10.0, neg_log_likelihood / col("n_tokens")).alias("perplexity")

    def _look_up(self, blocks: BlockedCorpus, order: int) -> DataFrame:
        """Look up the counts and backoff sums of each block's n-grams, using 0 for unseen ones."""
        num_replicas = math.ceil(blocks.shards.count / self.shards.count)
        shards = replace(self.shards, copies=num_replicas)
        table = self.tables[order - 1]
        if num_replicas > 1:
            replica_ids = sequence(
                "shard", lit(num_replicas * shards.count - 1), lit(shards.count)
            )
            table = table.withColumn("shard", explode(replica_ids))

        def build_requests(block: Block) -> pa.Table:
            return shards.address(block.id, [_TokenStream(block).grams(order)[0]])

        def handle_requests(shard_table: pa.Table, messages: pa.Table) -> pa.Table:
            if not messages.num_rows:
                return messages
            inbox = Inbox(messages)
            (hashes, counts), _ = deserialize_records(
                shard_table["grams"].to_pylist(), columns=2
            )
            (slots, *sums), _ = deserialize_records(
                shard_table["backoff"].drop_null().to_pylist(), columns=3
            )
            # The last column stays 0 and serves as the default for n-grams that are not found.
            values = np.zeros((3, len(hashes) + 1), np.uint64)
            values[0, :-1] = counts
            values[1:, slots - _first_slot(shards, inbox.receiver % shards.count)] = (
                sums
            )
            return inbox.reply(values[:, find(hashes, inbox.totals[0])])

        delivery = shards.deliver(blocks.map(build_requests, MESSAGE_SCHEMA))
        cogrouped = table.groupBy("shard").cogroup(delivery.arrived.groupBy("receiver"))
        return delivery.send_back(
            cogrouped.applyInArrow(handle_requests, MESSAGE_SCHEMA)
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. An unsaved model lasts only as long as the application."""
        for order, table in enumerate(self.tables, 1):
            write_bucketed(table, f"{path}/{order}-grams", "shard", self.buckets)
        metadata = {
            "discounts": [asdict(discounts) for discounts in self.discounts],
            "shards": asdict(self.shards),
            "buckets": self.buckets,
        }
        Folder(self.tables[0].sparkSession, path).publish_text(
            "model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        metadata = json.loads(Folder(spark, path).read_text("model.json"))
        discounts = [Discounts(**fields) for fields in metadata["discounts"]]
        tables = [
            read_bucketed(
                spark,
                f"{path}/{order}-grams",
                _NGRAM_TABLE_SCHEMA,
                "shard",
                metadata["buckets"],
            )
            for order in range(1, len(discounts) + 1)
        ]
        return cls(
            discounts, tables, ShardLayout(**metadata["shards"]), metadata["buckets"]
        )


class _NgramCounts(NamedTuple):
    table: DataFrame
    discounts: Discounts
    replies: DataFrame


@dataclass(frozen=True)
class _KatzTrainer:
    """Implements the stages of fitting a Katz model to ``blocks``."""

    blocks: BlockedCorpus
    order: int
    max_discounted: int
    workspace: Workspace
    buckets: int

    def count(self, order: int) -> _NgramCounts:
        """Count the n-grams of one order, and send their counts and slots back to each block.

        Exactly one of the blocks containing an n-gram is assigned to add it to the backoff sums.
        """
        shards = self.blocks.shards
        num_bins = self.max_discounted + 3
        is_highest_order = order == self.order

        def emit_partial_counts(block: Block) -> pa.Table:
            hashes, groups = _TokenStream(block).grams(order)
            return shards.address(block.id, [hashes, groups.sizes()])

        def aggregate_counts(messages: pa.Table) -> pa.Table:
            inbox = Inbox(messages)
            hashes, counts = inbox.totals
            non_padding_counts = counts[hashes != _START].view(np.int64)
            shard_row = {
                "sender": [inbox.receiver],
                "grams": serialize_records([hashes, counts]),
                "total": [non_padding_counts.sum()],
                "histogram": [
                    np.bincount(
                        np.minimum(non_padding_counts, num_bins - 1), minlength=num_bins
                    )
                ],
            }
            slots = _first_slot(shards, inbox.receiver) + np.arange(
                len(hashes), dtype=np.uint64
            )
            replies = inbox.reply(
                [counts, np.zeros_like(slots) if is_highest_order else slots], to_one=1
            )
            return pa.concat_tables(
                [replies, pa.table(shard_row)], promote_options="default"
            )

        delivery = shards.deliver(self.blocks.map(emit_partial_counts, MESSAGE_SCHEMA))
        schema = (
            f"{MESSAGE_SCHEMA}, grams binary, total bigint, histogram array<bigint>"
        )
        shard_output = self._per_shard(delivery.arrived, aggregate_counts, schema)
        table = shard_output.where(col("receiver").isNull())
        sums = table.agg(
            F.sum("total"), *(F.sum(col("histogram")[r]) for r in range(num_bins))
        )
        total, *histogram = (value or 0 for value in sums.first())
        replies = shard_output.where(col("receiver").isNotNull())
        return _NgramCounts(
            table.select("shard", "grams"),
            Discounts.estimate(total, histogram),
            delivery.send_back(
                replies.selectExpr("receiver", "shard AS sender", "parcel")
            ),
        )

    def account(
        self, blocks: BlockedCorpus, ngram_counts: Sequence[_NgramCounts]
    ) -> DataFrame:
        """Compute each block's partial backoff sums and document scores in a single pass."""
        shards = blocks.shards
        discounts = [level.discounts for level in ngram_counts]

        def process_block(block: Block) -> pa.Table:
            tokens = _TokenStream(block)
            stats = []
            slots = []
            outputs = []
            for level, discount in enumerate(discounts):
                hashes, groups = tokens.grams(level + 1)
                count, slot, is_assigned = block.answer(level, columns=3)
                if level:
                    assigned = np.flatnonzero((is_assigned > 0) & (hashes != _START))
                    positions = groups.first_row[assigned]
                    lower_order_stats = stats[-1]
                    history_slots = slots[-1][lower_order_stats.gram_at[positions - 1]]
                    freed = count[assigned] * FIXED_POINT_SCALE - discount.kept(
                        count[assigned]
                    )
                    taken = discounts[level - 1].kept(
                        lower_order_stats.count_at(positions)
                    )
                    by_history = KeyGroups.by(history_slots)
                    sums = [
                        history_slots[by_history.first_row],
                        *map(by_history.sums, (freed, taken)),
                    ]
                    messages = shards.address(block.id, sums)
                    outputs.append(
                        messages.append_column(
                            "length", [np.full(len(messages), level)]
                        )
                    )
                stats.append(_NgramStats(groups.of_row, count))
                slots.append(slot)
            outputs.append(_score_block(block, tokens, stats, discounts))
            return pa.concat_tables(outputs, promote_options="default")

        replies = [level.replies for level in ngram_counts]
        return blocks.map(
            process_block, f"{MESSAGE_SCHEMA}, length bigint, {_SCORES_SCHEMA}", replies
        )

    def backoff_sums(self, partial_sums: DataFrame) -> DataFrame:
        def aggregate_sums(messages: pa.Table) -> pa.Table:
            inbox = Inbox(messages)
            return pa.table(
                {"sender": [inbox.receiver], "backoff": serialize_records(inbox.totals)}
            )

        shard_messages = self.blocks.shards.deliver(
            partial_sums.select("receiver", "sender", "parcel")
        ).arrived
        return self._per_shard(
            shard_messages, aggregate_sums, "sender bigint, backoff binary"
        )

    def _per_shard(self, messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each shard's messages and write the output bucketed by shard."""
        by_shard = messages.repartition(self.buckets, "receiver").groupBy("receiver")
        rows = by_shard.applyInArrow(func, schema).withColumnRenamed("sender", "shard")
        return write_bucketed(rows, self.workspace.new_path(), "shard", self.buckets)


def fit_katz(
    docs: DataFrame,
    order: int = 3,
    max_discounted: int = 5,
    sizing: PartitionSizing = PartitionSizing(),
) -> tuple[KatzModel, DataFrame]:
    """Fit a model of the given ``order`` to ``docs``, discounting counts up to ``max_discounted``.

    All rows are used, including duplicates; see `KatzModel.score` for tokenization. Returns the
    model and its `score` output for ``docs``, which is computed as a by-product of fitting.
    """
    if order < 2:
        raise ValueError("backing off takes an order of at least 2")
    spark = docs.sparkSession
    workspace = Workspace(spark, "katz-model")
    with Workspace(spark, "katz-sums") as sums_workspace:
        with Workspace(spark, "katz-blocks") as blocks_workspace:
            blocks = BlockedCorpus.write(docs, blocks_workspace, sizing)
            num_buckets = blocks.shards.count // _SHARDS_PER_BUCKET
            num_buckets = min(
                MAX_BUCKETS, max(spark.sparkContext.defaultParallelism, num_buckets)
            )
            trainer = _KatzTrainer(
                blocks, order, max_discounted, workspace, num_buckets
            )
            # Run the largest shuffle first, while disk usage is lowest.
            ngram_counts = [trainer.count(length) for length in range(order, 0, -1)][
                ::-1
            ]
            halves = (trainer.account(half, ngram_counts) for half in blocks.split(2))
            sums_and_scores = union_all(settle(half, sums_workspace) for half in halves)

        tables = [level.table for level in ngram_counts]
        for length in range(1, order):
            sums = trainer.backoff_sums(sums_and_scores.where(col("length") == length))
            tables[length - 1] = tables[length - 1].join(
                sums.hint("merge"), "shard", "left"
            )
        tables[-1] = tables[-1].withColumn("backoff", lit(None).cast("binary"))
        scores = settle(
            sums_and_scores.where(col("length").isNull()).select(*_SCORE_COLUMNS),
            workspace,
        )
    discounts = [level.discounts for level in ngram_counts]
    return KatzModel(discounts, tables, blocks.shards, num_buckets), scores
