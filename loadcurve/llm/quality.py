"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of both the words and their word shapes. Shape features let
the model recognise navigation menus, all-caps text and repeated words even in unseen vocabulary.

Shards of the training data run follow-the-regularised-leader updates (McMahan et al., 2013) in
parallel, and their optimiser states are averaged after every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from loadcurve.functions.frames import broadcast_if_small, keep_first
from loadcurve.llm.arrays import run_start_mask, hash_windows, mix64
from loadcurve.llm.batches import select_id_and_text, map_texts, rebatch_by_bytes
from loadcurve.llm.tables import settle
from loadcurve.llm.words import NON_SPACE, TokenizedTexts
from loadcurve.storage.scratch import Workspace

_FEATURE_BITS = 18
_BIAS_INDEX = 2**_FEATURE_BITS
_EXAMPLES_PER_SHARD = 2500
# Shard states are averaged in this many slices, and only the mean is collected to the driver.
_STATE_SLICES = 16


def _classify_byte(byte: int) -> int:
    """Map uppercase to "A", digits to "0", lowercase and non-ASCII to "a"; keep other bytes."""
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


def _hash_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's leading and trailing byte classes, length bucket and repeated-word flag."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte = words.ends - 1
    shapes = ((hashes == np.roll(hashes, 1)) & (words.positions() > 0)).astype(
        np.uint64
    )
    for position in (words.starts, np.minimum(words.starts + 1, last_byte), last_byte):
        shapes = shapes << 8 | _BYTE_CLASSES[data[position]]
    return mix64(
        shapes << 8 | np.minimum((last_byte - words.starts) // 4, 5).view(np.uint64)
    )


class _FeatureMatrix(NamedTuple):
    """A sparse COO matrix with an L2-normalised row for each text that contains a word."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _FeatureMatrix:
        words = TokenizedTexts.of(texts, NON_SPACE)
        hashes = words.hashes()
        row_keys = words.owners() << _FEATURE_BITS
        bigram_starts = np.flatnonzero(words.start_window(2))
        cell_keys = []
        for unigrams in (hashes, _hash_word_shapes(words, hashes)):
            for row, ngrams in (
                (row_keys, unigrams),
                (row_keys[bigram_starts], hash_windows(unigrams, 2)[bigram_starts]),
            ):
                cell_keys.append(row | (ngrams >> (64 - _FEATURE_BITS)).view(np.int64))
        cell_keys = np.sort(np.concatenate(cell_keys))
        run_starts = np.flatnonzero(run_start_mask(cell_keys))
        counts = np.diff(run_starts, append=len(cell_keys))
        row = cell_keys[run_starts] >> _FEATURE_BITS
        frequencies = counts / (4 * words.counts() - 2)[row]
        return cls(row, cell_keys[run_starts] & (_BIAS_INDEX - 1), np.sqrt(frequencies))

    def examples(self, num_texts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's feature indices and values, including the bias term."""
        offsets = np.searchsorted(self.row, np.arange(num_texts + 1))
        for start, end in zip(offsets, offsets[1:]):
            yield np.append(self.feature[start:end], _BIAS_INDEX), np.append(
                self.value[start:end], 1
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Its two state rows hold adjusted and squared gradient sums."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, squared_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, batches: Iterable[pa.RecordBatch]) -> None:
        """Update ``state`` in place, one (``text``, ``label``) example at a time."""
        for batch in rebatch_by_bytes(batches):
            examples = _FeatureMatrix.of(batch["text"]).examples(batch.num_rows)
            for (features, values), label in zip(examples, batch["label"].to_pylist()):
                grad_sums, squared_sums = active_state = state.take(features, axis=1)
                weights = self.weights(active_state)
                gradient = (_sigmoid(np.sum(weights * values)) - label) * values
                new_squared_sums = squared_sums + gradient**2
                sigma = (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.alpha
                state[0][features] = grad_sums + gradient - sigma * weights
                state[1][features] = new_squared_sums


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its text.

        Null texts and texts without words are scored using only the bias.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> np.ndarray:
            weights, (row, feature, value) = broadcast_weights.value, _FeatureMatrix.of(
                texts
            )
            return _sigmoid(
                weights[_BIAS_INDEX]
                + np.bincount(row, weights[feature] * value, len(texts))
            )

        return docs.select("doc_id", map_texts(predict_proba, "double").alias("score"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_docs = select_id_and_text(docs).join(
        broadcast_if_small(doc_labels, max_examples), "doc_id"
    )
    return keep_first(labelled_docs, ["doc_id"], ["text"])


def _train_epoch(
    examples: DataFrame, state: np.ndarray, ftrl: Ftrl, num_shards: int, seed: int
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return the averaged state."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        ftrl.learn(local_state, shard.sort_by("turn").to_batches())
        slices = [
            part.tobytes()
            for part in np.array_split(local_state.ravel(), _STATE_SLICES)
        ]
        shard_ids = [shard["shard"][0]] * _STATE_SLICES
        return pa.table(
            {"slice": range(_STATE_SLICES), "shard": shard_ids, "state": slices}
        )

    def average_states(group: pa.Table) -> pa.Table:
        states = [
            np.frombuffer(buffer)
            for buffer in group.sort_by("shard")["state"].to_pylist()
        ]
        return pa.table(
            {"slice": group["slice"][:1], "state": [np.mean(states, 0).tobytes()]}
        )

    sharded = examples.withColumn("turn", xxhash64("doc_id", lit(seed)))
    sharded = sharded.withColumn("shard", pmod("turn", lit(num_shards)))
    trained = sharded.repartition(4 * num_shards, "shard").groupBy("shard")
    trained = trained.applyInArrow(
        train_shard, "slice bigint, shard bigint, state binary"
    )
    averaged = trained.groupBy("slice").applyInArrow(
        average_states, "slice bigint, state binary"
    )
    with Workspace(examples.sparkSession, "quality-state") as workspace:
        slice_rows = sorted(settle(averaged, workspace).collect())
    broadcast_state.destroy()
    return np.frombuffer(b"".join(row.state for row in slice_rows)).reshape(state.shape)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 5,
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` labelled ids are sampled, taking those with the smallest hashes. Null
    ids and other label values are ignored. Duplicate ids use their mean label and their first text
    in sort order. With no training examples, every score is 0.5.
    """
    state = np.zeros((2, _BIAS_INDEX + 1))
    with Workspace(docs.sparkSession, "quality-examples") as workspace:
        examples = settle(
            _select_training_examples(docs, labels, max_examples), workspace
        )
        if num_shards := math.ceil(examples.count() / _EXAMPLES_PER_SHARD):
            for epoch in range(epochs):
                state = _train_epoch(examples, state, ftrl, num_shards, epoch)
    return QualityModel(ftrl.weights(state))
