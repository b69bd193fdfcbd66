"""Substring deduplication: remove passages repeated in a corpus, using fixed-block anchors.

Every text is split into non-overlapping *anchors* of half a window, so that each window contains a
complete anchor regardless of where it starts. If the window repeats, so does that anchor.

1. Anchors are indexed by hash and probed with the rolling hash at every word of the corpus.
   An anchor is a hit if it matches a probe other than its own.
2. Each hit is extended left and right to all windows that contain the anchor. Pairwise comparison
   would be quadratic in the number of copies, so the extensions of all hits are grouped by their
   128-bit hashes instead. This also eliminates false positives.
3. Overlapping repeated extensions are merged into maximal repeated passages and removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcurve.llm.arrays import (
    KeyGroups,
    coverage_mask,
    hash_windows,
    sizes_to_offsets,
)
from loadcurve.llm.batches import arrow_schema, to_list_array
from loadcurve.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    Inbox,
    ShardLayout,
    PartitionSizing,
)
from loadcurve.llm.tables import settle
from loadcurve.llm.words import NON_SPACE, TokenizedTexts, encode_utf8
from loadcurve.storage.scratch import Workspace

_REPORT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint>>, kept_text string"
)

# Probes dominate the shuffle, so their hashes have only this many bits more than are needed to
# address every byte of the corpus. At most about one anchor in 500 is then a false positive.
_SPARE_PROBE_BITS = 8


def _probe_anchors(parcels: pa.Table) -> pa.Table:
    """Reply with the hash of each indexed anchor matched by two or more probes, otherwise 0."""
    inbox = Inbox(parcels)
    hashes, probe_counts, anchor_counts = inbox.totals
    return inbox.reply([np.where((anchor_counts > 0) & (probe_counts > 1), hashes, 0)])


def _compare_extensions(parcels: pa.Table) -> pa.Table:
    inbox = Inbox(parcels, key_columns=2)
    return inbox.reply([inbox.totals[-1] > 1])


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-block logic for each of the three steps."""

    window: int
    shards: ShardLayout
    probe_bits: int

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    def probes(self, block: Block) -> pa.Table:
        words = TokenizedTexts.of(block.texts, NON_SPACE)
        _, hashes, is_anchor = self._rolling(words, words.hashes())
        groups = KeyGroups.by(hashes)
        probe_counts = np.minimum(groups.sizes(), 2)
        has_anchor = groups.sums(is_anchor) > 0
        return self.shards.address(
            block.id, [hashes[groups.first_row], probe_counts, has_anchor]
        )

    def extensions(self, block: Block) -> pa.Table:
        _, hash_halves, groups = self._extended(
            block, TokenizedTexts.of(block.texts, NON_SPACE)
        )
        keys = [half[groups.first_row] for half in hash_halves]
        return self.shards.address(block.id, [*keys, np.minimum(groups.sizes(), 2)])

    def passages(
        self, block: Block, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word offsets of each maximal repeated passage."""
        starts, _, groups = self._extended(block, words)
        (is_repeated,) = block.answer(1, columns=1)
        starts = starts[is_repeated[groups.of_row] > 0]
        is_passage_start = np.diff(starts, prepend=-self.window) >= self.window
        return (
            starts[is_passage_start],
            starts[np.roll(is_passage_start, -1)] + self.window,
        )

    def _rolling(
        self, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, rolling hash and anchor flag of every anchor-length n-gram."""
        starts = np.flatnonzero(words.start_window(self.anchor))
        dropped_bits = 64 - self.probe_bits
        hashes = hash_windows(word_hashes, self.anchor)[starts] >> dropped_bits
        # Hashes must be non-zero, since 0 is the sentinel for a miss.
        hashes = np.maximum(hashes, 1) << dropped_bits
        return starts, hashes, words.positions()[starts] % self.anchor == 0

    def _extended(
        self, block: Block, words: TokenizedTexts
    ) -> tuple[np.ndarray, list[np.ndarray], KeyGroups]:
        """Return the starts, hash halves and hash groups of the windows around anchor hits."""
        word_hashes = words.hashes()
        starts, hashes, is_anchor = self._rolling(words, word_hashes)
        (hit_hashes,) = block.answer(0, columns=1)
        hits = starts[is_anchor][np.isin(hashes[is_anchor], hit_hashes[hit_hashes > 0])]
        is_candidate = coverage_mask(
            len(words), np.maximum(hits + self.anchor - self.window, 0), hits + 1
        )
        starts = np.flatnonzero(is_candidate & words.start_window(self.window))
        hash_halves = [
            hash_windows(h, self.window)[starts]
            for h in (word_hashes, words.hashes(seed=2))
        ]
        return starts, hash_halves, KeyGroups.by(*hash_halves)


def _remove_spans(
    block: Block, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Remove each word span ``start:end`` and its trailing whitespace; return report columns."""
    texts = encode_utf8(block.texts)
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])[text_ids]
    byte_starts = words.starts[starts] - text_starts
    byte_ends = np.append(words.starts, len(words.data))[ends] - text_starts
    retained, cursors = [[] for _ in texts], [0] * len(texts)
    for text_id, start, end in zip(
        text_ids.tolist(), byte_starts.tolist(), byte_ends.tolist()
    ):
        retained[text_id].append(texts[text_id][cursors[text_id] : start])
        cursors[text_id] = end

    first_word = words.bounds[text_ids]
    spans = pa.StructArray.from_arrays(
        [starts - first_word, ends - first_word], ["start", "end"]
    )
    retained = [
        b"".join([*parts, text[cursor:]])
        for parts, text, cursor in zip(retained, texts, cursors)
    ]
    return {
        "doc_id": block.doc_ids,
        "n_words": words.counts(),
        "n_removed": np.bincount(text_ids, ends - starts, len(texts)).astype(np.int64),
        "repeats": to_list_array(spans, np.bincount(text_ids, minlength=len(texts))),
        "kept_text": pa.array(retained, pa.binary()).view(pa.string()),
    }


def remove_repeats(
    docs: DataFrame, window: int = 35, sizing: PartitionSizing = PartitionSizing()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within one document or in duplicate rows, and repeats are detected on
    the original input only. Texts with fewer than ``window`` words, including null and empty
    texts, have nothing removed.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the removed
    word ranges, zero-based with exclusive ``end``) and ``kept_text``.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    workspace = Workspace(docs.sparkSession, "repeats")
    blocks = BlockedCorpus.write(docs, workspace, sizing)
    shards = blocks.shards
    report_schema = arrow_schema(_REPORT_SCHEMA)
    probe_bits = (shards.count * sizing.block_bytes).bit_length() + _SPARE_PROBE_BITS
    search = _RepeatSearch(window, shards, min(64, probe_bits))

    probes = shards.deliver(blocks.map(search.probes, MESSAGE_SCHEMA))
    hits = probes.arrived.groupBy("receiver").applyInArrow(
        _probe_anchors, MESSAGE_SCHEMA
    )
    hits = settle(probes.send_back(hits), workspace)

    extensions = shards.deliver(
        blocks.map(search.extensions, MESSAGE_SCHEMA, [hits]), key_columns=2
    )
    repeats = extensions.arrived.groupBy("receiver").applyInArrow(
        _compare_extensions, MESSAGE_SCHEMA
    )

    def deduplicate_block(block: Block) -> pa.Table:
        words = TokenizedTexts.of(block.texts, NON_SPACE)
        return pa.table(
            _remove_spans(block, words, *search.passages(block, words)), report_schema
        )

    return blocks.map(
        deduplicate_block, _REPORT_SCHEMA, [hits, extensions.send_back(repeats)]
    )
