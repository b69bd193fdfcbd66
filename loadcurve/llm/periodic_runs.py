"""Detect and collapse periodic runs: spans of text that repeat the same word sequence.

Each text's words are compressed to a Re-Pair grammar. Every run crosses the boundary between the
two children of the lowest nonterminal that covers it. The runs crossing each nonterminal's boundary
are therefore found once, mapped to every occurrence of that nonterminal, and merged.

Texts are processed within their input partitions, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcurve.llm.arrays import (
    run_start_mask,
    coverage_mask,
    hash_pairs,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from loadcurve.llm.batches import (
    Columns,
    to_list_array,
    select_id_and_text,
    map_batches,
)
from loadcurve.llm.re_pair import Grammar, re_pair
from loadcurve.llm.words import NON_SPACE, TokenizedTexts, encode_utf8

_RUNS_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, kept_text string"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError(
                "half of a run must hold its period twice, which takes four repeats"
            )

    def shortest(self, period: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


def _word_ids(words: TokenizedTexts) -> np.ndarray:
    """Dictionary-encode the words, so that two ids are equal exactly when their words are."""
    offsets = np.append(np.stack([words.starts, words.ends], axis=1), len(words.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(words), buffers)
    word_bytes = words_and_gaps.take(np.arange(0, 2 * len(words), 2))
    return word_bytes.dictionary_encode().indices.to_numpy()


def _find_seeds(
    ids: np.ndarray,
    grammar: Grammar,
    first_positions: np.ndarray,
    config: RepetitionConfig,
) -> np.ndarray:
    """Return (nonterminal, period, start, end) rows for periodic spans at nonterminal boundaries.

    A run crossing a boundary has at least half its minimum length on one side, so that length is
    checked on both sides for every period that fits. Each comparison uses two ``width``-word hashes.
    """
    periods = np.arange(1, grammar.size.max(initial=0) // config.min_repeats + 1)
    min_lengths = config.shortest(periods)
    half_lengths = (min_lengths + 1) // 2
    hashes = mix64(ids.astype(np.uint64) + 1)
    width = 1
    seed_batches = [np.empty((4, 0), np.int64)]
    while width <= (half_lengths - periods).max(initial=0):
        candidates = np.flatnonzero((half_lengths - periods) // width == 1)
        large_nonterminals = np.flatnonzero(
            grammar.size >= max(config.min_words, 2 * width)
        )
        left_size = grammar.left[large_nonterminals]
        size = grammar.size[large_nonterminals]
        n_fitting = np.searchsorted(min_lengths[candidates], size, "right")
        for child_size, is_left in ((left_size, 1), (size - left_size, 0)):
            n_checks = np.minimum(
                n_fitting,
                np.searchsorted(half_lengths[candidates], child_size, "right"),
            )
            period_index = candidates[concat_ranges(np.zeros_like(n_checks), n_checks)]
            period = periods[period_index]
            half_length = half_lengths[period_index]
            start = (
                np.repeat(first_positions[large_nonterminals] + left_size, n_checks)
                - is_left * half_length
            )
            matches = np.flatnonzero(hashes[start] == hashes[start + period])
            nonterminal = large_nonterminals[
                np.searchsorted(np.cumsum(n_checks), matches, "right")
            ]
            period, start, end = (
                period[matches],
                start[matches],
                start[matches] + half_length[matches],
            )
            matches = hashes[end - width] == hashes[end - width - period]
            seed_batches.append(np.stack([nonterminal, period, start, end])[:, matches])
        hashes = hash_pairs(hashes[:-width], hashes[width:])
        width = 2 * width
    seeds = np.concatenate(seed_batches, axis=1)
    return seeds[:, np.lexsort(seeds[1::-1])].T


def _extend_seeds(ids: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Extend one nonterminal's seeds (period, start, end) to maximal periodic spans of ``ids``.

    Seeds must be sorted by ascending period. A seed contained in an earlier span is skipped, since
    its period is just a multiple of that span's period.
    """
    while len(seeds):
        period, start, _ = seeds[0]
        mismatches = np.flatnonzero(ids[:-period] != ids[period:])
        next_index = np.searchsorted(mismatches, start)
        start = mismatches[next_index - 1] + 1 if next_index else 0
        end = (
            mismatches[next_index] + period
            if next_index < len(mismatches)
            else len(ids)
        )
        yield period, start, end
        seeds = seeds[1:][(seeds[1:, 1] < start) | (seeds[1:, 2] > end)]


def _merged(
    period: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge same-period spans that overlap by at least one period; sort by start, then period."""
    order = np.lexsort((start, period))
    period = period[order]
    start = start[order]
    end = end[order]
    period_offset = period * end.max(initial=0)
    max_end = np.maximum.accumulate(period_offset + end)
    group_starts = np.flatnonzero(
        run_start_mask(period) | (period_offset + start + period > np.roll(max_end, 1))
    )
    period = period[group_starts]
    start = start[group_starts]
    end = np.maximum.reduceat(end, group_starts)
    order = np.lexsort((period, start))
    return period[order], start[order], end[order]


def _find_runs(
    words: TokenizedTexts, config: RepetitionConfig
) -> tuple[np.ndarray, ...]:
    """Return the period, start and end of every run, using batch-wide word offsets."""
    ids = _word_ids(words)
    grammar = re_pair(ids, words.owners())
    use_offsets = sizes_to_offsets(grammar.uses)[:-1]
    first_positions = grammar.positions[use_offsets]
    seeds = _find_seeds(ids, grammar, first_positions, config)
    runs = []
    for group in np.split(seeds, np.flatnonzero(run_start_mask(seeds[:, 0])))[1:]:
        nonterminal, base = group[0, 0], first_positions[group[0, 0]]
        expansion = ids[base : base + grammar.size[nonterminal]]
        runs += [
            (nonterminal, *run)
            for run in _extend_seeds(expansion, group[:, 1:] - [0, base, base])
        ]

    nonterminal, period, start, end = np.array(runs, np.int64).reshape(-1, 4).T
    n_uses = grammar.uses[nonterminal] * (end - start >= config.shortest(period))
    base = grammar.positions[concat_ranges(use_offsets[nonterminal], n_uses)]
    period, start, end = (np.repeat(column, n_uses) for column in (period, start, end))
    return _merged(period, base + start, base + end)


def _remove_words(
    texts: list[bytes], words: TokenizedTexts, drop_mask: np.ndarray
) -> list[bytes]:
    """Remove the words flagged in ``drop_mask``, along with the whitespace before each."""
    cuts = words.ends[np.flatnonzero(np.diff(drop_mask, append=False))]
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    cut_offsets = np.searchsorted(cuts, text_offsets)
    for index in np.flatnonzero(np.diff(cut_offsets)):
        local_cuts = (
            cuts[cut_offsets[index] : cut_offsets[index + 1]] - text_offsets[index]
        )
        bounds = [0, *local_cuts.tolist(), None]
        texts[index] = b"".join(
            texts[index][a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
    return texts


def collapse_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Find every run in each row's text, and keep only the first period of each.

    Words are split on ASCII whitespace and compared without normalisation. A run is a maximal
    periodic span that meets the thresholds in ``config``; its period is the smallest distance at
    which its words repeat. Runs may overlap or nest, and a word is dropped if it falls after the
    first period of any run.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, ``n_words``,
    ``n_dropped``, ``runs`` (zero-based word offset ``start``, ``length`` and ``period``, sorted by
    start, then period) and ``kept_text``, which preserves the original whitespace. A null or empty
    text has no runs and an empty ``kept_text``. Texts are never truncated, and use about 200 bytes
    of memory per word. Other columns are ignored, and empty input gives empty output.
    """

    def collapse_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"], NON_SPACE)
        period, start, end = _find_runs(words, config)
        runs_per_text = np.diff(np.searchsorted(start, words.bounds))
        runs = pa.StructArray.from_arrays(
            [start - np.repeat(words.bounds[:-1], runs_per_text), end - start, period],
            ["start", "length", "period"],
        )
        drop_mask = coverage_mask(len(words), start + period, end)
        kept_texts = pa.array(
            _remove_words(encode_utf8(batch["text"]), words, drop_mask), pa.binary()
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts(),
            "n_dropped": np.diff(sizes_to_offsets(drop_mask)[words.bounds]),
            "runs": to_list_array(runs, runs_per_text),
            "kept_text": kept_texts.view(pa.string()),
        }

    return map_batches(select_id_and_text(docs), collapse_batch, _RUNS_SCHEMA)
