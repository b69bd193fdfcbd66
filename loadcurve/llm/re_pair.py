"""Re-Pair grammar construction for a batch of texts.

Re-Pair replaces the most frequent pair of adjacent symbols with a new nonterminal, until no pair
occurs twice. A replacement never increases the frequency of neighbouring pairs. A pair that ranks
above every pair it overlaps is therefore guaranteed to be replaced before them, so all such pairs
can be replaced in a single vectorised round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loadcurve.llm.arrays import KeyGroups, run_start_mask, mix64


class Grammar(NamedTuple):
    """Binary nonterminals, described by the word spans they derive.

    Attributes:
        left: Number of words derived by each nonterminal's left child.
        size: Number of words derived by both children together.
        uses: Number of occurrences of each nonterminal in the derivation.
        positions: Index of the first word of each occurrence, grouped by nonterminal.
    """

    left: np.ndarray
    size: np.ndarray
    uses: np.ndarray
    positions: np.ndarray


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a unique key for each pair of 32-bit integers. Keys do not preserve order."""
    return mix64((first << 32 | second).view(np.uint64))


def _position_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the start of its run."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(index * is_run_start)


def _replace_pairs(symbols: np.ndarray) -> Iterator[Grammar]:
    """Replace repeated pairs in rounds, yielding the nonterminals created in each round."""
    starts = np.arange(len(symbols))
    ends, next_symbol = starts + 1, len(symbols)
    while len(positions := np.flatnonzero(ends[:-1] == starts[1:])):
        pair_ids = KeyGroups.by(
            _pair_keys(symbols[positions], symbols[positions + 1])
        ).of_row
        overlaps_prev = np.diff(positions, prepend=-2) == 1
        # In "a a a" only every other pair can be replaced.
        is_replaceable = (
            _position_in_run(run_start_mask(pair_ids) | ~overlaps_prev) % 2 == 0
        )
        frequency = np.bincount(pair_ids[is_replaceable])
        # Break ties by key. Key order is pseudo-random, which keeps the grammar shallow.
        rank = (frequency * len(frequency) + np.arange(len(frequency)))[pair_ids]
        is_selected = frequency > 1
        is_selected[pair_ids[1:][overlaps_prev[1:] & (rank[1:] < rank[:-1])]] = False
        is_selected[pair_ids[:-1][overlaps_prev[1:] & (rank[:-1] < rank[1:])]] = False

        selected = np.flatnonzero(is_replaceable & is_selected[pair_ids])
        selected = positions[selected[np.argsort(pair_ids[selected], kind="stable")]]
        uses = frequency[is_selected]
        first = selected[np.cumsum(uses) - uses]
        yield Grammar(
            ends[first] - starts[first],
            ends[first + 1] - starts[first],
            uses,
            starts[selected],
        )

        # Prune symbols that are not in a repeated pair, since they can never become part of one.
        keep_mask = np.zeros(len(symbols), bool)
        repeated = positions[frequency[pair_ids] > 1]
        keep_mask[repeated] = keep_mask[repeated + 1] = True
        keep_mask[selected + 1] = False
        symbols[selected] = next_symbol + np.repeat(np.arange(len(uses)), uses)
        ends[selected], next_symbol = ends[selected + 1], next_symbol + len(uses)
        symbols = symbols[keep_mask]
        starts = starts[keep_mask]
        ends = ends[keep_mask]


def _build_balanced_trees(
    starts: np.ndarray, text_ids: np.ndarray
) -> Iterator[Grammar]:
    """Build a balanced tree over each text's remaining symbols, at word offsets ``starts``."""
    while len(
        right := np.flatnonzero(_position_in_run(run_start_mask(text_ids[starts])) % 2)
    ):
        start = starts[right - 1]
        end = np.append(starts, len(text_ids))[right + 1]
        yield Grammar(starts[right] - start, end - start, np.ones_like(start), start)
        starts = np.delete(starts, right)


def re_pair(word_ids: np.ndarray, text_ids: np.ndarray) -> Grammar:
    """Build grammars for concatenated texts, where ``word_ids[i]`` is in text ``text_ids[i]``.

    Nonterminals are not shared between texts, and each multi-word text has a single root.
    """
    parts = [Grammar(*np.empty((4, 0), np.int64))]
    parts += _replace_pairs(KeyGroups.by(_pair_keys(text_ids, word_ids)).of_row)
    is_symbol_start = np.ones(len(word_ids), bool)
    for part in parts:
        is_symbol_start[part.positions + np.repeat(part.left, part.uses)] = False
    parts += _build_balanced_trees(np.flatnonzero(is_symbol_start), text_ids)
    return Grammar(*map(np.concatenate, zip(*parts)))
