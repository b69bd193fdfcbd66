"""Brute-force reference implementations of the corpus operators, on ``(doc_id, text)`` lists."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import xxhash

from tests.llm.corpus import lower_ascii, plain_words, split_at_spaces, sliding_windows


def repeats(documents, window_size):
    """Yield (doc_id, word count, removed count, removed positions, retained words) per document."""
    tokenized = [(doc_id, split_at_spaces(text)) for doc_id, text in documents]
    ngram_counts = Counter(
        ngram for _, words in tokenized for ngram in sliding_windows(words, window_size)
    )
    for doc_id, words in tokenized:
        starts = [
            pos
            for pos, ngram in enumerate(sliding_windows(words, window_size))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            pos + offset for pos in starts for offset in range(window_size)
        }
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), tuple(
            sorted(removed_positions)
        ), retained_words


def compute_contamination(documents, benchmark_items):
    """Yield (doc_id, word count, matched word count, item ids, contaminated) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := plain_words(text):
            for ngram in sliding_windows(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in documents:
        words = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for pos, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + width))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        contaminated = 0 < len(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids))
        ), contaminated


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def simhash(text):
    words = split_at_spaces(lower_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(fingerprints, max_distance):
    roots = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [roots.setdefault(start, start)]
        for node in frontier:
            neighbors = [
                fp
                for fp in fingerprints - roots.keys()
                if ((node ^ fp) % 2**64).bit_count() <= max_distance
            ]
            roots |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return roots


def near_copies(documents):
    """Return (doc_id, fingerprint, smallest id in its near-duplicate cluster) per document."""
    fingerprints = [simhash(text) for _, text in documents]
    roots = find_connected_components(set(fingerprints), 2)
    cluster_ids = {}
    for (doc_id, _), fp in zip(documents, fingerprints):
        if doc_id is not None:
            cluster_ids[roots[fp]] = min(doc_id, cluster_ids.get(roots[fp], doc_id))
    return [
        (doc[0], fp, cluster_ids.get(roots[fp]))
        for doc, fp in zip(documents, fingerprints)
    ]


def find_periodic_runs(words, min_words=6, min_repeats=4):
    """Return the periodic runs as (start, length, period), and the words left after collapsing."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if pos + period - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, pos + period - start), period)
                start = pos + 1
    runs = tuple(
        sorted((*span, run_period) for span, run_period in period_by_span.items())
    )
    removed_positions = {
        pos
        for start, length, run_period in runs
        for pos in range(start + run_period, start + length)
    }
    retained_words = [
        word for pos, word in enumerate(words) if pos not in removed_positions
    ]
    return tuple(sorted(runs, key=lambda run: run[::2])), retained_words


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(fields):
    return sha256(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields)
    )


def build_merkle_tree(leaves, fan_out):
    """Return the Merkle root and each leaf's proof, as (left, right) siblings per level."""
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [
                sha256(*nodes[index : index + fan_out])
                for index in range(0, len(nodes), fan_out)
            ]
        )

    def iter_siblings(index):
        for nodes in levels[:-1]:
            group_start = index - index % fan_out
            yield tuple(nodes[group_start:index]), tuple(
                nodes[index + 1 : group_start + fan_out]
            )
            index //= fan_out

    return levels[-1][0], [tuple(iter_siblings(index)) for index in range(len(leaves))]


def manifest(rows, fan_out=3):
    """Yield (doc_id, source, leaf, subroot, root, proof) for each (doc_id, source, ...) row."""
    trees = {}
    for source in sorted({row[1] for row in rows}, key=lambda s: (s is not None, s)):
        entries = sorted(
            (r[0] is not None, r[0], merkle_leaf(r)) for r in rows if r[1] == source
        )
        trees[source] = entries, *build_merkle_tree(
            [leaf for *_, leaf in entries], fan_out
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in trees.values()], fan_out
    )
    for (source, (entries, subroot, proofs)), subroot_proof in zip(
        trees.items(), subroot_proofs
    ):
        for (_, doc_id, leaf), proof in zip(entries, proofs):
            yield doc_id, source, leaf, subroot, root, proof + subroot_proof
