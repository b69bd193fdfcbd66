from __future__ import annotations

import random
from collections import Counter

import pytest

from loadcurve.llm.blocks import PartitionSizing
from loadcurve.llm.substring_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_prose,
    split_at_spaces,
    count_row_occurrences,
)


def generate_duplicate_passages(window):
    """Generate duplicate passages below, at and above the window size, at every anchor offset."""
    rng = random.Random(window)
    texts = ["la " * 100, generate_prose(rng, window + 5) * 2]
    for offset in range(window):
        for length in (window - 1, window, window + 7):
            passage = generate_prose(rng, length)
            texts += [
                generate_prose(rng, offset) + passage,
                generate_prose(rng, 3) + passage + generate_prose(rng, offset),
            ]
    shared_passage = generate_prose(rng, 2 * window)
    texts += [
        generate_prose(rng, rng.randrange(20)) + shared_passage for _ in range(100)
    ]
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(
    ("window", "sizing"),
    [(35, PartitionSizing()), (8, PartitionSizing(block_bytes=20_000, max_fan=3))],
    ids=["direct", "through relays"],
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, sizing):
    documents = generate_duplicate_passages(window)
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(
                position for start, end in row.repeats for position in range(start, end)
            ),
            tuple(split_at_spaces(row.kept_text)),
        )
        for row in remove_repeats(
            create_documents_df(spark, documents), window, sizing
        ).collect()
    )
    assert actual == Counter(brute_force.repeats(documents, window))


def test_preserves_whitespace_and_document_boundaries(spark):
    documents = [(1, " a\tb  x y z\nc\n\nd"), (2, "e x y z"), (3, "f x"), (4, "y z g")]
    result_df = remove_repeats(
        create_documents_df(spark, documents).coalesce(1), window=3
    )
    assert sorted(
        count_row_occurrences(result_df, "doc_id", "repeats", "kept_text")
    ) == [
        (1, ((2, 5),), " a\tb  c\n\nd"),
        (2, ((1, 4),), "e "),
        (3, (), "f x"),
        (4, (), "y z g"),
    ]


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, documents):
    result_df = remove_repeats(create_documents_df(spark, documents))
    assert list(count_row_occurrences(result_df)) == [(1, 0, 0, (), "")] * len(
        documents
    )
