"""Tests for periodic run detection and collapsing. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from loadcurve.llm.periodic_runs import RepetitionConfig, collapse_runs
from loadcurve.llm.re_pair import re_pair
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    split_at_spaces,
    count_row_occurrences,
)


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate words with repeats nested ``depth`` levels deep, sliced at random offsets."""
    if not depth:
        return rng.choices("abcA", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[rng.randrange(len(unit)) : rng.randint(len(unit), 7 * len(unit))]


def edge_case_texts() -> list[str]:
    rng, fibonacci = random.Random(20), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] * 3 + fibonacci[-2])
    word_sequences = [
        *(rng.choices("ab", k=rng.randrange(200)) for _ in range(150)),
        *(
            generate_nested_repeats(rng, rng.randint(1, 3))
            + generate_nested_repeats(rng, 1)
            for _ in range(300)
        ),
        *("a" * length for length in range(1, 20)),
        *(("abcdefg" * 5)[:length] for length in range(26, 31)),
        fibonacci[-1],
        # Thue-Morse sequence: distinct substrings collide under polynomial hashing.
        [str(number.bit_count() % 2) for number in range(4200)],
    ]
    return [" ".join(words) for words in word_sequences]


@pytest.mark.parametrize("limits", [(6, 4), (1, 4), (25, 5)])
def test_runs_match_brute_force(spark, limits):
    documents = [
        *enumerate(edge_case_texts()),
        *(doc for doc in edge_case_documents() if doc[0] != -4),
    ]
    expected = Counter()
    for doc_id, text in documents:
        words = split_at_spaces(text)
        runs, kept_words = brute_force.find_periodic_runs(words, *limits)
        expected[
            doc_id, len(words), len(words) - len(kept_words), runs, tuple(kept_words)
        ] += 1
    actual = count_row_occurrences(
        collapse_runs(create_documents_df(spark, documents), RepetitionConfig(*limits))
    ).elements()
    assert (
        Counter((*row[:-1], tuple(split_at_spaces(row[-1]))) for row in actual)
        == expected
    )


def test_preserves_whitespace_and_document_boundaries(spark):
    texts = [" go\n\n" + "on and\t" * 5 + "on\nend ", "x x x", "x x x x", None]
    assert sorted(
        count_row_occurrences(
            collapse_runs(create_documents_df(spark, enumerate(texts)).coalesce(1))
        )
    ) == [
        (0, 13, 9, ((1, 11, 2),), " go\n\non and\nend "),
        (1, 3, 0, (), "x x x"),
        (2, 4, 0, (), "x x x x"),
        (3, 0, 0, (), ""),
    ]


def test_handles_five_megabyte_documents(spark):
    unit = " ".join(map(str, range(180_000)))
    docs_df = create_documents_df(
        spark, enumerate(["0 " * 2_500_000, f"go {unit} {unit} {unit} {unit} 0 stop"])
    )
    assert count_row_occurrences(collapse_runs(docs_df), "runs", "kept_text") == {
        (((0, 2_500_000, 1),), "0 "): 1,
        (((1, 720_001, 180_000),), f"go {unit} stop"): 1,
    }


def test_re_pair_replaces_most_frequent_pair_until_none_repeats():
    rng = random.Random(21)
    for _ in range(60):
        ids = np.array(
            [
                ord(word)
                for word in generate_nested_repeats(rng, 2) + rng.choices("abc", k=80)
            ]
        )
        grammar = re_pair(ids, np.zeros_like(ids))
        rule_positions = np.split(grammar.positions, np.cumsum(grammar.uses))
        pending_rules = {
            (left, size, *starts)
            for left, size, starts in zip(grammar.left, grammar.size, rule_positions)
        }
        symbols = dict(enumerate(ids.tolist()))
        while True:
            pairs, boundaries = {}, [*symbols, len(ids)]
            for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:]):
                pair = symbols[start], symbols[middle]
                entry = pairs.setdefault(pair, [middle - start, end - start])
                entry += (
                    [start]
                    if len(entry) == 2 or entry[-1] + end - start <= start
                    else []
                )
            if (max_entry_len := max(map(len, pairs.values()))) < 4:
                break
            rule = min(
                pending_rules.intersection(
                    tuple(x) for x in pairs.values() if len(x) == max_entry_len
                )
            )
            pending_rules.remove(rule)
            for start in rule[2:]:
                symbols[start] = symbols[start], symbols.pop(start + rule[0])
        assert [len(rule) for rule in pending_rules] == [3] * (len(symbols) - 1)


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="four repeats"):
        RepetitionConfig(min_repeats=3)


def test_handles_empty_corpus(spark):
    assert collapse_runs(create_documents_df(spark, [])).collect() == []
