from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from loadcurve.llm.components import EDGE_SCHEMA, connected_components
from loadcurve.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.brute_force import (
    near_copies,
    to_signed_int64,
    find_connected_components,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    generate_prose,
    count_row_occurrences,
)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_mask in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
        for flipped_bits in combinations(free_bits, radius):
            assert any(
                not any(mask >> bit & 1 for bit in flipped_bits) for mask in masks
            )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(1)
    base_fingerprint = 0xDEADBEEF12345678
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(2, 6)) for _ in range(500))
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = dict(
        link_fingerprints(fingerprints_df, radius=2, bucket_limit=8).collect()
    )
    assert actual == {
        a: b for a, b in find_connected_components(fingerprints, 2).items() if a != b
    }


def test_connected_components_handles_long_chains_and_large_stars(
    spark, many_partitions
):
    chain = random.Random(2).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(chain),
        *pairwise(range(100)),
        *((9000, n) for n in range(5000, 5300)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    components = [range(100), range(1000, 1200), [*range(5000, 5300), 9000]]
    result_df = connected_components(edges_df, links_per_task=80)
    assert count_row_occurrences(result_df) == {
        (node, component[0]): 1 for component in components for node in component[1:]
    }


def test_components_match_all_pairs_comparison(spark):
    rng = random.Random(3)
    originals = [generate_prose(rng, 400) for _ in range(10)]
    texts = [
        text + generate_prose(rng, extra_words)
        for text in originals
        for extra_words in (0, 0, 1, 2, 4, 8, 60)
    ]
    documents = [
        *enumerate(texts + [originals[0].upper()] * 40),
        *edge_case_documents(),
    ]
    expected = near_copies(documents)
    assert (
        len({component for *_, component in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 5
    )

    docs_df = create_documents_df(spark, documents)
    assert count_row_occurrences(find_near_duplicates(docs_df)) == Counter(expected)
    deduplicated_rows = [
        (*doc, *CONFLICTING_COLUMNS)
        for doc, row in zip(documents, expected)
        if row[0] == row[2]
    ]
    assert count_row_occurrences(drop_near_duplicates(docs_df)) == Counter(
        deduplicated_rows
    )


def test_handles_empty_corpus(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
