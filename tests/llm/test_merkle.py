"""Tests for Merkle tree manifests. All documents are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, length, lit

from loadcurve.llm.merkle import (
    TreeShape,
    build_manifest,
    find_changed_documents,
    compute_root_from_proof,
    verify_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import edge_case_documents, count_row_occurrences

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def create_documents_df(spark, rows):
    conflicting_columns = (
        f"1 AS {name}" for name in ("tree", "hash", "row", "rank", "leaf", "position")
    )
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )


def generate_varied_size_sources():
    rng = random.Random(22)
    # The last two source names sort in opposite orders in UTF-8 and UTF-16.
    sources = [None, "", "-", "a", "B", "é", "c", "d", "e", "～", "😀"]
    sizes = [1, 2, 3, 4, 9, 10, 27, 28, 82, 730, 1]
    rows = [
        (
            rng.randrange(-999, 999),
            source,
            rng.choice([None, "", "-"]),
            rng.choice([None, 7]),
            "é",
        )
        for source, size in zip(sources, sizes)
        for _ in range(size)
    ]
    return rows + [
        (doc_id, "odd", "en", -1, text) for doc_id, text in edge_case_documents()
    ]


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, block_digits=2), TreeShape(2, block_digits=5)]
)
def test_manifest_matches_reference_merkle_tree(spark, many_partitions, shape):
    rows = generate_varied_size_sources()
    manifest_df = build_manifest(create_documents_df(spark, rows), shape=shape)
    manifest_df = manifest_df.where(
        compute_root_from_proof(col("leaf"), col("proof")) == col("root")
    )
    assert count_row_occurrences(manifest_df) == Counter(
        brute_force.manifest(rows, shape.fan_out)
    )


def test_root_equals_leaf_hash_for_single_5mb_row(spark):
    row = (1, None, None, None, "0 " * 2_500_000)
    leaf = brute_force.merkle_leaf(row)
    lengths_col = create_map("doc_id", length("text"))
    [actual] = build_manifest(
        create_documents_df(spark, [row]), lengths=lengths_col
    ).collect()
    assert actual == (1, {1: 5_000_000}, None, leaf, leaf, leaf, [])


def test_verifies_only_unchanged_rows_even_with_forged_manifest(spark):
    rows = [(n, "ab"[n % 2], "en", 3, "one") for n in range(7)]
    root = next(brute_force.manifest(rows))[4]
    changed_rows = [
        (0, "a", "en", 3, "two"),
        (1, "b", None, 3, "one"),
        (None, *rows[2][1:]),
    ]
    docs_df = create_documents_df(spark, [*changed_rows, rows[3], rows[4], rows[4]])
    forged_df = build_manifest(docs_df).withColumn("root", lit(root))
    result_df = verify_documents(
        docs_df, build_manifest(create_documents_df(spark, rows)).union(forged_df), root
    )
    assert count_row_occurrences(result_df) == Counter(
        zip([0, 1, None, 3, 4, 4], [False] * 3 + [True] * 3)
    )


def test_distinguishes_missing_duplicate_and_altered_rows(spark):
    rows = [(n, "a", "en", 3, "one") for n in (None, 0, 1, 2, 3, 4, 4)] + [
        (5, *[None] * 4)
    ]
    leaves = [(row[0], brute_force.merkle_leaf(row)) for row in rows]
    manifest_df = spark.createDataFrame(leaves, "doc_id bigint, leaf string")
    modified_rows = [(n, "a", "en", 3, "one") for n in (0, 2, 2, 3, 4, 9)] + [
        (5, None, None, None, "")
    ]
    assert set(
        count_row_occurrences(
            find_changed_documents(
                create_documents_df(spark, modified_rows), manifest_df
            )
        )
    ) == {
        (None, 0, 1, "removed"),
        (1, 0, 1, "removed"),
        (2, 1, 0, "added"),
        (4, 0, 1, "removed"),
        (5, 1, 1, "altered"),
        (9, 1, 0, "added"),
    }
    assert find_changed_documents(
        create_documents_df(spark, rows), manifest_df
    ).isEmpty()
    assert find_changed_documents(
        create_documents_df(spark, []), manifest_df.limit(0)
    ).isEmpty()


def test_manifest_plan_has_no_joins_and_one_shuffle_per_block_tier(spark):
    manifest_df = build_manifest(
        create_documents_df(spark, generate_varied_size_sources())
    )
    plan = manifest_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Python|Arrow", plan)
    assert plan.count("Exchange") == 3


def test_rejects_block_size_too_large_for_one_row():
    with pytest.raises(ValueError, match="65,536"):
        TreeShape(fan_out=16)


def test_empty_corpus(spark):
    assert build_manifest(create_documents_df(spark, [])).collect() == []
