from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcurve.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from loadcurve.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    count_row_occurrences,
)

DOCUMENTS = [
    *((n, "the hot text" if n % 3 == 0 else f"text {n % 700}") for n in range(1000)),
    (1000, "The hot text"),
    (1001, "the hot text "),
    *edge_case_documents(),
]


def groups():
    """Map each text to the doc_id retained after deduplication and its row count."""
    ids_by_text = defaultdict(list)
    for doc_id, text in DOCUMENTS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize(
    "filter_bytes", [MAX_FILTER_BYTES, 16], ids=["roomy", "overfull"]
)
def test_assigns_each_row_to_its_duplicate_group(spark, filter_bytes):
    expected, groups_by_text = Counter(), groups()
    for doc_id, text in DOCUMENTS:
        keep_id, group_size = groups_by_text[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected[doc_id, keep_id, group_size, doc_id == keep_id, digest] += 1
    assert (
        count_row_occurrences(
            find_duplicates(create_documents_df(spark, DOCUMENTS), filter_bytes)
        )
        == expected
    )


def test_keeps_one_row_per_text_with_all_columns(spark):
    deduped_df = drop_exact_duplicates(create_documents_df(spark, DOCUMENTS)).fillna(
        {"text": ""}
    )
    assert count_row_occurrences(deduped_df) == {
        (keep_id, text, *CONFLICTING_COLUMNS): 1
        for text, (keep_id, _) in groups().items()
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(110_000, numPartitions=4).selectExpr(
        "xxhash64(id % 100000) AS hash"
    )
    maybe_duplicate = build_duplicate_filter(hashes_df).may_hold(
        np.array(hashes_df.toArrow()["hash"])
    )
    assert maybe_duplicate[:10_000].all()
    assert maybe_duplicate[10_000:100_000].mean() < 0.01


def test_empty_corpus(spark):
    assert find_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_breaks_id_and_text_ties_using_remaining_columns(spark):
    for sources in ("abc", "cab"):
        docs_df = create_documents_df(spark, [(1, "same")] * 3, source=[*sources])
        assert count_row_occurrences(drop_exact_duplicates(docs_df), "source") == {
            ("c",): 1
        }


def test_does_not_modify_session_config(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"set {args}")
    )
    assert (
        drop_exact_duplicates(create_documents_df(spark, [(1, "a"), (2, "a")])).count()
        == 1
    )
