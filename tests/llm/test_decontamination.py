from __future__ import annotations

import random
from collections import Counter

import pytest

from loadcurve.llm import decontamination
from loadcurve.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    plain_words,
    generate_prose,
    count_row_occurrences,
)

ITEMS_SCHEMA = "item_id bigint, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def test_contamination_matches_brute_force_search(spark):
    rng = random.Random(4)
    long_item = generate_prose(rng, 40)
    exact_item = generate_prose(rng, 13)
    short_items = ["Quux", "zor ba", "ka lo mi", "a b c d", "q w e r t"]
    texts = [long_item, exact_item, *short_items, "la " * 20]
    items = [*enumerate(texts, 5), (2, long_item), (5, long_item), (3, None), (4, "?!")]
    items += [(None, "no name"), (20, "日本語\u3000の 😀")]
    item_words = plain_words(long_item)
    overlapping_texts = [
        *(
            generate_prose(rng, rng.randrange(3)) + text + " " + generate_prose(rng, 2)
            for text in texts
        ),
        *(
            " - ".join(item_words[start : start + n])
            for start in (0, 9, 27)
            for n in (12, 13, 14)
        ),
        " ".join(item_words[:12] + ["changed"] + item_words[13:25]),
        " ".join(item_words[:7]),
        " ".join(item_words[7:15]),
        "la " * 50,
        "No Name",
        exact_item + "filler " * 247,
        exact_item + "filler " * 248,
    ]
    documents = [*enumerate(overlapping_texts), *edge_case_documents()]
    docs_df = create_documents_df(spark, documents)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    expected = list(brute_force.compute_contamination(documents, items))

    assert count_row_occurrences(
        find_contamination(docs_df, benchmark_df), *COLUMNS
    ) == Counter(expected)
    clean_rows = [
        (*doc, *CONFLICTING_COLUMNS)
        for doc, row in zip(documents, expected)
        if not row[-1]
    ]
    assert count_row_occurrences(drop_contaminated(docs_df, benchmark_df)) == Counter(
        clean_rows
    )


def test_lower_containment_threshold_tolerates_one_substitution_at_any_position(spark):
    words = "a b c d e f g h i j".split()
    variants = [" ".join([*words[:i], "x", *words[i + 1 :]]) for i in range(10)]
    docs_df = create_documents_df(spark, enumerate([*variants, "a b x d e f g x i j"]))
    benchmark_df = spark.createDataFrame([(1, " ".join(words))], ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, OverlapConfig(min_containment=0.75, shingle=2)
    )
    assert sorted(count_row_occurrences(result_df, "doc_id", "n_hit")) == [
        *((n, 10) for n in range(10)),
        (10, 0),
    ]


def test_handles_5mb_document_with_dense_matches(spark):
    docs_df = create_documents_df(spark, [(1, "0 " * 2_500_000 + "x " + "0 " * 13)])
    result_df = find_contamination(
        docs_df, spark.createDataFrame([(7, "0 " * 20)], ITEMS_SCHEMA)
    )
    spans = ((0, 2_500_000), (2_500_001, 2_500_014))
    assert count_row_occurrences(result_df) == {
        (1, 2_500_014, 2_500_013, spans, ("7",), True): 1
    }


def test_ngram_shared_by_many_items_is_verified_once(spark, monkeypatch):
    preamble = " ".join(f"w{i}" for i in range(40))
    match_counts = []
    items = [(n, f"{preamble} question{n}") for n in range(300)]
    documents = [(n, f"page{n} {preamble}") for n in range(300)]
    original_merged = decontamination._merged

    def spy(matches):
        match_counts.append(matches.count())
        return original_merged(matches)

    monkeypatch.setattr(decontamination, "_merged", spy)
    monkeypatch.setattr(decontamination, "BROADCAST_ROW_LIMIT", 0)
    result_df = find_contamination(
        create_documents_df(spark, documents),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    assert count_row_occurrences(result_df, *COLUMNS) == Counter(
        brute_force.compute_contamination(documents, items)
    )
    assert match_counts == [300 * 28]


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, documents, items):
    result_df = find_contamination(
        create_documents_df(spark, documents),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    assert count_row_occurrences(result_df, *COLUMNS) == Counter(
        brute_force.compute_contamination(documents, items)
    )
