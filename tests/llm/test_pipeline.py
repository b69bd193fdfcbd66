"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loadcurve.llm.tables import settle
from loadcurve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_prose,
    count_row_occurrences,
)


def write_input_tables(spark, data_dir, documents, benchmark_items):
    # Leave the gibberish unlabeled so the language ID model is not trained on it.
    langs = [None if doc_id in (2, 10) else "ka" for doc_id, _ in documents]
    create_documents_df(spark, documents, lang=langs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(14)
    exact_dup_text = generate_prose(rng, 100)
    near_dup_text = generate_prose(rng, 3000)
    benchmark_text = generate_prose(rng, 20)
    documents = [
        (1, generate_prose(rng, 100)),
        (2, generate_prose(rng, 500) + benchmark_text),
        (10, "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=3000))),
        (20, exact_dup_text),
        (21, exact_dup_text),
        (30, near_dup_text),
        (31, near_dup_text + "ka"),
        (40, generate_prose(rng, 100) + benchmark_text),
        *edge_case_documents()[:10],
    ]
    return write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents, [(1, benchmark_text)]
    )


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = settle(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes and count_row_occurrences(
            filtered_df
        ) <= count_row_occurrences(docs_df)
        dropped_ids[name] = {
            row[0]
            for row in count_row_occurrences(docs_df)
            - count_row_occurrences(filtered_df)
        }
        docs_df = filtered_df
    assert dropped_ids == {
        "language_id": {10, -1, -2, -3, None},
        "exact_dedup": {20, -5},
        "near_dedup": {31},
        "decontamination": {40},
    }


def test_retained_documents_round_trip_through_padded_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in count_row_occurrences(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    ):
        if text and doc_id in (1, 2, 21, 30, -4, -5, -6, None):
            ids = (*tokenizer.encode(text, add_special_tokens=False).ids, 1)
            expected.update(
                (doc_id, start, ids[start : start + 2048])
                for start in range(0, len(ids), 2048)
            )

    actual = Counter()
    for row in corpus_pipeline.run(spark, folder).collect():
        boundaries = [*row.offsets, row.n_tokens]
        pieces = (
            tuple(row.input_ids[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        )
        actual.update(zip(row.doc_ids, row.starts, pieces))
        padding = 0 if row.n_tokens.bit_count() == 1 else 2048 - row.n_tokens
        assert row.input_ids[row.n_tokens :] == [0] * padding
    assert actual == expected


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
