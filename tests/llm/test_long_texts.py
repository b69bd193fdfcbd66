"""Tests for operators and pipeline stages on two synthetic 5 MB texts, one varied and one repetitive."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from loadcurve.llm.chat_windows import audit_windows, format_conversations
from loadcurve.llm.katz import fit_katz
from loadcurve.llm.license_scan import scan_licenses
from loadcurve.llm.quality import fit_quality
from loadcurve.llm.substring_dedup import remove_repeats
from loadcurve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import create_documents_df, generate_prose, count_row_occurrences

VARIED_WORDS, SAME_WORDS = 800_000, 1_700_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("long")
    texts = [
        generate_prose(random.Random(40), VARIED_WORDS - 2) + "MIT License",
        "ka " * SAME_WORDS,
    ]
    create_documents_df(spark, enumerate(texts), lang=["ka"] * 2).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.sql("SELECT 1 item_id, 'mit license' text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").repartitionByRange(
        2, "doc_id"
    )


def test_filtering_stages(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        retained_ids = {
            doc_id
            for (doc_id,) in count_row_occurrences(stage(spark, docs, folder), "doc_id")
        }
        assert retained_ids >= ({0} if name == "language_id" else {0, 1})


def test_packing_stage(spark, docs, folder):
    sequences_df = corpus_pipeline.packing(spark, docs, folder)
    full_sequences_df = sequences_df.where("n_tokens = 2048 AND doc_ids = array(1L)")
    assert full_sequences_df.count() == SAME_WORDS // 2048


def test_license_scan(docs):
    actual = count_row_occurrences(scan_licenses(docs), "n_words", "matches.start")
    assert actual == {(VARIED_WORDS, (VARIED_WORDS - 2,)): 1, (SAME_WORDS, ()): 1}


def test_substring_dedup(docs):
    actual = count_row_occurrences(remove_repeats(docs), "n_words", "n_removed")
    assert actual == {(VARIED_WORDS, 0): 1, (SAME_WORDS, SAME_WORDS): 1}


def test_katz_scores(docs):
    assert count_row_occurrences(fit_katz(docs)[1], "n_known") == {
        (VARIED_WORDS + 1,): 1,
        (SAME_WORDS + 1,): 1,
    }


def test_quality_scores(docs):
    model = fit_quality(
        docs, docs.selectExpr("doc_id", "1 - doc_id AS label"), epochs=2
    )
    assert [row.score > 0.5 for row in sorted(model.score(docs).collect())] == [
        True,
        False,
    ]


def test_chat_windows(docs):
    turns_df = docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'assistant' AS role", "text"
    )
    audit_df = audit_windows(
        format_conversations(turns_df, resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    assert count_row_occurrences(audit_df, "loss_sha256") == count_row_occurrences(
        docs.selectExpr("sha2(text, 256)")
    )
