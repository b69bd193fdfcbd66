"""Check the built-in queries on the sample corpus against SQL, brute force and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from loadcurve.llm import queries
from loadcurve.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import count_row_occurrences
from tests.llm.test_katz import ReferenceKatzModel
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def column(sample_dir):
    """Return a function that reads a sample table column into a dict keyed by ``doc_id``."""

    def read_column(table: str, column_name: str) -> dict:
        columns = pq.read_table(f"{sample_dir}/{table}.parquet").to_pydict()
        return dict(zip(columns["doc_id"], columns[column_name]))

    return read_column


@pytest.mark.parametrize("name", ["exact_copies", "license_scan", "katz_scores"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as db:
        db.create_function("crc32", lambda text: zlib.crc32(text.encode()), [str], int)
        db.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = db.sql(getattr(queries, f"{name.upper()}_SQL")).to_arrow_table()
    actual = (
        getattr(queries, name)(spark, sample_dir)
        .select(expected.schema.names)
        .toArrow()
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_license_scan_does_not_use_rdd_api(spark, sample_dir, column, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "rdd", property(lambda _: pytest.fail("made an RDD"))
    )
    assert queries.license_scan(spark, sample_dir).count() == len(
        column("documents", "text")
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, column):
    rows = queries.language_id(spark, sample_dir).collect()
    lang_labels = column("documents", "lang")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        fmean(row.lang_pred == lang_labels[row.doc_id] for row in rows if row.held_out)
        > 0.97
    )
    assert fmean(row.rejected for row in rows) < 0.02


def test_quality_classifier_is_accurate_on_held_out_documents(
    spark, sample_dir, column
):
    labels = column("labels", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in held_out_rows) > 0.9


@pytest.mark.parametrize("query", [queries.language_id, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, query
):
    for table, label_col, wrong_label in (
        ("documents", "lang", "'xx'"),
        ("labels", "quality", "1 - quality"),
    ):
        corrupted_label = expr(
            f"if(crc32(string(doc_id)) % 3 = 1, {wrong_label}, {label_col})"
        )
        corrupted_df = queries.read_corpus_table(spark, sample_dir, table).withColumn(
            label_col, corrupted_label
        )
        corrupted_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert count_row_occurrences(query(spark, str(tmp_path))) == count_row_occurrences(
        query(spark, sample_dir)
    )


def test_katz_scores_match_reference_model(spark, sample_dir, column):
    texts = column("documents", "text")
    reference_model = ReferenceKatzModel(
        [texts[n] for n in texts if zlib.crc32(b"%d" % n) % 7 != 2], order=3
    )
    expected = {
        doc_id: reference_model.row(doc_id, text)["score"]
        for doc_id, text in texts.items()
    }
    scores_df = queries.katz_scores(spark, sample_dir).select("doc_id", "score")
    assert dict(scores_df.collect()) == pytest.approx(expected)


def test_archived_pages_stores_duplicates_as_revisits(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")
    first_id_by_payload = {}
    expected = Counter()
    for page in pages.sort_by("page_id").to_pylist():
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *record] += 1
    assert count_row_occurrences(queries.archived_pages(spark, sample_dir)) == expected


def test_benchmark_overlap_matches_brute_force(spark, sample_dir, column):
    benchmark_items = zip(
        *pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values()
    )
    expected = Counter(
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force.compute_contamination(
            column("documents", "text").items(), benchmark_items
        )
    )
    assert (
        count_row_occurrences(queries.benchmark_overlap(spark, sample_dir)) == expected
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, column):
    expected = Counter(
        (*counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, _, kept_words in brute_force.repeats(
            column("documents", "text").items(), 35
        )
    )
    assert (
        count_row_occurrences(queries.repeated_passages(spark, sample_dir)) == expected
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, column):
    reference_rows = brute_force.near_copies([*column("documents", "text").items()])
    expected = Counter(
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in reference_rows
    )
    assert count_row_occurrences(queries.near_copies(spark, sample_dir)) == expected


def test_packed_pieces_cover_all_tokens_with_little_padding(spark, sample_dir, column):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in column("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    rows = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    num_sequences = len({row["sequence_id"] for row in rows})
    assert sum(row["length"] for row in rows) > 0.99 * 2048 * num_sequences
