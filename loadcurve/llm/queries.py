"""Predefined reports on the corpus in a data directory, each ``(spark, data_dir) -> DataFrame``.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``benchmark.parquet``
(``item_id``, ``text``), ``labels.parquet`` (``doc_id``, ``quality``) and ``pages.parquet``
(``page_id``, ``url``, ``html``). Reports return digests instead of full texts, so that runs are
cheap to compare. Reports that train a model hold out a fixed fraction of the documents and flag
them, so that accuracy can be measured.

Where a result, or some of its columns, can be expressed in SQL, an equivalent DuckDB query is
provided as ``<NAME>_SQL``. These require a ``crc32`` function to be registered in DuckDB.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    spark_partition_id,
    trim,
)

from loadcurve.functions.frames import repartition_if_needed
from loadcurve.llm.decontamination import find_contamination
from loadcurve.llm.exact_dedup import find_duplicates
from loadcurve.llm.katz import fit_katz
from loadcurve.llm.language_id import LanguageModel, fit_languages
from loadcurve.llm.license_scan import scan_licenses
from loadcurve.llm.license_templates import FAMILY_NAMES, TEMPLATES
from loadcurve.llm.packing import chunk_documents, pack_documents, place_pieces
from loadcurve.llm.periodic_runs import collapse_runs
from loadcurve.llm.quality import fit_quality
from loadcurve.llm.settings import corpus_job
from loadcurve.llm.simhash import find_near_duplicates
from loadcurve.llm.substring_dedup import remove_repeats
from loadcurve.llm.tokens import resolve_tokenizer_path
from loadcurve.llm.warc import read_pages, write_pages
from loadcurve.storage.scratch import Workspace

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use every core."""
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _repartition_natively(docs: DataFrame) -> DataFrame:
    """Like `repartition_if_needed`, but uses only the DataFrame API; costs a zero-column scan."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = docs.select(spark_partition_id()).distinct().count()
    return (
        docs.repartition(parallelism, "doc_id")
        if non_empty_partitions < parallelism
        else docs
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag rows where the id's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    row_fold = crc32(col("doc_id").cast("string")) % num_folds
    return row_fold.eqNullSafe(fold).alias("held_out")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identifier on the two thirds of ``docs`` that are not held out."""
    return fit_languages(docs.where(~_is_held_out(3, 1)))


@corpus_job
def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``score`` is the margin over the second-best language."""
    docs = read_documents(spark, data_dir)
    predictions = train_language_model(docs).identify(docs)
    renamed_cols = [col("language").alias("lang_pred"), col("margin").alias("score")]
    return predictions.select("doc_id", _is_held_out(3, 1), *renamed_cols, "rejected")


@corpus_job
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The ``base`` columns cover only `FAMILY_NAMES`."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    docs = _repartition_natively(read_corpus_table(spark, data_dir, "documents"))
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


LICENSE_SCAN_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, label, unnest(list_filter(
               range(len(words)), lambda i: words[i + 1 : i + len(name)] = name)) AS place
    FROM texts, (VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('cc-by', ['cc', 'by']),
                        ('apache', ['apache', 'license']), ('mit', ['mit', 'license'])
                ) AS families (label, name)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""


@corpus_job
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


@corpus_job
def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model, training_scores = fit_katz(docs.where(~held_out))
    return training_scores.unionByName(model.score(docs.where(held_out))).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.training_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        model.perplexity(),
    )


KATZ_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') || ['the end']) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out FROM documents)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


@corpus_job
def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and pack them into padded token id sequences; see `pack_documents`."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


@corpus_job
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each chunk's position in `build_training_sequences` output and its token checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens")
    return place_pieces(chunks, SEQUENCE_TOKENS)


def _kept_words_digest() -> Column:
    """Return the SHA-256 of the words in ``kept_text``, joined by single spaces."""
    single_spaced = regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return sha2(trim(single_spaced), 256)


@corpus_job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as repeats and a digest of the kept text."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _kept_words_digest().alias("kept_sha256")
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and run and collapsed-text digests.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """
    longest_run = expr(
        "array_min(transform(runs, run -> struct(-run.length, run))).run"
    )
    run_lines = expr(
        r"transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    )
    return collapse_runs(docs).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        floor(1000 * longest_run["length"] / longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        _kept_words_digest().alias("collapsed_sha256"),
    )


@corpus_job
def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and list their records.

    Without ``out_dir``, the archives are kept only for the lifetime of the application.
    """
    warc_dir = out_dir or Workspace(spark, "warc").new_path()
    write_pages(
        repartition_if_needed(read_corpus_table(spark, data_dir, "pages"), "page_id"),
        warc_dir,
    )
    return read_pages(spark, warc_dir).drop("url", "html")


@corpus_job
def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


@corpus_job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = fit_quality(docs, labels.select("doc_id", col("quality").alias("label")))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)
