"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. The first four only filter rows and leave all columns
unchanged; the last returns the sequences. Every stage handles texts of any length without
truncation, ignores columns it does not reference, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.functions.frames import repartition_if_needed
from loadcurve.llm.decontamination import drop_contaminated
from loadcurve.llm.exact_dedup import drop_exact_duplicates
from loadcurve.llm.queries import (
    train_language_model,
    read_corpus_table,
    build_training_sequences,
)
from loadcurve.llm.settings import corpus_job
from loadcurve.llm.simhash import drop_near_duplicates
from loadcurve.llm.tables import settle
from loadcurve.storage.scratch import Workspace


@corpus_job
def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a known language.

    The model is trained on the ``lang`` labels. Rows with a null label are classified like any
    other, and if no language can be learned, every row is rejected. A tie between two languages
    is a rejection, and duplicate rows all get the same result.
    """
    return train_language_model(docs).drop_rejected(
        repartition_if_needed(docs, "doc_id")
    )


@corpus_job
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text counts as empty.

    Ties on id are broken by keeping the row that sorts last on the remaining columns.
    """
    return drop_exact_duplicates(docs)


@corpus_job
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster.

    All rows that share that id are kept.
    """
    return drop_near_duplicates(docs)


@corpus_job
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words are benchmark text. Null and empty texts are kept.

    Each row is evaluated on its own text, even if it is a duplicate or its id is null or shared.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@corpus_job
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences.

    A null or empty text yields only its end token. A long text is split into full sequences and a
    remainder. Chunks of equal length are placed in id order.
    """
    return build_training_sequences(repartition_if_needed(docs, "doc_id"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


@corpus_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents, materializing each stage's output as input for the next.

    A stage's output is deleted as soon as the next stage's output is written.
    """

    def run_stages(num_stages: int, workspace: Workspace | None) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        with Workspace(spark, f"before-{name}") as input_workspace:
            return settle(
                stage(spark, run_stages(num_stages - 1, input_workspace), sf_dir),
                workspace,
            )

    return run_stages(len(STAGES), None)
