"""Two-pass exact text deduplication using a Bloom filter.

The first pass builds a filter of the hashes that may occur more than once. The second shuffles only
the rows that match the filter and compares them by SHA-256. All other rows are guaranteed unique
and skip the shuffle. A saturated filter shuffles more rows but does not change the result.

Texts are compared without normalization, and null is treated as empty. Among duplicates, the row
with the largest ``doc_id`` is kept; a null id sorts below any other.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from loadcurve.functions.frames import keep_last, salted_join
from loadcurve.llm.batches import text_or_empty
from loadcurve.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from loadcurve.llm.tables import settle
from loadcurve.storage.scratch import Workspace


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _may_be_duplicate(hashes: DataFrame, hash_col: Column, filter_bytes: int) -> Column:
    """Return a boolean column indicating whether ``hash_col`` may occur more than once in ``hashes``."""
    duplicate_filter = build_duplicate_filter(hashes, filter_bytes)

    @arrow_udf("boolean")
    def might_contain(values: pa.Array) -> pa.Array:
        return pa.array(duplicate_filter.may_hold(values.to_numpy()))

    return might_contain(hash_col)


def find_duplicates(docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``kept`` is true when ``doc_id`` equals the group's ``keep_id``, so rows with the same id and
    text get the same result. The broadcast filter is limited to ``filter_bytes``.
    """
    hashed_docs = settle(
        docs.select("doc_id", xxhash64(text_or_empty()).alias("hash"), _text_digest())
    )
    is_candidate = _may_be_duplicate(hashed_docs, col("hash"), filter_bytes)
    candidates = hashed_docs.where(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singleton_cols = {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    with_groups = salted_join(candidates, groups, ["digest"], salt_by="doc_id")
    return with_groups.unionByName(
        hashed_docs.where(~is_candidate).withColumns(singleton_cols)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per distinct text.

    Ties on ``doc_id`` are broken by keeping the row whose other columns sort last as JSON.
    """
    text_hash = xxhash64(text_or_empty())
    with Workspace(docs.sparkSession, "text-hashes") as workspace:
        hashes = settle(docs.select(text_hash.alias("hash")), workspace)
        is_candidate = _may_be_duplicate(hashes, text_hash, filter_bytes)
    candidates = docs.where(is_candidate).select(
        struct("*").alias("row"), "doc_id", _text_digest()
    )
    candidates = candidates.withColumn("others", to_json(col("row").dropFields("text")))
    deduplicated = keep_last(candidates, ["digest"], ["doc_id", "others"]).select(
        "row.*"
    )
    return docs.where(~is_candidate).union(deduplicated)
