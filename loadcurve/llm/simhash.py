"""Near-duplicate detection by SimHash, with covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed by their masked bits under a small set of masks. For any ``radius`` bits,
at least one mask excludes them all, so two fingerprints within that Hamming distance are guaranteed
to share a bucket. Oversized buckets are split recursively on their remaining bits, which bounds the
work per bucket without missing any matches.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, explode, expr, lit, size

from loadcurve.functions.frames import broadcast_if_small, salted_join, union_all
from loadcurve.llm.batches import Columns, map_batches, map_texts
from loadcurve.llm.components import EDGE_SCHEMA, Forest, connected_components
from loadcurve.llm.tables import document_key, settle, exclude_documents
from loadcurve.llm.words import encode_utf8
from loadcurve.storage.scratch import Workspace

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_BUCKET_COLUMNS = ["mask", "masked"]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute each text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        lambda texts: [
            _fingerprint(data, shingle_words) for data in encode_utf8(texts)
        ],
        "bigint",
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed masks containing ``fixed_bits``; any ``radius`` other bits are absent from one.

    Each free bit and each mask is assigned a non-zero vector of ``radius + 1`` bits. A mask
    includes the bits whose vector has an odd dot product with the mask's vector. Any ``radius``
    vectors are orthogonal to some non-zero vector, whose mask therefore excludes all of those bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        -(2**63) if bit == 63 else 2**bit
        for bit in range(64)
        if not fixed_bits >> bit & 1
    ]
    bit_vectors = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(free_bits)
    ]
    return [
        fixed_bits
        | sum(
            bit for bit, vector in bit_vectors if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def _link_within_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    """Return enough edges to connect all same-bucket fingerprints within ``radius`` bits."""

    def find_edges(batch: pa.RecordBatch) -> Columns:
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints = batch["members"].flatten().to_numpy()
        ends = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(fingerprints))
        forest = Forest(fingerprints)
        for offset in range(1, sizes.max()):
            left = left[left + offset < ends[left]]
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            forest.link(left[distances <= radius], left[distances <= radius] + offset)
        return forest.stars()

    grouped = buckets.groupBy(*_BUCKET_COLUMNS).agg(
        collect_list("fingerprint").alias("members")
    )
    return map_batches(
        grouped.where(size("members") > 1).select("members"), find_edges, EDGE_SCHEMA
    )


def _assign_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Explode each fingerprint into one row per mask, with its masked bits as the bucket key."""
    exploded = members.select(
        "fingerprint", explode(masks.cast("array<bigint>")).alias("mask")
    )
    return exploded.withColumn("masked", expr("fingerprint & mask"))


def _split_oversized_buckets(
    members: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Re-bucket the members of oversized buckets using masks that extend their current mask."""
    refined_masks = pa.table(
        {"mask": masks, "finer": [covering_masks(radius, mask) for mask in masks]}
    )
    refined_masks = members.sparkSession.createDataFrame(refined_masks)
    refined_masks = broadcast_if_small(refined_masks, len(masks) * 2 ** (radius + 1))
    # Deduplicate, since different masks can be extended to the same mask.
    return _assign_buckets(members.join(refined_masks, "mask"), col("finer")).distinct()


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 256
) -> DataFrame:
    """Return the `connected_components` of distinct ``fingerprint``s within ``radius`` bits."""
    if not 1 <= 2**radius <= bucket_limit:
        raise ValueError(
            "the radius must be at least 0, and at most log2(bucket_limit)"
        )
    buckets = _assign_buckets(fingerprints, lit(covering_masks(radius)))
    edges = []
    with Workspace(fingerprints.sparkSession, "simhash-buckets") as workspace:
        while True:
            sizes = buckets.groupBy(*_BUCKET_COLUMNS).count()
            oversized = settle(
                sizes.where(col("count") > bucket_limit).drop("count"), workspace
            )
            oversized_per_mask = dict(oversized.groupBy("mask").count().collect())
            oversized = broadcast_if_small(oversized, sum(oversized_per_mask.values()))
            edges.append(
                _link_within_buckets(
                    buckets.join(oversized, _BUCKET_COLUMNS, "left_anti"), radius
                )
            )
            if not oversized_per_mask:
                # Materialise first, since a retried task may emit different but equivalent edges.
                return connected_components(settle(union_all(edges), workspace))
            members = settle(
                buckets.join(oversized, _BUCKET_COLUMNS, "left_semi"), workspace
            )
            buckets = _split_oversized_buckets(
                members, sorted(oversized_per_mask), radius
            )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    doc_fingerprints = settle(docs.select(document_key(), fingerprint_col))
    with Workspace(docs.sparkSession, "fingerprints") as workspace:
        fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first_id")
        )
        fingerprints = settle(fingerprints, workspace)
        roots = link_fingerprints(fingerprints.select("fingerprint"), radius).toDF(
            "fingerprint", "root"
        )
        with_roots = fingerprints.join(roots, "fingerprint", "left")
        with_roots = settle(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    with_components = salted_join(
        with_roots, component_ids, ["root"], salt_by="fingerprint"
    )
    joined = salted_join(
        doc_fingerprints, with_components, ["fingerprint"], salt_by="document"
    )
    return joined.select("document", "document.doc_id", "fingerprint", "component_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, `fingerprint` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are linked, with no special case for 0.
    ``component_id`` is the smallest id in the row's connected component, or null if all are null.
    """
    return _assign_components(docs, shingle_words, radius).drop("document")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the rows with the smallest id in each component, including all rows sharing that id."""
    components = _assign_components(docs, shingle_words, radius)
    return exclude_documents(
        docs, components.where(~col("doc_id").eqNullSafe(col("component_id")))
    )
