"""Merkle manifest of a corpus: a root hash over all rows and an inclusion proof for each row.

Each source has a tree over its rows, and the source roots are the leaves of a top-level tree. The
digits of a leaf's rank, in base fan-out, encode its path from the root. A tree is built by
aggregating over one digit at a time, nesting the children in each node, and proofs are generated by
exploding the nodes again. This avoids joining proofs back to their leaves.

Nesting is limited to a few digits, so each row holds a bounded *block* of leaves regardless of the
size of its source. Block roots are aggregated recursively, and each block root's proof is unioned
back in as an extra row in that block's group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
)

from loadcurve.functions.frames import salted_join
from loadcurve.functions.logic import case_when
from loadcurve.llm.tables import with_row_index, settle

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Sibling hashes at each level, ordered from the node up to the root.
_PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fan_out`` children per node and ``block_digits`` levels per block.

    Block size does not affect the results.
    """

    fan_out: int = 3
    block_digits: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not 1 < self.fan_out**self.block_digits <= 2**16:
            raise ValueError(
                "a node needs two children or more, and a block 2 to 65,536 leaves"
            )

    def digits(self, n_leaves: int) -> int:
        """Return the number of base-``fan_out`` digits needed to rank ``n_leaves`` (at least 1)."""
        return (
            1
            if n_leaves <= self.fan_out
            else 1 + self.digits(-(-n_leaves // self.fan_out))
        )


def leaf_hash(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the SHA-256 of ``fields``, each as ``<UTF-8 byte length>:<text>`` or ``-`` if null."""

    def encode_field(field: Column | str) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        length_prefixed = concat(octet_length(text).cast("string"), lit(":"), text)
        return coalesce(length_prefixed, lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from ``leaf`` and the sibling hashes in ``proof``."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        children = concat(siblings["left"], array(node), siblings["right"])
        return sha2(array_join(children, ""), 256)

    return aggregate(proof, leaf, hash_parent)


def _aggregate_blocks(df: DataFrame, n_digits: int, fan_out: int) -> DataFrame:
    """Aggregate each ``tree`` and ``block`` into one nested ``node``, preserving its ``top``."""
    digit_cols = [f"digit_{level}" for level in range(n_digits)]
    df = df.selectExpr(
        "tree",
        f"rank div {fan_out**n_digits} AS block",
        *(
            f"rank div {fan_out**level} % {fan_out} AS {name}"
            for level, name in enumerate(digit_cols)
        ),
        "node",
        "top",
    ).repartition("tree", "block")
    for level, digit_col in enumerate(digit_cols):
        parent_keys = ["block", *digit_cols[level + 1 :]]
        non_null_nodes = (
            f"collect_list(if(isnull(node), NULL, struct({digit_col} AS digit, node)))"
        )
        sorted_nodes = (
            f"array_sort({non_null_nodes}, (a, b) -> int(a.digit - b.digit)).node"
        )
        df = df.groupBy("tree", *parent_keys).agg(
            expr(sorted_nodes).alias("children"),
            first("top", ignorenulls=True).alias("top"),
        )
        # A single node in a level's first group is the root, so it is not hashed again.
        is_root = f"{' + '.join(parent_keys)} = 0 AND size(children) = 1"
        digest = (
            f"if({is_root}, children[0].hash, sha2(array_join(children.hash, ''), 256))"
        )
        node = f"struct({digest} AS hash, {is_root} AS above_root, children) AS node"
        df = df.selectExpr("tree", *parent_keys, node, "top")
    return df


def _explode_blocks(blocks: DataFrame, n_digits: int) -> DataFrame:
    """Explode blocks into leaves, prepending each leaf's siblings to its block root's proof."""
    left = "slice(hashes, 1, place)"
    right = "slice(hashes, place + 2, size(hashes))"
    proof = f"if(node.above_root, proof, array(struct({left} AS left, {right} AS right)) || proof)"
    child_with_proof = f"struct(child AS node, {proof} AS proof)"
    children = f"transform(node.children, (child, place) -> {child_with_proof})"
    df = blocks.select("tree", "top.*", "node")
    for _ in range(n_digits):
        df = df.withColumn("hashes", col("node.children.hash"))
        df = df.selectExpr("tree", "subroot", "root", f"inline({children})")
    return df


def _add_proofs(
    leaves: DataFrame,
    n_digits: int,
    shape: TreeShape,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``.

    Each leaf has a ``tree`` and a ``node`` struct with a ``hash`` and a ``rank`` of ``n_digits``
    digits. ``add_root_proofs`` adds the same columns to the tree roots.
    """
    if not n_digits:
        return add_root_proofs(leaves)
    block_digits = min(n_digits, shape.block_digits)
    leaf_rows = leaves.selectExpr("tree", "node.rank", "node", "NULL AS top")
    block_roots = _aggregate_blocks(leaf_rows, block_digits, shape.fan_out)
    block_roots = settle(
        block_roots.selectExpr("tree", "struct(node.hash, block AS rank) AS node")
    )
    block_proofs = _add_proofs(
        block_roots, n_digits - block_digits, shape, add_root_proofs
    ).selectExpr(
        "tree",
        f"node.rank * {shape.fan_out**block_digits}",
        "NULL",
        "struct(subroot, root, proof)",
    )
    return _explode_blocks(
        _aggregate_blocks(leaf_rows.union(block_proofs), block_digits, shape.fan_out),
        block_digits,
    )


def _add_source_proofs(
    subroots: DataFrame, n_sources: int, shape: TreeShape
) -> DataFrame:
    """Apply `_add_proofs` to the source roots, which are the leaves of the top-level tree."""

    def add_empty_proof(root_df: DataFrame) -> DataFrame:
        empty_proof = f"CAST(array() AS {_PROOF_TYPE}) AS proof"
        return root_df.selectExpr(
            "*", "node.hash AS subroot", "node.hash AS root", empty_proof
        )

    leaves = with_row_index(subroots, ["tree.source"], "rank")
    leaves = leaves.selectExpr(
        "'all' AS tree", "struct(node.hash, rank, tree AS below) AS node"
    )
    return _add_proofs(
        leaves, shape.digits(n_sources), shape, add_empty_proof
    ).selectExpr(
        "node.below AS tree",
        "struct(0L AS rank) AS node",
        "node.hash AS subroot",
        "root",
        "proof",
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = FIELDS,
    shape: TreeShape = TreeShape(),
    **extra_columns: Column,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    A leaf is the `leaf_hash` of ``fields``, so null, empty and ``-`` all hash differently, and
    texts are never truncated. Within a source, leaves are sorted by ``doc_id`` (nulls first) and
    then by hash; duplicate rows are separate leaves. Each group of ``shape.fan_out`` nodes,
    including a final partial group, is replaced by the SHA-256 of its concatenated hex digests
    until one node remains: the source's ``subroot``. Subroots are sorted by source (nulls first)
    and combined into ``root`` in the same way.

    ``proof`` holds the ``left`` and ``right`` siblings at each level from the leaf up; see
    `compute_root_from_proof`. ``extra_columns`` are small values to add to each output row. Other
    columns are ignored, and empty input gives empty output. Texts are read once and never shuffled.
    """
    extra_fields = (column.alias(name) for name, column in extra_columns.items())
    hashed = docs.select(
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("source")).alias("tree"),
        leaf_hash(fields).alias("hash"),
        struct("doc_id", *extra_fields).alias("row"),
    )
    hashed = with_row_index(
        settle(hashed), ["tree.source", "row.doc_id", "hash"], "position"
    )
    sources = hashed.groupBy("tree").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    sources = settle(sources)
    n_sources, max_leaves = sources.agg(count("*"), F.max("n")).first()
    leaves = salted_join(hashed, sources, ["tree"], salt_by="position", salts=32)
    leaves = leaves.withColumn("rank", col("position") - col("first"))
    leaves = settle(leaves.selectExpr("tree", "struct(hash, rank, row) AS node"))

    with_proofs = _add_proofs(
        leaves,
        shape.digits(max_leaves or 0),
        shape,
        lambda roots: _add_source_proofs(roots, n_sources, shape),
    )
    return with_proofs.selectExpr(
        "node.row.*", "tree.source", "node.hash AS leaf", "subroot", "root", "proof"
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str] = FIELDS,
) -> DataFrame:
    """Return ``doc_id`` and a ``verified`` flag for each row of ``docs``.

    A row is verified if ``manifest`` has a proof linking its current hash to the trusted ``root``.
    The manifest itself need not be trusted.
    """
    valid_leaves = manifest.where(
        compute_root_from_proof(col("leaf"), col("proof")) == root
    )
    valid_leaves = valid_leaves.select("leaf", lit(True).alias("verified")).distinct()
    df = docs.select("doc_id", leaf_hash(fields).alias("leaf"))
    df = salted_join(df, valid_leaves, ["leaf"], salt_by="doc_id", how="left", salts=1)
    return df.select("doc_id", isnotnull("verified").alias("verified"))


def find_changed_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[Column | str] = FIELDS
) -> DataFrame:
    """Diff ``docs`` against a trusted ``manifest``; the result is empty if they match.

    Inclusion proofs cannot detect missing or duplicated rows. This returns each affected
    ``doc_id`` with ``rows_added``, ``rows_removed`` and ``change``: ``added``, ``removed`` or, if
    both, ``altered``. Duplicate rows are counted, null ids are treated as one id, and columns not
    in ``fields`` are ignored. Only per-hash counts are shuffled.
    """
    current = docs.select(
        "doc_id", leaf_hash(fields).alias("leaf"), lit(1).alias("surplus")
    )
    leaves = current.union(manifest.select("doc_id", "leaf", lit(-1))).groupBy(
        "doc_id", "leaf"
    )
    deltas = leaves.agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")
    changes = deltas.groupBy("doc_id").agg(
        expr("sum(greatest(surplus, 0)) AS rows_added"),
        expr("sum(greatest(-surplus, 0)) AS rows_removed"),
    )
    cases = (col("rows_removed") == 0, "added"), (col("rows_added") == 0, "removed")
    return changes.withColumn("change", case_when(*cases, otherwise="altered"))
