"""Detect licence names and notices by diagonal voting, using only DataFrame operations.

Each rolling word k-gram of a text is joined on its hash to its positions in the templates. A hit
votes for a *diagonal* (text position minus template position), the implied start of the template.
An inserted or deleted word shifts later votes to an adjacent diagonal, so nearby diagonals are
merged into a band. In each band with enough votes, every candidate span is verified by its
word-level edit distance to the template, and the closest span is selected.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    first,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    levenshtein,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from loadcurve.functions.frames import broadcast_if_small, with_columns_evaluated_once
from loadcurve.llm.batches import text_or_empty
from loadcurve.llm.license_templates import TEMPLATES, Template
from loadcurve.llm.tables import document_key, settle

_GRAM_WORDS = 3
# Texts are split into chunks of this many words so that row size does not grow with text length.
_CHUNK_WORDS = 2048
# To compute edit distance, template words are encoded as characters starting at this code point.
_FIRST_SYMBOL = 0x4E00
# Matches letters, digits and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split_words() -> Column:
    """Lowercase and split the text into words, avoiding a regex that would dominate the runtime."""
    separators = re.sub(_WORD_PATTERN, "", "".join(map(chr, range(128))))
    from_chars = string.ascii_uppercase + separators
    normalized = translate(
        text_or_empty(), from_chars, string.ascii_lowercase.ljust(len(from_chars))
    )
    return array_remove(split(normalized, " "), "")


def _gram_hash(words_col: str, start: Column, width: int) -> Column:
    """Hash a k-gram. Out-of-range words are skipped, so a short template has one shorter gram."""
    return xxhash64(*(get(words_col, start + offset) for offset in range(width)))


class _TemplateCatalog:
    """Template and k-gram lookup tables, and the size limits derived from the templates."""

    def __init__(self, spark: SparkSession, templates: Sequence[Template]) -> None:
        sizes = [
            len(re.findall(_WORD_PATTERN, template.text)) for template in templates
        ]
        max_edits = [
            size - math.ceil(round(size * template.min_similarity, 9))
            for size, template in zip(sizes, templates)
        ]
        # Each edit invalidates at most _GRAM_WORDS grams; all remaining grams must match.
        min_votes = [
            max(1, n - _GRAM_WORDS + 1) - _GRAM_WORDS * e
            for n, e in zip(sizes, max_edits)
        ]
        if not templates or min(sizes) < 1 or min(min_votes) < 1:
            raise ValueError(
                "every template must keep a whole gram after the edits it allows"
            )
        self.widths = sorted({min(size, _GRAM_WORDS) for size in sizes})
        self.reach = max(size + 2 * edits for size, edits in zip(sizes, max_edits))
        self.symbols = "".join(
            chr(_FIRST_SYMBOL + index) for index in range(max(sizes) + 1)
        )

        rows = [
            struct(
                *map(
                    lit, (index, template.label, template.text, max_edits[index], votes)
                )
            )
            for index, (template, votes) in enumerate(zip(templates, min_votes))
        ]
        table = spark.range(1, numPartitions=1).select(inline(array(*rows)))
        table = table.toDF("template", "label", "text", "max_edits", "min_votes")
        table = table.withColumn("wording", _split_words()).withColumn(
            "size", F.size("wording")
        )
        last_start = greatest(col("size") - _GRAM_WORDS, lit(0))
        grams = table.withColumn("place", explode(sequence(lit(0), last_start)))
        grams = grams.withColumn(
            "hash", _gram_hash("wording", col("place"), _GRAM_WORDS)
        )
        grams = grams.select("hash", "template", "place", "size", "max_edits")
        self.grams = broadcast_if_small(grams, sum(sizes))
        self.table = broadcast_if_small(table.drop("text"), sum(sizes))


def _rolling_grams(docs: DataFrame, catalog: _TemplateCatalog) -> DataFrame:
    """Return each gram's ``hash``, ``position`` and context words (``nearby``, from ``base``).

    Each text also gets a sentinel row at position -1, with a null hash, that represents the text.
    """

    def build_chunk(chunk_start: Column) -> Column:
        base = greatest(chunk_start - catalog.reach, lit(0))
        last_position = least(chunk_start + _CHUNK_WORDS, F.size("words")) - 1
        context = F.slice("words", base + 1, _CHUNK_WORDS + 2 * catalog.reach)
        first_position = when(chunk_start == 0, -1).otherwise(chunk_start)
        fields = {
            "first": first_position,
            "last": last_position,
            "base": base,
            "nearby": context,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    texts = with_columns_evaluated_once(
        docs.select(document_key(), "text"), words=_split_words()
    )
    n_words = F.size("words")
    chunk_starts = sequence(lit(0), greatest(n_words - 1, lit(0)), lit(_CHUNK_WORDS))
    chunks = inline(transform(chunk_starts, build_chunk))
    df = texts.select("document", n_words.cast("bigint").alias("n_words"), chunks)
    df = df.withColumn("position", explode(sequence("first", "last")))
    offset = col("position") - col("base")
    hashes = array(*(_gram_hash("nearby", offset, width) for width in catalog.widths))
    return df.withColumn("hash", explode_outer(when(offset >= 0, hashes)))


def _find_seed_hits(docs: DataFrame, catalog: _TemplateCatalog) -> DataFrame:
    """Return each hit with the words a match could span, plus a null-template row per text."""
    diagonal = col("position") - col("place")
    start = greatest(diagonal - col("max_edits"), lit(0))
    length = diagonal + col("size") + col("max_edits") - start
    excerpt = struct(
        start.alias("start"),
        F.slice("nearby", start - col("base") + 1, length).alias("words"),
    )
    grams = _rolling_grams(docs, catalog).join(catalog.grams, "hash", "left")
    hits = grams.where("template IS NOT NULL OR position < 0")
    columns = "document", "n_words", "template", "max_edits", "place"
    return hits.select(*columns, diagonal.alias("diagonal"), excerpt.alias("excerpt"))


def _group_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the template positions (``places``) that vote for each diagonal."""
    positions = sort_array(collect_set("place")).alias("places")
    diagonals = hits.groupBy("document", "template", "max_edits", "diagonal")
    return diagonals.agg(positions, first("excerpt").alias("excerpt"))


def _merged(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals with gaps of at most ``max_edits`` into a ``band`` and count its votes."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    df = diagonals.withColumn("apart", (gap > col("max_edits")).cast("int"))
    df = df.withColumn("band", coalesce(F.sum("apart").over(window), lit(0)))
    positions = collect_set("places").over(
        Window.partitionBy("document", "template", "band")
    )
    return df.withColumn("votes", F.size(array_distinct(flatten(positions)))).drop(
        "max_edits"
    )


def _verify_candidates(diagonals: DataFrame, catalog: _TemplateCatalog) -> DataFrame:
    """Return the span with the lowest edit distance in each band, if within ``max_edits``.

    The start and end of a match deviate from a diagonal it votes for by at most its edit count.
    The edit distance of the span exactly on the diagonal therefore bounds the search range.
    """

    def encode_words(words_col: str) -> Column:
        def to_symbol(word: Column) -> Column:
            index = call_function("array_position", col("wording"), word).cast("int")
            return substring(lit(catalog.symbols), index + 1, 1)

        return array_join(transform(words_col, to_symbol), "")

    excerpt_start = col("excerpt.start")
    size = col("size")
    diagonal = col("diagonal")

    def score_span(start_diagonal: Column, end_diagonal: Column) -> Column:
        start = greatest(start_diagonal, excerpt_start)
        end = least(end_diagonal + size, excerpt_start + F.length("found"))
        edits = levenshtein(
            substring("found", start - excerpt_start + 1, end - start), "wanted"
        )
        return struct(edits.alias("edits"), start.alias("start"), end.alias("end"))

    df = diagonals.join(catalog.table, "template").where(
        col("votes") >= col("min_votes")
    )
    df = with_columns_evaluated_once(
        df, found=encode_words("excerpt.words"), wanted=encode_words("wording")
    )
    radius = least(score_span(diagonal, diagonal)["edits"], "max_edits")
    df = with_columns_evaluated_once(
        df, near=sequence(diagonal - radius, diagonal + radius)
    )
    spans = transform("near", lambda x: transform("near", lambda y: score_span(x, y)))
    bands = df.groupBy("document", "template", "band", "label", "size", "max_edits")
    bands = bands.agg(F.min(array_min(flatten(spans))).alias("best"))
    match = struct(
        col("best.start").cast("bigint").alias("start"),
        col("best.end").cast("bigint").alias("end"),
        "template",
        "label",
        (1 - col("best.edits") / size).alias("similarity"),
    )
    return bands.where("best.edits <= max_edits").select(
        "document", match.alias("match")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches``, in text order, for each row.

    Words consist of letters and digits, with A-Z lowercased. Each match has ``start`` and ``end``
    (zero-based word offsets, end exclusive), ``template`` (an index into ``templates``), ``label``
    and ``similarity``. Matches may overlap, and ties go to the earliest, then shortest, span. A
    null or empty text has no words and no matches.
    """
    catalog = _TemplateCatalog(docs.sparkSession, templates)
    hits = settle(_find_seed_hits(docs, catalog))
    is_vote = isnotnull("template")
    matches = _verify_candidates(
        _merged(_group_by_diagonal(hits.where(is_vote))), catalog
    ).groupBy("document")
    matches = matches.agg(sort_array(collect_list("match")).alias("matches"))
    result = (
        hits.where(~is_vote)
        .select("document", "n_words")
        .join(matches, "document", "left")
    )
    return result.selectExpr(
        "document.doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )
