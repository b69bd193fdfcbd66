"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of ``n`` word shingles with their offsets. A document span
that contains ``t`` of them must contain at least one of any ``n - t + 1``. Shingles are therefore
sorted by ascending corpus frequency, and only that prefix is joined with the documents. For exact
containment, the prefix is the single rarest shingle. This keeps common phrases out of the join keys.

A candidate must have room for the window on both sides of the shared shingle, and is then verified
word by word. Bloom filters exclude non-matching shingles from both shuffles, so the corpus is
scanned twice but never shuffled, and the benchmark can be of any size. Windows are deduplicated
across items, and item ids are looked up only when a document's matches are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from loadcurve.functions.frames import BROADCAST_ROW_LIMIT, salted_join
from loadcurve.llm.arrays import run_start_mask, hash_windows, concat_ranges
from loadcurve.llm.batches import (
    Columns,
    to_list_array,
    select_id_and_text,
    map_batches,
)
from loadcurve.llm.bloom import build_bloom_filter
from loadcurve.llm.tables import document_key, settle, exclude_documents
from loadcurve.llm.words import ALPHANUMERIC, TokenizedTexts

# Each document has one row with its `n_words`, plus one row per passage that contains probes. A
# passage's `words` start at word offset `base`. A probe is a shingle at offset `place` within it.
_PROBED = (
    "document struct<doc_id: bigint, text_hash: bigint>, n_words bigint, base bigint, "
    "words array<binary>, probes array<struct<hash: bigint, place: int>>"
)
# A passage's probes span at most this many words, so row size does not grow with document length.
_PASSAGE_WORDS = 128


@dataclass(frozen=True)
class OverlapConfig:
    """Benchmark overlap settings. Words consist of letters and digits, with A-Z lower-cased.

    Attributes:
        window: Number of consecutive words per window. A shorter item forms a single window.
        min_containment: Minimum fraction of a window's shingles that must appear at the same
            offsets in a document span of equal length. A value of 1 requires an exact match.
        min_percent: Minimum percentage of a document's words that must fall in matching spans for
            it to be contaminated. At least one word must match.
        shingle: Number of words per shingle. A shorter window forms a single shingle.
    """

    window: int = 13
    min_containment: float = 1.0
    min_percent: int = 5
    shingle: int = 4


def _split_words(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.of(batch["text"], ALPHANUMERIC, lower=True)


def _build_word_lists(
    words: TokenizedTexts, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    unique_positions, inverse = np.unique(
        concat_ranges(starts, sizes), return_inverse=True
    )
    return to_list_array(
        pa.array(words.spelled(unique_positions), pa.binary()).take(inverse), sizes
    )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct window's ``words``, shingle ``width`` and shingle ``hashes``.

    ``item_ids`` lists the items that contain the window, and ``item_set`` is a digest of that list.
    """

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = _split_words(batch)
        sizes = np.minimum(words.counts(), config.window)
        window_counts = np.where(sizes > 0, words.counts() - sizes + 1, 0)
        item_indices = np.repeat(np.arange(batch.num_rows), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        sizes = sizes[item_indices]
        widths = np.minimum(sizes, config.shingle)
        shingle_counts = sizes - widths + 1
        positions = concat_ranges(starts, shingle_counts)
        word_hashes = words.hashes()
        hashes = np.empty(len(positions), np.uint64)
        for width in np.unique(widths):
            width_mask = np.repeat(widths == width, shingle_counts)
            hashes[width_mask] = hash_windows(word_hashes, width)[positions[width_mask]]
        return {
            "item_id": batch["item_id"].take(item_indices),
            "words": _build_word_lists(words, starts, sizes),
            "width": widths,
            "hashes": to_list_array(hashes.view(np.int64), shingle_counts),
        }

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    schema = "item_id string, words array<binary>, width int, hashes array<bigint>"
    # Use small batches because each word is copied into every window that contains it.
    windows = map_batches(items, extract_windows, schema, batch_bytes=2**18).groupBy(
        "words", "width", "hashes"
    )
    windows = windows.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    return windows.withColumn("item_set", unhex(sha2(to_json("item_ids"), 256)))


class _ShingleFilter:
    """Bloom filter that selects the document shingles that may be in ``hashes``."""

    def __init__(self, hashes: DataFrame, widths: list[int]) -> None:
        self._filter = build_bloom_filter(hashes)
        self._widths = widths

    def shingles(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions, widths and hashes of candidate shingles, sorted by position."""
        word_hashes = words.hashes()
        candidates = [np.empty((3, 0), np.int64)]
        for width in self._widths:
            hashes = hash_windows(word_hashes, width)
            starts = np.flatnonzero(self._filter.may_hold(hashes))
            starts = starts[
                starts + width
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            candidates.append(
                np.stack(
                    [starts, np.full(len(starts), width), hashes[starts].view(np.int64)]
                )
            )
        candidates = np.concatenate(candidates, axis=1)
        return tuple(candidates[:, np.argsort(candidates[0], kind="stable")])


def _count_shingle_frequencies(
    docs: DataFrame, shingle_filter: _ShingleFilter
) -> DataFrame:
    def count_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(
            shingle_filter.shingles(_split_words(batch))[2], return_counts=True
        )
        return {"hash": hashes, "frequency": counts}

    counts = map_batches(
        select_id_and_text(docs).select("text"),
        count_shingles,
        "hash bigint, frequency bigint",
    )
    return counts.groupBy("hash").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each window's prefix shingles (``hash``, ``offset``); any match contains at least one."""
    with_frequency = shingles.join(frequencies, "hash", "left").fillna({"frequency": 0})
    rarest_first = sort_array(collect_list(struct("frequency", "hash", "offset")))
    windows = with_frequency.groupBy("item_set", "words", "width").agg(
        rarest_first.alias("shingles")
    )
    min_containment = lit(config.min_containment).cast("decimal(7, 6)")
    windows = windows.withColumn(
        "needed", ceil(size("shingles") * min_containment).cast("int")
    )
    prefix = F.slice("shingles", 1, size("shingles") - col("needed") + 1)
    return windows.select("*", inline(prefix)).drop("shingles", "frequency")


def _probe_documents(
    docs: DataFrame, shingle_filter: _ShingleFilter, config: OverlapConfig
) -> DataFrame:
    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = _split_words(batch)
        positions, _, hashes = shingle_filter.shingles(words)
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        has_gap = np.diff(positions, prepend=0) > 2 * config.window
        first_probes = np.flatnonzero(
            run_start_mask(doc_indices)
            | run_start_mask(positions // _PASSAGE_WORDS)
            | has_gap
        )
        doc_indices = doc_indices[first_probes]
        probe_counts = np.diff(first_probes, append=len(positions))
        starts = np.maximum(
            positions[first_probes] - config.window, words.bounds[doc_indices]
        )
        ends = np.minimum(
            positions[first_probes + probe_counts - 1] + config.window,
            words.bounds[doc_indices + 1],
        )
        offsets = (positions - np.repeat(starts, probe_counts)).astype(np.int32)
        probes = pa.StructArray.from_arrays([hashes, offsets], ["hash", "place"])
        passages = {
            "document": batch["document"].take(doc_indices),
            "base": starts - words.bounds[doc_indices],
            "words": _build_word_lists(words, starts, ends - starts),
            "probes": to_list_array(probes, probe_counts),
        }
        word_counts = {"document": batch["document"], "n_words": words.counts()}
        rows = pa.concat_tables(
            map(pa.table, (word_counts, passages)), promote_options="default"
        )
        return dict(zip(rows.column_names, rows.columns))

    return map_batches(
        select_id_and_text(docs).select(document_key(), "text"),
        extract_passages,
        _PROBED,
    )


def _join_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on ``hash``, using a salted join if the prefixes are too large to broadcast."""
    # Word length is unbounded, so every 64 bytes of a word count as an additional row.
    estimated_rows = expr(
        "sum(aggregate(words, 0L, (rows, word) -> rows + 1 + length(word) div 64))"
    )
    if (prefixes.agg(estimated_rows).first()[0] or 0) <= BROADCAST_ROW_LIMIT:
        return probes.join(broadcast(prefixes), "hash")
    return salted_join(probes, prefixes, ["hash"], salt_by="document")


def _verify_matches(
    passages: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``document`` spans (``start``, ``end``) that match a window of ``item_set``."""
    left_context_size = least("place", lit(max(0, config.window - config.shingle)))
    probes = passages.select("*", inline("probes")).select(
        "document",
        "hash",
        (col("base") + col("place")).alias("position"),
        left_context_size.alias("lead"),
        F.slice(
            "words",
            col("place") - left_context_size + 1,
            left_context_size + config.window,
        ).alias("around"),
    )
    window_size = size("words")
    window_offset = col("lead") - col("offset")
    is_long_enough = window_size <= size("around")
    is_in_bounds = (window_offset >= 0) & (
        window_offset + window_size <= size("around")
    )

    def is_shingle_match(index: Column) -> Column:
        return F.slice("around", window_offset + index, "width") == F.slice(
            "words", index, "width"
        )

    is_exact_match = F.slice("around", window_offset + 1, window_size) == col("words")
    match_count = size(
        F.filter(sequence(lit(1), window_size - col("width") + 1), is_shingle_match)
    )
    is_contained = when(
        is_long_enough & is_in_bounds, is_exact_match | (match_count >= col("needed"))
    )
    start = col("position") - col("offset")
    matches = _join_candidates(probes, prefixes).where(is_contained)
    return matches.select(
        "document", "item_set", start.alias("start"), (start + window_size).alias("end")
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans``, ``n_hit`` and ``item_sets`` per ``document``."""
    by_start = Window.partitionBy("document").orderBy("start")
    max_previous_end = F.max("end").over(
        by_start.rangeBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        col("start") > coalesce(max_previous_end, lit(-1)), col("start")
    )
    rows = matches.withColumn("opening", new_span_start)
    rows = rows.withColumn("start", F.max("opening").over(by_start))
    spans = rows.groupBy("document", "start").agg(
        F.max("end").alias("end"), collect_set("item_set").alias("item_sets")
    )
    return spans.groupBy("document").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        array_distinct(flatten(collect_set("item_sets"))).alias("item_sets"),
    )


def _search_documents(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's word count (``document``, ``n_words``) and the matches from `_merged`."""
    widths = [row.width for row in windows.select("width").distinct().collect()]
    exploded_hashes = posexplode("hashes").alias("offset", "hash")
    shingles = windows.select("item_set", "words", "width", exploded_hashes)
    frequencies = _count_shingle_frequencies(docs, _ShingleFilter(shingles, widths))
    prefixes = settle(_select_prefix_shingles(shingles, frequencies, config))
    probe_rows = settle(
        _probe_documents(docs, _ShingleFilter(prefixes, widths), config)
    )
    word_counts = probe_rows.where(isnotnull("n_words")).select("document", "n_words")
    return word_counts, _merged(_verify_matches(probe_rows, prefixes, config))


def _is_contaminated(config: OverlapConfig) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit") >= config.min_percent * col("n_words")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Search every row of ``docs`` for the items (``item_id``, ``text``) in ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``spans`` (contiguous,
    zero-based ranges of matched words), ``item_ids`` (distinct sorted strings) and ``contaminated``.
    Null texts have no words and never match. Items with a null id are searched for but not listed.
    """
    windows = settle(_build_benchmark_windows(benchmark, config))
    word_counts, hits = _search_documents(docs, windows, config)
    hits = settle(hits)
    item_lookup = windows.dropDuplicates(["item_set"]).selectExpr(
        "item_set", "explode(item_ids) AS id"
    )
    items = hits.selectExpr("document", "explode(item_sets) AS item_set")
    items = salted_join(items, item_lookup, ["item_set"], salt_by="document")
    items = items.groupBy("document").agg(
        sort_array(collect_set("id")).alias("item_ids")
    )
    report = word_counts.join(
        settle(hits.join(items, "document", "left")), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )
    return report.withColumn("contaminated", _is_contaminated(config))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `find_contamination` does not flag as contaminated."""
    word_counts, hits = _search_documents(
        docs, settle(_build_benchmark_windows(benchmark, config)), config
    )
    return exclude_documents(
        docs,
        hits.join(word_counts.distinct(), "document").where(_is_contaminated(config)),
    )
