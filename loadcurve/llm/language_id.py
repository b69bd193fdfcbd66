"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from its most frequent words. A text is
compressed with every dictionary and assigned the language with the smallest output. It is rejected
if the second-best output is nearly as small, as happens with mixed languages or gibberish.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    desc,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from loadcurve.llm.batches import Columns, map_batches, map_texts
from loadcurve.llm.words import encode_utf8

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 5
# In larger chunks, back-references within the text would mask the differences between dictionaries.
_PIECE_BYTES = 4096
# Without compressible padding, Zstandard stores short texts uncompressed regardless of dictionary.
_PADDING = bytes(64)
# Scripts without spaces yield sentence-long words, so training splits words into chunks of this size.
_MAX_WORD_BYTES = 32

_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _split_words(data: bytes) -> list[bytes]:
    """Return lower-cased words without ASCII digits or punctuation, or none if there are no letters."""
    text = data.decode(errors="replace")
    return (
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
        if _LETTER_PATTERN.search(text)
        else []
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_PIECE_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    # Zstandard ignores dictionaries shorter than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    def identify(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Return ``doc_id``, ``language``, ``margin`` and ``rejected`` for every row.

        ``margin``, from 0 to 1, is the best language's reduction in compressed size relative to the
        second best. A single-language model is compared against using no dictionary. Ties go to the
        language whose name sorts first. A row is rejected if its margin is below ``min_margin``.
        Null texts, texts without letters and all texts under an empty model are rejected as
        ``und`` with margin 0.
        """
        prediction = self._verdict(docs, min_margin).alias("verdict")
        return docs.select("doc_id", prediction).select("doc_id", "verdict.*")

    def drop_rejected(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Return the rows of ``docs`` that `identify` does not reject."""
        return docs.where(~self._verdict(docs, min_margin)["rejected"])

    def _verdict(self, docs: DataFrame, min_margin: float) -> Column:
        broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
            dict(self.dictionaries)
        )

        def classify_batch(texts: pa.Array) -> list[tuple[str, float, bool]]:
            compressors = {
                name: _build_compressor(content)
                for name, content in broadcast_dicts.value.items()
            }
            baseline = _build_compressor(b"")

            def classify_text(words: list[bytes]) -> tuple[str, float, bool]:
                if not words or not compressors:
                    return UNDETERMINED, 0.0, True
                data = b" ".join([b"", *words, b""])
                starts = range(0, len(data), _PIECE_BYTES)
                chunks = [
                    data[start : start + _PIECE_BYTES] + _PADDING for start in starts
                ]

                def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
                    return sum(len(compressor.compress(chunk)) for chunk in chunks)

                (best_size, language), *rest = sorted(
                    (compressed_size(compressors[name]), name) for name in compressors
                )
                margin = max(
                    0.0,
                    1 - best_size / (rest[0][0] if rest else compressed_size(baseline)),
                )
                return language, margin, margin < min_margin

            return [classify_text(_split_words(data)) for data in encode_utf8(texts)]

        return_type = "struct<language: string, margin: double, rejected: boolean>"
        return map_texts(classify_batch, return_type)


def _chunk_word(word: bytes) -> list[bytes]:
    return [
        word[start : start + _MAX_WORD_BYTES]
        for start in range(0, len(word), _MAX_WORD_BYTES)
    ]


def _count_words(batch: pa.RecordBatch) -> Columns:
    """Compute each word's document frequency per language."""
    counts = Counter()
    for language, data in zip(batch["lang"].to_pylist(), encode_utf8(batch["text"])):
        counts.update(
            {
                (language, chunk)
                for word in set(_split_words(data))
                for chunk in _chunk_word(word)
            }
        )
    return {
        "lang": [language for language, _ in counts],
        "word": [word for _, word in counts],
        "texts": list(counts.values()),
    }


def _sample_per_language(
    docs: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking those with the smallest hashes."""
    text = col("text").cast("string")
    sample_key = shiftrightunsigned(xxhash64(text), 11) / 2**53
    labelled = docs.select(col("lang").cast("string"), text, sample_key.alias("lot"))
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"column lang has more than {max_languages=} values")

    # Pre-filter so only about twice the sample size is shuffled, however common a language is.
    cutoffs = create_map(
        *(lit(x) for lang, count in counts for x in (lang, 2 * sample_size / count))
    )
    candidates = labelled.where(
        col("lot") < cutoffs.cast("map<string, double>")[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .where(col("place") <= sample_size)
    )


def fit_languages(
    docs: DataFrame,
    sample_texts: int = 500,
    dictionary_bytes: int = 64 * 2**10,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a dictionary for each language in ``lang``, using up to ``sample_texts`` distinct texts each.

    Sampling is hash-based, so duplicate rows and row order do not affect the result. Sampled texts
    are read in full. Rows with a null ``lang`` or without letters are ignored. Each language's
    dictionary depends only on its own texts.

    The model is broadcast, and its size is bounded by ``max_languages`` times ``dictionary_bytes``.
    Raises `ValueError` if there are more languages; to allow them, increase ``max_languages`` and
    reduce ``dictionary_bytes`` if needed.
    """
    sample = _sample_per_language(docs, sample_texts, max_languages)
    words = map_batches(sample, _count_words, "lang string, word binary, texts bigint")
    words = words.groupBy("lang", "word").agg(F.sum("texts").alias("texts"))
    # Break ties by hash to avoid biasing the rare words toward the start of the alphabet.
    by_frequency_desc = Window.partitionBy("lang").orderBy(
        desc("texts"), F.hash("word"), "word"
    )
    words = words.withColumn(
        "filled", F.sum(length("word") + 1).over(by_frequency_desc)
    )
    # Put the most frequent words last, where back-references to them are shortest.
    words = words.where(col("filled") < dictionary_bytes).toArrow()
    words = words.sort_by([("filled", "descending")])

    word_lists = (
        words.group_by("lang", use_threads=False)
        .aggregate([("word", "list")])
        .to_pylist()
    )
    return LanguageModel(
        {row["lang"]: b" ".join([b"", *row["word_list"], b""]) for row in word_lists}
    )
