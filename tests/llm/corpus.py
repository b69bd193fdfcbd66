"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "hash row digest document words score length position mask unwanted count".split()
)

_SYLLABLES = "ka lo mi ten ra su é Ki zor ba".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 5])))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [". ", ",\n", "\t "])
        for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank, very long and non-ASCII texts; null, extreme and duplicate ids."""
    rng = random.Random(0)
    duplicate_doc = (-5, generate_prose(rng, 60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, generate_prose(rng, 40_000)),
        duplicate_doc,
        duplicate_doc,
        (-6, generate_prose(rng, 50)),
        (-6, generate_prose(rng, 45)),
        (None, generate_prose(rng, 30)),
        (None, None),
        (-7, "x" * 5000 + " " + "x" * 4999 + "y"),
        (
            -8,
            "İstanbul \u212aelvin 日本語\u3000の 😀 a\u00a0b \x00 \x1c e\u0301 <|endoftext|>",
        ),
        (2**63 - 1, "one"),
        (-(2**63), "12 + 34"),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], **extra_columns: list
) -> DataFrame:
    """Build a three-partition DataFrame with columns that collide with operator-internal names."""
    documents = list(documents)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        **{
            name: pa.array([name] * len(documents), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_at_spaces(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lower_ascii(text))


def sliding_windows(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
