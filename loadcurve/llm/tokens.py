"""Encode text with a ``tokenizers`` file, several times faster than encoding each text separately.

Most words in a corpus repeat, so texts are split into chunks at boundaries the tokenizer would
use anyway, and each worker process keeps a bounded cache of token ids per chunk.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadcurve.llm.arrays import KeyGroups, find, sizes_to_offsets, concat_ranges
from loadcurve.llm.words import TokenizedTexts, byte_match_mask, encode_utf8

# The token cache is reset once it exceeds this size.
_CACHE_BYTES = 96 * 2**20
_CHUNKS_PER_BATCH = 4096

# Normalisers that never cross a `_split_chunks` boundary, and pre-tokenizers that also split there.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def max_token_id(path: str) -> int:
    return max(Tokenizer.from_file(path).get_vocab().values())


def _split_chunks(texts: list[bytes]) -> TokenizedTexts:
    """Split texts into chunks that can be tokenized independently.

    Boundaries fall between a visible character and a space or newline, and between a letter and
    one of ``.,;:!?``.
    """
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    # In UTF-8, the second-to-last byte of non-ASCII whitespace is 0xC2, 0x80, 0x81 or 0x9A.
    after_visible = byte_match_mask(data, r"[^\x00-\x20]")[1:-1]
    after_visible = after_visible & byte_match_mask(data, r"[^\xC2\x80\x81\x9A]")[:-2]
    after_letter = byte_match_mask(data, "[A-Za-z]")[1:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_visible & byte_match_mask(data, r"[ \n]")[2:]
    is_boundary[2:-1] |= after_letter & byte_match_mask(data, "[.,;:!?]")[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


def _tokenize(
    tokenizer: Tokenizer, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    # Disable tokenizer threading, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, sizes = [np.empty(0, np.uint32)], []
    for start in range(0, len(texts), _CHUNKS_PER_BATCH):
        batch = [
            text.decode(errors="replace")
            for text in texts[start : start + _CHUNKS_PER_BATCH]
        ]
        batch_ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        sizes += map(len, batch_ids)
    return np.concatenate(ids), np.array(sizes, np.int64)


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    """Return whether the config guarantees the same ids with and without `_split_chunks`."""
    config = json.loads(tokenizer.to_str())

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]]) if config[section] else []
        )

    splitter, *later_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    added_tokens = config["added_tokens"]
    context_options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        all(
            step in _LOCAL_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            supported.items() <= splitter.items() for supported in _WORD_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in later_steps)
        and not config["model"].get("dropout")
        and not any(
            token[option] for token in added_tokens for option in context_options
        )
        and all(set(token["content"]).isdisjoint(" \n.,;:!?") for token in added_tokens)
    )


class _TokenCache:
    """Cache of token ids per chunk, indexed by a sorted array of 64-bit chunk hashes."""

    def __init__(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.ids = np.empty(0, np.uint32)
        self.starts, self.sizes = np.empty((2, 0), np.int32)

    def is_full(self) -> bool:
        return sum(array.nbytes for array in vars(self).values()) > _CACHE_BYTES

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        indices = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, indices, hashes)
        self.starts = np.insert(
            self.starts, indices, len(self.ids) + sizes_to_offsets(sizes)[:-1]
        )
        self.sizes = np.insert(self.sizes, indices, sizes)
        self.ids = np.concatenate([self.ids, ids])


class Encoder:
    """Encode text with a local tokenizer file, without special tokens, truncation or padding.

    Create it on the driver and use it in executor tasks. Tokenizers that are not known to split on
    word boundaries bypass the cache and encode whole texts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._may_cut = _supports_chunking(tokenizer)
        # Workers reuse broadcast values across tasks, so a cache stored in this dict persists too.
        self._per_worker = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        worker_state = self._per_worker.value
        if not self._may_cut:
            return _tokenize(worker_state["tokenizer"], encode_utf8(texts))
        # Pop the cache while it is in use, so a failed task cannot leave it partially updated.
        cache = worker_state.pop("memory", None) or _TokenCache()
        chunks = _split_chunks(encode_utf8(texts))
        hashes = chunks.hashes()
        first_idx, group_ids = KeyGroups.by(hashes)
        miss_idx = first_idx[find(cache.hashes, hashes[first_idx]) < 0]
        cache.add(
            hashes[miss_idx],
            *_tokenize(worker_state["tokenizer"], chunks.spelled(miss_idx)),
        )
        cache_idx = find(cache.hashes, hashes[first_idx])
        starts = cache.starts[cache_idx][group_ids]
        sizes = cache.sizes[cache_idx][group_ids]
        if not cache.is_full():
            worker_state["memory"] = cache
        return cache.ids[concat_ranges(starts, sizes)], np.diff(
            sizes_to_offsets(sizes)[chunks.bounds]
        )
