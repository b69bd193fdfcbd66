"""Vectorised word splitting and hashing for text batches, without a Python object per word.

Separators are ASCII characters, so word boundaries can be found directly in the UTF-8 bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadcurve.llm.arrays import mix64, sizes_to_offsets

# Two word patterns that behave identically in the Python, Java and RE2 regex engines.
NON_SPACE = r"[^\x20\x09-\x0D]+"
# Matches a-z, 0-9 and all non-ASCII characters. Assumes A-Z have been lower-cased.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Longer words are rare, so they are hashed individually.
_SHORT_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()


def byte_match_mask(data: bytes, pattern: str) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that individually match ``pattern``."""
    fullmatch = re.compile(pattern.encode()).fullmatch
    lookup_table = bytes(fullmatch(bytes([byte])) is not None for byte in range(256))
    return np.frombuffer(data.translate(lookup_table), bool)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pattern: str, lower: bool = False) -> TokenizedTexts:
        """Tokenize with `NON_SPACE` or `ALPHANUMERIC`, lower-casing A-Z first if ``lower``."""
        encoded_texts = encode_utf8(texts)
        data = b" ".join([*encoded_texts, b""])
        data = data.lower() if lower else data
        boundaries = np.flatnonzero(
            np.diff(byte_match_mask(data, pattern), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded_texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts())

    def start_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return np.arange(width, len(self) + width) <= np.repeat(
            self.bounds[1:], self.counts()
        )

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(lengths.view(np.uint64) + np.uint64(seed << 32))
        hashes = mix64(
            hashes ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        long_hashes = (
            xxhash.xxh3_64_intdigest(word, seed) for word in self.spelled(pending)
        )
        hashes[pending] = np.fromiter(long_hashes, np.uint64)
        return hashes
