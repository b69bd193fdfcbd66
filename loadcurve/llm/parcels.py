"""Serialize many small records into a single Spark row.

Each shuffled row costs dozens of bytes, and a corpus has one record per word. Records with the same
destination are therefore batched into one blob of compressed unsigned integer columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from loadcurve.llm.arrays import sizes_to_offsets

Records = Sequence[np.ndarray]

_HEADER_DTYPE = np.dtype([("records", "<u4"), ("columns", "u1")])
_COLUMN_HEADER_DTYPE = np.dtype([("width", "u1"), ("rising", "?"), ("first", "<u8")])


def serialize_records(records: Records, starts: Sequence[int] = (0,)) -> list[bytes]:
    """Serialize one blob per group of records; ``starts`` gives each non-empty group's offset.

    A column that is non-decreasing within every group is delta-encoded. Each byte plane of a column
    is compressed separately, since high and low bytes have very different distributions.
    """
    if not len(records[0]):
        return []
    starts = np.asarray(starts)
    column_headers = np.zeros((len(starts), len(records)), _COLUMN_HEADER_DTYPE)
    byte_planes = []
    for index, column in enumerate(records):
        headers, values = column_headers[:, index], np.ascontiguousarray(column, "<u8")
        non_decreasing = values[1:] >= values[:-1]
        non_decreasing[starts[1:] - 1] = True
        if non_decreasing.all():
            headers["rising"], headers["first"] = True, values[starts]
            values = np.diff(values, prepend=values[:1])
            values[starts] = 0
        headers["width"] = width = (int(values.max()).bit_length() + 7) // 8
        byte_planes += [values.view(np.uint8)[byte::8].copy() for byte in range(width)]

    compressor = zstandard.ZstdCompressor(level=1)
    blobs = []
    for headers, start, end in zip(
        column_headers, starts, [*starts[1:], len(records[0])]
    ):
        stream = compressor.compressobj(size=int(end - start) * len(byte_planes))
        parts = [
            np.array((end - start, len(records)), _HEADER_DTYPE).tobytes(),
            headers.tobytes(),
        ]
        for plane in byte_planes:
            parts.append(stream.compress(plane[start:end]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        blobs.append(b"".join([*parts, stream.flush()]))
    return blobs


def deserialize_records(
    blobs: Sequence[bytes], columns: int = 0
) -> tuple[Records, np.ndarray]:
    """Return the concatenated records of all blobs and the start offset of each blob's records.

    ``columns`` is the number of empty columns to return if ``blobs`` is empty.
    """
    headers = np.frombuffer(
        b"".join(blob[: _HEADER_DTYPE.itemsize] for blob in blobs), _HEADER_DTYPE
    )
    columns = int(headers["columns"][0]) if blobs else columns
    offsets = sizes_to_offsets(headers["records"])
    payload_start = _HEADER_DTYPE.itemsize + columns * _COLUMN_HEADER_DTYPE.itemsize
    records = [np.zeros(offsets[-1], "<u8") for _ in range(columns)]
    decompressor = zstandard.ZstdDecompressor()
    for blob, start, end in zip(blobs, offsets, offsets[1:]):
        column_headers = np.frombuffer(
            blob, _COLUMN_HEADER_DTYPE, columns, _HEADER_DTYPE.itemsize
        ).tolist()
        data = np.frombuffer(decompressor.decompress(blob[payload_start:]), np.uint8)
        byte_planes = iter(data.reshape(-1, end - start))
        for column, (width, is_delta_encoded, first_value) in zip(
            records, column_headers
        ):
            values = column[start:end]
            for byte in range(width):
                values.view(np.uint8)[byte::8] = next(byte_planes)
            if is_delta_encoded:
                values[0] = first_value
                np.cumsum(values, out=values)
    return records, offsets[:-1]
