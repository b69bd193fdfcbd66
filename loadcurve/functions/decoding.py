"""Strict decoding of Japanese encodings, the only file-reading step that runs outside the JVM.

Spark's ``decode`` rejects CP932 unless a legacy flag is set on the session. Even then, one invalid
byte fails the whole job, when only the affected file should be rejected.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

CP932 = "cp932"

BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at `BATCH_BYTES`, unless the session of ``df`` already sets a size.

    Spark's default is 64 MB, and every worker holds several copies of its batch. The size can only
    be set on the session, and it stays set because the result is evaluated lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    return df


def decode_strictly(content: Column, encoding: str) -> Column:
    """Decode ``content`` to a string; return null if it is null or contains an invalid byte.

    If ``content`` holds whole files, apply `limit_arrow_batch_size` to the DataFrame first.
    """

    @arrow_udf(StringType())
    def decode(batch: pa.Array) -> pa.Array:
        def try_decode(data: bytes | None) -> str | None:
            try:
                return None if data is None else data.decode(encoding)
            except UnicodeDecodeError:
                return None

        return pa.array(map(try_decode, batch.to_pylist()), pa.string())

    return decode(content)
