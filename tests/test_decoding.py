"""Tests for the Arrow batch size limit on file-decoding UDFs. All files are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcurve.functions import decoding
from loadcurve.plans.catalog import all_queries
from loadcurve.schemas import TABLES
from tests.samples import make_capture, csv_bytes, daily_grid, half_hours, monthly_grid
from tests.support import collect_rows, write_tables

QUERIES = all_queries()
READERS = [
    "curtailment_share",
    "load_supply_mix",
    "reload_from_raw_archive",
    "monthly_correction_diff",
    "load_monthly_files",
    "backfill_monthly_archive",
    "load_daily_captures",
    "read_daily_demand",
    "resolve_unit_columns",
    "convert_and_bound_daily",
    "gate_daily_captures",
]


@pytest.mark.parametrize("name", READERS)
def test_decode_udf_receives_bounded_batches(spark, tmp_path, monkeypatch, name):
    daily_csv = csv_bytes(daily_grid())
    monthly_csv = csv_bytes(monthly_grid(half_hours("2026-04-01", 48)))
    ids = range(8 * spark.sparkContext.defaultParallelism)
    tables = dict.fromkeys(TABLES, []) | {
        "daily_files": [make_capture(n, daily_csv, series_id=n) for n in ids],
        "monthly_files": [make_capture(n, monthly_csv, series_id=n) for n in ids],
    }
    arrow_udf, wrapped_decoders = F.arrow_udf, []

    def wrap_decoder(decode):
        def decode_with_size_check(files: pa.Array) -> pa.Array:
            if len(files) > 1:
                raise MemoryError(f"{len(files)} files in one batch")
            return decode(files)

        wrapped_decoders.append(decode)
        return arrow_udf(decode_with_size_check, "string")

    monkeypatch.setattr(F, "arrow_udf", lambda _: wrap_decoder)
    monkeypatch.setattr(
        decoding, "BATCH_BYTES", min(len(daily_csv), len(monthly_csv)), raising=False
    )
    assert collect_rows(
        QUERIES[name](spark.newSession(), write_tables(tmp_path, **tables))
    )
    assert wrapped_decoders


def test_explicit_session_batch_size_is_preserved(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "12345")
    decoding.limit_arrow_batch_size(session.range(1))
    assert session.conf.get(config_key) == "12345"
