"""Tests for load guarantees beyond the output itself: order independence and idempotency."""

from __future__ import annotations

import pytest
from loadcurve.operators.precedence import current_readings
from loadcurve.plans import batches, inputs
from loadcurve.storage.store import Store
from tests.samples import (
    half_hours,
)

HOURS = half_hours("2026-04-30 21:00", 12)[::2]


def test_bucket_count_scales_with_input_size_only_for_temporary_store(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "area_demand.parquet").mkdir()
    for name in (
        "area_demand.parquet/part-0",
        "daily_files.parquet",
        "unrelated.parquet",
    ):
        (tmp_path / name).write_bytes(bytes(1000))
    for bucket_bytes, expected_buckets in ((10_000, 1), (100, 21), (1, 1024)):
        monkeypatch.setattr(inputs, "BUCKET_BYTES", bucket_bytes)
        assert (
            inputs.create_empty_store(spark, str(tmp_path), None).buckets
            == expected_buckets
        )
    persistent_dir = str(tmp_path / "store")
    assert (
        inputs.create_empty_store(spark, str(tmp_path), persistent_dir).buckets
        == Store(spark, persistent_dir).buckets
    )
