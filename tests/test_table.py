from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from loadcurve.storage.files import Folder
from loadcurve.storage.publishing import Manifest, read_latest_manifest, commit_manifest
from loadcurve.storage.scratch import new_scratch_path, staged
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table, partition_filter
from tests.samples import make_reading
from tests.support import parse_date, collect_sorted_values

MARCH = parse_date("2026-03-01")
APRIL = parse_date("2026-04-01")
ROWS = [
    make_reading("2026-03-31", 1.0),
    make_reading("2026-04-01", 2.0),
    make_reading("2026-04-01", 3.0, "daily"),
]


def collect_demand_values(rows) -> list[float]:
    return [value for (value,) in collect_sorted_values(rows, "demand_mw")]


def times_ten(rows):
    return rows.withColumn("demand_mw", col("demand_mw") * 10)


@pytest.fixture
def demand(store, table):
    store.demand.replace(table("area_demand", ROWS))
    return store.demand


def test_unwritten_table_is_empty(store):
    assert store.demand_rows().collect() == []


def test_rewrite_preserves_other_partitions_and_earlier_snapshots(demand):
    original_folders = set(demand.folders())
    snapshot_df = demand.read()
    demand.rewrite(times_ten, partition_filter(source=["monthly"], month=[APRIL]))
    assert collect_demand_values(demand.read()) == [1, 3, 20]
    assert collect_demand_values(snapshot_df) == [1, 2, 3]
    assert len(original_folders & set(demand.folders())) == 2


def test_local_partition_discovery_uses_at_most_one_task_per_core(
    spark, table, store, request
):
    days = [
        f"{year}-{month:02d}-01"
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
    ]
    store.demand.replace(table("area_demand", [make_reading(day, 1.0) for day in days]))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "few folders")
    store.demand.read()

    threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    request.addfinalizer(
        partial(spark.conf.set, threshold_key, spark.conf.get(threshold_key))
    )
    spark.conf.set(threshold_key, len(days) - 1)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    df = store.demand.read()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == len(days)

    tracker = sc.statusTracker()
    assert not tracker.getJobIdsForGroup("few folders")
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism


def test_files_are_sorted_for_data_skipping(spark, table, tmp_path):
    store = Store(spark, tmp_path, buckets=1)
    rows = [
        make_reading("2026-04-01", 1.0, series_id=series_id) for series_id in (3, 1, 2)
    ]
    store.demand.replace(table("area_demand", rows).coalesce(1))
    [folder] = store.demand.folders()
    assert pq.read_table(folder)["series_id"].to_pylist() == [1, 2, 3]


def test_rewrite_can_delete_all_rows_in_partition(demand):
    demand.rewrite(
        lambda df: df.where(col("demand_mw") < 0), partition_filter(month=[APRIL])
    )
    assert collect_demand_values(demand.read()) == [1]


def test_failed_write_leaves_table_unchanged(demand):
    def failing_transform(df):
        return times_ten(df).where(assert_true(col("demand_mw") < 30, "boom").isNull())

    with pytest.raises(Exception, match="boom"):
        demand.rewrite(failing_transform)
    assert collect_demand_values(demand.read()) == [1, 2, 3]


def test_rewrite_preserves_unmatched_rows_in_same_partition(demand, table):
    demand.replace(table("area_demand", [*ROWS, make_reading("2026-04-02", 4.0)]))
    assert demand.rewrite(times_ten, col("demand_mw") == 4) == 1
    assert collect_demand_values(demand.read()) == [1, 2, 3, 40]


def test_rewrite_handles_null_and_escaped_partition_values(demand, table):
    edge_case_rows = [
        make_reading("2026-04-01", 4.0, source) for source in (None, "a b/c%20=é")
    ]
    demand.append(table("area_demand", [*edge_case_rows, ROWS[0] | {"ts": None}]))
    demand.rewrite(times_ten)
    assert collect_demand_values(demand.read()) == [10, 10, 20, 30, 40, 40]


def test_bucket_count_is_fixed_at_first_write(spark, table, tmp_path):
    df = table(
        "area_demand", [make_reading("2026-04-01", 1.0, series_id=n) for n in range(20)]
    )
    for num_buckets in (3, 7):
        demand = Store(spark, tmp_path, buckets=num_buckets).demand
        demand.replace(df)
        assert len(demand.folders()) == 3


def test_reads_latest_manifest_after_any_number_of_commits(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    for version in range(1, 20):
        assert read_latest_manifest(folder).number == version - 1
        commit_manifest(folder, Manifest(version, [], 1))


def test_concurrent_write_conflict_fails_later_commit(spark, store, demand):
    def transform_with_concurrent_write(df):
        Store(spark, store.root).demand.rewrite(
            times_ten, partition_filter(month=[MARCH])
        )
        return df.limit(0)

    with pytest.raises(FileExistsError):
        demand.rewrite(transform_with_concurrent_write)
    assert collect_demand_values(demand.read()) == [2, 3, 10]


def test_first_write_materializes_entire_baseline(spark, table, tmp_path):
    baseline_df = table("area_demand", ROWS)
    for _ in range(2):
        demand = Store(spark, tmp_path, demand=baseline_df).demand
        demand.rewrite(times_ten, partition_filter(month=[MARCH]))
    assert collect_demand_values(Store(spark, tmp_path).demand.read()) == [2, 3, 100]


def test_append_can_skip_existing_keys(demand, table):
    batch_df = table(
        "area_demand",
        [make_reading("2026-04-01", 9.0), make_reading("2026-04-02", 4.0)],
    )
    inserted_df = demand.append(batch_df, unless_stored=["series_id", "ts", "source"])
    assert (
        collect_demand_values(inserted_df),
        collect_demand_values(demand.read()),
    ) == ([4], [1, 2, 3, 4])


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    scratch_path = new_scratch_path(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)
    with staged(spark, spark.range(3), "probe") as staged_df:
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_table_path_is_not_treated_as_glob(spark, tmp_path):
    table = Table(
        spark, f"{tmp_path}/copy [1] {{a,b}}", "id bigint, kind string", ["kind"]
    )
    table.append(spark.sql("VALUES (1, 'a'), (2, NULL) AS rows (id, kind)"))
    assert [row.id for row in table.read(kind=[None]).collect()] == [2]
    assert table.read().count() == 2
