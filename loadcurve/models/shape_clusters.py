"""Cluster days by load curve shape to find those that deviate from their calendar group.

Runs k-means initialized from the calendar groups, so that cluster IDs stay interpretable. MLlib's
estimator does not accept initial centroids, so the algorithm runs in NumPy on the executors. Each
iteration is a single scan that returns 48 sums per cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    transform,
    window,
)

from loadcurve.functions.logic import case_when
from loadcurve.functions.times import SATURDAY, SUNDAY, day_of_week
from loadcurve.operators.precedence import aggregate_by_day
from loadcurve.schemas import PERIODS_PER_DAY, PERIOD_MINUTES
from loadcurve.storage.scratch import materialize

MAX_ITERATIONS = 20
WEEKDAY_GROUP, SATURDAY_GROUP, SUNDAY_GROUP = range(3)

# Distances within this tolerance differ only due to summation order and are treated as ties.
_TIE_TOLERANCE = 1e-12

_PARTIAL_SUMS_SCHEMA = (
    "cluster bigint, period bigint, total double, days bigint, moved boolean"
)

# Maps a batch of days to their shapes, cluster IDs and centroid distances.
AssignFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray | None]]


def normalized_daily_shapes(readings: DataFrame) -> DataFrame:
    """Return the 48 demand values divided by their mean, per complete day with positive demand."""
    on_grid = col("ts") == window("ts", f"{PERIOD_MINUTES} minutes").start
    days = aggregate_by_day(
        readings.withColumn("on_grid", on_grid).where("on_grid"),
        sort_array(collect_list(struct("ts", "demand_mw"))).alias("curve"),
        avg("demand_mw").alias("mean_mw"),
    ).where((array_size("curve") == PERIODS_PER_DAY) & (col("mean_mw") > 0))
    calendar_group = case_when(
        (day_of_week("day") == SATURDAY, SATURDAY_GROUP),
        (day_of_week("day") == SUNDAY, SUNDAY_GROUP),
        otherwise=WEEKDAY_GROUP,
    )
    shape = transform("curve.demand_mw", lambda demand: demand / col("mean_mw"))
    return days.select(
        "series_id", "day", calendar_group.alias("calendar_group"), shape.alias("shape")
    )


def _make_assigner(centroids: dict[int, np.ndarray] | None) -> AssignFn:
    """Build a function that assigns each day to its nearest centroid.

    Ties go to the lowest cluster ID. If ``centroids`` is None, days are assigned by calendar group.
    """

    def assign(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        shapes = batch["shape"].flatten().to_numpy().reshape(-1, PERIODS_PER_DAY)
        if centroids is None:
            return shapes, batch["calendar_group"].to_numpy(), None
        cluster_ids = sorted(centroids)
        distances = np.stack(
            [np.linalg.norm(shapes - centroids[k], axis=1) for k in cluster_ids]
        )
        min_distances = distances.min(axis=0)
        nearest_idx = np.argmax(distances <= min_distances + _TIE_TOLERANCE, axis=0)
        return shapes, np.array(cluster_ids, np.int32)[nearest_idx], min_distances

    return assign


def _kmeans_step(
    days: DataFrame, assign: AssignFn, prev_assign: AssignFn
) -> tuple[dict[int, np.ndarray], bool]:
    """Return the centroid of each non-empty cluster and whether any assignment changed."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes, clusters, _ = assign(batch)
            changed = bool((clusters != prev_assign(batch)[1]).any())
            for cluster in np.unique(clusters):
                members = shapes[clusters == cluster]
                yield pa.record_batch(
                    {
                        "cluster": np.full(PERIODS_PER_DAY, cluster, np.int64),
                        "period": np.arange(PERIODS_PER_DAY),
                        "total": members.sum(axis=0),
                        "days": np.full(PERIODS_PER_DAY, len(members)),
                        "moved": np.full(PERIODS_PER_DAY, changed),
                    }
                )

    rows = (
        days.select("calendar_group", "shape")
        .mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("cluster", "period")
        .agg(expr("sum(total) / sum(days) AS mean"), bool_or("moved").alias("moved"))
        .collect()
    )
    centroids = {row.cluster: np.empty(PERIODS_PER_DAY) for row in rows}
    for row in rows:
        centroids[row.cluster][row.period] = row.mean
    return centroids, any(row.moved for row in rows)


def daily_shape_clusters(
    readings: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each complete day's calendar group, final cluster and distance to its centroid."""
    days = materialize(normalized_daily_shapes(readings), "day-shapes")
    prev_assign = _make_assigner(None)
    centroids, _ = _kmeans_step(days, prev_assign, prev_assign)
    for _ in range(max_iterations - 1):
        assign = _make_assigner(centroids)
        next_centroids, changed = _kmeans_step(days, assign, prev_assign)
        if not changed:
            break
        centroids, prev_assign = next_centroids, assign
    final_assign = _make_assigner(centroids)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, clusters, distances = final_assign(batch)
            labelled = batch.drop_columns("shape").append_column(
                "cluster_no", pa.array(clusters)
            )
            yield labelled.append_column("distance", pa.array(distances))

    return days.mapInArrow(
        label_batches,
        "series_id bigint, day date, calendar_group int, cluster_no int, distance double",
    )
