import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import bag, files_by_partition
from tests.tables import at, create_df, snapshot, version
from tillhouse.history.balances import check_history_integrity
from tillhouse.history.snapshots import (
    KEY_COLUMNS,
    TRACKED_COLUMNS,
    StaleSnapshotError,
    record_snapshot,
    record_snapshots,
    overwrite_history,
)
from tillhouse.operators.versions import apply_snapshots, build_change_timeline

T1, T2, T3, T4 = (at(f"2025-0{month}-15") for month in (1, 2, 3, 4))
SNAPSHOTS = {
    T1: {1: 100, 2: None, 3: 5},
    T2: {1: 150, 2: None, None: 9},
    T3: {1: 150, 2: 7, 3: 5, None: 9},
    T4: {1: 150, 2: 7, 3: 5, None: 9},
}
EXPECTED_VERSIONS = [
    (1, 100, T1, T2),
    (1, 150, T2, None),
    (2, None, T1, T3),
    (2, 7, T3, None),
    (3, 5, T1, T2),
    (3, 5, T3, None),
    (None, 9, T2, None),
]


def create_snapshots_df(spark, *timestamps):
    rows = [row for ts in timestamps for row in snapshot(ts, *SNAPSHOTS[ts].items())]
    return create_df(spark, "loyalty_snapshots", rows)


def collect_versions(history_df):
    return bag(
        history_df.select(*KEY_COLUMNS, *TRACKED_COLUMNS, "valid_from", "valid_to")
    )


def test_sequential_and_batched_snapshots_produce_same_history(spark, warehouse):
    nightly = warehouse.customer_history
    backlog = warehouse.table("silver", "b", "closed_month")
    files_per_run = []
    for ts in SNAPSHOTS:
        record_snapshot(nightly, create_snapshots_df(spark, ts), ts)
        files_per_run.append(files_by_partition(nightly).get(date(2025, 2, 1)))
    assert collect_versions(nightly.read()) == bag(EXPECTED_VERSIONS)
    assert files_per_run[1] == files_per_run[3]
    assert check_history_integrity(nightly.read()).filter("NOT is_sound").isEmpty()

    assert record_snapshots(backlog, create_snapshots_df(spark, T1)) == 0
    assert record_snapshots(backlog, create_snapshots_df(spark, *SNAPSHOTS)) == 1
    record_snapshots(backlog, create_snapshots_df(spark, *SNAPSHOTS))
    assert bag(backlog.read()) == bag(nightly.read())


def test_duplicate_snapshot_is_ignored_and_stale_snapshot_is_rejected(spark, warehouse):
    table = warehouse.customer_history
    record_snapshot(table, create_snapshots_df(spark, T2), T2)
    record_snapshot(table, create_snapshots_df(spark, T2), T2)
    with pytest.raises(StaleSnapshotError):
        record_snapshot(table, create_snapshots_df(spark, T1), T1)
    assert table.version().number == 1


def test_interrupted_write_preserves_history_and_empty_snapshot_closes_versions(
    spark, warehouse, stop_once
):
    table = warehouse.customer_history
    overwrite_history(
        table,
        create_df(spark, "loyalty_history", [version(1, 5, T1), version(1, 6, T1)]),
    )
    stop_once("scd_customers", "before")
    with pytest.raises(InterruptedError):
        record_snapshot(table, create_snapshots_df(spark), T2)
    assert collect_versions(spark.table(table.name)) == bag(
        [(1, 5, T1, None), (1, 6, T1, None)]
    )
    record_snapshot(table, create_snapshots_df(spark), T2)
    assert collect_versions(spark.table(table.name)) == bag(
        [(1, 5, T1, T2), (1, 6, T1, T2)]
    )


def test_missing_keys_stay_open_when_close_missing_is_false(spark):
    existing_versions = [version(3, 5, T1), version(1, 100, T1), version(8, 1, T1)]
    next_snapshot_at = F.when(
        F.month("snapshot_at") == 2, F.lit(str(T3)).cast("timestamp_ntz")
    )
    snapshots_df = create_snapshots_df(spark, T2, T3).filter("customer_id IN (1, 3)")
    history_df = apply_snapshots(
        create_df(spark, "loyalty_history", existing_versions),
        snapshots_df.withColumn("next_snapshot_at", next_snapshot_at),
        KEY_COLUMNS,
        TRACKED_COLUMNS,
        T2,
        close_missing=False,
    )
    assert collect_versions(history_df) == bag(
        [*EXPECTED_VERSIONS[:2], (3, 5, T1, None), (8, 1, T1, None)]
    )


def test_change_timeline_resolves_overlapping_versions(large):
    rng = random.Random(0)
    timestamps = [T1 + timedelta(minutes=25 * n) for n in range(150)]
    rows = [
        version(
            rng.choice((None, 1, 7, 7)),
            rng.randrange(4),
            rng.choice(timestamps),
            rng.choice([*timestamps, None]),
        )
        for _ in range(300)
    ]
    valid_intervals = [
        (row["customer_id"], row["valid_from"], row["valid_to"], row["loyalty_points"])
        for row in rows
        if row["valid_from"] < (row["valid_to"] or T4)
    ]

    def get_version_as_of(customer, ts):
        active = (
            (s, p)
            for c, s, end, p in valid_intervals
            if c == customer and s <= ts < (end or T4)
        )
        return max(active, default=(None, None))

    changes = {(c, ts) for c, *bounds, _ in valid_intervals for ts in bounds if ts}
    timeline_df = build_change_timeline(
        create_df(large, "loyalty_history", rows), KEY_COLUMNS, TRACKED_COLUMNS
    )
    assert bag(timeline_df) == bag(
        (*change, *get_version_as_of(*change)) for change in changes
    )
