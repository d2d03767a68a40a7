"""Tests for task memory usage when writing the raw log and staging tables."""

from contextlib import contextmanager
from datetime import datetime, timedelta

from tests.compare import bag
from tests.tables import EDGE_CASE_LINES, append_parquet_files, create_df, load
from tillhouse.models.staging import rebuild_staging, stage
from tillhouse.plans.layers import run_layer
from tillhouse.sources.inputs import RAW_LOG, SOURCE_TABLE, folder_source
from tillhouse.sources.warehouse import Warehouse


@contextmanager
def memory_of_writes(spark):
    """Yield a list, filled on exit with the peak execution memory of each stage that wrote rows."""
    sc, peak_memory = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", job_group := f"writes-{id(peak_memory)}")
    try:
        yield peak_memory
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stages = map(status_store.lastStageAttempt, tracker.getJobInfo(job_id).stageIds)
        peak_memory += [
            attempt.peakExecutionMemory()
            for attempt in stages
            if attempt.outputRecords()
        ]


def test_ingest_and_bronze_writes_use_no_sort_memory(spark, warehouse, tmp_path):
    source = folder_source(
        spark,
        append_parquet_files(tmp_path, grocery_transactions=EDGE_CASE_LINES * 2),
        [SOURCE_TABLE],
    )
    run_times = [datetime(2025, 2, 1), datetime(2025, 2, 2)]
    with memory_of_writes(spark) as peak_memory:
        for run_at in run_times:
            run_layer(warehouse, "ingest", run_at, source)
        run_layer(warehouse, "bronze", run_times[-1])

    assert peak_memory == [0, 0, 0]
    raw_df = create_df(
        spark,
        RAW_LOG,
        [row for run_at in run_times for row in load(run_at, *EDGE_CASE_LINES * 2)],
    )
    assert bag(warehouse.staging.read()) == bag(stage(raw_df))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_task_with_unsorted_days_writes_one_file_per_partition(spark):
    run_times = [datetime(2025, 2, 1) + timedelta(days=offset) for offset in range(40)]
    rows = [
        row
        for sale in EDGE_CASE_LINES
        for run_at in run_times
        for row in load(run_at, sale, sale)
    ]
    rows.insert(0, rows[0] | {"ingestion_date": None})
    for raw_df, n_files in (
        (create_df(spark, RAW_LOG, rows), 41),
        (create_df(spark, RAW_LOG, []), 0),
    ):
        warehouse = Warehouse.scratch(spark)
        assert warehouse.raw.append(raw_df.coalesce(1), regroup=False) == raw_df.count()
        rebuild_staging(warehouse)
        for table, expected_df in (
            (warehouse.raw, raw_df),
            (warehouse.staging, stage(raw_df)),
        ):
            assert bag(table.read()) == bag(expected_df)
            assert len(table.read().inputFiles()) == n_files
