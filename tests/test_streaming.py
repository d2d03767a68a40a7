"""Streaming jobs match the batch result regardless of row order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, bag, files_by_partition
from tests.tables import (
    append_parquet_files,
    at,
    generate_edge_case_tables,
    exports,
    create_df,
    line,
    load,
    snapshot,
)
from tillhouse.definitions import get_job_sql
from tillhouse.jobs import all_jobs
from tillhouse.models.sales import to_sales
from tillhouse.models.staging import stage
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.models import add_customer_changes, publish_customers
from tillhouse.streaming.trips import merge_trips_batch

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
NUM_BATCHES = 3


def delete_last_commits(warehouse):
    """Simulate a crash between write and commit, so each stream replays its last micro-batch."""
    for commits_dir in Path(warehouse.location.removeprefix("file:")).glob(
        "*/*/_checkpoint/commits"
    ):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_in_deliveries(spark, name, folder):
    tables = generate_edge_case_tables(seed=1)
    if name == "stream_price_alerts":
        append_parquet_files(
            folder, raw_grocery_transactions=tables.pop("raw_grocery_transactions")
        )
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    location = str(folder / "warehouse")
    for batch_id in range(NUM_BATCHES):
        append_parquet_files(
            folder,
            **{table: rows[batch_id::NUM_BATCHES] for table, rows in tables.items()},
        )
        warehouse = Warehouse(spark, location, Warehouse.scratch(spark).schemas)
        if batch_id == NUM_BATCHES - 1:
            delete_last_commits(warehouse)
        result_df = STREAMING_JOBS[name](spark, str(folder), warehouse)
    assert_matches_sql(result_df, str(folder), get_job_sql(name))


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                run_in_deliveries, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMING_JOBS
        }


def test_late_snapshots_split_and_merge_scd_versions(spark, warehouse, tmp_path):
    name = "stream_customer_history"
    append_parquet_files(tmp_path, grocery_transactions=[], raw_grocery_transactions=[])
    history_table = warehouse.table("silver", "scd_customers_live", "closed_month")
    january_files = []
    for points_by_day in (
        {
            "2025-01-05": 1,
            "2025-01-20": 2,
            "2025-02-02": 3,
            "2025-02-20": 4,
            "2025-03-05": 5,
        },
        {"2025-02-10": None},
        {"2025-02-20": 5},
    ):
        rows = [
            row
            for day, points in points_by_day.items()
            for row in snapshot(day, (1, points))
        ]
        data_dir = append_parquet_files(tmp_path, loyalty_snapshots=rows)
        assert_matches_sql(
            STREAMING_JOBS[name](spark, data_dir, warehouse),
            data_dir,
            get_job_sql(name),
        )
        january_files.append(files_by_partition(history_table)[date(2025, 1, 1)])
    assert january_files[0] == january_files[-1]


def test_streams_raw_log_partitioned_by_day(spark, awkward_data, tmp_path):
    raw_df = spark.read.parquet(f"{awkward_data}/raw_grocery_transactions.parquet")
    raw_df.write.parquet(
        f"{tmp_path}/raw_grocery_transactions.parquet", partitionBy="ingestion_date"
    )
    result_df = STREAMING_JOBS["stream_load_quality"](spark, str(tmp_path))
    assert_matches_sql(result_df, awkward_data, get_job_sql("stream_load_quality"))


def test_ingest_adds_timestamps_and_quarantines_malformed_records(
    spark, warehouse, tmp_path
):
    # The truncated record is synthetic test data.
    data_dir = append_parquet_files(
        tmp_path, export_records=exports("record_id", ["{}", '{"aisle": '])
    )
    STREAMING_JOBS["stream_ingest_records"](spark, data_dir, warehouse)
    (record,) = warehouse.scan("bronze", "raw_export_records").collect()
    assert record.ingestion_date == record["_ingested_at"].date()
    quarantined_df = warehouse.scan("bronze", "quarantined_streamed_records")
    assert [row.json_text for row in quarantined_df.collect()] == ['{"aisle": ']


def test_late_sale_merges_two_trips_across_midnight(spark, warehouse):
    table = warehouse.table("gold", "trips", "trip_day")
    batches = [
        ["2025-01-01 23:40", "2025-01-02 00:40"],
        ["2025-01-02 00:10"],
        ["2025-01-02 01:10"],
    ]
    trip_counts = []
    for batch_id, timestamps in enumerate(batches):
        lines = [line(transaction_date=timestamp) for timestamp in timestamps]
        merge_trips_batch(
            table, to_sales(create_df(spark, "grocery_transactions", lines)), batch_id
        )
        trip_counts.append(table.read().count())
    assert trip_counts == [2, 1, 1]
    assert bag(table.read().select("trip_start", "trip_end", "line_count")) == bag(
        [(at("2025-01-01 23:40"), at("2025-01-02 01:10"), 4)]
    )


def test_sliding_revenue_is_stateless_and_writes_one_file_per_small_partition(
    spark, warehouse, awkward_data
):
    STREAMING_JOBS["stream_sliding_revenue"](spark, awkward_data, warehouse)
    files = files_by_partition(warehouse.table("gold", "sliding_revenue", "window_day"))
    assert {len(paths) for paths in files.values()} == {1}
    assert not list(
        Path(warehouse.location.removeprefix("file:")).glob("*/*/_checkpoint/state")
    )


def test_small_batches_do_not_rewrite_customers_until_compaction(spark, warehouse):
    changes_table = warehouse.table("silver", "changes", "batch_no")
    partition_sizes = []
    for batch_id, customer_ids in enumerate([range(50), [1], [1, 2], [3]]):
        lines = [
            line(customer_id=customer_id, loyalty_points=batch_id)
            for customer_id in customer_ids
        ]
        batch_df = stage(
            create_df(spark, "raw_grocery_transactions", load("2025-02-01", *lines))
        )
        add_customer_changes(changes_table, batch_df, batch_id, max_batches=3)
        partition_sizes.append(
            dict(changes_table.read().groupBy("batch_no").count().collect())
        )
    assert partition_sizes[2:] == [{0: 50, 1: 1, 2: 2}, {3: 50}]
    changed_df = publish_customers(warehouse, changes_table).filter(
        "loyalty_points > 0"
    )
    assert bag(changed_df.select("customer_id", "loyalty_points")) == bag(
        zip("123", [2, 2, 3])
    )


def test_stream_cleans_up_scratch_space(spark, awkward_data, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), Warehouse.scratch(spark).schemas)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("tillhouse/*"))
    STREAMING_JOBS["stream_fact_upsert"](spark, awkward_data, warehouse)
    assert set(scratch_dir.glob("tillhouse/*")) == paths_before
