"""Test the nightly refresh, its recovery from a failure at each write, and fact table repairs."""

import json
import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import bag, files_by_partition
from tests.tables import (
    EDGE_CASE_LINES,
    append_parquet_files,
    at,
    exports,
    create_df,
    line,
    load,
)
from tillhouse.models.fact import current_facts
from tillhouse.models.staging import stage
from tillhouse.models.summary import SUMMARY_VIEW
from tillhouse.plans.backfill import backfill_days
from tillhouse.plans.first_load import bootstrap_from_exports
from tillhouse.plans.layers import run_layer
from tillhouse.plans.refresh import rebuild_models, refresh
from tillhouse.plans.restart_drill import daily_refresh_restart
from tillhouse.plans.rollback import roll_back_ingestion_day
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.warehouse import Warehouse

FIRST_NIGHT = at("2025-02-01 02:00")
SECOND_NIGHT = at("2025-02-02 02:00")
SOURCE_ROWS_BY_RUN = {
    FIRST_NIGHT: EDGE_CASE_LINES[:6],
    SECOND_NIGHT: [
        *EDGE_CASE_LINES[1:],
        line(transaction_date="2025-02-01", loyalty_points=50),
    ],
}

# Tables written after the extract, in write order, mapped to the refresh step that writes them.
STEP_BY_TABLE = {
    "stg_grocery_transactions": "staging",
    "member_totals": "dimensions",
    "dim_products": "dimensions",
    "fact_grocery_transactions": "fact",
    "scd_customers": "history",
}


def make_source(spark, run_time):
    return lambda _: create_df(
        spark, "grocery_transactions", SOURCE_ROWS_BY_RUN[run_time]
    )


def collect_warehouse_tables(warehouse):
    names = (
        "raw",
        "staging",
        "customers",
        "stores",
        "products",
        "fact",
        "customer_history",
    )
    tables = {name: bag(getattr(warehouse, name).read()) for name in names}
    return tables | {"summary": bag(warehouse.scan("gold", SUMMARY_VIEW))}


@pytest.fixture(scope="module")
def undisturbed(spark):
    warehouse = Warehouse.scratch(spark)
    for run_time in SOURCE_ROWS_BY_RUN:
        refresh(warehouse, make_source(spark, run_time), run_time)
    return warehouse


def test_two_nightly_runs_populate_every_layer(undisturbed):
    assert undisturbed.raw.read().count() == undisturbed.staging.read().count() == 18
    summary_df = undisturbed.scan("gold", SUMMARY_VIEW).filter(
        "transaction_date = '2025-01-01'"
    )
    assert bag(summary_df.select("total_transactions", "net_revenue")) == bag([(1, 6)])
    history_df = undisturbed.customer_history.read().filter("customer_id = '1'")
    assert bag(history_df.select("loyalty_points", "valid_from", "valid_to")) == bag(
        [(20, FIRST_NIGHT, SECOND_NIGHT), (50, SECOND_NIGHT, None)]
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_refresh_interrupted_at_every_commit_matches_uninterrupted_run(
    spark, warehouse, undisturbed, stop_once, when
):
    refresh(warehouse, make_source(spark, FIRST_NIGHT), FIRST_NIGHT)
    source = make_source(spark, SECOND_NIGHT)
    for table, step in STEP_BY_TABLE.items():
        stop_once(table, when)
        with pytest.raises(InterruptedError):
            refresh(warehouse, source, SECOND_NIGHT)
        run_log = RunLog(warehouse, SECOND_NIGHT)
        assert run_log.started(step) and not run_log.finished(step)
        assert run_log.started("history") == (step == "history")

        # Simulate a restart: a new process with its own catalog, which must not rerun the extract.
        warehouse = Warehouse(
            spark, warehouse.location, Warehouse.scratch(spark).schemas
        )
        source = pytest.fail
    refresh(warehouse, source, SECOND_NIGHT)
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(undisturbed)


def test_rebuild_from_raw_log_matches_incremental_refresh(warehouse, undisturbed):
    warehouse.raw.append(undisturbed.raw.read())
    assert bag(rebuild_models(warehouse)) == bag(undisturbed.scan("gold", SUMMARY_VIEW))
    for name in ("staging", "customers", "products", "fact"):
        assert bag(getattr(warehouse, name).read()) == bag(
            getattr(undisturbed, name).read()
        )


def test_backfill_removes_voided_lines_and_leaves_other_partitions_unchanged(
    spark, warehouse
):
    raw_df = create_df(
        spark, "raw_grocery_transactions", load(FIRST_NIGHT, *EDGE_CASE_LINES)
    )
    warehouse.fact.replace(current_facts(stage(raw_df)))
    files_before = files_by_partition(warehouse.fact)
    source_df = create_df(
        spark,
        "grocery_transactions",
        [EDGE_CASE_LINES[1] | {"final_amount": 9.0}, line()],
    )
    days = (date(2025, 1, 2), date(2025, 1, 3))

    report_df = backfill_days(warehouse, source_df, *days).drop("revenue_before")
    assert bag(report_df) == bag(
        [
            (None, 1, 1, 0, 3),
            (date(2025, 1, 1), 1, 1, 0, 6),
            (days[0], 2, 1, 1, 9),
            (days[1], 1, 0, 1, 0),
        ]
    )
    first_result = bag(warehouse.fact.read())
    backfill_days(warehouse, source_df, *days)
    assert bag(warehouse.fact.read()) == first_result
    assert {row.ingestion_date for row in warehouse.fact.read().collect()} == {
        FIRST_NIGHT.date()
    }
    files_after = files_by_partition(warehouse.fact)
    assert {
        day for day in files_before if files_before[day] != files_after.get(day)
    } == set(days)

    with pytest.raises(ValueError):
        backfill_days(warehouse, source_df, *reversed(days))


def test_lines_with_colliding_keys_remain_separate_facts(spark, tmp_path):
    lines = [line(product_name="a-b", aisle="c"), line(product_name="a", aisle="b-c")]
    raw_rows = load(FIRST_NIGHT, *lines)
    data_dir = append_parquet_files(
        tmp_path, raw_grocery_transactions=raw_rows, grocery_transactions=lines
    )
    assert bag(daily_refresh_restart(spark, data_dir)) == bag(
        [(date(2025, 1, 1), 4, 2, 2, 4)]
    )


def test_refresh_skips_earlier_bronze_files_and_expires_obsolete_fact_files(
    spark, warehouse
):
    warehouse = Warehouse(
        spark, warehouse.location, warehouse.schemas, expire_after=timedelta(0)
    )
    warehouse_dir = Path(warehouse.location.removeprefix("file:"))
    for day_offset in range(5):
        source_df = create_df(
            spark, "grocery_transactions", [line(unit_price=2.0 * day_offset)]
        )
        refresh(warehouse, lambda _: source_df, FIRST_NIGHT + timedelta(day_offset))
        assert warehouse.products.read().first().avg_unit_price == day_offset
        assert len(list(warehouse_dir.glob("silver/fact*/**/*.parquet"))) == 1

        # Corrupt the bronze files so any later read fails, but preserve their size and mtime.
        for path in warehouse_dir.glob("bronze/**/*.parquet"):
            file_stat = path.stat()
            path.write_bytes(bytes(file_stat.st_size))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.mark.parametrize(
    ("layer", "missing"),
    [
        ("bronze", "raw_gro"),
        ("silver", "stg_gro"),
        ("snapshot", "dim_cust"),
        ("gold", "fact_gro"),
    ],
)
def test_run_layer_error_names_missing_upstream_table(warehouse, layer, missing):
    with pytest.raises(FileNotFoundError, match=missing):
        run_layer(warehouse, layer, FIRST_NIGHT)


def test_rollback_fully_reverts_ingestion_day_after_interruption(
    spark, warehouse, undisturbed, stop_once
):
    bad_batch = load(
        "2025-02-03",
        EDGE_CASE_LINES[1] | {"final_amount": 99.0},
        line(store_name="nowhere"),
    )
    bad_batch = create_df(spark, "raw_grocery_transactions", bad_batch)
    warehouse.raw.append(undisturbed.raw.read().unionByName(bad_batch))
    rebuild_models(warehouse)
    stop_once("fact_grocery_transactions", "before")
    with pytest.raises(InterruptedError):
        roll_back_ingestion_day(warehouse, date(2025, 2, 3))

    for expected_counts in [(1, 1), (0, 0)]:
        report_df = roll_back_ingestion_day(warehouse, date(2025, 2, 3))
        assert (
            report_df.groupBy().sum("facts_reverted", "facts_removed").first()
            == expected_counts
        )
    for name in ("raw", "staging", "customers", "stores", "products", "fact"):
        assert bag(getattr(warehouse, name).read()) == bag(
            getattr(undisturbed, name).read()
        )
    with pytest.raises(PySparkException, match="withdrawn day"):
        warehouse.raw.append(bad_batch)


def test_bootstrap_quarantines_or_rejects_unparseable_timestamps(spark, warehouse):
    timestamps = ("2025-01-02T00:30:00+01:00", "02/01/2025")
    payload = json.dumps([line() | {"transaction_date": ts} for ts in timestamps])
    exports_df = create_df(spark, "export_files", exports("file_id", [payload, "["]))
    with pytest.raises(PySparkException, match="02/01/2025"):
        bootstrap_from_exports(warehouse, exports_df, FIRST_NIGHT, strict=True)

    summary_df = bootstrap_from_exports(warehouse, exports_df, FIRST_NIGHT)
    assert bag(summary_df.select("transaction_date", "net_revenue")) == bag(
        [(date(2025, 1, 1), 2)]
    )
    assert bag(warehouse.raw.read().select("transaction_date")) == bag(zip(timestamps))
    assert bag(warehouse.quarantine.read().select("transaction_date")) == bag(
        [timestamps[1:]]
    )
    with pytest.raises(FileExistsError):
        bootstrap_from_exports(warehouse, exports_df, SECOND_NIGHT)
