"""Tests for upsert shuffle and materialization costs, and that optimizations preserve values."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import bag, get_executed_plan
from tests.tables import EDGE_CASE_LINES, create_df, load
from tillhouse.models.dimensions import rebuild_dimensions
from tillhouse.models.fact import current_facts, load_new_facts
from tillhouse.models.staging import stage
from tillhouse.operators import upsert as upserts
from tillhouse.plans.compaction import profile_file_layout
from tillhouse.sources.narrow import pack_columns, unpack_columns
from tillhouse.sources.warehouse import Warehouse


def test_fact_upsert_shuffles_and_writes_once(spark, warehouse, monkeypatch):
    loads = [load(day, *EDGE_CASE_LINES) for day in ("2025-02-01", "2025-02-02")]
    staged_dfs = [
        stage(create_df(spark, "raw_grocery_transactions", rows)) for rows in loads
    ]
    dimensions = rebuild_dimensions(warehouse, staged_dfs[0])
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        if "transaction_key" in writer._df.columns:
            plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for staged_df in staged_dfs:
        result = load_new_facts(
            warehouse, warehouse.staging.replace(staged_df), dimensions
        )
        assert (result.keys, result.repeated_keys, result.rows_dropped) == (5, 1, 1)
        assert bag(warehouse.fact.read()) == bag(current_facts(staged_df))
    assert [plan.count("partitioning(") for plan in plans] == [1, 1]
    assert warehouse.fact.version().notes == result.counts() | {
        "watermark": "2025-02-02"
    }


@pytest.mark.parametrize("copies", [1, 40_000])
def test_upsert_pre_aggregates_only_skewed_batches(large, monkeypatch, copies):
    materialize_calls = []
    materialize = upserts.materialize
    monkeypatch.setattr(upserts, "ROWS_PER_TASK", 5_000)
    monkeypatch.setattr(
        upserts,
        "materialize",
        lambda *args: materialize_calls.append(args) or materialize(*args),
    )
    table = Warehouse.scratch(large).table("silver", "things", "part", ["thing_key"])
    key = F.md5(F.least("id", F.lit(59_999)).cast("string")).alias("thing_key")
    batch_df = large.range(59_999 + copies).select(
        "id", key, F.pmod(F.hash(key), 2).alias("part")
    )

    result = upserts.upsert(table, batch_df, ["thing_key"], ["id"], repeatable=True)
    assert (result.keys, result.rows_dropped, bool(materialize_calls)) == (
        60_000,
        copies - 1,
        copies > 1,
    )
    assert profile_file_layout(table).agg(F.sum("overlapping_files")).first()[0] == 0
    files = table.read().inputFiles()
    keys = [row.thing_key for row in large.read.parquet(files[0]).collect()]
    assert len(files) >= 12 and keys == sorted(keys)


def test_pack_unpack_round_trip_is_lossless(spark):
    keys = ["0f" * 16, "0F" * 16, "zz" * 16, "é" * 16, "\x0f" * 16, "", None]
    amounts = ["1.83", "-0.005", "0.000000001", "9" * 29, "9" * 16 + ".999", "0"]
    rows = zip(keys, [*map(Decimal, amounts), None], strict=True)
    df = spark.createDataFrame(rows, "store_key string, amount decimal(38,9)")
    packed_df = pack_columns(df)
    assert packed_df.first() == (b"\x0f" * 16, Decimal("1.83"), None)
    assert unpack_columns(packed_df, df.schema).dtypes == df.dtypes
    assert bag(unpack_columns(packed_df, df.schema)) == bag(df)
