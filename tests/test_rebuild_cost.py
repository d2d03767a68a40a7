"""Test the per-task cost of rebuilding the fact table from the full raw log."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import bag, get_executed_plan
from tests.tables import EDGE_CASE_LINES, create_df, line, load
from tillhouse.models.fact import current_facts
from tillhouse.models.staging import stage
from tillhouse.operators import dealing
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.refresh import rebuild_models


def test_rebuild_sorts_only_after_single_shuffle(spark, warehouse, monkeypatch):
    extra_lines = [
        line(store_name="", unit_price=price) for price in (None, 1.001, 1.002, 1.0)
    ]
    extra_lines.append(line(transaction_date=None, final_amount=1e20))
    rows = load("2025-02-01", *EDGE_CASE_LINES) * 2 + load(
        "2025-02-02", *EDGE_CASE_LINES[:3], *extra_lines
    )
    raw_df = create_df(spark, "raw_grocery_transactions", rows)
    warehouse.raw.append(raw_df)
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        if "transaction_key" in writer._df.columns:
            plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rebuild_models(warehouse)
    _, before_shuffle = plans[0].split("Exchange hashpartitioning")
    assert "Sort" not in before_shuffle
    assert bag(warehouse.fact.read()) == bag(current_facts(stage(raw_df)))


@pytest.mark.parametrize("n_rows", [0, 50_000, 100_000])
def test_rows_per_task_are_bounded_regardless_of_input_size_and_skew(
    large, monkeypatch, n_rows
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 5_000)
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 20_000).alias("key")
    df = large.range(n_rows).select(key, "id")

    repartitioned_df = dealing.repartition_by_key(df, ["key"], ["id"])
    assert (
        repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .filter("count > 7500")
        .isEmpty()
    )
    assert bag(latest_per_key(repartitioned_df, ["key"], ["id"])) == bag(
        df.groupBy("key").max("id")
    )
