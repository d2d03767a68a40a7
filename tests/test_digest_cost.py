"""Tests for the sort cost and correctness of incrementally refreshing dimension totals."""

import re

from pyspark.sql import DataFrameWriter

from tests.compare import bag, get_executed_plan
from tests.tables import EDGE_CASE_LINES, create_df, line, load
from tillhouse.columns import SOURCE_COLUMNS
from tillhouse.models.digest import refresh_dimensions
from tillhouse.models.dimensions import member_totals, merge_totals
from tillhouse.models.staging import rebuild_staging, stage


def test_refresh_sorts_only_customer_columns(spark, warehouse, monkeypatch):
    raw_df = create_df(
        spark, "raw_grocery_transactions", load("2025-02-01", *EDGE_CASE_LINES)
    )
    warehouse.staging.replace(stage(raw_df))
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    refresh_dimensions(warehouse)
    (sort_subplan,) = re.findall(r"Sort \[.*?FileScan[^\n]*", plans[0], re.DOTALL)
    assert "customer_id" in sort_subplan
    assert not re.search(
        "Generate|store_name|product_name|aisle|unit_price", sort_subplan
    )


def test_digest_totals_match_full_recomputation(spark, warehouse):
    blank_lines = [
        line(**dict.fromkeys(SOURCE_COLUMNS)),
        line(store_name="", product_name="", aisle=""),
    ]
    batches = [
        [],
        load("2025-02-01", *EDGE_CASE_LINES, *blank_lines) * 2,
        load("2025-02-02", *blank_lines, line()),
    ]
    for batch in batches:
        warehouse.raw.append(create_df(spark, "raw_grocery_transactions", batch))
        rebuild_staging(warehouse)
        refresh_dimensions(warehouse)
        actual_df = merge_totals(warehouse.digest.read())
        expected_df = member_totals(warehouse.staging.read())
        assert actual_df.dtypes == expected_df.dtypes
        assert bag(actual_df) == bag(expected_df)
