"""Tests for surrogate key lookups in dimensions that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.compare import bag, get_executed_plan
from tests.tables import EDGE_CASE_LINES, create_df, load
from tillhouse.models import members
from tillhouse.models.dimensions import rebuild_dimensions
from tillhouse.models.fact import fact_rows
from tillhouse.models.staging import stage
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def star(large, monkeypatch):
    monkeypatch.setattr(members, "_COMMON_SPELLINGS", 2)
    warehouse = Warehouse.scratch(large)
    raw_df = create_df(
        large, "raw_grocery_transactions", load("2025-02-01", *EDGE_CASE_LINES)
    )
    staged_df = warehouse.staging.replace(stage(raw_df))
    return staged_df, rebuild_dimensions(warehouse, staged_df)


def test_key_lookup_avoids_shuffle(star):
    staged_df, dims = star
    fact_df = fact_rows(staged_df, dims)
    assert "hashpartitioning" not in get_executed_plan(fact_df)
    assert bag(fact_df) == bag(fact_rows(staged_df))


def test_key_lookup_matches_join_for_missing_rekeyed_and_duplicate_members(star):
    staged_df, dims = star
    rekeyed_df = dims.customer.filter("customer_id IN ('1', '2')")
    customers_df = dims.customer.filter("customer_id NOT IN ('2', '6')").unionByName(
        rekeyed_df.withColumn("customer_key", F.lit("other"))
    )
    actual_df = members.with_dimension_members(staged_df, customer=customers_df)
    expected_df = staged_df.join(customers_df.drop("loyalty_points"), "customer_id")
    assert bag(actual_df.select(*staged_df.columns, "customer.customer_key")) == bag(
        expected_df.select(*staged_df.columns, "customer_key")
    )
