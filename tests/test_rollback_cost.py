"""Test how many rows are reprocessed when an ingestion day is rolled back."""

from datetime import date

from tests.compare import bag
from tests.tables import create_df, line, load
from tillhouse.models.fact import current_facts
from tillhouse.models.staging import stage
from tillhouse.plans import rollback
from tillhouse.plans.refresh import rebuild_models


def test_rollback_reprocesses_only_lines_with_affected_timestamps(
    spark, warehouse, monkeypatch
):
    lines = [line(transaction_date=f"2025-01-01 09:0{minute}") for minute in range(9)]
    lines.append(line(transaction_date=None))
    good_batch = load("2025-02-01", *lines)
    bad_batch = load("2025-02-02", *lines[-2:])
    warehouse.raw.append(
        create_df(spark, "raw_grocery_transactions", good_batch + bad_batch)
    )
    rebuild_models(warehouse)
    row_counts = []
    monkeypatch.setattr(
        rollback,
        "current_facts",
        lambda df: row_counts.append(df.count()) or current_facts(df),
    )

    rollback.roll_back_ingestion_day(warehouse, date(2025, 2, 2))
    assert row_counts == [2]
    expected_df = current_facts(
        stage(create_df(spark, "raw_grocery_transactions", good_batch))
    )
    assert bag(warehouse.fact.read()) == bag(expected_df)
