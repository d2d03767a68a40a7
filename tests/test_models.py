"""Test the star schema models against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import bag, files_by_partition, get_executed_plan
from tests.tables import EDGE_CASE_LINES, append_parquet_files, create_df, line, load
from tillhouse.models import dimensions, fact, staging, summary
from tillhouse.models.digest import refresh_dimensions
from tillhouse.reports.dashboard import dashboard_extract
from tillhouse.sources.warehouse import Warehouse


def stage_loads(spark, *batches):
    raw_df = create_df(
        spark, "raw_grocery_transactions", [row for batch in batches for row in batch]
    )
    return staging.stage(raw_df)


def build_test_dimensions(staged_df):
    builders = (dimensions.customers_of, dimensions.stores_of, dimensions.products_of)
    return dimensions.Dimensions(*(build(staged_df) for build in builders))


def priced(**amounts):
    return [
        line(product_name=name, final_amount=float(net))
        for name, net in amounts.items()
    ]


@pytest.fixture
def edge_rows(spark):
    return stage_loads(spark, load("2025-02-01", *EDGE_CASE_LINES))


def test_dimensions(edge_rows):
    customers_df, stores_df, products_df = build_test_dimensions(edge_rows)
    expected_points = {None: 9, "1": 20, "2": None, "3": 7, "4": 8, "5": 2, "6": 4}
    assert bag(customers_df.drop("customer_key")) == bag(expected_points.items())
    assert bag(stores_df.drop("store_key")) == bag([("Green Plaza",), ("Joe's Mart",)])
    assert bag(products_df.drop("product_key")) == bag(
        [
            ("Onions", "Produce", 1.5),
            ("Onions", "Canned Goods", 4),
            ("Sugar-Free Gum", "Health&Beauty", 2),
            ("Milk", "Dairy", 3.25),
            ("Milk", None, 3),
        ]
    )


def test_initial_load_summary_in_dashboard_order(warehouse, edge_rows):
    warehouse.fact.replace(
        fact.fact_rows(edge_rows, dimensions.rebuild_dimensions(warehouse, edge_rows))
    )
    numbered_df = summary.with_dashboard_row_number(summary.publish_summary(warehouse))
    assert ["|".join(map(str, row)) for row in sorted(numbered_df.collect())] == [
        "1|Joe's Mart|Sugar-Free Gum|Health&Beauty|2025-01-03|1|3|5.00|5.00|0.00|0.00|None",
        "2|Green Plaza|Onions|Produce|2025-01-02|2|2|2.01|0.00|2.01|1.01|25",
        "3|Green Plaza|Onions|Produce|2025-01-01|2|6|9.00|0.50|8.50|4.25|21",
        "4|Green Plaza|Milk|Dairy|None|1|1|3.00|0.00|3.00|3.00|3",
    ]


def test_lines_without_dimension_match_are_dropped(any_size):
    staged_df = stage_loads(any_size, load("2025-02-01", *EDGE_CASE_LINES))
    dims = build_test_dimensions(staged_df)
    assert bag(fact.fact_rows(staged_df, dims)) == bag(fact.fact_rows(staged_df))

    dims = dims._replace(
        customer=dims.customer.filter("customer_id != '6'"),
        store=dims.store.filter("store_name = 'Green Plaza'"),
    )
    matched_rows = fact.fact_rows(staged_df, dims).collect()
    assert sorted(row.loyalty_points for row in matched_rows) == [5, 10, 11, 20]


def test_fact_foreign_keys_come_from_dimensions(any_size):
    staged_df = stage_loads(any_size, load("2025-02-01", line()))
    dims = build_test_dimensions(staged_df)._asdict().items()
    rekeyed_dims = (
        dim_df.withColumn(f"{name}_key", F.lit(f"{name} 1")) for name, dim_df in dims
    )
    keys_df = fact.fact_rows(staged_df, dimensions.Dimensions(*rekeyed_dims)).select(
        *fact.KEYS[1:]
    )
    assert bag(keys_df) == bag([("customer 1", "store 1", "product 1")])


def test_initial_load_scans_raw_data_at_most_three_times(
    large, sample_data, monkeypatch
):
    staged_df = staging.read_staged(large, sample_data)
    rows_read = large.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        fact,
        "read_staged",
        lambda *_: staged_df.mapInArrow(count_rows, staged_df.schema),
    )
    fact.fact_transactions(large, sample_data)
    assert 0 < rows_read.value <= 3 * staged_df.count()


def test_summary_view_reflects_updates_and_prunes_partitions(
    spark, warehouse, tmp_path
):
    data_dir = append_parquet_files(
        tmp_path, raw_grocery_transactions=load("2025-02-01", *priced(kale=1))
    )
    summary.sales_summary(spark, data_dir, warehouse)
    updates_df = stage_loads(spark, load("2025-02-02", *priced(kale=3, leeks=4)))
    fact.load_new_facts(
        warehouse, updates_df, dimensions.rebuild_dimensions(warehouse, updates_df)
    )

    view_df = warehouse.scan("gold", summary.SUMMARY_VIEW).filter(
        "transaction_date = '2025-01-01'"
    )
    assert bag(view_df.select("product_name", "net_revenue")) == bag(
        [("Kale", 3), ("Leeks", 4)]
    )
    assert "PartitionFilters: [isnotnull(sale_day" in get_executed_plan(view_df)


def test_products_with_colliding_keys_stay_distinct_in_summary(spark, tmp_path):
    lines = (line(product_name="a-b", aisle="c"), line(product_name="a", aisle="b-c"))
    data_dir = append_parquet_files(
        tmp_path, raw_grocery_transactions=load("2025-02-01", *lines)
    )
    summary_df = summary.sales_summary(spark, data_dir).select(
        "product_name", "total_transactions"
    )
    assert bag(summary_df) == bag([("A-B", 1), ("A", 1)])
    assert fact.fact_incremental(spark, data_dir).count() == 1


def test_consecutive_incremental_loads_upsert_facts(spark, warehouse):
    late_line = line(product_name="d", final_amount=40.0, transaction_date="2024-01-01")
    runs = [
        (load("2025-02-01", *priced(z=-1)), []),
        (load("2025-02-02", *priced(a=10, b=20)), [10, 20]),
        (load("2025-02-02 14:00", *priced(a=10, b=20, c=30)), [10, 20]),
        (load("2025-02-03", *priced(a=11, b=20, c=30)), [11, 20, 30]),
        (load("2025-02-04", *priced(a=-5, c=30)), [11, 20, 30]),
        (load("2025-02-05", late_line), [11, 20, 30, 40]),
    ]
    batches = [batch for batch, _ in runs]
    dims = dimensions.rebuild_dimensions(warehouse, stage_loads(spark, *batches))
    files_per_run = []
    for batch_count, (_, expected) in enumerate(runs, 1):
        fact.load_new_facts(warehouse, stage_loads(spark, *batches[:batch_count]), dims)
        assert (
            sorted(row.final_amount for row in warehouse.fact.read().collect())
            == expected
        )
        files_per_run.append(files_by_partition(warehouse.fact).get(date(2025, 1, 1)))
    assert files_per_run[-1] == files_per_run[-2] != files_per_run[-3]


def test_materialized_summary_applies_corrections_without_rewriting_other_partitions(
    spark, warehouse
):
    first_batch = load("2025-02-01", *priced(a=1.004), line(transaction_date=None))
    second_batch = load("2025-02-02", *priced(a=3.004, A=0.004))
    materialized = summary.MaterializedSummary(warehouse)
    materialized.catch_up(stage_loads(spark, first_batch))
    files_before = files_by_partition(materialized.table)
    for _ in range(2):
        materialized.catch_up(stage_loads(spark, first_batch, second_batch))
        summary_df = materialized.table.read().select(
            "product_name", "total_transactions", "net_revenue"
        )
        assert bag(summary_df) == bag([("A", 2, Decimal("3.01")), ("Onions", 1, 2)])
    assert files_by_partition(materialized.table)[None] == files_before[None]


def test_incremental_dimension_refresh_matches_full_rebuild(spark, warehouse):
    first_batch = load("2025-02-02", *EDGE_CASE_LINES[:6])
    second_batch = load("2025-02-02 14:00", *EDGE_CASE_LINES[4:])
    backdated_batch = load(
        "2025-02-01", line(unit_price=90.0, store_name="closed shop")
    )
    undated_batch = [
        backdated_batch[0] | {"_ingested_at": None, "ingestion_date": None}
    ]
    for batch in (
        first_batch,
        second_batch,
        [],
        backdated_batch,
        second_batch,
        undated_batch,
    ):
        warehouse.raw.append(create_df(spark, "raw_grocery_transactions", batch))
        staging.rebuild_staging(warehouse)
        rebuilt_dims = build_test_dimensions(staging.stage(warehouse.raw.read()))
        assert list(map(bag, refresh_dimensions(warehouse))) == list(
            map(bag, rebuilt_dims)
        )


def test_refresh_detects_overwritten_and_purged_raw_partitions(spark, warehouse):
    raw_rows = [
        row
        for n in (1, 2, 3)
        for row in load(f"2025-02-0{n}", line(unit_price=float(n)))
    ]
    warehouse.raw.append(create_df(spark, "raw_grocery_transactions", raw_rows))

    def refresh_and_get_avg_price():
        staging.rebuild_staging(warehouse)
        return refresh_dimensions(warehouse).product.first().avg_unit_price

    def overwrite_partition(day, rows):
        raw_df = create_df(spark, "raw_grocery_transactions", rows).drop(
            "ingestion_date"
        )
        raw_df.write.parquet(
            f"{warehouse.raw.folder}/ingestion_date={day}", mode="overwrite"
        )

    assert refresh_and_get_avg_price() == 2
    overwrite_partition("2025-02-01", [raw_rows[0] | {"unit_price": 7.0}])
    assert refresh_and_get_avg_price() == 4
    overwrite_partition("2025-02-02", [])
    assert refresh_and_get_avg_price() == 5 and warehouse.raw.count() == 2


def test_staging_rewrites_only_partitions_with_new_rows(spark, warehouse):
    files_per_run = []
    for ingested_at in ("2025-02-01", "2025-02-02", "2025-02-02 14:00"):
        warehouse.raw.append(
            create_df(spark, "raw_grocery_transactions", load(ingested_at, line()))
        )
        staging.rebuild_staging(warehouse)
        assert bag(warehouse.staging.read()) == bag(staging.stage(warehouse.raw.read()))
        files_per_run.append(files_by_partition(warehouse.staging)[date(2025, 2, 1)])
    assert files_per_run[0] == files_per_run[1] == files_per_run[2]


def test_staging_casts_json_types_and_rejects_invalid_values(spark):
    raw_df = create_df(
        spark,
        "raw_grocery_transactions",
        load("2025-02-01", line(customer_id=12345678)),
    )
    json_typed_df = raw_df.withColumns(
        {
            "customer_id": F.col("customer_id").cast("double"),
            "transaction_date": F.lit("2025-01-01T10:00:00+01:00"),
        }
    )
    assert bag(staging.stage(json_typed_df)) == bag(staging.stage(raw_df))
    with pytest.raises(
        PySparkException, match="cannot convert transaction_date: yesterday"
    ):
        staging.stage(
            raw_df.withColumn("transaction_date", F.lit("yesterday"))
        ).collect()


def test_invalid_untyped_rows_are_quarantined_or_raise_in_strict_mode(
    spark, warehouse, awkward_data
):
    strict_warehouse = Warehouse.scratch(spark)
    with pytest.raises(staging.ConversionError):
        staging.stage_untyped_transactions(
            spark, awkward_data, strict_warehouse, strict=True
        )
    assert not strict_warehouse.table("bronze", "stg_untyped_transactions").exists()

    typed_df = staging.stage_untyped_transactions(spark, awkward_data, warehouse)
    untyped_df = spark.read.parquet(f"{awkward_data}/untyped_transactions.parquet")
    invalid_df = typed_df.filter("bad_columns != ''").select("row_id", "bad_columns")
    valid_df = typed_df.filter("bad_columns = ''").drop("bad_columns")
    assert bag(warehouse.scan("bronze", "stg_untyped_transactions")) == bag(valid_df)
    quarantined_df = warehouse.scan("bronze", "quarantined_untyped_transactions")
    assert bag(quarantined_df) == bag(untyped_df.join(invalid_df, "row_id"))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_data):
    staged_df = staging.read_staged(spark, sample_data)
    stores_plan = get_executed_plan(dimensions.stores_of(staged_df))
    assert (
        "PushedFilters: [IsNotNull(store_name)], ReadSchema: struct<store_name:string>"
        in stores_plan
    )

    summary_plan = get_executed_plan(summary.read_summary(spark, sample_data))
    assert (
        "IsNotNull(customer_id)" in summary_plan
        and "transaction_id" not in summary_plan
    )
    assert "GreaterThan(final_amount,-1.0E-9)" in summary_plan
    assert summary_plan.count("Exchange") == 2


def test_dimensions_apply_title_case_after_deduplication(spark, sample_data):
    staged_df = staging.read_staged(spark, sample_data)
    for dim_df in (
        dimensions.stores_of(staged_df),
        dimensions.products_of(staged_df).select("aisle"),
    ):
        after_first_shuffle, _, before_first_shuffle = get_executed_plan(
            dim_df
        ).rpartition("Exchange")
        assert (
            "initcap" in after_first_shuffle and "initcap" not in before_first_shuffle
        )


def test_dashboard_datasets_reconcile_with_summary(spark, warehouse, awkward_data):
    datasets = dashboard_extract(spark, awkward_data, warehouse).collect()
    totals_df = summary.read_summary(spark, awkward_data).agg(
        *(F.sum(name).alias(name) for name in ("total_transactions", "net_revenue"))
    )
    assert len(datasets) == 5
    for name, total in totals_df.first().asDict().items():
        assert {row[name] for row in datasets} == {total, None}
    for row in datasets:
        assert warehouse.scan("gold", row.data_set).count() == row.row_count
