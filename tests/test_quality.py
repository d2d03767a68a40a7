from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import bag
from tests.tables import EDGE_CASE_LINES, append_parquet_files, create_df, line, load
from tillhouse.models.staging import stage
from tillhouse.quality import checks
from tillhouse.quality.monitors import check_freshness, detect_null_drift
from tillhouse.quality.offenders import rejected_rows
from tillhouse.quality.overcounts import find_spelling_duplicates, find_retracted_facts


def create_raw_df(spark, *batches):
    return create_df(
        spark, "raw_grocery_transactions", [row for batch in batches for row in batch]
    )


def test_declared_checks_report_exactly_the_injected_violations(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path, raw_grocery_transactions=load("2025-02-01", *EDGE_CASE_LINES)
    )
    report_df = checks.quality_report(spark, data_dir)
    assert report_df.count() == 22
    assert bag(report_df.filter("status != 'pass'")) == bag(
        [
            ("staging", "transaction_id", "not_null", None, "error"),
            ("staging", "customer_id", "not_null", 1, "fail"),
            ("customers", "customer_id", "not_null", 1, "fail"),
            ("products", "aisle", "not_null", 1, "fail"),
            ("fact", "transaction_date", "not_null", 1, "fail"),
            ("fact", "transaction_key", "unique", 1, "fail"),
        ]
    )


def test_nulls_are_not_duplicates_or_orphans_and_check_errors_do_not_abort_run(spark):
    children_df = spark.createDataFrame(
        [(1,), (9,), (9,), (None,), (None,)], "id bigint"
    )
    unreadable_df = spark.range(1).select(
        F.raise_error("planned failure").cast("int").alias("id")
    )
    models = {
        "children": children_df,
        "parents": spark.range(3),
        "unreadable": unreadable_df,
    }
    declared_checks = [
        *checks.unique("children", "id"),
        *checks.relationships("children", id="parents"),
        *checks.not_null("children", "id", "absent"),
        *checks.not_null("absent", "id"),
        *checks.unique("unreadable", "id"),
        checks.Check("children", "id", "no_such_check"),
    ]
    report_df = checks.run_checks(spark, models, declared_checks)
    assert [row.failures for row in report_df.collect()] == [
        1,
        2,
        2,
        None,
        None,
        None,
        None,
    ]

    checks.run_checks(spark, models, checks.unique("parents", "id"), must_pass=True)
    with pytest.raises(checks.QualityError):
        checks.run_checks(spark, models, declared_checks[:1], must_pass=True)


def test_storage_failure_is_raised_not_reported_as_check_error(spark, tmp_path):
    # This dummy file is deliberately not valid Parquet.
    (tmp_path / "rows.parquet").write_text("unreadable")
    models = {"lost": spark.read.schema("id int").parquet(str(tmp_path))}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        checks.run_checks(spark, models, checks.unique("lost", "id"))


def test_rejected_rows_report_first_rejection_reason(spark):
    rejected_df = rejected_rows(
        create_raw_df(spark, load("2025-02-01", *EDGE_CASE_LINES))
    )
    assert dict(rejected_df.select("transaction_id", "reason").collect()) == {
        "t05": "negative_amount",
        "t06": "no_store",
        "t07": "no_customer",
        "t08": "no_aisle",
        "t09": "no_product",
        "t12": "no_amount",
    }


def test_fact_is_retracted_only_when_latest_record_is_invalid(spark):
    versions = {
        "withdrawn": (5.0, 5.0, -5.0),
        "restored": (5.0, -5.0, 6.0),
        "never": (-1.0,) * 3,
    }
    batches = [
        load(f"2025-02-0{day}", line(product_name=name, final_amount=amount))
        for name, amounts in versions.items()
        for day, amount in enumerate(amounts, 1)
    ]
    retracted_df = find_retracted_facts(stage(create_raw_df(spark, *batches)))
    actual_df = retracted_df.select("product_name", "fact_amount", "corrected_amount")
    assert bag(actual_df) == bag([("withdrawn", 5, -5)])


def test_line_reingested_with_different_spelling_is_double_counted(spark):
    first = load("2025-02-01", line(final_amount=2.0), line(product_name="kale"))
    second = load(
        "2025-02-02", line(aisle="PRODUCE", final_amount=3.0), line(product_name="kale")
    )
    duplicates_df = find_spelling_duplicates(stage(create_raw_df(spark, first, second)))
    actual_df = duplicates_df.select(
        "product_name", "fact_count", "net_amount", "surplus_amount"
    )
    assert bag(actual_df) == bag([("Onions", 2, 5, 2)])


def test_store_freshness_is_based_on_latest_sale(spark):
    last_sales = {
        "fresh": "2025-02-09",
        "slow": "2025-02-03",
        "quiet": "2025-02-02",
        "odd": None,
    }
    lines = [
        line(store_name=name, transaction_date=day) for name, day in last_sales.items()
    ]
    freshness_df = check_freshness(
        create_raw_df(spark, load("2025-02-04", lines[1]), load("2025-02-10", *lines))
    )
    assert bag(freshness_df.select("store_name", "longest_silence", "status")) == bag(
        [
            ("Fresh", 0, "pass"),
            ("Slow", 5, "warn"),
            ("Quiet", 0, "fail"),
            ("Odd", 0, "fail"),
        ]
    )


def test_null_drift_flags_spike_but_not_stable_null_rate(spark):
    def make_batch(day, n_nulls):
        lines = [line(aisle=None)] * n_nulls + [line()] * (100 - n_nulls)
        return load(f"2025-02-0{day}", *lines)

    drift_df = detect_null_drift(
        create_raw_df(spark, make_batch(1, 12), make_batch(2, 14), make_batch(3, 60))
    ).filter("has_drifted")
    actual_df = drift_df.select("ingestion_date", "column_name", "usual_share")
    assert bag(actual_df) == bag([(date(2025, 2, 3), "aisle", 0.13)])
