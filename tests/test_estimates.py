"""Compare sketch estimates with exact results, at cardinalities above every sketch's capacity."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillhouse.analytics import estimates
from tillhouse.functions.text import standardize_names
from tillhouse.models.sales import to_sales, read_sales
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module", params=["generated", "awkward"])
def sales(spark, request, awkward_data):
    if request.param == "awkward":
        return read_sales(spark, awkward_data)
    lines_df = spark.range(240_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 7, if(id % 190 = 1, 8, if(id % 400 = 2, 9, id div 2))) AS customer_id",
        "elt(int(id % 7 % 3) + 1, 'north', 'NORTH', 'south') AS store_name",
        "timestamp_ntz'2025-01-06' + make_dt_interval(int(id % 11)) AS transaction_date",
        "elt(int(id % 5 % 4) + 1, 'dairy', 'Dairy', 'fruit', if(id < 99, 'rare', 'tea')) AS aisle",
        "concat('Item ', int(1 / rand(1))) AS product_name",
        "exp(randn(2)) AS final_amount",
    )
    return materialize(to_sales(lines_df))


def test_distinct_customer_estimates_at_every_rollup_level(sales):
    group_keys = ("store_name", "week_start")
    exact_df = (
        standardize_names(sales)
        .cube(*group_keys)
        .agg(F.count("*"), F.count_distinct("customer_id"))
    )
    estimated_df = estimates.roll_up_customer_sketches(
        materialize(estimates.customer_sketches(sales))
    )
    assert {row[:2]: row[2:] for row in estimated_df.collect()} == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.03)) for row in exact_df.collect()
    }


def test_quantiles_are_within_rank_tolerance(sales):
    grouped_df = (
        standardize_names(sales)
        .groupBy("store_name", "aisle")
        .agg(F.array_agg("final_amount"))
    )
    values = {row[:2]: sorted(row[2]) for row in grouped_df.collect()}
    rows = estimates.estimate_line_value_quantiles(sales).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        k: len(v) for k, v in values.items()
    }
    for row in rows:
        sorted_values = values[row[:2]]
        tolerance = 0.001 * row.line_count + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = sorted_values.index(estimate) + 1
            max_rank = min_rank + sorted_values.count(estimate) - 1
            assert (
                min_rank - tolerance
                <= quantile * row.line_count
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_values(sales):
    rows = estimates.find_heavy_hitters(sales).collect()
    for column in ("customer_id", "store_name", "product_name"):
        exact = Counter(
            str(value).lower() for (value,) in sales.select(column).collect()
        )
        estimated = {
            row.member: row.row_estimate for row in rows if row.column_name == column
        }
        total = exact.total()
        assert {
            member for member, count in exact.items() if count >= 0.005 * total
        } <= set(estimated)
        for member, estimate in estimated.items():
            assert exact[member] >= 0.004 * total
            assert estimate == pytest.approx(exact[member], abs=0.001 * total)


def test_aisle_overlap_covers_every_pair(sales):
    aisles_df = (
        standardize_names(sales).groupBy("aisle").agg(F.collect_set("customer_id"))
    )
    buyers = {aisle: set(customers) for aisle, customers in aisles_df.collect()}
    rows = estimates.estimate_aisle_overlap(sales).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(buyers), 2))
    for a, b, union_size, intersection_size in rows:
        exact = (len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b]))
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.03 * exact[0]
        )
        assert 0 <= intersection_size <= union_size
