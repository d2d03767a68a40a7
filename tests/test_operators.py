"""Test the generic operators against plain Python, using data with a hot key and a null key."""

import random
import statistics
import threading
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import bag, max_row_share, get_executed_plan
from tests.tables import at
from tillhouse.concurrently import run_concurrently
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows, distinct_with_next_value
from tillhouse.operators.quantiles import median, percentile, with_cumulative_counts
from tillhouse.operators.running import join_as_of, running_aggregate
from tillhouse.operators.sizing import fits_broadcast

KEYS = (None, 1, 2, 3, 7, 7, 7)
START = at("2025-01-01")


def generate_timestamped_rows(n_rows: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(KEYS),
            START + timedelta(minutes=10 * rng.randrange(200)),
            rng.randrange(9),
        )
        for _ in range(n_rows)
    ]


def create_skewed_df(spark, n_rows: int = 300_000):
    """Return a skewed DataFrame in which every third row has key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def test_latest_per_key_orders_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [
            (1, None, "z"),
            (1, 5, "a"),
            (1, 5, "b"),
            (None, None, None),
            (None, None, "c"),
        ],
        "key int, at int, value string",
    )
    latest_df = latest_per_key(df, ["key"], ["at"], rows=F.count("*"))
    assert bag(latest_df) == bag([(1, 5, "b", 3), (None, None, "c", 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(large, how):
    df = create_skewed_df(large, 60_000).withColumn("key", F.nullif("key", F.lit(1)))
    dim_df = large.range(6000).select(
        (F.col("id") % 4000).alias("key"), F.hash("id").alias("x")
    )
    actual_df = lookup(df, dim_df, ["key"], how)
    expected_df = df.join(dim_df, "key", how)
    assert "_slice" in get_executed_plan(actual_df)
    assert bag(actual_df) == bag(expected_df)


def test_lookup_spreads_hot_key_across_partitions(large):
    df = create_skewed_df(large)
    dim_df = large.range(5000).toDF("key")
    assert max_row_share(df.join(dim_df, "key")) > 1 / 3
    assert max_row_share(lookup(df, dim_df, ["key"])) < 1 / 4


def test_lookup_salts_all_200_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # With too few partitions, all salt values of some key would hash to the same one by chance.
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = session.range(4_000_000, numPartitions=8).selectExpr("id", "id % 200 AS key")
    joined_df = lookup(df, session.range(5000).toDF("key"), ["key"])
    counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert counts_df.filter("count > 1").count() == 200


def test_lookup_broadcasts_only_small_dimensions(spark):
    small_df = spark.range(5000).toDF("key")
    huge_df = spark.range(10**10).toDF("key")
    assert fits_broadcast(small_df) and not fits_broadcast(huge_df)
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(create_skewed_df(spark), small_df, ["key"])
    )
    with pytest.raises(ValueError):
        lookup(create_skewed_df(spark), small_df, ["key"], "full")


def test_row_numbers_and_cumulative_sums_span_range_partitions(any_size):
    rng = random.Random(1)
    amounts = [
        rng.choice((None, Decimal(rng.randrange(-500, 9999)) / 100)) for _ in range(400)
    ]
    df = any_size.createDataFrame(
        list(enumerate(amounts)), "id int, amount decimal(38,2)"
    )
    numbered_df = number_rows(df, [F.desc("id")], "position", reached="amount")
    sums = accumulate(amount or 0 for amount in reversed(amounts))
    expected = [
        (400 - position, position, total) for position, total in enumerate(sums, 1)
    ]
    assert bag(numbered_df.drop("amount")) == bag(expected)
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_distinct_values_are_paired_with_next_value(large):
    df = large.createDataFrame([(5,), (1,), (5,), (3,)], "value int")
    assert bag(distinct_with_next_value(df, "value", "next")) == bag(
        [(1, 3), (3, 5), (5, None)]
    )


def test_quantiles_from_histograms_are_exact(spark):
    groups = {
        n: sorted(random.Random(n).choices(range(6), k=n)) for n in (1, 2, 9, 100)
    }
    df = spark.createDataFrame(
        [(k, v) for k, vs in groups.items() for v in vs], "key int, v int"
    )
    actual_df = (
        with_cumulative_counts(df.groupBy("key", "v").count(), ["key"], "v", "count")
        .groupBy("key")
        .agg(median("v"), percentile("v", 50), percentile("v", 99))
    )
    assert bag(actual_df) == bag(
        (
            size,
            statistics.median(vs),
            statistics.median_low(vs),
            vs[(99 * size - 1) // 100],
        )
        for size, vs in groups.items()
    )


def test_running_sums_include_ties_and_order_null_timestamps_last(large):
    rows = [*generate_timestamped_rows(300, seed=2), (7, None, 100)]
    df = large.createDataFrame(rows, "key int, at timestamp_ntz, value int")

    def sum_up_to(key, cutoff):
        return sum(
            v for k, t, v in rows if k == key and (cutoff is None or t and t <= cutoff)
        )

    expected = [(key, ts, value, sum_up_to(key, ts)) for key, ts, value in rows]
    assert bag(running_aggregate(df, ["key"], "at", F.sum, total="value")) == bag(
        expected
    )


def test_exclusive_running_aggregate_includes_only_earlier_rows(large):
    values = {
        (key, ts): value for key, ts, value in generate_timestamped_rows(200, seed=3)
    }
    rows = [(*key_and_ts, value) for key_and_ts, value in values.items()]
    df = large.createDataFrame(rows, "key int, at timestamp_ntz, value int")
    expected = [
        (
            key,
            ts,
            value,
            max((v for k, t, v in rows if k == key and t < ts), default=None),
        )
        for key, ts, value in rows
    ]
    assert bag(
        running_aggregate(df, ["key"], "at", F.max, exclusive=True, top="value")
    ) == bag(expected)


def test_running_aggregate_spreads_hot_key_across_partitions(large):
    df = create_skewed_df(large).withColumn(
        "at", F.timestamp_seconds("id").cast("timestamp_ntz")
    )
    totals_df = running_aggregate(df, ["key"], "at", F.sum, total="id").filter(
        "total >= 0"
    )
    assert max_row_share(totals_df) < 1 / 4


def test_as_of_join_matches_latest_change_at_or_before_timestamp(any_size):
    rows = [(key, ts) for key, ts, _ in generate_timestamped_rows(200, seed=4)] + [
        (7, None),
        (9, START),
    ]
    changes = generate_timestamped_rows(60, seed=5)

    def get_value_as_of(key, ts):
        prior_changes = [
            (t, v) for k, t, v in changes if key and ts and k == key and t <= ts
        ]
        return max(prior_changes)[1] if prior_changes else None

    joined_df = join_as_of(
        any_size.createDataFrame(rows, "key int, at timestamp_ntz"),
        any_size.createDataFrame(changes, "key int, since timestamp_ntz, value int"),
        ["key"],
        "at",
        "since",
    )
    assert bag(joined_df) == bag((*row, get_value_as_of(*row)) for row in rows)


def test_concurrent_actions_overlap_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, [barrier.wait, barrier.wait])) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
