"""Skew-aware dimension joins that salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fits_broadcast
from tillhouse.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 5_000
_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_PARTITION = 50


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
    times: str | None = None,
) -> DataFrame:
    """Equi-join ``df`` to a ``dimension`` that has few rows per key. Null keys never match.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A dimension below the session's
    broadcast threshold is left to Spark to broadcast. Otherwise hot keys are salted, their
    dimension rows are replicated to every salt bucket, and adaptive execution handles any
    remaining skew. Key profiling affects only partitioning, never the result.

    Keys are profiled from ``keyed_like`` if given: a DataFrame with a similar key distribution
    that is cheaper to read than ``df``, or a static one if ``df`` is a stream. If it is
    pre-aggregated, ``times`` names its row count column.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    profile_df = df if keyed_like is None else keyed_like
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in on))
    hot_keys = (
        None
        if fits_broadcast(dimension)
        else _find_hot_keys(profile_df, key_hash, times)
    )
    if hot_keys is None:
        return df.join(dimension, list(on), how)

    def with_bucket_count(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        ).drop("_hot_key")

    n_buckets = F.coalesce("_slices", F.lit(1))
    # The salt is deterministic: a retried task sees the same rows, even if their order differs.
    row_hash = F.hash(F.spark_partition_id(), *df.columns)
    salt = F.when(n_buckets > 1, F.pmod(row_hash, n_buckets)).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    salted_df = with_bucket_count(df).withColumn("_slice", salt).drop("_slices")
    replicated_dim = (
        with_bucket_count(dimension).withColumn("_slice", all_salts).drop("_slices")
    )
    return salted_df.join(replicated_dim, [*on, "_slice"], how).drop("_slice")


def _find_hot_keys(
    df: DataFrame, key_hash: Column, times: str | None
) -> DataFrame | None:
    """Return the hash and salt bucket count (``_slices``) of each key that needs multiple buckets.

    Bucket size scales with the data, so there are at most a few dozen buckets per shuffle
    partition. A key below one bucket can't skew a partition, and the result is safe to broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df if times else df.sample(_SAMPLE_FRACTION, seed=0)
    weight = F.col(times) if times else F.lit(1 / _SAMPLE_FRACTION)
    key_counts = sample_df.groupBy(key_hash.alias("_hot_key")).agg(
        F.sum(weight).alias("count")
    )
    hot_keys = materialize(
        key_counts.filter(F.col("count") > ROWS_PER_SALT_BUCKET), "hot-keys"
    )
    if not (hot_rows := hot_keys.agg(F.sum("count")).first()[0]):
        return None
    bucket_size = max(
        ROWS_PER_SALT_BUCKET, hot_rows / (_SALT_BUCKETS_PER_PARTITION * n_partitions)
    )
    n_buckets = F.least(
        F.ceil(F.col("count") / bucket_size), F.lit(4 * n_partitions)
    ).cast("int")
    return hot_keys.select("_hot_key", n_buckets.alias("_slices")).filter("_slices > 1")
