"""Repartitioning of a large log by key, so that each task's sort fits in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.upsert import ROWS_PER_TASK
from tillhouse.sources.narrow import pack_columns, unpack_columns

_SAMPLE_FRACTION = 0.001


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Repartition stored rows by ``key`` so that :func:`latest_per_key` needs no further shuffle.

    By default, that aggregation sorts each scan task's input and sorts again after the shuffle. The
    first sort gains little when a key's rows are spread across files, so only hot keys are
    pre-aggregated here. Sampling detects the hot keys and sizes the shuffle; it does not affect
    which row is latest for any key.
    """
    key_hash = F.xxhash64(*key)
    estimated_rows = F.col("count") / _SAMPLE_FRACTION
    sample_counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("_key")).count()
    )
    hot_key = F.when(estimated_rows > ROWS_PER_TASK / 2, F.col("_key"))
    n_rows, hot_keys = sample_counts.agg(
        F.sum(estimated_rows), F.collect_list(hot_key)
    ).first()
    if hot_keys:
        is_hot = key_hash.isin(hot_keys)
        rows = rows.filter(~is_hot).unionByName(
            latest_per_key(rows.filter(is_hot), key, order)
        )

    n_partitions = int(n_rows or 0) // ROWS_PER_TASK + 1
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartition_args = (
        [n_partitions, *key] if n_partitions > default_partitions else key
    )
    return unpack_columns(
        pack_columns(rows, key).repartition(*repartition_args), rows.schema
    )
