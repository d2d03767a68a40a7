"""Parallel JDBC reads and writes for relational databases."""

import logging
import math
import re
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from os.path import commonprefix
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import with_utc_timestamps
from tillhouse.session import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillhouse.jdbc.url"

# Column types that support range partitioning, finest granularity first.
_SPLIT_TYPES = (
    *(
        "timestamp_ntz",
        "timestamp",
        "bigint",
        "int",
        "decimal",
        "date",
        "double",
        "float",
    ),
    *("smallint", "tinyint", "string"),
)
_SAMPLE_ROWS_PER_CONNECTION = 250
_FETCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC database with a configurable number of concurrent connections.

    ``properties`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    ``split_by`` maps table names to the column used to partition reads, which should be indexed.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_by: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the configured database, defaulting to a new in-memory Derby one in local mode."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite a table with ``df`` and return the row count.

        A task that fails just after committing inserts duplicates when it is retried, so the row
        count is validated afterwards and the write is retried once on a mismatch.
        """
        expected_count = df.count()
        properties = {"batchsize": _FETCH_SIZE, **self.properties}
        for _ in range(2):
            writer = df.repartition(self.connections).write
            writer.jdbc(self.url, _quote_identifier(table), "overwrite", properties)
            (actual_count,) = self._select_one(
                f'SELECT COUNT(*) AS "n" FROM {_quote_identifier(table)}'
            )
            if actual_count == expected_count:
                return actual_count
        raise RuntimeError(
            f"{table} holds {actual_count} rows after writing {expected_count}"
        )

    def extract(self, table: str) -> DataFrame:
        """Read a full table in range partitions of roughly equal size.

        Unless ``split_by`` specifies a column, orderable columns are tried until one has low skew
        and few nulls. Logs a warning if the best split still assigns most rows to a single task.
        """
        unpartitioned_df = self._reader().load(dbtable=_quote_identifier(table))
        dtypes = [
            (name, dtype.partition("(")[0]) for name, dtype in unpartitioned_df.dtypes
        ]
        candidate_columns = [
            name
            for split_type in _SPLIT_TYPES
            for name, dtype in dtypes
            if dtype == split_type
        ]
        df, best_max_share = unpartitioned_df, 1.0
        for column in (
            [self.split_by[table]] if table in self.split_by else candidate_columns
        ):
            if best_max_share <= 1.5 / self.connections:
                break
            boundaries, max_share = _quantile_boundaries(
                self._sample(table, column), self.connections
            )
            if max_share < best_max_share:
                df = self._read_ranges(table, column, boundaries)
                best_max_share = max_share
        if best_max_share > max(0.5, 1.5 / self.connections):
            log.warning(
                "no column splits %s, so one connection reads most of it", table
            )
        return with_utc_timestamps(df)

    def _sample(self, table: str, split_by: str) -> list[Any]:
        """Return a random sample of a column, or an empty list if the database can't order it.

        Equal-width ranges may be skewed, but are good enough for reading a single column.
        """
        column = _quote_identifier(split_by)
        bounds_query = f'SELECT MIN({column}) AS "low", MAX({column}) AS "high" FROM {_quote_identifier(table)}'
        try:
            bounds_df = self._reader().load(query=bounds_query)
        except (Py4JJavaError, PySparkException) as exc:
            log.info(
                "%s can't be split by %s: %s",
                table,
                column,
                str(exc).partition("\n")[0],
            )
            return []
        low, high = bounds_df.first()
        if low is None:
            return []
        fractions = (i / self.connections for i in range(1, self.connections))
        df = self._read_ranges(
            table,
            split_by,
            [_interpolate(low, high, fraction) for fraction in fractions],
        )
        shuffled_df = df.select(f"`{split_by.replace('`', '``')}`").orderBy(
            F.rand(seed=0)
        )
        return [
            value
            for (value,) in shuffled_df.take(
                _SAMPLE_ROWS_PER_CONNECTION * self.connections
            )
        ]

    def _read_ranges(
        self, table: str, split_by: str, boundaries: Iterable[Any]
    ) -> DataFrame:
        """Read a table with one partition per range defined by ``boundaries``, plus one for nulls.

        Each predicate excludes all earlier ranges, so a row matches only one under any collation.
        """
        column = _quote_identifier(split_by)
        literals = list(dict.fromkeys(map(_sql_literal, boundaries)))
        lower_bounds = [f"{column} >= {literal}" for literal in literals]
        ranges = [
            [*lower_bounds[:i], f"{column} < {literal}"]
            for i, literal in enumerate(literals)
        ]
        predicates = [f"{column} IS NULL", *map(" AND ".join, (*ranges, lower_bounds))]
        return self._reader().jdbc(
            self.url, _quote_identifier(table), predicates=predicates
        )

    def _select_one(self, query: str) -> tuple[Any, ...]:
        return tuple(self._reader().load(query=query).first())

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": _FETCH_SIZE, "preferTimestampNTZ": "true"}
        return self.spark.read.format("jdbc").options(
            url=self.url, **(options | self.properties)
        )


def _quantile_boundaries(sample: list[Any], num_ranges: int) -> tuple[list[Any], float]:
    """Return a sample's quantiles and the largest range's share. Nulls count as their own range."""
    values = sorted(value for value in sample if value is not None)
    if not values:
        return [], 1.0
    boundaries = [values[len(values) * i // num_ranges] for i in range(1, num_ranges)]
    range_counts = Counter(
        None if value is None else bisect_right(boundaries, value) for value in sample
    )
    return boundaries, max(range_counts.values()) / len(sample)


def _interpolate(low: Any, high: Any, fraction: float) -> Any:
    if isinstance(low, str):
        prefix = commonprefix([low, high])
        low_code, high_code = (ord(f"{bound} "[len(prefix)]) for bound in (low, high))
        return prefix + chr(round(low_code + (high_code - low_code) * fraction))
    return low + (high - low) * (
        Decimal(f"{fraction:.3f}") if isinstance(low, Decimal) else fraction
    )


def _sql_literal(cut: Any) -> str:
    """Return a SQL literal approximating a range boundary. Truncates strings to avoid escaping."""
    if isinstance(cut, str | date):
        return "'" + re.match(r"[\w .:/@-]{0,200}", str(cut))[0] + "'"
    if not math.isfinite(cut):
        return "0"
    return f"{cut:f}" if isinstance(cut, Decimal) else str(cut)


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
