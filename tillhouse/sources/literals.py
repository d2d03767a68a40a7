"""Small DataFrames built from driver-side values, such as row counts or scores."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Like ``createDataFrame``, but embed the rows in the query plan to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed_rows = F.from_json(
        F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
