import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import bag, max_row_share
from tests.tables import at, exports, create_df, line
from tillhouse.sources.database import Database

INGESTED_AT = at("2025-02-01 23:59:59.5")
JSON_RECORD = json.dumps(line(), default=str)


@pytest.fixture
def source(spark):
    lines_df = create_df(
        spark, "grocery_transactions", [line(), line(), line(transaction_date=None)]
    )
    return {"grocery_transactions": lines_df, "other": spark.range(2)}.__getitem__


@pytest.mark.parametrize(
    ("value", "properties"),
    [
        ("cast(id / 1e9 AS decimal(20,9))", {}),
        ("timestamp_seconds(id)", {"preferTimestampNTZ": "false"}),
        ("float(id / 4000)", {}),
        ("md5(string(id)) || chr(39)", {"createTableColumnTypes": "value VARCHAR(40)"}),
    ],
)
def test_extract_can_partition_on_any_orderable_column(spark, value, properties):
    database = replace(Database.of_session(spark), properties=properties)
    source_df = spark.range(2000).selectExpr(
        "1L AS a", "1L AS b", "1L AS c", f"{value} AS value"
    )
    database.replace("things", source_df)
    extracted_df = database.extract("things")
    assert extracted_df.count() == extracted_df.distinct().count() == 2000
    assert max_row_share(extracted_df) < 1 / 4


def test_skewed_partition_column_logs_warning(spark, caplog):
    database = replace(Database.of_session(spark), split_by={"things": "same"})
    database.replace("things", spark.range(100).selectExpr("id", "1 AS same"))
    assert database.extract("things").count() == 100
    assert "one connection reads most" in caplog.text


def test_extract_partitions_are_balanced_despite_outliers(spark):
    database = Database.of_session(spark)
    value_expr = F.when(F.col("id") == 0, 10**15).when(F.col("id") > 9, F.col("id"))
    source_df = spark.range(4000).select(value_expr.alias('odd "name"'))
    assert database.replace("Mixed Case", source_df) == 4000
    extracted_df = database.extract("Mixed Case")
    assert bag(extracted_df) == bag(source_df)
    assert max_row_share(extracted_df) < 1 / 4


def test_extract_avoids_partitioning_on_skewed_column(spark):
    database = Database.of_session(spark)
    source_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 7, id) AS card", "id / 3 AS amount"
    )
    database.replace("lines", source_df)
    extracted_df = database.extract("lines")
    assert bag(extracted_df) == bag(source_df)
    assert max_row_share(extracted_df) < 1 / 4


@pytest.mark.parametrize(
    "value", ["'text'", "1", "int(null)", "date'2025-01-01' + int(id)"]
)
def test_extract_returns_all_rows_for_any_column_type(spark, value):
    database = Database.of_session(spark)
    source_df = spark.range(20).selectExpr(f"{value} AS value")
    database.replace("things", spark.range(3))
    database.replace("things", source_df)
    assert bag(database.extract("things")) == bag(source_df)


def test_database_repr_omits_credentials(spark):
    # The JDBC URL and password are dummy test values.
    assert "hunter2" not in repr(
        Database(spark, "jdbc:x://?password=hunter2", {"pw": "hunter2"})
    )
