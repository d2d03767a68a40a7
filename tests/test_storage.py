"""Test tables, upserts and scratch storage, with a focus on interrupted writes."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import bag, files_by_partition, max_row_share, get_executed_plan
from tests.tables import at
from tillhouse.concurrently import run_concurrently
from tillhouse.operators.upsert import (
    DuplicateKeyError,
    merge,
    filter_after_watermark,
    upsert,
)
from tillhouse.plans.compaction import compact_files, profile_file_layout
from tillhouse.sources import partitions, scratch
from tillhouse.sources.catalog import CatalogEntry
from tillhouse.sources.files import Files
from tillhouse.sources.schemas import SchemaMismatchError
from tillhouse.sources.scratch import materialize, tidy_scratch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Schemas, Warehouse

TABLE_SCHEMA = "key string, value int, part int"
EXISTING_ROWS = [("a", 1, 1), ("b", 1, 2), (None, 1, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), TABLE_SCHEMA).coalesce(2)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("silver", "things", "part")
    table.replace(rows(*EXISTING_ROWS))
    return table


def test_table_can_be_replaced_with_query_over_itself(table):
    table.replace(table.read().filter("part = 1").withColumn("extra", F.lit("x")))
    assert bag(table.read()) == bag([("a", 1, 1, "x")])


def test_only_specified_partitions_are_replaced_or_emptied(table, rows):
    files_before = files_by_partition(table)
    table.replace_partitions(rows(("n", 9, None), ("c", 9, 3)), {None, 2, 3})
    assert bag(table.read()) == bag([("a", 1, 1), ("n", 9, None), ("c", 9, 3)])
    assert files_by_partition(table)[1] == files_before[1]


def test_replace_partitions_rejects_out_of_partition_rows_and_schema_mismatch(
    table, rows
):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(rows(("c", 9, 2)), {1})
    with pytest.raises(SchemaMismatchError):
        table.replace_partitions(rows(("c", 9, 1)).drop("value"), {1})
    assert bag(table.read()) == bag(EXISTING_ROWS)


def test_failed_write_leaves_table_unchanged(warehouse, table):
    failing_col = F.when(
        F.col("key") == "b", F.raise_error("planned failure")
    ).otherwise(2)
    with pytest.raises(PySparkException, match="planned failure"):
        table.replace(table.read().withColumn("value", failing_col), regroup=False)
    assert bag(warehouse.scan("silver", "things")) == bag(EXISTING_ROWS)


def test_rows_that_fail_audit_are_not_published(table, rows):
    def audit(written_df):
        raise ValueError(f"saw {written_df.count()} rows")

    with pytest.raises(ValueError, match="saw 2 rows"):
        table.replace(rows(("c", 9, 1), ("d", 9, None)), audit=audit)
    assert bag(table.read()) == bag(EXISTING_ROWS)


def test_partitioned_write_limits_file_count_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = Warehouse.scratch(session).table("silver", "things", "part")
    stored_df = table.replace(
        session.range(1000, numPartitions=8).selectExpr("id", "id % 10 AS part")
    )
    assert len(stored_df.inputFiles()) < 10 + 8


def test_task_retry_does_not_duplicate_rows(spark, warehouse):
    @F.udf("bigint")
    def fail_first_attempt(number):
        if number == 30_000 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss")
        return number

    numbers_df = spark.range(40_000, numPartitions=2).select(
        fail_first_attempt("id").alias("id")
    )
    log = warehouse.log("bronze", "numbers")
    assert log.append(numbers_df) == 40_000
    for stored_df in (
        log.read(),
        warehouse.table("silver", "numbers").replace(numbers_df),
    ):
        assert stored_df.count() == stored_df.distinct().count() == 40_000


def test_next_read_completes_partial_catalog_update(
    warehouse, table, rows, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CatalogEntry, "mark", lambda *_: 1 / 0)
        table.replace_partitions(rows(("z", 9, 1), ("y", 9, 5)), {1, 2, 5})
    reopened = warehouse.table("silver", "things", "part")
    assert bag(reopened.read()) == bag([("z", 9, 1), ("y", 9, 5), (None, 1, None)])


def test_second_writer_cannot_overwrite_commit(table):
    with pytest.raises(FileExistsError):
        table.publish(table.version())


def test_existing_tables_are_readable_from_new_catalog(spark, warehouse, table, rows):
    warehouse.log("bronze", "log").append(rows(*EXISTING_ROWS))
    reopened = Warehouse(spark, warehouse.location, Warehouse.scratch(spark).schemas)
    assert bag(reopened.table("silver", "things", "part").read()) == bag(EXISTING_ROWS)
    assert bag(reopened.log("bronze", "log").read()) == bag(EXISTING_ROWS)


def test_writes_are_visible_to_other_sessions(spark, warehouse):
    reader = Warehouse(spark.newSession(), warehouse.location, warehouse.schemas)
    for n_rows in (1, 2):
        warehouse.stores.replace(spark.range(n_rows))
        assert reader.stores.read().count() == n_rows


def test_stale_catalog_entries_are_replaced_after_warehouse_move(spark, tmp_path):
    schemas = Warehouse.scratch(spark).schemas
    for column in ("old", "new"):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), schemas)
        df = spark.range(3).toDF(column)
        warehouse.log("bronze", "log").append(df)
        assert bag(warehouse.stores.replace(df)) == bag(warehouse.scan("bronze", "log"))
        (tmp_path / "warehouse").rename(tmp_path / column)


def test_table_name_owned_by_another_warehouse_is_rejected(
    spark, warehouse, table, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path), warehouse.schemas)
    with pytest.raises(ValueError, match="is taken"):
        other_warehouse.table("silver", "things").replace(spark.range(1))
    assert bag(table.read()) == bag(EXISTING_ROWS)


def test_locations_can_contain_spaces_and_quotes(spark, rows, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "joe's data"), Warehouse.scratch(spark).schemas
    )
    table = warehouse.table("gold", "Any Name!", "part")
    table.replace(rows(("old", 0, 1)))
    assert bag(table.replace(rows(*EXISTING_ROWS))) == bag(EXISTING_ROWS)


def test_retired_folders_lists_exactly_the_unreferenced_directories(
    warehouse, table, rows
):
    first_write = table.version().subfolders["1"]
    assert warehouse.retired_folders() == []
    table.replace_partitions(rows(("z", 9, 1)), {1})
    assert warehouse.retired_folders() == [f"{table.folder}/{first_write}/part=1"]
    table.replace_partitions(rows(("z", 9, 2)), {2, None})
    assert warehouse.retired_folders() == [f"{table.folder}/{first_write}"]


@pytest.mark.parametrize(("hours", "n_retired"), [(0, 1), (1, 2)])
def test_table_expires_only_its_own_writes_after_retention_period(
    table, rows, hours, n_retired
):
    writer = Table(
        table.spark, table.name, table.folder, "part", (), timedelta(hours=hours)
    )
    writer.replace(rows(*EXISTING_ROWS))
    writer.replace_partitions(rows(("z", 9, None)), {None})
    assert len(writer.retired_folders()) == n_retired
    assert bag(writer.read()) == bag([*EXISTING_ROWS[:2], ("z", 9, None)])


def test_sanitized_table_names_stay_unique_and_readable(warehouse):
    names = {
        warehouse.full_name("bronze", name)
        for name in ("RawSales", "rawsales", "rawSales!")
    }
    assert len(names) == 3 and all(".`rawsales" in name for name in names)


def test_log_table_warns_that_original_partition_column_is_kept(
    spark, warehouse, caplog
):
    days_df = spark.range(1).selectExpr(
        "id", "date'2025-01-01' AS a", "date'2025-01-02' AS b"
    )
    for column in "ab":
        warehouse.log("bronze", "days", day_of=column).append(days_df)
    assert "stays divided by a, not by b" in caplog.text


def test_known_columns_have_catalog_comments(spark, warehouse):
    warehouse.stores.replace(spark.range(1).withColumn("store_key", F.lit("k")))
    comments = [
        column.description
        for column in spark.catalog.listColumns(warehouse.stores.name)
    ]
    assert comments == [None, "MD5 of the title-cased store name"]


def test_schema_names_are_trimmed_and_fall_back_to_the_default():
    schemas = Schemas(" raw ", None, "no such", default="analytics")
    assert (schemas.of("bronze"), schemas.of("silver")) == ("raw", "analytics")
    with pytest.raises(ValueError):
        schemas.of("gold")


def test_log_table_partitions_by_day_and_enforces_schema(spark, warehouse):
    events = [(at("2025-01-01 23:59"), 1), (at("2025-01-02"), 2), (None, 3)]
    batch_df = spark.createDataFrame(events, "at timestamp_ntz, n int")
    log = warehouse.log("bronze", "events", day_of="at")
    assert (log.append(batch_df), log.append(batch_df.select("n", "at"))) == (3, 3)
    with pytest.raises(SchemaMismatchError):
        log.append(batch_df.withColumn("n", F.lit("text")))
    assert bag(log.read()) == bag(events * 2)
    assert spark.sql(f"SHOW PARTITIONS {log.name}").count() == 3


def test_clustered_write_spreads_hot_key_across_files(large):
    table = Warehouse.scratch(large).table("silver", "things", "part", ["key"])
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    table.replace(
        large.range(40_000).select("id", key.alias("key"), F.lit(1).alias("part"))
    )
    assert max_row_share(table.read(), by=F.col("_metadata.file_path")) < 1 / 4
    assert profile_file_layout(table).first().overlapping_files == 0


@pytest.mark.parametrize("is_large", [False, True])
def test_skewed_partition_is_written_by_multiple_tasks(spark, monkeypatch, is_large):
    session = spark.newSession()
    if is_large:
        monkeypatch.setattr(partitions, "fills_the_cluster", lambda _: True)
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    table = Warehouse.scratch(session).table("silver", "things", "part")
    df = session.range(600_000, numPartitions=16)
    table.replace(
        df.selectExpr("md5(string(id)) AS id", "if(id % 3 = 0, 0, id % 41) AS part")
    )
    assert max_row_share(table.read(), by=F.col("_metadata.file_path")) < 1 / 5


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    table = warehouse.table("silver", "things", "part", ["key"])
    part = F.when(F.col("id") == 0, 1).when(F.col("id") % 2 == 0, 2)
    fragmented_df = spark.range(600, numPartitions=6).select(
        "id", (F.col("id") % 7).alias("key")
    )
    table.replace(fragmented_df.withColumn("part", part), regroup=False)
    rows_before = bag(table.read())
    files_before = files_by_partition(table)

    assert bag(compact_files(table)) == bag(
        [
            (1, False, 1, 1, 1, 1),
            (2, True, 299, 299, 6, 1),
            (None, True, 300, 300, 6, 1),
        ]
    )
    assert bag(table.read()) == rows_before
    assert files_by_partition(table)[1] == files_before[1]
    keys = [row.key for row in table.read_partitions([2]).collect()]
    assert keys == sorted(keys)
    assert compact_files(table).filter("compacted").isEmpty()


def test_upsert_keeps_max_row_per_key_and_is_idempotent(table, rows):
    batch_df = rows(
        ("a", 0, 1), ("c", 4, 1), ("c", 5, 1), ("c", None, 1), (None, 2, None)
    )
    files_before = files_by_partition(table)
    for _ in range(2):
        stats = upsert(table, batch_df, ["key"], ["value"])
        assert bag(table.read()) == bag(
            [("a", 1, 1), ("b", 1, 2), ("c", 5, 1), (None, 2, None)]
        )
    assert (stats.keys, stats.repeated_keys, stats.rows_dropped) == (3, 1, 2)
    assert table.version().notes == {"keys": 3, "repeated_keys": 1, "rows_dropped": 2}
    assert files_by_partition(table)[2] == files_before[2]


def test_merge_updates_and_inserts_without_deleting(table, rows):
    batch_df = rows(("a", None, 1), ("c", 4, 1), ("c", 5, 1), (None, 1, None))
    with pytest.raises(DuplicateKeyError):
        merge(table, batch_df, ["key"], ["value"], refuse_repeats=True)
    assert bag(table.read()) == bag(EXISTING_ROWS)

    stats, actions_df = merge(table, batch_df, ["key"], ["value"])
    expected = {
        ("a", None, 1): "updated",
        ("b", 1, 2): "kept",
        ("c", 5, 1): "inserted",
        (None, 1, None): "unchanged",
    }
    assert stats.repeated_keys == 1
    assert bag(actions_df) == bag((*row, action) for row, action in expected.items())
    merge(table, batch_df, ["key"], ["value"])
    assert bag(table.read()) == bag(expected)


def test_interrupted_merge_preserves_existing_rows(table, rows, stop_once):
    stop_once("things", "before")
    with pytest.raises(InterruptedError):
        merge(table, rows(("a", 7, 1)), ["key"], ["value"])
    assert bag(table.read()) == bag(EXISTING_ROWS)


def test_watermark_filter_is_exclusive_and_prunes_partitions(spark, warehouse):
    days_df = spark.createDataFrame(
        [(n, date(2025, 1, n)) for n in (1, 2, 3)], "n int, day date"
    )
    stored_df = warehouse.table("bronze", "days", "day").replace(days_df)
    newer_df = filter_after_watermark(stored_df, days_df.filter("n < 3"), "day")
    assert [row.n for row in newer_df.collect()] == [3]
    assert (
        "> 2025-01-02"
        in get_executed_plan(newer_df)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )
    assert (
        filter_after_watermark(stored_df, days_df.filter("n < 0"), "day").count() == 3
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    existing_df = materialize(spark.range(3))
    with tidy_scratch():
        scoped_dfs = [
            materialize(existing_df),
            *run_concurrently(spark, [lambda: materialize(existing_df)]),
        ]
        with tidy_scratch():
            materialize(existing_df)
        assert [df.count() for df in scoped_dfs] == [3, 3]
        files = [path for df in scoped_dfs for path in df.inputFiles()]
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri) and not Files(spark).exists(path)
        for path in files
    )
    assert existing_df.count() == materialize(existing_df).count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "rows")
