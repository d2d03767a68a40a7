"""Streaming sinks for the warehouse. Checkpoints are stored in each target table's folder."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.upsert import upsert
from tillhouse.sources.catalog import CatalogEntry
from tillhouse.sources.scratch import tidy_scratch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


class AppendSink:
    """Append-only table sink that uses Spark's built-in file sink for exactly-once writes."""

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = warehouse.spark
        self._name = warehouse.full_name(layer, name)
        self._folder = warehouse.folder(layer, name)
        self._partition_by = partition_by

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        entry = CatalogEntry(self._spark, self._name, self._folder)
        if not entry.last_mark():
            entry.create(stream_df.schema, self._partition_by)
            entry.mark("created")
        writer = (
            _checkpointed_writer(stream_df, self._folder)
            .format("parquet")
            .option("path", self._folder)
        )
        return writer.partitionBy(self._partition_by) if self._partition_by else writer

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)


def foreach_batch(
    stream_df: DataFrame,
    table_folder: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Pass each micro-batch and its number to ``process_batch``. The last batch may be replayed."""

    def process_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
        with tidy_scratch():
            process_batch(
                _rebind_to_session(stream_df.sparkSession, batch_df), batch_no
            )

    return _checkpointed_writer(stream_df, table_folder).foreachBatch(
        process_with_cleanup
    )


def maintain_totals(
    totals_df: DataFrame, table: Table, key_cols: Sequence[str], count_col: str
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregation by upserting each batch's changed groups.

    ``count_col`` must increase with every row in a group, as it identifies the latest total.
    """
    writer = foreach_batch(
        totals_df, table.folder, lambda df, _: upsert(table, df, key_cols, [count_col])
    )
    return writer.outputMode("update")


def process_available_data(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all currently available data is processed."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark`` so it can use adaptive query execution (AQE).

    A stateful stream's session disables AQE, which is needed to size output files and split
    skewed partitions.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _checkpointed_writer(stream_df: DataFrame, table_folder: str) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{table_folder}/_checkpoint"
    )
