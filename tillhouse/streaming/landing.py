"""Bronze layer streams: JSON ingestion, deduplication and load quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.columns import SOURCE_COLUMNS
from tillhouse.functions.json_values import is_object
from tillhouse.functions.times import month_start, to_utc, to_utc_date
from tillhouse.ingestion.json_exports import parse_records
from tillhouse.jobs import job
from tillhouse.models.lines import (
    has_valid_amount,
    has_references,
    is_valid,
    with_sale_day,
)
from tillhouse.quality.deliveries import ON_TIME_DAYS
from tillhouse.sources.inputs import RAW_LOG, stream_input
from tillhouse.sources.logs import LogTable
from tillhouse.sources.partitions import in_partitions, get_partition_values
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import (
    AppendSink,
    process_available_data,
    foreach_batch,
    maintain_totals,
)


def ingest_records(
    json_df: DataFrame, raw_sink: AppendSink, quarantine: AppendSink
) -> list[DataStreamWriter]:
    """Append valid JSON records with their batch timestamp, and quarantine malformed ones."""
    now = to_utc(F.current_timestamp())
    valid_df = parse_records(json_df).filter(F.col("status") == "ok")
    raw_df = valid_df.select(
        "record_id",
        *SOURCE_COLUMNS,
        F.col("file_name").alias("_source_file"),
        now.alias("_ingested_at"),
        to_utc_date(now).alias("ingestion_date"),
    )
    return [
        raw_sink.writer(raw_df),
        quarantine.writer(json_df.filter(~is_object(F.col("json_text")))),
    ]


def stream_deduplicated_rows(raw_df: DataFrame, target: LogTable) -> DataStreamWriter:
    """Append each distinct source row once to a table partitioned by ``sale_day``.

    Rows are deduplicated against the target table, which avoids unbounded streaming state. Writes
    are idempotent: a replayed batch appends only the missing rows, even after a partial write.
    """

    def append_new_rows(batch_df: DataFrame, _: int) -> None:
        df = with_sale_day(batch_df.select(*SOURCE_COLUMNS).distinct())
        if target.exists():
            df = materialize(df, "batch")
            existing_df = target.read().filter(
                in_partitions("sale_day", get_partition_values(df, "sale_day"))
            )
            join_condition = [
                df[name].eqNullSafe(existing_df[name]) for name in SOURCE_COLUMNS
            ]
            df = df.join(existing_df, join_condition, "left_anti")
        target.append(df)

    return foreach_batch(raw_df, target.folder, append_new_rows)


def monitor_loads(
    raw_df: DataFrame, table: Table, alert_percent: int = 10
) -> DataStreamWriter:
    """Maintain invalid and late row counts per load in a table partitioned by ``load_month``."""
    is_late = (
        F.datediff("ingestion_date", to_utc_date("transaction_date")) > ON_TIME_DAYS
    )
    metrics_df = raw_df.groupBy("_ingested_at").agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_references()).alias("null_key_rows"),
        (F.count("*") - F.count_if(has_valid_amount())).alias("bad_amount_rows"),
        (F.count("*") - F.count_if(is_valid())).alias("rejected_rows"),
        F.count_if(is_late).alias("late_rows"),
    )
    metrics_df = metrics_df.withColumns(
        {
            "alert": F.col("rejected_rows") * 100 > F.col("row_count") * alert_percent,
            "load_month": month_start(to_utc_date("_ingested_at")),
        }
    )
    return maintain_totals(metrics_df, table, ["_ingested_at"], "row_count")


@job
def stream_ingest_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the available JSON records into the raw layer, and quarantine malformed ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_sink = AppendSink(warehouse, "bronze", "raw_export_records", "ingestion_date")
    quarantine = AppendSink(warehouse, "bronze", "quarantined_streamed_records")
    process_available_data(
        *ingest_records(
            stream_input(spark, data_dir, "export_records"), raw_sink, quarantine
        )
    )
    return raw_sink.read().drop("_ingested_at", "ingestion_date")


@job
def stream_dedupe_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the raw stream, regardless of how late a duplicate arrives."""
    target = (warehouse or Warehouse.scratch(spark)).log(
        "bronze", "first_deliveries", "sale_day"
    )
    process_available_data(
        stream_deduplicated_rows(stream_input(spark, data_dir, RAW_LOG), target)
    )
    return target.read().select(*SOURCE_COLUMNS)


@job
def stream_load_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor incoming loads and alert when more than 10% of a load's rows are rejected."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "bronze", "load_quality", "load_month"
    )
    process_available_data(monitor_loads(stream_input(spark, data_dir, RAW_LOG), table))
    return table.read().drop("load_month")
