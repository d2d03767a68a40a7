"""Tests for the helpers shared by the corpus operators."""

import re

import pyarrow.compute as pc
from pyspark.sql import functions as F

from tests.compare import bag, get_executed_plan
from tests.llm.samples import create_df, edge_case_documents
from tillhouse.llm.frames import (
    document_key,
    lookup_documents,
    collect_top_rows,
    sanitize_text,
)
from tillhouse.llm.tasks import aggregate_counts, map_batches, per_text
from tillhouse.sources.scratch import materialize


def test_lookup_documents_shuffles_each_side_once_and_preserves_extra_columns(large):
    rows = edge_case_documents()
    join_key = document_key("doc_id", "text")
    docs = create_df(large, rows, clashing=["_KEY", "`a.b`"])
    docs = materialize(docs.selectExpr("*", "map(1, 2) AS tags"))
    result_df = lookup_documents(
        materialize(docs.select(join_key.alias("key"))), docs, join_key
    )
    assert len(re.findall("Exchange", get_executed_plan(result_df))) == 2
    assert result_df.columns == docs.columns and bag(
        result_df.select("doc_id", "text")
    ) == bag(rows)


def test_collect_top_rows_respects_limit(spark):
    df = spark.range(1, 1001)
    assert len(collect_top_rows(df, "id", 1000)) == 1000
    top_ids = sorted(collect_top_rows(df, "id", 500)["id"].to_pylist())
    assert top_ids == list(range(512, 1001))


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.range(1).selectExpr("cast(x'61FF62' AS string) AS text")
    to_upper = per_text(
        spark, lambda texts: {"text": pc.utf8_upper(texts)}, "text string"
    )
    assert (
        invalid_df.select(to_upper(sanitize_text("text"))["text"]).first()[0] == "A�B"
    )


def test_aggregate_counts_handles_more_keys_than_task_buffer_holds(spark):
    def emit_counts(batch):
        yield {"key": batch["id"].to_numpy() % 1_200_000, "count": [1] * len(batch)}

    counts_df = aggregate_counts(
        spark.range(2_400_000, numPartitions=1), emit_counts, "key long"
    )
    assert counts_df.agg(F.count("*"), F.min("count"), F.max("count")).first() == (
        1_200_000,
        2,
        2,
    )


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000 + id) AS text"
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ({"size": [b.nbytes]} for b in batches), "size long"
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 5_000_000
