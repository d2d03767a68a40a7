"""Pipeline that filters, deduplicates, redacts, mixes and packs documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last return only the ``documents``
columns. Empty input always produces empty output; see each stage for null and duplicate handling.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import mixing, packing, quality, secret_scan, simhash
from tillhouse.llm.queries import DEFAULT_MIXTURE_CONFIG, with_checksums
from tillhouse.llm.tokens import Vocabulary
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import scratch_folder, tidy_scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Limit mixing to one epoch so it doesn't reintroduce duplicates after deduplication.
MIXTURE_CONFIG = replace(DEFAULT_MIXTURE_CONFIG, corpus_share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or tree model, including null and empty texts."""
    model = quality.fit_quality_model(docs, read_input(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs.select(*DOCUMENT_COLUMNS), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ID (nulls last)."""
    projected_df = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(projected_df, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``, keeping all rows."""
    projected_df = docs.select(*DOCUMENT_COLUMNS)
    redacted_df = secret_scan.redact_secrets(
        projected_df, secret_scan.fit_thresholds(projected_df)
    )
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct rows per ``MIXTURE_CONFIG``. A null language or source is its own group."""
    return mixing.mix_documents(
        docs.select(*DOCUMENT_COLUMNS), MIXTURE_CONFIG, Vocabulary(spark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence pieces with token IDs. Null text yields only the EOS token."""
    return with_checksums(packing.pack_documents(docs, Vocabulary(spark)))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is checkpointed to the shared scratch directory, so losing an executor
    recomputes at most part of one stage. A stage's temporary tables are removed after the write.
    """
    docs = read_input(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with tidy_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
