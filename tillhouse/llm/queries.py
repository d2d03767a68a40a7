"""Jobs that run the corpus operators on a data directory with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    extraction,
    language,
    mixing,
    neighbours,
    packing,
    ppm,
    quality,
    secret_scan,
    simhash,
    unigram,
    warc,
)
from tillhouse.llm.frames import document_key
from tillhouse.llm.tokens import Vocabulary
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize, scratch_folder

# Default data mixture. Unlisted sources are crawls and fall under the "web" domain.
DEFAULT_MIXTURE_CONFIG = mixing.MixtureConfig(
    domains={
        "encyclopedias": ("src1", "src2", "src3"),
        "books": ("src4", "src5"),
        "news": ("src6", "src7", "src8", "src9"),
    },
    weights={
        ("web",): 45,
        ("encyclopedias",): 20,
        ("books",): 15,
        ("news",): 20,
        ("*", "en"): 3,
    },
    corpus_share=1.0,
    max_epochs=2,
)


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size and digest."""
    folder = folder or scratch_folder(spark, "warc")
    warc.write_archives(read_input(spark, data_dir, "pages"), folder)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        warc.read_archives(spark, folder)
        .withColumns(payload_cols)
        .drop("payload", "archive")
    )
    return warc.resolve_revisits(
        materialize(records, "records"), list(payload_cols)
    ).select(
        F.col("page_id").cast("long"),
        *payload_cols,
        "record_type",
        F.col("original_page_id").cast("long").alias("refers_to"),
        "problem",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document occurrence in the default mixture, with its position in its leaf."""
    docs = read_input(spark, data_dir, "documents")
    return mixing.plan_mixture(docs, DEFAULT_MIXTURE_CONFIG, Vocabulary(spark)).drop(
        "key"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", _assign_fold(5).eqNullSafe(0).alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs.drop("lang"), model, keep_text=False)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the consensus DOM path for its host."""
    texts = extraction.extract_main_text(read_input(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its rule-based and tree-based quality filter results."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_input(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for embeddings with an id divisible by 20."""
    vectors = neighbours.filter_valid_vectors(read_input(spark, data_dir, "embeddings"))
    return neighbours.find_nearest_neighbours(
        vectors.filter("id % 20 = 0"), vectors, k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the segments with checksums."""
    segments = packing.pack_documents(
        read_input(spark, data_dir, "documents"), Vocabulary(spark)
    )
    return with_checksums(segments).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_input(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    scanned_docs = secret_scan.find_secrets(docs, secret_scan.fit_thresholds(docs))
    regex_kinds = [kind for kind in secret_scan.SECRET_KINDS if kind != "random"]
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        F.sha2(_listed(_filter_spans_by_kind(regex_kinds)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models trained on six of seven folds."""
    held_out = _assign_fold(7).eqNullSafe(2).alias("held_out")
    docs = read_input(spark, data_dir, "documents").select(
        document_key("doc_id", "text").alias("key"), held_out, "text"
    )
    train_docs = docs.filter(~F.col("held_out"))
    word_counts = unigram.count_words(train_docs)
    base_scores = unigram.score_words(
        docs, word_counts, id_col="key"
    ).withColumnRenamed("score", "base_score")
    trie = ppm.train_trie(train_docs, fold_case=True)
    ppm_scores = ppm.score_texts(docs, trie, id_col="key").dropDuplicates(["doc_id"])
    scored_docs = base_scores.join(ppm_scores, "doc_id").withColumn(
        "doc_id", F.col("doc_id.id")
    )
    return scored_docs.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(word_counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed segment's token ids so that readers can verify them."""
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "occurrence",
        "ids",
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold by id. Null ids get a null fold and are never held out."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _filter_spans_by_kind(kinds: list[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
