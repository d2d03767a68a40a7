"""Predict a product's aisle from its name."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import job
from tillhouse.ml.scorecard import report_score
from tillhouse.operators.lookup import lookup
from tillhouse.sources.inputs import RAW_LOG, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Product names whose MD5 starts with one of these digits are held out for evaluation.
HOLDOUT_DIGITS = ("0", "1", "2", "3")

_NGRAM_LENGTH = 4
# A feature's vote weight is its hit rate to this power, which downweights brands and pack sizes.
_VOTE_SHARPNESS = 6


def get_known_aisles(line_items: DataFrame) -> DataFrame:
    """Return each lowercased product name with its most frequent aisle and a holdout flag."""
    return (
        line_items.filter(F.col("product_name").isNotNull())
        .groupBy(
            *(F.lower(column).alias(column) for column in ("product_name", "aisle"))
        )
        .count()
        .groupBy("product_name")
        .agg(_top_aisle("count").alias("known_aisle"))
        .withColumn(
            "held_out", F.substring(F.md5("product_name"), 1, 1).isin(*HOLDOUT_DIGITS)
        )
    )


def predict_aisles(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_aisle`` to distinct product names, training on ``known_aisle`` labels.

    Each word and character n-gram casts a weighted vote for its most frequent aisle in the training
    set. The n-grams make the prediction robust to misspellings. Names with no known features fall
    back to the aisle with the most training examples.
    """
    hit_rate = F.max("count") / (F.sum("count") + 0.5)
    votes = (
        _extract_name_features(
            train_df.select("product_name", F.col("known_aisle").alias("aisle"))
        )
        .groupBy("fragment", "aisle")
        .count()
        .groupBy("fragment")
        .agg(
            _top_aisle("count").alias("aisle"),
            (hit_rate**_VOTE_SHARPNESS).alias("vote"),
        )
    )
    # Sum votes as decimals so the prediction does not depend on summation order.
    predictions = (
        lookup(
            _extract_name_features(products.select("product_name")),
            materialize(votes, "votes"),
            ["fragment"],
        )
        .groupBy("name_hash", "aisle")
        .agg(F.sum(F.col("vote").cast("decimal(10,9)")).alias("votes"))
        .groupBy("name_hash")
        .agg(_top_aisle("votes").alias("winner"))
    )
    fallback_aisle = _most_frequent_aisle(train_df)
    return products.join(
        predictions, F.md5("product_name") == F.col("name_hash"), "left"
    ).select(
        *products.columns, F.coalesce("winner", fallback_aisle).alias("predicted_aisle")
    )


def impute_missing_aisles(line_items: DataFrame) -> DataFrame:
    """Return the line items that have a product name but no aisle, with a lowercased aisle imputed.

    ``aisle_source`` is ``known`` if other rows for the product have an aisle, else ``predicted``.
    """
    products = materialize(get_known_aisles(line_items), "names")
    is_known = F.col("known_aisle").isNotNull()
    predictions = predict_aisles(products.filter(~is_known), products.filter(is_known))
    aisle_lookup = products.filter(is_known).unionByName(
        predictions, allowMissingColumns=True
    )
    aisle_lookup = aisle_lookup.select(
        F.col("product_name").alias("_name"),
        F.coalesce("known_aisle", "predicted_aisle").alias("aisle"),
        F.when(is_known, "known").otherwise("predicted").alias("aisle_source"),
    )
    missing_aisle_df = line_items.filter(F.col("aisle").isNull()).drop("aisle")
    missing_aisle_df = missing_aisle_df.withColumn("_name", F.lower("product_name"))
    imputed_df = lookup(
        missing_aisle_df, materialize(aisle_lookup, "aisles"), ["_name"]
    )
    return imputed_df.select(*line_items.columns, "aisle_source")


@job
def fill_missing_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing aisles in raw rows so that they can be loaded."""
    return impute_missing_aisles(read_input(spark, data_dir, RAW_LOG))


@job
def aisle_imputation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict an aisle for every product name, for use in imputing missing aisles.

    Records holdout accuracy in the scorecard, with the most frequent aisle as the baseline.
    """
    products = materialize(
        get_known_aisles(read_input(spark, data_dir, RAW_LOG)), "names"
    )
    train_df = products.filter(~F.col("held_out") & F.col("known_aisle").isNotNull())
    predictions = materialize(predict_aisles(products, train_df), "predictions")

    holdout_df = predictions.filter("held_out").withColumn(
        "commonest", _most_frequent_aisle(train_df)
    )
    hits = (
        F.col(column) == F.col("known_aisle")
        for column in ("predicted_aisle", "commonest")
    )
    accuracies = holdout_df.agg(*(F.avg(hit.cast("int")) for hit in hits)).first()
    report_score(
        warehouse or Warehouse.scratch(spark),
        "aisle_imputation",
        "accuracy",
        *accuracies
    )
    return predictions


def _most_frequent_aisle(train_df: DataFrame) -> Column:
    counts = train_df.groupBy(F.col("known_aisle").alias("aisle")).count()
    return counts.agg(_top_aisle("count")).scalar()


def _top_aisle(weight_col: str) -> Column:
    """Aggregate to the non-null aisle with the highest weight, breaking ties by ascending name."""
    sort_key = F.struct(-F.col(weight_col), "aisle")
    return F.min(F.when(F.col("aisle").isNotNull(), sort_key))["aisle"]


def _extract_name_features(products: DataFrame) -> DataFrame:
    """Explode each name into distinct words and character n-grams, replacing it with its hash."""

    def extract_word_features(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(padded) - _NGRAM_LENGTH + 1, F.lit(1))
        )
        ngrams = F.transform(
            starts, lambda start: F.substring(padded, start, _NGRAM_LENGTH)
        )
        return F.array_append(ngrams, padded)

    words = F.regexp_extract_all("product_name", F.lit(r"[\p{L}\p{N}]+"), 0)
    features = F.array_distinct(F.flatten(F.transform(words, extract_word_features)))
    hashed = products.withColumn("name_hash", F.md5("product_name"))
    return hashed.withColumn("fragment", F.explode(features)).drop("product_name")
