"""Suggest products for campaigns from their names.

The model is a decision list (Yarowsky, 1994): each word maps to the product it co-occurs with most
often, and a name is classified by its highest-confidence word. Most words in a name, such as the
region, are uninformative; a decision list ignores them, whereas a sum over all words would pick up
their noise. The model has one row per word and is fitted and applied using joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.operators.filters import drop_null_keys
from clickledger.operators.large_groups import salted_left_join
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.feeds import DIRECT, read_input
from clickledger.sources.tables import materialize


def build_labelled_campaigns(
    direct: DataFrame, test_start: date, settings: Settings
) -> DataFrame:
    """Return each campaign with its most frequent classified product and its ``subset``.

    Labelled campaigns first seen on or after ``test_start`` are held out to simulate new ones.
    """
    product = F.col("product")
    label = F.when(
        ~F.lower(product).startswith(settings.unclassified_label.lower()), product
    )
    label_counts = (
        drop_null_keys(direct, ["campaign"])
        .groupBy(F.lower("campaign").alias("campaign"), "product")
        .agg(F.count("*").alias("votes"), F.min("loaded_at").alias("first_seen"))
        .withColumn("label", label)
    )
    known_product = _majority_label("label")
    subset = (
        F.when(known_product.isNull(), "unlabelled")
        .when(F.min("first_seen").cast("date") < test_start, "train")
        .otherwise("test")
    )
    return label_counts.groupBy("campaign").agg(
        subset.alias("subset"), known_product.alias("known_product")
    )


def fit_word_rules(training: DataFrame) -> DataFrame:
    """Return each word's most frequent product and its smoothed share of the word's campaigns."""
    return _fit_rules(training.select(_words(), "known_product").dropna(), "word")


def suggest_products(campaigns: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_product`` and ``confidence`` to campaigns; null if ``training`` is empty.

    Falls back to the most frequent product unless a word in the name has higher confidence.
    Both inputs are read more than once, so they should be cheap to read.
    """
    default_rule = _fit_rules(training).first()
    confidence_window = Window.partitionBy("campaign").orderBy(
        F.desc("confidence"), "word"
    )
    campaign_words = campaigns.select("*", _words())
    use_word_rule = F.col("confidence") > default_rule.confidence
    prediction_columns = {
        name: F.when(use_word_rule, F.col(name)).otherwise(default_rule[name])
        for name in default_rule.asDict()
    }
    return (
        salted_left_join(
            campaign_words, fit_word_rules(training), ["word"], spread_by="campaign"
        )
        .withColumn("reliability_rank", F.row_number().over(confidence_window))
        .where(F.col("reliability_rank") == 1)
        .withColumns(prediction_columns)
        .select(*campaigns.columns, *prediction_columns)
    )


def predict_campaign_product(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a product for every Direct campaign, training on the names of labelled campaigns.

    Campaigns that began in the current month or the two before it are the test set.
    """
    direct = read_input(spark, input_dir, DIRECT)
    campaigns = materialize(
        build_labelled_campaigns(direct, settings.months_back(2), settings)
    )
    return suggest_products(campaigns, campaigns.where(F.col("subset") == "train"))


def _fit_rules(examples: DataFrame, *keys: str) -> DataFrame:
    """Fit one rule per group, adding 1 to the confidence denominator to discount rare groups."""
    return (
        examples.groupBy(*keys, "known_product")
        .agg(F.count("*").alias("votes"))
        .groupBy(*keys)
        .agg(
            _majority_label("known_product").alias("predicted_product"),
            (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
        )
    )


def _words() -> Column:
    tokens = F.regexp_extract_all("campaign", F.lit(r"\p{L}+"), 0)
    return F.explode_outer(F.array_distinct(tokens)).alias("word")


def _majority_label(label_col: str) -> Column:
    """Return the non-null label with the most ``votes``, breaking ties by lowest code point."""
    sort_key = F.struct((-F.col("votes")).alias("against"), label_col)
    return F.min(F.when(F.col(label_col).isNotNull(), sort_key))[label_col]
