"""Fuzzy-match mistyped campaign names to attribute CRM outcomes to the right spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.delivered import Source
from clickledger.facts import read_facts
from clickledger.functions.money import sum_or_zero
from clickledger.operators.components import connected_components
from clickledger.operators.facts import MEASURES
from clickledger.operators.summaries import measure_sums, sum_by, with_ratios
from clickledger.settings import DEFAULT_SETTINGS, Settings
from clickledger.sources.tables import materialize


def find_typo_edges(names: DataFrame) -> DataFrame:
    """Return ``name_id`` edges that connect all names one typo apart, without a cross join.

    A typo inserts, deletes or replaces one non-digit character; digits are excluded because they
    identify campaigns. Two names are one typo apart if and only if they share a blocking key: the
    prefix and suffix around zero or one non-digit character. Each name is linked to the lowest
    ``name_id`` with the same key, and candidate pairs are compared to rule out hash collisions.
    """
    min_id_per_key = F.min("name_id").over(
        Window.partitionBy("head", "tail", "cut_hash")
    )
    candidates = (
        _prefix_suffix_hashes(names)
        .withColumn("other_id", min_id_per_key)
        .where(F.col("name_id") != F.col("other_id"))
        .groupBy("name_id", "other_id")
        .agg(F.min("head").alias("head"), F.min_by("tail", "head").alias("tail"))
    )
    other_names = names.select(
        F.col("name_id").alias("other_id"), F.col("campaign").alias("other")
    )
    return (
        candidates.join(names, "name_id")
        .join(other_names, "other_id")
        .where(F.left("campaign", "head") == F.left("other", "head"))
        .where(F.right("campaign", "tail") == F.right("other", "tail"))
        .select("name_id", "other_id")
    )


def group_campaign_aliases(facts: DataFrame) -> DataFrame:
    """Return each campaign's totals and canonical name, the highest-cost one in its typo cluster."""
    totals = sum_by(facts, "campaign")
    names = materialize(totals.withColumn("name_id", F.monotonically_increasing_id()))
    roots = connected_components(find_typo_edges(names)).withColumnRenamed(
        "node", "name_id"
    )
    members = names.join(roots, "name_id", "left").withColumn(
        "root", F.coalesce("root", "name_id")
    )
    canonical_name = F.min(F.struct((-F.col("cost")).alias("saving"), "campaign"))[
        "campaign"
    ]
    # Materialize so Spark has size statistics and can broadcast the groups or split a skewed one.
    groups = materialize(
        members.groupBy("root").agg(
            canonical_name.alias("canonical_campaign"), F.count("*").alias("group_size")
        )
    )
    return members.join(groups, "root").select(
        "campaign", "canonical_campaign", "group_size", *MEASURES
    )


def campaign_alias_groups(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group the campaign names that are typos of one another under one canonical name."""
    aliases = group_campaign_aliases(read_facts(spark, input_dir, settings))
    return aliases.select(
        "campaign", "canonical_campaign", "group_size", "cost", "goals"
    )


def merged_campaign_report(
    spark: SparkSession, input_dir: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report metrics per canonical campaign, including the goals recovered from mistyped names."""
    aliases = group_campaign_aliases(read_facts(spark, input_dir, settings))
    is_typo = F.col("campaign") != F.col("canonical_campaign")
    totals = aliases.groupBy("canonical_campaign", "group_size").agg(
        sum_or_zero(F.when(is_typo, F.col("goals"))).alias("recovered_goals"),
        *measure_sums(aliases),
    )
    return with_ratios(totals, settings)


def _prefix_suffix_hashes(names: DataFrame) -> DataFrame:
    """Return each name's blocking keys: prefix length ``head``, suffix length ``tail`` and a hash.

    The hash is the XOR of per-character hashes, each including the character's offset from the
    start (prefix) or end (suffix). A cumulative XOR then yields all keys in linear time.
    """
    position = F.col("at")
    suffix_length = F.col("tail")
    character = F.col("character")
    # Prepend a sentinel to allow a split before the first character. As a digit, it is never removed.
    characters = F.split(F.concat(F.lit("0"), "campaign"), "")
    prefix_hash = F.xxhash64(position, character)
    suffix_hash = F.xxhash64(-1 - suffix_length, character)
    name_window = Window.partitionBy("name_id").orderBy("at")
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_xor = F.bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(running_window)
    is_removed = F.col("cut_out") == 1
    return (
        names.select("name_id", "campaign", F.length("campaign").alias("length"))
        .repartition("name_id")
        .select("name_id", "length", F.posexplode(characters).alias("at", "character"))
        .withColumn("tail", F.col("length") - position)
        .withColumn(
            "gap_hash", F.bit_xor(suffix_hash).over(full_window).bitwiseXOR(running_xor)
        )
        .withColumn("cut_out", F.explode(F.lit([0, 1])))
        .where(~(is_removed & character.between("0", "9")))
        .select(
            "name_id",
            (position - F.col("cut_out")).alias("head"),
            "tail",
            F.col("gap_hash")
            .bitwiseXOR(prefix_hash * F.col("cut_out"))
            .alias("cut_hash"),
        )
    )
