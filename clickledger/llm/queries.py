"""Corpus processing jobs. Each applies one operator to the full tables in an input directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``) and, for jobs that need them,
``benchmark.parquet`` (``item_id``, ``text``) and ``labels.parquet`` (``doc_id``, ``toxic``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.decontamination import flag_contamination
from clickledger.llm.jaccard_join import jaccard_components
from clickledger.llm.line_dedup import remove_repeated_lines
from clickledger.llm.packing import pack_into_buckets
from clickledger.llm.quality import ablate_rules, apply_policy, build_ledger
from clickledger.llm.sentence_dedup import remove_repeated_sentences
from clickledger.llm.suffix_dedup import remove_repeated_substrings
from clickledger.llm.token_counts import count_tokens
from clickledger.llm.token_files import write_token_store
from clickledger.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from clickledger.sources.folders import new_scratch_folder

CONTEXT_TOKENS = 2048


def read_input(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def batch_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Assign documents to training batches, counting one end-of-document token for each."""
    counted = count_tokens(docs, tokenizer_path)
    lengths_df = counted.select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens"))
    return pack_into_buckets(lengths_df, max_length=CONTEXT_TOKENS)


def fit_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and score all documents."""
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~is_held_out())))


def length_bucket_batches(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the bucket, batch and slot of each training sequence."""
    return batch_plan(read_input(spark, input_dir), tokenizer_path)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    flagged = flag_contamination(
        read_input(spark, input_dir), read_input(spark, input_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove three-line windows that also occur earlier in the corpus."""
    cleaned = remove_repeated_lines(read_input(spark, input_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_spans", "text"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scored = fit_and_score_toxicity(
        read_input(spark, input_dir), read_input(spark, input_dir, "labels")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_sentences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove sentence spans that also occur earlier in the corpus."""
    cleaned = remove_repeated_sentences(read_input(spark, input_dir))
    return cleaned.select(
        "doc_id", "n_sentences", "n_removed_sentences", "removed_spans", "text"
    )


def deduplicated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; report bytes removed and an output digest per document."""
    return remove_repeated_substrings(read_input(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_components(
        read_input(spark, input_dir), shingle_words=3, threshold=0.9
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counted = count_tokens(read_input(spark, input_dir), tokenizer_path)
    return counted.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_verdicts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger to ``output_dir`` and return per-document metrics and filter results."""
    return apply_policy(build_ledger(read_input(spark, input_dir), output_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many documents and words disabling each rule would recover under each policy."""
    return ablate_rules(build_ledger(read_input(spark, input_dir)))


def stored_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards and return each document's offset, length and checksum."""
    path = output_dir or new_scratch_folder(spark)
    store = write_token_store(read_input(spark, input_dir), path, tokenizer_path)
    checksums = store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return store.with_start(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
