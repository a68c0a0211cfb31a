"""Build training batches from raw documents: filter toxicity, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Every stage's output is materialized, so executor loss affects only the running stage. Edge-case
rows are handled as documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.decontamination import flag_contamination
from clickledger.llm.documents import apply_and_filter, materialize
from clickledger.llm.jaccard_join import drop_near_duplicates
from clickledger.llm.line_dedup import remove_repeated_lines
from clickledger.llm.queries import batch_plan, read_input, fit_and_score_toxicity
from clickledger.sources.folders import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    labels_df = read_input(spark, sf_dir, "labels")
    return apply_and_filter(
        docs, lambda df: fit_and_score_toxicity(df, labels_df), "predicted = 0"
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents left blank as a result."""
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    deduped_df = apply_and_filter(docs, remove_repeated_lines, should_keep)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in ``sf_dir``."""
    benchmark_df = read_input(spark, sf_dir, "benchmark")
    return apply_and_filter(
        docs, lambda df: flag_contamination(df, benchmark_df), "NOT contaminated"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence in the remaining documents to a length bucket and a batch."""
    return batch_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batch plan.

    Each stage writes a new table, named after the stage, to the output directory. The plan refers
    to the cleaned corpus, which is the output of the last stage before packing.
    """
    docs = read_input(spark, sf_dir)
    output = OutputFolder.of(spark, output_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), output.table(name))
    return docs
