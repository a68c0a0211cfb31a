"""Command-line entry point for the corpus jobs: ``python -m clickledger.llm``."""

from __future__ import annotations

from collections.abc import Sequence

from clickledger import cli
from clickledger.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.quality_rule_ablations,
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.deduplicated_sentences,
    queries.deduplicated_substrings,
    queries.near_duplicate_groups,
    queries.token_counts,
    queries.stored_token_ids,
    queries.length_bucket_batches,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job named on the command line."""
    cli.main(
        argv, {job.__name__: job for job in JOBS}, "Prepare a text corpus for training."
    )


if __name__ == "__main__":
    main()
