"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from clickledger.delivered import FeedPaths, Source
from clickledger.jobs import JOBS
from clickledger.session import create_session
from clickledger.settings import Settings
from clickledger.streaming.runner import TriggerConfig

DESCRIPTION = "Report on advertising spend and CRM outcomes."

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, description: str = DESCRIPTION
) -> None:
    """Run the job named on the command line and show or save its result."""
    parser = build_parser(jobs, description)
    args = parser.parse_args(argv)
    source = _resolve_source(args)
    if source is None:
        parser.error("give either --input, or all of --direct, --ga and --crm")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    spark = create_session()
    result_df = jobs[args.job](spark, source, **_get_job_options(args))
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if args.show:
        result_df.show(args.show, truncate=60)


def build_parser(
    jobs: Jobs = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="clickledger", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_options(subparser, job)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    params = inspect.signature(job).parameters
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    add = subparser.add_argument
    accepts_feed_paths = (
        inspect.get_annotations(job, eval_str=True)["input_dir"] == Source
    )
    add(
        "--input",
        required=not accepts_feed_paths,
        metavar="DIR",
        help="folder that holds the input",
    )
    for feed in FeedPaths._fields if accepts_feed_paths else ():
        add(
            f"--{feed}",
            metavar="PATH",
            help="this feed's CSV file or folder, in place of --input",
        )
    if "output_dir" in params:
        add(
            "--output",
            required=True,
            metavar="DIR",
            help="folder that the job writes to",
        )
    if "settings" in params:
        add(
            "--as-of",
            help="reporting date (default: that of the settings file, or today)",
            **date_kwargs,
        )
        add("--history-start", help="first day that the reports cover", **date_kwargs)
        add(
            "--settings",
            type=Path,
            metavar="FILE",
            help="TOML file with markups, terms and so on",
        )
        add("--corrected", action="store_true", help="use the corrected rules")
    if "first_day" in params:
        add(
            "--first-day",
            help="first report day to rebuild (default: all)",
            **date_kwargs,
        )
    if "pause_start" in params:
        add(
            "--pause-start",
            required=True,
            help="first day of the experiment",
            **date_kwargs,
        )
    if "tokenizer_path" in params:
        add(
            "--tokenizer-path",
            metavar="FILE",
            help="vocabulary (default: from $TOKENIZER_DIR)",
        )
    if "buckets" in params:
        add(
            "--buckets",
            type=int,
            default=params["buckets"].default,
            help="buckets of its tables",
        )
    if "pace" in params:
        add(
            "--every",
            metavar="INTERVAL",
            help='keep running, such as every "5 minutes"',
        )
        add(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="limit the size of a micro-batch",
        )
    add(
        "--save",
        metavar="DIR",
        help="store the returned rows as Parquet in this new folder",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="returned rows to print (default: 20)",
    )


def _resolve_source(args: argparse.Namespace) -> Source | None:
    paths = [getattr(args, feed, None) for feed in FeedPaths._fields]
    if args.input:
        return None if any(paths) else args.input
    return FeedPaths(*paths) if all(paths) else None


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    options: dict[str, object] = {}
    if "output" in args:
        options["output_dir"] = args.output
    if "as_of" in args:
        settings_path = args.settings
        base_settings = Settings.from_toml(
            settings_path.read_text("utf-8") if settings_path else "",
            as_of=date.today(),
        )
        options["settings"] = replace(
            base_settings,
            as_of=args.as_of or base_settings.as_of,
            history_start=args.history_start or base_settings.history_start,
            corrected=args.corrected or base_settings.corrected,
        )
    for name in ("first_day", "pause_start", "tokenizer_path", "buckets"):
        if name in args:
            options[name] = getattr(args, name)
    if "every" in args:
        options["pace"] = TriggerConfig(args.every, args.files_per_batch)
    return options
