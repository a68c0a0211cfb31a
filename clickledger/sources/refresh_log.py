"""Refresh log that tracks ingestion progress for an incrementally maintained table."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickledger.settings import Settings
from clickledger.sources.folders import path_exists

_REFRESH_TYPE = (
    "struct<as_of: date, history_start: date, rules: string, "
    "loaded_before: timestamp_ntz, crm_first_day: date, days: array<date>>"
)
_LOG_SCHEMA = f"run_no bigint, finished boolean, refresh {_REFRESH_TYPE}"


@dataclass(frozen=True)
class Refresh:
    """Metadata for a single table refresh attempt.

    Attributes:
        as_of: Reporting date.
        history_start: First date stored in the table.
        rules: Serialized business rules used by the refresh.
        loaded_before: Optional exclusive upper bound on row arrival time.
        crm_first_day: Earliest date in the CRM feed as of this refresh.
        days: Dates overwritten, or None for a full refresh.
    """

    as_of: date
    history_start: date
    rules: str
    loaded_before: datetime | None = None
    crm_first_day: date | None = None
    days: list[date] | None = None

    @classmethod
    def under(cls, settings: Settings) -> Refresh:
        """Create a full refresh from ``settings``, with no arrival time cutoff."""
        return cls(settings.as_of, settings.history_start, settings.fact_rules)


class RefreshLog:
    """An append-only table with one row when a refresh starts and another when it completes.

    Attributes:
        finished: The last completed refresh, if any.
        finished_no: Run number of the last completed refresh.
        interrupted: Refreshes that started after it but did not complete.
        run_no: Run number of the next refresh.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        entries = []
        if path_exists(spark, path):
            log_df = spark.read.schema(_LOG_SCHEMA).parquet(path)
            last_finished_no = log_df.where("finished").agg(F.max("run_no")).scalar()
            entries = log_df.where(
                F.col("run_no") >= F.coalesce(last_finished_no, F.lit(0))
            ).collect()
        refreshes = {
            entry.run_no: Refresh(**entry.refresh.asDict()) for entry in entries
        }
        self.finished_no = next(
            (entry.run_no for entry in entries if entry.finished), None
        )
        self.run_no = max(refreshes, default=0) + 1
        self.finished: Refresh | None = refreshes.pop(self.finished_no, None)
        self.interrupted: list[Refresh] = list(refreshes.values())

    @contextmanager
    def recording(self, refresh: Refresh) -> Iterator[None]:
        """Log the start of ``refresh``, then log its completion unless the block raises."""
        self._append(refresh, finished=False)
        yield
        self._append(refresh, finished=True)

    def _append(self, refresh: Refresh, finished: bool) -> None:
        refresh_json = F.lit(
            json.dumps(asdict(refresh), default=lambda value: value.isoformat())
        )
        entry_df = self._spark.range(1, numPartitions=1).select(
            F.lit(self.run_no).cast("bigint").alias("run_no"),
            F.lit(finished).alias("finished"),
            F.from_json(refresh_json, _REFRESH_TYPE, {"mode": "FAILFAST"}).alias(
                "refresh"
            ),
        )
        entry_df.write.mode("append").parquet(self._path)
