"""Reporting date and business rules shared by all jobs."""

from __future__ import annotations

import json
import tomllib
from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal

_FACT_RULES = (
    "corrected",
    "paid_medium",
    "campaign_tag",
    "markups",
    "blocked_terms",
    "product_overrides",
)


@dataclass(frozen=True)
class Settings:
    """Job configuration that, together with the input data, fully determines the output.

    No job reads the system clock, so the same settings and feeds always give the same output.

    Attributes:
        as_of: Reporting date. That day is incomplete, so its rows are excluded.
        history_start: First date covered by the reports.
        corrected: Use the corrected rules instead of the standard ones. The README lists
            the differences.
        paid_medium: Case-sensitive string that identifies a GA row as paid traffic.
        campaign_tag: Tracking tag to strip from campaign names.
        markups: Multipliers that convert GA's net cost to gross cost.
        blocked_terms: Campaigns whose name contains one of these terms are excluded from reports.
        product_overrides: (term, product) pairs that override the product by campaign name.
        unclassified_label: Product label for unclassified campaigns.
        brand_label: Product label for brand campaigns.
        trailing_days: Length of the trailing window that a campaign's last day is compared with.
        report_hour: Cutoff hour for the previous day's report; rows arriving after it are late.
    """

    as_of: date = date(2021, 3, 18)
    history_start: date = date(2020, 3, 1)
    corrected: bool = False
    paid_medium: str = "google / cpc"
    campaign_tag: str = "-flayt"
    markups: tuple[Decimal, ...] = (Decimal("1.2"), Decimal("1.1"))
    blocked_terms: tuple[str, ...] = ("rko", "stream", "РКО")
    product_overrides: tuple[tuple[str, str], ...] = (("koronavirus", "коронавирус"),)
    unclassified_label: str = "НД"
    brand_label: str = "Брендовые"
    trailing_days: int = 7
    report_hour: int = 9

    def __post_init__(self) -> None:
        if self.trailing_days < 1:
            raise ValueError(
                f"trailing_days must be at least 1, not {self.trailing_days}"
            )
        if not 0 <= self.report_hour <= 23:
            raise ValueError(
                f"report_hour must lie between 0 and 23, not {self.report_hour}"
            )
        if isinstance(self.blocked_terms, str):
            raise ValueError("blocked_terms must be a list of terms, not a single text")
        if not all(self.blocked_terms) or not all(
            term for term, _ in self.product_overrides
        ):
            raise ValueError("an empty term would match every campaign")

    @classmethod
    def from_toml(cls, text: str, **fallbacks: object) -> Settings:
        """Parse TOML keyed by attribute name; missing keys use ``fallbacks``, then defaults."""
        values = fallbacks | tomllib.loads(text, parse_float=Decimal)
        return cls(**{name: _freeze(value) for name, value in values.items()})

    @property
    def yesterday(self) -> date:
        """The last complete day."""
        return self.as_of - timedelta(days=1)

    @property
    def month_start(self) -> date:
        """The first day of yesterday's month, so a run on the 1st reports the full prior month."""
        return self.yesterday.replace(day=1)

    @property
    def trailing_start(self) -> date:
        """The first day of the trailing window that ends yesterday."""
        return self.as_of - timedelta(days=self.trailing_days)

    @property
    def fact_rules(self) -> str:
        """The settings that affect facts, as JSON, used to detect stale stored facts."""
        return json.dumps(
            {name: getattr(self, name) for name in _FACT_RULES},
            default=str,
            ensure_ascii=False,
        )

    def months_back(self, months: int) -> date:
        """Return the first day of the month ``months`` months before yesterday's month."""
        year, month = divmod(
            self.yesterday.year * 12 + self.yesterday.month - 1 - months, 12
        )
        return date(year, month + 1, 1)

    def starting(self, start_date: date) -> Settings:
        """Return a copy whose ``history_start`` is no earlier than ``start_date``."""
        return replace(self, history_start=max(self.history_start, start_date))

    def with_corrections(self) -> Settings:
        """Return a copy with the corrected rules enabled."""
        return replace(self, corrected=True)


def _freeze(value: object) -> object:
    return tuple(map(_freeze, value)) if isinstance(value, list) else value


DEFAULT_SETTINGS = Settings()
