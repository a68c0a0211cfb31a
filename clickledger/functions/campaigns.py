"""Column expressions for parsing campaign names and classifying product labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.settings import Settings

# Campaign names have the format platform_geo_offer_type_subtype_number; positions are zero-based.
NAME_SEPARATOR = "_"
NAME_PART_POSITIONS = {"geo": 1, "campaign_type": 3, "campaign_subtype": 4}
OFFER_POSITION = 2


def contains_ignore_case(text: Column, term: str) -> Column:
    """Return whether ``text`` contains ``term``, ignoring case."""
    return F.lower(text).contains(term.lower())


def strip_campaign_tag(campaign: Column, tag: str) -> Column:
    """Remove every tracking tag from a lower-cased name, in one pass."""
    return F.replace(campaign, F.lit(tag.lower()))


def split_campaign_name(campaign: Column) -> Column:
    """Split a campaign name into parts, keeping empty ones."""
    return F.split(campaign, NAME_SEPARATOR)


def parse_campaign_name(campaign: Column) -> dict[str, Column]:
    """Extract geography, type and subtype from a campaign name; missing parts are null."""
    parts = split_campaign_name(campaign)
    return {
        name: F.get(parts, position) for name, position in NAME_PART_POSITIONS.items()
    }


def is_blocked(campaign: Column, settings: Settings) -> Column:
    """Return whether a lower-cased name contains a blocked term.

    The standard rule matches substrings, so "rko" blocks "workout"; the corrected rule matches
    whole name parts only.
    """
    terms = [term.lower() for term in settings.blocked_terms]
    if settings.corrected:
        return F.arrays_overlap(
            split_campaign_name(campaign), F.lit(terms).cast("array<string>")
        )
    return reduce(
        operator.or_, (campaign.contains(term) for term in terms), F.lit(False)
    )


def override_product(
    campaign: Column, product: Column, overrides: Iterable[tuple[str, str]]
) -> Column:
    """Apply the first override whose term is in the lower-cased name, defaulting to ``product``."""
    override_exprs = [
        F.when(campaign.contains(term.lower()), F.lit(label))
        for term, label in overrides
    ]
    return F.coalesce(*override_exprs, product)


def is_unclassified(product: Column, settings: Settings) -> Column:
    """Return whether the label marks the campaign as not yet assigned to a product."""
    if settings.corrected:
        return F.lower(product) == settings.unclassified_label.lower()
    return contains_ignore_case(
        product, settings.unclassified_label
    ) & ~contains_ignore_case(product, settings.brand_label)


def is_classified(product: Column, settings: Settings) -> Column:
    """Return whether the label identifies a product.

    The standard rule looks for the unclassified label as a substring, and the brand label
    happens to contain it, so brand campaigns are neither classified nor unclassified.
    """
    if settings.corrected:
        return ~is_unclassified(product, settings)
    return ~contains_ignore_case(product, settings.unclassified_label)
