"""Interaction flags of clickstream hits. Each returns a never-NULL boolean."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathwright.functions._util import as_col

# Patterns for a listing refinement: the view type of a listing navigation and the subtype of a
# refine action, matched against the whole lower-cased value.
FILTER_TYPE_PATTERN = "listing.*navigation"
FILTER_SUBTYPE_PATTERN = "listing.*refine"
# Page types that are listing pages (case-sensitive).
LISTING_PAGE_TYPES = ("listing", "search", "category")
# Exit interactions, compared lower-cased.
EXIT_BACK = "back"
EXIT_BACKGROUND = "background"


def full_match(c, pattern: str) -> Column:
    r"""True when the whole string matches ``pattern``. ``\A`` and ``\z`` anchor at the very
    ends, so a trailing line break does not slip through as it would with ``$``."""
    return as_col(c).rlike(r"\A(?:" + pattern + r")\z")


def is_filter_event(view_type, view_subtype, type_pattern: str = FILTER_TYPE_PATTERN,
                    subtype_pattern: str = FILTER_SUBTYPE_PATTERN) -> Column:
    """Listing refinement: both lower-cased attributes fully match their patterns."""
    hit = full_match(F.lower(as_col(view_type)), type_pattern) & full_match(
        F.lower(as_col(view_subtype)), subtype_pattern)
    return F.coalesce(hit, F.lit(False))


def is_listing_page(page_type, values: Iterable[str] = LISTING_PAGE_TYPES) -> Column:
    """Case-sensitive membership in a set of page types."""
    return F.coalesce(as_col(page_type).isin(list(values)), F.lit(False))


def is_exit(exit_interaction, token: str) -> Column:
    """Lower-cased exit interaction equals ``token`` exactly (no trimming)."""
    return F.coalesce(F.lower(as_col(exit_interaction)) == F.lit(token), F.lit(False))


def is_back(exit_interaction, token: str = EXIT_BACK) -> Column:
    return is_exit(exit_interaction, token)


def is_background(exit_interaction, token: str = EXIT_BACKGROUND) -> Column:
    return is_exit(exit_interaction, token)
