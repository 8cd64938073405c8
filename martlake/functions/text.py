"""String cleaning and comparison expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# R1 email rule: local part of letters, digits and ._%+-, an at sign, a domain
# of letters, digits, dots and hyphens, a dot, and two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_words(c: Column | str) -> Column:
    """Each space-separated word: first letter upper case, the rest lower case."""
    return F.initcap(_c(c))


def digits_only(c: Column | str) -> Column:
    """Keep only ASCII digits; a value without digits becomes the empty string."""
    return F.regexp_replace(_c(c), r"[^0-9]", "")


def key_digits(c: Column | str) -> Column:
    """The digits of a business ID as a long, e.g. C000000000042 -> 42."""
    return digits_only(c).try_cast("bigint")


def loose(c: Column | str) -> Column:
    """Comparison form that ignores case and trailing spaces (NULL stays NULL)."""
    return F.lower(F.rtrim(_c(c)))


def loose_blank(c: Column | str) -> Column:
    """Comparison form that also treats NULL as the empty string."""
    return F.coalesce(loose(c), F.lit(""))


def is_valid_email(c: Column | str) -> Column:
    """True when the value wholly matches the email rule; NULL gives false."""
    return F.coalesce(_c(c).rlike(EMAIL_PATTERN), F.lit(False))
