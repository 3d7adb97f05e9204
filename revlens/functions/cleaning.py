"""Cleaning rules as Spark column expressions.

Every rule is a built-in expression, so it runs inside whole-stage code
generation, is safe under ANSI mode (``try_`` casts instead of failing casts),
does not depend on the session's date-parser policy and never needs a Python
worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An image tag standing in for a category name: keep `alt="` and the run of
# ASCII letters and spaces after it (the run stops at any other character).
IMG_PREFIX = "<img"
IMG_ALT_PATTERN = 'alt="[A-Za-z ]*'
# A category starting with this loses its first five characters (`alt="`).
ALT_PREFIX = "alt"
ALT_PREFIX_LENGTH = 5
# The only HTML entity the category rule decodes, and its text.
AMP_ENTITY = "&amp;"
AMP_TEXT = "&"
# Review dates: month, day, four-digit year, month and day with one or two
# digits, such as `09 3, 2015`; the whole text must have this shape.
REVIEW_DATE_PATTERN = r"^[0-9]{1,2} [0-9]{1,2}, [0-9]{4}$"
REVIEW_DATE_FORMAT = "M d, yyyy"
# Any ASCII letter in a price marks it as junk (read as 0.0).
PRICE_JUNK_PATTERN = "[A-Za-z]"


def clean_category(c: Column) -> Column:
    """Category text as stored in the curated catalogue.

    1. A value starting with ``<img`` becomes ``alt="`` plus the following
       letters and spaces, or ``''`` when there is no match.
    2. A value starting with ``alt`` loses its first five characters.
    3. Every ``&amp;`` becomes ``&``.

    So ``<img alt="Toys &amp; Games">`` gives ``'Toys '`` and the plain text
    ``alternative`` gives ``native``. NULL stays NULL.
    """
    from_img = F.when(c.startswith(IMG_PREFIX), F.regexp_extract(c, IMG_ALT_PATTERN, 0)).otherwise(c)
    no_alt = F.when(
        from_img.startswith(ALT_PREFIX),
        F.substring(from_img, ALT_PREFIX_LENGTH + 1, 2147483647),
    ).otherwise(from_img)
    return F.replace(no_alt, F.lit(AMP_ENTITY), F.lit(AMP_TEXT))


def parse_price(c: Column, thousands: bool = False) -> Column:
    """List price text as a double.

    Every ``$`` is removed (and every ``,`` too when ``thousands``); then the
    first matching rule wins: NULL, ``''`` or any ASCII letter gives 0.0; a
    ``-`` gives the mean of the first two ``-``-separated parts, each trimmed
    and read as a number (NULL if either part is not one). The mean is taken in
    doubles and its shortest decimal form is rounded half-up to two decimals,
    so ``12.90 - 12.95`` gives 12.93 and ``7.02 - 18.83`` gives 12.92;
    anything else is read as a number, NULL on failure, so ``1,299.00`` is
    NULL unless ``thousands`` is set.
    """
    text = F.translate(c, "$,", "") if thousands else F.translate(c, "$", "")
    parts = F.split(text, "-")
    low = F.trim(F.get(parts, 0)).try_cast("double")
    high = F.trim(F.get(parts, 1)).try_cast("double")
    midpoint = F.round((low + high) / 2, 2)
    return (
        F.when(text.isNull() | (text == "") | text.rlike(PRICE_JUNK_PATTERN), F.lit(0.0))
        .when(text.contains("-"), midpoint)
        .otherwise(text.try_cast("double"))
    )


def parse_review_date(c: Column) -> Column:
    """Review date text ``M d, yyyy`` as a date, NULL when it cannot be read.

    The whole text must have the shape (so ISO dates and trailing text give
    NULL) and the day must exist in its month (``02 30, 2015`` gives NULL).
    The shape check comes first, so the date parser only ever sees texts on
    which the current and the legacy parsers agree.
    """
    return F.when(c.rlike(REVIEW_DATE_PATTERN), F.try_to_date(c, REVIEW_DATE_FORMAT))


def read_vote(c: Column, thousands: bool = False) -> Column:
    """Helpful-vote text as a double; text that is not a plain number is NULL.

    With ``thousands`` every ``,`` is removed first, so ``1,204`` reads 1204.
    """
    text = F.translate(c, ",", "") if thousands else c
    return text.try_cast("double")


def strip_line_feeds(c: Column) -> Column:
    """Remove every line feed."""
    return F.replace(c, F.lit("\n"), F.lit(""))


def row_fingerprint(*cols: str) -> Column:
    """SHA-256 of the row's columns, nested values included, NULL equal to NULL.

    Used as a compact, collision-resistant key for whole-row equality, so
    duplicate detection shuffles 32 bytes per row instead of the full row.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))
