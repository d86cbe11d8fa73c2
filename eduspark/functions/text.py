"""Text cleaning: white space, case, identifiers, phones, e-mails, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted e-mail shape: local part, '@', domain, '.', top-level domain of 2+ letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Date layouts accepted for free-text birth dates, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy")


def collapse_ws(c: Column) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def title_case(c: Column) -> Column:
    """Trimmed, white space collapsed, first letter of each word upper case and
    the rest lower case; scripts without case are unchanged."""
    return F.initcap(collapse_ws(c))


def clean_id(c: Column) -> Column:
    """Identifier as trimmed upper-case text."""
    return F.upper(F.trim(c.cast("string")))


def normalize_phone(c: Column) -> Column:
    """Bangladesh mobile number as '+880' and 10 digits starting with 1.

    Keeps digits only, drops one leading country code 880 or else one leading
    0; anything that is then not 10 digits starting with 1 becomes null."""
    digits = F.regexp_replace(c, r"\D", "")
    local = (F.when(digits.startswith("880"), F.substring(digits, 4, 1 << 20))
             .when(digits.startswith("0"), F.substring(digits, 2, 1 << 20))
             .otherwise(digits))
    return F.when(local.rlike(r"^1\d{9}$"), F.concat(F.lit("+880"), local))


def valid_email(c: Column) -> Column:
    """The e-mail when it has the accepted shape, else null."""
    return F.when(c.rlike(EMAIL_PATTERN), c)


def parse_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First layout that parses wins; text that fits none becomes null."""
    trimmed = F.trim(c)
    return F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats])


def mask_digits(c: Column, keep_last: int = 2) -> Column:
    """Replace every digit except the last ``keep_last`` digits with 'X'."""
    return F.regexp_replace(c, r"\d(?=(?:\D*\d){%d})" % keep_last, "X")


def strip_markup(c: Column) -> Column:
    """Remove '<...>' tags and control characters other than tab and newline,
    then trim."""
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    no_ctrl = F.regexp_replace(no_tags, r"[\x00-\x08\x0B-\x1F\x7F]", "")
    return F.trim(no_ctrl)
