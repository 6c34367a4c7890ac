"""Text rules: key comparison, trimming, code decoding and key reshaping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label given to any code the mappings below do not know, NULL included.
NOT_AVAILABLE = "N/A"

# Code to label mappings used by the cleansing rules.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "OtherSales", "T": "Touring"}
# Country codes that are spelled out; any other non-blank value passes through.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def natural_key(c: Column | str) -> Column:
    """Comparison key for text keys: case-insensitive, trailing spaces ignored.

    Leading spaces still count. Joins and groupings on business keys use this
    key while outputs keep the delivered spelling.
    """
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def decode_code(c: Column | str, mapping: Mapping[str, str],
                default: str = NOT_AVAILABLE) -> Column:
    """Trim, upper-case and map a code to its label; anything else is ``default``."""
    key = F.upper(F.trim(_col(c)))
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == code, label) if expr is None else expr.when(key == code, label)
    return expr.otherwise(F.lit(default))


def split_category_id(c: Column | str) -> Column:
    """Category id of a composite product key: first five characters, ``-`` as ``_``."""
    return F.replace(F.substring(_col(c), 1, 5), F.lit("-"), F.lit("_"))


def split_product_number(c: Column | str) -> Column:
    """Product number of a composite key: from the 7th character on, trailing spaces dropped."""
    col = _col(c)
    return F.rtrim(col.substr(F.lit(7), F.greatest(F.length(col), F.lit(0))))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any case; other values pass unchanged."""
    col = _col(c)
    n = len(prefix)
    return (F.when(F.upper(F.substring(col, 1, n)) == prefix.upper(),
                   col.substr(F.lit(n + 1), F.length(col)))
            .otherwise(col))


def remove_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def standardize_country(c: Column | str,
                        aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Spell out country codes (any case); blank or NULL is N/A; others pass trimmed."""
    t = F.trim(_col(c))
    up = F.upper(t)
    expr = F.when(_col(c).isNull() | (t == ""), F.lit(NOT_AVAILABLE))
    for code, name in aliases.items():
        expr = expr.when(up == code, F.lit(name))
    return expr.otherwise(t)


def fill_null(c: Column | str, value) -> Column:
    """Replace NULL by ``value``; every other value, negatives included, is kept."""
    return F.coalesce(_col(c), F.lit(value))


def prefer_source(master: Column | str, fallback: Column | str) -> Column:
    """Master value unless it is N/A; then the fallback; then N/A."""
    m = _col(master)
    return F.when(m != NOT_AVAILABLE, m).otherwise(
        F.coalesce(_col(fallback), F.lit(NOT_AVAILABLE)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
